"""Corpus table loading and document preprocessing shared by all operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcurve.operators.balance import ensure_min_parallelism
from playcurve.sources.workspace import scratch_tables

MaterializeFn = Callable[[DataFrame], DataFrame]

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SAMPLED_IDS_PER_RANGE = 64
_MAX_SAMPLED_IDS = 4_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", order_column: str = "text"
) -> DataFrame:
    """Drop rows with a null ID and keep the greatest row for each ID.

    Rows are ordered by ``order_column``, nulls lowest, with the other columns as tie-breakers. Only
    the IDs are shuffled unless there are duplicates.
    """
    df = df.filter(F.col(id_column).isNotNull())
    df = df.withColumn(id_column, F.col(id_column).cast("long"))
    if not df.groupBy(id_column).count().filter("count > 1").count():
        return df
    row = F.struct("*")
    max_row = F.max_by(row, F.struct(order_column, F.to_json(row)))
    return df.groupBy(id_column).agg(max_row.alias("row")).select("row.*")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"))


def prepare_corpus_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated by ID and partitioned to use every core."""
    return ensure_min_parallelism(deduplicate_by_id(select_id_and_text(docs)), "doc_id")


@contextmanager
def steps(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that materializes a step's output in the shared checkpoint directory.

    Later steps read that table, so executor loss recomputes at most part of one step, and shuffle
    files can be released as each step finishes. The tables are kept until the context exits.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_tables(spark) as save:
            yield save
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_partition_count(
    spark: SparkSession, total_size: float = 0, max_partition_size: int = 1
) -> int:
    """Return the shuffle partition count, increased if needed to respect ``max_partition_size``."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(total_size / max_partition_size))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size from query plan statistics, skipping sources of unknown size."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    ]
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return sum(size for size in sizes if size < default_size)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` reuses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def in_hash_sample(stride: int, *key_columns: Column | str) -> Column:
    """Return a predicate that deterministically samples about one in ``stride`` rows."""
    return F.pmod(F.xxhash64(*key_columns), F.lit(max(stride, 1))) == 0


def compute_id_range_bounds(docs: DataFrame, num_ranges: int) -> list[int]:
    """Return lower bounds that split the unique IDs into up to ``num_ranges`` similar-sized ranges.

    The first bound is the minimum ID.
    """
    min_id, num_rows = docs.agg(F.min("doc_id"), F.count("*")).first()
    stride = math.ceil(
        num_rows / min(_SAMPLED_IDS_PER_RANGE * num_ranges, _MAX_SAMPLED_IDS)
    )
    sample = docs.select("doc_id").filter(in_hash_sample(stride, "doc_id")).collect()
    ids = sorted({min_id, *(row.doc_id for row in sample)})
    return (
        sorted({ids[index * len(ids) // num_ranges] for index in range(num_ranges)})
        if num_rows
        else []
    )


def find_range_index(value: Column, lower_bounds: Sequence[int]) -> Column:
    """Binary search ascending bounds for the index of the last one <= ``value``, or 0 if none."""
    bounds_array = F.from_json(F.lit(str(list(lower_bounds))), "array<bigint>")
    strides = F.lit(
        [1 << bit for bit in reversed(range(len(lower_bounds).bit_length() + 1))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + stride) <= value, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)
