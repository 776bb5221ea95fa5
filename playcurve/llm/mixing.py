"""Mix sources to target weights on a low-discrepancy schedule using native Spark expressions.

Each source's documents are shuffled, concatenated, and split into blocks with a fixed word count.
The mix is a sequence of slots holding one block each. A slot is assigned to a source by mapping its
van der Corput point through the cumulative source distribution, so the target proportions hold for
every contiguous range of slots as well as for the mix overall.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcurve.llm.corpus import (
    WORD_PATTERN,
    MaterializeFn,
    deduplicate_by_id,
    get_partition_count,
    steps,
)
from playcurve.operators.balance import lookup_join
from playcurve.operators.ranking import sum_preceding_rows
from playcurve.sources.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Approximate maximum rows per window partition when computing running totals.
_ROWS_PER_WINDOW = 100_000
_WINDOWS_PER_PARTITION = 4


@dataclass(frozen=True)
class Mix:
    """A mixing schedule and its input data. Sizes are word counts.

    ``sizes`` holds the ``source`` and ``size`` of each ``doc_id``. ``sources`` holds the
    ``source_size``, ``weight`` and ``target`` of each ``source``. Each ``schedule`` row places a
    document span for a given ``epoch`` at ``offset`` within a ``slot``. The span begins at word
    ``start`` and has length ``words``. Slot numbers increase in read order but are not contiguous.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def taken(self) -> DataFrame:
        """Return each document's sampled word count (``taken``) and its source's size and target."""
        usage_df = self.schedule.groupBy("doc_id").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        doc_stats_df = _join_sources(self.sizes, self.sources).join(
            usage_df, "doc_id", "left"
        )
        columns = (
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_slot",
        )
        return doc_stats_df.fillna(0, "taken").select(*columns)

    def documents(self) -> DataFrame:
        """Return each input row once per time it is sampled, in no particular order.

        Texts are never truncated: a partial read at the end of a source's quota counts as a full
        copy if it covers at least half of the document.
        """
        copies = F.round(F.try_divide("taken", "size")).cast("int").alias("copies")
        copy_counts_df = self.taken().select("doc_id", copies).filter("copies > 0")
        sampled_df = self.docs.select("doc_id", F.struct("*").alias("row")).join(
            copy_counts_df, "doc_id"
        )
        return sampled_df.select(F.inline(F.array_repeat("row", "copies")))


def _join_sources(sizes_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Join document sizes to source metadata using a null-safe join key on ``source``."""
    join_key = {"source_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))}
    lookup_df = sources_df.withColumns(join_key).drop("source")
    return lookup_join(
        sizes_df.withColumns(join_key), lookup_df, ["source_key"], "doc_id"
    ).drop("source_key")


def _source_weight(weights: Weights) -> Column:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= value < float("inf") for value in values):
        raise ValueError("weights must be given, finite and not negative")
    if not isinstance(weights, Mapping):
        return F.get(F.lit(values), F.col("source_id") % len(values))
    weight_exprs = (
        F.when(F.col("source").eqNullSafe(name), w) for name, w in zip(weights, values)
    )
    return F.coalesce(*weight_exprs, F.lit(0.0))


def _index_sources(sizes_df: DataFrame, save: MaterializeFn) -> DataFrame:
    """Aggregate totals per source and assign ``source_id`` in code point order, nulls last."""
    totals_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sort_key_expr = "struct(source IS NULL AS unnamed, source) AS name"
    repartitioned_df = totals_df.selectExpr(
        "*", sort_key_expr, "1L AS one"
    ).repartitionByRange("name")
    materialized_df = save(repartitioned_df.withColumn("part", F.spark_partition_id()))
    indexed_df = sum_preceding_rows(
        materialized_df, {"one": "source_id"}, [], ["part"], "name"
    )
    return indexed_df.select("source_id", *totals_df.columns)


def _solve_words_per_weight(sources_df: DataFrame) -> float:
    """Solve for the words per unit weight at which uncapped sources use the remaining budget.

    Each iteration caps the sources whose allocation exceeds their ``cap`` and redistributes the
    excess to the others. This is Newton's method on a piecewise linear function, so it converges
    exactly in a few iterations.
    """
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = F.col("cap") < F.col("weight") * words_per_weight
        capped_count, remaining_words, remaining_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.col("source_size") - F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not remaining_weight:
            return words_per_weight
        words_per_weight = remaining_words / remaining_weight
        prev_capped_count = capped_count


def _allocate_source_quotas(
    sizes_df: DataFrame, weights: Weights, max_epochs: int, block_words: int
) -> DataFrame:
    """Allocate the total word count by weight, redistributing any excess over ``max_epochs``.

    Each source's ``target`` is rounded to a ``quota`` spanning ``blocks`` blocks, which are assigned
    consecutive points starting at ``first_point``. There may be as many sources as documents, so
    they are never collected into a single task.
    """
    allocation_cols = {
        "weight": _source_weight(weights),
        "cap": F.col("source_size") * max_epochs,
    }
    with steps(sizes_df.sparkSession) as save:
        sources_df = save(_index_sources(sizes_df, save).withColumns(allocation_cols))
        target = F.least(
            F.col("cap").cast("double"),
            F.col("weight") * _solve_words_per_weight(sources_df),
        )
        quotas_df = (
            sources_df.withColumn("target", target)
            .withColumn("quota", F.round("target").cast("long"))
            .withColumn(
                "blocks", F.expr(f"(quota + {block_words - 1}) DIV {block_words}")
            )
            .withColumn("part", F.expr(f"source_id DIV {_ROWS_PER_WINDOW}"))
        )
        intervals_df = sum_preceding_rows(
            quotas_df, {"blocks": "first_point"}, [], ["part"], "source_id"
        )
        return materialize(intervals_df.drop("part"))


def _assign_slots(sources_df: DataFrame, blocks: int, source_count: int) -> DataFrame:
    """Assign each ``slot`` a ``source_id`` and a ``block``, its rank among that source's slots.

    Points are scaled to the next power of two, so each point is its bit-reversed slot number.
    Points beyond the last block are skipped, so each source gets exactly its allocated blocks.
    """
    spark = sources_df.sparkSession
    num_bits = max((blocks - 1).bit_length(), 1)
    point = F.conv(F.reverse(F.lpad(F.bin("id"), num_bits, "0")), 2, 10).cast("long")
    num_partitions = get_partition_count(
        spark, 1 << num_bits, _WINDOWS_PER_PARTITION * _ROWS_PER_WINDOW
    )
    slots_df = spark.range(0, 1 << num_bits, 1, num_partitions).select(
        F.col("id").alias("slot"), point.alias("point")
    )

    # Bin points into as many grid cells as there are sources to turn the range join into an equi-join.
    cell_width = blocks // max(source_count, 1) + 1
    cells_df = sources_df.filter("blocks > 0").selectExpr(
        f"explode(sequence(first_point DIV {cell_width}, (first_point + blocks - 1) DIV {cell_width})) cell",
        "struct(source_id, first_point, blocks) AS share",
    )
    grid_df = materialize(
        cells_df.groupBy("cell").agg(F.collect_list("share").alias("shares"))
    )
    slots_per_window = (1 << num_bits) // (_WINDOWS_PER_PARTITION * num_partitions) + 1
    assigned_df = (
        lookup_join(
            slots_df.selectExpr("*", f"point DIV {cell_width} AS cell"),
            grid_df,
            ["cell"],
            "slot",
        )
        .select("slot", "point", F.inline("shares"))
        .filter("point >= first_point AND point < first_point + blocks")
        .selectExpr(
            "slot", "source_id", f"slot DIV {slots_per_window} AS part", "1L AS one"
        )
    )
    ranked_df = sum_preceding_rows(
        assigned_df, {"one": "block"}, ["source_id"], ["part"], "slot"
    )
    return ranked_df.select("slot", "source_id", "block")


def _build_blocks(
    sizes_df: DataFrame, sources_df: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents per epoch and pack them into blocks up to its ``quota``."""
    min_windows = _WINDOWS_PER_PARTITION * get_partition_count(sizes_df.sparkSession)
    doc_epochs_df = (
        _join_sources(sizes_df.filter("size > 0"), sources_df)
        .filter("quota > 0")
        .selectExpr(
            "*", "explode(sequence(0, int((quota - 1) DIV source_size))) AS epoch"
        )
        .selectExpr(
            "*", f"struct(xxhash64(doc_id, epoch, {seed}) AS hash, doc_id) AS draw"
        )
        .selectExpr(
            "*", f"greatest({min_windows}, documents DIV {_ROWS_PER_WINDOW}) AS parts"
        )
        .selectExpr(
            "*", f"shiftright(draw.hash, 1) DIV ({2**63 - 1} DIV parts) AS part"
        )
    )
    return (
        sum_preceding_rows(
            doc_epochs_df, {"size": "before"}, ["source_id", "epoch"], ["part"], "draw"
        )
        .selectExpr("*", "epoch * source_size + before AS head")
        .filter("head < quota")
        .selectExpr("*", "least(head + size, quota) AS tail")
        .selectExpr(
            "*",
            f"explode(sequence(head DIV {block_words}, (tail - 1) DIV {block_words})) AS block",
        )
        .selectExpr("*", f"greatest(head, block * {block_words}) AS position")
        .selectExpr(
            "source_id",
            "block",
            f"position % {block_words} AS offset",
            "source",
            "doc_id",
            "epoch",
            "position - head AS start",
            f"least(tail, (block + 1) * {block_words}) - position AS words",
        )
    )


def mix_sources(
    docs_df: DataFrame,
    weights: Weights,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Build a mix with the same total word count as ``docs_df``, allocated to sources by weight.

    ``weights`` maps sources to weights; unlisted sources get 0. If it is a sequence, its values are
    assigned cyclically to sources in code point order, nulls last. Each source is capped at
    ``max_epochs`` epochs, and the excess is redistributed to the others. Each source's target is
    met to the nearest word.

    The result is deterministic for the same rows and ``seed``. Null is treated as a regular source.
    Null or blank texts have size 0 and are never sampled, and long texts span multiple blocks. Rows
    with a null ID are dropped, and the rest are deduplicated by ID, keeping the greatest text value.
    Empty input produces an empty mix. Other columns are only passed through to ``Mix.documents``.
    """
    docs_df = deduplicate_by_id(docs_df)
    word_count = (
        F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
        .cast("long")
        .alias("size")
    )
    sizes_df = materialize(
        docs_df.select("doc_id", F.col("source").cast("string"), word_count)
    )

    sources_df = _allocate_source_quotas(sizes_df, weights, max_epochs, block_words)
    block_count, source_count = sources_df.agg(
        F.zeroifnull(F.sum("blocks")), F.count("*")
    ).first()

    blocks_df = _build_blocks(sizes_df, sources_df, block_words, seed)
    schedule_df = _assign_slots(sources_df, block_count, source_count).join(
        blocks_df, ["source_id", "block"]
    )
    source_stats_df = sources_df.select("source", "source_size", "weight", "target")
    return Mix(
        docs_df,
        sizes_df,
        source_stats_df,
        materialize(schedule_df.drop("source_id", "block")),
    )
