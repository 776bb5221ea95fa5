"""File streams over landing folders and input tables, and an idempotent micro-batch sink."""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playcurve.operators.balance import estimate_size_bytes
from playcurve.schemas import Table
from playcurve.sources.store import Commit, Snapshot, Store
from playcurve.sources.tables import get_input_fingerprint, parquet_name, read_table

DEFAULT_BATCHES = 3
MAX_BATCH_BYTES = 256 << 30


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table: Table, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from a landing folder, up to ``max_files`` per batch."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def store_writer(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[Commit, DataFrame], object],
) -> DataStreamWriter:
    """Return a writer that runs ``process_batch`` on each micro-batch in a single store commit.

    Spark replays a batch if the query stopped before checkpointing it. The batch ID is committed
    atomically with the data, so a batch that was already applied is detected and skipped.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_key = f"{query_id}/{batch_id}"
        if store.snapshot().notes.get("last_batch") != batch_key:
            with store.commit() as commit:
                process_batch(commit, batch_df)
                commit.notes["last_batch"] = batch_key

    writer = stream_df.writeStream.option(
        "checkpointLocation", store.root / "_progress"
    )
    return writer.outputMode("update").foreachBatch(process_batch_once)


def read_table_stream(
    spark: SparkSession, data_dir: str, table: Table, max_bytes: int
) -> DataFrame:
    """Stream an input table's files in place, about ``max_bytes`` per batch."""
    source = Store(spark, data_dir)
    name = parquet_name(table)
    # Effectively disable the age limit so files moved in with old timestamps are still processed.
    reader = spark.readStream.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d")
    if source.root.is_file(name):
        # The file source accepts a folder or a glob pattern, but not a single file path.
        location = source.root / f"{{{name}}}"
    elif source.root.exists(name):
        location = source.root / name
    else:
        paths = source.snapshot().paths(table.name)
        folders = [path.removeprefix(source.root / "") for path in paths] or [name]
        reader = reader.option("basePath", source.root / folders[0].partition("/")[0])
        location = source.root / f"{{{','.join(folders)}}}"
    return reader.schema(table.ddl).parquet(location).select(*table.columns)


def _are_files_in_sequence(df: DataFrame, sequence_col: str) -> bool:
    """Return whether the files' sequence ranges are disjoint and strictly ordered by mtime."""
    by_file = df.groupBy("_metadata.file_path", "_metadata.file_modification_time")
    ranges_df = by_file.agg(
        F.min(sequence_col).alias("first"), F.max(sequence_col).alias("last")
    )
    lag_expr = "lag(struct(last, file_modification_time AS time)) OVER (ORDER BY first) AS before"
    is_out_of_order = "before.last >= first OR before.time >= file_modification_time"
    return ranges_df.selectExpr("*", lag_expr).filter(is_out_of_order).isEmpty()


def _check_file_not_rewritten(store: Store, source: Store, table: Table) -> None:
    """Raise if a single-file table was rewritten. Streams track files by path and would skip it."""
    if source.root.is_file(parquet_name(table)):
        fingerprint = get_input_fingerprint(source, table)
        fingerprint_path = f"_progress/input-{zlib.crc32(source.root.path.encode())}"
        if not store.root.exists(fingerprint_path):
            store.root.create_text(fingerprint_path, fingerprint)
        if store.root.read_text(fingerprint_path) != fingerprint:
            raise ValueError(
                f"{table.name} was rewritten; new rows must land in a folder of files"
            )


def process_new_files(
    store: Store,
    data_dir: str,
    table: Table,
    build_writer: Callable[[DataFrame, Store], DataStreamWriter],
    num_batches: int = DEFAULT_BATCHES,
    in_order: bool = False,
) -> Snapshot:
    """Run a streaming job over the unprocessed files of an input table.

    Files are read in place. Each batch takes whole files, oldest first, up to the table size
    divided by ``num_batches`` and capped at ``MAX_BATCH_BYTES``. If ``in_order`` is set and the
    files are not ordered by the table's first column, all unprocessed files form a single batch.
    """
    df = read_table(store.spark, data_dir, table)
    _check_file_not_rewritten(store, Store(store.spark, data_dir), table)
    max_bytes = min(estimate_size_bytes(df) // num_batches + 1, MAX_BATCH_BYTES)
    if in_order and not _are_files_in_sequence(df, df.columns[0]):
        max_bytes = 2**62
    stream_df = read_table_stream(store.spark, data_dir, table, max_bytes)
    build_writer(stream_df, store).trigger(availableNow=True).start().awaitTermination()
    return store.snapshot()
