"""The staging store: seven tables, partitioned by run and shared by all jobs that append to them.

Besides collected rows, it holds *parts*, each mirroring one input: a copied table or a CSV run.
The store records each part's input fingerprint, so ingestion is idempotent: a part is rewritten
only if its input has changed.

``load_seq`` is divided into three reserved ranges: copied rows, backfilled CSV runs and all later
rows. This preserves their relative order regardless of ingestion order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcurve.operators import csv_import
from playcurve.operators.balance import ensure_min_parallelism
from playcurve.operators.collection import allocate_sequence_numbers
from playcurve.operators.stacking import union_all
from playcurve.schemas import (
    CSV_RECORDS,
    PROCESSED_IDS,
    STAGING_TABLES,
    Table,
    TableReader,
)
from playcurve.session import run_concurrently
from playcurve.sources.ledger import LEDGER, append_to_ledger
from playcurve.sources.run_folder import RunFolder
from playcurve.sources.runs import require_run_month
from playcurve.sources.store import Commit, Snapshot, Store
from playcurve.sources.tables import (
    check_schemas,
    get_input_fingerprint,
    input_table_reader,
    parquet_name,
    read_optional_table,
)
from playcurve.sources.workspace import scratch_tables

REJECTED_RECORDS = Table(
    "rejected_records",
    {**CSV_RECORDS.columns, "table_name": "string", "reason": "string"},
)


def staging_reader(snapshot: Snapshot, **partition_filters: str) -> TableReader:
    """Return a reader for the stored staging tables, optionally filtered by ``commit`` or run."""
    return lambda table: snapshot.read(table.by_run(), **partition_filters).select(
        *table.columns
    )


def _drop_part(commit: Commit, part_name: str, tables: Sequence[Table]) -> None:
    """Delete a part's rows by partition, or by ``load_seq`` range if the table was rewritten."""
    if part := commit.notes["parts"].pop(part_name, None):
        for table in tables:
            commit.clear(table, commit=part["commit"])
            if table.name in commit.notes.get("rewritten", {}):
                remaining_rows = commit.read(table).filter(
                    ~F.col("load_seq").between(*part["load_seqs"])
                )
                commit.clear(table)
                commit.append(table, remaining_rows)


def _mark_rewritten(commit: Commit, tables: Sequence[Table]) -> None:
    """Record that the tables' parts are no longer stored in separate partitions."""
    commit.notes.setdefault("rewritten", {}).update(
        {table.name: True for table in tables}
    )


def rewrite_staging_table(commit: Commit, table: Table, rows: DataFrame) -> None:
    """Overwrite a staging table with rows that retain their original ``load_seq``."""
    commit.clear(table.by_run())
    commit.append(table.by_run(), require_run_month(rows))
    _mark_rewritten(commit, [table])


def _check_load_seq_ranges(commit: Commit, copied: Sequence[DataFrame]) -> None:
    """Reserve ``load_seq`` ranges above the first copy; reject later copies that exceed their range."""
    seq_dfs = [rows.select("load_seq") for rows in copied if "load_seq" in rows.columns]
    max_seq = max(
        (seq_dfs and union_all(seq_dfs).agg(F.max("load_seq")).first()[0]) or 0, 0
    )
    if "last_copied_seq" not in commit.notes:
        max_seq = max(max_seq, commit.notes.get("next_load_seq", 0))
        range_size = (2**63 - 1 - max_seq) // 4
        commit.notes["last_copied_seq"] = max_seq + range_size
        commit.notes["next_backfill_seq"] = max_seq + range_size + 1
        commit.notes["next_load_seq"] = max_seq + 2 * range_size + 1
    elif max_seq > commit.notes["last_copied_seq"]:
        raise ValueError(
            f"load_seq {max_seq} would follow collected rows; use a new out_dir"
        )


def _prepare_for_appends(store: Store) -> None:
    """Prepare staging tables written by another job for appends, partitioning by run if needed."""
    with store.commit() as commit:
        for table in (*STAGING_TABLES, REJECTED_RECORDS):
            if not commit.has_layout(table.by_run()):
                rows = commit.read(table)
                commit.clear(table)
                commit.append(table.by_run(), require_run_month(rows))
        _check_load_seq_ranges(commit, [commit.read(table) for table in STAGING_TABLES])


def ingest_tables(store: Store, data_dir: str) -> None:
    """Copy new or changed staging tables and ledgers into the store.

    If ``data_dir`` is the store itself, there is nothing to copy.
    """
    spark, notes = store.spark, store.snapshot().notes
    source = Store(spark, data_dir)
    read_table = input_table_reader(spark, data_dir)
    has_files = any(source.root.exists(parquet_name(table)) for table in STAGING_TABLES)
    if (
        source.root.path == store.root.path
        and store.snapshot().version
        and not has_files
    ):
        if "last_copied_seq" not in notes:
            _prepare_for_appends(store)
        return
    fingerprints = {
        table: get_input_fingerprint(source, table)
        for table in (*STAGING_TABLES, PROCESSED_IDS)
    }
    stored_fingerprints = {
        name: part["state"] for name, part in notes.get("parts", {}).items()
    }
    changed = [
        table
        for table in fingerprints
        if stored_fingerprints.get(table.name) != fingerprints[table]
    ]
    changed_staging = [table for table in changed if table in STAGING_TABLES]

    def copy_table(table: Table) -> None:
        if table is PROCESSED_IDS:
            _drop_part(commit, table.name, [LEDGER])
            append_to_ledger(commit, read_optional_table(spark, data_dir, table))
        else:
            _drop_part(commit, table.name, [table.by_run()])
            commit.append(table.by_run(), require_run_month(read_table(table)))

    if changed:
        check_schemas(spark, data_dir, changed_staging)
        with store.commit() as commit:
            parts = commit.notes.setdefault("parts", {})
            check_ranges = partial(
                _check_load_seq_ranges,
                commit,
                [read_table(table) for table in changed_staging],
            )
            run_concurrently(
                spark,
                [check_ranges, *(partial(copy_table, table) for table in changed)],
            )
            seq_range = [-(2**63), commit.notes["last_copied_seq"]]
            for table in changed:
                parts[table.name] = {
                    "state": fingerprints[table],
                    "commit": commit.id,
                    "load_seqs": seq_range,
                }
            source_parts = source.snapshot().notes.get("parts", {})
            if csv_runs := source_parts.keys() - {table.name for table in fingerprints}:
                parts.update({name: source_parts[name] for name in csv_runs})
                _mark_rewritten(
                    commit,
                    [table for table in changed_staging if "load_seq" in table.columns],
                )


def ingest_csv_run(store: Store, folder: RunFolder, backfill: bool = False) -> str:
    """Append a CSV run and quarantine invalid records; return the id of the commit that holds them.

    New rows are sequenced after all stored rows or, with ``backfill``, after all but the collected
    rows. An already ingested run is skipped, unless its files have changed, in which case it is replaced.
    """
    part_name = " ".join(folder.runs(STAGING_TABLES))
    fingerprint = folder.state(STAGING_TABLES)
    parts = store.snapshot().notes.get("parts", {})
    if parts.get(part_name, {}).get("state") == fingerprint:
        return parts[part_name]["commit"]
    runs = set(part_name.split())
    counter_key = "next_backfill_seq" if backfill else "next_load_seq"
    overlapping_parts = [name for name in parts if runs & set(name.split())]
    if partial_overlaps := [
        name for name in overlapping_parts if not runs >= set(name.split())
    ]:
        raise ValueError(
            f"runs {partial_overlaps[0]} were appended together and must be replaced together"
        )

    tables = [table.by_run() for table in (*STAGING_TABLES, REJECTED_RECORDS)]
    with store.commit() as commit, scratch_tables(store.spark) as save:
        commit.notes["parts"] = parts
        for name in overlapping_parts:
            _drop_part(commit, name, tables)
        records = ensure_min_parallelism(
            folder.records(STAGING_TABLES, save), "record_seq"
        )
        target_table = F.expr(
            f"if(reason IS NULL, table_name, '{REJECTED_RECORDS.name}')"
        )
        rows = csv_import.validate_records(records, STAGING_TABLES).withColumn(
            "target", target_table
        )
        rows = save(rows, partition_by="target")

        rows = rows.withColumns({"fetch_seq": F.col("record_seq"), "row_pos": F.lit(0)})
        first_seq = commit.notes[counter_key]
        add_load_seq, commit.notes[counter_key] = allocate_sequence_numbers(
            rows, "1", first_seq
        )
        rows_by_table = {
            table: add_load_seq(rows.filter(F.col("target") == table.name))
            for table in tables
        }
        run_concurrently(
            store.spark,
            [partial(commit.append, *item) for item in rows_by_table.items()],
        )
        seq_range = [first_seq, commit.notes[counter_key] - 1]
        parts[part_name] = {
            "state": fingerprint,
            "commit": commit.id,
            "load_seqs": seq_range,
        }
    return commit.id
