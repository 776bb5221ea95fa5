"""Jobs that move rows between the collectors' CSV files and the staging tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcurve.operators import csv_import
from playcurve.operators.compaction import drop_unchanged_rows
from playcurve.operators.core import detect_key_changes
from playcurve.operators.stacking import stack, sum_by_label, union_all
from playcurve.plans.base import job
from playcurve.schemas import (
    APP_DETAILS,
    APP_PLAYERS,
    APP_REVIEWS,
    GAME_LIST,
    PROCESSED_IDS,
    STAGING_TABLES,
    TAG_KINDS,
    Table,
)
from playcurve.session import run_concurrently
from playcurve.sources.run_folder import FROM_FOLDER, RunFolder
from playcurve.sources.runs import pending_runs, replace_run, list_run_months
from playcurve.sources.staging_store import (
    REJECTED_RECORDS,
    rewrite_staging_table,
    staging_reader,
    ingest_csv_run,
    ingest_tables,
)
from playcurve.sources.store import Snapshot, Store
from playcurve.sources.tables import input_table_reader, read_table
from playcurve.sources.workspace import scratch_tables

HISTORY_TABLES = (APP_DETAILS, APP_REVIEWS, APP_PLAYERS)
SNAPSHOT_TABLES = (*HISTORY_TABLES, PROCESSED_IDS)
DIMENSIONS = [kind.staged_dimension for kind in TAG_KINDS]


def imported(table: Table) -> Table:
    """Return the table definition for a CSV import, where ``load_seq`` holds ``record_seq``."""
    return Table(table.name, {"load_seq": "bigint", **table.columns}, table.key)


def _import_files(store: Store, folder: RunFolder, tables: Sequence[Table]) -> Snapshot:
    """Overwrite the tables and the quarantine table in a single pass over the records."""
    route_expr = f"if(reason IS NULL, table_name, '{REJECTED_RECORDS.name}')"
    with store.commit() as commit, scratch_tables(store.spark) as save:
        df = csv_import.validate_records(folder.records(tables, save), tables)
        df = df.withColumn("load_seq", F.col("record_seq"))
        commit.replace_routed(
            [*map(imported, tables), REJECTED_RECORDS], df, route_expr, "imported"
        )
    return commit


def _import_one(store: Store, data_dir: str, table: Table) -> DataFrame:
    snapshot = _import_files(
        store, RunFolder(store.spark, data_dir, guess_run=True), [table]
    )
    return snapshot.read(imported(table)).selectExpr(
        "load_seq AS record_seq", *table.fields
    )


@job
def staging_csv_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_month: str = FROM_FOLDER,
) -> DataFrame:
    """Load the seven CSV files into typed staging tables, quarantine bad records and count both.

    ``data_dir`` holds the raw CSV files, a collector's output, or the ``csv_records`` table.
    ``run_month`` defaults to the month in the folder name, falling back to the month in which
    the folder was last modified.
    """
    folder = RunFolder(spark, data_dir, run_month, guess_run=True)
    snapshot = _import_files(Store(spark, out_dir), folder, STAGING_TABLES)
    outcomes = [
        snapshot.read(REJECTED_RECORDS).selectExpr("table_name", "'rejected' AS fate")
    ]
    for table in STAGING_TABLES:
        null_count_expr = " + ".join(f"int({name} IS NULL)" for name in table.fields)
        labels = (f"'{table.name}' AS table_name", "'loaded' AS fate")
        df = snapshot.read(imported(table))
        outcomes.append(
            df.selectExpr(
                *labels, f"{table.key[0]} AS id", f"{null_count_expr} AS nulls"
            )
        )
    counts_by_id = (
        union_all(outcomes)
        .groupBy("table_name", "fate", "id")
        .agg(F.count("*").alias("n"), F.sum("nulls").alias("nulls"))
    )
    count_exprs = {
        "loaded_rows": "if(fate = 'loaded', n, 0)",
        "rejected_rows": "if(fate = 'rejected', n, 0)",
        "distinct_ids": "id IS NOT NULL",
        "null_fields": "nulls",
    }
    return sum_by_label(
        counts_by_id, [table.name for table in STAGING_TABLES], count_exprs
    )


@job
def csv_run_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    run_month: str = FROM_FOLDER,
) -> DataFrame:
    """Idempotently append one run's CSV files to staging and count new and changed keys.

    The staging tables in ``data_dir`` are copied to ``out_dir``, unless they are the same folder.
    The run is read from ``csv_dir`` (default: ``data_dir``). Raw CSV files require ``run_month``
    unless their folder is named after it. Rerunning appends nothing and returns the same counts.
    """
    store = Store(spark, out_dir)
    folder = RunFolder(spark, csv_dir or data_dir, run_month)
    ingest_tables(store, data_dir)
    commit = ingest_csv_run(store, folder)
    snapshot = store.snapshot()

    def get_key_changes(table: Table) -> DataFrame:
        run_paths = snapshot.paths(table.name, commit=commit)
        other_paths = [
            path for path in snapshot.paths(table.name) if path not in run_paths
        ]
        return detect_key_changes(
            table,
            *(snapshot.read_paths(table.by_run(), p) for p in (other_paths, run_paths)),
        )

    rejected_df = snapshot.read(REJECTED_RECORDS.by_run(), commit=commit)
    metric_dfs = [
        stack({table.name: get_key_changes(table) for table in STAGING_TABLES}),
        rejected_df.selectExpr("table_name", "1 AS rejected_rows"),
    ]
    count_exprs = {
        "rows_before": "rows - appended_rows",
        "appended_rows": "appended_rows",
        "rejected_rows": "rejected_rows",
        "rows_after": "rows",
        "new_keys": "is_new",
        "changed_keys": "is_changed",
    }
    return sum_by_label(
        union_all(metric_dfs), [table.name for table in STAGING_TABLES], count_exprs
    )


@job
def staging_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop staged rows that are unchanged from their key's previous row, and count them by run.

    The staging tables in ``data_dir`` are copied to ``out_dir``, unless they are the same folder.
    Compaction does not change the core tables as of any ``load_seq``.
    """
    store = Store(spark, out_dir)
    ingest_tables(store, data_dir)
    read_before = staging_reader(store.snapshot())
    with store.commit() as commit, scratch_tables(spark) as save:

        def compact_table(table: Table) -> None:
            rewrite_staging_table(
                commit, table, drop_unchanged_rows(read_before(table), table, save)
            )

        run_concurrently(
            spark, [partial(compact_table, table) for table in HISTORY_TABLES]
        )
    dfs_by_state = {
        state: stack(
            {t.name: read(t).select("run_month", "appid") for t in HISTORY_TABLES}
        )
        for state, read in {
            "before": read_before,
            "after": staging_reader(commit),
        }.items()
    }
    count_exprs = (
        "count_if(state = 'before') AS rows_before",
        "count_if(state = 'before') - count_if(state = 'after') AS rows_removed",
        "count_if(state = 'after') AS rows_after",
        "count(DISTINCT if(state = 'after', appid, NULL)) AS apps_after",
    )
    return (
        stack(dfs_by_state, "state")
        .groupBy("table_name", "run_month")
        .agg(*map(F.expr, count_exprs))
    )


@job
def details_csv_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the details CSV, preserving free-text fields, and return the typed rows."""
    return _import_one(Store(spark, out_dir), data_dir, APP_DETAILS)


@job
def players_csv_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the monthly player CSV as typed rows, handling values such as ``12.0`` and ``inf``."""
    return _import_one(Store(spark, out_dir), data_dir, APP_PLAYERS)


@job
def csv_id_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each id in the app list and the two dimension files."""
    ids = RunFolder(spark, data_dir).ids([GAME_LIST, *DIMENSIONS], required=True)
    return ids.groupBy("file_name", "id").agg(F.count("*").alias("occurrences"))


@job
def id_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the app ids to collect from the app list file, keeping duplicates.

    ``data_dir`` is a folder containing ``game_list.csv``, or any CSV with an ``appid`` column.
    """
    ids = RunFolder(spark, data_dir).ids([GAME_LIST], required=True)
    return ids.selectExpr("record_seq", "id AS appid")


@job
def existing_ids_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct tag ids in the dimension files, treating missing files as empty."""
    ids = RunFolder(spark, data_dir).ids(DIMENSIONS, required=False)
    tag_type_by_file = {
        kind.staged_dimension.as_csv().name: kind.name for kind in TAG_KINDS
    }
    return (
        ids.replace(tag_type_by_file)
        .selectExpr("file_name AS tag_type", "id AS tag_id")
        .distinct()
    )


@job
def staging_csv_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently append each run's staged details to one CSV folder and return its contents."""
    store = Store(spark, out_dir)
    table = APP_DETAILS.as_csv()
    is_appended = F.col("run_month").isin(
        store.snapshot().notes.get("appended_runs", [])
    )
    with pending_runs(read_table(spark, data_dir, APP_DETAILS), is_appended) as runs:
        for run_month, run_df in runs.items():
            with store.commit() as commit:
                commit.append(table, run_df, ["load_seq"])
                commit.notes.setdefault("appended_runs", []).append(run_month)
    return store.read(table)


@job
def run_month_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive staging and ledgers by run, overwrite the latest partitions and count rows by run."""
    store = Store(spark, out_dir)
    read = input_table_reader(spark, data_dir)

    def overwrite_latest_partition(table: Table) -> None:
        for run_month in list_run_months(read(table))[-1:]:
            replace_run(overwrite_commit, table, run_month, read(table))

    with store.commit() as archive_commit:
        writes = [
            partial(archive_commit.replace, t.by_run(), read(t))
            for t in SNAPSHOT_TABLES
        ]
        run_concurrently(spark, writes)
    with store.commit() as overwrite_commit:
        run_concurrently(
            spark,
            [partial(overwrite_latest_partition, table) for table in SNAPSHOT_TABLES],
        )
    archived_dfs = {
        t.name: overwrite_commit.read(t.by_run()).select("run_month", "appid")
        for t in SNAPSHOT_TABLES
    }
    return (
        stack(archived_dfs)
        .groupBy("table_name", "run_month")
        .agg(F.count("*").alias("row_count"), F.count_distinct("appid").alias("apps"))
    )
