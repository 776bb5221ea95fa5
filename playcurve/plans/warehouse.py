"""Jobs that build and maintain the core tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcurve.operators import history, integrity
from playcurve.operators.balance import estimate_size_bytes
from playcurve.operators.core import (
    Core,
    StagedCore,
    has_valid_key,
    get_latest_monthly_records,
    get_rejects_table,
)
from playcurve.operators.stacking import stack, sum_by_label
from playcurve.plans.base import job, open_core, derive_core_from_staging
from playcurve.schemas import (
    APP_COMBINED_DETAILS,
    APP_DETAILS,
    APP_PLAYERS,
    CORE_TABLES,
    GAME_LIST,
    PLAYER_METRICS,
    CORE_TO_STAGING,
    STAGING_TABLES,
    TAG_KINDS,
    Table,
    TableReader,
    TagKind,
)
from playcurve.session import run_concurrently
from playcurve.sources import layout
from playcurve.sources.runs import pending_runs, replace_run, require_run_month
from playcurve.sources.store import PINNED_VERSION, Commit, Store, empty_table
from playcurve.sources.tables import check_schemas, input_table_reader, read_table
from playcurve.sources.upsert import UpsertTable
from playcurve.sources.workspace import scratch_tables

STAGED_BYTES_PER_BUCKET = 1 << 30
MAX_BUCKETS = 100_000

MERGED_MONTHS = UpsertTable(
    Table(
        "merged_player_metrics",
        {
            **PLAYER_METRICS.columns,
            "first_run": "string",
            "last_run": "string",
            "revisions": "bigint",
        },
        PLAYER_METRICS.key,
    )
)
UNMERGED_ROWS = Table("unmerged_player_rows", APP_PLAYERS.columns)
APP_VERSIONS = Table(
    "app_versions",
    {"appid": "bigint", "valid_from": "string", "valid_to": "string"}
    | {name: APP_DETAILS.columns[name] for name in history.VERSIONED_COLUMNS},
)


def _bucket_count(players_df: DataFrame) -> int:
    """Choose a bucket count by data size, at least one per core as scans run a task per bucket."""
    parallelism = players_df.sparkSession.sparkContext.defaultParallelism
    return min(
        max(estimate_size_bytes(players_df) // STAGED_BYTES_PER_BUCKET, parallelism),
        MAX_BUCKETS,
    )


def with_app_buckets(table: Table, buckets: int) -> Table:
    """Return the core table definition bucketed by ``appid``; dimensions are left unchanged."""
    return replace(table, buckets=buckets) if "appid" in table.key else table


def write_tables(
    commit: Commit, core: StagedCore, tables: Iterable[Table], buckets: int = 0
) -> None:
    """Write each core table and its rejected rows in a single pass."""

    def write_table(table: Table) -> None:
        target_table = with_app_buckets(table, buckets)
        commit.replace_screened(
            target_table,
            get_rejects_table(table),
            core.screened(table, target_table.buckets),
        )

    run_concurrently(commit.spark, [partial(write_table, table) for table in tables])


def write_core(commit: Commit, read_staging: TableReader, buckets: int = 0) -> None:
    """Write all six core tables, raising before they are published if a key constraint fails.

    Tables are bucketed by ``appid`` so that key validation and readers can join or group the facts
    by app without a shuffle. If ``buckets`` is 0, the count is derived from the data size.
    """
    buckets = buckets or _bucket_count(read_staging(APP_PLAYERS))
    write_tables(commit, StagedCore(read_staging), CORE_TABLES, buckets)
    integrity.validate_core_keys(commit.read)


def _count_by_table(**readers: TableReader) -> DataFrame:
    """Return row counts per core table, with one column for each reader."""
    dfs_by_reader = {
        name: stack({table.name: read(table).select() for table in CORE_TABLES})
        for name, read in readers.items()
    }
    count_exprs = {name: f"reader = '{name}'" for name in readers}
    return sum_by_label(
        stack(dfs_by_reader, "reader"),
        [table.name for table in CORE_TABLES],
        count_exprs,
    )


@job
def build_core(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and validate the six core tables as one snapshot, and reconcile counts with staging."""
    check_schemas(spark, data_dir, STAGING_TABLES)
    read_staging = input_table_reader(spark, data_dir)
    with Store(spark, out_dir).commit() as commit:
        write_core(commit, read_staging)
    rejects = {table: commit.read(get_rejects_table(table)) for table in CORE_TABLES}
    return _count_by_table(
        staged_rows=lambda table: read_staging(CORE_TO_STAGING[table]),
        invalid_rows=lambda table: rejects[table].filter("reason = 'invalid_key'"),
        orphan_rows=lambda table: rejects[table].filter("reason <> 'invalid_key'"),
        core_rows=commit.read,
    ).selectExpr(
        "table_name",
        "staged_rows",
        "invalid_rows",
        "staged_rows - invalid_rows - orphan_rows - core_rows AS duplicate_rows",
        "orphan_rows",
        "core_rows",
    )


def _load_core_tables(store: Store, data_dir: str, tables: Iterable[Table]) -> Core:
    with store.commit() as commit:
        write_tables(commit, derive_core_from_staging(store.spark, data_dir), tables)
    return Core(commit.read)


@job
def app_combined_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the core app table from each app's latest details and latest review totals."""
    return _load_core_tables(
        Store(spark, out_dir), data_dir, [APP_COMBINED_DETAILS]
    ).apps


@job
def player_metrics_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the core fact table from the latest loaded record per known app and valid month."""
    return _load_core_tables(Store(spark, out_dir), data_dir, [PLAYER_METRICS]).facts


@job
def core_tag_tables_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build both tag dimensions and their link tables, and return the links with descriptions."""
    tables = [table for kind in TAG_KINDS for table in (kind.dimension, kind.links)]
    core = _load_core_tables(Store(spark, out_dir), data_dir, tables)
    columns = ("appid", "tag_id", "description")
    links = {kind.name: core.tags(kind).toDF(*columns) for kind in TAG_KINDS}
    return stack(links, "tag_type")


def merge_run(store: Store, run_month: str, players_df: DataFrame) -> None:
    """Upsert one run's staged player rows into the stored monthly table.

    Runs must be merged in order. The latest run can be merged again, e.g. after being resumed: it
    is compared with the snapshot from before that run, so revisions are not double-counted.
    """
    run_df = players_df.filter(F.col("run_month") == run_month)
    with store.commit() as commit:
        latest_run = commit.notes.get("latest_run", "")
        if run_month < latest_run:
            raise ValueError(f"cannot merge run {run_month} after run {latest_run}")
        if run_month > latest_run:
            commit.notes.update(
                {"latest_run": run_month, PINNED_VERSION: commit.version - 1}
            )
        base_snapshot = store.snapshot(commit.notes[PINNED_VERSION])
        existing_df = MERGED_MONTHS.read_apps(base_snapshot, needed_by=run_df)
        merged_df = history.merge_monthly_state(
            existing_df, get_latest_monthly_records(run_df), run_month
        )
        invalid_df = run_df.filter(~has_valid_key(APP_PLAYERS))
        writes = [
            partial(MERGED_MONTHS.upsert, commit, merged_df),
            partial(replace_run, commit, UNMERGED_ROWS, run_month, invalid_df),
        ]
        run_concurrently(store.spark, writes)


@job
def player_metrics_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each new run into the monthly table, counting revisions per app and month."""
    store = Store(spark, out_dir)
    players_df = read_table(spark, data_dir, APP_PLAYERS)
    is_merged = F.col("run_month") < store.snapshot().notes.get("latest_run", "")
    with pending_runs(players_df, is_merged) as runs:
        for run_month, run_df in runs.items():
            merge_run(store, run_month, run_df)
    return MERGED_MONTHS.read(store.snapshot())


@job
def app_change_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each app's name, price and release status."""
    versions = history.app_versions(
        require_run_month(read_table(spark, data_dir, APP_DETAILS))
    )
    return Store(spark, out_dir).save(APP_VERSIONS, versions)


def delete_apps(store: Store, appids: DataFrame) -> None:
    """Atomically delete apps from the stored core tables, cascading to their facts and links."""

    def rewrite_table(table: Table, df: DataFrame) -> None:
        if buckets := commit.buckets(table):
            df = df.repartition(buckets, "appid")
        commit.replace_routed(
            [with_app_buckets(table, buckets)], df, f"'{table.name}'", table.name
        )

    with store.commit() as commit, scratch_tables(store.spark) as save:
        remaining_dfs = integrity.cascade_delete(
            commit.read, save(appids.select("appid").distinct())
        )
        run_concurrently(
            store.spark,
            [partial(rewrite_table, *item) for item in remaining_dfs.items()],
        )
        integrity.validate_core_keys(commit.read, primary_keys=False)


@job
def cascade_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cascade-delete apps that are no longer in the app list, and count deleted rows per table.

    Operates on the core tables in ``out_dir``, building them from staging first if any is missing.
    """
    store = Store(spark, out_dir)
    read = input_table_reader(spark, data_dir)
    if not all(map(store.snapshot().holds, CORE_TABLES)):
        with store.commit() as commit:
            write_core(commit, read)
    snapshot_before = store.snapshot()
    listed_appids = read(GAME_LIST).select("appid").distinct()
    delete_apps(
        store,
        snapshot_before.read(APP_COMBINED_DETAILS).join(listed_appids, "appid", "anti"),
    )
    return _count_by_table(
        rows_before=snapshot_before.read, rows_after=store.snapshot().read
    ).selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
    )


def deletion_log_table(kind: TagKind) -> Table:
    """Return the audit table that records tag usage at the time unused tags were pruned."""
    usage_columns = {"linked_apps": "bigint", "blocked": "boolean"}
    return Table(f"{kind.name}_deletions", {**kind.dimension.columns, **usage_columns})


@job
def restrict_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete unreferenced tags from both tag dimensions, and report each tag's usage.

    Operates on the core tables in ``out_dir`` if they exist, otherwise derives them from staging.
    """
    store = Store(spark, out_dir)
    snapshot = store.snapshot()
    core_exists = all(snapshot.holds(kind.links) for kind in TAG_KINDS)
    core = (
        Core(snapshot.read)
        if core_exists
        else derive_core_from_staging(spark, data_dir)
    )

    def prune_unused_tags(kind: TagKind) -> DataFrame:
        log_table = deletion_log_table(kind)
        commit.replace(
            log_table,
            integrity.count_tag_usage(core.dimension(kind), core.links(kind), kind),
        )
        usage_df = commit.read(log_table)
        per_tag_requests = usage_df.selectExpr(
            f"{kind.id_column} AS request_id", kind.id_column
        )
        commit.replace(
            kind.dimension, integrity.restrict_delete(usage_df, per_tag_requests, kind)
        )
        return usage_df.withColumnRenamed(kind.id_column, "tag_id")

    with store.commit() as commit:
        usage_dfs = run_concurrently(
            spark, [partial(prune_unused_tags, kind) for kind in TAG_KINDS]
        )
    return stack(
        {kind.name: usage_df for kind, usage_df in zip(TAG_KINDS, usage_dfs)},
        "tag_type",
    )


@job
def clustered_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shards: int = layout.DEFAULT_SHARDS,
) -> DataFrame:
    """Write facts and links in a clustered layout for efficient lookups.

    Returns the results of two lookups: the app with the longest history, and the latest month.
    """
    with Store(spark, out_dir).commit() as commit:
        layout.write_layout(commit, open_core(spark, data_dir), shards)
    facts = commit.read(layout.BY_APP[PLAYER_METRICS])
    app_stats = facts.groupBy("appid").agg(
        F.count("*").alias("n"), F.max("month").alias("month")
    )
    appid, latest_month = app_stats.selectExpr(
        "min(struct(-n, appid)).appid", "max(month)"
    ).first()
    if appid is None:
        return stack({"app": empty_table(spark, PLAYER_METRICS)}, "lookup")
    lookups = {
        "app": layout.read_app_rows(commit, PLAYER_METRICS, appid),
        "month": layout.read_month_facts(commit, latest_month),
    }
    return stack(lookups, "lookup")
