"""Resumable per-app collectors and their ledgers of processed IDs.

Rerunning a collector with the same ``out_dir`` processes only the apps that are still pending.
``list_dir`` optionally points to a CSV app list to use instead of ``game_list``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcurve.operators import collection, payloads
from playcurve.operators.collection import ARRIVAL_ORDER, TASK_KEY
from playcurve.operators.stacking import stack
from playcurve.plans.app_list import read_apps_to_collect
from playcurve.plans.base import job, read_landed_payloads
from playcurve.schemas import (
    APP_DETAILS,
    APP_PLAYERS,
    APP_REVIEWS,
    APP_SOURCES,
    GAME_LIST,
    PROCESSED_IDS,
    RAW_PAYLOADS,
    STAGING_TABLES,
    TAG_KINDS,
    Table,
)
from playcurve.session import run_concurrently
from playcurve.sources.collector import (
    CollectionBatch,
    WriteAction,
    collect,
    csv_writes,
)
from playcurve.sources.ledger import (
    LEDGER,
    append_to_ledger,
    get_processed_ids,
    read_ledger_entries,
    read_ledger,
)
from playcurve.sources.run_folder import FROM_FOLDER, RunFolder, ledger_file_name
from playcurve.sources.store import Store
from playcurve.sources.tables import read_optional_table, read_table
from playcurve.sources.workspace import scratch_tables

# The CSV files have no lineage columns, so each collector also writes a table that includes them.
_LINEAGE_COLUMNS = {"run_month": "string", "appid": "bigint", "fetch_seq": "bigint"}
_LINK_COUNTS = {"genre_links": "bigint", "category_links": "bigint"}
COLLECTED_DETAILS = Table(
    "collected_details", _LINEAGE_COLUMNS | APP_DETAILS.fields | _LINK_COUNTS
)
COLLECTED_REVIEWS = Table("collected_reviews", _LINEAGE_COLUMNS | APP_REVIEWS.fields)
COLLECTED_PLAYERS = Table(
    "collected_players", _LINEAGE_COLUMNS | {"row_pos": "int"} | APP_PLAYERS.fields
)
_OUTPUTS_BY_SOURCE = {
    "details": (COLLECTED_DETAILS, payloads.details_rows),
    "reviews": (COLLECTED_REVIEWS, payloads.review_rows),
    "players": (COLLECTED_PLAYERS, payloads.player_rows),
}


def _collect_to_csv(
    source: str, data_dir: str, store: Store, list_dir: str | None
) -> DataFrame:
    spark, (table, extract_rows) = store.spark, _OUTPUTS_BY_SOURCE[source]
    raw_payloads = read_table(spark, data_dir, RAW_PAYLOADS)
    processed = RunFolder(spark, data_dir).ledger()
    with store.commit() as commit:

        def build_writes(batch: CollectionBatch) -> list[WriteAction]:
            lineage_write = partial(commit.append, table, extract_rows(batch.answers))
            return [*csv_writes(commit, batch.answers, [source]), lineage_write]

        collect(
            commit,
            raw_payloads,
            read_apps_to_collect(spark, data_dir, list_dir),
            processed,
            [source],
            build_writes,
        )
    return commit.read(table)


@job
def details_collect(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    list_dir: str | None = None,
) -> DataFrame:
    """Collect each run's details, tag links and tag dimensions as CSV; return the details."""
    return _collect_to_csv("details", data_dir, Store(spark, out_dir), list_dir)


@job
def reviews_collect(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    list_dir: str | None = None,
) -> DataFrame:
    """Collect each run's review totals as CSV, and return them."""
    return _collect_to_csv("reviews", data_dir, Store(spark, out_dir), list_dir)


@job
def players_collect(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    list_dir: str | None = None,
) -> DataFrame:
    """Collect each run's monthly player rows as CSV, and return them."""
    return _collect_to_csv("players", data_dir, Store(spark, out_dir), list_dir)


@job
def resume_run_folder(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    list_file: str | None = None,
    run_month: str = FROM_FOLDER,
) -> DataFrame:
    """Resume an interrupted run from its flat files and count appended records per file and ID.

    ``run_dir`` contains the run's CSV files and ledgers, plus ``game_list.csv`` unless
    ``list_file`` specifies the app list. Each listed app missing from a source's ledger is
    processed using its first valid payload in ``data_dir``, from any run. The original files are
    not modified; new records and ledger entries are committed atomically to the ``resumed``
    subfolder, which every reader of the run includes.
    """
    folder = RunFolder(spark, run_dir or data_dir, run_month, guess_run=True)
    app_list = RunFolder(spark, list_file) if list_file else folder
    run_columns = {"run_month": F.lit(folder.run_month)}
    with folder.resumed.commit() as commit, scratch_tables(spark) as save:
        dimensions = [kind.staged_dimension for kind in TAG_KINDS]
        reads = [
            partial(app_list.ids, [GAME_LIST], required=True, save=save),
            partial(folder.ids, dimensions, required=False, save=save),
            partial(save, folder.ledger_lines().withColumns(run_columns)),
        ]
        app_ids, tag_ids, processed = run_concurrently(spark, reads)

        def get_existing_tags(table: Table) -> DataFrame:
            dimension_ids = tag_ids.filter(F.col("file_name") == table.as_csv().name)
            return dimension_ids.withColumnRenamed("id", table.key[0]).withColumns(
                run_columns
            )

        def build_writes(batch: CollectionBatch) -> list[WriteAction]:
            new_rows = collection.build_staging_rows(
                batch.answers, APP_SOURCES, get_existing_tags
            )
            return [
                partial(commit.append, t.as_csv(), new_rows[t], ARRIVAL_ORDER)
                for t in new_rows
            ]

        raw_payloads = read_table(spark, data_dir, RAW_PAYLOADS).withColumns(
            run_columns
        )
        collect(
            commit,
            raw_payloads,
            app_ids.selectExpr("id AS appid"),
            processed,
            APP_SOURCES,
            build_writes,
        )

    files = [table.as_csv() for table in STAGING_TABLES]
    appended_ids = {
        file.name: commit.read(file).select(file.key[0]).toDF("id") for file in files
    }
    for source in APP_SOURCES:
        ledger_entries = read_ledger_entries(commit, source=source)
        appended_ids[ledger_file_name(source)] = ledger_entries.selectExpr(
            "appid AS id"
        )
    record_count = F.count("*").alias("appended_records")
    return stack(appended_ids, "file_name").groupBy("file_name", "id").agg(record_count)


@job
def pending_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the apps still to be fetched for each source and run."""
    ledger = read_optional_table(spark, data_dir, PROCESSED_IDS)
    return collection.find_pending_ids(read_table(spark, data_dir, GAME_LIST), ledger)


@job
def ledger_scan(
    spark: SparkSession, data_dir: str, run_month: str = FROM_FOLDER
) -> DataFrame:
    """List the distinct apps already processed for each source and run.

    Reads the ledgers that jobs wrote to ``data_dir``, the ``processed_ids`` table, and flat files
    such as ``processed_details.txt``, whose run is resolved as in ``staging_csv_load``. A missing
    ledger is treated as empty, and a non-integer line raises an error.
    """
    return get_processed_ids(
        RunFolder(spark, data_dir, run_month, guess_run=True).ledger()
    )


@job
def ledger_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record every app with a terminal response in the text ledgers and return all entries.

    New ledgers are seeded from ``processed_ids``; ``newly_marked`` flags entries not in that table.
    """
    seed_entries = read_optional_table(spark, data_dir, PROCESSED_IDS)
    completed_ids = get_processed_ids(
        collection.filter_terminal_responses(
            payloads.parse_and_classify(read_landed_payloads(spark, data_dir))
        )
    )
    with Store(spark, out_dir).commit() as commit:
        if not commit.holds(LEDGER):
            append_to_ledger(commit, seed_entries)
        append_to_ledger(
            commit, completed_ids.join(read_ledger(commit), TASK_KEY, "anti")
        )
    seed_ids = get_processed_ids(seed_entries).withColumn("newly_marked", F.lit(False))
    return (
        read_ledger(commit)
        .join(seed_ids, TASK_KEY, "left")
        .fillna({"newly_marked": True})
    )
