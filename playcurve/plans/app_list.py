"""Jobs that build the app list from raw catalogue pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcurve.operators import catalog
from playcurve.plans.base import job
from playcurve.schemas import GAME_LIST, RAW_PAYLOADS, Table
from playcurve.session import run_concurrently
from playcurve.sources.run_folder import RunFolder
from playcurve.sources.runs import list_run_months
from playcurve.sources.store import Commit, Store
from playcurve.sources.tables import read_table
from playcurve.sources.workspace import materialize, scratch_tables

APP_LIST = GAME_LIST.as_csv()
RUN_APP_LISTS = APP_LIST.by_run()
REJECTED_PAGES = Table("unusable_pages", {**RAW_PAYLOADS.columns, "reason": "string"})


def read_apps_to_collect(
    spark: SparkSession, data_dir: str, list_dir: str | None = None
) -> DataFrame:
    """Read the apps to collect from ``list_dir`` if given, otherwise from ``game_list``.

    ``list_dir`` is a CSV file with an ``appid`` column, a directory containing ``game_list.csv``,
    or the output of a job in this module.
    """
    if list_dir:
        return (
            RunFolder(spark, list_dir)
            .ids([GAME_LIST], required=True)
            .selectExpr("id AS appid")
        )
    return read_table(spark, data_dir, GAME_LIST)


def _read_catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.parse_pages(read_table(spark, data_dir, RAW_PAYLOADS))


def _write_sorted(commit: Commit, table: Table, apps: DataFrame) -> None:
    """Write apps sorted by ``appid``, both within each file and across files in filename order."""
    commit.replace(
        table, apps.repartitionByRange(*table.partition_by, "appid"), ["appid"]
    )


@job
def catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each catalogue page's size and cursor, to check whether pagination completed."""
    return catalog.summarize_pages(_read_catalog_pages(spark, data_dir))


@job
def catalog_app_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every catalogue entry that has an id, with its page and position."""
    return catalog.app_entries(_read_catalog_pages(spark, data_dir))


@job
def catalog_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate catalogue entries by ``appid`` across all runs, keeping the latest name."""
    return catalog.get_latest_names(catalog_app_rows(spark, data_dir), "appid")


@job
def catalog_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated app list as CSV sorted by id, and return the written rows."""
    with Store(spark, out_dir).commit() as commit:
        _write_sorted(commit, APP_LIST, catalog_dedup(spark, data_dir))
    return commit.read(APP_LIST).fillna({"name": ""})


@job
def catalog_collect(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each run's app list as CSV sorted by id, and quarantine the rejected pages."""
    with Store(spark, out_dir).commit() as commit, scratch_tables(spark) as save:
        rejected_body = F.expr("if(reason IS NULL, NULL, body)")
        pages = save(
            _read_catalog_pages(spark, data_dir).withColumn("body", rejected_body)
        )
        app_lists = catalog.get_latest_names(
            catalog.app_entries(pages), "run_month", "appid"
        )
        if commit.holds(RUN_APP_LISTS):
            for run_month in list_run_months(pages):
                commit.clear(RUN_APP_LISTS, run_month=run_month)
        writes = [
            partial(_write_sorted, commit, RUN_APP_LISTS, app_lists),
            partial(commit.replace, REJECTED_PAGES, pages.filter("reason IS NOT NULL")),
        ]
        run_concurrently(spark, writes)
    return (
        commit.written(RUN_APP_LISTS)
        .select("run_month", "appid", "name")
        .fillna({"name": ""})
    )


@job
def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the apps added, renamed or removed in each run, compared with the previous run.

    If ``walks_complete`` is false, an app may appear added or removed only because a page failed.
    """
    pages = materialize(_read_catalog_pages(spark, data_dir).drop("body"))
    app_lists = materialize(
        catalog.get_latest_names(catalog.app_entries(pages), "run_month", "appid")
    )
    return catalog.diff_app_lists(
        app_lists,
        list_run_months(app_lists),
        list_run_months(catalog.find_complete_runs(pages)),
    )
