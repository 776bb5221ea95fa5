"""Resumable end-to-end jobs that build core and dashboard tables from staged, CSV and landed data.

A warehouse consists of three stores under one folder: ``staging``, ``core`` and ``dashboard``.
Each stage is a single commit, and the last two record a fingerprint of their inputs. An interrupted
job therefore resumes at the first stale stage, and nothing is rebuilt if the inputs are unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from playcurve.operators import curves, profiles
from playcurve.operators.core import Core
from playcurve.plans.app_list import read_apps_to_collect
from playcurve.plans.base import job
from playcurve.plans.warehouse import write_core
from playcurve.schemas import (
    APP_DETAILS,
    APP_SOURCES,
    CORE_TABLES,
    PLAYER_METRICS,
    RAW_PAYLOADS,
    STAGING_TABLES,
    Table,
)
from playcurve.session import run_concurrently
from playcurve.sources.collector import (
    CollectionBatch,
    WriteAction,
    collect,
    staging_writes,
)
from playcurve.sources.run_folder import FROM_FOLDER, RunFolder
from playcurve.sources.staging_store import (
    staging_reader,
    ingest_csv_run,
    ingest_tables,
)
from playcurve.sources.store import Commit, Snapshot, Store
from playcurve.sources.tables import read_table
from playcurve.sources.workspace import output_folder

CHARTS = (curves.OVERALL, curves.BY_GENRE, curves.BY_PRICE, curves.BY_MODEL)
RETENTION_CURVES = Table(
    "retention_curves",
    {
        "chart": "string",
        "series": "string",
        curves.AGE: "int",
        "avg_players": "double",
        "games_sampled": "bigint",
    },
)
REVIEW_SCATTER = Table(
    "review_scatter",
    {
        "appid": "bigint",
        "name": "string",
        "review_ratio": "double",
        "lifetime_peak_players": "int",
    },
)


def collect_into_staging(
    staging: Store, payload_dir: str, list_dir: str | None
) -> None:
    """Load payloads into staging for listed apps that no ledger records as processed."""
    spark = staging.spark
    raw_payloads = read_table(spark, payload_dir, RAW_PAYLOADS)
    run_folder = RunFolder(spark, payload_dir)
    game_list = read_apps_to_collect(spark, payload_dir, list_dir)
    with staging.commit() as commit:

        def build_writes(batch: CollectionBatch) -> list[WriteAction]:
            return staging_writes(commit, batch.answers)

        collect(
            commit,
            raw_payloads,
            game_list,
            run_folder.ledger(),
            APP_SOURCES,
            build_writes,
        )


def write_dashboard(commit: Commit, stored_core: Snapshot) -> None:
    core = Core(stored_core.read)
    points = curves.compute_cohort_curves(core, CHARTS).toDF(*RETENTION_CURVES.columns)
    writes = [
        partial(commit.replace, RETENTION_CURVES, points),
        partial(commit.replace, REVIEW_SCATTER, profiles.review_peak_points(core)),
    ]
    run_concurrently(commit.spark, writes)


def _rebuild_if_stale(
    store: Store,
    upstream: Store,
    inputs: Iterable[Table],
    build: Callable[[Commit, Snapshot], None],
    force: bool = False,
) -> None:
    source = upstream.snapshot()
    fingerprint = source.fingerprint(inputs)
    if force or store.snapshot().notes.get("built_from") != fingerprint:
        with store.commit() as commit:
            build(commit, source)
            commit.notes["built_from"] = fingerprint


def update_core(core: Store, staging: Store, buckets: int = 0) -> None:
    """Rebuild and validate core if staging has changed or a different bucket count is requested."""

    def build(commit: Commit, source: Snapshot) -> None:
        write_core(commit, cache(staging_reader(source)), buckets)

    needs_rebucketing = buckets not in (0, core.snapshot().buckets(PLAYER_METRICS))
    _rebuild_if_stale(core, staging, STAGING_TABLES, build, needs_rebucketing)


@job
def monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    list_dir: str | None = None,
) -> DataFrame:
    """Load new responses into staging, rebuild core, and return data for the four retention charts.

    Staging tables in ``data_dir`` that have changed since the last refresh are re-ingested.
    ``list_dir`` optionally points to a CSV app list to use instead of ``game_list``.
    """
    root = output_folder(spark, out_dir)
    staging = Store(spark, f"{root}/staging")
    core = Store(spark, f"{root}/core")
    dashboard = Store(spark, f"{root}/dashboard")
    ingest_tables(staging, data_dir)
    collect_into_staging(staging, data_dir, list_dir)
    update_core(core, staging)
    _rebuild_if_stale(dashboard, core, CORE_TABLES, write_dashboard)
    return dashboard.read(RETENTION_CURVES)


@job
def warehouse_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    payload_dir: str | None = None,
    list_dir: str | None = None,
    run_month: str = FROM_FOLDER,
) -> DataFrame:
    """Backfill core from staged runs, a CSV run and landed responses, and summarize each app.

    ``data_dir`` contains the staging tables and is the default for ``csv_dir`` and ``payload_dir``.
    The logical load order is always staged rows, then CSV rows, then collected rows, regardless of
    which call ingested them. ``run_month`` applies to the CSV run. The resulting warehouse in
    ``out_dir`` can be used by ``monthly_refresh`` and ``publish_layers``.
    """
    root = output_folder(spark, out_dir)
    csv_run = RunFolder(spark, csv_dir or data_dir, run_month)
    staging = Store(spark, f"{root}/staging")
    core = Store(spark, f"{root}/core")
    ingest_tables(staging, data_dir)
    ingest_csv_run(staging, csv_run, backfill=True)
    collect_into_staging(staging, payload_dir or data_dir, list_dir)
    update_core(core, staging)
    details = staging_reader(staging.snapshot())(APP_DETAILS)
    return profiles.app_inventory(Core(core.snapshot().read), details)
