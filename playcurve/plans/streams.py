"""Jobs that incrementally update each streaming table from ``data_dir`` and return its state.

When rerun with the same ``out_dir``, a job reads only the files added since its previous run.
For continuous processing, pass a stream from ``read_landing_stream`` to the same writers instead.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playcurve.operators.curves import AGE, BY_GENRE
from playcurve.plans.base import job, open_core
from playcurve.schemas import APP_PLAYERS, GAME_LIST, PROCESSED_IDS, RAW_PAYLOADS
from playcurve.sources.store import Store
from playcurve.sources.tables import read_optional_table, read_table
from playcurve.streaming import ingest, payload_state
from playcurve.streaming.micro_batches import DEFAULT_BATCHES, process_new_files
from playcurve.streaming.player_totals import (
    GENRE_TOTALS,
    MONTHLY_TOTALS,
    RunningTotals,
)


@job
def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream responses into staging, deduplicated by app and run, and count them by outcome."""
    writer = partial(
        ingest.ingest_writer,
        game_list=read_table(spark, data_dir, GAME_LIST),
        processed=read_optional_table(spark, data_dir, PROCESSED_IDS),
    )
    snapshot = process_new_files(
        Store(spark, out_dir), data_dir, RAW_PAYLOADS, writer, batches, in_order=True
    )
    return ingest.ingest_report(snapshot)


@job
def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain hourly counts of requests, timeouts, throttling and errors per source."""
    writer = payload_state.fetch_health_writer
    snapshot = process_new_files(
        Store(spark, out_dir), data_dir, RAW_PAYLOADS, writer, batches
    )
    return payload_state.FETCH_HEALTH.read(snapshot)


@job
def stream_retry_backlog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the retry backlog of apps whose fetch attempts have all failed."""
    writer = payload_state.fetch_attempts_writer
    snapshot = process_new_files(
        Store(spark, out_dir), data_dir, RAW_PAYLOADS, writer, batches
    )
    return payload_state.retry_backlog(
        snapshot, read_optional_table(spark, data_dir, PROCESSED_IDS)
    )


@job
def stream_app_combined_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the core app table from details and reviews that arrive independently."""
    writer = payload_state.current_apps_writer
    snapshot = process_new_files(
        Store(spark, out_dir), data_dir, RAW_PAYLOADS, writer, batches
    )
    return payload_state.CURRENT_APPS.read(snapshot)


def _player_totals(
    store: Store, data_dir: str, totals: RunningTotals, batches: int
) -> DataFrame:
    writer = partial(totals.writer, core=open_core(store.spark, data_dir))
    return totals.read(process_new_files(store, data_dir, APP_PLAYERS, writer, batches))


@job
def stream_platform_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the monthly platform totals from new and revised player rows."""
    totals = _player_totals(Store(spark, out_dir), data_dir, MONTHLY_TOTALS, batches)
    return totals.selectExpr("month", "total_players", "games AS active_games")


@job
def stream_lifecycle_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the genre lifecycle curves from new and revised player rows."""
    totals = _player_totals(Store(spark, out_dir), data_dir, GENRE_TOTALS, batches)
    points = totals.filter(f"games >= {BY_GENRE.min_games}")
    return points.selectExpr(
        "segment AS genre", AGE, "avg_players", "games AS games_sampled"
    )
