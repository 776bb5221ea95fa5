"""State tables maintained incrementally from the payload stream.

Each is a streaming aggregation whose changed rows are upserted into a stored table. All aggregates
are order-independent. There is no watermark, because late payloads must never be dropped; the
state store holds one row per row of the stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playcurve.operators import payloads
from playcurve.operators.collection import TASK_KEY
from playcurve.operators.core import clean_details
from playcurve.schemas import APP_COMBINED_DETAILS, Table
from playcurve.sources.store import Snapshot, Store
from playcurve.sources.upsert import UpsertTable
from playcurve.streaming.micro_batches import store_writer

_HEALTH_COUNTS = {
    "requests": "true",
    "no_response": "http_status IS NULL",
    "throttled": "http_status = 429",
    "http_errors": "http_status >= 400 AND http_status <> 429",
}

FETCH_HEALTH = UpsertTable(
    Table(
        "fetch_health",
        {"source": "string", "window_start": "timestamp"}
        | dict.fromkeys(_HEALTH_COUNTS, "bigint"),
        key=("source", "window_start"),
    )
)
FETCH_ATTEMPTS = UpsertTable(
    Table(
        "fetch_attempts",
        {
            "source": "string",
            "run_month": "string",
            "appid": "bigint",
            "attempts": "bigint",
            "first_failed_at": "timestamp",
            "last_failed_at": "timestamp",
            "last_status": "int",
            "cleared": "boolean",
        },
        key=tuple(TASK_KEY),
    )
)
CURRENT_APPS = UpsertTable(APP_COMBINED_DETAILS)


def fetch_health_writer(landed: DataFrame, store: Store) -> DataStreamWriter:
    """Count requests and failures per source and UTC hour, without reading response bodies."""
    count_exprs = (
        F.expr(f"count_if({cond}) AS {name}") for name, cond in _HEALTH_COUNTS.items()
    )
    hourly_df = landed.groupBy("source", F.window("fetched_at", "1 hour")).agg(
        *count_exprs
    )
    hourly_df = hourly_df.withColumn("window_start", F.col("window.start"))
    return store_writer(hourly_df, store, FETCH_HEALTH.upsert)


def fetch_attempts_writer(landed: DataFrame, store: Store) -> DataStreamWriter:
    """Track every app with a failed fetch, marking it cleared if any attempt did not fail."""
    attempts_df = (
        payloads.parse_and_classify(landed)
        .groupBy(*TASK_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.expr("min(if(outcome = 'failed', fetched_at, NULL)) AS first_failed_at"),
            F.expr("max(if(outcome = 'failed', fetched_at, NULL)) AS last_failed_at"),
            F.max_by("http_status", "fetch_seq").alias("last_status"),
            F.expr("bool_or(outcome <> 'failed') AS cleared"),
        )
    )
    return store_writer(
        attempts_df.dropna(subset="first_failed_at"), store, FETCH_ATTEMPTS.upsert
    )


def retry_backlog(snapshot: Snapshot, ledger_df: DataFrame) -> DataFrame:
    """Return the failed fetch tasks that are neither cleared nor recorded in the ledger."""
    uncleared_df = FETCH_ATTEMPTS.read(snapshot).filter("NOT cleared").drop("cleared")
    return uncleared_df.join(ledger_df.select(*TASK_KEY).distinct(), TASK_KEY, "anti")


def current_apps_writer(landed: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert each app's latest details combined with its latest reviews.

    Both sources share one state row per app, so reviews stay in state however late the details
    arrive. This avoids the unbounded buffers of a stream-stream join.
    """

    def get_latest_value(source: str, value: Column) -> Column:
        source_seq = F.expr(f"if(source = '{source}', fetch_seq, NULL)")
        return F.max_by(value, source_seq).alias(source)

    loaded_df = payloads.parse_and_classify(landed, ["details", "reviews"]).filter(
        "outcome = 'loaded'"
    )
    latest_df = (
        loaded_df.withColumn("details", F.struct(*payloads.details_fields()))
        .groupBy("appid")
        .agg(
            get_latest_value("details", F.col("details")),
            get_latest_value("reviews", F.col("reviews.query_summary")),
        )
    )
    apps_df = latest_df.filter("details IS NOT NULL").select(
        "appid", "details.*", "reviews.*"
    )
    return store_writer(clean_details(apps_df), store, CURRENT_APPS.upsert)
