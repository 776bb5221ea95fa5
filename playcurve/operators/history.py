"""Track changes to each app across consecutive months and runs.

The windows run after deduplication, so each app's partition has at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playcurve.functions.dates import month_index_sql
from playcurve.functions.numbers import is_finite, safe_ratio
from playcurve.functions.text import sql_literal
from playcurve.operators.dedup import keep_last
from playcurve.schemas import PLAYER_MEASURES, PLAYER_METRICS

# Source pages round to two decimals, so two averages and a gain can be off by 3 * 0.005 in total.
GAIN_TOLERANCE = 0.015
VERSIONED_COLUMNS = ("name", "is_free", "coming_soon", "release_date", "price")


def _with_previous_fact(facts: DataFrame) -> DataFrame:
    app_window = Window.partitionBy("appid").orderBy("month")
    month_index = F.expr(month_index_sql("month"))
    return facts.withColumns(
        {
            "missing_months": month_index - F.lag(month_index).over(app_window) - 1,
            "previous_players": F.lag("avg_players").over(app_window),
        }
    )


def find_gain_mismatches(
    facts: DataFrame, tolerance: float = GAIN_TOLERANCE
) -> DataFrame:
    """Return the facts whose gain differs from the month-over-month change in average players."""
    all_finite = (
        is_finite("gain") & is_finite("avg_players") & is_finite("previous_players")
    )
    return (
        _with_previous_fact(facts)
        .filter(all_finite & (F.col("missing_months") == 0))
        .selectExpr(
            "appid", "month", "gain", "avg_players - previous_players AS expected_gain"
        )
        .filter(F.expr("abs(gain - expected_gain)") > tolerance)
    )


def find_month_gaps(facts: DataFrame) -> DataFrame:
    """Return each range of missing months between an app's consecutive facts."""
    return (
        _with_previous_fact(facts)
        .filter("missing_months > 0")
        .selectExpr(
            "appid",
            "add_months(month, -missing_months) AS gap_start",
            "add_months(month, -1) AS gap_end",
            "missing_months",
        )
    )


def app_versions(details: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each app's ``VERSIONED_COLUMNS`` across runs."""
    snapshots = keep_last(
        details.dropna(subset="appid"), ["appid", "run_month"], "load_seq"
    )
    app_window = Window.partitionBy("appid").orderBy("run_month")
    values = F.struct(*VERSIONED_COLUMNS)
    return (
        snapshots.withColumn(
            "unchanged", values.eqNullSafe(F.lag(values).over(app_window))
        )
        .filter("NOT unchanged")
        .withColumn("valid_to", F.lead("run_month").over(app_window))
        .selectExpr("appid", "run_month AS valid_from", "valid_to", *VERSIONED_COLUMNS)
    )


def compute_review_momentum(reviews: DataFrame) -> DataFrame:
    """Compute each app's new reviews and their positive ratio between runs with non-null totals.

    ``new_ratio`` is null unless the totals grew in a way that new reviews alone can explain.
    """
    snapshots = keep_last(
        reviews.dropna(subset="appid"), ["appid", "run_month"], "load_seq"
    )
    app_window = Window.partitionBy("appid").orderBy("run_month")

    def compute_delta(column: str) -> Column:
        return F.col(column).cast("bigint") - F.lag(column).over(app_window)

    is_valid_delta = F.expr("new_positive BETWEEN 0 AND new_reviews")
    return (
        snapshots.dropna(subset=["total_positive", "total_reviews"])
        .select(
            "appid",
            "run_month",
            F.lag("run_month").over(app_window).alias("previous_run"),
            safe_ratio("total_positive", "total_reviews").alias("review_ratio"),
            compute_delta("total_reviews").alias("new_reviews"),
            compute_delta("total_positive").alias("new_positive"),
        )
        .dropna(subset="previous_run")
        .withColumn(
            "new_ratio",
            F.when(is_valid_delta, safe_ratio("new_positive", "new_reviews")),
        )
    )


def merge_monthly_state(
    existing: DataFrame, incoming: DataFrame, run_month: str
) -> DataFrame:
    """Return the rows to upsert into ``existing`` for each app and month in ``incoming``."""
    measures_sql = f"struct({', '.join(PLAYER_MEASURES)})"
    join_keys = list(PLAYER_METRICS.key)
    previous_state = existing.selectExpr(
        *join_keys, "first_run", "revisions", f"{measures_sql} AS stored"
    )
    return incoming.join(previous_state, join_keys, "left").selectExpr(
        *PLAYER_METRICS.columns,
        f"coalesce(first_run, {sql_literal(run_month)}) AS first_run",
        f"{sql_literal(run_month)} AS last_run",
        f"coalesce(revisions + int(stored IS DISTINCT FROM {measures_sql}), 0) AS revisions",
    )
