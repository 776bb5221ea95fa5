"""Metrics for player count decay, recovery and spikes after release."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcurve.functions.numbers import is_finite, safe_ratio
from playcurve.operators.curves import (
    AGE,
    MIN_GAMES_PER_SEGMENT,
    THREE_YEARS,
    in_age_range,
)

FIRST_YEAR = (1, 12)


def filter_finite_player_counts(
    lifecycle: DataFrame, age_range: tuple[int, int]
) -> DataFrame:
    """Return rows within ``age_range`` (in months) that have a finite player count."""
    return lifecycle.filter(in_age_range(age_range) & is_finite("avg_players"))


def compute_launch_recovery(
    curves: DataFrame,
    series_col: str,
    early_range: tuple[int, int] = (2, 6),
    later_range: tuple[int, int] = (7, 36),
) -> DataFrame:
    """Compute each curve's early minimum and later maximum as ratios to its launch month."""
    players = F.col("avg_players")
    extremes = (
        curves.filter(is_finite(players))
        .groupBy(series_col)
        .agg(
            F.max(F.when(F.col(AGE) == 1, players)).alias("launch_players"),
            F.min(F.when(in_age_range(early_range), players)).alias("early_low"),
            F.max(F.when(in_age_range(later_range), players)).alias("later_high"),
        )
    )
    return extremes.filter("launch_players > 0").select(
        series_col,
        "launch_players",
        safe_ratio("early_low", "launch_players").alias("early_low_ratio"),
        safe_ratio("later_high", "launch_players").alias("later_high_ratio"),
    )


def compute_growth_phases(
    lifecycle: DataFrame, segment_col: str, slump_ratio: float = 0.5
) -> DataFrame:
    """Find each game's slump and recovery months.

    The slump is the first month at or below ``slump_ratio`` times the launch player count. The
    recovery is the first later month at or above the launch player count.
    """
    game_window = Window.partitionBy("appid", segment_col)
    age = F.col(AGE)
    players = F.col("avg_players")
    launch_players = F.col("launch_players")
    is_recovered = (age > F.col("slump_month")) & (players >= launch_players)
    return (
        filter_finite_player_counts(lifecycle, THREE_YEARS)
        .withColumn(
            "launch_players", F.max(F.when(age == 1, players)).over(game_window)
        )
        .filter(launch_players > 0)
        .withColumn(
            "slump_month",
            F.min(F.when(players <= launch_players * slump_ratio, age)).over(
                game_window
            ),
        )
        .groupBy("appid", segment_col, "launch_players", "slump_month")
        .agg(F.min(F.when(is_recovered, age)).alias("recovery_month"))
    )


def compute_monthly_lift(
    lifecycle: DataFrame, segment_col: str, min_games: int = MIN_GAMES_PER_SEGMENT
) -> DataFrame:
    """Compute each month's lift over the mean of its adjacent months, for games with all three."""
    game_window = Window.partitionBy("appid", segment_col).orderBy(AGE)
    neighbour_avg = (
        F.lag("avg_players").over(game_window) / 2
        + F.lead("avg_players").over(game_window) / 2
    )
    span = F.lead(AGE).over(game_window) - F.lag(AGE).over(game_window)
    min_age, max_age = THREE_YEARS
    return (
        filter_finite_player_counts(lifecycle, (min_age, max_age + 1))
        .withColumns({"beside": neighbour_avg, "span": span})
        .filter("span = 2")
        .groupBy(segment_col, AGE)
        .agg(
            F.count("*").alias("games_sampled"),
            F.avg("avg_players").alias("avg_players"),
            F.avg("beside").alias("neighbour_players"),
        )
        .filter(f"games_sampled >= {min_games}")
        .withColumn("lift", safe_ratio("avg_players", "neighbour_players"))
    )


def fit_decay_rates(
    lifecycle: DataFrame, segment_col: str, min_months: int = 3
) -> DataFrame:
    """Fit an exponential curve to each game's first year using log-linear least squares."""
    log_players = F.ln("avg_players")
    months_since_launch = F.col(AGE) - 1
    return (
        filter_finite_player_counts(lifecycle, FIRST_YEAR)
        .filter("avg_players > 0")
        .groupBy("appid", segment_col)
        .agg(
            F.count("*").alias("months_used"),
            F.exp(F.regr_slope(log_players, months_since_launch)).alias(
                "monthly_retention"
            ),
            F.exp(F.regr_intercept(log_players, months_since_launch)).alias(
                "fitted_launch_players"
            ),
        )
        .filter(f"months_used >= {min_months}")
    )
