"""Jobs that compute monthly and lifetime metrics for games and the platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcurve.operators import approximate, history, profiles, ranking
from playcurve.operators.curves import ALL_GAMES
from playcurve.plans.base import job, open_core
from playcurve.schemas import APP_REVIEWS, CATEGORY, GENRE
from playcurve.sources.tables import read_table
from playcurve.sources.workspace import materialize


@job
def game_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the monthly facts with each game's name, price and review score."""
    return profiles.game_metrics(open_core(spark, data_dir))


@job
def top_average_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all game names by mean monthly players, with nulls first."""
    return profiles.top_average_players(open_core(spark, data_dir))


@job
def platform_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total players and active games per calendar month, ordered by month."""
    return profiles.platform_monthly_activity(open_core(spark, data_dir))


@job
def game_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each game's full player history: time span, mean, peak and volatility."""
    return profiles.game_lifecycle(open_core(spark, data_dir))


@job
def game_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each tracked game by price, review ratio and lifetime players."""
    return profiles.game_profile(open_core(spark, data_dir))


@job
def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile row per game and genre, for slicing by genre."""
    return profiles.tag_profile(open_core(spark, data_dir), GENRE)


@job
def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile row per game and store category, for slicing by feature."""
    return profiles.tag_profile(open_core(spark, data_dir), CATEGORY)


@job
def pricing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the price tier and the players per dollar to each game's profile."""
    return profiles.pricing_profile(open_core(spark, data_dir))


@job
def scatter_review_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points of review ratio against lifetime peak players."""
    return profiles.review_peak_points(open_core(spark, data_dir)).drop("price_bucket")


@job
def scatter_sample(
    spark: SparkSession, data_dir: str, games_per_tier: int = 200
) -> DataFrame:
    """Take a deterministic, weighted sample of review scatter points, stratified by price tier."""
    points = materialize(profiles.review_peak_points(open_core(spark, data_dir)))
    return approximate.stratified_sample(
        points, "price_bucket", "appid", games_per_tier
    )


@job
def review_peak_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate review ratio and peak players (Pearson, Spearman), overall and per price tier."""
    games = materialize(
        profiles.review_peak_points(open_core(spark, data_dir)).drop("name")
    )
    points = games.withColumn(
        "series", F.explode(F.array("price_bucket", F.lit(ALL_GAMES)))
    )
    correlations = ranking.compute_correlations(
        points, "series", *profiles.SCATTER_AXES, point_id="appid"
    )
    return correlations.withColumnRenamed("points", "games")


@job
def genre_monthly_leaders(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank the most played games per genre and month, with their share of the genre's players."""
    return profiles.genre_monthly_leaders(
        open_core(spark, data_dir), materialize, places
    )


@job
def approx_active_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of active games by genre and year, with all subtotals."""
    return approximate.active_games(
        approximate.build_activity_sketches(open_core(spark, data_dir))
    )


@job
def review_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each app's new reviews between runs, with incremental and lifetime review ratios."""
    return history.compute_review_momentum(read_table(spark, data_dir, APP_REVIEWS))
