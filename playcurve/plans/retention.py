"""Jobs that compute retention curves and derived metrics by months since release."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from playcurve.models import age_effects, bootstrap
from playcurve.operators import approximate, curves, trends
from playcurve.operators.curves import (
    AGE,
    BY_CATEGORY,
    BY_GENRE,
    BY_MODEL,
    BY_PRICE,
    BY_RELEASE_YEAR,
    OVERALL,
    THREE_YEARS,
    Segmentation,
)
from playcurve.plans.base import job, open_core


def _build_retention_curve(
    spark: SparkSession, data_dir: str, segmentation: Segmentation, series_col: str
) -> DataFrame:
    points = curves.compute_cohort_curves(open_core(spark, data_dir), [segmentation])
    return points.drop("segment_type").withColumnRenamed("segment", series_col)


@job
def lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the monthly facts by whole months since each game's release."""
    return curves.lifecycle(open_core(spark, data_dir))


@job
def lifecycle_with_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per release-aligned fact and game genre."""
    return curves.lifecycle(open_core(spark, data_dir), BY_GENRE)


@job
def lifecycle_with_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the release-aligned facts with their game's price tier."""
    return curves.lifecycle(open_core(spark, data_dir), BY_PRICE)


@job
def lifecycle_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the release-aligned facts as free or paid."""
    return curves.lifecycle(open_core(spark, data_dir), BY_MODEL)


@job
def lifecycle_36m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input facts for the genre curves: months 1 to 36, one row per fact and genre."""
    return lifecycle_with_genre(spark, data_dir).filter(
        curves.in_age_range(THREE_YEARS)
    )


@job
def lifecycle_price_36m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input facts for the price tier curves: months 1 to 36, with price tier."""
    return lifecycle_with_price(spark, data_dir).filter(
        curves.in_age_range(THREE_YEARS)
    )


@job
def lifecycle_model_36m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input facts for the free and paid curves: months 1 to 36, with pricing model."""
    return lifecycle_with_model(spark, data_dir).filter(
        curves.in_age_range(THREE_YEARS)
    )


@job
def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall curve from month 0, ordered by age, for months with over 25 games."""
    strict_overall = replace(OVERALL, min_games=OVERALL.min_games + 1)
    age_range = (0, THREE_YEARS[1])
    points = curves.compute_cohort_curves(
        open_core(spark, data_dir), [strict_overall], age_range
    )
    return points.drop("segment_type", "segment").orderBy(AGE)


@job
def overall_lifecycle_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean players across all games for each of the first 36 months after release."""
    return _build_retention_curve(spark, data_dir, OVERALL, "series").drop("series")


@job
def genre_lifecycle_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 36-month curve for each genre, grouping by description rather than genre ID."""
    return _build_retention_curve(spark, data_dir, BY_GENRE, "genre")


@job
def price_lifecycle_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 36-month curve for each price tier."""
    return _build_retention_curve(spark, data_dir, BY_PRICE, "series")


@job
def model_lifecycle_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 36-month curves for free and paid games."""
    return _build_retention_curve(spark, data_dir, BY_MODEL, "series")


@job
def lifecycle_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the genre curves and the overall curve."""
    return curves.chart(open_core(spark, data_dir), BY_GENRE)


@job
def lifecycle_price_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the price tier curves and the overall curve."""
    return curves.chart(open_core(spark, data_dir), BY_PRICE)


@job
def lifecycle_model_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the free and paid curves and the overall curve."""
    return curves.chart(open_core(spark, data_dir), BY_MODEL)


@job
def cohort_curve(
    spark: SparkSession,
    data_dir: str,
    segmentations: Sequence[Segmentation] = (BY_CATEGORY, BY_RELEASE_YEAR),
    first_month: int = THREE_YEARS[0],
    last_month: int = THREE_YEARS[1],
    min_games: int = curves.MIN_GAMES_PER_SEGMENT,
) -> DataFrame:
    """Compute curves for any segmentations and age range; defaults to category and release year."""
    segmentations = [
        replace(segmentation, min_games=min_games) for segmentation in segmentations
    ]
    core = open_core(spark, data_dir)
    return curves.compute_cohort_curves(core, segmentations, (first_month, last_month))


@job
def adjusted_lifecycle_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the curve of a typical game, controlling for month-to-month changes in the game mix."""
    return age_effects.fit_adjusted_curve(lifecycle(spark, data_dir))


@job
def approx_lifecycle_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentile bands per price tier, which are more robust to outliers than the mean."""
    return approximate.compute_percentile_bands(
        lifecycle_with_price(spark, data_dir), BY_PRICE.column
    )


@job
def retention_confidence(
    spark: SparkSession, data_dir: str, replicates: int = 1000
) -> DataFrame:
    """Bootstrap 95% confidence intervals for each price tier's retention relative to launch."""
    facts = lifecycle_with_price(spark, data_dir)
    return bootstrap.bootstrap_retention_intervals(facts, BY_PRICE.column, replicates)


@job
def genre_launch_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each genre's post-launch decline and later recovery relative to its launch level."""
    return trends.compute_launch_recovery(
        genre_lifecycle_curve(spark, data_dir), "genre"
    )


@job
def second_growth_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each free or paid game lost half its launch players, and when it recovered."""
    return trends.compute_growth_phases(
        lifecycle_with_model(spark, data_dir), BY_MODEL.column
    )


@job
def anniversary_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's lift over adjacent months by price tier to detect anniversary spikes."""
    return trends.compute_monthly_lift(
        lifecycle_with_price(spark, data_dir), BY_PRICE.column
    )


@job
def player_decay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each game's month-over-month player retention rate for its first year."""
    return trends.fit_decay_rates(
        lifecycle_with_price(spark, data_dir), BY_PRICE.column
    )
