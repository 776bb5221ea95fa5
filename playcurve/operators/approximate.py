"""Fixed-size sketches and samples for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcurve.operators.core import Core, drop_orphans
from playcurve.operators.curves import AGE, MIN_GAMES_PER_SEGMENT, THREE_YEARS
from playcurve.operators.trends import filter_finite_player_counts
from playcurve.schemas import GENRE

# 2^14 registers give a standard error of 0.8 percent, in at most 16 kB per sketch.
SKETCH_BITS = 14
PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def build_activity_sketches(core: Core) -> DataFrame:
    """Build a mergeable HLL sketch of active apps per genre (null if untagged) and year."""
    app_years = core.months.selectExpr(
        "appid", "year(month) AS activity_year"
    ).distinct()
    return (
        drop_orphans(app_years, core.details)
        .join(core.tags(GENRE), "appid", "left")
        .groupBy("genre_id", "activity_year")
        .agg(F.hll_sketch_agg("appid", SKETCH_BITS).alias("apps"))
    )


def active_games(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active apps by genre and year, with null keys marking subtotals.

    Subtotals merge the sketches, so an app with several genres or years counts once.
    """
    estimate = F.hll_sketch_estimate(F.hll_union_agg("apps"))
    return (
        sketches.cube("genre_id", "activity_year")
        .agg(estimate.alias("active_games"), F.grouping("genre_id").alias("all_genres"))
        .filter("all_genres = 1 OR genre_id IS NOT NULL")
        .drop("all_genres")
    )


def compute_percentile_bands(
    lifecycle: DataFrame,
    segment: str,
    min_games: int = MIN_GAMES_PER_SEGMENT,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate player percentiles per segment and age, with rank error at most ``1 / accuracy``."""
    bands = F.percentile_approx("avg_players", list(PERCENTILES.values()), accuracy)
    columns = (f"bands[{i}] AS {name}" for i, name in enumerate(PERCENTILES))
    return (
        filter_finite_player_counts(lifecycle, THREE_YEARS)
        .groupBy(segment, AGE)
        .agg(F.count("*").alias("games_sampled"), bands.alias("bands"))
        .filter(f"games_sampled >= {min_games}")
        .selectExpr(segment, AGE, "games_sampled", *columns)
    )


def stratified_sample(
    df: DataFrame, stratum: str, key: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per non-null stratum and add an inverse-probability ``weight``.

    Selects the rows with the lowest hash of their unique ``key``, so the sample does not depend on
    row order. For sizes up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task
    shuffles at most ``size`` rows per stratum.
    """
    hash_window = Window.partitionBy(stratum).orderBy(F.xxhash64(key, F.lit(seed)), key)
    sampled_df = df.withColumn("draw", F.row_number().over(hash_window)).filter(
        f"draw <= {size}"
    )
    weights = df.groupBy(stratum).agg(
        F.expr(f"count(*) / least(count(*), {size}) AS weight")
    )
    return sampled_df.join(weights, stratum).select(*df.columns, "weight")
