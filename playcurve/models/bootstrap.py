"""Bootstrap confidence intervals for each segment's player retention relative to launch."""

from __future__ import annotations

import math
import sys
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcurve.operators.curves import AGE, MIN_GAMES_PER_SEGMENT, THREE_YEARS
from playcurve.operators.trends import filter_finite_player_counts

_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(9)))
# Poisson(1) resampling weight per bucket and replicate, derived from a uniform 64-bit `draw`.
_POISSON_WEIGHT_SQL = " + ".join(
    f"int(draw > {int(prob * 2**64) - 2**63}L)" for prob in _POISSON_CDF
)


def bootstrap_retention_intervals(
    lifecycle: DataFrame,
    segment: str,
    replicates: int = 1000,
    confidence_level: float = 0.95,
    num_buckets: int = 4096,
    min_games: int = MIN_GAMES_PER_SEGMENT,
) -> DataFrame:
    """Compute ``retention`` and its confidence interval for each segment and age.

    Each panel consists of the games observed at that age that had players in month 1. Retention
    is their total players at that age divided by their month 1 total. The Poisson bootstrap gives
    each game an independent weight per replicate, so no panel needs to be collected. Games are
    pre-aggregated into ``num_buckets`` hash buckets, which are resampled instead: the sums have
    comparable variance, and the cost no longer grows with panel size. All randomness comes from
    hashing ids, so results do not depend on row order.
    """
    panel_keys = (segment, AGE)
    game_window = Window.partitionBy("appid", segment)
    launch_players = F.max(F.when(F.col(AGE) == 1, F.col("avg_players"))).over(
        game_window
    )
    num_partitions = int(
        lifecycle.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_totals = (
        filter_finite_player_counts(lifecycle, THREE_YEARS)
        .filter("avg_players >= 0")
        .withColumn("launch", launch_players)
        .filter(f"launch > 0 AND {AGE} > 1")
        .groupBy(*panel_keys, F.expr(f"pmod(xxhash64(appid), {num_buckets}) AS part"))
        .agg(
            *map(
                F.expr,
                ("count(*) games", "sum(avg_players) players", "sum(launch) launch"),
            )
        )
        .repartition(num_partitions, *panel_keys)
    )
    # Replicate 0 is the original sample and provides the point estimate.
    ratios = (
        bucket_totals.withColumn(
            "replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates)))
        )
        .withColumn("draw", F.xxhash64("part", "replicate"))
        .withColumn("times", F.expr(f"if(replicate = 0, 1, {_POISSON_WEIGHT_SQL})"))
        .filter("times > 0")
        .groupBy(*panel_keys, "replicate")
        .agg(
            F.expr("sum(games) games"),
            F.expr("sum(times * players) / sum(times * launch) ratio"),
        )
    )
    finite_ratio_sql = f"if(replicate > 0, least(ratio, {sys.float_info.max}D), NULL)"
    return (
        ratios.groupBy(*panel_keys)
        .agg(
            F.min_by("games", "replicate").alias("games_sampled"),
            F.min_by("ratio", "replicate").alias("retention"),
            F.expr(
                f"percentile({finite_ratio_sql}, {(1 - confidence_level) / 2}) AS ci_low"
            ),
            F.expr(
                f"percentile({finite_ratio_sql}, {(1 + confidence_level) / 2}) AS ci_high"
            ),
        )
        .filter(f"games_sampled >= {min_games}")
    )
