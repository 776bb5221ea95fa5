"""Fixed-effects retention curve that controls for the mix of games observed at each age.

The model is ``log(1 + players) = game effect + age effect``. Demeaning within each game eliminates
the game effects exactly, so Spark can aggregate the normal equations for the age effects in one
pass. Only that system, with one row per age, is solved on the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcurve.operators.curves import AGE, THREE_YEARS
from playcurve.operators.trends import filter_finite_player_counts


def build_normal_equations(lifecycle: DataFrame) -> DataFrame:
    """Aggregate the game count, sum of demeaned log players and ``overlap`` for each age.

    ``overlap[n]`` is the sum of ``1 / (number of observed ages)`` over the games that are also
    observed at age ``n + 1``.
    """
    game_window = "OVER (PARTITION BY appid)"
    valid_df = filter_finite_player_counts(lifecycle, THREE_YEARS).filter(
        "avg_players >= 0"
    )
    demeaned_df = valid_df.selectExpr(
        AGE,
        f"log1p(avg_players) - avg(log1p(avg_players)) {game_window} AS deviation",
        f"bit_or(shiftleft(1L, {AGE})) {game_window} AS ages",
    )
    overlap_exprs = (
        f"sum(getbit(ages, {age}) / bit_count(ages))"
        for age in range(1, THREE_YEARS[1] + 1)
    )
    return demeaned_df.groupBy(AGE).agg(
        F.count("*").alias("games"),
        F.sum("deviation").alias("deviation"),
        F.expr(f"array({', '.join(overlap_exprs)}) AS overlap"),
    )


def _solve_age_effects(equations: list) -> dict[int, float]:
    """Solve for the effects of ages connected to age 1 via shared games, with age 1 fixed at 0."""
    ages = np.array([row[AGE] for row in equations], dtype=int)
    if 1 not in ages:
        return {}
    overlap = np.array([row.overlap for row in equations])[:, ages - 1]
    is_connected = ages == 1
    for _ in ages:
        is_connected = (overlap[is_connected] > 0).any(axis=0)
    is_estimated = is_connected & (ages != 1)
    normal_matrix = np.diag([row.games for row in equations]) - overlap
    deviations = np.array([row.deviation for row in equations])
    effects = np.linalg.solve(
        normal_matrix[np.ix_(is_estimated, is_estimated)], deviations[is_estimated]
    )
    return {1: 0.0, **dict(zip(ages[is_estimated].tolist(), effects.tolist()))}


def fit_adjusted_curve(lifecycle: DataFrame) -> DataFrame:
    """Estimate ``relative_level`` per age: a game's player count as a multiple of month 1."""
    equations = sorted(build_normal_equations(lifecycle).collect())
    effects = _solve_age_effects(equations)
    points = pa.table(
        {
            AGE: pa.array([row[AGE] for row in equations], pa.int32()),
            "games_sampled": pa.array([row.games for row in equations], pa.int64()),
            "effect": pa.array(
                [effects.get(row[AGE]) for row in equations], pa.float64()
            ),
        }
    )
    curve = lifecycle.sparkSession.createDataFrame(points)
    return curve.selectExpr(AGE, "games_sampled", "exp(effect) AS relative_level")
