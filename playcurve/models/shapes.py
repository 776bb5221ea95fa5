"""K-means clustering of games by the shape of their first-year player curve."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcurve.operators.curves import AGE
from playcurve.operators.trends import FIRST_YEAR, filter_finite_player_counts

Centres = Sequence[Sequence[float]]

MONTHS = 12
MAX_MISPLACED_SHARE = 0.005
MAX_REFINEMENTS = 100

_MEAN_SHAPE_SQL = f"array({', '.join(f'avg(shape[{i}])' for i in range(MONTHS))})"


def compute_first_year_shapes(lifecycle: DataFrame) -> DataFrame:
    """Normalize each complete first year into a ``shape`` of 12 monthly shares that sum to 1."""
    month_exprs = (
        f"max(if({AGE} = {month + 1}, avg_players, NULL))" for month in range(MONTHS)
    )
    return (
        filter_finite_player_counts(lifecycle, FIRST_YEAR)
        .filter("avg_players >= 0")
        .groupBy("appid")
        .agg(F.expr(f"array({', '.join(month_exprs)}) AS players"))
        .withColumn("total", F.expr(" + ".join(f"players[{i}]" for i in range(MONTHS))))
        .filter("total > 0")
        .selectExpr("appid", "transform(players, value -> value / total) AS shape")
    )


def _squared_distances_sql(centres: Centres) -> str:
    def squared_distance_sql(centre: Sequence[float]) -> str:
        return " + ".join(
            f"pow(shape[{i}] - {float(x)!r}d, 2)" for i, x in enumerate(centre)
        )

    return (
        f"CAST(array({', '.join(map(squared_distance_sql, centres))}) AS array<double>)"
    )


def _nearest_centre_sql(centres: Centres) -> str:
    distances = _squared_distances_sql(centres)
    return f"int(array_position({distances}, array_min({distances}))) - 1"


def summarize_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return the number of ``games`` and the ``mean_shape`` of each cluster."""
    return clustered_df.groupBy("cluster").agg(
        F.count("*").alias("games"), F.expr(f"{_MEAN_SHAPE_SQL} AS mean_shape")
    )


def refine_clusters(
    shapes: DataFrame, centres: Centres, num_clusters: int
) -> DataFrame:
    """Refine ``centres``, then add each shape's ``cluster`` and ``distance`` to its centroid.

    MLlib may stop early or leave a cluster empty, so iterate until no cluster is empty and nearly
    every shape is assigned to its nearest centroid.
    """
    for _ in range(MAX_REFINEMENTS):
        clustered_df = shapes.withColumn(
            "cluster", F.expr(_nearest_centre_sql(centres))
        )
        agg_exprs = (
            f"{_MEAN_SHAPE_SQL} AS mean",
            "min(shape) AS low",
            "max(shape) AS high",
        )
        stats = sorted(
            clustered_df.groupBy("cluster").agg(*map(F.expr, agg_exprs)).collect()
        )
        all_nonempty = len(stats) == len(centres)
        centres = [row.mean for row in stats]
        splittable = [i for i, row in enumerate(stats) if row.low != row.high]
        if len(stats) < num_clusters and splittable:
            centres[splittable[0] : splittable[0] + 1] = (
                stats[splittable[0]].low,
                stats[splittable[0]].high,
            )
        elif all_nonempty:
            misassigned_rate = F.expr(
                f"coalesce(avg(int(cluster <> {_nearest_centre_sql(centres)})), 0)"
            )
            if clustered_df.agg(misassigned_rate).first()[0] <= MAX_MISPLACED_SHARE:
                distance = F.expr(f"sqrt({_squared_distances_sql(centres)}[cluster])")
                return clustered_df.withColumn("distance", distance)
    raise RuntimeError(f"the clusters did not settle in {MAX_REFINEMENTS} passes")


def cluster_shapes(
    shapes: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster ``shapes`` with k-means. The input is scanned repeatedly and should be cheap to read.

    MLlib fails if initialization finds fewer than ``num_clusters`` centres, so it only runs when
    there are enough distinct shapes, and with one initialization step per cluster.
    """
    centres = [
        row.shape for row in shapes.select("shape").distinct().take(num_clusters + 1)
    ]
    if len(centres) > num_clusters:
        kmeans = KMeans(k=num_clusters, initSteps=num_clusters, maxIter=100, seed=seed)
        vectors = shapes.withColumn("features", array_to_vector("shape"))
        centres = kmeans.fit(vectors).clusterCenters()
    return refine_clusters(shapes, centres, num_clusters)
