"""Developer and publisher portfolios, and groups of studios connected by shared games."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcurve.functions.text import NAME_SEPARATOR, split_names
from playcurve.operators.balance import lookup_join
from playcurve.operators.core import Core
from playcurve.operators.graph import connected_components
from playcurve.operators.profiles import compute_lifetime_statistics


def explode_studio_credits(apps: DataFrame) -> DataFrame:
    """Explode each app into one row per ``studio_role`` and distinct ``studio``."""
    roles_sql = "stack(2, 'developer', developers, 'publisher', publishers) AS (studio_role, studio)"
    return apps.selectExpr("*", roles_sql).withColumn(
        "studio", F.explode(split_names("studio"))
    )


def app_performance(core: Core) -> DataFrame:
    """Return all apps with their lifetime player statistics, null for apps without history."""
    return core.apps.join(compute_lifetime_statistics(core.months), "appid", "left")


def aggregate_portfolios(credits: DataFrame) -> DataFrame:
    """Aggregate ``app_performance`` credits by role and studio. Apps count fully for each studio."""
    return credits.groupBy("studio_role", "studio").agg(
        F.count("*").alias("apps"),
        F.count("months_tracked").alias("tracked_apps"),
        F.sum("total_reviews").alias("total_reviews"),
        F.avg("lifetime_avg_players").alias("mean_players"),
        F.max("lifetime_peak_players").alias("best_peak_players"),
    )


def studio_groups(apps: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Return each studio with the name and size of its connected component, based on shared apps.

    Each app adds edges from its studios to the one that sorts first, which gives the same
    connectivity as all pairs. The app is counted only under that studio, since it belongs to
    exactly one component.
    """
    names = split_names(F.concat_ws(NAME_SEPARATOR, "developers", "publishers"))
    edges = apps.select(names.alias("names")).selectExpr(
        "explode(names) a", "array_min(names) b"
    )
    edges = save(edges.groupBy("a", "b").agg(F.expr("count_if(a = b) AS apps")))
    studios = edges.groupBy(F.col("a").alias("studio")).agg(F.sum("apps").alias("apps"))
    components = connected_components(edges, save).withColumnRenamed("vertex", "studio")
    memberships = studios.join(components, "studio", "left")
    memberships = save(
        memberships.withColumn("component", F.coalesce("component", "studio"))
    )
    groups = memberships.groupBy("component").agg(
        F.min("studio").alias("group_name"),
        F.count("*").alias("group_studios"),
        F.sum("apps").alias("group_apps"),
    )
    return lookup_join(memberships, groups, ["component"], "studio").drop(
        "component", "apps"
    )
