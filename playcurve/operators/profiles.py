"""Aggregate metrics by game and by calendar month."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcurve.functions.numbers import is_finite, safe_ratio
from playcurve.functions.pricing import price_bucket
from playcurve.operators.balance import broadcast_if_small, lookup_join
from playcurve.operators.core import Core, drop_orphans
from playcurve.schemas import GENRE, TAG_KINDS, TagKind

METRIC_COLUMNS = (
    "appid",
    "name",
    "is_free",
    "price_usd",
    "review_score",
    "month",
    "avg_players",
    "peak_players",
    "percent_gain",
)
LIFETIME_STATISTICS = {
    "months_tracked": "count(*)",
    "lifetime_avg_players": "avg(avg_players)",
    "lifetime_peak_players": "max(peak_players)",
    "player_volatility": "stddev_samp(avg_players)",
    "first_month": "min(month)",
    "last_month": "max(month)",
}
PROFILE_STATISTICS = (
    "lifetime_avg_players",
    "lifetime_peak_players",
    "player_volatility",
    "months_tracked",
)
SCATTER_AXES = ("review_ratio", "lifetime_peak_players")


def game_metrics(core: Core) -> DataFrame:
    """Enrich monthly facts with the app's name, price and review score."""
    return core.months.join(broadcast_if_small(core.apps), "appid").select(
        *METRIC_COLUMNS
    )


def top_average_players(core: Core) -> DataFrame:
    """Return mean monthly players per game name, descending. Apps sharing a name are combined."""
    per_app = core.months.groupBy("appid").agg(
        F.sum("avg_players").alias("players"), F.count("avg_players").alias("months")
    )
    return (
        per_app.join(core.details, "appid")
        .groupBy("name")
        .agg(safe_ratio(F.sum("players"), F.sum("months")).alias("avg"))
        .orderBy(F.desc_nulls_first("avg"), "name")
    )


def platform_monthly_activity(core: Core) -> DataFrame:
    """Return player and game totals per calendar month. Facts are unique by app and month."""
    return (
        core.facts.groupBy("month")
        .agg(
            F.sum("avg_players").alias("total_players"),
            F.count("*").alias("active_games"),
        )
        .orderBy("month")
    )


def compute_lifetime_statistics(monthly_facts: DataFrame) -> DataFrame:
    """Compute ``LIFETIME_STATISTICS`` for each app that has monthly rows."""
    agg_exprs = (
        F.expr(f"{sql} AS {name}") for name, sql in LIFETIME_STATISTICS.items()
    )
    return monthly_facts.groupBy("appid").agg(*agg_exprs)


def game_lifecycle(core: Core) -> DataFrame:
    """Return lifetime player statistics per game, including pre-release months."""
    return drop_orphans(compute_lifetime_statistics(core.months), core.details)


def game_profile(core: Core) -> DataFrame:
    """Return price, positive review ratio and lifetime statistics for each game with history."""
    return core.apps.join(compute_lifetime_statistics(core.months), "appid").select(
        "appid",
        "name",
        "is_free",
        F.col("price_usd").alias("price"),
        safe_ratio("total_positive", "total_reviews").alias("review_ratio"),
        *PROFILE_STATISTICS,
    )


def tag_profile(core: Core, kind: TagKind) -> DataFrame:
    """Return one profile row per game and linked genre or category."""
    return game_profile(core).join(core.tags(kind), "appid")


def pricing_profile(core: Core) -> DataFrame:
    """Return game profiles with the price bucket and players-per-dollar metrics."""
    return game_profile(core).withColumns(
        {
            "price_bucket": price_bucket(dollars="price"),
            "engagement_per_dollar": safe_ratio("lifetime_avg_players", "price"),
            "peak_per_dollar": safe_ratio("lifetime_peak_players", "price"),
        }
    )


def review_peak_points(core: Core) -> DataFrame:
    """Return games with a non-null review ratio and lifetime peak, along with their price bucket."""
    bucket = price_bucket(dollars="price").alias("price_bucket")
    points = game_profile(core).select("appid", "name", bucket, *SCATTER_AXES)
    return points.dropna(subset=SCATTER_AXES)


def genre_monthly_leaders(
    core: Core, save: Callable[[DataFrame], DataFrame], top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most played games per genre and month, with their player share.

    To avoid sorting an entire genre, the aggregation that sums players also hashes games into
    buckets and takes each bucket's maximum. Games below the Nth largest maximum cannot be in the
    top N and are pruned before ranking. ``save`` materializes the aggregates so that their actual
    size determines the join strategy.
    """
    group_cols = ["genre_id", "month"]
    genre_facts = core.facts.filter(is_finite("avg_players")).join(
        core.tags(GENRE), "appid"
    )
    genre_stats = (
        genre_facts.groupBy(*group_cols, F.expr(f"pmod(xxhash64(appid), {2 * top_n})"))
        .agg(F.sum("avg_players").alias("players"), F.max("avg_players").alias("best"))
        .groupBy(*group_cols)
        .agg(
            F.sum("players").alias("genre_players"),
            F.expr(
                f"try_element_at(sort_array(collect_list(best), false), {top_n}) AS cut"
            ),
        )
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("avg_players"), "appid"
    )
    share = safe_ratio("avg_players", "genre_players").alias("player_share")
    return (
        lookup_join(genre_facts, save(genre_stats), group_cols, "appid")
        .filter("cut IS NULL OR avg_players >= cut")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .join(core.details, "appid")
        .select(*group_cols, "place", "appid", "name", "avg_players", share)
    )


def app_inventory(core: Core, staged_details: DataFrame) -> DataFrame:
    """Return each app with its last loaded details run, tag link counts and history summary."""
    latest_runs = staged_details.groupBy("appid").agg(
        F.expr("max_by(run_month, load_seq) details_run")
    )
    apps = core.apps.join(latest_runs, "appid")
    link_count_cols = [f"{kind.name}_links" for kind in TAG_KINDS]
    for kind, name in zip(TAG_KINDS, link_count_cols):
        counts = core.links(kind).groupBy("appid").agg(F.count("*").alias(name))
        apps = apps.join(counts, "appid", "left")
    history_cols = ("appid", "months_tracked", "lifetime_avg_players", "last_month")
    apps = apps.join(
        compute_lifetime_statistics(core.facts).select(*history_cols), "appid", "left"
    )
    return apps.fillna(0, [*link_count_cols, "months_tracked"])
