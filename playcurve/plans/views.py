"""The analytics layer in Spark SQL, because permanent views cannot be defined from DataFrames.

Price tiers, thresholds and the age formula are shared with the DataFrame operators.
"""

from __future__ import annotations

from playcurve.functions.dates import months_since_release_sql
from playcurve.functions.pricing import price_bucket_sql
from playcurve.operators.curves import (
    AGE,
    BY_GENRE,
    BY_MODEL,
    BY_PRICE,
    OVERALL,
    THREE_YEARS,
    Segmentation,
)
from playcurve.operators.profiles import (
    LIFETIME_STATISTICS,
    METRIC_COLUMNS,
    PROFILE_STATISTICS,
    SCATTER_AXES,
)
from playcurve.schemas import APP_COMBINED_DETAILS, PLAYER_METRICS, TAG_KINDS, TagKind

# Segmentation -> (three-year view name, chart view name, series column of the curve view).
_CHART_NAMES = {
    BY_GENRE: ("lifecycle_36m", "lifecycle_chart", "genre"),
    BY_PRICE: ("lifecycle_price_36m", "lifecycle_price_chart", "series"),
    BY_MODEL: ("lifecycle_model_36m", "lifecycle_model_chart", "series"),
}
_THREE_YEAR_FILTER = f"{AGE} >= {THREE_YEARS[0]} AND {AGE} <= {THREE_YEARS[1]}"


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"try_divide(double({numerator}), double({denominator}))"


def _tag_join_sql(relation: str, kind: TagKind, core: str) -> str:
    links = f"{core}.{kind.links.name}"
    dimension = f"{core}.{kind.dimension.name}"
    return f"{relation} JOIN {links} USING (appid) JOIN {dimension} USING ({kind.id_column})"


def _profile_views(core: str, analytics: str) -> dict[str, str]:
    apps = f"{core}.{APP_COMBINED_DETAILS.name}"
    facts = f"{core}.{PLAYER_METRICS.name}"
    aggregates_sql = ", ".join(
        f"{sql} AS {name}" for name, sql in LIFETIME_STATISTICS.items()
    )
    profile_view = f"{analytics}.game_profile"
    return {
        "game_metrics": f"""
            SELECT {", ".join(METRIC_COLUMNS)} FROM {facts} JOIN {apps} USING (appid)""",
        "game_lifecycle": f"SELECT appid, {aggregates_sql} FROM {facts} GROUP BY ALL",
        "game_profile": f"""
            SELECT appid, name, is_free, price_usd AS price,
                {_ratio_sql("total_positive", "total_reviews")} AS review_ratio,
                {", ".join(PROFILE_STATISTICS)}
            FROM {analytics}.game_lifecycle JOIN {apps} USING (appid)""",
        "pricing_profile": f"""
            SELECT *, {price_bucket_sql(dollars="price")} AS price_bucket,
                {_ratio_sql("lifetime_avg_players", "price")} AS engagement_per_dollar,
                {_ratio_sql("lifetime_peak_players", "price")} AS peak_per_dollar
            FROM {profile_view}""",
        "scatter_review_peak": f"""
            SELECT appid, name, {", ".join(SCATTER_AXES)} FROM {profile_view}
            WHERE {" AND ".join(f"isnotnull({axis})" for axis in SCATTER_AXES)}""",
        **{
            f"{kind.name}_profile": f"""
                SELECT game_profile.*, {kind.id_column}, description AS {kind.name}
                FROM {_tag_join_sql(profile_view, kind, core)}""" for kind in TAG_KINDS
        },
    }


def _aligned_rows_sql(core: str, segmentation: Segmentation | None = None) -> str:
    apps = f"{core}.{APP_COMBINED_DETAILS.name}"
    label_sql = ""
    if segmentation and isinstance(segmentation.label, TagKind):
        apps = _tag_join_sql(apps, segmentation.label, core)
        label_sql = f"description AS {segmentation.column},"
    elif segmentation:
        label_sql = f"{segmentation.label} AS {segmentation.column},"
    return f"""
        SELECT appid, {label_sql} {months_since_release_sql("month", "release_date")} AS {AGE},
            avg_players
        FROM {apps} JOIN {core}.{PLAYER_METRICS.name} USING (appid)
        WHERE isnotnull(release_date)"""


def _curve_sql(
    source_view: str, segmentation: Segmentation, series_column: str = ""
) -> str:
    """Build the lifecycle curve query for a segmentation.

    Only tag segmentations need a distinct count: from month 1 on, a game can appear twice in a
    curve point only if two of its tags share a description.
    """
    game_count_sql = (
        "count(DISTINCT appid)"
        if isinstance(segmentation.label, TagKind)
        else "count(*)"
    )
    label_sql = f"{segmentation.column} AS {series_column}," if series_column else ""
    return f"""
        SELECT {label_sql} {AGE}, avg(avg_players) AS avg_players, {game_count_sql} AS games_sampled
        FROM {source_view} WHERE {_THREE_YEAR_FILTER}
        GROUP BY ALL HAVING games_sampled >= {segmentation.min_games}"""


def analytics_views(core: str = "core", analytics: str = "analytics") -> dict[str, str]:
    """Return each view's SQL query for the given namespaces, in dependency order."""
    views = _profile_views(core, analytics)
    views["lifecycle"] = _aligned_rows_sql(core)
    views["overall_lifecycle_curve"] = _curve_sql(f"{analytics}.lifecycle", OVERALL)
    for segmentation, (
        three_year_view,
        chart_view,
        series_column,
    ) in _CHART_NAMES.items():
        aligned_view, curve_view = (
            f"lifecycle_with_{segmentation.name}",
            f"{segmentation.name}_lifecycle_curve",
        )
        views[aligned_view] = _aligned_rows_sql(core, segmentation)
        views[three_year_view] = (
            f"SELECT * FROM {analytics}.{aligned_view} WHERE {_THREE_YEAR_FILTER}"
        )
        views[curve_view] = _curve_sql(
            f"{analytics}.{aligned_view}", segmentation, series_column
        )
        views[chart_view] = " UNION ALL ".join(
            f"SELECT {label} AS series, {AGE}, avg_players FROM {analytics}.{source_view}"
            for label, source_view in (
                (series_column, curve_view),
                (OVERALL.label, "overall_lifecycle_curve"),
            )
        )
    return views
