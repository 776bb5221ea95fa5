"""Align facts by months since release and compute retention curves for any segmentation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcurve.functions.dates import months_since_release
from playcurve.functions.pricing import price_bucket_sql, pricing_model_sql
from playcurve.operators.balance import broadcast_if_small
from playcurve.operators.core import Core
from playcurve.schemas import CATEGORY, GENRE, TagKind

AGE = "months_since_release"

# Default age range in months, and the minimum sample sizes for a point on a curve.
THREE_YEARS = (1, 36)
MIN_GAMES_PER_SEGMENT = 10
MIN_GAMES_OVERALL = 25
ALL_GAMES = "All Games"


@dataclass(frozen=True)
class Segmentation:
    """A rule for grouping games into chart series.

    ``label`` is either a SQL expression over app details, which assigns each game to one segment,
    or a ``TagKind``, which assigns it to one segment per linked tag. ``column`` is the label's
    column name in fact-level output.
    """

    name: str
    column: str
    label: str | TagKind
    min_games: int = MIN_GAMES_PER_SEGMENT


OVERALL = Segmentation("overall", "series", f"'{ALL_GAMES}'", MIN_GAMES_OVERALL)
BY_GENRE = Segmentation("genre", "genre", GENRE)
BY_CATEGORY = Segmentation("category", "category", CATEGORY)
BY_PRICE = Segmentation("price", "price_bucket", price_bucket_sql())
BY_MODEL = Segmentation("model", "model", pricing_model_sql())
BY_RELEASE_YEAR = Segmentation(
    "release_year", "release_year", "left(string(release_date), 4)"
)


def in_age_range(age_range: tuple[int, int]) -> Column:
    """Return a predicate for whether a row's age in months is within the inclusive range."""
    return F.expr(f"{AGE} >= {age_range[0]} AND {AGE} <= {age_range[1]}")


def align_to_release(monthly_rows: DataFrame, apps: DataFrame) -> DataFrame:
    """Join monthly rows to the apps that have a release date, and add each row's age."""
    released_apps = broadcast_if_small(apps.filter("release_date IS NOT NULL"))
    return monthly_rows.join(released_apps, "appid").withColumn(
        AGE, months_since_release()
    )


def lifecycle(core: Core, segmentation: Segmentation | None = None) -> DataFrame:
    """Return each fact of a released game with its age, optionally once per segment."""
    if segmentation is None:
        return align_to_release(core.months, core.details).select(
            "appid", AGE, "avg_players"
        )
    if isinstance(segmentation.label, TagKind):
        tags = core.tags(segmentation.label).withColumnRenamed(
            segmentation.label.name, segmentation.column
        )
        apps = core.details.join(tags, "appid")
    else:
        apps = core.details.withColumn(segmentation.column, F.expr(segmentation.label))
    return align_to_release(core.months, apps).select(
        "appid", segmentation.column, AGE, "avg_players"
    )


def segment_members(core: Core, segmentations: Sequence[Segmentation]) -> DataFrame:
    """Return each app's release date and ``segments`` array, bounded in size by the tag dimensions.

    An app with two tags that share a description appears in that segment twice, so its players are
    weighted double. Only the first entry has ``counts`` set, so the game is counted once.
    """
    apps, segment_exprs = core.details, []
    for index, segmentation in enumerate(segmentations):
        if isinstance(segmentation.label, TagKind):
            labels_column = f"labels_{index}"
            tag_sql = f"struct({segmentation.label.name} AS text, {segmentation.label.id_column})"
            sorted_labels = F.expr(
                f"sort_array(collect_set({tag_sql})).text AS {labels_column}"
            )
            app_labels = (
                core.tags(segmentation.label, distinct=False)
                .groupBy("appid")
                .agg(sorted_labels)
            )
            apps = apps.join(app_labels, "appid", "left")
            segment_exprs.append(
                f"""transform(coalesce({labels_column}, array()), (label, i) -> struct(
                    {index} AS segmentation,
                    label AS segment,
                    i = 0 OR label IS DISTINCT FROM get({labels_column}, i - 1) AS counts))"""
            )
        else:
            fields_sql = f"{index} AS segmentation, string({segmentation.label}) AS segment, true AS counts"
            segment_exprs.append(f"array(struct({fields_sql}))")
    return apps.selectExpr(
        "appid", "release_date", f"concat({', '.join(segment_exprs)}) AS segments"
    )


def segment_rows(
    monthly_rows: DataFrame, app_segments: DataFrame, age_range: tuple[int, int]
) -> DataFrame:
    """Filter monthly rows to ``age_range`` and explode them by their app's ``segments``."""
    aligned = align_to_release(monthly_rows, app_segments).filter(
        in_age_range(age_range)
    )
    return aligned.selectExpr(*monthly_rows.columns, AGE, "inline(segments)")


def compute_cohort_curves(
    core: Core,
    segmentations: Sequence[Segmentation],
    age_range: tuple[int, int] = THREE_YEARS,
) -> DataFrame:
    """Compute mean players and game count per segment and age, for all segmentations in one pass.

    Facts are exploded by segment after the join and feed directly into a partial aggregation, so
    a genre that covers most games causes no skew. A game can have two facts with the same age only
    at age 0, so ranges that exclude it do not need a distinct count.
    """
    spans_release = age_range[0] <= 0 <= age_range[1]
    game_count = F.count_distinct("appid") if spans_release else F.count_if("counts")
    points = (
        segment_rows(core.months, segment_members(core, segmentations), age_range)
        .groupBy("segmentation", "segment", AGE)
        .agg(
            F.avg("avg_players").alias("avg_players"), game_count.alias("games_sampled")
        )
    )
    segment_type = F.get(F.lit([seg.name for seg in segmentations]), "segmentation")
    min_games = F.get(F.lit([seg.min_games for seg in segmentations]), "segmentation")
    return points.filter(F.col("games_sampled") >= min_games).select(
        segment_type.alias("segment_type"),
        "segment",
        AGE,
        "avg_players",
        "games_sampled",
    )


def chart(core: Core, segmentation: Segmentation) -> DataFrame:
    """Return the curves for one segmentation together with the overall curve."""
    return compute_cohort_curves(core, [segmentation, OVERALL]).selectExpr(
        "segment AS series", AGE, "avg_players"
    )
