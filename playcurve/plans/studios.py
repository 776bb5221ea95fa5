"""Jobs for developer and publisher analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcurve.operators import studio_names, studios
from playcurve.plans.base import job, open_core
from playcurve.schemas import APP_DETAILS, Table
from playcurve.sources.store import Store
from playcurve.sources.tables import read_table
from playcurve.sources.workspace import materialize, scratch_tables

STUDIO_GROUPS = Table(
    "studio_groups",
    {
        "studio": "string",
        "group_name": "string",
        "group_studios": "bigint",
        "group_apps": "bigint",
    },
)
STUDIO_NAMES = Table(
    "studio_names",
    {
        "studio": "string",
        "canonical_name": "string",
        "matched_by": "string",
        "spelling_apps": "bigint",
    },
)


@job
def studio_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate games, reviews and players by raw developer and publisher name."""
    apps = studios.app_performance(open_core(spark, data_dir))
    return studios.aggregate_portfolios(studios.explode_studio_credits(apps))


@job
def studio_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group developers and publishers into connected components linked by shared games."""
    with scratch_tables(spark) as save:
        groups = studios.studio_groups(open_core(spark, data_dir).details, save)
        return Store(spark, out_dir).save(STUDIO_GROUPS, groups)


def _read_all_run_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return studios.explode_studio_credits(
        read_table(spark, data_dir, APP_DETAILS).dropna(subset="appid")
    )


def _materialize_credits(credits: DataFrame) -> DataFrame:
    """Materialize credits so Spark has accurate size stats and avoids an oversized broadcast."""
    return materialize(credits.select("appid", "studio_role", "studio"))


def _resolve_and_save_names(
    store: Store, credits: DataFrame, *thresholds: int
) -> DataFrame:
    with scratch_tables(store.spark) as save:
        return store.save(
            STUDIO_NAMES, studio_names.resolve_names(credits, save, *thresholds)
        )


@job
def studio_name_resolution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_established_apps: int = studio_names.MIN_ESTABLISHED_APPS,
    min_distinctive_letters: int = studio_names.MIN_DISTINCTIVE_LETTERS,
) -> DataFrame:
    """Map studio name variants from all runs to canonical names, with app counts for both.

    A name with fewer than ``min_established_apps`` apps is treated as a typo of an established
    name one edit away if they share an app, or if the established name has at least
    ``min_distinctive_letters`` letters excluding generic words such as "Games".
    """
    store = Store(spark, out_dir)
    credits = _read_all_run_credits(spark, data_dir)
    name_mapping = _resolve_and_save_names(
        store, credits, min_established_apps, min_distinctive_letters
    )
    app_counts = (
        studio_names.apply_canonical_names(_materialize_credits(credits), name_mapping)
        .groupBy(F.col("studio").alias("canonical_name"))
        .agg(F.count_distinct("appid").alias("studio_apps"))
    )
    return name_mapping.join(app_counts, "canonical_name").select(
        *STUDIO_NAMES.columns, "studio_apps"
    )


@job
def resolved_studio_portfolio(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_established_apps: int = studio_names.MIN_ESTABLISHED_APPS,
    min_distinctive_letters: int = studio_names.MIN_DISTINCTIVE_LETTERS,
) -> DataFrame:
    """Aggregate games, reviews and players by canonical studio name."""
    core = open_core(spark, data_dir)
    store = Store(spark, out_dir)
    credits = _read_all_run_credits(spark, data_dir)
    name_mapping = _resolve_and_save_names(
        store, credits, min_established_apps, min_distinctive_letters
    )
    latest_credits = _materialize_credits(studios.explode_studio_credits(core.details))
    credits = studio_names.apply_canonical_names(latest_credits, name_mapping)
    return studios.aggregate_portfolios(
        credits.join(studios.app_performance(core), "appid")
    )
