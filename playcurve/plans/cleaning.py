"""Jobs that apply a single cleaning or labelling rule to a table, for inspection in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcurve.functions import dates, numbers, pricing
from playcurve.operators import payloads
from playcurve.operators.balance import lookup_join
from playcurve.operators.curves import AGE, align_to_release
from playcurve.operators.dedup import keep_last
from playcurve.plans.base import job, read_landed_payloads, open_core
from playcurve.plans.extraction import app_details_extract, monthly_rows_extract
from playcurve.schemas import APP_DETAILS, APP_PLAYERS, PLAYER_MEASURES
from playcurve.sources.tables import read_table


@job
def normalize_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged release date strings and register the ``format_release_date`` SQL function."""
    dates.register_release_date_function(spark)
    return read_table(spark, data_dir, APP_DETAILS).select(
        "load_seq",
        "appid",
        F.col("release_date").alias("release_text"),
        dates.normalize_release_date("release_date").alias("release_date"),
    )


@job
def release_date_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per release date string and parse each string with the SQL function."""
    dates.register_release_date_function(spark)
    raw_dates = read_table(spark, data_dir, APP_DETAILS).selectExpr(
        "release_date AS release_text"
    )
    return (
        raw_dates.groupBy("release_text")
        .agg(F.count("*").alias("staged_rows"))
        .withColumn("release_date", F.expr("format_release_date(release_text)"))
    )


@job
def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by app and month string, keeping the latest staged row and all null-key rows."""
    players = read_table(spark, data_dir, APP_PLAYERS)
    keyed = players.withColumn(
        "lone", F.expr("if(appid IS NULL OR month IS NULL, load_seq, NULL)")
    )
    return keep_last(keyed, [*APP_PLAYERS.key, "lone"], "load_seq").select(
        *APP_PLAYERS.columns
    )


@job
def drop_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop staged player rows with no matching app details, without deduplicating."""
    apps = read_table(spark, data_dir, APP_DETAILS).select("appid").distinct()
    players = read_table(spark, data_dir, APP_PLAYERS)
    return lookup_join(players, apps, ["appid"], "load_seq", "semi").select(
        *APP_PLAYERS.columns
    )


@job
def join_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the developer and publisher arrays of each details response into strings."""
    details = app_details_extract(spark, data_dir)
    return details.select("fetch_seq", "appid", "developers", "publishers")


@job
def clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and parse the distinct numeric strings of each measure on valid player pages."""
    cells = monthly_rows_extract(spark, data_dir).unpivot(
        [], [*PLAYER_MEASURES], "measure", "text"
    )
    return (
        cells.groupBy("measure", "text")
        .agg(F.count("*").alias("cells"))
        .withColumn("value", numbers.parse_formatted_number("text"))
    )


@job
def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each player page row label into a month; a null month invalidates its page."""
    rows = payloads.html_table_rows(
        read_landed_payloads(spark, data_dir), keep=["fetched_at"]
    )
    return (
        rows.selectExpr("fetched_at", "size(cells) AS width", "get(cells, 0) AS label")
        .withColumn("month", dates.parse_month_label("label"))
        .groupBy("label", "month")
        .agg(
            F.count_if(F.col("width") >= len(payloads.PLAYER_CELLS)).alias("page_rows")
        )
        .filter("page_rows > 0")
    )


@job
def cents_to_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged price in cents with its exact value in dollars."""
    prices = read_table(spark, data_dir, APP_DETAILS).select(
        "load_seq", "appid", "price"
    )
    return prices.withColumn("price_usd", pricing.cents_to_dollars("price"))


@job
def months_since_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute months since release for each calendar month of a released game's history."""
    core = open_core(spark, data_dir)
    return align_to_release(core.months, core.details).select(
        "appid", "month", "release_date", AGE
    )


@job
def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive review ratio of every app, tracked or not; null if it has no reviews."""
    totals = open_core(spark, data_dir).apps.select(
        "appid", "total_positive", "total_reviews"
    )
    return totals.withColumn(
        "review_ratio", numbers.safe_ratio("total_positive", "total_reviews")
    )


@job
def price_bucket(
    spark: SparkSession, data_dir: str, unknown_label: str = pricing.TOP_TIER
) -> DataFrame:
    """Assign each app a price tier, using ``unknown_label`` for paid apps with no price."""
    apps = open_core(spark, data_dir).details.select("appid", "is_free", "price_usd")
    return apps.withColumn(
        "price_bucket", pricing.price_bucket(unknown_label=unknown_label)
    )


@job
def pricing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every app as free or paid."""
    apps = open_core(spark, data_dir).details.select("appid", "is_free")
    return apps.withColumn("model", pricing.pricing_model())
