"""Jobs that parse every landed response into rows, regardless of ledger state."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playcurve.operators import payloads
from playcurve.operators.collection import merge_dimensions
from playcurve.operators.core import StagedCore
from playcurve.operators.stacking import stack, union_all
from playcurve.plans.base import job, read_landed_payloads
from playcurve.schemas import (
    APP_DETAILS,
    CATEGORY,
    GENRE,
    RAW_PAYLOADS,
    TAG_KINDS,
    Table,
    TagKind,
)
from playcurve.session import run_concurrently
from playcurve.sources.store import Store
from playcurve.sources.tables import input_table_reader

_OUTCOME_COLUMNS = {"outcome": "string", "reason": "string"}
ACCEPTED_PAYLOADS = Table(
    "accepted_payloads",
    {"fetch_seq": "bigint", "source": "string", "appid": "bigint", **_OUTCOME_COLUMNS},
)
QUARANTINED_PAYLOADS = Table(
    "quarantined_payloads", {**RAW_PAYLOADS.columns, **_OUTCOME_COLUMNS}
)
MERGED_TAGS = Table(
    "merged_tags",
    {
        "tag_type": "string",
        "tag_id": "bigint",
        "description": "string",
        "is_new": "boolean",
    },
)


def _read_classified_payloads(
    spark: SparkSession, data_dir: str, source: str
) -> DataFrame:
    return payloads.parse_and_classify(read_landed_payloads(spark, data_dir), [source])


@job
def payload_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each per-app response as loaded, skipped or failed; quarantine the failed ones."""
    classified = payloads.parse_and_classify(read_landed_payloads(spark, data_dir))
    tables = (QUARANTINED_PAYLOADS, ACCEPTED_PAYLOADS)
    route = f"if(outcome = 'failed', '{QUARANTINED_PAYLOADS.name}', '{ACCEPTED_PAYLOADS.name}')"
    with Store(spark, out_dir).commit() as commit:
        commit.replace_routed(tables, classified, route, "outcomes")
    return union_all(
        commit.read(table).select(*ACCEPTED_PAYLOADS.columns) for table in tables
    )


@job
def app_details_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each successful details response into a staging row."""
    rows = payloads.details_rows(_read_classified_payloads(spark, data_dir, "details"))
    return rows.select("fetch_seq", *APP_DETAILS.fields)


@job
def app_reviews_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each successful review summary into a staging row."""
    return payloads.review_rows(
        _read_classified_payloads(spark, data_dir, "reviews")
    ).drop("run_month")


@job
def app_tags_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the genres and categories from each details response, with their positions."""
    return payloads.tag_rows(
        _read_classified_payloads(spark, data_dir, "details")
    ).drop("run_month")


def _read_tag_rows(spark: SparkSession, data_dir: str, kind: TagKind) -> DataFrame:
    return payloads.tag_rows(
        _read_classified_payloads(spark, data_dir, "details"), [kind]
    ).selectExpr(
        "fetch_seq", "appid", "tag_pos", f"tag_id AS {kind.id_column}", "description"
    )


@job
def app_genres_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the genres from each details response."""
    return _read_tag_rows(spark, data_dir, GENRE)


@job
def app_categories_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the store categories from each details response."""
    return _read_tag_rows(spark, data_dir, CATEGORY)


@job
def tag_bridge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the app-to-tag bridge rows for staging, one per occurrence."""
    return app_tags_extract(spark, data_dir).select("tag_type", "appid", "tag_id")


@job
def dimension_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new tags from the responses into both dimensions, preserving existing descriptions.

    Starts from the dimensions previously merged into ``out_dir``, falling back to staging.
    """
    staged = StagedCore(input_table_reader(spark, data_dir, required=False))
    with Store(spark, out_dir).commit() as commit:

        def read_dimension(kind: TagKind) -> DataFrame:
            is_stored = commit.holds(kind.dimension)
            entries = (
                commit.read(kind.dimension) if is_stored else staged.dimension(kind)
            )
            return entries.withColumnRenamed(kind.id_column, "tag_id")

        def write_dimension(kind: TagKind) -> None:
            entries = commit.read(MERGED_TAGS).filter(f"tag_type = '{kind.name}'")
            commit.replace(
                kind.dimension, entries.withColumnRenamed("tag_id", kind.id_column)
            )

        existing = stack(
            {kind.name: read_dimension(kind) for kind in TAG_KINDS}, "tag_type"
        )
        commit.replace(
            MERGED_TAGS, merge_dimensions(existing, app_tags_extract(spark, data_dir))
        )
        run_concurrently(spark, [partial(write_dimension, kind) for kind in TAG_KINDS])
    return commit.read(MERGED_TAGS)


@job
def html_table_rows(
    spark: SparkSession, data_dir: str, css_class: str = payloads.PLAYER_TABLE_CLASS
) -> DataFrame:
    """Extract cell text from the HTML table matching ``css_class`` on each player page."""
    return payloads.html_table_rows(read_landed_payloads(spark, data_dir), css_class)


@job
def monthly_rows_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the monthly rows from each valid player page, leaving numbers as raw strings."""
    return payloads.extract_raw_monthly_rows(
        _read_classified_payloads(spark, data_dir, "players")
    ).drop("run_month")


@job
def player_history_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid player page into typed monthly rows."""
    return payloads.player_rows(
        _read_classified_payloads(spark, data_dir, "players")
    ).drop("run_month")
