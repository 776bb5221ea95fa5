"""Data quality reports on the staged data. These jobs never modify or reject records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcurve.operators import history, integrity, schema_drift
from playcurve.operators.core import StagedCore, has_valid_key
from playcurve.plans.base import job, read_landed_payloads, open_core
from playcurve.schemas import (
    APP_DETAILS,
    APP_PLAYERS,
    APP_REVIEWS,
    GAME_LIST,
    CORE_TO_STAGING,
    TAG_KINDS,
)
from playcurve.sources.tables import input_table_reader, read_table
from playcurve.sources.workspace import materialize, scratch_tables

_COLLECTED_TABLES = (APP_DETAILS, APP_REVIEWS, APP_PLAYERS)


@job
def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and apps in staging and core; fact counts include duplicates and orphans."""
    read = input_table_reader(spark, data_dir)
    return integrity.count_rows_and_apps(
        {
            **{f"staging.{table.name}": read(table) for table in _COLLECTED_TABLES},
            "core.app_combined_details": StagedCore(read).details,
            "core.player_metrics": read(APP_PLAYERS).filter(has_valid_key(APP_PLAYERS)),
        }
    )


@job
def tracked_app_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the apps that have any staged player history."""
    players = read_table(spark, data_dir, APP_PLAYERS)
    return players.agg(F.count_distinct("appid").alias("tracked_apps"))


@job
def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the details, reviews and player tables."""
    duplicates = integrity.duplicate_keys(
        input_table_reader(spark, data_dir), _COLLECTED_TABLES
    )
    return duplicates.select("table_name", "appid", "month", "n")


@job
def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the apps that have players, reviews or tags but no details."""
    read = input_table_reader(spark, data_dir)
    child_tables = (
        APP_PLAYERS,
        APP_REVIEWS,
        *(kind.staged_links for kind in TAG_KINDS),
    )
    return integrity.find_orphan_keys(
        {t.name: read(t) for t in child_tables}, read(APP_DETAILS), "appid"
    )


@job
def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the staged rows against the six primary key constraints in core."""
    return integrity.primary_key_report(
        input_table_reader(spark, data_dir), CORE_TO_STAGING.values()
    )


@job
def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the staged rows against the five foreign key constraints in core."""
    read = input_table_reader(spark, data_dir)
    return integrity.foreign_key_report(lambda table: read(CORE_TO_STAGING[table]))


@job
def data_dictionary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged rows with a non-game app type, invalid review metrics or a malformed month."""
    return integrity.find_data_dictionary_violations(
        input_table_reader(spark, data_dir)
    )


@job
def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count apps by whether they are listed and have details, reviews and player history."""
    read = input_table_reader(spark, data_dir)
    return integrity.compute_app_coverage(
        {
            "listed": read(GAME_LIST),
            "has_details": read(APP_DETAILS),
            "has_reviews": read(APP_REVIEWS),
            "has_players": read(APP_PLAYERS),
        }
    )


@job
def gain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gains inconsistent with the previous month, a sign of revised or mixed history."""
    return history.find_gain_mismatches(open_core(spark, data_dir).facts)


@job
def player_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing months within each game's history, which the retention curves silently omit."""
    return history.find_month_gaps(open_core(spark, data_dir).facts)


@job
def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON response fields per run and flag added or removed fields."""
    with scratch_tables(spark) as save:
        return materialize(
            schema_drift.profile_json_fields(
                read_landed_payloads(spark, data_dir), save
            )
        )
