"""Key constraint checks, audits, and deletes that preserve referential integrity.

Every check first aggregates its tables to one row per key. This avoids joining raw rows, so a
hot key with millions of duplicates causes no skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcurve.functions.dates import is_month_key
from playcurve.operators.stacking import stack, sum_by_label, union_all
from playcurve.schemas import (
    APP_DETAILS,
    APP_PLAYERS,
    APP_REVIEWS,
    CORE_TABLES,
    FOREIGN_KEYS,
    Table,
    TableReader,
    TagKind,
)


class IntegrityError(RuntimeError):
    """Raised when a change would violate a primary or foreign key constraint in core."""


def _count_rows_by_key(read: TableReader, tables: Iterable[Table]) -> DataFrame:
    """Count rows per table and key value as ``n``, including null keys.

    Each table is aggregated separately, so tables bucketed by app need no shuffle.
    """

    def count_by_key(table: Table) -> DataFrame:
        has_null = F.expr(" OR ".join(f"{column} IS NULL" for column in table.key))
        return (
            read(table)
            .groupBy(*table.key)
            .agg(has_null.alias("has_null"), F.expr("count(*) n"))
        )

    key_counts = stack({table.name: count_by_key(table) for table in tables})
    return key_counts.select(*key_counts.drop("has_null", "n").columns, "has_null", "n")


def duplicate_keys(read: TableReader, tables: Iterable[Table]) -> DataFrame:
    """Return the duplicate keys with their row counts."""
    return _count_rows_by_key(read, tables).filter("n > 1").drop("has_null")


def primary_key_report(read: TableReader, tables: Iterable[Table]) -> DataFrame:
    """Report null and duplicate key counts per table, with ``passed`` set if both are zero."""
    tables = list(tables)
    metrics = {
        "null_keys": "if(has_null, n, 0)",
        "duplicate_keys": "NOT has_null AND n > 1",
        "surplus_rows": "if(has_null, 0, n - 1)",
    }
    report = sum_by_label(
        _count_rows_by_key(read, tables), [table.name for table in tables], metrics
    )
    return report.withColumn("passed", F.expr("null_keys = 0 AND duplicate_keys = 0"))


def find_orphan_keys(
    children: Mapping[str, DataFrame], parent: DataFrame, join_key: str
) -> DataFrame:
    """Return each child's non-null keys missing from the parent, with a ``child_rows`` count."""
    child_keys = stack(
        {name: df.select(join_key) for name, df in children.items()}
    ).dropna()
    key_counts = child_keys.groupBy("table_name", join_key).agg(
        F.count("*").alias("child_rows")
    )
    return key_counts.join(parent.select(join_key).distinct(), join_key, "anti").select(
        *key_counts.columns
    )


def foreign_key_report(read: TableReader) -> DataFrame:
    """Report the number of orphan rows and distinct missing keys for each core foreign key."""
    all_keys = union_all(
        read(table).selectExpr(
            f"'{fk.name}' constraint_name",
            f"{fk.column} id",
            f"{table is fk.parent} is_parent",
        )
        for fk in FOREIGN_KEYS
        for table in (fk.child, fk.parent)
    )
    orphan_keys = (
        all_keys.dropna()
        .groupBy("constraint_name", "id")
        .agg(F.count("*").alias("n"), F.bool_or("is_parent").alias("has_parent"))
        .filter("NOT has_parent")
    )
    constraint_names = [fk.name for fk in FOREIGN_KEYS]
    return sum_by_label(
        orphan_keys,
        constraint_names,
        {"violations": "n", "missing_keys": "1"},
        "constraint_name",
    )


def validate_core_keys(read: TableReader, primary_keys: bool = True) -> None:
    """Raise ``IntegrityError`` if a core key constraint is violated.

    Checks the five foreign keys and, if ``primary_keys`` is set, the six primary keys.
    """
    read = cache(read)
    violations = (
        foreign_key_report(read).filter("violations > 0").select("constraint_name")
    )
    if primary_keys:
        pk_violations = primary_key_report(read, CORE_TABLES).filter("NOT passed")
        violations = violations.union(
            pk_violations.selectExpr("concat('primary key of ', table_name)")
        )
    if constraint_names := sorted(row.constraint_name for row in violations.collect()):
        raise IntegrityError(f"core violates: {', '.join(constraint_names)}")


def count_rows_and_apps(dataframes: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and distinct apps in each named DataFrame."""
    appids = stack({name: df.select("appid") for name, df in dataframes.items()})
    app_counts = appids.groupBy("table_name", "appid").count()
    return sum_by_label(
        app_counts,
        dataframes,
        {"row_count": "count", "distinct_apps": "appid IS NOT NULL"},
    )


def compute_app_coverage(dataframes: Mapping[str, DataFrame]) -> DataFrame:
    """Count the apps in each combination of the DataFrames; each name becomes a flag column."""
    occurrences = union_all(
        df.selectExpr("appid", *(f"{flag == name} AS {flag}" for flag in dataframes))
        for name, df in dataframes.items()
    )
    flags = (F.bool_or(flag).alias(flag) for flag in dataframes)
    app_flags = occurrences.filter("appid IS NOT NULL").groupBy("appid").agg(*flags)
    return app_flags.groupBy(*dataframes).agg(F.count("*").alias("apps"))


def find_data_dictionary_violations(read: TableReader) -> DataFrame:
    """Return one row per staged row and violated data dictionary rule, scanning each table once."""
    rules_by_table = {
        APP_DETAILS: {"not_a_game": F.expr("type IS DISTINCT FROM 'game'")},
        APP_REVIEWS: {
            "score_range": F.expr("review_score NOT BETWEEN 1 AND 10"),
            "review_sum": F.expr(
                "bigint(total_positive) + total_negative <> total_reviews"
            ),
        },
        APP_PLAYERS: {"month_format": F.isnull("month") | ~is_month_key("month")},
    }
    violations = {}
    for table, rules in rules_by_table.items():
        rule_name = F.explode(
            F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
        )
        violations[table.name] = read(table).select(
            "load_seq", rule_name.alias("rule_name"), "appid"
        )
    return stack(violations).filter("rule_name IS NOT NULL")


def cascade_delete(read: TableReader, appids: DataFrame) -> dict[Table, DataFrame]:
    """Return the four app-keyed core tables without the given apps, their facts and their links."""
    app_tables = (table for table in CORE_TABLES if "appid" in table.key)
    return {table: read(table).join(appids, "appid", "anti") for table in app_tables}


def count_tag_usage(dimension: DataFrame, links: DataFrame, kind: TagKind) -> DataFrame:
    """Return each dimension row with its link count and whether those links block deletion."""
    usage = links.groupBy(kind.id_column).count()
    return dimension.join(usage, kind.id_column, "left").selectExpr(
        *dimension.columns,
        "coalesce(count, 0) AS linked_apps",
        "count IS NOT NULL AS blocked",
    )


def restrict_delete(usage: DataFrame, requests: DataFrame, kind: TagKind) -> DataFrame:
    """Return the dimension after applying tag delete requests with ON DELETE RESTRICT semantics.

    ``usage`` comes from ``count_tag_usage``; ``requests`` pairs a ``request_id`` with tag ids.
    Each request is atomic: if any of its tags is in use, it deletes none of them.
    """
    requested_tags = requests.select("request_id", kind.id_column).distinct()
    blocked_requests = requested_tags.join(
        usage.filter("blocked"), kind.id_column
    ).select("request_id")
    ids_to_delete = (
        requested_tags.join(blocked_requests, "request_id", "anti")
        .select(kind.id_column)
        .distinct()
    )
    return usage.join(ids_to_delete, kind.id_column, "anti").select(
        *kind.dimension.columns
    )
