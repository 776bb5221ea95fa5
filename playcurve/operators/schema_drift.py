"""Profile the JSON fields in each run's responses and detect schema drift between runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcurve.functions.json_body import json_members_sql
from playcurve.operators.balance import lookup_join
from playcurve.operators.stacking import union_all

JSON_SOURCES = ("catalog", "details", "reviews")

_PAYLOAD_KEY = ("source", "run_month", "fetch_seq")
_JSON_TYPE_SQL = """CASE left(nvl(schema_of_variant(value), 'VOID'), 4)
    WHEN 'OBJE' THEN 'object' WHEN 'ARRA' THEN 'array' WHEN 'STRI' THEN 'string'
    WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number' END"""
# The top-level key of a details body is the app id. It is data, not schema, so it becomes '*'.
_CHILDREN_SQL = """if(json_type = 'object',
    transform(map_entries(CAST(value AS map<string, variant>)), member -> (
        concat(path, '.', if(path = '$' AND source = 'details', '*', member.key)) AS path,
        member.value AS value)),
    transform(CAST(value AS array<variant>), item -> (path || '[]' AS path, item AS value)))"""


def _explode_children(containers: DataFrame) -> DataFrame:
    """Explode objects and arrays into one row per child, setting ``value`` to null for scalars."""
    children = containers.selectExpr(*_PAYLOAD_KEY, f"inline({_CHILDREN_SQL})")
    children = children.withColumn("json_type", F.expr(_JSON_TYPE_SQL))
    return children.withColumn(
        "value", F.expr("if(json_type IN ('object', 'array'), value, NULL)")
    )


def profile_json_fields(
    payloads: DataFrame, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Count the payloads containing each ``path`` and ``json_type``, per source and run.

    Only successful responses whose body is a single JSON object are included. Every path and type
    seen in a source gets a row for each of that source's runs, and ``drift`` flags where it
    ``appeared`` or ``vanished``. Bodies are traversed breadth-first, with no depth limit.
    """
    body_sql = f"if({json_members_sql('body')} IS NOT NULL, try_parse_json(body), NULL)"
    successful = payloads.filter(F.col("source").isin(*JSON_SOURCES)).filter(
        "http_status < 400"
    )
    roots = save(
        successful.selectExpr(
            *_PAYLOAD_KEY, "'$' path", f"{body_sql} value", "'object' json_type"
        )
    )
    valid_roots = roots.filter("value IS NOT NULL")

    levels = [save(_explode_children(valid_roots))]
    while not (
        containers := levels[-1].filter("json_type IN ('object', 'array')")
    ).isEmpty():
        levels.append(save(_explode_children(containers)))

    field_key = ("source", "path", "json_type")
    field_counts = (
        union_all(level.drop("value") for level in levels)
        .groupBy(*field_key, "run_month")
        .agg(F.count_distinct("fetch_seq").alias("payloads"))
        .groupBy(*field_key)
        .agg(F.expr("map_from_entries(collect_list((run_month, payloads))) AS by_run"))
    )
    previous_run = F.lag("run_month").over(
        Window.partitionBy("source").orderBy("run_month")
    )
    runs = (
        valid_roots.groupBy("source", "run_month")
        .agg(F.count("*").alias("taken"))
        .withColumn("previous", previous_run)
        .groupBy("source")
        .agg(F.expr("collect_list((run_month, previous, taken)) AS runs"))
    )
    current_count = "try_element_at(by_run, run_month)"
    previous_count = "try_element_at(by_run, previous)"
    drift_sql = f"""CASE WHEN previous IS NULL OR isnull({current_count}) = isnull({previous_count}) THEN NULL
        WHEN {current_count} IS NULL THEN 'vanished' ELSE 'appeared' END"""
    return (
        lookup_join(field_counts, save(runs), ["source"], "path")
        .selectExpr("*", "inline(runs)")
        .selectExpr(
            "source",
            "run_month",
            "path",
            "json_type",
            f"nvl({current_count}, 0) AS payloads",
            f"nvl({current_count}, 0) / taken AS payload_share",
            f"{drift_sql} AS drift",
        )
    )
