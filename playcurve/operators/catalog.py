"""Parse raw catalogue pages into a list of apps for each run."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcurve.functions.json_body import json_object_sql
from playcurve.operators.dedup import keep_last
from playcurve.operators.payloads import HTTP_SUCCESS_SQL

_PAGE_SCHEMA = """response: struct<
    apps: array<struct<appid: bigint, name: string>>,
    have_more_results: boolean,
    last_appid: bigint>"""


def parse_pages(payloads: DataFrame) -> DataFrame:
    """Parse catalogue payloads into a ``page`` column, setting ``reason`` on failure."""
    page = F.expr(
        f"if({HTTP_SUCCESS_SQL}, {json_object_sql('body', _PAGE_SCHEMA)}, NULL)"
    )
    reason_sql = f"""CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN NOT {HTTP_SUCCESS_SQL} THEN 'http_error'
        WHEN page IS NULL THEN 'malformed_json' END"""
    # explode() blocks predicate pushdown on the page, which would parse the JSON a second time.
    pages = payloads.filter("source = 'catalog'").withColumn(
        "page", F.explode(F.array(page))
    )
    return pages.withColumn("reason", F.expr(reason_sql))


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Return each page's entry counts and pagination cursor, or nulls if the page is unusable."""
    appids_sql = "coalesce(page.response.apps.appid, array())"
    has_more_sql = "page.response.have_more_results IS TRUE"
    return pages.withColumn("usable", F.isnull("reason")).selectExpr(
        "fetch_seq",
        "run_month",
        "usable",
        f"if(usable, size({appids_sql}), NULL) AS app_entries",
        f"if(usable, size(array_compact({appids_sql})), NULL) AS entries_with_id",
        f"if(usable, {has_more_sql}, NULL) AS have_more_results",
        "page.response.last_appid",
    )


def app_entries(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per entry with a non-null app id, including id 0.

    Missing names default to the empty string.
    """
    return (
        pages.selectExpr("*", "posexplode(page.response.apps) AS (entry_pos, app)")
        .filter("app.appid IS NOT NULL")
        .selectExpr(
            "run_month", "fetch_seq", "entry_pos", "app.appid", "nvl(app.name, '') name"
        )
    )


def get_latest_names(entries: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate to the latest name per key, since pages overlap and apps get renamed."""
    return keep_last(entries, keys, "fetch_seq", "entry_pos").select(*keys, "name")


def find_complete_runs(pages: DataFrame) -> DataFrame:
    """Return the runs where every page is usable and the last page reports no more results."""
    is_complete = F.expr(
        "bool_and(usable) AND NOT max_by(have_more_results, fetch_seq) AS whole"
    )
    return (
        summarize_pages(pages)
        .groupBy("run_month")
        .agg(is_complete)
        .filter("whole")
        .select("run_month")
    )


def diff_app_lists(
    app_lists: DataFrame, runs: Sequence[str], complete_runs: Sequence[str]
) -> DataFrame:
    """Return the apps ``added``, ``renamed`` or ``removed`` between consecutive runs.

    ``runs`` must be in order. Each entry is emitted as the new state for its own run and as the
    old state for the next, so a single aggregation compares all consecutive lists.
    ``walks_complete`` is true when both runs are in ``complete_runs``.
    """
    comparable_runs = [
        run
        for prev, run in pairwise(runs)
        if prev in complete_runs and run in complete_runs
    ]
    run_order = F.lit(list(runs)).cast("array<string>")
    with_next_run = app_lists.withColumn(
        "next_run", F.get(run_order, F.array_position(run_order, app_lists.run_month))
    )
    unpivot_sql = "stack(2, run_month, NULL, name, next_run, name, NULL) (run_month, old_name, new_name)"
    change_sql = "if(old_name IS NULL, 'added', if(new_name IS NULL, 'removed', 'renamed')) AS change"
    return (
        with_next_run.selectExpr("appid", unpivot_sql)
        .filter(F.col("run_month").isin(list(runs[1:])))
        .groupBy("run_month", "appid")
        .agg(F.max("old_name").alias("old_name"), F.max("new_name").alias("new_name"))
        .filter("old_name IS DISTINCT FROM new_name")
        .selectExpr("run_month", "appid", change_sql, "old_name", "new_name")
        .withColumn("walks_complete", F.col("run_month").isin(comparable_runs))
    )
