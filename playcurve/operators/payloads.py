"""Parse and classify raw per-app responses, and flatten the valid ones into staging rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcurve.functions.dates import parse_month_label_sql
from playcurve.functions.html_table import cell_text_sql, row_cells_sql, table_rows_sql
from playcurve.functions.json_body import json_members_sql, json_object_sql
from playcurve.functions.numbers import (
    INTEGER,
    cast_matching,
    parse_formatted_number,
    to_exact_int,
)
from playcurve.functions.text import empty_to_null, join_names, let_sql
from playcurve.schemas import (
    APP_SOURCES,
    PLAYER_MEASURES,
    REVIEW_TOTALS,
    TAG_KINDS,
    TagKind,
)

HTTP_SUCCESS_SQL = "http_status < 400"

# CSS class of the monthly table on a player page, and the names of its leading columns.
PLAYER_TABLE_CLASS = "common-table"
PLAYER_CELLS = ("month", *PLAYER_MEASURES)

_LINEAGE_COLUMNS = ("run_month", "fetch_seq", "appid")
_TAG_LIST_SCHEMA = "array<struct<id: string, description: string>>"
_DETAILS_ENTRY_SCHEMA = f"""success boolean, data struct<
    type: string, name: string, is_free: boolean,
    developers: array<string>, publishers: array<string>,
    price_overview: struct<initial: int>, recommendations: struct<total: int>,
    release_date: struct<coming_soon: boolean, date: string>,
    genres: {_TAG_LIST_SCHEMA}, categories: {_TAG_LIST_SCHEMA}>"""
_REVIEW_SUMMARY_SCHEMA = ", ".join(
    f"{name}: int" for name in ("num_reviews", *REVIEW_TOTALS)
)

# Rules for failing or skipping a payload, as (reason, outcome, condition). The first match applies.
_TRANSPORT_RULES = (
    ("no_response", "failed", "http_status IS NULL"),
    ("http_error", "failed", f"NOT {HTTP_SUCCESS_SQL}"),
)
_BODY_RULES = {
    "details": (
        ("malformed_json", "failed", "details IS NULL"),
        ("no_success", "skipped", "details.success IS NOT TRUE"),
    ),
    "reviews": (
        ("malformed_json", "failed", "reviews IS NULL"),
        ("no_success", "skipped", "(reviews.success IN ('1', 'true')) IS NOT TRUE"),
    ),
    "players": (
        ("no_table", "failed", "players IS NULL"),
        ("unreadable_month", "failed", "exists(players, entry -> entry.month IS NULL)"),
        ("no_history", "skipped", "size(players) = 0"),
    ),
}


def _details_sql() -> str:
    """Build SQL to parse only the requested app's entry, since others may have any schema."""
    entry = f"from_json(nvl(try_element_at(members, string(appid)), '{{}}'), '{_DETAILS_ENTRY_SCHEMA}')"
    return let_sql(
        "members", json_members_sql("body"), f"if(members IS NULL, NULL, {entry})"
    )


def _reviews_sql() -> str:
    """Build SQL to parse reviews. ``success`` may be a number or boolean, so read it as a string."""
    return json_object_sql(
        "body", f"success: string, query_summary: struct<{_REVIEW_SUMMARY_SCHEMA}>"
    )


def _players_sql() -> str:
    """Build SQL to extract the position, month and unparsed measures of each complete table row."""
    num_cells = len(PLAYER_CELLS)
    cells = f"transform(slice({row_cells_sql('tr')}, 1, {num_cells}), td -> {cell_text_sql('td')})"
    entry = f"""if(size(cells) < {num_cells}, NULL, struct(
        row_pos AS row_pos,
        {parse_month_label_sql("cells[0]", "fetched_at")} AS month,
        {", ".join(f"cells[{i}] AS {name}" for i, name in enumerate(PLAYER_MEASURES, 1))}))"""
    rows = table_rows_sql("body", PLAYER_TABLE_CLASS)
    return f"array_compact(transform({rows}, (tr, row_pos) -> {let_sql('cells', cells, entry)}))"


_BODY_PARSE_SQL = {
    "details": _details_sql(),
    "reviews": _reviews_sql(),
    "players": _players_sql(),
}


def filter_app_payloads(
    payloads: DataFrame, sources: Sequence[str] = APP_SOURCES
) -> DataFrame:
    """Return payloads from the given per-app sources that have a non-null ``appid``."""
    return payloads.filter(F.col("source").isin(*sources) & F.isnotnull("appid"))


def parse_and_classify(
    payloads: DataFrame, sources: Sequence[str] = APP_SOURCES
) -> DataFrame:
    """Parse each per-app payload once, and add its ``outcome`` and ``reason``.

    The outcome is ``loaded`` if there are rows to load, ``skipped`` for a valid response with no
    rows, or ``failed`` if it must be refetched. The parsed body column is named after its source.
    """
    rules = list(_TRANSPORT_RULES)
    for source in sources:
        rules += [
            (r, o, f"source = '{source}' AND {condition}")
            for r, o, condition in _BODY_RULES[source]
        ]
    outcome_cases = " ".join(
        f"WHEN {condition} THEN '{outcome}'" for _, outcome, condition in rules
    )
    reason_cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, _, condition in rules
    )
    # The inline() generator blocks pushdown of outcome filters, which would parse the body twice.
    parse_exprs = (
        f"if(source = '{s}' AND {HTTP_SUCCESS_SQL}, {_BODY_PARSE_SQL[s]}, NULL) AS {s}"
        for s in sources
    )
    return (
        filter_app_payloads(payloads, sources)
        .selectExpr("*", f"inline(array(struct({', '.join(parse_exprs)})))")
        .selectExpr(
            "*",
            f"CASE {outcome_cases} ELSE 'loaded' END AS outcome",
            f"CASE {reason_cases} END AS reason",
        )
    )


def _filter_loaded(assessed: DataFrame, source: str) -> DataFrame:
    return assessed.filter(f"source = '{source}' AND outcome = 'loaded'")


def _is_valid_tag(tag: Column) -> Column:
    return (cast_matching(tag["id"], INTEGER, "bigint") != 0) & (
        tag["description"] != ""
    )


def details_fields() -> list[Column]:
    """Return the staging columns of a parsed details payload, excluding the app id."""
    return [
        empty_to_null("details.data.name").alias("name"),
        empty_to_null("details.data.type").alias("type"),
        F.col("details.data.is_free").alias("is_free"),
        F.col("details.data.release_date.coming_soon").alias("coming_soon"),
        empty_to_null("details.data.release_date.date").alias("release_date"),
        F.col("details.data.price_overview.initial").alias("price"),
        F.col("details.data.recommendations.total").alias("recommendations"),
        join_names("details.data.developers").alias("developers"),
        join_names("details.data.publishers").alias("publishers"),
    ]


def details_rows(assessed: DataFrame) -> DataFrame:
    """Return one staging row per loaded details payload, with tag link counts appended."""

    def count_links(kind: TagKind) -> Column:
        valid_tags = F.filter(f"details.data.{kind.plural}", _is_valid_tag)
        return (
            F.coalesce(F.array_size(valid_tags), F.lit(0))
            .cast("bigint")
            .alias(f"{kind.name}_links")
        )

    return _filter_loaded(assessed, "details").select(
        *_LINEAGE_COLUMNS, *details_fields(), *map(count_links, TAG_KINDS)
    )


def tag_rows(assessed: DataFrame, kinds: Sequence[TagKind] = TAG_KINDS) -> DataFrame:
    """Return one row per listed tag that has a non-zero integer id and a description."""
    stack_args = ", ".join(
        f"'{kind.name}', details.data.{kind.plural}" for kind in kinds
    )
    return (
        _filter_loaded(assessed, "details")
        .selectExpr(
            *_LINEAGE_COLUMNS, f"stack({len(kinds)}, {stack_args}) AS (tag_type, tags)"
        )
        .selectExpr(*_LINEAGE_COLUMNS, "tag_type", "posexplode(tags) AS (tag_pos, tag)")
        .filter(_is_valid_tag(F.col("tag")))
        .selectExpr(
            *_LINEAGE_COLUMNS,
            "tag_type",
            "tag_pos",
            "try_cast(tag.id AS bigint) tag_id",
            "tag.description",
        )
    )


def review_rows(assessed: DataFrame) -> DataFrame:
    """Return one staging row per loaded reviews payload, with null measures if it has no summary."""
    return _filter_loaded(assessed, "reviews").select(
        *_LINEAGE_COLUMNS, "reviews.query_summary.*"
    )


def extract_raw_monthly_rows(assessed: DataFrame) -> DataFrame:
    """Explode loaded player pages into rows with a parsed month and raw string measures."""
    return _filter_loaded(assessed, "players").selectExpr(
        *_LINEAGE_COLUMNS, "inline(players)"
    )


def player_rows(assessed: DataFrame) -> DataFrame:
    """Return typed staging rows from loaded player pages. Non-numeric measures become null."""
    return (
        extract_raw_monthly_rows(assessed)
        .withColumns(
            {measure: parse_formatted_number(measure) for measure in PLAYER_MEASURES}
        )
        .withColumn("peak_players", to_exact_int(F.col("peak_players")))
    )


def html_table_rows(
    payloads: DataFrame,
    css_class: str = PLAYER_TABLE_CLASS,
    keep: Sequence[str] = ("fetch_seq", "appid"),
) -> DataFrame:
    """Extract each row's cell text from the ``css_class`` table of successful player responses."""
    cells = f"transform({row_cells_sql('tr')}, td -> {cell_text_sql('td')})"
    return (
        filter_app_payloads(payloads, ["players"])
        .filter(HTTP_SUCCESS_SQL)
        .selectExpr(
            *keep, f"posexplode({table_rows_sql('body', css_class)}) AS (row_pos, tr)"
        )
        .selectExpr(*keep, "row_pos", f"{cells} AS cells")
    )
