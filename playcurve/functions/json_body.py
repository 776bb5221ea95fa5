"""Strict parsing of response bodies that must be exactly one JSON object."""

from __future__ import annotations

from playcurve.functions.text import let_sql

_END_SENTINEL = "__end_of_body__"
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'unparsed')"""


def _parse_single_value_sql(body: str, sql_type: str) -> str:
    """Build SQL that parses the body as the first element of an array, followed by a sentinel.

    On its own, ``from_json`` ignores trailing content and returns partial results for truncated
    input. The sentinel is the second element only if the body is exactly one JSON value.
    """
    wrapped = f"""concat('{{"items":[', {body}, ',{{"{_END_SENTINEL}":"."}}]}}')"""
    parsed = f"from_json({wrapped}, 'items array<{sql_type}>, unparsed string', {_STRICT_JSON_OPTIONS})"
    is_valid = (
        f"frame.unparsed IS NULL AND get(frame.items, 1)['{_END_SENTINEL}'] IS NOT NULL"
    )
    return let_sql("frame", parsed, f"if({is_valid}, get(frame.items, 0), NULL)")


def json_object_sql(body: str, fields: str) -> str:
    """Build SQL that parses an object's ``fields`` (``name: type, ...``); null if malformed."""
    return _parse_single_value_sql(body, f"struct<{fields}, {_END_SENTINEL}: string>")


def json_members_sql(body: str) -> str:
    """Build SQL that parses an object into a ``map<string, string>``; null if malformed."""
    return _parse_single_value_sql(body, "map<string, string>")
