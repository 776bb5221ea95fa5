"""Parse and format fields in the collectors' CSV dialect.

Fields are comma-separated and optionally double-quoted. Embedded quotes are escaped by doubling,
backslashes are literal, and an empty field is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playcurve.functions.numbers import DECIMAL, INTEGER
from playcurve.functions.text import WHITE_SPACE

QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED_TEXT}"|[^",]*+)'
_VALUE_PATTERNS = {
    "int": INTEGER,
    "bigint": INTEGER,
    "double": rf"{DECIMAL}|[+-]?inf",
    "boolean": "(?i:true|false)",
}


def split_record_sql(record: str) -> str:
    """Build SQL that splits a record into unquoted fields, or yields null on malformed quoting.

    ``from_csv`` is unsuitable here because it silently repairs malformed quoting.
    """
    return rf"""CASE
        WHEN NOT contains({record}, '"') THEN split({record}, ',')
        WHEN {record} RLIKE r'\A{FIELD}(?:,{FIELD})*+\z' THEN transform(
            regexp_extract_all(concat({record}, ','), r'({FIELD}),'),
            field -> replace(regexp_replace(field, r'\A"|"\z', ''), '""', '"'))
    END"""


def parse_field_sql(field: str, sql_type: str) -> str:
    """Build SQL that parses a field as ``sql_type``; empty or invalid values become null."""
    if sql_type == "string":
        return f"nullif({field}, '')"
    is_valid = rf"{field} RLIKE r'\A(?:{_VALUE_PATTERNS[sql_type]})\z'"
    return f"if({is_valid}, try_cast({field} AS {sql_type}), NULL)"


def format_field(value: Column, sql_type: str) -> Column:
    """Format a value with the collectors' literals: ``True``, ``False``, ``inf`` and ``-inf``."""
    if sql_type == "boolean":
        return F.when(value, "True").when(~value, "False")
    if sql_type == "double":
        return F.replace(value.cast("string"), F.lit("Infinity"), F.lit("inf"))
    return value


def parse_leading_id(record: Column | str) -> Column:
    """Parse the first field as a bigint (null if invalid), ignoring the rest of the record."""
    id_pattern = rf'\A("?){WHITE_SPACE}*+({INTEGER}){WHITE_SPACE}*+\1(?:,|\z)'
    return F.regexp_extract(record, id_pattern, 2).try_cast("bigint")


def parse_id_field(record: Column, position: Column) -> Column:
    """Parse the id at zero-based ``position`` via ``parse_leading_id``, tolerating stray quotes."""
    skip_pattern = F.format_string(
        rf'\A(?:(?:"{QUOTED_TEXT}")?+[^,]*+(?:,|\z)){{%d}}', position
    )
    return parse_leading_id(F.regexp_replace(record, skip_pattern, ""))
