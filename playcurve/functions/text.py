"""String helpers for whitespace, empty values and delimited lists of names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the four separator control characters, matching Python's str.strip.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
OUTER_WHITE_SPACE = rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z"
NAME_SEPARATOR = ";"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing existing Columns through."""
    return F.col(value) if isinstance(value, str) else value


def sql_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches; unlike ``$``, a trailing newline is not ignored."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def strip(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` leaves tabs and non-breaking spaces."""
    return F.regexp_replace(text, OUTER_WHITE_SPACE, "")


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, since the staging CSV format cannot distinguish the two."""
    return F.nullif(text, F.lit(""))


def join_names(names: Column | str) -> Column:
    """Join the stripped, non-null array elements with semicolons; an empty result becomes null."""
    return empty_to_null(F.array_join(F.transform(names, strip), NAME_SEPARATOR))


def split_names(text: Column | str) -> Column:
    """Split a semicolon-separated string into distinct, non-empty names without trimming."""
    return F.array_distinct(F.array_remove(F.split(text, NAME_SEPARATOR), ""))
