"""Numeric parsing and arithmetic helpers that return null instead of raising errors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from playcurve.functions.text import as_column, full_match

INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def cast_matching(text: Column | str, pattern: str, sql_type: str) -> Column:
    """Cast text that fully matches ``pattern``; non-matching or out-of-range values become null.

    A plain cast is too lenient: it accepts ``1d``, ``NaN`` and ``yes``, and ignores padding.
    """
    return F.when(full_match(text, pattern), as_column(text).try_cast(sql_type))


def parse_formatted_number(text: Column | str) -> Column:
    """Parse a number formatted for display, such as ``1,200.5``, ``-4.1%`` or ``+Inf%``."""
    cleaned = F.translate(text, ",+%", "")
    return cast_matching(cleaned, rf"{DECIMAL}|-?(?i:inf|infinity)", "double")


def to_exact_int(value: Column) -> Column:
    """Cast a double to int, returning null if it has a fractional part or overflows."""
    return F.when(value % 1 == 0, value.try_cast("int"))


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN; null input returns null."""
    return F.abs(value) < math.inf


def safe_ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles without rounding; null if the divisor is 0 or either operand is null."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )
