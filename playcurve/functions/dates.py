"""Parse release dates and month keys, and compute months since release.

No timestamp parser is used, so results are independent of the session's time zone, locale and
parser policy. The ``*_sql`` functions return SQL strings, which lets the published views and the
DataFrame jobs share one definition.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from playcurve.functions.text import WHITE_SPACE, full_match

# English month names, as comma-separated lists for find_in_set.
MONTH_NAMES = "january,february,march,april,may,june,july,august,september,october,november,december"
MONTH_ABBREVIATIONS = ",".join(name[:3] for name in MONTH_NAMES.split(","))

# Release date formats used by the store: Jan 5, 2020 / March 2020 / Q3 2021 / 2020.
RELEASE_DAY = r"\A[A-Za-z]{3}\s+\d{1,2},\s+\d{4}\z"
RELEASE_MONTH = r"\A[A-Za-z]+\s+\d{4}\z"
RELEASE_QUARTER = r"\AQ[1-4]\s+\d{4}\z"
RELEASE_YEAR = r"\A\d{4}\z"

# Label of the current, partial month on a player page.
CURRENT_MONTH_LABEL = "Last 30 Days"

YEAR = r"(?!0000)\d{4}"


def _name_index_sql(word: str, names: str) -> str:
    """Build SQL for an ASCII word's 1-based index in ``names``, ignoring case; 0 if not found."""
    return f"find_in_set(translate({word}, '{ascii_uppercase}', '{ascii_lowercase}'), '{names}')"


def release_date_sql(text: str) -> str:
    """Build SQL that parses a release date to the first day of its period, or null if invalid.

    Every format ends with the year, so only the month and day are format-specific. An unknown
    month name maps to month 0, which the final cast rejects along with invalid days.
    """
    return f"""try_cast(concat(nullif(right({text}, 4), '0000'), '-', CASE
        WHEN {text} RLIKE r'{RELEASE_DAY}' THEN concat(
            {_name_index_sql(f"left({text}, 3)", MONTH_ABBREVIATIONS)},
            '-', regexp_extract({text}, '[0-9]+', 0))
        WHEN {text} RLIKE r'{RELEASE_MONTH}' THEN
            string({_name_index_sql(f"regexp_extract({text}, '[A-Za-z]+', 0)", MONTH_NAMES)})
        WHEN {text} RLIKE r'{RELEASE_QUARTER}' THEN string(3 * int(substr({text}, 2, 1)) - 2)
        WHEN {text} RLIKE r'{RELEASE_YEAR}' THEN '1'
    END) AS date)"""


def normalize_release_date(column: str) -> Column:
    """Parse a column of free-text release dates; unparseable values become null."""
    return F.expr(release_date_sql(column))


def register_release_date_function(
    spark: SparkSession, name: str = "format_release_date", temporary: bool = True
) -> None:
    """Register the parser as a SQL function. Spark inlines it, so it needs no Python worker."""
    spark.sql(
        f"CREATE OR REPLACE {'TEMPORARY' if temporary else ''} FUNCTION {name}"
        f"(release_text STRING) RETURNS DATE RETURN {release_date_sql('release_text')}"
    )


def is_month_key(text: Column | str) -> Column:
    """Check whether the text is exactly a valid ``YYYY-MM`` month; null input returns null."""
    return full_match(text, rf"{YEAR}-(?:0[1-9]|1[0-2])")


def parse_month_label_sql(label: str, fetched_at: str) -> str:
    """Build SQL that parses a player page's row label to ``YYYY-MM``, or null if invalid.

    The partial month resolves to the UTC month of the fetch, so reprocessing is deterministic.
    """
    name = rf"regexp_extract({label}, r'\A([A-Za-z]++){WHITE_SPACE}++{YEAR}\z')"
    suffixes = ", ".join(f"'-{month:02d}'" for month in range(1, 13))
    fetch_date = f"date_from_unix_date(int(floor(unix_seconds({fetched_at}) / 86400)))"
    return rf"""coalesce(
        concat(right({label}, 4), array(NULL, {suffixes})[{_name_index_sql(name, MONTH_NAMES)}]),
        if({label} RLIKE r'\A(?i){CURRENT_MONTH_LABEL}\z', left(string({fetch_date}), 7), NULL))"""


def parse_month_label(label: str, fetched_at: str = "fetched_at") -> Column:
    """Parse a column of row labels into month keys; see ``parse_month_label_sql``."""
    return F.expr(parse_month_label_sql(label, fetched_at))


def month_index_sql(date: str) -> str:
    """Build SQL for a sequential calendar month index, used to compute month differences."""
    return f"(12 * year({date}) + month({date}))"


def months_since_release_sql(month: str, release_date: str) -> str:
    """Build SQL for the months from release to the first day of ``month``, truncated toward zero.

    For a release on 15 January, December is -1, January and February are both 0 and March is 1.
    """
    partial_month = f"int({month} > {release_date} AND day({release_date}) > 1)"
    return (
        f"{month_index_sql(month)} - {month_index_sql(release_date)} - {partial_month}"
    )


def months_since_release(
    month: str = "month", release_date: str = "release_date"
) -> Column:
    """Return the whole months between two date columns; see ``months_since_release_sql``."""
    return F.expr(months_since_release_sql(month, release_date))
