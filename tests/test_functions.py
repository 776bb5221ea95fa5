import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from playcurve.functions import dates, numbers, pricing, text
from playcurve.functions.json_body import json_members_sql, json_object_sql
from tests.support import evaluate_column, frame, settings, collect_tuples

RELEASE_DATES = {
    "2020": date(2020, 1, 1),
    "0001": date(1, 1, 1),
    "Q3 2021": date(2021, 7, 1),
    "Q4\t\n2021": date(2021, 10, 1),
    "march 2025": date(2025, 3, 1),
    "May 2025": date(2025, 5, 1),
    "SEPTEMBER  1999": date(1999, 9, 1),
    "Nov 1, 2000": date(2000, 11, 1),
    "nOV  01,  2000": date(2000, 11, 1),
    "Feb 29, 2020": date(2020, 2, 29),
    "Oct 10, 1582": date(1582, 10, 10),
    **dict.fromkeys(
        [None, "", "COMING SOON", "To be announced", "q3 2021", "Q5 2021", "Q0 2021"]
    ),
    **dict.fromkeys(["15 Jan, 2020", "January 15, 2020", "Jan 15,2020"]),
    **dict.fromkeys([" 2020", "2020\n", "20200"]),
    **dict.fromkeys(
        ["Summer 2025", "Mar 2025", "Feb 29, 2021", "Jan 0, 2020", "Abc 1, 2020"]
    ),
    **dict.fromkeys(["0000", "Q1 0000", "Jan 1, 0000", "June\xa02020", "２０２０"]),
}


@pytest.mark.parametrize("zone", ["UTC", "America/Asuncion"])
def test_normalizes_release_dates_in_python_and_sql(spark, zone):
    dates.register_release_date_function(spark)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        for column in (
            dates.normalize_release_date("x"),
            F.expr("format_release_date(x)"),
        ):
            assert evaluate_column(spark, column, RELEASE_DATES) == RELEASE_DATES


def test_is_month_key_requires_exact_format(spark):
    expected = {
        **dict.fromkeys(["2020-01", "0001-12", "9999-12"], True),
        **dict.fromkeys(["0000-01", "2020-00", "2020-13"], False),
        **dict.fromkeys(["2020-1", "2020-01\n", "2020-01-01"], False),
        None: None,
    }
    assert evaluate_column(spark, dates.is_month_key("x"), expected) == expected


def test_parses_month_labels(spark):
    expected = {
        "March 2020": "2020-03",
        "DECEMBER\xa0 0001": "0001-12",
        "last 30 DAYS": "2025-05",
        **dict.fromkeys(["Mar 2020", "March 0000", "March 20", "March2020"]),
        **dict.fromkeys(["Last 7 Days", "", None]),
    }
    just_before_june = datetime(2025, 5, 31, 23, 59, 59, tzinfo=UTC)
    df = frame(
        spark,
        "x string, fetched_at timestamp",
        [(x, just_before_june) for x in expected],
    )
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        assert (
            dict(collect_tuples(df.select("x", dates.parse_month_label("x"))))
            == expected
        )


def test_months_since_release_matches_duckdb_whole_months(spark):
    date_pairs = [
        (date(2017 + n // 12, n % 12 + 1, 1), date(2017, 8, 25) + timedelta(days))
        for n in range(48)
        for days in range(200)
    ]
    df = frame(spark, "month date, release_date date", date_pairs)
    with settings(spark, {"spark.sql.session.timeZone": "America/Asuncion"}):
        ages = df.withColumn("months", dates.months_since_release()).toArrow()
    intervals = duckdb.from_arrow(ages).select(
        "months, age(month, release_date) AS span"
    )
    assert intervals.filter("months <> 12 * year(span) + month(span)").fetchall() == []


def test_parses_formatted_numbers(spark):
    expected = {
        "1,234.5": 1234.5,
        "+12.3%": 12.3,
        "-4.5%": -4.5,
        "1e+3": 1000.0,
        ".5": 0.5,
        "+Inf%": math.inf,
        "-INF": -math.inf,
        **dict.fromkeys(
            ["-", "", "n/a", "NaN", "1d", "1f", "0x10", "1 2", "--1", None]
        ),
    }
    assert (
        evaluate_column(spark, numbers.parse_formatted_number("x"), expected)
        == expected
    )


def test_to_exact_int_is_null_for_fractional_or_out_of_range_values(spark):
    expected = {
        12.0: 12,
        -(2.0**31): -(2**31),
        **dict.fromkeys([7.25, 2.0**31, math.inf, None]),
    }
    assert (
        evaluate_column(spark, numbers.to_exact_int(F.col("x")), expected, "double")
        == expected
    )


def test_safe_ratio_is_null_for_zero_or_null_denominator(spark):
    expected = {4: 0.25, 0: None, None: None}
    assert (
        evaluate_column(spark, numbers.safe_ratio(F.lit(1), "x"), expected, "int")
        == expected
    )


def test_cents_to_dollars_preserves_precision(spark):
    expected = {
        999: Decimal("9.99"),
        0: 0,
        2**31 - 1: Decimal("21474836.47"),
        None: None,
    }
    assert (
        evaluate_column(spark, pricing.cents_to_dollars("x"), expected, "int")
        == expected
    )


def test_price_bucket_upper_bounds_are_exclusive(spark):
    expected = {
        **{0: "Budget", 999: "Budget", 1000: "Mid-Tier", 2999: "Mid-Tier"},
        **{3000: "Premium", 5999: "Premium", 6000: "High-End", None: "High-End"},
    }
    assert (
        evaluate_column(
            spark, pricing.price_bucket("false", "x / 100"), expected, "int"
        )
        == expected
    )
    custom_bucket = pricing.price_bucket(
        "false", "x", {"Dear": 50, "Kid's": 5}, unknown_label="Unknown"
    )
    expected = {4: "Kid's", 5: "Dear", 50: "High-End", None: "Unknown"}
    assert evaluate_column(spark, custom_bucket, expected, "int") == expected


def test_apps_are_free_only_when_flag_is_true(spark):
    expected_models = {True: "Free", False: "Paid", None: "Paid"}
    expected_tiers = {True: "Free", False: "Budget", None: "Budget"}
    assert (
        evaluate_column(spark, pricing.pricing_model("x"), expected_models, "boolean")
        == expected_models
    )
    assert (
        evaluate_column(
            spark, pricing.price_bucket("x", "5"), expected_tiers, "boolean"
        )
        == expected_tiers
    )


def test_names_are_stripped_and_joined(spark):
    name_lists = [[" A ", "B\t"], ["\xa0A", None, "", "A"], [" "], [], None]
    df = frame(spark, "names array<string>", [(names,) for names in name_lists])
    assert collect_tuples(df.select(text.join_names("names"))) == [
        ("A;B",),
        ("A;;A",),
        *[(None,)] * 3,
    ]


def test_json_parsers_accept_only_a_single_well_formed_object(spark):
    # The malformed bodies are synthetic.
    expected = {
        **dict.fromkeys(
            ['{"a":1}', ' {"a":1}\n', "{}", '{"b":[{"c":"}]"}],"unparsed":1}'], True
        ),
        **dict.fromkeys([None, "", "null", "1", '"a"', "[]", '[{"a":1}]'], False),
        **dict.fromkeys(['{"a":1', '{"a":1,}'], False),
        **dict.fromkeys(
            ['{"a":1} x', '{"a":1}}', '{"a":1}{}', '{"a":1},{}', '{"a":1}]}'], False
        ),
        **dict.fromkeys(
            ["{'a':1}", '{"b":NaN}', '{"b":[1,}],"a":1}', '{"b":"\\x"}'], False
        ),
    }
    for parse_sql in (json_object_sql("x", "a: int"), json_members_sql("x")):
        assert (
            evaluate_column(spark, F.expr(parse_sql).isNotNull(), expected) == expected
        )
