"""Test profiles, curves and trends against hand-calculated results."""

import math
from datetime import date

import pandas as pd
import pytest

from playcurve.operators import curves, ranking
from playcurve.plans import games as reports
from playcurve.plans import quality, retention, warehouse
from tests.samples import games
from tests.support import assert_same_rows, frame, collect_tuples, write_tables


def test_pricing_profile_metrics(spark, five_apps):
    profiles_df = reports.pricing_profile(spark, five_apps).drop(
        "name", "is_free", "price"
    )
    assert_same_rows(
        profiles_df,
        [
            (10, 0.8, 80.0, 200, 20.0, 3, "Budget", 80 / 9.99, 200 / 9.99),
            (20, None, 1250.0, 4000, 250 * math.sqrt(2), 2, "Free", None, None),
            (30, None, 5.0, 9, None, 1, "High-End", None, None),
            (40, 0.25, 2.0, 4, None, 2, "Budget", None, None),
        ],
    )


def test_platform_totals_are_sorted_by_month(spark, five_apps):
    assert collect_tuples(reports.platform_monthly_activity(spark, five_apps)) == [
        (date(2020, 2, 1), 1107.0, 4),
        (date(2020, 3, 1), 1580.0, 3),
        (date(2020, 4, 1), 60.0, 1),
    ]


def test_ranks_names_by_mean_over_all_fact_rows_with_nulls_first(spark, tmp_path):
    tables = games(
        {1: {1: 1.0, 2: 2.0}, 2: {1: 6.0}, 3: {1: None}, 4: {1: 4.0}, 5: {1: 0.5}}
    )
    for app, name in zip(tables["app_details"], ["A", "A", "Unmeasured", None, "a"]):
        app["name"] = name
    ranked_df = reports.top_average_players(spark, write_tables(tmp_path, **tables))
    assert collect_tuples(ranked_df) == [
        ("Unmeasured", None),
        (None, 4.0),
        ("A", 3.0),
        ("a", 0.5),
    ]


def test_cohort_curve_accepts_custom_segmentations_month_range_and_min_games(
    spark, five_apps
):
    by_initial = curves.Segmentation("initial", "initial", "left(name, 1)")
    segmentations = [curves.OVERALL, curves.BY_GENRE, curves.BY_PRICE, by_initial]
    curve_df = retention.cohort_curve(
        spark, five_apps, segmentations, 1, 1, min_games=1
    )
    assert_same_rows(
        curve_df.drop(curves.AGE),
        [
            ("overall", "All Games", 1085 / 3, 3),
            ("genre", "Action", 540.0, 2),
            ("genre", "Indie", 42.5, 2),
            ("price", "Budget", 80.0, 1),
            ("price", "Free", 1000.0, 1),
            ("price", "High-End", 5.0, 1),
            ("initial", "A", 42.5, 2),
            ("initial", "B", 1000.0, 1),
        ],
    )


def test_each_curve_applies_its_own_min_games_and_first_month(spark, tmp_path):
    games_by_age = {0: 26, 1: 9, 2: 10, 3: 24, 4: 25, 36: 26, 37: 26}
    histories = {
        appid: {age: 1.0 for age, n in games_by_age.items() if appid < n}
        for appid in range(26)
    }
    data_dir = write_tables(tmp_path, **games(histories))

    def collect_ages(job):
        return [row[curves.AGE] for row in job(spark, data_dir).collect()]

    assert collect_ages(retention.player_retention) == [0, 36]
    assert sorted(collect_ages(retention.overall_lifecycle_curve)) == [4, 36]
    assert sorted(collect_ages(retention.model_lifecycle_curve)) == [2, 3, 4, 36]


def test_cohort_curve_counts_distinct_games(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **games(
            {1: {0: 2.0, 1: 4.0, 2: 10.0}, 2: {2: 1.0}}, release_date="Jan 15, 2020"
        ),
        genres=[{"genre_id": genre_id, "description": None} for genre_id in (1, 2)],
        app_genres=[
            {"appid": appid, "genre_id": genre_id}
            for appid, genre_id in [(1, 1), (1, 2), (2, 1)]
        ],
    )
    for first_month, expected in [(0, [(0, 3.0, 1), (1, 7.0, 2)]), (1, [(1, 7.0, 2)])]:
        curve_df = retention.cohort_curve(
            spark, data_dir, [curves.BY_GENRE], first_month, 36, 1
        )
        assert_same_rows(curve_df.drop("segment_type", "segment"), expected)


def test_slump_and_recovery_ignore_null_and_infinite_values(spark, tmp_path):
    histories = {
        1: {1: 10.0, 2: 12.0, 3: None, 4: 5.0, 6: math.inf, 7: 10.0},
        2: {1: 10.0, 2: 5.1},
        3: {1: 10.0, 2: 0.0, 37: 99.0},
        4: {1: 0.0, 2: 1.0},
    }
    phases_df = retention.second_growth_phase(
        spark, write_tables(tmp_path, **games(histories))
    )
    expected = [(1, 4, 7), (2, None, None), (3, 2, None)]
    assert_same_rows(phases_df.drop("model", "launch_players"), expected)


def test_decay_fit_recovers_exact_exponential_decay(spark, tmp_path):
    halving_history = {age: 640 / 2**age for age in (2, 3, 7)} | {4: 0.0, 13: 5000.0}
    data_dir = write_tables(
        tmp_path, **games({1: halving_history, 2: {1: 1.0, 2: 1.0}})
    )
    rates_df = retention.player_decay_rates(spark, data_dir)
    assert_same_rows(rates_df, [(1, "High-End", 3, 0.5, 320.0)])


def test_gaps_are_reported_only_between_fact_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, **games({1: {0: 1.0, 2: None, 3: 1.0, 14: 1.0}}))
    assert_same_rows(
        quality.player_history_gaps(spark, data_dir),
        [
            (1, date(2020, 2, 1), date(2020, 2, 1), 1),
            (1, date(2020, 5, 1), date(2021, 2, 1), 10),
        ],
    )


def test_reverting_to_an_earlier_price_starts_a_new_version(spark, tmp_path):
    prices = [("01", 1), ("01", 5), ("03", 5), ("04", None), ("05", None), ("06", 5)]
    snapshots = [
        {"appid": 1, "run_month": f"2025-{month}", "price": price}
        for month, price in prices
    ]
    data_dir = write_tables(tmp_path, app_details=[*snapshots, {"appid": 2}])
    versions_df = warehouse.app_change_history(spark, data_dir)
    assert_same_rows(
        versions_df.select("appid", "valid_from", "valid_to", "price"),
        [
            (1, "2025-01", "2025-04", 5),
            (1, "2025-04", "2025-06", None),
            (1, "2025-06", None, 5),
            (2, "2025-05", None, None),
        ],
    )


def test_correlations_match_pandas_and_are_null_for_zero_variance(spark):
    varied_rows = [
        ("varied", n, (n * 37 % 101 - 50) / 7 + n % 2 * 1e-9, n * n % 13)
        for n in range(500)
    ]
    zero_variance_rows = [
        ("constant", 1, 0.1, 1),
        ("constant", 2, 0.1, 2),
        ("single", 1, 1.0, 1),
    ]
    points_df = frame(
        spark,
        "series string, id int, x double, y int",
        varied_rows + zero_variance_rows,
    )

    correlations_df = ranking.compute_correlations(points_df, "series", "x", "y", "id")
    result = {row[0]: row[1:] for row in collect_tuples(correlations_df)}

    pandas_df = pd.DataFrame([row[2:] for row in varied_rows])
    expected = (500, pandas_df.corr()[0][1], pandas_df.corr("spearman")[0][1])
    assert result["varied"] == pytest.approx(expected)
    assert (result["constant"], result["single"]) == ((2, None, None), (1, None, None))
