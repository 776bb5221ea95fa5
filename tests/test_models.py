"""Evaluate models on held-out games and months, or against a brute-force fit."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from playcurve.models import bootstrap, peak_players, shapes, year_one
from playcurve.models.features import load_model
from playcurve.plans import learning, retention
from playcurve.plans.base import derive_core_from_staging
from playcurve.sources.store import Store
from tests.samples import games
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    run_duckdb_statement,
    collect_tuples,
    write_tables,
)


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def players_by_age(data_dir):
    """Pivot player counts by game (rows) and age (columns), with NaN where no finite value exists."""
    monthly_pdf = run_duckdb_statement("measured_months", data_dir).to_pandas()
    return monthly_pdf[monthly_pdf.age <= 36].pivot(
        index="appid", columns="age", values="players"
    )


def test_peak_model_beats_mean_baseline_on_newer_games(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    result_df = learning.peak_players_model(spark, data_dir, str(tmp_path))
    result_pdf = result_df.toPandas().set_index("appid").sort_index()

    apps_pdf = (
        run_duckdb_statement("app_combined_details", data_dir)
        .to_pandas()
        .dropna(subset="release_date")
    )
    expected = (
        run_duckdb_statement("scatter_review_peak", data_dir)
        .to_pandas()
        .merge(apps_pdf, on="appid")
    )
    expected = expected.set_index("appid").sort_index()
    assert result_pdf.index.equals(expected.index)
    assert np.allclose(result_pdf.actual, np.log1p(expected.lifetime_peak_players))
    assert (
        (result_pdf.split == "train") == (expected.release_date.astype(str) < "2023")
    ).all()
    train = result_pdf[result_pdf.split == "train"]
    test = result_pdf[result_pdf.split == "test"]
    assert rmse(test.actual - test.predicted) <= 0.8 * rmse(
        test.actual - train.actual.mean()
    )

    model = load_model(Store(spark, str(tmp_path)), PipelineModel)
    scored_df = peak_players.score(
        model, peak_players.build_features(derive_core_from_staging(spark, data_dir))
    )
    scores = (
        scored_df.select("appid", "predicted").toPandas().set_index("appid").predicted
    )
    assert np.isfinite(scores).all() and np.allclose(
        scores[result_pdf.index], result_pdf.predicted
    )


def test_retention_model_meets_auc_threshold_on_newer_games(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    result_df = learning.year_one_retention_model(spark, data_dir, str(tmp_path))
    result_pdf = result_df.toPandas().set_index("appid").sort_index()

    eligible_pdf = players_by_age(data_dir)[[1, 2, 3, 12]].dropna()
    eligible_pdf = eligible_pdf[eligible_pdf[1] > 0]
    assert (
        result_pdf.retained.to_dict()
        == (eligible_pdf[12] >= eligible_pdf[1] / 4).to_dict()
    )
    test = result_pdf[result_pdf.split == "test"]
    n_pos = test.retained.sum()
    n_neg = (~test.retained).sum()
    auc = (test.probability.rank()[test.retained].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= 0.7

    model = load_model(Store(spark, str(tmp_path)), PipelineModel)
    new_games = games({1: {1: 50.0, 2: 55.0, 3: 60.0}, 2: {1: 50.0, 2: 15.0, 3: 5.0}})
    features_df = year_one.inputs(
        derive_core_from_staging(spark, write_tables(tmp_path / "young", **new_games))
    )
    probabilities = dict(
        collect_tuples(
            year_one.score(model, features_df).select("appid", "probability")
        )
    )
    assert 0 <= probabilities[2] < probabilities[1] <= 1


def test_forecast_beats_naive_baseline(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    result_df = learning.next_month_players_forecast(spark, data_dir, str(tmp_path))

    assert_matches_sql(result_df.drop("predicted_players"), "backtest_months", data_dir)
    log_counts = np.log1p(result_df.drop("appid", "month").toPandas())
    baseline_rmse = rmse(log_counts.actual_players - log_counts.previous_players)
    assert (
        rmse(log_counts.actual_players - log_counts.predicted_players)
        <= 0.95 * baseline_rmse
    )

    new_games = games({1: {-2: 1.0, 0: 1000.0}, 2: {-1: 5.0}, 3: {0: None}})
    new_games_dir = write_tables(tmp_path / "young", **new_games)
    outlook_df = learning.next_month_players_outlook(
        spark, new_games_dir, str(tmp_path)
    )
    assert_same_rows(
        outlook_df.selectExpr(
            "appid", "month", "predicted_players NOT IN (0, previous_players)"
        ),
        [(1, date(2020, 2, 1), True), (2, date(2020, 1, 1), True)],
    )


def test_outlook_extrapolates_shared_trend(spark, tmp_path):
    def player_count(app, age):
        return 1000.0 * app * 0.8**age - 1

    histories = {
        app: {age: player_count(app, age) for age in range(20)} for app in range(1, 6)
    }
    outlook_df = learning.next_month_players_outlook(
        spark, write_tables(tmp_path, **games(histories))
    )
    predicted = dict(collect_tuples(outlook_df.select("appid", "predicted_players")))
    assert predicted == pytest.approx(
        {app: player_count(app, 20) for app in histories}, rel=0.01
    )


def test_forecast_has_no_target_leakage(spark, tmp_path):
    def run_forecast(name, last_value):
        histories = {
            app: {age: 50.0 + app * age % 7 for age in range(30)} for app in range(5)
        }
        histories[0][29] = last_value
        data_dir = write_tables(tmp_path / name, **games(histories))
        result_df = learning.next_month_players_forecast(spark, data_dir)
        return result_df.drop("actual_players")

    assert_same_rows(run_forecast("quiet", 50.0), run_forecast("surprising", 1e6))


def test_models_return_null_or_baseline_without_training_data(spark, tmp_path):
    tables = games(
        {1: {60 + age: 8.0 - age / 2 for age in (1, 2, 3, 12)}}, release_date="2025"
    )
    tables["app_players"][0]["peak_players"] = 0
    reviews = [{"appid": 1, "total_positive": 1, "total_reviews": 2}]
    data_dir = write_tables(tmp_path, **tables, app_reviews=reviews)

    assert_same_rows(
        learning.peak_players_model(spark, data_dir), [(1, "test", 0.0, None)]
    )
    assert_same_rows(
        learning.year_one_retention_model(spark, data_dir), [(1, "test", True, None)]
    )
    backtest_df = learning.next_month_players_forecast(spark, data_dir).drop(
        "appid", "month"
    )
    assert_same_rows(backtest_df, [(7.5, 7.0, 7.5), (7.0, 6.5, 7.0)])


@pytest.mark.parametrize(
    "job",
    [
        learning.peak_players_model,
        learning.year_one_retention_model,
        learning.next_month_players_forecast,
        learning.next_month_players_outlook,
        learning.lifecycle_shape_clusters,
        retention.adjusted_lifecycle_curve,
    ],
)
def test_estimates_are_finite_for_edge_cases_and_empty_for_empty_input(
    spark, odd_dir, tmp_path, job
):
    assert all(math.isfinite(row[-1]) for row in collect_tuples(job(spark, odd_dir)))
    assert job(spark, write_tables(tmp_path)).isEmpty()


def test_clusters_are_compact_and_centroids_are_stored(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    result_df = learning.lifecycle_shape_clusters(spark, data_dir, str(tmp_path))
    result_pdf = result_df.toPandas().set_index("appid").sort_index()

    first_year = players_by_age(data_dir)[list(range(1, 13))].dropna()
    first_year = first_year[
        (first_year >= 0).all(axis=1) & (first_year.sum(axis=1) > 0)
    ]
    normalized = first_year.div(first_year.sum(axis=1), axis=0)
    centroids = normalized.groupby(result_pdf.cluster).mean().to_numpy()
    distances = np.linalg.norm(normalized.to_numpy()[:, None] - centroids, axis=2)
    assert result_pdf.index.equals(normalized.index) and set(result_pdf.cluster) == {
        0,
        1,
        2,
        3,
    }
    assert np.allclose(
        result_pdf.distance, distances[np.arange(len(result_pdf)), result_pdf.cluster]
    )
    assert (distances.argmin(axis=1) == result_pdf.cluster).mean() >= 0.98
    assert (result_pdf.distance**2).sum() <= 0.45 * (
        (normalized - normalized.mean()) ** 2
    ).to_numpy().sum()
    stored_clusters = sorted(
        collect_tuples(Store(spark, str(tmp_path)).read(learning.SHAPE_CLUSTERS))
    )
    assert [
        size for _, size, _ in stored_clusters
    ] == result_pdf.cluster.value_counts().sort_index().tolist()
    assert np.allclose([centroid for _, _, centroid in stored_clusters], centroids)


def test_few_distinct_shapes_get_one_cluster_each(spark, tmp_path):
    flat = dict.fromkeys(range(1, 13), 1.0)
    rising = {age: float(age) for age in range(1, 13)}
    data_dir = write_tables(
        tmp_path, **games({app: flat if app else rising for app in range(8)})
    )
    result_pdf = learning.lifecycle_shape_clusters(spark, data_dir).toPandas()
    assert sorted(result_pdf.cluster.value_counts()[[0, 1]]) == [1, 7] and np.allclose(
        result_pdf.distance, 0
    )


def test_refine_clusters_recovers_from_poor_initial_centroids(spark):
    points = [(n, [n // 5 * 10.0 + n % 5 / 100] * 12) for n in range(20)]
    initial_centroids = [[0.0] * 12, [-50.0] * 12]
    refined_df = shapes.refine_clusters(
        frame(spark, "appid int, shape array<double>", points), initial_centroids, 4
    )
    assert {row.cluster for row in refined_df.collect()} == {0, 1, 2, 3}


def test_adjusted_curve_matches_least_squares_solution(spark, tmp_path):
    rng = random.Random(3)
    connected = {
        app: {
            age: rng.uniform(0, 10**app) for age in rng.sample([1, 2, 3, 4, 5, 36], 4)
        }
        for app in range(6)
    }
    indirectly_connected = {6: {5: 3.0, 7: 9.0}, 7: {7: 100.0, 8: 0.0}, 8: {2: 5.0}}
    disconnected = {9: {20: 1.0, 21: 2.0, 1: -1.0, 2: math.inf, 3: None, 37: 1.0}}
    data_dir = write_tables(
        tmp_path, **games(connected | indirectly_connected | disconnected)
    )

    panel_pdf = pd.DataFrame(connected | indirectly_connected).stack().reset_index()
    panel_pdf.columns = ["age", "app", "y"]
    age_dummies = pd.get_dummies(panel_pdf.age).drop(columns=1)
    design_matrix = np.hstack([age_dummies, pd.get_dummies(panel_pdf.app)]).astype(
        float
    )
    age_effects = {1: 0.0} | dict(
        zip(age_dummies, np.linalg.lstsq(design_matrix, np.log1p(panel_pdf.y))[0])
    )
    expected = [
        (age, n, math.exp(age_effects[age]))
        for age, n in panel_pdf.age.value_counts().items()
    ]
    curve_df = retention.adjusted_lifecycle_curve(spark, data_dir)
    assert_same_rows(curve_df, [*expected, (20, 1, None), (21, 1, None)])


def test_adjusted_curve_is_null_without_first_month(spark, tmp_path):
    data_dir = write_tables(tmp_path, **games({1: {2: 1.0, 3: 2.0}}))
    curve_df = retention.adjusted_lifecycle_curve(spark, data_dir)
    assert_same_rows(curve_df, [(2, 1, None), (3, 1, None)])


def test_each_genre_is_encoded_as_a_separate_feature(spark, tmp_path):
    peak_by_genre = {1: 0, 129: 1000, 2**40 + 1: 30}
    genre_by_app = dict(enumerate([*peak_by_genre] * 10))
    data_dir = write_tables(
        tmp_path,
        app_details=[{"appid": app, "release_date": "2020"} for app in genre_by_app],
        app_reviews=[
            {"appid": app, "total_positive": 1, "total_reviews": 2}
            for app in genre_by_app
        ],
        app_players=[
            {"appid": app, "month": "2020-01", "peak_players": peak_by_genre[genre]}
            for app, genre in genre_by_app.items()
        ],
        app_genres=[
            {"appid": app, "genre_id": genre} for app, genre in genre_by_app.items()
        ],
        genres=[{"genre_id": genre} for genre in peak_by_genre],
    )
    result_pdf = learning.peak_players_model(spark, data_dir).toPandas()
    assert len(result_pdf) == 30 and np.allclose(
        result_pdf.predicted, result_pdf.actual, atol=0.1
    )


@pytest.mark.parametrize("games_in_panel", [60, 30_000])
def test_retention_intervals_match_game_level_bootstrap(spark, games_in_panel):
    rng = np.random.default_rng(games_in_panel)
    launch_players = rng.lognormal(2, 1.5, games_in_panel)
    later_players = launch_players * rng.lognormal(-1, 0.8, games_in_panel)
    rows = [(app, "a", 1, value) for app, value in enumerate(launch_players)]
    rows += [(app, "a", 7, value) for app, value in enumerate(later_players)]
    rows += [(-1, "a", 1, 0.0), (-1, "a", 7, 5.0), (-2, "a", 7, 5.0), (0, "a", 8, 1.0)]
    rows += [
        (-3, "a", 1, 1.0),
        (-3, "a", 7, math.inf),
        (-4, "a", 1, 1.0),
        (-4, "a", 7, -1.0),
    ]
    schema = "appid long, tier string, months_since_release int, avg_players double"

    (actual,) = collect_tuples(
        bootstrap.bootstrap_retention_intervals(frame(spark, schema, rows), "tier")
    )

    assert actual[:4] == (
        "a",
        7,
        games_in_panel,
        pytest.approx(later_players.sum() / launch_players.sum()),
    )
    resamples = (rng.integers(games_in_panel, size=games_in_panel) for _ in range(4000))
    ratios = np.array(
        [
            later_players[indices].sum() / launch_players[indices].sum()
            for indices in resamples
        ]
    )
    assert 0.005 <= (ratios < actual[4]).mean() <= 0.06
    assert 0.94 <= (ratios < actual[5]).mean() <= 0.995
    reversed_df = frame(spark, schema, rows[::-1])
    assert_same_rows(
        bootstrap.bootstrap_retention_intervals(reversed_df, "tier"), [actual]
    )


def test_retention_confidence_covers_panels_with_at_least_ten_games(spark, odd_dir):
    facts_pdf = (
        run_duckdb_statement("lifecycle_with_price", odd_dir)
        .to_pandas()
        .query("0 <= avg_players < inf")
    )
    launches_pdf = facts_pdf.query("months_since_release == 1 and avg_players > 0")
    panels_pdf = facts_pdf.query("2 <= months_since_release <= 36").merge(
        launches_pdf[["appid", "avg_players"]], on="appid", suffixes=("", "_launch")
    )
    expected = [
        (
            tier,
            int(age),
            len(panel),
            sum(panel.avg_players) / sum(panel.avg_players_launch),
        )
        for (tier, age), panel in panels_pdf.groupby(
            ["price_bucket", "months_since_release"]
        )
        if len(panel) >= 10
    ]
    result_df = retention.retention_confidence(spark, odd_dir).where(
        "ci_low BETWEEN 0 AND ci_high"
    )
    assert expected
    assert_same_rows(result_df.drop("ci_low", "ci_high"), expected)
