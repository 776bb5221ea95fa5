"""Jobs that fit a model, save it in ``out_dir`` and return its results for inspection."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from playcurve.models import forecast, peak_players, shapes, year_one
from playcurve.models.features import load_model, save_model
from playcurve.operators.curves import lifecycle
from playcurve.plans.base import job, open_core
from playcurve.schemas import Table
from playcurve.sources.store import Store
from playcurve.sources.workspace import materialize

SHAPE_CLUSTERS = Table(
    "shape_clusters",
    {"cluster": "int", "games": "bigint", "mean_shape": "array<double>"},
)


@job
def peak_players_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a peak player model on older games' reviews, pricing and genres; score all games."""
    games = materialize(peak_players.examples(open_core(spark, data_dir)))
    model = peak_players.fit(games.filter("split = 'train'"))
    save_model(Store(spark, out_dir), model)
    return peak_players.score(model, games).select(
        "appid", "split", "actual", "predicted"
    )


@job
def year_one_retention_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier on older games for 25% year-one player retention; score all games."""
    games = materialize(year_one.examples(open_core(spark, data_dir)))
    model = year_one.fit(games.filter("split = 'train'"))
    save_model(Store(spark, out_dir), model)
    return year_one.score(model, games).select(
        "appid", "split", "retained", "probability"
    )


@job
def next_month_players_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_months: int = 12,
) -> DataFrame:
    """Train a one-month-ahead player forecasting model and backtest it on the latest months."""
    features = materialize(forecast.build_features(open_core(spark, data_dir)))
    train, test = forecast.backtest_split(features, test_months)
    model = forecast.fit(train)
    save_model(Store(spark, out_dir), model)
    return forecast.score(model, test).select(
        "appid", "month", "previous_players", "actual_players", "predicted_players"
    )


@job
def next_month_players_outlook(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each game's player count for the month after its latest observation.

    Uses the model saved in ``out_dir``. If there is none, fits one on all months and saves it.
    """
    features = materialize(forecast.build_features(open_core(spark, data_dir)))
    store = Store(spark, out_dir)
    model = load_model(store, LinearRegressionModel)
    if model is None:
        model = forecast.fit(features.dropna(subset="actual_players"))
        save_model(store, model)
    columns = ("appid", "month", "previous_players", "predicted_players")
    return forecast.score(model, forecast.select_forecast_rows(features)).select(
        *columns
    )


@job
def lifecycle_shape_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster games by first-year player curve shape, and save each cluster's mean and size."""
    curve_shapes = materialize(
        shapes.compute_first_year_shapes(lifecycle(open_core(spark, data_dir)))
    )
    clustered = shapes.cluster_shapes(curve_shapes, clusters)
    Store(spark, out_dir).save(SHAPE_CLUSTERS, shapes.summarize_clusters(clustered))
    return clustered.select("appid", "cluster", "distance")
