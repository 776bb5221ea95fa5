"""Ridge regression of a game's lifetime peak player count on its reviews, pricing and genres."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcurve.models.features import (
    PRICING_FEATURES,
    fit_with_genres,
    with_features,
    with_genres,
)
from playcurve.operators.core import Core
from playcurve.schemas import REVIEW_TOTALS

FIRST_TEST_RELEASE = "2023-01-01"

_NUMERIC_FEATURES = (
    *PRICING_FEATURES,
    "log1p(greatest(total_reviews, 0))",
    "least(greatest(try_divide(total_positive, total_reviews), 0), 1)",
    "least(greatest(review_score, 0), 10)",
)


def build_features(core: Core) -> DataFrame:
    """Build the feature columns for each app. Player counts are not used."""
    apps = core.apps.select(
        "appid", "release_date", "is_free", "price_usd", *REVIEW_TOTALS
    )
    return with_genres(apps, core)


def examples(core: Core, first_test_release: str = FIRST_TEST_RELEASE) -> DataFrame:
    """Return features, the ``actual`` log peak and the ``split`` for released, reviewed games."""
    peaks = core.months.groupBy("appid").agg(F.max("peak_players").alias("peak"))
    split = F.when(F.col("release_date") < first_test_release, "train").otherwise(
        "test"
    )
    return (
        build_features(core)
        .filter(
            "release_date IS NOT NULL AND total_positive IS NOT NULL AND total_reviews <> 0"
        )
        .join(peaks.filter("peak >= 0"), "appid")
        .withColumns({"split": split, "actual": F.log1p("peak")})
    )


def fit(train_df: DataFrame) -> PipelineModel | None:
    """Fit the model in one pass over the training examples; return None if there are none."""
    if train_df.isEmpty():
        return None
    ridge = LinearRegression(
        labelCol="actual", predictionCol="predicted", regParam=0.01
    )
    return fit_with_genres(ridge, with_features(train_df, _NUMERIC_FEATURES))


def score(model: PipelineModel | None, games: DataFrame) -> DataFrame:
    """Add the ``predicted`` log1p peak to ``build_features`` rows; null without a model."""
    if model is None:
        return games.withColumn("predicted", F.lit(None).cast("double"))
    return model.transform(with_features(games, _NUMERIC_FEATURES)).select(
        *games.columns, "predicted"
    )
