"""Logistic regression that predicts a game's month 12 retention from its first three months."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcurve.functions.numbers import is_finite
from playcurve.models.features import (
    PRICING_FEATURES,
    fit_with_genres,
    with_features,
    with_genres,
)
from playcurve.operators.core import Core
from playcurve.operators.curves import AGE, align_to_release

FIRST_TEST_RELEASE = "2022-01-01"
RETENTION_THRESHOLD = 0.25


def _log_players_sql(month: int) -> str:
    """Return SQL for the log player count in ``month``, with a small offset.

    Many games average under one player, so the usual ``log1p`` would flatten their decline.
    """
    return f"ln(greatest(month_{month}, 0) + 0.01d)"


_NUMERIC_FEATURES = (
    *PRICING_FEATURES,
    _log_players_sql(1),
    *(
        f"greatest(least({_log_players_sql(m)} - {_log_players_sql(1)}, 3), -3)"
        for m in (2, 3)
    ),
)


def inputs(core: Core) -> DataFrame:
    """Build features for games with data for months 1-3 and players in month 1.

    ``month_12`` may still be null.
    """
    months = (1, 2, 3, 12)
    games = (
        align_to_release(core.months, core.details)
        .filter(F.col(AGE).isin(*months) & is_finite("avg_players"))
        .groupBy("appid", "release_date", "is_free", "price_usd")
        .agg(
            *(
                F.expr(f"max(if({AGE} = {m}, avg_players, NULL)) AS month_{m}")
                for m in months
            )
        )
        .filter("month_1 > 0 AND month_2 IS NOT NULL AND month_3 IS NOT NULL")
    )
    return with_genres(games, core)


def examples(core: Core, first_test_release: str = FIRST_TEST_RELEASE) -> DataFrame:
    """Return features, the ``retained`` label and the ``split`` for games observed at month 12."""
    split = F.when(F.col("release_date") < first_test_release, "train").otherwise(
        "test"
    )
    retained = F.col("month_12") >= F.col("month_1") * RETENTION_THRESHOLD
    games = inputs(core).dropna(subset="month_12")
    return games.withColumns({"split": split, "retained": retained})


def fit(train_df: DataFrame) -> PipelineModel | None:
    """Fit the classifier; return None unless the training data contains both classes."""
    if train_df.select("retained").distinct().count() < 2:
        return None
    labelled_df = train_df.withColumn("label", F.col("retained").cast("double"))
    classifier = LogisticRegression(regParam=0.01, tol=1e-4)
    return fit_with_genres(classifier, with_features(labelled_df, _NUMERIC_FEATURES))


def score(model: PipelineModel | None, games: DataFrame) -> DataFrame:
    """Add the retention ``probability`` to ``inputs`` rows; null without a model."""
    if model is None:
        return games.withColumn("probability", F.lit(None).cast("double"))
    scored_df = model.transform(with_features(games, _NUMERIC_FEATURES))
    return scored_df.select(
        *games.columns, vector_to_array("probability")[1].alias("probability")
    )
