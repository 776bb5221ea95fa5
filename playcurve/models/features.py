"""Feature engineering and model persistence shared by the predictive models.

Features are SQL expressions over the core tables. The only fitted state, the genre vocabulary, is
saved with the model, so scoring a new game requires only the saved model and this module.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import TypeVar

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcurve.operators.core import Core
from playcurve.schemas import GENRE
from playcurve.sources.store import Store

M = TypeVar("M", bound=Model)

IS_FREE = "int(is_free IS TRUE)"
LOG_PRICE = "if(is_free, 0, log1p(greatest(price_usd, 0)))"
PRICING_FEATURES = (
    IS_FREE,
    LOG_PRICE,
    "int(is_free IS NOT TRUE AND price_usd IS NULL)",
)


def with_genres(apps: DataFrame, core: Core) -> DataFrame:
    """Add a ``genres`` array of string ids, defaulting to ``['none']`` for untagged apps."""
    genres = F.expr("collect_set(string(genre_id)) AS genres")
    apps = apps.join(
        core.tags(GENRE, distinct=False).groupBy("appid").agg(genres), "appid", "left"
    )
    return apps.withColumn("genres", F.expr("coalesce(genres, array('none'))"))


def fit_with_genres(estimator: Estimator, train_df: DataFrame) -> PipelineModel:
    """Fit a pipeline on ``features`` plus a multi-hot encoding of the genres in ``train_df``."""
    vocab = sorted(
        genre for (genre,) in train_df.select(F.explode("genres")).distinct().collect()
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocab, "genres", "flags", binary=True
    )
    assembler = VectorAssembler(
        inputCols=["features", "flags"], outputCol="all_features"
    )
    return Pipeline(
        stages=[vectorizer, assembler, estimator.setFeaturesCol("all_features")]
    ).fit(train_df)


def one_hot(index: str, size: int, value: str = "1") -> str:
    """Return SQL for a one-hot array of length ``size`` with ``value`` at zero-based ``index``."""
    return f"array_insert(array_repeat(0d, {size - 1}), {index} + 1, double({value}))"


def with_features(
    df: DataFrame, numeric_exprs: Sequence[str], array_exprs: Sequence[str] = ()
) -> DataFrame:
    """Add the ``features`` vector, imputing null numeric features with 0 so no row is dropped."""
    imputed_sql = ", ".join(f"coalesce(double({expr}), 0d)" for expr in numeric_exprs)
    values = F.concat(*map(F.expr, (f"array({imputed_sql})", *array_exprs)))
    return df.withColumn("features", array_to_vector(values))


def save_model(store: Store, model: Model | None) -> None:
    """Commit ``model`` as the store's current model. If it is None, keep the previous model."""
    if model is not None:
        with store.commit() as commit:
            model.save(commit.reserve("model"))


def load_model(store: Store, model_class: type[M]) -> M | None:
    """Load the store's current model, or return None if there is none."""
    paths = store.snapshot().paths("model")
    return model_class.load(paths[0]) if paths else None
