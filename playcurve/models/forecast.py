"""One-month-ahead forecast of average players, using a single model for all games.

A ridge regression predicts the change in ``log1p(players)`` from the game's recent changes,
seasonality, and age-by-pricing interactions, which capture the post-launch drop and anniversary
sales.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcurve.functions.dates import month_index_sql, months_since_release_sql
from playcurve.functions.numbers import is_finite
from playcurve.models.features import IS_FREE, LOG_PRICE, one_hot, with_features
from playcurve.operators.core import Core
from playcurve.operators.dedup import keep_last

_LAGS = (1, 2, 3, 6)
_MAX_LOG_PLAYERS = 700

# Age buckets: unknown release date, pre-release, one per month from 0 to 37, and 38 or older.
_NUM_AGE_BUCKETS = 41
_AGE_BUCKET_SQL = (
    "if(release_date IS NULL, 0,"
    f" 2 + least(greatest({months_since_release_sql('month', 'release_date')}, -1), 38))"
)
_NUMERIC_FEATURES = (
    "log1p(previous_players)",
    *(f"change_over_{lag}" for lag in _LAGS),
)
_ARRAY_FEATURES = (
    one_hot("month(month) - 1", 12),
    *(
        one_hot("age_slot", _NUM_AGE_BUCKETS, value)
        for value in ("1", IS_FREE, LOG_PRICE)
    ),
)


def _players_at_offset_sql(offset: int) -> str:
    """Return SQL for the app's player count ``offset`` calendar months away; null across a gap."""
    month_index = month_index_sql("month")
    window = "OVER (PARTITION BY appid ORDER BY month)"
    is_contiguous = f"lead({month_index}, {offset}) {window} = {month_index} + {offset}"
    return f"if({is_contiguous}, lead(avg_players, {offset}) {window}, NULL)"


def build_features(core: Core) -> DataFrame:
    """Build a feature row for the ``month`` after each observation, using only earlier data.

    The exception is the target, ``actual_players``, which is null until that month is observed.
    """
    history = core.months.filter(is_finite("avg_players") & (F.col("avg_players") >= 0))
    changes = (
        f"log1p(avg_players) - log1p({_players_at_offset_sql(-n)}) AS change_over_{n}"
        for n in _LAGS
    )
    next_month_df = history.selectExpr(
        "appid",
        "add_months(month, 1) AS next_month",
        "avg_players AS previous_players",
        f"{_players_at_offset_sql(1)} AS actual_players",
        *changes,
    )
    return (
        next_month_df.withColumnRenamed("next_month", "month")
        .join(
            core.details.select("appid", "release_date", "is_free", "price_usd"),
            "appid",
        )
        .withColumn("age_slot", F.expr(_AGE_BUCKET_SQL))
    )


def backtest_split(df: DataFrame, test_months: int = 12) -> tuple[DataFrame, DataFrame]:
    """Split labelled feature rows into (train, test), holding out the last ``test_months``."""
    month_index = F.expr(month_index_sql("month"))
    first_test_month = df.agg(F.max(month_index) - test_months).first()[0]
    examples = df.dropna(subset="actual_players")
    return examples.filter(month_index < first_test_month), examples.filter(
        month_index >= first_test_month
    )


def select_forecast_rows(df: DataFrame) -> DataFrame:
    """Select each game's features for the month after its last observation, up to year 9999."""
    return keep_last(df, ["appid"], "month").filter("year(month) <= 9999")


def fit(train_df: DataFrame) -> LinearRegressionModel | None:
    """Fit the model in one pass over labelled feature rows; return None if there are none."""
    if train_df.isEmpty():
        return None
    labelled_df = train_df.withColumn(
        "label", F.log1p("actual_players") - F.log1p("previous_players")
    )
    return LinearRegression(regParam=0.001).fit(
        with_features(labelled_df, _NUMERIC_FEATURES, _ARRAY_FEATURES)
    )


def score(model: LinearRegressionModel | None, df: DataFrame) -> DataFrame:
    """Add ``predicted_players`` to ``build_features`` rows; without a model, predict no change."""
    if model is None:
        return df.withColumn("predicted_players", F.col("previous_players"))
    log_players_sql = (
        f"least(greatest(log1p(previous_players) + prediction, 0), {_MAX_LOG_PLAYERS})"
    )
    scored_df = model.transform(with_features(df, _NUMERIC_FEATURES, _ARRAY_FEATURES))
    return scored_df.selectExpr(
        *df.columns, f"expm1({log_players_sql}) AS predicted_players"
    )
