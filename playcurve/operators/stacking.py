"""Union helpers for processing several tables in a single aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack(dfs: Mapping[str, DataFrame], label_col: str = "table_name") -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with each DataFrame's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def sum_by_label(
    df: DataFrame,
    labels: Iterable[str],
    count_exprs: Mapping[str, str],
    label_col: str = "table_name",
) -> DataFrame:
    """Sum each SQL expression in ``count_exprs`` by ``label_col``, with true as 1 and null as 0.

    Every label in ``labels`` gets a row, zero-filled if the label is missing from ``df``.
    """
    counts = df.selectExpr(
        label_col, *(f"bigint({sql}) AS {name}" for name, sql in count_exprs.items())
    )
    all_labels = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit([*labels])).alias(label_col)
    )
    sums = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_exprs)
    return union_all([counts, all_labels]).groupBy(label_col).agg(*sums)
