"""Deduplicate to one row per key by arrival order.

These functions use aggregations rather than windows to handle skew: with map-side partial
aggregation, even a hot key holding a third of the table shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    agg_exprs = [
        f"{agg_func}(`{c}`, {sort_key}) AS `{c}`" for c in df.columns if c not in keys
    ]
    return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def keep_last(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the full row, including nulls, with the highest ``order_by`` value per key.

    ``order_by`` must be non-null and unique within a key. Each column is aggregated separately,
    which lets Spark prune unused columns and hash-aggregate the fixed-width ones.
    """
    return _select_row_per_key(df, keys, order_by, "max_by")


def keep_first(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the full row with the lowest ``order_by`` value per key; see ``keep_last``."""
    return _select_row_per_key(df, keys, order_by, "min_by")
