"""Running totals, ranks and rank correlation over groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playcurve.operators.balance import lookup_join


def sum_preceding_rows(
    df: DataFrame,
    sum_aliases: Mapping[str, str],
    group_cols: Sequence[str],
    block_cols: Sequence[str],
    order_col: str,
) -> DataFrame:
    """Compute exclusive prefix sums per group, ordered by ``block_cols`` and ``order_col``.

    ``sum_aliases`` maps input columns to output names. A plain window would send a whole group to
    one task, so each block is summed separately and then offset by the preceding blocks' totals.
    """

    def sum_preceding(
        column: str, partition_cols: Sequence[str], *order_cols: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(column)

    block_keys = [*group_cols, *block_cols]
    block_totals = df.groupBy(*block_keys).agg(
        *(F.sum(column).alias(column) for column in sum_aliases)
    )
    offset = F.struct(
        *(
            sum_preceding(column, group_cols, *block_cols).alias(column)
            for column in sum_aliases
        )
    )
    return (
        df.withColumns(
            {
                name: sum_preceding(column, block_keys, order_col)
                for column, name in sum_aliases.items()
            }
        )
        .join(block_totals.select(*block_keys, offset.alias("offset")), block_keys)
        .withColumns(
            {name: F.col(name) + F.col("offset")[c] for c, name in sum_aliases.items()}
        )
        .drop("offset")
    )


def rank_distinct_values(
    df: DataFrame, group_col: str, value_col: str, rank_col: str
) -> DataFrame:
    """Return the 1-based rank of each distinct value in its group, using the average rank for ties.

    Blocks are narrow log-scale buckets. The full 32-bit integer range spans fewer than 180,000.
    """
    bucket = F.expr(
        f"floor(signum({value_col}) * log1p(abs(double({value_col}))) * 4096)"
    )
    value_counts = df.groupBy(group_col, value_col).count().withColumn("band", bucket)
    prefix_counts = sum_preceding_rows(
        value_counts, {"count": "below"}, [group_col], ["band"], value_col
    )
    return prefix_counts.selectExpr(
        group_col, value_col, f"below + (count + 1) / 2 AS {rank_col}"
    )


def _pearson(x: str, y: str) -> Column:
    """Return Pearson's r, or null if either column is constant (``corr`` would divide by zero)."""
    corr_sql = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return F.expr(f"if(min({x}) < max({x}) AND min({y}) < max({y}), {corr_sql}, NULL)")


def compute_correlations(
    points: DataFrame, group_col: str, x: str, y: str, point_id: str
) -> DataFrame:
    """Compute the point count and the Pearson and Spearman correlations of x and y per group.

    ``points`` is read several times, so it should be cheap to read.
    """
    ranked = points
    for value_col, rank_col in ((x, "x_rank"), (y, "y_rank")):
        ranks = rank_distinct_values(points, group_col, value_col, rank_col)
        ranked = lookup_join(ranked, ranks, [group_col, value_col], point_id)
    return ranked.groupBy(group_col).agg(
        F.count("*").alias("points"),
        _pearson(x, y).alias("pearson"),
        _pearson("x_rank", "y_rank").alias("spearman"),
    )
