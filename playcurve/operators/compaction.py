"""Compact staging tables by removing consecutive duplicates within each key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcurve.operators.balance import lookup_join
from playcurve.operators.stacking import union_all
from playcurve.schemas import Table

ROWS_PER_BLOCK = 500_000


def drop_unchanged_rows(
    df: DataFrame,
    table: Table,
    save: Callable[[DataFrame], DataFrame],
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Keep each key's first row, every row that changes a value, and all rows with a null key.

    To limit skew, apps with more than ``rows_per_block`` rows are split into blocks by ``load_seq``
    and each block is deduplicated independently. A second pass compares only the first and last
    row of each block to remove duplicates across block boundaries.
    """
    values = F.struct(*(name for name in table.fields if name not in table.key))
    has_key = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in table.key))
    block_width_sql = (
        f"(double(max(load_seq)) - min(load_seq) + 1) * {rows_per_block} / count(*)"
    )
    skewed_apps = (
        df.filter(has_key)
        .groupBy("appid")
        .agg(
            F.expr(f"if(count(*) > {rows_per_block}, {block_width_sql}, NULL) AS width")
        )
        .dropna()
    )
    block_window = Window.partitionBy(*table.key, "block").orderBy("load_seq")
    compacted_blocks = (
        lookup_join(
            df.filter(has_key), save(skewed_apps), ["appid"], "load_seq", "left"
        )
        .withColumn("block", F.floor(F.col("load_seq") / F.col("width")))
        .withColumn("repeats", values.eqNullSafe(F.lag(values).over(block_window)))
        .filter("NOT repeats")
        .withColumn("opens", F.lag("load_seq").over(block_window).isNull())
        .withColumn("closes", F.lead("load_seq").over(block_window).isNull())
        .selectExpr(
            *table.columns,
            "opens",
            "block IS NOT NULL AND (opens OR closes) AS at_border",
        )
    )
    compacted_blocks = save(compacted_blocks)
    key_window = Window.partitionBy(*table.key).orderBy("load_seq")
    boundary_rows = (
        compacted_blocks.filter("at_border")
        .withColumn(
            "repeats",
            F.col("opens") & values.eqNullSafe(F.lag(values).over(key_window)),
        )
        .filter("NOT repeats")
    )
    output_parts = [
        compacted_blocks.filter("NOT at_border"),
        boundary_rows,
        df.filter(~has_key),
    ]
    return union_all(part.select(*table.columns) for part in output_parts)
