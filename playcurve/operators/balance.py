"""Broadcast, salting and repartitioning helpers for handling data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Salted keys are hash-partitioned, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 16


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast threshold.

    When both sides are small, the planner may otherwise broadcast the one with far more rows and
    run the whole join in the single task that scans the other.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, avoiding skew from hot keys.

    Spark broadcasts the lookup if it is small enough. Otherwise the join keys are salted with a
    hash of ``salt_by``, a column that varies within a key; unlike a random salt, a hash is
    deterministic across task retries. Lookup rows are replicated only for the salts that occur, so
    a rare key needs one copy and a hot key a few per shuffle partition. This requires a second,
    column-pruned pass over ``df``. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, list(join_keys), how)
    num_salts = SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_df = df.withColumn("salt", F.expr(f"pmod(xxhash64({salt_by}), {num_salts})"))
    salted_lookup_df = (
        salted_df.select(*join_keys, "salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "salt"], how).drop("salt")


def prefilter_by_ids(df: DataFrame, id_column: str, needed_by: DataFrame) -> DataFrame:
    """Prefilter ``df`` to the 64-bit ids in ``needed_by``. Unmatched rows may remain.

    If the id set is small enough to broadcast, a semi join drops unmatched rows during the scan.
    This lets a batch be checked against a much larger stored table without shuffling that table.
    """
    if _get_broadcast_threshold(df) < 0 or fits_broadcast(df):
        return df
    ids = needed_by.select(id_column).distinct()
    if 8 * ids.count() > _get_broadcast_threshold(df):
        return df
    return df.join(F.broadcast(ids), id_column, "semi").select(*df.columns)


def ensure_min_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a scan with fewer partitions than cores so expensive parsing uses every core.

    Larger inputs are returned unchanged to avoid shuffling their text.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, partition_key)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )
