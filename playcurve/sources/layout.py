"""Copies of core tables, partitioned and sorted for lookups as a substitute for indexes on Parquet.

A lookup lists and reads only one partition. Its files cover disjoint, sorted key ranges, so
Parquet statistics allow nearly all row groups to be skipped.
"""

from __future__ import annotations

import zlib
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcurve.operators.core import Core
from playcurve.schemas import PLAYER_METRICS, TAG_KINDS, Table
from playcurve.session import run_concurrently
from playcurve.sources.store import Commit, Snapshot

DEFAULT_SHARDS = 16


def _define_lookup_table(
    table: Table, suffix: str, partition_col: str, sort_cols: tuple[str, ...]
) -> Table:
    return Table(
        f"{table.name}_by_{suffix}",
        {**table.columns, partition_col: "int"},
        sort_cols,
        (partition_col,),
    )


BY_APP = {
    table: _define_lookup_table(table, "app", "shard", table.key)
    for table in (PLAYER_METRICS, *(kind.links for kind in TAG_KINDS))
}
BY_MONTH = _define_lookup_table(PLAYER_METRICS, "month", "year", ("month", "appid"))


def _write_clustered(
    commit: Commit, table: Table, rows: DataFrame, folder: Column
) -> None:
    with_partition_col = rows.withColumn(table.partition_by[0], folder)
    commit.clear(table)
    commit.append(
        table,
        with_partition_col.repartitionByRange(*table.partition_by, *table.key),
        table.key,
    )


def write_layout(commit: Commit, core: Core, shards: int = DEFAULT_SHARDS) -> None:
    """Write facts and links partitioned by app id hash, and a copy of the facts by calendar year."""
    commit.notes["shards"] = shards
    shard = F.expr(f"int(crc32(string(appid)) % {shards})")
    run_concurrently(
        commit.spark,
        [
            partial(_write_clustered, commit, BY_APP[table], core.table(table), shard)
            for table in BY_APP
        ],
    )
    _write_clustered(
        commit, BY_MONTH, commit.read(BY_APP[PLAYER_METRICS]), F.year("month")
    )


def read_app_rows(snapshot: Snapshot, table: Table, appid: int) -> DataFrame:
    """Read one app's rows from the fact table or a link table."""
    shard = zlib.crc32(str(appid).encode()) % snapshot.notes["shards"]
    return (
        snapshot.read(BY_APP[table], shard=shard)
        .filter(F.col("appid") == appid)
        .drop("shard")
    )


def read_month_facts(snapshot: Snapshot, month_start: date) -> DataFrame:
    """Read all facts for the month that begins on ``month_start``."""
    year_facts = snapshot.read(BY_MONTH, year=month_start.year)
    return year_facts.filter(f"month = DATE '{month_start.isoformat()}'").drop("year")
