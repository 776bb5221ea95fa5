"""A merge-on-read table whose upsert cost scales with the number of changed rows."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from posixpath import basename, dirname

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcurve.operators.balance import prefilter_by_ids
from playcurve.operators.dedup import keep_last
from playcurve.schemas import Table
from playcurve.sources.store import Commit, Snapshot


class UpsertTable:
    """A table that appends each upsert as a layer and reads each key from its latest layer.

    Layers are compacted once there are ``max_layers``, which bounds the row versions per key. With
    ``shards``, rows are hash-partitioned by ``appid`` into that many shards and sorted within them,
    and a batch reads and compacts only the shards of its own apps. Keys must not be null.
    """

    def __init__(self, table: Table, max_layers: int = 8, shards: int = 0):
        self.table = table
        self.max_layers = max_layers
        self._shard = (
            f"int(pmod(xxhash64(appid), {shards})) AS shard" if shards else None
        )
        partition_cols = {"shard": "int"} if shards else {}
        columns = {**table.columns, "layer": "int", **partition_cols}
        self._layers = replace(
            table, columns=columns, partition_by=tuple(partition_cols)
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(snapshot, self._piles(snapshot))

    def read_apps(self, snapshot: Snapshot, needed_by: DataFrame) -> DataFrame:
        """Return the latest rows for the apps in ``needed_by``. Other apps may be included."""
        shards = self._piles(snapshot, needed_by)
        df = prefilter_by_ids(self._read(snapshot, shards), "appid", needed_by)
        if any(len(paths) > 1 for paths in shards):
            df = keep_last(df, self.table.key, "layer")
        return df.selectExpr(*self.table.columns)

    def upsert(self, commit: Commit, df: DataFrame) -> DataFrame:
        """Upsert ``df`` and return its rows as stored. Keys must be unique; call once per commit."""
        layers_df = df.selectExpr(*self.table.columns, f"{commit.version} AS layer")
        if any(len(paths) >= self.max_layers for paths in self._piles(commit)):
            to_compact = [
                paths
                for paths in self._piles(commit, df)
                if len(paths) >= self.max_layers
            ]
            unchanged_df = self._current(commit, to_compact).join(
                df, list(self.table.key), "anti"
            )
            layers_df = unchanged_df.withColumn("layer", F.lit(0)).unionByName(
                layers_df
            )
            commit.drop_paths(
                self._layers, [path for paths in to_compact for path in paths]
            )
        if self._shard:
            layers_df = layers_df.selectExpr("*", self._shard).hint(
                "rebalance", "shard"
            )
        commit.append(self._layers, layers_df, ["appid"] if self._shard else [])
        upserted_df = commit.written(self._layers).filter(f"layer = {commit.version}")
        return upserted_df.selectExpr(*self.table.columns)

    def _piles(
        self, snapshot: Snapshot, needed_by: DataFrame | None = None
    ) -> list[list[str]]:
        """Group layer paths by shard, oldest first, optionally pruning shards by ``needed_by``."""
        shards: dict[str, list[str]] = {}
        for path in snapshot.paths(self.table.name):
            shards.setdefault(basename(dirname(path)), []).append(path)
        if shards and self._shard and needed_by is not None:
            shard_ids = needed_by.selectExpr(self._shard).distinct().collect()
            return [
                shards[name]
                for (shard,) in shard_ids
                if (name := f"shard={shard}") in shards
            ]
        return list(shards.values())

    def _read(self, snapshot: Snapshot, shards: Iterable[list[str]]) -> DataFrame:
        return snapshot.read_paths(
            self._layers, [path for paths in shards for path in paths]
        )

    def _current(self, snapshot: Snapshot, shards: list[list[str]]) -> DataFrame:
        """Return the latest row per key by anti-joining earlier layers to the keys of later ones.

        This avoids shuffling the latest layer, or a large base layer when the updates are small.
        """
        df = self._read(snapshot, (paths[-1:] for paths in shards))
        if any(len(paths) > 1 for paths in shards):
            earlier_df = self._read(snapshot, (paths[:-1] for paths in shards)).alias(
                "earlier"
            )
            later_df = self._read(snapshot, (paths[1:] for paths in shards)).alias(
                "later"
            )
            keys_match = " AND ".join(
                f"later.{name} = earlier.{name}" for name in self.table.key
            )
            is_superseded = F.expr(f"{keys_match} AND later.layer > earlier.layer")
            df = df.union(earlier_df.join(later_df, is_superseded, "anti"))
        return df.selectExpr(*self.table.columns)
