"""A versioned table store with atomic multi-table commits.

Spark writes every change to new folders, ``<table>/[<partition>=<value>/]commit=<id>``. A manifest
in ``_commits`` then lists the folders that make up the new version of each table. A job that fails
before writing the manifest makes no visible changes and can be rerun safely. Files are never
overwritten or deleted, so readers keep a consistent snapshot while the next commit is written.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcurve.functions.csv_fields import format_field
from playcurve.functions.text import sql_literal
from playcurve.schemas import Table
from playcurve.sources.files import Folder
from playcurve.sources.workspace import output_folder

# Key in the commit metadata (``notes``) that pins an earlier version a job may still need to read.
PINNED_VERSION = "pinned_version"

# Spark's CSV defaults would trim text, escape quotes with backslashes and end a record at every
# line break. These options match the collectors' dialect instead.
_CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_READ_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "multiLine": "true",
        "positiveInf": "inf",
        "negativeInf": "-inf",
        "mode": "FAILFAST",
    }
}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": "2000000",
    }
}


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema. Spark prunes joins and unions with it."""
    nulls = (
        f"CAST(NULL AS {sql_type}) AS `{name}`"
        for name, sql_type in table.columns.items()
    )
    return spark.sql(f"SELECT {', '.join(nulls)} WHERE false")


def create_external_table(
    spark: SparkSession, name: str, table: Table, location: str
) -> None:
    """Register an external Parquet table in the catalog. Dropping it does not delete the files."""
    layout = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )
    if table.buckets:
        layout += f" CLUSTERED BY ({table.key[0]}) INTO {table.buckets} BUCKETS"
    spark.sql(
        f"CREATE TABLE {name} ({table.ddl}) USING parquet {layout} LOCATION {sql_literal(location)}"
    )


class Snapshot:
    """A view of a store's tables as of one commit. Version 0 is the empty store.

    ``notes`` holds commit metadata, such as a stream's last batch ID, that must be updated
    atomically with the tables.
    """

    def __init__(self, spark: SparkSession, root: Folder, version: int):
        self.spark = spark
        self.version = version
        self._root = root
        manifest = (
            json.loads(root.read_text(_manifest_name(version))) if version else {}
        )
        self.notes: dict = manifest.get("notes", {})
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self._buckets: dict[str, int] = manifest.get("buckets", {})

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot, even if it is empty."""
        return table.name in self._folders

    def paths(self, name: str, **partition: object) -> list[str]:
        """Return a table's folder paths, oldest first, optionally filtered by partition."""
        filters = {f"{column}={value}" for column, value in partition.items()}
        folders = self._folders.get(name, [])
        return [
            self._root / folder
            for folder in folders
            if filters <= set(folder.split("/"))
        ]

    def has_layout(self, table: Table) -> bool:
        """Return whether the table's folders, if any, match its declared partitioning."""
        expected = [table.name, *table.partition_by, "commit"]
        folders = (
            folder.split("/") for folder in self._folders.get(table.name, [])[:1]
        )
        return all(
            [part.partition("=")[0] for part in parts] == expected for parts in folders
        )

    def buckets(self, table: Table) -> int:
        """Return the table's bucket count, or 0 if unbucketed. Reads preserve the bucketing."""
        folders = self._folders.get(table.name, [])
        return (
            self._buckets.get(folders[0], 0) if len(folders) == 1 and table.key else 0
        )

    def read(self, table: Table, **partition: object) -> DataFrame:
        """Read a table, or one partition without listing the others. A missing table is empty."""
        return self.read_paths(table, self.paths(table.name, **partition))

    def read_paths(self, table: Table, paths: list[str]) -> DataFrame:
        """Read a subset of a table's ``paths``."""
        if not paths:
            return empty_table(self.spark, table)
        if len(paths) == 1 and (buckets := self.buckets(table)):
            # Bucketed reads need a catalog table. It can be dropped once the DataFrame is resolved.
            temp_table = f"playcurve_{uuid.uuid4().hex}"
            create_external_table(
                self.spark, temp_table, replace(table, buckets=buckets), paths[0]
            )
            df = self.spark.table(temp_table).selectExpr(*table.columns)
            self.spark.sql(f"DROP TABLE {temp_table}")
            return df
        base_folder = self._folders[table.name][0].partition("/")[0]
        options = {
            "basePath": self._root / base_folder,
            **_READ_OPTIONS.get(table.format, {}),
        }
        df = self.spark.read.load(
            paths, table.format, f"{table.ddl}, `commit` string", **options
        )
        return df.selectExpr(*table.columns)

    def fingerprint(self, tables: Iterable[Table]) -> str:
        """Return a hash that changes whenever rows are written to or removed from the tables."""
        folders = [self._folders.get(table.name, []) for table in tables]
        return hashlib.sha256(json.dumps(folders).encode()).hexdigest()


class Commit(Snapshot):
    """An open transaction that builds the store's next version and can read its own writes.

    Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, root: Folder, previous_version: int):
        super().__init__(spark, root, previous_version)
        self.version += 1
        self.id = f"{self.version:06d}-{uuid.uuid4().hex[:12]}"

    def append(self, table: Table, df: DataFrame, sort_by: Sequence[str] = ()) -> None:
        """Append rows to a table, sorted by ``sort_by`` within each file."""
        self._check_layout(table)
        written = self._write(table, df, sort_by)
        self._folders[table.name] = list(
            dict.fromkeys(self._folders.get(table.name, []) + written)
        )

    def replace(self, table: Table, df: DataFrame, sort_by: Sequence[str] = ()) -> None:
        """Overwrite a table or, if it is partitioned, only the partitions present in ``df``."""
        if table.partition_by:
            self._check_layout(table)
        written = self._write(table, df, sort_by)
        replaced = {dirname(folder) for folder in written}
        existing = self._folders.get(table.name, []) if table.partition_by else []
        self._folders[table.name] = [
            f for f in existing if dirname(f) not in replaced
        ] + written

    def replace_routed(
        self, tables: Sequence[Table], df: DataFrame, route_expr: str, name: str
    ) -> None:
        """Overwrite several tables in one pass, routing each row with a SQL expression.

        ``route_expr`` evaluates to the row's target table name. The tables are stored under the
        folder ``name`` and are bucketed if the first table is.
        """
        first_table = tables[0]
        folder = f"{name}/commit={self.id}"
        col_tables: dict[str, list[str]] = {}
        for table in tables:
            for column in table.columns:
                col_tables.setdefault(column, []).append(f"'{table.name}'")
        exprs = (
            f"if(target IN ({', '.join(names)}), {c}, NULL) {c}"
            for c, names in col_tables.items()
        )
        routed_df = df.selectExpr("*", f"{route_expr} AS target").selectExpr(
            *exprs, "target"
        )
        writer = routed_df.write.partitionBy("target")
        if first_table.buckets:
            # Bucketed writes need a catalog table. It is external, so dropping it keeps the data.
            temp_table = f"playcurve_{uuid.uuid4().hex}"
            writer.bucketBy(first_table.buckets, first_table.key[0]).sortBy(
                *first_table.key
            )
            writer.saveAsTable(temp_table, "parquet", path=self._root / folder)
            self.spark.sql(f"DROP TABLE {temp_table}")
        else:
            writer.parquet(self._root / folder)
        for table in tables:
            self._folders[table.name] = self._root.glob(f"{folder}/target={table.name}")
        if first_table.buckets:
            self._buckets[f"{folder}/target={first_table.name}"] = first_table.buckets

    def replace_screened(
        self, table: Table, rejects_table: Table, df: DataFrame
    ) -> None:
        """Overwrite a table and its rejects in one pass. Rows with a ``reason`` are rejected."""
        route_expr = f"if(reason IS NULL, '{table.name}', '{rejects_table.name}')"
        self.replace_routed([table, rejects_table], df, route_expr, table.name)

    def clear(self, table: Table, **partition: object) -> None:
        """Remove all rows of a table, or of one partition, from this version."""
        self.drop_paths(table, self.paths(table.name, **partition))

    def drop_paths(self, table: Table, paths: Iterable[str]) -> None:
        """Remove ``paths`` from this version of the table without deleting their files."""
        dropped = set(paths)
        folders = self._folders.get(table.name, [])
        self._folders[table.name] = [
            f for f in folders if self._root / f not in dropped
        ]

    def reserve(self, name: str) -> str:
        """Return a new path replacing ``name``, for output with its own writer, such as a model."""
        self._folders[name] = [f"{name}/commit={self.id}"]
        return self.paths(name)[0]

    def written(self, table: Table) -> DataFrame:
        """Return the rows that this commit has written to a table."""
        return self.read(table, commit=self.id)

    def _check_layout(self, table: Table) -> None:
        """Raise on a partitioning mismatch, as new and old folders could not be read together."""
        if not self.has_layout(table):
            raise ValueError(f"{table.name} is stored with another partitioning")

    def _write(self, table: Table, df: DataFrame, sort_by: Sequence[str]) -> list[str]:
        partition_cols = [*table.partition_by, "commit"] if table.partition_by else []
        columns = (
            {**table.columns, "commit": "string"} if partition_cols else table.columns
        )
        df = df.withColumn("commit", F.lit(self.id))
        if sort_by:
            df = df.sortWithinPartitions(*partition_cols, *sort_by)
        if table.format == "csv":
            df = df.withColumns(
                {c: format_field(F.col(c), t) for c, t in columns.items()}
            )
        writer = df.selectExpr(*columns).write.options(
            **_WRITE_OPTIONS.get(table.format, {})
        )
        commit_glob = f"{table.name}/{'*/' * len(table.partition_by)}commit={self.id}"
        if partition_cols:
            writer.save(self._root / table.name, table.format, "append", partition_cols)
        else:
            writer.save(self._root / commit_glob, table.format)
        return self._root.glob(commit_glob)

    def _publish(self) -> None:
        active = {folder for folders in self._folders.values() for folder in folders}
        buckets = {
            folder: count for folder, count in self._buckets.items() if folder in active
        }
        manifest = {"notes": self.notes, "folders": self._folders, "buckets": buckets}
        self._root.create_text(
            _manifest_name(self.version), json.dumps(manifest, indent=1)
        )


class Store:
    """A single-writer table store at ``path``, which defaults to a new path in shared storage."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = Folder(spark, output_folder(spark, path))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest committed one by default."""
        return Snapshot(
            self.spark, self.root, self._latest() if version is None else version
        )

    def read(self, table: Table, **partition: object) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(table, **partition)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Atomically commit everything written in the block, unless the block raises."""
        commit = Commit(self.spark, self.root, self._latest())
        yield commit
        commit._publish()

    def save(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table in its own commit and read it back."""
        with self.commit() as commit:
            commit.replace(table, df)
        return commit.read(table)

    def unused_folders(self) -> list[str]:
        """List replaced or uncommitted folders, safe to delete only while the store is idle."""
        latest = self.snapshot()
        retained = (latest, self.snapshot(latest.notes.get(PINNED_VERSION, 0)))
        in_use = {
            path
            for snap in retained
            for name in snap._folders
            for path in snap.paths(name)
        }
        in_use |= {dirname(path) for path in in_use}
        patterns = (f"{'*/' * depth}commit=*" for depth in (1, 2, 3))
        written = (
            self.root / folder
            for pattern in patterns
            for folder in self.root.glob(pattern)
        )
        return [path for path in written if path not in in_use]

    def _latest(self) -> int:
        paths = self.root.glob("_commits/*.json")
        return (
            int(paths[-1].removeprefix("_commits/").removesuffix(".json"))
            if paths
            else 0
        )


def _manifest_name(version: int) -> str:
    return f"_commits/{version:010d}.json"
