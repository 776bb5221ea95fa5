"""Readers and schema validation for input tables.

A ``data_dir`` holds each table as ``<name>.parquet``, either a file or a folder of files. It may
also be a store written by another job, so one job's output can be the next job's input.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from playcurve.schemas import Table, TableReader
from playcurve.session import run_concurrently
from playcurve.sources.store import Store


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def parquet_name(table: Table) -> str:
    return f"{table.name}.parquet"


def input_table_reader(
    spark: SparkSession, data_dir: str, required: bool = True
) -> TableReader:
    """Return a reader that opens tables lazily. All reads from a store use the same snapshot."""
    source = Store(spark, data_dir)
    get_snapshot = cache(source.snapshot)

    @cache
    def read(table: Table) -> DataFrame:
        if source.root.exists(parquet_name(table)):
            return spark.read.schema(table.ddl).parquet(
                source.root / parquet_name(table)
            )
        if required and not get_snapshot().holds(table):
            raise FileNotFoundError(f"{source.root.path} has no table {table.name}")
        return get_snapshot().read(table)

    return read


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one input table with its declared schema."""
    return input_table_reader(spark, data_dir)(table)


def read_optional_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it does not exist."""
    return input_table_reader(spark, data_dir, required=False)(table)


def get_input_fingerprint(source: Store, table: Table) -> str:
    """Return a fingerprint that detects changes to an input table without scanning its rows."""
    if source.root.exists(parquet_name(table)):
        return source.root.digest([source.root / parquet_name(table)])
    return source.snapshot().fingerprint([table])


def check_schemas(spark: SparkSession, data_dir: str, tables: Iterable[Table]) -> None:
    """Validate inputs against their declared schemas, since a missing column would read as null."""
    source = Store(spark, data_dir)
    folder, snapshot = source.root, source.snapshot()

    def find_mismatches(table: Table) -> list[str]:
        if folder.exists(parquet_name(table)):
            actual_types = dict(spark.read.parquet(folder / parquet_name(table)).dtypes)
        elif paths := snapshot.paths(table.name):
            partition_types = {
                name: "string" for name in table.columns if f"/{name}=" in paths[0]
            }
            actual_types = partition_types | dict(spark.read.parquet(paths[0]).dtypes)
        else:
            return []
        return [
            f"{table.name}.{name} should be {sql_type} but is {actual_types.get(name, 'missing')}"
            for name, sql_type in table.columns.items()
            if actual_types.get(name) != sql_type
        ]

    checks = [partial(find_mismatches, table) for table in tables]
    if errors := [
        error for mismatches in run_concurrently(spark, checks) for error in mismatches
    ]:
        raise SchemaMismatch("; ".join(errors))
