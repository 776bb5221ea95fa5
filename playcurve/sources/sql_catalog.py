"""Register stored tables and views in the session catalog so they can be queried by name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from playcurve.functions.text import sql_literal
from playcurve.schemas import Table
from playcurve.session import run_concurrently
from playcurve.sources.store import Store, create_external_table


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {sql_literal(location)}"
    )


def _drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table. Reject other types, as dropping a managed table deletes its data."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise FileExistsError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")


def publish_tables(store: Store, namespace: str, tables: Iterable[Table]) -> None:
    """Register each stored, unpartitioned table as an external table at its current location."""
    spark, snapshot = store.spark, store.snapshot()
    create_namespace(spark, namespace, store.root.path)
    for table in tables:
        name = f"{namespace}.{table.name}"
        (location,) = snapshot.paths(table.name) or [
            store.root.make_folder(f"{table.name}/empty")
        ]
        _drop_external_table(spark, name)
        create_external_table(
            spark, name, replace(table, buckets=snapshot.buckets(table)), location
        )


def publish_tables_by_run(
    store: Store, namespace: str, tables: Iterable[Table]
) -> None:
    """Publish run-partitioned tables in place, exposing only their declared columns.

    An external table in ``<namespace>_folders`` has the current folders as its partitions, and the
    published name is a view over that table.
    """
    spark = store.spark
    snapshot = store.snapshot()
    partition_cols = ("run_month", "commit")

    def publish_table(table: Table) -> None:
        name = f"{namespace}_folders.{table.name}"
        partition_schema = dict.fromkeys(partition_cols, "string")
        _drop_external_table(spark, name)
        external_table = replace(
            table,
            columns={**table.columns, **partition_schema},
            partition_by=partition_cols,
        )
        create_external_table(
            spark, name, external_table, store.root.make_folder(table.name)
        )
        if partition_clauses := " ".join(
            map(_partition_clause, snapshot.paths(table.name))
        ):
            spark.sql(f"ALTER TABLE {name} ADD {partition_clauses}")
        view_query = f"SELECT {', '.join(table.columns)} FROM {name}"
        publish_views(spark, namespace, {table.name: view_query})

    for name in (namespace, f"{namespace}_folders"):
        create_namespace(spark, name, store.root.path)
    run_concurrently(spark, [partial(publish_table, table) for table in tables])


def _partition_clause(path: str) -> str:
    run_month, commit = (
        sql_literal(segment.partition("=")[2]) for segment in path.split("/")[-2:]
    )
    return f"PARTITION (run_month = {run_month}, commit = {commit}) LOCATION {sql_literal(path)}"


def publish_views(
    spark: SparkSession, namespace: str, views: Mapping[str, str]
) -> None:
    """Create or replace the views in the given order."""
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {query}")
