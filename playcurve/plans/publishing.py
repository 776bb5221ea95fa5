"""Job that publishes the warehouse to the catalog for SQL clients and dashboards."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playcurve.functions.dates import register_release_date_function
from playcurve.plans.base import job
from playcurve.plans.refresh import update_core
from playcurve.plans.views import analytics_views
from playcurve.schemas import CORE_TABLES, STAGING_TABLES
from playcurve.session import run_concurrently
from playcurve.sources.sql_catalog import (
    create_namespace,
    publish_tables,
    publish_tables_by_run,
    publish_views,
)
from playcurve.sources.staging_store import ingest_tables
from playcurve.sources.store import Store
from playcurve.sources.workspace import output_folder


@job
def publish_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefix: str = "",
    buckets: int = 0,
) -> DataFrame:
    """Publish the staging tables, core tables and analytics views, and return their row counts.

    ``out_dir`` may be a ``monthly_refresh`` warehouse, and ``data_dir`` its ``staging`` folder;
    up-to-date tables are published in place. ``prefix`` is prepended to the namespaces so that
    several warehouses can share a catalog. ``buckets`` overrides the core bucket count.
    """
    root = output_folder(spark, out_dir)
    staging = Store(spark, f"{root}/staging")
    core = Store(spark, f"{root}/core")
    ingest_tables(staging, data_dir)
    update_core(core, staging, buckets)

    views = analytics_views(f"{prefix}core", f"{prefix}analytics")
    publish_tables_by_run(staging, f"{prefix}staging", STAGING_TABLES)
    publish_tables(core, f"{prefix}core", CORE_TABLES)
    create_namespace(spark, f"{prefix}analytics", f"{root}/analytics")
    publish_views(spark, f"{prefix}analytics", views)
    register_release_date_function(
        spark, f"{prefix}core.format_release_date", temporary=False
    )

    def count_rows(layer: str, name: str) -> dict:
        row_count = spark.table(f"{prefix}{layer}.{name}").count()
        return {"layer": layer, "object_name": name, "row_count": row_count}

    catalog_objects = [
        *(("analytics", name) for name in reversed(views)),
        *(("core", table.name) for table in CORE_TABLES),
        *(("staging", table.name) for table in STAGING_TABLES),
    ]
    counts = run_concurrently(
        spark, [partial(count_rows, *obj) for obj in catalog_objects]
    )
    return spark.createDataFrame(pa.Table.from_pylist(counts))
