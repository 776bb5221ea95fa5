"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playcurve.sources.files import Folder


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playcurve-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path in the shared folder."""
    return out_dir or f"{shared_folder(spark).rstrip('/')}/playcurve-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write rows to shared storage and read them back.

    This truncates lineage, survives executor loss, and gives the planner accurate size statistics.
    Filters on the ``partition_by`` column then benefit from partition pruning.
    """
    path = output_folder(rows.sparkSession, path)
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a ``materialize`` function whose output is deleted when the block exits."""
    with Folder(spark, shared_folder(spark)).temporary_subfolder() as temp_dir:
        yield lambda rows, **kwargs: materialize(
            rows, f"{temp_dir}/{uuid.uuid4().hex}", **kwargs
        )
