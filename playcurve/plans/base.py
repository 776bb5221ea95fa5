"""Job registry and shared input readers.

A job is a function that takes a SparkSession and ``data_dir``, the directory of input tables. Jobs
that write also take ``out_dir``, which defaults to a new path under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from playcurve.operators.balance import ensure_min_parallelism
from playcurve.operators.core import Core, StagedCore
from playcurve.schemas import CORE_TABLES, RAW_PAYLOADS
from playcurve.sources.store import Store
from playcurve.sources.tables import input_table_reader, read_table

Job = TypeVar("Job", bound=Callable[..., DataFrame])

JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function as a command-line job under its own name."""
    JOBS[function.__name__] = function
    return function


def derive_core_from_staging(spark: SparkSession, data_dir: str) -> StagedCore:
    """Derive the core tables from the staging tables in ``data_dir`` without writing them."""
    return StagedCore(input_table_reader(spark, data_dir))


def open_core(spark: SparkSession, data_dir: str) -> Core:
    """Open the core tables in ``data_dir`` if all exist, otherwise derive them from staging."""
    snapshot = Store(spark, data_dir).snapshot()
    is_built = all(map(snapshot.holds, CORE_TABLES))
    return (
        Core(snapshot.read) if is_built else derive_core_from_staging(spark, data_dir)
    )


def read_landed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw payloads with enough partitions to parse them on all CPU cores."""
    return ensure_min_parallelism(
        read_table(spark, data_dir, RAW_PAYLOADS), "fetch_seq"
    )
