"""Helpers for collection runs, each identified by the month in which it started."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcurve.schemas import Table
from playcurve.sources.store import Commit
from playcurve.sources.workspace import scratch_tables

RUN_MONTH_PATTERN = r"[0-9]{4}-(?:0[1-9]|1[0-2])"


def validate_run_month(run_month: str | None) -> str:
    if not re.fullmatch(RUN_MONTH_PATTERN, run_month or ""):
        raise ValueError(f"run_month must be YYYY-MM, not {run_month!r}")
    return run_month


def require_run_month(rows: DataFrame) -> DataFrame:
    """Make a null ``run_month`` raise when evaluated. If the column is missing, add it as null."""
    if "run_month" not in rows.columns:
        return rows.withColumn("run_month", F.lit(None).cast("string"))
    null_check_sql = "coalesce(run_month, raise_error('a staged row has no run_month'))"
    return rows.withColumn("run_month", F.expr(null_check_sql))


def list_run_months(rows: DataFrame) -> list[str]:
    """Collect the distinct run months, oldest first. There are at most twelve per year."""
    return sorted(
        run
        for (run,) in require_run_month(rows).select("run_month").distinct().collect()
    )


@contextmanager
def pending_runs(rows: DataFrame, is_done: Column) -> Iterator[dict[str, DataFrame]]:
    """Yield pending rows keyed by run month, oldest first, valid only inside the ``with`` block.

    The rows are materialized once, partitioned by run, so that no step has to scan other runs.
    """
    with scratch_tables(rows.sparkSession) as save:
        pending_rows = require_run_month(rows.filter(~is_done | F.isnull("run_month")))
        pending_rows = save(pending_rows, partition_by="run_month")
        yield {
            run: pending_rows.filter(F.col("run_month") == run)
            for run in list_run_months(pending_rows)
        }


def replace_run(commit: Commit, table: Table, run_month: str, rows: DataFrame) -> None:
    """Overwrite one run's partition with the matching ``rows``, even if there are none."""
    commit.clear(table.by_run(), run_month=run_month)
    commit.append(table.by_run(), rows.filter(F.col("run_month") == run_month))
