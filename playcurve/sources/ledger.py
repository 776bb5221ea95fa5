"""Ledgers of processed apps: text files with one id per line, partitioned by source and run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcurve.functions.numbers import INTEGER, cast_matching
from playcurve.functions.text import strip
from playcurve.schemas import PROCESSED_IDS, Table
from playcurve.sources.store import Commit, Snapshot

LEDGER = Table(
    "ledger",
    {"line": "string", "source": "string", "run_month": "string"},
    partition_by=("source", "run_month"),
    format="text",
)


def parse_ledger_id(line: Column) -> Column:
    """Parse the id on a ledger line, returning null if the line is blank.

    A malformed line raises an error, since skipping it would cause its app to be collected again.
    """
    text = strip(line)
    parse_error = F.raise_error(F.concat(F.lit("ledger line is no integer: "), line))
    return F.when(
        text != "", F.coalesce(cast_matching(text, INTEGER, "bigint"), parse_error)
    )


def get_processed_ids(entries: DataFrame) -> DataFrame:
    """Return the distinct non-null ids for each source and run."""
    return entries.select(*PROCESSED_IDS.key).dropna(subset="appid").distinct()


def read_ledger_entries(snapshot: Snapshot, **partition_filters: str) -> DataFrame:
    """Read one row per ledger line, optionally for one source or run. A missing ledger is empty."""
    lines = snapshot.read(LEDGER, **partition_filters)
    return lines.select(
        "source", "run_month", parse_ledger_id(F.col("line")).alias("appid")
    )


def read_ledger(snapshot: Snapshot, **partition_filters: str) -> DataFrame:
    """Return the distinct processed ids from ``read_ledger_entries``."""
    return get_processed_ids(read_ledger_entries(snapshot, **partition_filters))


def append_to_ledger(commit: Commit, entries: DataFrame) -> None:
    """Append one line per entry in new files, leaving existing lines unchanged."""
    commit.append(
        LEDGER, entries.withColumn("line", F.expr("coalesce(string(appid), '')"))
    )
