"""Streaming ingestion of payloads from all per-app sources into staging."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playcurve.operators.stacking import union_all
from playcurve.schemas import APP_SOURCES, Table
from playcurve.sources.collector import (
    QUARANTINE,
    CollectionBatch,
    WriteAction,
    collect,
    staging_writes,
)
from playcurve.sources.store import Commit, Snapshot, Store
from playcurve.streaming.micro_batches import store_writer

_RUN_KEY = ("source", "run_month")
_COUNT_COLUMNS = ("taken", "loaded", "skipped", "staged_rows")

BATCH_COUNTS = Table(
    "batch_counts",
    dict.fromkeys(_RUN_KEY, "string") | dict.fromkeys(_COUNT_COLUMNS, "bigint"),
)


def _sum_by_run(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return df.groupBy(*_RUN_KEY).agg(
        *(F.expr(f"nvl(sum({name}), 0) AS {name}") for name in columns)
    )


def ingest_batch(
    commit: Commit, landed: DataFrame, game_list: DataFrame, processed: DataFrame
) -> None:
    """Ingest one batch into staging and record its payload counts by outcome."""

    def build_writes(batch: CollectionBatch) -> list[WriteAction]:
        tasks_df, responses_df = batch
        payload_counts_df = tasks_df.selectExpr(*_RUN_KEY, "payloads AS taken")
        outcomes_df = responses_df.selectExpr(
            *_RUN_KEY,
            "int(outcome = 'loaded') AS loaded",
            "int(outcome = 'skipped') AS skipped",
            "if(outcome = 'loaded', if(source = 'players', size(players), 1), 0) AS staged_rows",
        )
        counts_df = _sum_by_run(
            union_all([payload_counts_df, outcomes_df]), _COUNT_COLUMNS
        )
        return [
            *staging_writes(commit, responses_df),
            partial(commit.append, BATCH_COUNTS, counts_df),
        ]

    collect(commit, landed, game_list, processed, APP_SOURCES, build_writes)


def ingest_writer(
    landed: DataFrame, store: Store, game_list: DataFrame, processed: DataFrame
) -> DataStreamWriter:
    """Return a writer that ingests a stream. Batches must arrive in ``fetch_seq`` order.

    The ledger is the only state, so a batch job could take over the same store at any time.
    """
    process_batch = partial(ingest_batch, game_list=game_list, processed=processed)
    return store_writer(landed, store, process_batch)


def ingest_report(snapshot: Snapshot) -> DataFrame:
    """Return payload counts by outcome and the staged row count for each source and run."""
    failures_df = snapshot.read(QUARANTINE).selectExpr(*_RUN_KEY, "1 AS failed")
    totals_df = _sum_by_run(
        union_all([snapshot.read(BATCH_COUNTS), failures_df]),
        (*_COUNT_COLUMNS, "failed"),
    )
    ignored_expr = "taken - loaded - skipped - failed AS ignored"
    return totals_df.selectExpr(
        *_RUN_KEY, ignored_expr, "loaded", "skipped", "failed", "staged_rows"
    )
