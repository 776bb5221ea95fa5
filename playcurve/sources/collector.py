"""Write the output of a payload batch: parsed rows, ledger entries and quarantined failures.

All writes share one atomic commit, so an app is marked as processed exactly when its rows become
visible. An interrupted collector can therefore restart without losing or duplicating rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from playcurve.operators import collection, payloads
from playcurve.operators.balance import (
    fits_broadcast,
    lookup_join,
    prefilter_by_ids,
    ensure_min_parallelism,
)
from playcurve.operators.stacking import union_all
from playcurve.schemas import APP_SOURCES, RAW_PAYLOADS, Table
from playcurve.session import run_concurrently
from playcurve.sources.ledger import append_to_ledger, read_ledger_entries
from playcurve.sources.store import Commit
from playcurve.sources.workspace import scratch_tables

WriteAction = Callable[[], object]

QUARANTINE = Table("quarantine", {**RAW_PAYLOADS.columns, "reason": "string"})


class CollectionBatch(NamedTuple):
    """A batch's tasks for listed apps, and the deduplicated responses to its pending tasks."""

    tasks: DataFrame
    answers: DataFrame


def collect(
    commit: Commit,
    raw_payloads: DataFrame,
    game_list: DataFrame,
    processed: DataFrame,
    sources: Sequence[str],
    build_writes: Callable[[CollectionBatch], Iterable[WriteAction]],
) -> None:
    """Process payloads for listed apps not yet recorded in ``processed`` or the ledger.

    Pending tasks are identified from key columns alone, and only their bodies are parsed, once
    each. ``build_writes`` returns the write actions that store the resulting rows.
    """
    with scratch_tables(commit.spark) as save:

        def materialize_if_large(df: DataFrame) -> DataFrame:
            # Until the keys are materialized, their size estimate includes most of the body size.
            return df if fits_broadcast(df) else save(df)

        tasks = materialize_if_large(
            collection.count_payloads_by_task(
                payloads.filter_app_payloads(raw_payloads, sources)
            )
        )
        tasks = collection.filter_listed_tasks(tasks, game_list)
        ledger = union_all([read_ledger_entries(commit), processed])
        pending_tasks = materialize_if_large(
            collection.filter_pending_tasks(tasks, ledger)
        )
        app_payloads = payloads.filter_app_payloads(
            ensure_min_parallelism(raw_payloads, "fetch_seq"), sources
        )
        app_payloads = lookup_join(
            app_payloads, pending_tasks, collection.TASK_KEY, "fetch_seq", "semi"
        )
        responses = save(
            collection.deduplicate_responses(
                payloads.parse_and_classify(app_payloads, sources)
            )
        )

        failures = collection.filter_failed_attempts(responses)
        quarantined_ids = prefilter_by_ids(
            commit.read(QUARANTINE).select("fetch_seq"), "fetch_seq", responses
        )
        bookkeeping_writes = [
            partial(
                commit.append,
                QUARANTINE,
                failures.join(quarantined_ids, "fetch_seq", "anti"),
            ),
            partial(
                append_to_ledger,
                commit,
                collection.filter_terminal_responses(responses),
            ),
        ]
        run_concurrently(
            commit.spark,
            [*bookkeeping_writes, *build_writes(CollectionBatch(tasks, responses))],
        )


def csv_writes(
    commit: Commit, responses: DataFrame, sources: Sequence[str]
) -> list[WriteAction]:
    """Return write actions that append the parsed rows to each run's collector CSV files."""

    def read_existing(table: Table) -> DataFrame:
        return commit.read(table.as_csv().by_run())

    return [
        partial(commit.append, table.as_csv().by_run(), df, collection.ARRIVAL_ORDER)
        for table, df in collection.build_staging_rows(
            responses, sources, read_existing
        ).items()
    ]


def staging_writes(commit: Commit, responses: DataFrame) -> list[WriteAction]:
    """Return write actions that append the parsed rows to the seven staging tables.

    New ``load_seq`` values are allocated after those of all existing rows.
    """
    start_seq = commit.notes.get("next_load_seq", 1)
    with_load_seq, commit.notes["next_load_seq"] = collection.allocate_load_sequence(
        responses, start_seq
    )
    new_rows_by_table = collection.build_staging_rows(
        responses, APP_SOURCES, lambda t: commit.read(t.by_run())
    )
    return [
        partial(
            commit.append,
            t.by_run(),
            with_load_seq(df) if "load_seq" in t.columns else df,
        )
        for t, df in new_rows_by_table.items()
    ]
