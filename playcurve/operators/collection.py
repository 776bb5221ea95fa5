"""Track pending collection tasks and find the payload that completes each one.

An app is processed once per source and run. Retries can heavily skew the payloads towards one
app, so every step either pre-aggregates by app before shuffling or uses a salted join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcurve.operators import payloads
from playcurve.operators.balance import fits_broadcast, lookup_join, prefilter_by_ids
from playcurve.operators.dedup import keep_first
from playcurve.operators.stacking import union_all
from playcurve.schemas import (
    APP_DETAILS,
    APP_PLAYERS,
    APP_REVIEWS,
    APP_SOURCES,
    PROCESSED_IDS,
    TAG_KINDS,
    Table,
    TableReader,
)

TASK_KEY = list(PROCESSED_IDS.key)
ARRIVAL_ORDER = ("fetch_seq", "row_pos")


def find_pending_ids(game_list: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the listed apps still pending for each source, for every run in the ledger.

    Each app's completed tasks form a set of at most three entries per run, which is subtracted
    from the set of all sources and runs. This shuffles the list once, not once per source and run.
    """
    source_runs = F.collect_set(F.struct("source", "run_month"))
    runs = ledger.select("run_month").distinct()
    all_source_runs = (
        runs.withColumn("source", F.explode(F.lit([*APP_SOURCES])))
        .agg(source_runs)
        .scalar()
    )
    completed = (
        payloads.filter_app_payloads(ledger)
        .groupBy("appid")
        .agg(source_runs.alias("finished"))
    )
    listed_apps = (
        game_list.dropna(subset="appid")
        .groupBy("appid")
        .agg(F.expr("count(*) times_listed"))
    )
    pending = F.array_except(all_source_runs, F.coalesce("finished", F.array()))
    return listed_apps.join(completed, "appid", "left").select(
        F.inline(pending), "appid", "times_listed"
    )


def count_payloads_by_task(raw_payloads: DataFrame) -> DataFrame:
    """Count payloads per source, run and app."""
    return raw_payloads.groupBy(*TASK_KEY).agg(F.count("*").alias("payloads"))


def filter_listed_tasks(tasks: DataFrame, game_list: DataFrame) -> DataFrame:
    """Return the tasks whose app is in ``game_list``."""
    listed_apps = prefilter_by_ids(game_list.select("appid"), "appid", needed_by=tasks)
    return tasks.join(listed_apps.distinct(), "appid", "semi")


def filter_pending_tasks(tasks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the tasks not in the ledger. A large ledger is first pruned to the tasks' runs."""
    if not fits_broadcast(ledger):
        runs = tasks.agg(F.collect_set("run_month")).first()[0]
        ledger = prefilter_by_ids(
            ledger.filter(F.col("run_month").isin(runs)), "appid", needed_by=tasks
        )
    return tasks.select(*TASK_KEY).join(
        ledger.select(*TASK_KEY).distinct(), TASK_KEY, "anti"
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep all failed responses and the first non-failed response per source, run and app.

    Each failure gets a unique deduplication key, and only failures retain their body.
    """
    is_failed = F.col("outcome") == "failed"
    keyed_responses = responses.withColumns(
        {
            "failure": F.when(is_failed, F.col("fetch_seq")),
            "body": F.when(is_failed, F.col("body")),
        }
    )
    return keep_first(keyed_responses, [*TASK_KEY, "failure"], "fetch_seq").drop(
        "failure"
    )


def filter_terminal_responses(responses: DataFrame) -> DataFrame:
    """Return the rows from ``deduplicate_responses`` that complete a task (loaded or skipped)."""
    return responses.filter("outcome <> 'failed'")


def filter_failed_attempts(responses: DataFrame) -> DataFrame:
    """Return the failures from ``deduplicate_responses`` fetched while their task was pending."""
    completions = filter_terminal_responses(responses).selectExpr(
        *TASK_KEY, "fetch_seq AS finished_by"
    )
    failures = lookup_join(
        responses.filter("outcome = 'failed'"),
        completions,
        TASK_KEY,
        "fetch_seq",
        "left",
    )
    return failures.filter("finished_by IS NULL OR fetch_seq < finished_by").drop(
        "finished_by"
    )


def build_staging_rows(
    responses: DataFrame, sources: Sequence[str], read: TableReader
) -> dict[Table, DataFrame]:
    """Build the new rows for each staging table, with ``fetch_seq`` and ``row_pos`` as sort keys.

    Dimension rows exclude ids already stored for the same run, as looked up through ``read``.
    """
    rows_by_table = {}
    if "details" in sources:
        rows_by_table[APP_DETAILS] = payloads.details_rows(responses).withColumn(
            "row_pos", F.lit(0)
        )
        for kind in TAG_KINDS:
            column_mapping = {"tag_id": kind.id_column, "tag_pos": "row_pos"}
            tags = payloads.tag_rows(responses, [kind]).withColumnsRenamed(
                column_mapping
            )
            dimension_key = ["run_month", kind.id_column]
            first_seen = keep_first(tags, dimension_key, "fetch_seq", "row_pos")
            existing_keys = read(kind.staged_dimension).select(*dimension_key)
            rows_by_table[kind.staged_links] = tags
            rows_by_table[kind.staged_dimension] = first_seen.join(
                existing_keys, dimension_key, "anti"
            )
    if "reviews" in sources:
        rows_by_table[APP_REVIEWS] = payloads.review_rows(responses).withColumn(
            "row_pos", F.lit(0)
        )
    if "players" in sources:
        rows_by_table[APP_PLAYERS] = payloads.player_rows(responses)
    return rows_by_table


def allocate_load_sequence(
    responses: DataFrame, start_seq: int
) -> tuple[Callable[[DataFrame], DataFrame], int]:
    """Call ``allocate_sequence_numbers`` for the rows that ``build_staging_rows`` produces."""
    tag_counts_sql = ", ".join(
        f"size(details.data.{kind.plural})" for kind in TAG_KINDS
    )
    return allocate_sequence_numbers(
        responses,
        f"greatest(array_max(players.row_pos) + 1, {tag_counts_sql})",
        start_seq,
    )


def allocate_sequence_numbers(
    batch: DataFrame, row_pos_bound_sql: str, start_seq: int
) -> tuple[Callable[[DataFrame], DataFrame], int]:
    """Return a function that adds ``load_seq`` to the batch's rows, and the next unused value.

    ``row_pos_bound_sql`` is an exclusive upper bound on ``row_pos`` for each fetch. Values increase
    from ``start_seq`` in arrival order, with gaps. They are normally computed from ``fetch_seq``
    and ``row_pos`` without a shuffle. If ``fetch_seq`` is so sparse that this would consume a
    significant part of the 64-bit range, the rows are sorted instead.
    """
    min_seq, max_seq, stride = batch.selectExpr(
        "nvl(min(fetch_seq), 0)",
        "nvl(max(fetch_seq), 0)",
        f"greatest(max({row_pos_bound_sql}), 1)",
    ).first()
    range_size = (max_seq - min_seq + 1) * stride
    if range_size <= (2**63 - start_seq) // 256:
        load_seq = F.expr(f"(fetch_seq - {min_seq}) * {stride} + row_pos + {start_seq}")
        return lambda df: df.withColumn("load_seq", load_seq), start_seq + range_size

    num_partitions = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_by_sorting(df: DataFrame) -> DataFrame:
        sorted_df = df.repartitionByRange(num_partitions, *ARRIVAL_ORDER)
        sorted_df = sorted_df.sortWithinPartitions(*ARRIVAL_ORDER)
        return sorted_df.withColumn(
            "load_seq", F.monotonically_increasing_id() + start_seq
        )

    return assign_by_sorting, start_seq + num_partitions * 2**33


def merge_dimensions(existing: DataFrame, tags: DataFrame) -> DataFrame:
    """Merge new ids from ``tags`` into ``existing``, keeping the first description of each.

    Both DataFrames are keyed by ``tag_type`` and ``tag_id``. Existing entries are never updated.
    """
    combined = union_all(
        [
            existing.withColumn("is_new", F.lit(False)),
            tags.withColumn("is_new", F.lit(True)),
        ]
    )
    first_seen = keep_first(
        combined, ["tag_type", "tag_id"], "is_new", "fetch_seq", "tag_pos"
    )
    return first_seen.select("tag_type", "tag_id", "description", "is_new")
