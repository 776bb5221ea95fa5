"""Tests for streaming tables, processing one micro-batch at a time with restarts in between."""

import math
import os
from datetime import date, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from playcurve.plans import staging, streams
from playcurve.plans.base import derive_core_from_staging
from playcurve.schemas import APP_PLAYERS, GAME_LIST, GENRE, PROCESSED_IDS, RAW_PAYLOADS
from playcurve.sources.store import Store
from playcurve.streaming import ingest, payload_state
from playcurve.streaming.micro_batches import read_landing_stream
from playcurve.streaming.player_totals import MONTHLY_TOTALS
from tests.samples import (
    details,
    with_http_error,
    generate_edge_case_tables,
    reviews,
    tag,
)
from tests.support import (
    FETCHED_AT,
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    settings,
    stop_at_commit,
    create_table_df,
    collect_tuples,
    write_tables,
)

NOON = datetime(2025, 5, 20, 12)


class Feed:
    """Writes a landing file, then restarts the streaming query to process all available data."""

    def __init__(self, spark, base_dir, table, writer_factory):
        self.table = table
        self.landing = base_dir / "landing"
        self.landing.mkdir()
        self.store = Store(spark, str(base_dir / "out"))
        stream_df = read_landing_stream(spark, str(self.landing), table, max_files=1)
        self.writer = writer_factory(stream_df, self.store).trigger(availableNow=True)

    def deliver(self, *rows):
        if rows:
            file_name = f"{len(list(self.landing.iterdir()))}.parquet"
            pq.write_table(arrow_table(self.table, rows), self.landing / file_name)
        self.writer.start().awaitTermination()
        return self.store.snapshot()


@pytest.fixture
def feed(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield partial(Feed, spark, tmp_path)


def numbered(seq, payload, **more):
    return payload | {"fetch_seq": seq, **more}


def test_revised_row_fully_replaces_its_contribution_to_totals(spark, feed, tmp_path):
    core = derive_core_from_staging(
        spark, write_tables(tmp_path, app_details=[{"appid": 1}, {"appid": 2}])
    )
    harness = feed(APP_PLAYERS, partial(MONTHLY_TOTALS.writer, core=core))

    def get_totals_after(*rows):
        fields = ("load_seq", "appid", "avg_players")
        snapshot = harness.deliver(
            *(dict(zip(fields, row), month="2020-01") for row in rows)
        )
        ((month, total, _, game_count),) = collect_tuples(MONTHLY_TOTALS.read(snapshot))
        assert month == date(2020, 1, 1)
        return total, game_count

    assert get_totals_after((10, 1, 0.1), (11, 2, 1e300), (12, 99, 5.0)) == (1e300, 2)
    assert get_totals_after((20, 2, math.inf), (5, 1, 777.0)) == (math.inf, 2)
    assert get_totals_after((30, 2, None)) == (0.1, 2)
    assert get_totals_after((40, 1, None), (30, 2, None)) == (None, 2)


def test_late_payload_is_counted_in_its_event_time_hour(feed):
    harness = feed(RAW_PAYLOADS, payload_state.fetch_health_writer)
    next_year = FETCHED_AT + timedelta(days=365)
    harness.deliver(
        with_http_error(reviews(1), 429), reviews(1) | {"fetched_at": next_year}
    )
    late_payload = with_http_error(reviews(1), None) | {
        "fetched_at": FETCHED_AT + timedelta(seconds=3599)
    }
    assert_same_rows(
        payload_state.FETCH_HEALTH.read(
            harness.deliver(late_payload, with_http_error(reviews(1), 400))
        ),
        [
            ("reviews", NOON, 3, 1, 1, 1),
            ("reviews", NOON + timedelta(days=365), 1, 0, 0, 0),
        ],
    )


def test_successful_fetch_clears_retry_backlog_regardless_of_arrival_order(spark, feed):
    harness = feed(RAW_PAYLOADS, payload_state.fetch_attempts_writer)
    ledger_df = create_table_df(
        spark, PROCESSED_IDS, [{"source": "reviews", "appid": 4}]
    )

    def get_backlog_after(*payloads):
        backlog_df = payload_state.retry_backlog(harness.deliver(*payloads), ledger_df)
        return backlog_df.select("appid", "attempts", "last_status")

    timeout_payload = numbered(9, with_http_error(reviews(3), None))
    first_batch = [
        reviews(1),
        with_http_error(reviews(2)),
        timeout_payload,
        with_http_error(reviews(4)),
    ]
    assert_same_rows(get_backlog_after(*first_batch), [(2, 1, 500), (3, 1, None)])
    second_batch = [
        with_http_error(reviews(1)),
        reviews(2, success=0),
        with_http_error(reviews(3)),
    ]
    assert_same_rows(
        get_backlog_after(*map(numbered, (5, 6, 7), second_batch)), [(3, 2, None)]
    )


def test_reviews_are_buffered_until_details_arrive_and_stale_payloads_are_ignored(feed):
    harness = feed(RAW_PAYLOADS, payload_state.current_apps_writer)

    def get_apps_after(*payloads):
        apps_df = payload_state.CURRENT_APPS.read(harness.deliver(*payloads))
        return apps_df.select("appid", "name", "release_date", "total_reviews")

    assert get_apps_after(
        numbered(5, reviews(1, total_reviews=7)), numbered(6, reviews(2))
    ).isEmpty()
    latest_details = numbered(8, details(1, release_date={"date": "Q2 2020"}))
    expected = [(1, None, date(2020, 4, 1), 7)]
    assert_same_rows(get_apps_after(latest_details), expected)
    ignored_payloads = [
        details(1, name="Old"),
        reviews(1, total_reviews=1),
        numbered(9, details(1, False)),
    ]
    assert_same_rows(get_apps_after(*ignored_payloads), expected)


@pytest.mark.parametrize(
    "published", [False, True], ids=["before its commit", "after its commit"]
)
def test_interrupted_batch_is_ingested_exactly_once(spark, feed, published):
    game_list_df = create_table_df(spark, GAME_LIST, [{"appid": 1}, {"appid": 2}])
    empty_ledger_df = create_table_df(spark, PROCESSED_IDS, [])
    writer_factory = partial(
        ingest.ingest_writer, game_list=game_list_df, processed=empty_ledger_df
    )
    harness = feed(RAW_PAYLOADS, writer_factory)
    second_batch = [
        details(1),
        with_http_error(details(2)),
        details(2, genres=[tag(7, "Later"), tag(8, "New")]),
    ]

    harness.deliver(details(1, genres=[tag(7, "First")]), details(3))
    with stop_at_commit(2, published=published):
        harness.deliver(*map(numbered, (3, 4, 5), second_batch))
    snapshot = harness.deliver()

    assert_same_rows(
        ingest.ingest_report(snapshot), [("details", "2025-05", 1, 2, 0, 1, 2)]
    )
    genres_df = snapshot.read(GENRE.staged_dimension.by_run()).orderBy("load_seq")
    assert collect_tuples(genres_df.select("genre_id", "description")) == [
        (7, "First"),
        (8, "New"),
    ]
    assert snapshot.read(GENRE.staged_links.by_run()).count() == 3


STREAM_JOBS = {
    streams.incremental_ingest: RAW_PAYLOADS,
    streams.stream_fetch_health: RAW_PAYLOADS,
    streams.stream_retry_backlog: RAW_PAYLOADS,
    streams.stream_app_combined_details: RAW_PAYLOADS,
    streams.stream_platform_activity: APP_PLAYERS,
    streams.stream_lifecycle_curve: APP_PLAYERS,
}


class Archive:
    """Edge-case dataset with one table split into six files of consecutive rows."""

    def __init__(self, base_dir, odd_dir, table):
        self.data_dir = write_tables(
            base_dir / "data", **generate_edge_case_tables() | {table.name: None}
        )
        self.out_dir = str(base_dir / "out")
        rows = pq.read_table(f"{odd_dir}/{table.name}.parquet")
        self._rows = rows.sort_by(rows.column_names[0])
        self._folder = base_dir / "data" / f"{table.name}.parquet"
        self._folder.mkdir()

    def land(self, *file_indices):
        rows_per_file = len(self._rows) // 6 + 1
        for index in file_indices:
            file = self._folder / f"{index}.parquet"
            pq.write_table(self._rows.slice(index * rows_per_file, rows_per_file), file)
            os.utime(file, (0, len(list(self._folder.iterdir()))))


@pytest.fixture
def archive(spark, odd_dir, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield partial(Archive, tmp_path, odd_dir)


def test_interrupted_backfill_resumes_with_remaining_batches(spark, archive, odd_dir):
    dataset = archive(RAW_PAYLOADS)
    dataset.land(*range(6))
    with stop_at_commit(2):
        streams.stream_fetch_health(spark, dataset.data_dir, dataset.out_dir, batches=6)
    for _ in range(2):
        health_df = streams.stream_fetch_health(
            spark, dataset.data_dir, dataset.out_dir, batches=6
        )
        assert_matches_sql(health_df, "stream_fetch_health", odd_dir)
    assert Store(spark, dataset.out_dir).snapshot().version == 6


@pytest.mark.parametrize("first_files", [1, 5])
@pytest.mark.parametrize("job", STREAM_JOBS)
def test_rerun_ingests_newly_landed_files(spark, archive, odd_dir, job, first_files):
    dataset = archive(STREAM_JOBS[job])
    dataset.land(*range(first_files))
    job(spark, dataset.data_dir, dataset.out_dir, batches=2)
    dataset.land(*range(first_files, 6))
    assert_matches_sql(
        job(spark, dataset.data_dir, dataset.out_dir, batches=1), job.__name__, odd_dir
    )


def test_ingest_is_independent_of_file_arrival_order(spark, archive, odd_dir):
    dataset = archive(RAW_PAYLOADS)
    dataset.land(5, 3, 4, 0, 2, 1)
    report_df = streams.incremental_ingest(
        spark, dataset.data_dir, dataset.out_dir, batches=6
    )
    assert_matches_sql(report_df, "incremental_ingest", odd_dir)


def test_multi_file_table_is_streamed_without_copying(spark, odd_dir, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", **generate_edge_case_tables() | {"app_players": None}
    )
    players_df = spark.read.parquet(f"{odd_dir}/app_players.parquet").repartition(5)
    players_df.write.partitionBy("run_month").parquet(f"{data_dir}/app_players.parquet")

    # Ten batches are enough to trigger compaction of the stored layers.
    curves_df = streams.stream_lifecycle_curve(
        spark, data_dir, str(tmp_path / "out"), batches=10
    )

    assert_matches_sql(curves_df, "genre_lifecycle_curve", odd_dir)
    snapshot = Store(spark, str(tmp_path / "out")).snapshot()
    layer_counts = {
        len(snapshot.paths("counted_facts", shard=shard)) for shard in range(16)
    }
    assert 2 in layer_counts and max(layer_counts) <= 8
    output_dirs = {path.name for path in (tmp_path / "out").iterdir()}
    assert output_dirs == {"_commits", "_progress", "apps", "counted_facts", "totals"}


def test_stream_processes_new_staging_commits(spark, five_apps, tmp_path):
    staging_dir = str(tmp_path / "staging")
    out_dir = str(tmp_path / "out")
    for run_month, avg_players in (("2025-06", 1.0), ("2025-07", 2.0)):
        (tmp_path / run_month).mkdir()
        (tmp_path / run_month / "app_players.csv").write_text(
            f"50,2021-01,{avg_players},,,\n"
        )
        staging.csv_run_append(spark, five_apps, staging_dir, str(tmp_path / run_month))
        totals_df = streams.stream_platform_activity(spark, staging_dir, out_dir)
        assert (
            max(collect_tuples(totals_df)) == (date(2021, 1, 1), avg_players, 1)
            and totals_df.count() == 4
        )


def test_stream_rejects_rewritten_single_file_table(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_payloads=[reviews(1)])
    out_dir = str(tmp_path / "out")
    for _ in range(2):
        assert (
            streams.stream_fetch_health(spark, data_dir, out_dir).first().requests == 1
        )
    write_tables(tmp_path, raw_payloads=[reviews(1), reviews(2)])
    with pytest.raises(ValueError, match="was rewritten"):
        streams.stream_fetch_health(spark, data_dir, out_dir)
