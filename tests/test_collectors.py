"""Test processed-app tracking and restart behavior in the collectors and monthly refresh."""

import pytest

from playcurve.operators.core import Core
from playcurve.plans import collectors, refresh
from playcurve.schemas import APP_PLAYERS, GENRE
from playcurve.sources.collector import QUARANTINE
from playcurve.sources.ledger import read_ledger_entries
from playcurve.sources.store import Store
from tests.samples import details, with_http_error, players, reviews, tag
from tests.support import assert_same_rows, read_csv_rows, stop_at_commit, write_tables

LISTED_APPS = [{"appid": appid} for appid in (1, 1, 2, 3, 4, 5, None)]
DETAILS_PAYLOADS = [
    with_http_error(details(1)),
    details(1, name="First", genres=[tag(7, "Old"), tag("7", "Twice")]),
    details(2, success=False),
    with_http_error(details(3), None),
    with_http_error(details(4)),
    details(5, name="Already done"),
    details(9, name="Unlisted"),
    details(1, name="Refetched"),
    with_http_error(details(1)),
    details(2, name="Too late"),
    details(3, name="Retried", genres=[tag(7, "New"), tag(8, "Other")]),
    details(1, name="Next run", genres=[tag(7, "June")]) | {"run_month": "2025-06"},
]


@pytest.mark.parametrize("attempts", [[12], [7, 12, 12]], ids=["one run", "resumed"])
def test_first_valid_response_marks_app_as_processed(spark, tmp_path, attempts):
    out_dir = str(tmp_path / "out")
    processed_ids = [{"source": "details", "appid": 5}]
    for n, payload_count in enumerate(attempts):
        tables = {
            "raw_payloads": DETAILS_PAYLOADS[:payload_count],
            "game_list": LISTED_APPS,
            "processed_ids": processed_ids,
        }
        result_df = collectors.details_collect(
            spark, write_tables(tmp_path / str(n), **tables), out_dir
        )

    assert_same_rows(
        result_df.select("run_month", "appid", "fetch_seq", "name", "genre_links"),
        [
            ("2025-05", 1, 2, "First", 2),
            ("2025-05", 3, 11, "Retried", 2),
            ("2025-06", 1, 12, "Next run", 1),
        ],
    )
    snapshot = Store(spark, out_dir).snapshot()

    def read_output(table_name, run_month, header):
        return sorted(
            read_csv_rows(
                snapshot.paths(f"{table_name}.csv", run_month=run_month), header
            )
        )

    assert read_output("genres", "2025-05", "genre_id,description") == [
        ["7", "Old"],
        ["8", "Other"],
    ]
    assert read_output("genres", "2025-06", "genre_id,description") == [["7", "June"]]
    genre_links = read_output("app_genres", "2025-05", "appid,genre_id")
    assert genre_links == [["1", "7"], ["1", "7"], ["3", "7"], ["3", "8"]]
    ledger_df = read_ledger_entries(snapshot, run_month="2025-05")
    assert_same_rows(ledger_df.select("appid"), [(1,), (2,), (3,)])
    assert_same_rows(snapshot.read(QUARANTINE).select("fetch_seq"), [(1,), (4,), (5,)])


def test_collector_failure_before_commit_leaves_no_ledger_entries_or_duplicates(
    spark, tmp_path
):
    monthly_rows = [
        ("May 2020", "1.5", "-", "+Inf%", "2"),
        ("May 2020", "3", "0", "0", "4"),
    ]
    tables = {
        "raw_payloads": [players(1, *monthly_rows)],
        "game_list": LISTED_APPS,
        "processed_ids": None,
    }
    data_dir = write_tables(tmp_path, **tables)
    out_dir = str(tmp_path / "out")

    with stop_at_commit(1):
        collectors.players_collect(spark, data_dir, out_dir)
    assert read_ledger_entries(Store(spark, out_dir).snapshot()).isEmpty()
    result_df = collectors.players_collect(spark, data_dir, out_dir)

    assert_same_rows(result_df.select("row_pos", "avg_players"), [(0, 1.5), (1, 3.0)])
    folders = Store(spark, out_dir).snapshot().paths("app_players.csv")
    assert read_csv_rows(folders, ",".join(APP_PLAYERS.fields)) == [
        ["1", "2020-05", "1.5", "", "inf", "2"],
        ["1", "2020-05", "3.0", "0.0", "0.0", "4"],
    ]


def test_ledger_append_is_idempotent(spark, tmp_path):
    processed_ids = [{"source": "reviews", "appid": appid} for appid in (1, None)]
    payloads = [
        reviews(1),
        reviews(2),
        reviews(2),
        reviews(3, success=0),
        with_http_error(reviews(4)),
    ]
    data_dir = write_tables(
        tmp_path, raw_payloads=payloads, processed_ids=processed_ids
    )
    for _ in range(2):
        ledger_df = collectors.ledger_append(spark, data_dir, str(tmp_path / "out"))
        assert_same_rows(
            ledger_df.select("appid", "newly_marked"),
            [(1, False), (2, True), (3, True)],
        )
    assert (
        read_ledger_entries(Store(spark, str(tmp_path / "out")).snapshot()).count() == 4
    )


def write_refresh_input(data_dir, fetch_seqs):
    """Write existing rows with high sequence numbers and payloads that must still supersede them."""
    duplicate_month_rows = [("March 2020", value, 0, 0, 1) for value in (2, 3)]
    payloads = [
        players(1, ("March 2020", 9, 0, 0, 1), ("April 2020", 4, 0, 0, 50))
        | {"run_month": "2025-06"},
        details(
            1, name="New", genres=[tag(1, "Renamed"), tag(2, "First"), tag(2, "Second")]
        ),
        reviews(1, total_positive=1, total_reviews=4),
        with_http_error(reviews(2)),
        players(1, *duplicate_month_rows),
    ]
    return write_tables(
        data_dir,
        raw_payloads=[
            payload | {"fetch_seq": seq} for payload, seq in zip(payloads, fetch_seqs)
        ],
        game_list=LISTED_APPS,
        app_details=[{"load_seq": 10**15, "appid": 1, "name": "Old"}],
        app_players=[
            {"load_seq": 10**16, "appid": 1, "month": "2020-03", "avg_players": 1.0}
        ],
        genres=[{"load_seq": 10**15, "genre_id": 1, "description": "Kept"}],
    )


def assert_refreshed(spark, out_dir):
    core = Core(Store(spark, f"{out_dir}/core").read)
    assert_same_rows(core.facts.select("avg_players"), [(3.0,), (4.0,)])
    assert_same_rows(core.tags(GENRE), [(1, 1, "Kept"), (1, 2, "First")])
    scatter_df = Store(spark, f"{out_dir}/dashboard").read(refresh.REVIEW_SCATTER)
    assert_same_rows(scatter_df, [(1, "New", 0.25, 50)])
    staging_store = Store(spark, f"{out_dir}/staging")
    assert staging_store.read(APP_PLAYERS.by_run()).count() == 5
    assert staging_store.read(QUARANTINE).count() == 1


def test_new_rows_are_sequenced_after_existing_rows_despite_extreme_fetch_seqs(
    spark, tmp_path
):
    data_dir = write_refresh_input(tmp_path, [-(2**63), -5, 0, 2**62, 2**63 - 1])
    refresh.monthly_refresh(spark, data_dir, str(tmp_path / "out"))
    assert_refreshed(spark, tmp_path / "out")


def test_refresh_resumed_after_failure_in_each_stage_matches_single_run(
    spark, tmp_path
):
    data_dir = write_refresh_input(tmp_path, range(1, 6))
    out_dir = str(tmp_path / "out")
    for store, version in [
        ("staging", 1),
        ("staging", 2),
        ("core", 1),
        ("dashboard", 1),
    ]:
        with stop_at_commit(version, store):
            refresh.monthly_refresh(spark, data_dir, out_dir)

    for _ in range(2):
        refresh.monthly_refresh(spark, data_dir, out_dir)
        assert_refreshed(spark, out_dir)
    assert Store(spark, f"{out_dir}/core").snapshot().version == 1
