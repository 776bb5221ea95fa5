"""Test audits and trend reports against hand-computed results or a reference implementation."""

import json
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from playcurve.plans import app_list, collectors, quality, retention
from playcurve.plans import games as reports
from tests.samples import catalog, details, with_http_error, games, reviews
from tests.support import assert_same_rows, physical_plan, settings, write_tables

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def with_single_genre(tables):
    app_genres = [
        {"appid": app["appid"], "genre_id": 1} for app in tables["app_details"]
    ]
    return tables | {
        "app_genres": app_genres,
        "genres": [{"genre_id": 1, "description": "Action"}],
    }


def test_anniversary_spike_is_relative_to_both_adjacent_months(spark, tmp_path):
    histories = {app: {11: 10.0, 12: 30.0 + app, 13: 20.0} for app in range(10)}
    data_dir = write_tables(
        tmp_path, **games(histories | {99: {12: 1e6, 13: 1.0}}, price=500)
    )
    spikes_df = retention.anniversary_spikes(spark, data_dir)
    assert_same_rows(spikes_df, [("Budget", 12, 10, 34.5, 15.0, 2.3)])


def test_genre_decline_and_recovery_are_relative_to_launch(spark, tmp_path):
    history = {1: 100.0, 2: 50.0, 6: 20.0, 7: 10.0, 36: 60.0, 37: 900.0}
    data_dir = write_tables(
        tmp_path, **with_single_genre(games(dict.fromkeys(range(10), history)))
    )
    recovery_df = retention.genre_launch_recovery(spark, data_dir)
    assert_same_rows(recovery_df, [("Action", 100.0, 0.2, 0.6)])


def test_top_ten_player_shares_use_full_genre_total(spark, tmp_path):
    histories = {app: {0: float(min(app, 11))} for app in range(1, 13)}
    data_dir = write_tables(tmp_path, **with_single_genre(games(histories)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        leaders_df = reports.genre_monthly_leaders(spark, data_dir)
        assert "Broadcast" not in physical_plan(leaders_df)
    ranked_apps = enumerate([11, 12, *range(10, 2, -1)], 1)
    expected = [(rank, app, min(app, 11) / 77) for rank, app in ranked_apps]
    assert_same_rows(leaders_df.select("place", "appid", "player_share"), expected)


def test_gain_audit_reports_only_mismatches_between_consecutive_months(spark, tmp_path):
    months = [
        ("01", 10.0, 99.0),
        ("02", 12.0, 2.01),
        ("03", 15.0, 1.0),
        ("05", 20.0, 0.0),
    ]
    rows = [
        {"appid": 1, "month": f"2020-{month}", "avg_players": avg, "gain": gain}
        for month, avg, gain in months
    ]
    data_dir = write_tables(tmp_path, app_details=[{"appid": 1}], app_players=rows)
    assert_same_rows(
        quality.gain_audit(spark, data_dir), [(1, date(2020, 3, 1), 1.0, 3.0)]
    )


def test_pending_ids_are_listed_ids_missing_from_ledger(spark, tmp_path):
    processed = [
        ("details", 1),
        ("details", 2),
        ("reviews", 2),
        ("reviews", 7),
        ("reviews", None),
    ]
    data_dir = write_tables(
        tmp_path,
        game_list=[{"appid": appid} for appid in (1, 1, 2, None)],
        processed_ids=[
            {"source": source, "appid": appid} for source, appid in processed
        ],
    )
    expected = [("reviews", 1, 2), ("players", 1, 2), ("players", 2, 1)]
    assert_same_rows(
        collectors.pending_ids(spark, data_dir).drop("run_month"), expected
    )


def test_coverage_counts_each_combination_of_sources(spark, five_apps):
    assert_same_rows(
        quality.collection_coverage(spark, five_apps),
        [
            (False, True, True, True, 1),
            (True, True, True, True, 2),
            (True, True, False, True, 1),
            (True, True, True, False, 1),
            (False, False, True, True, 1),
        ],
    )


def test_review_momentum_computes_deltas_between_runs_with_totals(spark, tmp_path):
    snapshots = [
        ("01", 1, 1),
        ("01", 8, 10),
        ("02", None, None),
        ("03", 10, 20),
        ("04", 9, 25),
    ]
    rows = [
        {
            "appid": 1,
            "run_month": f"2025-{run}",
            "total_positive": positive,
            "total_reviews": total,
        }
        for run, positive, total in snapshots
    ]
    assert_same_rows(
        reports.review_momentum(spark, write_tables(tmp_path, app_reviews=rows)),
        [
            (1, "2025-03", "2025-01", 0.5, 10, 2, 0.2),
            (1, "2025-04", "2025-03", 0.36, 5, -1, None),
        ],
    )


def test_catalog_changes_involving_failed_or_incomplete_runs_are_flagged(
    spark, tmp_path
):
    a, b, c = ({"appid": appid, "name": "Old"} for appid in (1, 2, 3))
    pages_by_run = {
        "2025-01": [catalog(a, b)],
        "2025-02": [catalog(a | {"name": "New"}, c)],
        "2025-03": [with_http_error(catalog(a)), catalog(c)],
        "2025-04": [catalog(c)],
        "2025-05": [catalog(b, have_more_results=True)],
    }
    pages = [
        page | {"run_month": run}
        for run, run_pages in pages_by_run.items()
        for page in run_pages
    ]
    changes_df = app_list.catalog_changes(
        spark, write_tables(tmp_path, raw_payloads=pages)
    )
    assert_same_rows(
        changes_df.drop("old_name", "new_name"),
        [
            ("2025-02", 1, "renamed", True),
            ("2025-02", 2, "removed", True),
            ("2025-02", 3, "added", True),
            ("2025-03", 1, "removed", False),
            ("2025-05", 2, "added", False),
            ("2025-05", 3, "removed", False),
        ],
    )


def walk_json_fields(value, path, source):
    if isinstance(value, dict):
        use_wildcard = path == "$" and source == "details"
        children = [
            (f"{path}.{'*' if use_wildcard else key}", item)
            for key, item in value.items()
        ]
    else:
        children = (
            [(f"{path}[]", item) for item in value] if isinstance(value, list) else []
        )
    for child_path, child in children:
        yield child_path, JSON_TYPES.get(type(child), "number")
        yield from walk_json_fields(child, child_path, source)


def reference_field_profile(data_dir):
    payload_counts = Counter()
    field_counts = Counter()
    for row in pq.read_table(f"{data_dir}/raw_payloads.parquet").to_pylist():
        source, run, status = row["source"], row["run_month"], row["http_status"]
        try:
            body = json.loads(row["body"] or "", parse_constant=int)
        except ValueError:
            continue
        if source in ("catalog", "details", "reviews") and isinstance(body, dict):
            if status is not None and status < 400:
                payload_counts[source, run] += 1
                field_counts.update(
                    (source, *field, run)
                    for field in set(walk_json_fields(body, "$", source))
                )
    for source, *field in {key[:3] for key in field_counts}:
        was_present = None
        for run in sorted(
            run for run_source, run in payload_counts if run_source == source
        ):
            count = field_counts[source, *field, run]
            drift = {(False, True): "appeared", (True, False): "vanished"}.get(
                (was_present, count > 0)
            )
            yield source, run, *field, count, count / payload_counts[source, run], drift
            was_present = count > 0


@pytest.mark.parametrize("tables", ["generated", "odd", "drifting", "empty"])
def test_schema_drift_matches_reference_field_profile(
    spark, data_root, odd_dir, tmp_path, tables
):
    nested_fields = {
        "a.b": [[1, None], {"é\n": {}}],
        "a": {"b": [10**40, 1.5, "x"]},
        "": [],
    }
    drift_payloads = [
        details(1, name="A", **nested_fields),
        reviews(1) | {"body": '{"success":1} x'},
        details(2, name=None) | {"run_month": "2025-07", "appid": None},
        details(1, name="A") | {"run_month": "2025-08"},
        details(1) | {"run_month": "2025-08", "body": "{}"},
    ]
    fixture_dirs = {"generated": str(data_root / "sf0.001"), "odd": odd_dir}
    custom_dir = write_tables(
        tmp_path, raw_payloads=drift_payloads if tables == "drifting" else []
    )
    data_dir = fixture_dirs.get(tables, custom_dir)
    assert_same_rows(
        quality.payload_schema_drift(spark, data_dir), reference_field_profile(data_dir)
    )


def test_data_dictionary_check_returns_one_row_per_violation(spark, tmp_path):
    totals = {"total_positive": 2**31 - 1, "total_negative": 1, "total_reviews": 5}
    data_dir = write_tables(
        tmp_path,
        app_details=[{"appid": 1, "type": "game"}, {"appid": 2, "type": "Game"}, {}],
        app_reviews=[
            {"appid": 1, "review_score": 10},
            {"appid": 2, "review_score": 0, **totals},
        ],
        app_players=[
            {"appid": 1, "month": "2020-12"},
            {"appid": 2, "month": "2020-13"},
        ],
    )
    assert_same_rows(
        quality.data_dictionary_check(spark, data_dir),
        [
            ("app_details", 2, "not_a_game", 2),
            ("app_details", 3, "not_a_game", None),
            ("app_reviews", 2, "score_range", 2),
            ("app_reviews", 2, "review_sum", 2),
            ("app_players", 2, "month_format", 2),
        ],
    )
