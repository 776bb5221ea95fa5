"""Tests for staging append and compaction jobs, run repeatedly against the same directory."""

import random

import pytest

from playcurve.operators.compaction import drop_unchanged_rows
from playcurve.plans import publishing, refresh, staging, warehouse
from playcurve.schemas import APP_DETAILS, APP_PLAYERS, Table
from playcurve.sources.store import Store
from playcurve.sources.tables import SchemaMismatch, check_schemas
from playcurve.sources.workspace import materialize
from tests.samples import details
from tests.support import (
    assert_same_rows,
    stop_at_commit,
    create_table_df,
    collect_tuples,
    write_tables,
)

LISTED_APPS = [{"appid": appid} for appid in range(1, 6)]


def make_app_rows(*names, **extra_fields):
    return [
        {"appid": appid, "name": name, **extra_fields}
        for appid, name in enumerate(names, 1)
        if name
    ]


def make_details_csv_records(*names):
    lines = (f"{row['appid']},{row['name']},,,,,,,," for row in make_app_rows(*names))
    return [{"file_name": "app_details.csv", "record_text": line} for line in lines]


def test_csv_run_is_appended_exactly_once_after_staged_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, app_details=make_app_rows("A", "B"))
    out_dir = str(tmp_path / "out")
    (csv_dir := tmp_path / "files").mkdir()
    lines = ["1,A", "2,Renamed", '9,"cut off', "3,Old", "3,New", ",No id"]
    (csv_dir / "app_details.csv").write_text(
        "".join(f"{line},,,,,,,,\n" for line in lines)
    )

    for invalid_kwargs in ({}, {"run_month": None}, {"run_month": "June"}):
        with pytest.raises(ValueError, match="run_month"):
            staging.csv_run_append(
                spark, data_dir, out_dir, str(csv_dir), **invalid_kwargs
            )
    with stop_at_commit(2):
        staging.csv_run_append(spark, data_dir, out_dir, str(csv_dir), "2025-06")
    for source_dir in (data_dir, data_dir, out_dir):
        counts_df = staging.csv_run_append(
            spark, source_dir, out_dir, str(csv_dir), "2025-06"
        )
        assert_same_rows(
            counts_df.filter("rows_after > 0"), [("app_details", 2, 5, 1, 7, 1, 1)]
        )

    staged_df = Store(spark, out_dir).read(APP_DETAILS).orderBy("load_seq")
    assert [row.run_month for row in staged_df.collect()] == ["2025-05"] * 2 + [
        "2025-06"
    ] * 5
    check_schemas(spark, out_dir, [APP_DETAILS])
    apps_df = warehouse.app_combined_details(spark, out_dir).select("appid", "name")
    assert_same_rows(apps_df, [(1, "A"), (2, "Renamed"), (3, "New")])


def test_backfill_preserves_source_precedence_regardless_of_arrival_order(
    spark, tmp_path
):
    out_dir = str(tmp_path / "out")

    def run_backfill(**tables):
        data_dir = write_tables(tmp_path / "data", game_list=LISTED_APPS, **tables)
        return refresh.warehouse_backfill(spark, data_dir, out_dir).select(
            "name", "details_run"
        )

    initial_inputs = {
        "raw_payloads": [details(1, name="Landed")],
        "csv_records": make_details_csv_records("x", "Filed"),
    }
    for store_name, version in [("staging", 2), ("core", 1)]:
        with stop_at_commit(version, store_name):
            run_backfill(**initial_inputs)
    expected = [("Landed", "2025-05"), ("Filed", "2025-04")]
    assert_same_rows(run_backfill(**initial_inputs), expected)

    staging.staging_compaction(spark, f"{out_dir}/staging", f"{out_dir}/staging")
    late_inputs = {
        "app_details": make_app_rows("y", "y", "y", "Staged", run_month="2025-01"),
        "csv_records": make_details_csv_records("x", "Filed", "Filed later"),
    }
    expected += [("Filed later", "2025-04"), ("Staged", "2025-01")]
    assert_same_rows(run_backfill(**initial_inputs | late_inputs), expected)
    assert Store(spark, f"{out_dir}/staging").read(APP_DETAILS).count() == 8


def test_refresh_and_publish_can_alternate_on_same_directory(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    staged_rows = make_app_rows("Staged")
    payloads = [details(2, name="Landed")]
    for expected in (
        ["Landed", "Staged"],
        ["Added", "Landed", "Landed later", "Staged"],
    ):
        tables = {
            "app_details": staged_rows,
            "raw_payloads": payloads,
            "game_list": LISTED_APPS,
        }
        refresh.monthly_refresh(
            spark, write_tables(tmp_path / "data", **tables), out_dir
        )
        publishing.publish_layers(spark, f"{out_dir}/staging", out_dir, prefix="turns_")
        for table in ("turns_staging.app_details", "turns_core.app_combined_details"):
            assert sorted(row.name for row in spark.table(table).collect()) == expected
        staged_rows = make_app_rows("Staged", None, "Added")
        payloads = [*payloads, details(4, name="Landed later")]
    assert spark.table("turns_staging.app_details").columns == list(APP_DETAILS.columns)
    assert Store(spark, f"{out_dir}/core").snapshot().version == 2


def test_partitioning_and_schema_mismatches_are_rejected(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    df = create_table_df(spark, APP_DETAILS, make_app_rows("A"))
    store.save(Table(APP_DETAILS.name, APP_DETAILS.fields), df)
    with pytest.raises(
        ValueError, match="another partitioning"
    ), store.commit() as commit:
        commit.append(APP_DETAILS.by_run(), df)
    with pytest.raises(SchemaMismatch, match="run_month .* missing"):
        check_schemas(spark, str(tmp_path), [APP_DETAILS])


@pytest.mark.parametrize("block_rows", [7, 10_000])
def test_compaction_drops_only_unchanged_rows_across_blocks(spark, block_rows):
    rng = random.Random(2)
    latest_gain_by_key = {}
    expected = []
    rows = [
        {
            "load_seq": seq,
            "appid": rng.choice([1, 1, 1, 1, 2, seq, None]),
            "month": rng.choice(["2020-01", "2020-01", "junk", None]),
            "gain": rng.choice([None, None, 0.0, -0.0, 1.0]),
        }
        for seq in range(-300, 300)
    ]
    for row in rows:
        key = (row["appid"], row["month"])
        if None in key or latest_gain_by_key.get(key, "unseen") != row["gain"]:
            expected.append((row["load_seq"],))
        latest_gain_by_key[key] = row["gain"]

    staged_df = create_table_df(spark, APP_PLAYERS, rows)
    first_pass_df = drop_unchanged_rows(staged_df, APP_PLAYERS, materialize, block_rows)
    second_pass_df = drop_unchanged_rows(
        first_pass_df, APP_PLAYERS, materialize, block_rows
    )
    for compacted_df in (first_pass_df, second_pass_df):
        assert sorted(collect_tuples(compacted_df.select("load_seq"))) == expected


def test_compaction_is_atomic_and_preserves_core_results(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    out_dir = str(tmp_path)
    with stop_at_commit(2):
        staging.staging_compaction(spark, data_dir, out_dir)
    assert (
        staging.staging_compaction(spark, data_dir, out_dir)
        .filter("rows_removed > 0")
        .count()
    )
    assert (
        staging.staging_compaction(spark, data_dir, out_dir)
        .filter("rows_removed > 0")
        .isEmpty()
    )
    for job in (warehouse.player_metrics_load, warehouse.app_combined_details):
        assert_same_rows(job(spark, out_dir), job(spark, data_dir))


def test_run_appended_in_place_is_not_duplicated_in_staging_copy(spark, tmp_path):
    for run_month in ("2025-01", "2025-02"):
        (tmp_path / run_month).mkdir()
        (tmp_path / run_month / "app_details.csv").write_text(
            f"1,{run_month},,,,,,,,\nbroken\n"
        )
    staging_dir, copy_dir, second_run_dir = (
        str(tmp_path / name) for name in ("loaded", "copy", "2025-02")
    )
    staging.staging_csv_load(spark, str(tmp_path / "2025-01"), staging_dir)
    for out_dir in (staging_dir, copy_dir):
        staging.csv_run_append(spark, staging_dir, out_dir, second_run_dir)
        staged_df = Store(spark, out_dir).read(APP_DETAILS).orderBy("load_seq")
        assert collect_tuples(staged_df.select("run_month", "name")) == [
            ("2025-01",) * 2,
            ("2025-02",) * 2,
        ]
