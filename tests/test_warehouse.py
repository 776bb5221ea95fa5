"""Tests for building, updating and publishing core, using five apps with hand-computed results."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from playcurve.operators import integrity
from playcurve.operators.core import StagedCore, get_rejects_table
from playcurve.plans import publishing, warehouse
from playcurve.plans.base import derive_core_from_staging
from playcurve.schemas import APP_PLAYERS, GENRE, PLAYER_METRICS
from playcurve.sources import layout
from playcurve.sources.sql_catalog import publish_tables
from playcurve.sources.store import Store
from playcurve.sources.tables import SchemaMismatch
from tests.support import (
    assert_same_rows,
    frame,
    stop_at_commit,
    create_table_df,
    write_tables,
)


def test_core_row_counts_reconcile_with_staging(spark, five_apps, tmp_path):
    assert_same_rows(
        warehouse.build_core(spark, five_apps, str(tmp_path)),
        [
            ("app_combined_details", 7, 1, 1, 0, 5),
            ("player_metrics", 11, 1, 1, 1, 8),
            ("genres", 4, 0, 1, 0, 3),
            ("categories", 1, 0, 0, 0, 1),
            ("app_genre", 7, 0, 1, 2, 4),
            ("app_category", 3, 1, 0, 0, 2),
        ],
    )
    store = Store(spark, str(tmp_path))
    rejected_links_df = store.read(get_rejects_table(GENRE.links)).drop("staged_row")
    assert_same_rows(
        rejected_links_df, [(30, 7, "unknown_genre_id"), (99, 3, "unknown_appid")]
    )
    (invalid_row,) = (
        store.read(get_rejects_table(PLAYER_METRICS))
        .filter("reason = 'invalid_key'")
        .collect()
    )
    assert '"month":"2020-13"' in invalid_row.staged_row


def test_key_constraint_violation_preserves_previous_build(
    spark, five_apps, tmp_path, monkeypatch
):
    warehouse.build_core(spark, five_apps, str(tmp_path))
    original_screened = StagedCore.screened

    def inject_key_violations(core, table, buckets):
        df = original_screened(core, table, buckets)
        return (
            df.union(df).replace("unknown_appid", None)
            if table is PLAYER_METRICS
            else df
        )

    monkeypatch.setattr(StagedCore, "screened", inject_key_violations)
    expected_violations = "fk_players_game, primary key of player_metrics"
    with pytest.raises(integrity.IntegrityError, match=expected_violations):
        warehouse.build_core(spark, five_apps, str(tmp_path))
    assert Store(spark, str(tmp_path)).read(PLAYER_METRICS).count() == 8


def test_build_core_rejects_staging_schema_mismatch(spark, tmp_path):
    data_dir = write_tables(tmp_path, genres=None)
    pq.write_table(
        pa.table({"load_seq": [1], "genre_id": ["1"]}), tmp_path / "genres.parquet"
    )
    with pytest.raises(
        SchemaMismatch, match="genre_id should be bigint.*description .* missing"
    ):
        warehouse.build_core(spark, data_dir)


def test_cascade_delete_removes_facts_and_links_and_is_idempotent(
    spark, five_apps, tmp_path
):
    first_run_df = warehouse.cascade_delete(spark, five_apps, str(tmp_path))
    assert_same_rows(
        first_run_df.filter("rows_deleted > 0"),
        [
            ("app_combined_details", 5, 1, 4),
            ("player_metrics", 8, 3, 5),
            ("app_genre", 4, 2, 2),
            ("app_category", 2, 1, 1),
        ],
    )
    rerun_df = warehouse.cascade_delete(spark, five_apps, str(tmp_path))
    assert_same_rows(
        rerun_df,
        first_run_df.selectExpr("table_name", "rows_after n", "0", "rows_after"),
    )


def test_restrict_delete_skips_entire_request_if_any_tag_is_referenced(
    spark, five_apps
):
    core = derive_core_from_staging(spark, five_apps)
    usage_df = integrity.count_tag_usage(
        core.dimension(GENRE), core.links(GENRE), GENRE
    )

    def apply_delete_requests(*requests):
        requests_df = frame(spark, "request_id string, genre_id bigint", requests)
        return integrity.restrict_delete(usage_df, requests_df, GENRE).select(
            "genre_id"
        )

    assert_same_rows(
        apply_delete_requests(("both", 1), ("both", 3)), [(1,), (2,), (3,)]
    )
    assert_same_rows(
        apply_delete_requests(("one", 1), ("other", 3), ("other", 42)), [(1,), (2,)]
    )


def test_unused_tags_are_pruned_from_stored_core(spark, five_apps, tmp_path):
    warehouse.core_tag_tables_load(spark, five_apps, str(tmp_path / "core"))
    warehouse.restrict_delete(
        spark, write_tables(tmp_path / "no rows"), str(tmp_path / "core")
    )
    store = Store(spark, str(tmp_path / "core"))
    assert_same_rows(store.read(GENRE.dimension), [(1, "Action"), (2, "Indie")])
    assert store.read(GENRE.links).count() == 4


def test_merge_enforces_run_order_and_allows_reprocessing_latest_run(spark, tmp_path):
    store = Store(spark, str(tmp_path))

    def merge_players(run_month, **players_by_app):
        rows = [
            {
                "run_month": run_month,
                "appid": ord(app),
                "month": "2020-01",
                "avg_players": avg_players,
            }
            for app, avg_players in players_by_app.items()
        ]
        rows.append({"run_month": run_month, "appid": 1, "month": "never"})
        warehouse.merge_run(store, run_month, create_table_df(spark, APP_PLAYERS, rows))

    def read_merged_state():
        merged_df = warehouse.MERGED_MONTHS.read(store.snapshot())
        return merged_df.selectExpr(
            "chr(appid)", "avg_players", "first_run", "last_run", "revisions"
        )

    merge_players("2025-01", a=1.0, b=2.0, c=3.0)
    with stop_at_commit(2):
        merge_players("2025-02", a=9.0, b=9.0, c=9.0)
    merge_players("2025-02", a=5.0)
    for _ in range(2):
        merge_players("2025-02", a=None, b=2.0, d=4.0)
        assert_same_rows(
            read_merged_state(),
            [
                ("a", None, "2025-01", "2025-02", 1),
                ("b", 2.0, "2025-01", "2025-02", 0),
                ("c", 3.0, "2025-01", "2025-01", 0),
                ("d", 4.0, "2025-02", "2025-02", 0),
            ],
        )
    assert store.read(warehouse.UNMERGED_ROWS.by_run()).count() == 2
    with pytest.raises(ValueError, match="cannot merge run 2025-01"):
        merge_players("2025-01", a=1.0)


def test_layout_lookups_prune_files_and_return_all_matching_rows(
    spark, data_root, tmp_path
):
    core = derive_core_from_staging(spark, str(data_root / "sf0.001"))
    with Store(spark, str(tmp_path)).commit() as commit:
        layout.write_layout(commit, core, shards=8)
    appid, month = (
        core.facts.join(core.links(GENRE), "appid").select("appid", "month").first()
    )

    def assert_pruned_lookup(lookup_df, layout_table, core_table, predicate):
        full_scan_df = commit.read(layout_table).select(*core_table.columns)
        assert_same_rows(full_scan_df, core.table(core_table))
        assert_same_rows(lookup_df, full_scan_df.filter(predicate))
        assert len(lookup_df.inputFiles()) * 4 <= len(full_scan_df.inputFiles())

    for table in (PLAYER_METRICS, GENRE.links):
        app_df = layout.read_app_rows(commit, table, appid)
        assert_pruned_lookup(app_df, layout.BY_APP[table], table, f"appid = {appid}")
    month_df = layout.read_month_facts(commit, month)
    assert_pruned_lookup(
        month_df, layout.BY_MONTH, PLAYER_METRICS, f"month = '{month}'"
    )


def test_publishing_never_drops_managed_table(spark, tmp_path):
    spark.sql("CREATE NAMESPACE someone_elses")
    spark.range(3).write.saveAsTable("someone_elses.genres")
    with pytest.raises(FileExistsError, match="not an external table"):
        publish_tables(Store(spark, str(tmp_path)), "someone_elses", [GENRE.dimension])
    assert spark.table("someone_elses.genres").count() == 3
