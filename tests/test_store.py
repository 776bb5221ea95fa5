from pathlib import Path
from types import SimpleNamespace

import pytest

from playcurve.schemas import APP_REVIEWS, PROCESSED_IDS, Table
from playcurve.sources import workspace
from playcurve.sources.ledger import LEDGER, append_to_ledger, read_ledger
from playcurve.sources.runs import replace_run
from playcurve.sources.store import PINNED_VERSION, Store
from playcurve.sources.upsert import UpsertTable
from tests.support import assert_same_rows, frame, local_path, settings, create_table_df

LEFT = Table("left", {"appid": "int", "value": "string"}, key=("appid",))
RIGHT = Table("right", LEFT.columns)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, LEFT.ddl, values)


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(LEFT).dtypes == [("appid", "int"), ("value", "string")]
    assert store.read(LEFT).isEmpty()


def test_interrupted_commit_has_no_effect_and_can_be_retried(store, rows):
    store.save(LEFT, rows((1, "old")))

    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.replace(LEFT, rows((1, "lost")))
        commit.append(RIGHT, rows((2, "lost")))
        commit.notes["step"] = "lost"
        raise InterruptedError
    assert_same_rows(store.read(LEFT), [(1, "old")])
    assert store.read(RIGHT).isEmpty() and store.snapshot().notes == {}

    with store.commit() as commit:
        commit.append(RIGHT, rows((2, "kept")))
    assert_same_rows(store.read(RIGHT), [(2, "kept")])


def test_reader_snapshot_is_isolated_from_table_overwrite(store, rows):
    original_df = store.save(LEFT, rows((1, "old")))
    store.save(LEFT, rows())
    assert_same_rows(original_df, [(1, "old")])
    assert_same_rows(store.snapshot(1).read(LEFT), [(1, "old")])
    assert store.read(LEFT).isEmpty()


def test_later_of_two_concurrent_commits_fails(store, rows):
    with pytest.raises(FileExistsError), store.commit() as conflicting_commit:
        store.save(LEFT, rows((1, "faster")))
        conflicting_commit.replace(LEFT, rows((1, "slower")))
    assert_same_rows(store.read(LEFT), [(1, "faster")])


def test_run_partitions_are_overwritten_and_read_independently(spark, store):
    def make_reviews_df(*records):
        return create_table_df(
            spark,
            APP_REVIEWS,
            [{"run_month": run, "appid": appid} for run, appid in records],
        )

    table = APP_REVIEWS.by_run()
    store.save(table, make_reviews_df(("2025-01", 1), ("2025-02", 2), ("2025-03", 3)))
    january_files = store.read(table, run_month="2025-01").inputFiles()

    with store.commit() as commit:
        replace_run(
            commit,
            APP_REVIEWS,
            "2025-02",
            make_reviews_df(("2025-01", 7), ("2025-02", 8)),
        )
        replace_run(commit, APP_REVIEWS, "2025-03", make_reviews_df())

    stored_df = store.read(table).select("run_month", "appid")
    assert_same_rows(stored_df, [("2025-01", 1), ("2025-02", 8)])
    assert store.read(table, run_month="2025-01").inputFiles() == january_files
    assert all("/app_reviews/run_month=2025-01/" in file for file in january_files)


def test_upserts_write_only_deltas_until_layers_are_compacted(store, rows):
    table = UpsertTable(LEFT, max_layers=2)
    expected = {}
    batches = [{1: "a", 2: "b", 3: "c"}, {1: None}, {2: "d", 4: "e"}, {4: "f"}]
    for batch, rows_written in zip(batches, [3, 1, 4, 1]):
        with store.commit() as commit:
            assert_same_rows(table.upsert(commit, rows(*batch.items())), batch.items())
        expected |= batch
        assert_same_rows(table.read(store.snapshot()), expected.items())
        assert commit.written(LEFT).count() == rows_written
    with settings(store.spark, {"spark.sql.autoBroadcastJoinThreshold": "8"}):
        assert_same_rows(table.read_apps(store.snapshot(), rows((4, None))), [(4, "f")])


def test_ledgers_are_append_only_text_files(spark, store):
    def mark_processed(*appids):
        entries = [{"source": "details", "appid": appid} for appid in appids]
        with store.commit() as commit:
            append_to_ledger(
                commit, create_table_df(spark, PROCESSED_IDS, entries).coalesce(1)
            )
        partition_dir = local_path(
            store.root / "ledger/source=details/run_month=2025-05"
        )
        return [file.read_text() for file in sorted(partition_dir.rglob("part-*.txt"))]

    assert mark_processed(1, None, 1) == ["1\n\n1\n"]
    assert mark_processed(2**40) == ["1\n\n1\n", f"{2**40}\n"]
    assert_same_rows(read_ledger(store.snapshot()).select("appid"), [(1,), (2**40,)])
    assert read_ledger(store.snapshot(), source="reviews").isEmpty()


def test_read_ledger_raises_on_non_integer_line(spark, store):
    # The malformed line is synthetic test data.
    lines = [{"source": "details", "line": line} for line in (" 7\t", " ", "7.5")]
    store.save(LEDGER, create_table_df(spark, LEDGER, lines))
    with pytest.raises(Exception, match="ledger line is no integer: 7.5"):
        read_ledger(store.snapshot()).count()


def test_scratch_cleanup_removes_only_scratch_tables_from_checkpoint_dir(spark, rows):
    materialized_df = workspace.materialize(rows((1, "kept")))
    with workspace.scratch_tables(spark) as save:
        scratch_file = local_path(save(rows((2, "gone"))).inputFiles()[0])
        assert scratch_file.is_relative_to(local_path(workspace.shared_folder(spark)))
    assert not scratch_file.exists()
    assert_same_rows(materialized_df, [(1, "kept")])


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master=master,
            setCheckpointDir=checkpoint_dirs.append,
            getCheckpointDir=lambda: checkpoint_dirs[-1],
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    assert Path(workspace.shared_folder(make_stub_session("local[2]"))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.shared_folder(make_stub_session(master))


def test_only_unreferenced_directories_are_reported_as_unused(store, rows):
    replaced_file = store.save(LEFT, rows((1, "old"))).inputFiles()[0]
    rejects_table = Table("left_rejects", {**LEFT.columns, "reason": "string"})
    with store.commit() as commit:
        validated_df = rows((1, None), (2, "bad")).selectExpr("*", "value AS reason")
        commit.replace_screened(LEFT, rejects_table, validated_df)
        commit.append(
            RIGHT.by_run(), rows((1, "x")).selectExpr("*", "'2025-01' AS run_month")
        )
    assert list(map(local_path, store.unused_folders())) == [
        local_path(replaced_file).parent
    ]

    with store.commit() as commit:
        commit.notes[PINNED_VERSION] = 1
    assert store.unused_folders() == []
