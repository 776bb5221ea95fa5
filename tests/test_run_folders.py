"""Test plain-text app lists, dimension files and ledgers. The malformed lines are synthetic."""

import pytest

from playcurve.plans import app_list, collectors, staging
from playcurve.sources.collector import QUARANTINE
from playcurve.sources.store import Store
from tests.samples import catalog, details, with_http_error, players, reviews, tag
from tests.support import assert_same_rows, stop_at_commit, write_tables


@pytest.fixture
def run_dir(tmp_path):
    game_list_rows = ['"Two,\n9,lines",1', '12" disc, 2 ', "x,3", "x,1", "x,4.5", "5"]
    files = {
        "game_list.csv": "\r\n".join(["\N{BOM}name,appid", *game_list_rows]),
        "genres.csv": "description,genre_id\nKnown,7\nAgain,7\nJunk,x\n",
        "app_genres.csv": "appid,genre_id\n3,7\n",
        "processed_details.txt": "3\n\n 3 \n",
    }
    (folder := tmp_path / "2025-04").mkdir()
    for name, text in files.items():
        (folder / name).write_text(text, newline="")
    return folder


def test_reads_ids_by_column_name_from_folder_or_file(spark, run_dir):
    for path in (run_dir, run_dir / "game_list.csv"):
        assert_same_rows(
            staging.id_list_scan(spark, str(path)), [(2, 1), (4, 2), (5, 3), (6, 1)]
        )
        assert_same_rows(
            app_list.read_apps_to_collect(spark, "unused", str(path)),
            [(1,), (1,), (2,), (3,)],
        )
    assert_same_rows(staging.existing_ids_scan(spark, str(run_dir)), [("genre", 7)])
    with pytest.raises(Exception, match="genres.csv has no column appid"):
        staging.id_list_scan(spark, str(run_dir / "genres.csv"))


def test_missing_dimensions_and_ledgers_are_empty_but_missing_list_raises(
    spark, tmp_path
):
    assert staging.existing_ids_scan(spark, str(tmp_path)).isEmpty()
    assert collectors.ledger_scan(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        staging.id_list_scan(spark, str(tmp_path))


def test_reads_text_ledgers_and_raises_on_malformed_line(spark, run_dir):
    assert_same_rows(
        collectors.ledger_scan(spark, str(run_dir)), [("details", "2025-04", 3)]
    )
    (run_dir / "processed_players.txt").write_text("1\nseven\n")
    with pytest.raises(Exception, match="ledger line is no integer: seven"):
        collectors.ledger_scan(spark, str(run_dir)).collect()
    with pytest.raises(Exception, match="ledger line is no integer: seven"):
        collectors.resume_run_folder(
            spark, write_tables(run_dir.parent / "data"), str(run_dir)
        )


def test_ledger_scan_returns_appended_rows(spark, odd_dir, tmp_path):
    appended_df = collectors.ledger_append(spark, odd_dir, str(tmp_path))
    assert not appended_df.isEmpty()
    assert_same_rows(
        collectors.ledger_scan(spark, str(tmp_path)), appended_df.drop("newly_marked")
    )


def test_interrupted_run_resumes_idempotently_and_loads_new_records(
    spark, run_dir, tmp_path
):
    payloads = [
        with_http_error(details(1)),
        details(1, genres=[tag(7, "Known"), tag(8, "New"), tag(8, "New")]),
        details(1, name="Refetched") | {"run_month": "2025-06"},
        details(3, name="In the ledger"),
        details(9, name="Unlisted"),
        reviews(2, success=0),
        with_http_error(reviews(3)),
        players(3, ("May 2020", 1, 0, 0, 1), ("June 2020", 1, 0, 0, 1)),
        details(2, genres=[tag(8, "New")]) | {"run_month": "2025-06"},
    ]
    original_contents = {file: file.read_bytes() for file in run_dir.iterdir()}
    partial_dir, full_dir = (
        write_tables(tmp_path / str(n), raw_payloads=payloads[:n]) for n in (8, 9)
    )

    with stop_at_commit(1):
        collectors.resume_run_folder(spark, partial_dir, str(run_dir))
    for data_dir in (partial_dir, full_dir, full_dir):
        appended_df = collectors.resume_run_folder(spark, data_dir, str(run_dir))

    assert_same_rows(
        appended_df,
        [
            *(("app_details.csv", app, 1) for app in (1, 2)),
            *(("processed_details.txt", app, 1) for app in (1, 2)),
            ("app_genres.csv", 1, 3),
            ("app_genres.csv", 2, 1),
            ("genres.csv", 8, 1),
            ("processed_reviews.txt", 2, 1),
            ("app_players.csv", 3, 2),
            ("processed_players.txt", 3, 1),
        ],
    )
    assert {file: file.read_bytes() for file in original_contents} == original_contents
    quarantined_df = Store(spark, str(run_dir / "resumed")).read(QUARANTINE)
    assert_same_rows(
        quarantined_df.select("fetch_seq", "reason"),
        [(1, "http_error"), (7, "http_error")],
    )
    load_report_df = staging.staging_csv_load(spark, str(run_dir)).filter(
        "table_name = 'app_genres'"
    )
    assert load_report_df.first().loaded_rows == 5


def test_rerun_with_empty_catalog_clears_its_app_list(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    june_page = catalog({"appid": 2}) | {"run_month": "2025-06"}
    for name, pages in (("a", [catalog({"appid": 1}), june_page]), ("b", [catalog()])):
        app_list.catalog_collect(
            spark, write_tables(tmp_path / name, raw_payloads=pages), out_dir
        )
    assert_same_rows(app_list.read_apps_to_collect(spark, "unused", out_dir), [(2,)])
