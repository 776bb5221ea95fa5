import pytest

from playcurve.cli import get_jobs, build_parser, main
from tests.samples import catalog, details, players
from tests.support import assert_same_rows, write_tables


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in get_jobs())


def test_passes_options_to_job_and_writes_result(spark, five_apps, tmp_path):
    result_dir = str(tmp_path / "result")
    main(
        [
            "cohort_curve",
            five_apps,
            "--last-month",
            "1",
            "--min-games",
            "3",
            "--result",
            result_dir,
        ]
    )
    assert_same_rows(
        spark.read.parquet(result_dir), [("release_year", "2020", 1, 1085 / 3, 3)]
    )


def test_prints_rows_when_result_dir_is_omitted(spark, five_apps, capsys):
    main(["price_bucket", five_apps, "--unknown-label", "Unpriced"])
    assert "Unpriced" in capsys.readouterr().out


def test_unknown_job_is_a_usage_error():
    with pytest.raises(SystemExit):
        main(["no_such_job", "anywhere"])


def test_chained_jobs_read_upstream_output(spark, tmp_path):
    payloads = [
        catalog({"appid": 1, "name": "Listed"}),
        details(1, name='Two\n"lines"', release_date={"date": "2020"}),
        details(2, name="Not in the catalogue"),
        players(1, ("March 2020", 1, 0, 0, 1), ("April 2020", 4, 0, 0, 1)),
        players(1, ("March 2020", 2, 0, 0, 1)) | {"run_month": "2025-06"},
    ]
    data_dir = write_tables(tmp_path / "data", raw_payloads=payloads)
    list_dir, csv_dir, staging_dir, core_dir, result_dir = (
        str(tmp_path / name) for name in "abcde"
    )

    main(["catalog_collect", data_dir, "--out-dir", list_dir])
    main(["details_collect", data_dir, "--list-dir", list_dir, "--out-dir", csv_dir])
    main(["players_collect", data_dir, "--list-dir", list_dir, "--out-dir", csv_dir])
    main(["staging_csv_load", csv_dir, "--out-dir", staging_dir])
    main(["build_core", staging_dir, "--out-dir", core_dir])
    main(["top_average_players", core_dir, "--result", result_dir])

    assert_same_rows(spark.read.parquet(result_dir), [('Two\n"lines"', 3.0)])
    with pytest.raises(FileNotFoundError, match="no table raw_payloads"):
        main(["catalog_pages", core_dir])
