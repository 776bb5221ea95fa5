"""Test CSV import and export. The malformed records are synthetic."""

import csv
import io
import math
import random

import pytest

from playcurve.plans import staging, warehouse
from playcurve.schemas import APP_DETAILS, APP_PLAYERS, GENRE
from playcurve.sources.store import Store
from tests.samples import EDGE_CASE_TEXTS
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    settings,
    create_table_df,
    collect_tuples,
    write_tables,
)


def records(file_name, *texts):
    return [{"file_name": file_name, "record_text": text} for text in texts]


def test_player_records_are_parsed_or_quarantined_with_raw_text(spark, tmp_path):
    valid = ['+1,2020-01,"1.5",-inf,1e2,12.0', ",junk,,,,"]
    skipped = [None, "", "appid,month,avg_players,gain,percent_gain,peak_players"]
    invalid = {
        "1,2020-01,1,1,1,7.25": "unfit_peak_players",
        "1,2020-01,1,1,1,2147483648": "unfit_peak_players",
        "1.0,2020-01,1,1,1,1": "unfit_appid",
        " 1,2020-01,1,1,1,1": "unfit_appid",
        "1,2020-01,NaN,1,1,1": "unfit_avg_players",
        "1,2020-01,1,1,1": "wrong_field_count",
        "1,2020-01,1,1,1,1,": "wrong_field_count",
        '1,"2020-01,1,1,1,1': "broken_quoting",
        '1,"2020"-01,1,1,1,1': "broken_quoting",
    }
    data_dir = write_tables(
        tmp_path, csv_records=records("app_players.csv", *valid, *skipped, *invalid)
    )

    result_df = staging.players_csv_import(spark, data_dir, str(tmp_path / "out"))

    expected = [
        (1, 1, "2020-01", 1.5, -math.inf, 100.0, 12),
        (2, None, "junk", *[None] * 4),
    ]
    assert_same_rows(result_df, expected)
    rejected_df = Store(spark, str(tmp_path / "out")).read(staging.REJECTED_RECORDS)
    assert_same_rows(
        rejected_df.select("file_name", "record_text", "reason"),
        [("app_players.csv", text, reason) for text, reason in invalid.items()],
    )


def test_id_scan_ignores_trailing_fields(spark, tmp_path):
    texts = ['7,"broken', '" 7 ",a,b,c', "+07", "-1,"]
    texts += ["7.0,x", '"7,1"', "9" * 20, "appid,name", ",7"]
    data_dir = write_tables(tmp_path, csv_records=records("game_list.csv", *texts))
    assert_same_rows(
        staging.csv_id_scan(spark, data_dir).drop("file_name"), [(7, 3), (-1, 1)]
    )


def test_appended_text_round_trips_in_spark_and_python(spark, tmp_path):
    apps = [
        {"appid": n, "name": name, "is_free": True, "run_month": f"2025-0{n % 2 + 1}"}
        for n, name in enumerate(EDGE_CASE_TEXTS)
    ]
    data_dir = write_tables(tmp_path, app_details=[*apps, {}])
    out_dir = str(tmp_path / "out")

    staging.staging_csv_append(spark, data_dir, out_dir)
    result_df = staging.staging_csv_append(spark, data_dir, out_dir)

    expected = [(n, name or None) for n, name in enumerate(EDGE_CASE_TEXTS)]
    assert_same_rows(result_df.select("appid", "name"), [*expected, (None, None)])
    folders = Store(spark, out_dir).snapshot().paths("app_details.csv")
    first_run_rows = read_csv_rows(folders[:1], ",".join(APP_DETAILS.fields))
    assert len(folders) == 3
    expected_csv_rows = [[str(n), name or "", "", "True"] for n, name in expected[::2]]
    assert [row[:4] for row in first_run_rows] == expected_csv_rows


def test_numbers_round_trip_without_precision_loss(spark, tmp_path):
    values = [0.1 + 0.2, 1e-300, 12345678.9, math.inf, -math.inf, None]
    table = APP_PLAYERS.as_csv()
    df = create_table_df(
        spark, table, [{"appid": n, "gain": gain} for n, gain in enumerate(values)]
    )
    assert sorted(
        collect_tuples(Store(spark, str(tmp_path)).save(table, df))
    ) == collect_tuples(df)


def test_files_load_in_order_when_records_span_input_splits(spark, tmp_path):
    names = [*EDGE_CASE_TEXTS, 'three\n"quoted"\n\nlines', "\n", 'a\n1,"b'] * 20
    with open(tmp_path / "genres.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("genre_id", "description"), *enumerate(names)])
    (tmp_path / "app_genres.csv").write_text('appid,genre_id\n1,1\n2,"cut off\n3,1\n')
    out_dir = str(tmp_path / "out")

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "257"}):
        counts_df = staging.staging_csv_load(spark, str(tmp_path), out_dir)

    assert_same_rows(
        counts_df.filter("loaded_rows > 0").select(
            "table_name", "loaded_rows", "rejected_rows"
        ),
        [("genres", len(names), 0), ("app_genres", 2, 1)],
    )
    genres_df = Store(spark, out_dir).read(staging.imported(GENRE.staged_dimension))
    expected = [(n, name or None) for n, name in enumerate(names)]
    assert collect_tuples(genres_df.orderBy("load_seq").drop("load_seq")) == expected


def test_csv_load_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, csv_records=records("genres.csv", "1,A", "1,", "x,B")
    )
    for _ in range(2):
        counts_df = staging.staging_csv_load(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        counts_df.filter("table_name = 'genres'"), [("genres", 2, 1, 1, 1)]
    )


def load_genres_csv(spark, data_dir, text, split_bytes="128m"):
    """Load ``text`` as genres.csv and return its descriptions and rejected records in order."""
    (data_dir / "genres.csv").write_text(f"genre_id,description\n{text}", newline="")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        staging.staging_csv_load(spark, str(data_dir), str(data_dir / "out"))
    store = Store(spark, str(data_dir / "out"))
    loaded = store.read(GENRE.staged_dimension).orderBy("load_seq").collect()
    rejected = store.read(staging.REJECTED_RECORDS).orderBy("record_seq").collect()
    return [row.description for row in loaded], [row.record_text for row in rejected]


def as_csv(descriptions):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(enumerate(descriptions))
    return buffer.getvalue()


def test_unescaped_quote_rejects_only_the_affected_record(spark, tmp_path):
    names = [f"two\nlines {n}" if n % 100 == 0 else f"name {n}" for n in range(1000)]
    assert load_genres_csv(spark, tmp_path, '1,12" disc\n' + as_csv(names)) == (
        names,
        ['1,12" disc'],
    )


def test_valid_records_between_truncated_records_are_loaded(spark, tmp_path):
    names = [f"name {n}" for n in range(1000)]
    text = f'1,"cut off\n{as_csv(names)}2,"cut off too\n3,last\n'
    rejected = ['1,"cut off', '2,"cut off too']
    assert load_genres_csv(spark, tmp_path, text) == ([*names, "last"], rejected)


@pytest.mark.parametrize("split_bytes", ["128m", "3000"])
def test_multiline_records_have_no_line_limit(spark, tmp_path, split_bytes):
    names = ["before", "\n".join(f"{n},line" for n in range(10_001)), "after"]
    assert load_genres_csv(spark, tmp_path, as_csv(names), split_bytes) == (names, [])


def test_well_formed_csv_round_trips_despite_ambiguous_lines(spark, tmp_path):
    rng = random.Random(1)
    texts = ("".join(rng.choices('\n\n,"a', k=rng.randint(1, 4))) for _ in range(1200))
    rows = list(zip(texts, texts, texts))
    with open(tmp_path / "app_details.csv", "w", newline="") as file:
        padded_rows = ([n, *row[:2], *[""] * 6, row[2]] for n, row in enumerate(rows))
        csv.writer(file, lineterminator="\n").writerows(padded_rows)
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": "999",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        loaded_df = staging.details_csv_import(spark, str(tmp_path)).orderBy(
            "record_seq"
        )
    assert collect_tuples(loaded_df.select("name", "type", "publishers")) == [
        tuple(row) for row in rows
    ]


def test_lines_are_not_merged_into_a_record_with_wrong_field_count(spark, tmp_path):
    text = '1,"cut off\n2,kept\n3",x\n'
    assert load_genres_csv(spark, tmp_path, text) == (["kept"], ['1,"cut off', '3",x'])


def test_loaded_rows_include_run_month_for_downstream_jobs(spark, tmp_path):
    (data_dir := tmp_path / "2024-11").mkdir()
    (data_dir / "app_players.csv").write_text("1,2020-01,1.5,,,2\n")
    (data_dir / "app_details.csv").write_text("1,Name,,,,,,,,\n")
    for dir_name, options, expected_run in (
        ("a", {}, "2024-11"),
        ("b", {"run_month": "2025-01"}, "2025-01"),
    ):
        staging_dir = str(tmp_path / dir_name)
        staging.staging_csv_load(spark, str(data_dir), staging_dir, **options)
        assert (
            warehouse.player_metrics_upsert(spark, staging_dir).first().first_run
            == expected_run
        )
        assert (
            warehouse.app_change_history(spark, staging_dir).first().valid_from
            == expected_run
        )
        assert staging.staging_csv_append(spark, staging_dir).count() == 1
    with pytest.raises(ValueError, match="YYYY-MM"):
        staging.staging_csv_load(spark, str(data_dir), run_month="2025-13")


@pytest.mark.parametrize(
    "job",
    [
        warehouse.player_metrics_upsert,
        warehouse.app_change_history,
        staging.staging_csv_append,
    ],
)
def test_null_run_month_raises(spark, tmp_path, job):
    rows = [{"appid": 1, "month": "2020-01", "run_month": None}]
    with pytest.raises(Exception, match="has no run_month"):
        job(spark, write_tables(tmp_path, app_details=rows, app_players=rows)).collect()
