"""Test extraction from raw payloads. All response bodies, including malformed ones, are synthetic."""

from playcurve.plans import app_list, extraction
from playcurve.schemas import GENRE
from playcurve.sources.store import Store
from tests.samples import catalog, details, with_http_error, players, reviews, tag
from tests.support import assert_same_rows, read_csv_rows, write_tables

MARCH_CELLS = ("March 2020", "<b>1,500.0</b>", "+500.0", "&#43;50.00%", "4,000")


def test_payloads_are_classified_independently_and_failures_quarantined(
    spark, tmp_path
):
    cases = [
        (details(1), "loaded", None),
        (
            details(1) | {"body": '{"note":"x","2":[1],"1":{"success":true}}'},
            "loaded",
            None,
        ),
        (details(1, success=False), "skipped", "no_success"),
        (details(2) | {"appid": 1}, "skipped", "no_success"),
        (details(1) | {"body": details(1)["body"][:-1]}, "failed", "malformed_json"),
        (with_http_error(details(1), 400), "failed", "http_error"),
        (with_http_error(details(1), None), "failed", "no_response"),
        (reviews(1, success=True), "loaded", None),
        (reviews(1, success=2), "skipped", "no_success"),
        (reviews(1) | {"body": "[]"}, "failed", "malformed_json"),
        (players(1, MARCH_CELLS, ("short",)), "loaded", None),
        (players(1, ("short",)), "skipped", "no_history"),
        (
            players(1, MARCH_CELLS, ("Mar 2020", 1, 1, 1, 1)),
            "failed",
            "unreadable_month",
        ),
        (players(1) | {"body": "<html></html>"}, "failed", "no_table"),
    ]
    payloads = [payload for payload, _, _ in cases] + [details(None), catalog()]
    data_dir = write_tables(tmp_path, raw_payloads=payloads)
    out_dir = str(tmp_path / "out")

    outcomes_df = extraction.payload_outcomes(spark, data_dir, out_dir)

    numbered_cases = [(seq, *case) for seq, case in enumerate(cases, 1)]
    assert_same_rows(
        outcomes_df.drop("source", "appid"),
        [(n, outcome, reason) for n, _, outcome, reason in numbered_cases],
    )
    quarantined_df = Store(spark, out_dir).read(extraction.QUARANTINED_PAYLOADS)
    assert_same_rows(
        quarantined_df.select("fetch_seq", "body", "reason"),
        [
            (n, payload["body"], reason)
            for n, payload, outcome, reason in numbered_cases
            if outcome == "failed"
        ],
    )


def test_details_are_flattened_and_tag_positions_preserved(spark, tmp_path):
    full_payload = details(
        2**40,
        type="game",
        name=" Alpha ",
        is_free=False,
        developers=[" Dev A ", None, "Dev B"],
        publishers=[],
        price_overview={"initial": 999, "final": 499},
        recommendations={"total": 120},
        release_date={"coming_soon": False, "date": ""},
        genres=[
            tag("1", "Action"),
            tag(3, ""),
            None,
            tag(2, " Indie"),
            tag("2x", "Junk"),
        ],
        categories=[tag(0, "Zero"), tag(1, "Co-op")],
    )
    data_dir = write_tables(
        tmp_path, raw_payloads=[full_payload, details(7, price_overview=None)]
    )

    assert_same_rows(
        extraction.app_details_extract(spark, data_dir),
        [
            (
                1,
                2**40,
                " Alpha ",
                "game",
                False,
                False,
                None,
                999,
                120,
                "Dev A;Dev B",
                None,
            ),
            (2, 7, *[None] * 9),
        ],
    )
    assert_same_rows(
        extraction.app_tags_extract(spark, data_dir).drop("fetch_seq", "appid"),
        [
            ("genre", 0, 1, "Action"),
            ("genre", 3, 2, " Indie"),
            ("category", 1, 1, "Co-op"),
        ],
    )


def test_player_page_is_parsed_into_typed_monthly_rows(spark, tmp_path):
    payload = players(
        10,
        (" Last 30 Days ", "1,200.0", "-300.0", "-20.00%", "2,500.5"),
        MARCH_CELLS,
        ("short row",),
        ("February 2020", "1,000.0", "-", "-", "3,000", "extra"),
    )
    assert_same_rows(
        extraction.player_history_extract(
            spark, write_tables(tmp_path, raw_payloads=[payload])
        ),
        [
            (1, 10, 0, "2025-05", 1200.0, -300.0, -20.0, None),
            (1, 10, 1, "2020-03", 1500.0, 500.0, 50.0, 4000),
            (1, 10, 3, "2020-02", 1000.0, None, None, 3000),
        ],
    )


def test_dimension_merge_is_idempotent(spark, tmp_path):
    payloads = [
        details(1, genres=[tag(1, "Renamed"), tag("2", "First"), tag(2, "Second")])
    ]
    existing_genres = [{"genre_id": 1, "description": None}]
    data_dir = write_tables(
        tmp_path, raw_payloads=payloads, genres=existing_genres, categories=None
    )
    out_dir = str(tmp_path / "out")

    for is_new in (True, False):
        merged_df = extraction.dimension_merge(spark, data_dir, out_dir)
        assert_same_rows(
            merged_df, [("genre", 1, None, False), ("genre", 2, "First", is_new)]
        )
        assert_same_rows(
            Store(spark, out_dir).read(GENRE.dimension), [(1, None), (2, "First")]
        )


def test_catalog_writes_sorted_list_per_run_and_overwrites_on_rerun(spark, tmp_path):
    unsorted_apps = [{"appid": n * 7919 % 1000, "name": "x"} for n in range(1000)]
    may_pages = [
        catalog(
            {"appid": 20, "name": "Old"},
            {"appid": 100, "name": "Named"},
            {"name": "no id"},
        ),
        catalog(
            {"appid": 20, "name": 'B, "2"'},
            {"appid": 0, "name": "Zero"},
            {"appid": 100},
        ),
        with_http_error(catalog({"appid": 5, "name": "Unusable"})),
    ]
    june_pages = [catalog(*unsorted_apps) | {"run_month": "2025-06"}]
    out_dir = str(tmp_path / "out")

    initial_dir = write_tables(tmp_path / "a", raw_payloads=may_pages[:1] + june_pages)
    app_list.catalog_collect(spark, initial_dir, out_dir)
    rerun_df = app_list.catalog_collect(
        spark, write_tables(tmp_path / "b", raw_payloads=may_pages), out_dir
    )

    snapshot = Store(spark, out_dir).snapshot()
    assert_same_rows(
        rerun_df.drop("run_month"), [(0, "Zero"), (20, 'B, "2"'), (100, "")]
    )
    may_list = read_csv_rows(
        snapshot.paths("game_list.csv", run_month="2025-05"), "appid,name"
    )
    assert may_list == [["0", "Zero"], ["20", 'B, "2"'], ["100", ""]]
    june_list = read_csv_rows(
        snapshot.paths("game_list.csv", run_month="2025-06"), "appid,name"
    )
    assert [int(appid) for appid, _ in june_list] == list(range(1000))
    rejected_df = snapshot.read(app_list.REJECTED_PAGES)
    assert_same_rows(rejected_df.select("fetch_seq", "reason"), [(3, "http_error")])
