"""Synthetic store data for the tests, including deliberately malformed responses and records."""

from __future__ import annotations

import calendar
import json
import math
import random
from datetime import UTC, datetime, timedelta


def details(appid: int, success: bool = True, **data) -> dict:
    """Build a details payload whose ``data`` object holds the given fields."""
    body = json.dumps({str(appid): {"success": success, "data": data}})
    return {"source": "details", "appid": appid, "body": body}


def reviews(appid: int, success: object = 1, **summary) -> dict:
    body = json.dumps({"success": success, "query_summary": summary})
    return {"source": "reviews", "appid": appid, "body": body}


def page(*rows: tuple) -> str:
    body = "".join(
        f"<tr>{''.join(f'<td>{cell}</td>' for cell in row)}</tr>" for row in rows
    )
    return f'<html><table class="common-table"><tbody>{body}</tbody></table></html>'


def players(appid: int, *rows: tuple) -> dict:
    return {"source": "players", "appid": appid, "body": page(*rows)}


def catalog(*apps: dict | None, **cursor) -> dict:
    return {
        "source": "catalog",
        "body": json.dumps({"response": {"apps": apps, **cursor}}),
    }


def with_http_error(payload: dict, status: int | None = 500) -> dict:
    return {**payload, "http_status": status}


def tag(tag_id: object, description: str | None) -> dict:
    return {"id": tag_id, "description": description}


def month_after(start_year: int, months: int) -> str:
    """Return the month ``months`` after January of ``start_year``, formatted as ``YYYY-MM``."""
    return f"{start_year + months // 12:04d}-{months % 12 + 1:02d}"


def games(
    histories: dict[int, dict[int, float | None]], **attributes
) -> dict[str, list[dict]]:
    """Build staging rows for games released on 2020-01-01 from average players by age in months."""
    return {
        "app_details": [
            {"appid": appid, "release_date": "2020", **attributes}
            for appid in histories
        ],
        "app_players": [
            {
                "appid": appid,
                "month": month_after(2020, age),
                "avg_players": avg_players,
            }
            for appid, history in histories.items()
            for age, avg_players in history.items()
        ],
    }


def _rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


FIVE_APPS = {
    "app_details": _rows(
        "appid name is_free release_date price developers publishers",
        (10, "Stale", True, "2001", 1, None, None),
        (10, "Alpha", False, "Jan 15, 2020", 999, "Dev A;Dev B", "Pub A"),
        (20, "Beta", True, "Q1 2020", None, "Dev C", "Pub B"),
        (30, "Alpha", False, "2020", None, None, None),
        (40, 'Gamma "X", II', False, "Coming soon", 0, "Dev D", "Pub B"),
        (50, "Delta", False, "March 2020", 6000, "Dev E", "Pub C"),
        (None, "No id", False, "2020", 1, None, None),
    ),
    "app_reviews": _rows(
        "appid review_score total_positive total_negative total_reviews",
        (10, 8, 80, 20, 100),
        (20, 0, 0, 0, 0),
        (40, 3, 1, 3, 4),
        (50, 5, 5, 5, 10),
        (99, 5, 1, 0, 1),
    ),
    "app_players": _rows(
        "appid month avg_players peak_players",
        (10, "2020-02", 100.0, 200),
        (10, "2020-03", 999.0, 999),
        (10, "2020-03", 80.0, 150),
        (10, "2020-04", 60.0, 90),
        (10, "2020-13", 1.0, 1),
        (20, "2020-02", 1000.0, 3000),
        (20, "2020-03", 1500.0, 4000),
        (30, "2020-02", 5.0, 9),
        (40, "2020-02", 2.0, 4),
        (40, "2020-03", None, None),
        (99, "2020-02", 7.0, 7),
    ),
    "genres": _rows(
        "genre_id description", (1, "Action"), (2, "Indie"), (3, "Unused"), (1, "Later")
    ),
    "app_genres": _rows(
        "appid genre_id", (10, 1), (10, 1), (10, 2), (20, 1), (30, 2), (30, 7), (99, 3)
    ),
    "categories": _rows("category_id description", (1, "Co-op")),
    "app_categories": _rows("appid category_id", (10, 1), (50, 1), (50, None)),
    "game_list": _rows("appid", (20,), (20,), (30,), (40,), (50,), (None,)),
}

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        " padded ",
        "NULL",
        "NA",
        "#hash",
        "back\\slash\\",
        '\\"',
        '"',
        'say "hi", twice',
    ),
    *(
        "line\nbreak",
        "cr\rand\r\nlf",
        "\ttab",
        "é",
        "é",
        "霧",
        "～",
        "\U0001f3b2",
        None,
    ),
]
_IDS = [*range(-1, 60), 2**63 - 1, -(2**63), 2**40]
_RELEASE_DATES = [
    "2020",
    "Jan 1, 2020",
    "jan  15,\t2020",
    "Q1 2020",
    "FEBRUARY 2020",
    "Dec 31, 2019",
]
_EDGE_CASE_RELEASE_DATES = [
    "0001",
    "9999",
    "0000",
    "2020\n",
    "Feb 30, 2020",
    "Mar 2020",
    "",
    None,
]
_EDGE_CASE_MONTHS = ["0001-01", "9999-12", "0000-01", "2020-1", "2020-13"]
_EDGE_CASE_MONTHS += ["2020-01\n", " 2020-01", "", None]
_STUDIOS = ["A", "a", " A", "B", "C", "D", "E", "F", "é", "～", "\U0001f3b2", ""]
_CELLS = [
    "1,200.50",
    "+4.1%",
    "-3",
    "-",
    "",
    "+Inf%",
    "NaN",
    "1d",
    "1e3",
    "7.25",
    "<b>1</b>&#50;",
]
_MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"success":1',
    '{"success":1} x',
    "<html></html>",
]
_CSV_FIELDS = ["7", "+7", "-0", " 7", "", '""', '"7"', 'a"b']
_CSV_FIELDS += ["12.0", "7.25", "inf", "1e3", "NaN", "TRUE"]


def _random_staging_tables(rng: random.Random) -> dict[str, list[dict]]:
    def random_run_month() -> dict:
        return {"run_month": rng.choice(["2025-01", "2025-02"])}

    def random_studios() -> str | None:
        return rng.choice(
            [None, ";".join(rng.choices(_STUDIOS, k=rng.choice([1, 1, 1, 2])))]
        )

    def random_metric() -> float | None:
        edge_case = rng.choice([None, None, None, 0.0, 0.0, -1.5, math.inf])
        return edge_case if rng.random() < 0.06 else rng.randrange(1, 4000) / 4

    def random_count() -> int | None:
        return rng.choice([None, 0, 1, 5, 10, 10, 11, -1, 2**31 - 1])

    def random_bridge_rows(id_column: str) -> list[dict]:
        appids = [*_IDS, 777, None]
        tag_ids = [1, 1, 2, 3, 4, 9, None]
        return [
            {"appid": rng.choice(appids), id_column: rng.choice(tag_ids)}
            for _ in range(300)
        ]

    def build_dimension_rows(id_column: str) -> list[dict]:
        entries = [
            (1, "Same"),
            (2, "Same"),
            (3, None),
            (4, "All Games"),
            (3, "Late"),
            (5, ""),
        ]
        return _rows(f"{id_column} description", *entries, (None, "No id"))

    keys = [
        (appid, month_after(2019, n)) for appid in [*_IDS, 777] for n in range(10, 52)
    ]
    keys = rng.choices(keys, k=5000) + [
        (1, month_after(2020, n % 5)) for n in range(2500)
    ]
    keys += [
        (appid, month)
        for appid in (1, 2, 777, None)
        for month in [*_EDGE_CASE_MONTHS, "2020-02"] * 2
    ]
    rng.shuffle(keys)
    return {
        "app_details": [
            random_run_month()
            | {"appid": appid, "name": rng.choice(EDGE_CASE_TEXTS)}
            | {"type": rng.choice(["game", "Game", None])}
            | {
                "is_free": rng.choice([True, False, False, None]),
                "recommendations": random_count(),
            }
            | {
                "release_date": rng.choice(
                    _EDGE_CASE_RELEASE_DATES if rng.random() < 0.15 else _RELEASE_DATES
                )
            }
            | {
                "price": rng.choice(
                    [None, None, 0, -5, 999, 1000, 3000, 6000, 2**31 - 1]
                )
            }
            | {"developers": random_studios(), "publishers": random_studios()}
            for appid in [*_IDS, None] * 3
        ],
        "app_reviews": [
            random_run_month()
            | {"appid": rng.choice([*_IDS, 777, None]), "review_score": random_count()}
            | {
                "total_positive": random_count(),
                "total_negative": random_count(),
                "total_reviews": random_count(),
            }
            for _ in range(150)
        ],
        "app_players": [
            random_run_month()
            | {"appid": appid, "month": month}
            | {"peak_players": rng.choice([None, rng.randrange(99)])}
            | {
                "avg_players": random_metric(),
                "gain": random_metric(),
                "percent_gain": random_metric(),
            }
            for appid, month in keys
        ],
        "genres": build_dimension_rows("genre_id"),
        "categories": build_dimension_rows("category_id"),
        "app_genres": random_bridge_rows("genre_id"),
        "app_categories": random_bridge_rows("category_id"),
    }


def _random_payload(rng: random.Random) -> dict:
    def random_tags() -> list | None:
        tag_ids = [1, "2", 6, "8", 0, "0", "x1", None, 2**40]
        entries = [
            tag(rng.choice(tag_ids), rng.choice(EDGE_CASE_TEXTS)) for _ in range(3)
        ]
        return rng.choice([None, entries, [None, *entries]])

    def random_player_row() -> tuple:
        month_label = f"{calendar.month_name[rng.randint(1, 12)]} 2020"
        label = rng.choice(
            [month_label] * 12 + [month_label.upper(), "last 30 DAYS", "Mar 2020"]
        )
        return (label, *rng.choices(_CELLS, k=rng.choice([2, 4, 4, 4, 5])))

    appid = 1 if rng.random() < 1 / 3 else rng.choice([*_IDS, 777, None])
    payload = rng.choice(
        [
            details(
                appid,
                rng.choice([True, True, True, False, None]),
                name=rng.choice(EDGE_CASE_TEXTS),
                developers=rng.choice(
                    [None, rng.choices(EDGE_CASE_TEXTS, k=rng.randrange(3))]
                ),
                price_overview=rng.choice([None, {"initial": 999, "final": 1}]),
                release_date=rng.choice([None, {"date": rng.choice(_RELEASE_DATES)}]),
                genres=random_tags(),
                categories=random_tags(),
            ),
            reviews(
                appid,
                rng.choice([1, 1, True, 2, None]),
                total_reviews=rng.choice([None, 4]),
            ),
            players(appid, *(random_player_row() for _ in range(rng.randrange(5)))),
            catalog(
                {"appid": appid, "name": rng.choice(EDGE_CASE_TEXTS)},
                None,
                {"appid": rng.choice(_IDS)},
            ),
        ]
    )
    if rng.random() < 0.15:
        payload["body"] = rng.choice(_MALFORMED_BODIES)
    return payload | {
        "http_status": rng.choice([200] * 8 + [399, 400, 429, None]),
        "run_month": rng.choice(["2025-05", "2025-06"]),
        "fetched_at": datetime(2025, 6, 1, tzinfo=UTC)
        + timedelta(hours=rng.randint(-9, 9) / 2),
    }


def _random_csv_record(rng: random.Random) -> dict:
    table_name, fields = rng.choice(
        [
            (
                "app_details",
                [
                    "5",
                    '" a,""b""\n"',
                    "NA",
                    "True",
                    "false",
                    "2020",
                    "1",
                    "",
                    "\\",
                    "P",
                ],
            ),
            ("app_players", ["5", "2020-01", "1.5", "-inf", ".5", "12.0"]),
            ("app_reviews", ["9223372036854775807", "1", "2", "3", "4", "2147483647"]),
            ("app_genres", ["9223372036854775808", "1"]),
            ("genres", ["3", "Text"]),
            ("game_list", ["4", "Name"]),
            ("notes", ["1"]),
        ]
    )
    fields[rng.randrange(len(fields))] = rng.choice(_CSV_FIELDS)
    text = ",".join(fields)
    text = rng.choice(
        [text] * 9 + [f"{text},", f'{text},"open', "", None, "genre_id,description"]
    )
    return {"file_name": f"{table_name}.csv", "record_text": text}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, duplicates, extreme values and one skewed app ID."""
    rng = random.Random(seed)
    return {
        **_random_staging_tables(rng),
        "raw_payloads": [_random_payload(rng) for _ in range(600)],
        "csv_records": [_random_csv_record(rng) for _ in range(600)],
        "game_list": [
            {"appid": rng.choice([*_IDS, 1, 1, 888, None])} for _ in range(150)
        ],
        "processed_ids": [
            {
                "appid": rng.choice([*_IDS[3:], 999, None]),
                "source": rng.choice(["details", "players"]),
                "run_month": rng.choice(["2025-04", "2025-05"]),
            }
            for _ in range(80)
        ],
    }
