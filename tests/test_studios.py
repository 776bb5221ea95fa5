"""Tests for studio grouping and name resolution. All studio names are fictional."""

import random
import time
from itertools import takewhile

from pyspark.sql import functions as F

from playcurve.operators.graph import connected_components
from playcurve.operators.studio_names import build_match_key
from playcurve.plans import studios
from playcurve.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    evaluate_column,
    frame,
    physical_plan,
    settings,
    collect_tuples,
    write_tables,
    written_plans,
)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(1000)] + [(2000, n) for n in range(2000, 3000)]
    edges += [
        (rng.randrange(4000, 4500), rng.randrange(4500, 5000)) for _ in range(400)
    ]
    materialize_calls = []

    def materialize_spy(df):
        materialize_calls.append(df)
        return materialize(df)

    components = {}
    for vertex, label in collect_tuples(
        connected_components(frame(spark, "a int, b int", edges), materialize_spy)
    ):
        components.setdefault(label, []).append(vertex)

    expected = []
    for edge in map(set, edges):
        overlapping = [component for component in expected if component & edge]
        expected = [component for component in expected if not component & edge] + [
            edge.union(*overlapping)
        ]
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, expected))
    assert all(label in members for label, members in components.items())
    assert len(materialize_calls) < 60


def test_group_name_is_first_studio_in_code_point_order(spark, tmp_path):
    credits = [
        ("\U0001f3b2;;～", "～"),
        ("b", "B"),
        ("b;c", None),
        (" b", ""),
        (None, None),
    ]
    apps = [
        {"appid": appid, "developers": devs, "publishers": pubs}
        for appid, (devs, pubs) in enumerate(credits)
    ]
    assert_same_rows(
        studios.studio_groups(spark, write_tables(tmp_path, app_details=apps)),
        [
            *((name, "～", 2, 1) for name in ("\U0001f3b2", "～")),
            *((name, "B", 3, 2) for name in "Bbc"),
            (" b", " b", 1, 1),
        ],
    )


def test_match_key_normalizes_only_insignificant_differences(spark):
    expected = {
        **dict.fromkeys(
            ["Élan Forge", "ELAN  FORGE, LTD.", "ÉlanForgeInc."], "elanforge"
        ),
        **dict.fromkeys([" élan-forge Co., Ltd. ", "Elan Forge™ S.A."], "elanforge"),
        **{
            "Zinc": "zinc",
            "ZINC": "zinc",
            "Disco": "disco",
            "RED LAB": "redlab",
            "Inc.": "inc",
        },
        **{"Straße 工房": "strasse工房", "Team 17": "team17", "???": "???"},
    }
    assert evaluate_column(spark, build_match_key(F.col("x")), expected) == expected


def test_typos_resolve_to_established_studio_without_merging_similar_names(
    spark, tmp_path
):
    spellings = {
        "Marble Forge": (3, "Marble Forge", "itself"),
        "MARBLE FORGE Inc.": (1, "Marble Forge", "key"),
        "Marbel Forge": (1, "Marble Forge", "typo"),
        "Marbble Forge": (1, "Marble Forge", "typo"),
        "Marle Forge": (2, "Marble Forge", "typo"),
        "Marble Forje": (1, "Marble Forge", "typo"),
        "Warble Forge": (3, "Warble Forge", "itself"),
        "Workshop 17": (3, "Workshop 17", "itself"),
        "Workshop 18": (1, "Workshop 18", "itself"),
        "Bolt": (3, "Bolt", "itself"),
        "Colt": (1, "Colt", "itself"),
        "TINY OAK": (1, "Tiny Oak", "key"),
        "TinyOak": (1, "Tiny Oak", "key"),
        "Tiny Oak": (1, "Tiny Oak", "itself"),
        "Long " * 1000 + "End": (3, "Long " * 1000 + "End", "itself"),
        "Long " * 1000 + "Emd": (1, "Long " * 1000 + "End", "typo"),
    }
    names = [
        name for name, (app_count, _, _) in spellings.items() for _ in range(app_count)
    ]
    apps = [{"appid": appid, "developers": name} for appid, name in enumerate(names)]
    incomplete_rows = [{"developers": "No app"}, {"appid": -1}]
    data_dir = write_tables(tmp_path, app_details=[*apps, *apps, *incomplete_rows])

    resolved_df = studios.studio_name_resolution(spark, data_dir)

    def count_apps(studio):
        return sum(
            app_count
            for app_count, canonical, _ in spellings.values()
            if canonical == studio
        )

    expected = [
        (name, canonical, method, n, count_apps(canonical))
        for name, (n, canonical, method) in spellings.items()
    ]
    assert_same_rows(resolved_df, expected)


def test_app_with_two_spellings_of_same_studio_is_counted_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        app_details=[
            {"appid": 1, "developers": "Tiny Oak;TINY OAK"},
            {"appid": 2, "developers": "Tiny Oak Ltd."},
        ],
        app_reviews=[{"appid": 1, "total_reviews": 5}],
        app_players=[
            {"appid": appid, "month": "2020-01", "avg_players": appid * 10.0}
            for appid in (1, 2)
        ],
    )
    portfolio_df = studios.resolved_studio_portfolio(spark, data_dir)
    assert_same_rows(portfolio_df, [("developer", "Tiny Oak", 2, 2, 5, 15.0, None)])


def test_generated_name_variants_are_merged_without_false_positives(spark, data_root):
    def normalize_name(name):
        return name.upper().replace(" INC.", "").replace(" ", "")

    resolved_df = studios.studio_name_resolution(spark, str(data_root / "sf0.01"))
    pairs = {
        (normalize_name(row.studio), row.canonical_name)
        for row in resolved_df.collect()
    }
    assert (
        len(pairs)
        == len(dict(pairs))
        == len(set(dict(pairs).values()))
        < resolved_df.count()
    )


def canonical_names(spark, base_dir, established_names, rare_names, extra_apps=()):
    names = [*established_names * 3, *rare_names]
    apps = [{"appid": appid, "developers": name} for appid, name in enumerate(names)]
    data_dir = write_tables(base_dir, app_details=[*apps, *extra_apps])
    return {
        row[0]: row[1]
        for row in collect_tuples(studios.studio_name_resolution(spark, data_dir))
    }


def test_short_name_typo_match_requires_shared_app(spark, tmp_path):
    established_names = ["Oak Games", "EA Studios", "Red Interactive", "Bolt Games"]
    similar_names = ["EQ Studios", "Rex Interactive", "Colt Games"]
    misspelled_rows = [{"appid": 0, "developers": "Oka Games"}]
    actual = canonical_names(
        spark, tmp_path, established_names, similar_names, misspelled_rows
    )
    assert actual == {name: name for name in established_names + similar_names} | {
        "Oka Games": "Oak Games"
    }


def test_injected_typos_are_all_resolved_without_false_positives(spark, tmp_path):
    rng = random.Random(3)

    def generate_name(length):
        return "".join(rng.choices("abcdefghijklmnop", k=length))

    def inject_typo(text, pos):
        transposed = text[:pos] + text[pos : pos + 2][::-1] + text[pos + 2 :]
        edits = (
            text[:pos] + inserted + text[pos + n_deleted :]
            for inserted, n_deleted in (("", 1), ("z", 0), ("z", 1))
        )
        return rng.choice([transposed, *edits])

    studio_names = [generate_name(length) for length in [*range(8, 40), 40_000]]
    canonical_by_typo = {
        inject_typo(name, pos): name
        for name in studio_names
        for pos in [*range(0, len(name), len(name) // 40 + 1), len(name) - 1]
    }
    unrelated_names = [f"{generate_name(9)} Games" for _ in range(300)] + [
        f"z{name}z" for name in studio_names
    ]

    start_time = time.monotonic()
    actual = canonical_names(
        spark, tmp_path, studio_names, [*canonical_by_typo, *unrelated_names]
    )

    assert (
        actual
        == {name: name for name in studio_names + unrelated_names} | canonical_by_typo
    )
    assert time.monotonic() - start_time < 120


def broadcast_steps(plan):
    """Yield the physical plan lines in the subtree below each BroadcastExchange."""
    lines = plan.splitlines()
    for line_number, line in enumerate(lines, 1):
        if (depth := line.find("BroadcastExchange")) >= 0:
            yield from takewhile(
                lambda next_line: not next_line[: depth + 1].strip(" :+-"),
                lines[line_number:],
            )


def run_and_assert_no_exploded_broadcasts(spark, base_dir, job):
    """Run a job, assert that it broadcasts no exploded rows, and return its result.

    The input is one small file that explodes into 20,000 credits, one of them misspelled.
    """
    developers = ";".join(f"Marble Forge {n}" for n in range(100))
    apps = [{"appid": appid, "developers": developers} for appid in range(200)]
    apps[0]["developers"] = developers.replace("Marble", "Marbel", 1)
    data_dir = write_tables(base_dir, app_details=apps)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}
    ), written_plans() as plans:
        result_df = job(spark, data_dir)
        plans.append(physical_plan(result_df))
    steps = [step for plan in plans for step in broadcast_steps(plan)]
    assert steps and not [step for step in steps if "Generate" in step]
    return result_df


def test_portfolio_does_not_broadcast_exploded_credits_or_blocking_keys(
    spark, tmp_path
):
    assert_same_rows(
        run_and_assert_no_exploded_broadcasts(
            spark, tmp_path, studios.resolved_studio_portfolio
        ),
        [
            ("developer", f"Marble Forge {n}", 200, 0, None, None, None)
            for n in range(100)
        ],
    )


def test_name_resolution_does_not_broadcast_exploded_credits_or_blocking_keys(
    spark, tmp_path
):
    names = [f"Marble Forge {n}" for n in range(100)]
    assert_same_rows(
        run_and_assert_no_exploded_broadcasts(
            spark, tmp_path, studios.studio_name_resolution
        ),
        [
            ("Marbel Forge 0", names[0], "typo", 1, 200),
            (names[0], names[0], "itself", 199, 200),
            *((name, name, "itself", 200, 200) for name in names[1:]),
        ],
    )
