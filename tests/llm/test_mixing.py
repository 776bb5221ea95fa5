from collections import Counter, defaultdict

import pytest

from playcurve.llm import mixing, queries
from playcurve.llm.mixing import mix_sources
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import assert_same_rows, settings

SKEWED_ROWS = [
    (
        doc_id,
        generate_text(doc_id, 5 + doc_id % 40),
        "tiny" if doc_id < 3 else "hhhabc"[doc_id % 6],
    )
    for doc_id in range(400)
]


def redistributed_targets(sizes, weights):
    targets = {}
    while uncapped_sources := [source for source in sizes if source not in targets]:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        scale = remaining_budget / (
            sum(weights[source] for source in uncapped_sources) or 1
        )
        capped = {
            s: 3 * sizes[s]
            for s in uncapped_sources
            if scale * weights[s] > 3 * sizes[s]
        }
        targets |= capped or {
            source: scale * weights[source] for source in uncapped_sources
        }
    return targets


def check_report(report_df, rows, weights=None):
    sorted_rows = sorted(rows, key=lambda row: row[1] or "")
    docs = {
        doc_id: (len(split_words(text)), source)
        for doc_id, text, source in sorted_rows
        if doc_id is not None
    }
    source_sizes, sampled_words = Counter(), Counter()
    for size, source in docs.values():
        source_sizes[source] += size
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = redistributed_targets(
        source_sizes, weights or dict(zip(sources, (5, 2, 1) * len(sources)))
    )

    report_rows = report_df.collect()
    assert sorted(row.doc_id for row in report_rows) == sorted(docs)
    for row in report_rows:
        assert (row.size, row.source) == docs[row.doc_id]
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.501)


def test_meets_source_targets_on_generated_documents(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = read_table_rows(data_dir, "documents", "doc_id", "text", "source")
    check_report(queries.source_mix(spark, str(data_dir)), rows)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "wordless", "empty"]
)
def test_handles_edge_case_inputs(spark, rows):
    check_report(mix_sources(documents(spark, rows), (5, 2, 1)).taken(), rows)


def test_ranks_and_allocates_sources_across_window_partitions(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_ROWS_PER_WINDOW", 16)
    sources = [None, "", "\uffff", "😀", *(f"host{i}" for i in range(300))]
    rows = [
        (n, generate_text(n, int(1.25 ** (n % 29)) - 1), source)
        for n, source in enumerate(sources)
    ]
    mix = mix_sources(documents(spark, rows), (5, 2, 1))
    check_report(mix.taken(), rows)
    slots = mix.schedule.select("slot", "source").distinct().collect()
    assert len(slots) == len({row.slot for row in slots})


def test_caps_all_weighted_sources_when_budget_is_unreachable(spark):
    weights = {"tiny": 1, "a": 2, "h": 0, "b": 0, "c": 0}
    check_report(
        mix_sources(documents(spark, SKEWED_ROWS), weights).taken(),
        SKEWED_ROWS,
        weights,
    )


WEIGHTS = {"h": 1, "a": 2, "b": 1, "tiny": 4}


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(documents(spark, SKEWED_ROWS), WEIGHTS, block_words=16)


def test_named_weights_cap_small_source_and_exclude_unlisted_source(mix):
    check_report(mix.taken(), SKEWED_ROWS, {**WEIGHTS, "c": 0})


def test_schedule_has_fixed_size_slots_and_proportional_prefixes(mix):
    slots = defaultdict(list)
    for row in mix.schedule.orderBy("slot", "offset").collect():
        assert row.offset == sum(prev_row.words for prev_row in slots[row.slot])
        slots[row.slot].append(row)
    slot_sources = [rows[0].source for rows in slots.values()]
    partial_slot_sources = [
        rows[0].source
        for rows in slots.values()
        if sum(row.words for row in rows) != 16
    ]
    assert len(partial_slot_sources) == len(set(partial_slot_sources))
    for source, count in Counter(slot_sources).items():
        for stop in range(len(slot_sources)):
            assert (
                abs(
                    slot_sources[:stop].count(source) - stop * count / len(slot_sources)
                )
                < 4
            )


def test_resamples_whole_documents_and_preserves_schema(spark, mix):
    mixed_df = mix.documents()
    assert mixed_df.dtypes == documents(spark, []).dtypes
    copy_counts = Counter(tuple(row[:3]) for row in mixed_df.collect())
    for row in mix.taken().collect():
        assert copy_counts[SKEWED_ROWS[row.doc_id]] == int(row.taken / row.size + 0.5)
    assert set(copy_counts.values()) == {1, 2, 3} and len(copy_counts) < len(
        SKEWED_ROWS
    )


def test_schedule_is_independent_of_partitioning_and_row_order(spark, mix):
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, spark_conf):
        reordered_mix = mix_sources(
            documents(spark, SKEWED_ROWS[::-1]), WEIGHTS, block_words=16
        )
    assert_same_rows(reordered_mix.schedule, mix.schedule)
