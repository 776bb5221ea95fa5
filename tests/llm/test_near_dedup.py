import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from playcurve.llm import near_dedup, queries
from playcurve.llm.darts import compute_dart_signatures, build_shingle_sets
from playcurve.llm.near_dedup import NearDuplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    read_table_rows,
    texts_by_id,
    split_words,
)
from tests.support import settings, collect_tuples


def weighted_shingles(text):
    words = split_words(text.lower())
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def similarity(a, b):
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection and intersection / (a.total() + b.total() - intersection)


def brute_force_clusters(rows):
    shingles = {
        doc_id: weighted_shingles(text) for doc_id, text in texts_by_id(rows).items()
    }
    clusters = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            clusters[a] != clusters[b]
            and similarity(shingles[a], shingles[b]) >= 0.8 - 1e-9
        ):
            min_label, max_label = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in clusters.items()
            }
    return sorted(clusters.items())


def classes(spark, rows, **options):
    return sorted(
        collect_tuples(NearDuplicates(**options).classes(documents(spark, rows)))
    )


def edited(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "texts",
    [
        (generate_text(1, 300), edited(generate_text(1, 300), 1, 12)),
        ("a b c d e f", "a b c d e"),
        ((generate_text(2, 20) + " ") * 2, (generate_text(2, 20) + " ") * 30),
        (generate_text(3, 50_000), generate_text(3, 20_000)),
    ],
    ids=["edited", "short", "same-set-other-weights", "long"],
)
def test_signature_match_rate_estimates_weighted_jaccard(texts):
    signature_a, signature_b = compute_dart_signatures(
        build_shingle_sets(pa.array(texts), 5), 2000
    )
    expected = similarity(*map(weighted_shingles, texts))
    assert 0.2 < expected < 0.8
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.04)
    assert (
        compute_dart_signatures(build_shingle_sets(pa.array(texts[1:]), 5), 2000)
        == signature_b
    ).all()


def test_matches_brute_force_on_generated_documents(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = brute_force_clusters(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    assert (
        sorted(collect_tuples(queries.near_duplicate_classes(spark, str(data_dir))))
        == expected
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{i}" for i in range(200)]
    lengths = {"a": (84, 104, 129), "b": (83, 104)}
    texts = [
        " ".join(prefix + word for word in words[:n])
        for prefix in "ab"
        for n in lengths[prefix]
    ]
    assert [label for _, label in classes(spark, make_document_rows(texts))] == [
        0,
        0,
        0,
        3,
        4,
    ]


def test_matches_brute_force_when_buckets_exceed_block_size(spark):
    base_text = generate_text(1, 200)
    boilerplate = generate_text(2, 100)
    variants = [edited(base_text, seed, 2 + seed % 4) for seed in range(70)]
    templated = [
        f"{boilerplate} {generate_text(seed, 8 + seed % 30)}"
        for seed in range(100, 170)
    ]
    texts = [
        *variants,
        *templated,
        *(f"{text} more" for text in templated[::5]),
        *[generate_text(3, 50)] * 80,
    ]
    random.Random(0).shuffle(texts)
    expected = brute_force_clusters(make_document_rows(texts))
    assert 40 < len({label for _, label in expected}) < 140
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert classes(spark, make_document_rows(texts), block_size=8) == expected


@pytest.fixture
def seated(monkeypatch):
    """Record the number of texts sent to tasks in each comparison pass."""
    counts, original_roots = [], NearDuplicates._roots

    def roots_spy(finder, assignments_df, texts_df):
        counts.append(assignments_df.selectExpr("explode(tiles)").count())
        return original_roots(finder, assignments_df, texts_df)

    monkeypatch.setattr(NearDuplicates, "_roots", roots_spy)
    return counts


def test_templated_documents_avoid_all_pairs_block_comparison(spark, seated):
    template = generate_text(2, 204)
    suffix_lengths = [44, 4, *(10 + n % 41 for n in range(600))]
    texts = [
        " ".join([template, *(f"own{doc_id}x{i}" for i in range(length))])
        for doc_id, length in enumerate(suffix_lengths)
    ]
    # The template has 200 shingles, so two texts match if their suffixes total at most 50 words.
    expected = [
        (doc_id, 0 if length + 4 <= 50 else doc_id)
        for doc_id, length in enumerate(suffix_lengths)
    ]
    assert classes(spark, make_document_rows(texts), block_size=8) == expected
    assert sum(seated[1:]) < 1.5 * seated[0]


def test_exact_duplicates_inherit_cluster_without_adding_edges(spark, monkeypatch):
    edges = []
    original_components = near_dedup.connected_components

    def components_spy(edges_df, save):
        edges.extend(collect_tuples(edges_df))
        return original_components(edges_df, save)

    monkeypatch.setattr(near_dedup, "connected_components", components_spy)
    texts = [
        generate_text(1, 200),
        *[edited(generate_text(1, 200), 1, 1)] * 40,
        *[generate_text(2, 200)] * 40,
    ]
    assert [label for _, label in classes(spark, make_document_rows(texts))] == [
        0
    ] * 41 + [41] * 40
    assert edges == [(1, 0)]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (10, edited(generate_text(4, 60_000), 1, 50).upper(), "a")]
    expected = brute_force_clusters(rows)
    assert (
        classes(spark, rows) == expected and (10, 4) in expected and (3, 1) in expected
    )
    assert classes(spark, []) == []


def test_representatives_preserve_schema(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduped_df = NearDuplicates().representatives(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        -(2**63),
        1,
        4,
        5,
        7,
        8,
        2**63 - 1,
    ]
