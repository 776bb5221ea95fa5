import numpy as np
import pytest
from pyspark.sql import functions as F

from playcurve.llm import projected_search, queries
from playcurve.llm.neighbours import build_index
from playcurve.llm.projected_search import (
    KdTree,
    Projection,
    chi_square_quantile,
    search_shard,
)
from tests.llm.corpora import read_table_rows
from tests.support import assert_same_rows, frame, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def cosine(a, b):
    return float(np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)))


def brute_force_neighbours(vectors, query_ids, k=5):
    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id in query_ids
        for scored in [
            sorted(
                (-cosine(vectors[query_id], vectors[vec_id]), vec_id)
                for vec_id in vectors
            )
        ]
        for rank, (neg_score, vec_id) in enumerate(
            [pair for pair in scored if pair[1] != query_id][:k], 1
        )
    ]


def recall(actual, expected):
    assert len(actual) == len(expected)
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*case) for case in ((0.95, 1), (0.5, 6), (0.99, 12))]
    assert actual == pytest.approx([3.841, 5.348, 26.217], abs=1e-3)


def test_radius_query_covers_points_in_range_and_prunes_most_leaves():
    points = np.random.default_rng(0).normal(size=(4000, 3))
    tree, leaves = KdTree.fit(points, 16)
    for centre in points[:30]:
        candidate_leaves = tree.leaves_within(centre, 0.1)
        points_in_range = points[((points - centre) ** 2).sum(axis=1) <= 0.1]
        assert set(tree.leaf_of(points_in_range)) <= set(candidate_leaves)
        assert len(candidate_leaves) < len(leaves) / 5


def test_early_termination_skips_most_vectors_on_clustered_data(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.normal(np.repeat(rng.normal(size=(100, 40)), 20, axis=0), 0.1)
    table = frame(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())).toArrow()
    projection = Projection(8, chi_square_quantile(0.98, 8), 0)
    shard = projection.read(*(column.combine_chunks() for column in table.columns))
    original_dots = projected_search._dots
    verified_counts = []

    def dots_spy(left, right):
        verified_counts.append(len(left) * (left.shape[1] == 40))
        return original_dots(left, right)

    monkeypatch.setattr(projected_search, "_dots", dots_spy)
    query_batch = shard.take(slice(0, None, 20))
    _, neighbour_ids = search_shard(
        projection, query_batch, np.full(100, -np.inf), shard, 5
    )
    assert (neighbour_ids // 20 == query_batch.ids[:, None] // 20).all()
    assert sum(verified_counts) < 0.1 * 100 * 2000


def test_recall_on_generated_embeddings(spark, data_root):
    data_dir = data_root / "sf0.1"
    vectors = dict(read_table_rows(data_dir, "embeddings", "vec_id", "embedding"))
    actual = collect_tuples(queries.nearest_neighbours(spark, str(data_dir)))
    assert (
        recall(
            actual,
            brute_force_neighbours(
                vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
            ),
        )
        >= 0.9
    )
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            cosine(vectors[query_id], vectors[vec_id]), abs=1e-14
        )


def test_recall_across_many_cells_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(900, 16))
    vectors[::3] = vectors[0]
    vectors_df = frame(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(vectors_df, task_rows=25, sample_rows=600)
    assert index.rows.count() == 900 and len(index.tree.axes) >= 15
    actual = collect_tuples(index.search(vectors_df.filter("vec_id % 10 = 0")))
    assert (
        recall(
            actual, brute_force_neighbours(dict(enumerate(vectors)), range(0, 900, 10))
        )
        >= 0.9
    )
    assert [row[2] for row in sorted(actual) if row[0] == 30] == [0, 3, 6, 9, 12]


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_vectors = {
        1: [1, 0, 0],
        2: [1, 1, 0],
        3: [2, 2, 0],
        4: [-1, 0, 0],
        5: [0, 3, 4],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(1, [1.0]), (2, [1.0, 1.0]), (2, [0.0, 1.0]), *[(3, [2.0, 2.0, 0.0])] * 2]
    rows += [
        (4, [-1e300, 0.0]),
        (5, [0.0, 3e-300, 4e-300]),
        (None, [1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    extra_columns = {
        name: F.lit("extra") for name in ("cell", "floor", "score", "rank", "query_id")
    }
    vectors_df = frame(spark, VECTOR_SCHEMA, rows).withColumns(extra_columns)
    assert_same_rows(
        build_index(vectors_df).search(vectors_df),
        brute_force_neighbours(valid_vectors, valid_vectors),
    )
    assert build_index(frame(spark, VECTOR_SCHEMA, [])).search(vectors_df).count() == 0
