import zlib

import numpy as np
import pytest

from playcurve.llm import queries
from playcurve.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    read_table_rows,
)
from tests.support import frame, collect_tuples

LABEL_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed):
    return " ".join(f"{word.upper()}!!" for word in generate_text(seed, 40).split())


TRAINING_ROWS = make_document_rows(
    generate_text(seed, 40) if seed % 2 else generate_low_quality_text(seed)
    for seed in range(60)
)
LABELS = [(seed, seed % 2) for seed in range(60)]


def test_log_count_ratios_use_smoothed_per_class_frequencies():
    examples = [
        np.array(feature_ids) for feature_ids in ([1, 2], [1, 2, 4], [2, 3], [2, 3])
    ]
    ratios = log_count_ratios(examples, np.array([1, 1, 0, 0]))
    assert ratios[:5] == pytest.approx([0, np.log(3), 0, -np.log(3), 0])


def test_coordinate_descent_minimises_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 3))
    labels = np.sign(features @ [2, -1, 0] + 0.5 + rng.normal(size=200))

    def objective(params):
        hinge = np.maximum(1 - labels * (features @ params[:3] + params[3]), 0)
        return params @ params / 2 + 0.1 * hinge.sum()

    fitted_params = np.append(
        *dual_coordinate_descent([(np.arange(3), x) for x in features], labels, 3, 0.1)
    )
    perturbed_params = fitted_params + rng.normal(scale=0.1, size=(2000, 4))
    assert objective(fitted_params) <= 1.005 * min(map(objective, perturbed_params))


def test_held_out_accuracy_on_generated_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, str(data_dir)).collect()
    assert len(rows) == len(read_table_rows(data_dir, "documents", "doc_id"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) >= 0.97
    training_ids = {
        row.doc_id
        for row in queries.read_training_labels(spark, str(data_dir)).collect()
    }
    assert training_ids == set(labels) - {row.doc_id for row in held_out}


def test_handles_edge_case_rows_and_labels(spark):
    edge_case_labels = [*LABELS[:5], (0, 1), (1, None), (3, 7), (None, 0), (99, 0)]
    labels_df = frame(spark, LABEL_SCHEMA, LABELS + edge_case_labels)
    model = fit_quality_model(documents(spark, TRAINING_ROWS * 2), labels_df)
    baseline_model = fit_quality_model(
        documents(spark, TRAINING_ROWS), frame(spark, LABEL_SCHEMA, LABELS)
    )
    assert np.array_equal(model.weights, baseline_model.weights)

    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (20, generate_low_quality_text(100), "a")]
    )
    scored_rows = collect_tuples(model.score(docs_df).select("doc_id", "score"))
    scores = dict(scored_rows)
    assert len(scored_rows) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert (
        scores[1] == scores[2] == scores[3]
        and scores[5] == scores[6] > 0.7 > scores[20]
    )
    accepted_df = model.accepted(docs_df)
    assert accepted_df.dtypes == docs_df.dtypes
    assert accepted_df.count() == sum(score >= 0.7 for _, score in scored_rows)
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("bound", [{"max_examples": 20}, {"max_ngrams": 1500}])
def test_training_sample_respects_size_limits(spark, bound):
    model = fit_quality_model(
        documents(spark, TRAINING_ROWS), frame(spark, LABEL_SCHEMA, LABELS), **bound
    )
    assert 10 < model.examples <= 20


@pytest.mark.parametrize("labels", [[], [(1, 1)]], ids=["none", "one-class"])
def test_accepts_all_documents_when_trained_without_negatives(spark, labels):
    docs_df = documents(spark, TRAINING_ROWS)
    assert (
        fit_quality_model(docs_df, frame(spark, LABEL_SCHEMA, labels))
        .accepted(docs_df)
        .count()
        == 60
    )
