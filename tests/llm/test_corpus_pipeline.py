from collections import Counter

import pytest

import corpus_pipeline
from playcurve.sources.workspace import materialize
from tests.llm import test_near_dedup, test_suffix_dedup
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_table_rows, split_words
from tests.llm.test_packing import validate_packed_sequences
from tests.support import frame, collect_tuples


def run_pipeline_stages(spark, data_dir):
    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(data_dir)))
        assert docs_df.dtypes == source_df.dtypes
        yield collect_tuples(docs_df.select("doc_id", "text"))
    yield corpus_pipeline.STAGES[-1][1](spark, docs_df, str(data_dir))


def test_each_stage_consumes_previous_stage_output(spark, data_root):
    data_dir = data_root / "sf0.001"
    filtered, near_deduped, substring_deduped, mixed, packed_df = run_pipeline_stages(
        spark, data_dir
    )

    labels = read_table_rows(data_dir, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in dict(filtered)) == quality for doc_id, quality in labels
    ) >= 0.97 * len(labels)
    assert set(dict(near_deduped)) == {
        label for _, label in test_near_dedup.brute_force_clusters(filtered)
    }
    assert len(near_deduped) < len(filtered)

    expected = test_suffix_dedup.brute_force_dedup(near_deduped)
    assert dict(substring_deduped) == {
        doc_id: data.decode(errors="ignore") for doc_id, (_, data) in expected.items()
    }

    assert set(mixed) < set(substring_deduped) and 1 < max(Counter(mixed).values()) <= 3
    words_before, words_after = (
        sum(len(split_words(text)) for _, text in rows)
        for rows in (substring_deduped, mixed)
    )
    assert words_after == pytest.approx(words_before, rel=0.1)
    validate_packed_sequences(packed_df, mixed, 2048)


def write_corpus(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = frame(
        spark, "doc_id long, quality int", [(5, 1), (5, 1), (7, None), (None, 0)]
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, EDGE_CASE_ROWS)
    filtered, near_deduped, substring_deduped, mixed, packed_df = run_pipeline_stages(
        spark, data_dir
    )
    assert Counter(filtered) == Counter(row[:2] for row in EDGE_CASE_ROWS)
    assert sorted(doc_id for doc_id, _ in near_deduped) == [
        -(2**63),
        1,
        4,
        5,
        7,
        8,
        2**63 - 1,
    ]
    assert dict(substring_deduped) == dict(near_deduped)
    copy_counts = Counter(doc_id for doc_id, _ in mixed)
    assert set(mixed) < set(substring_deduped) and (
        copy_counts[1],
        copy_counts[4],
        copy_counts[7],
    ) == (0, 1, 3)
    validate_packed_sequences(packed_df, mixed, 2048)


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
