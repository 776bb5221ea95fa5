import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playcurve.llm import queries
from playcurve.llm.suffix_dedup import (
    find_duplicate_substrings,
    remove_duplicate_substrings,
)
from playcurve.llm.suffix_sort import multikey_quicksort
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    read_table_rows,
    texts_by_id,
)
from tests.support import settings, collect_tuples


def brute_force_dedup(rows, length=50):
    """Map each doc_id to (removed spans, retained bytes) using a set of earlier documents' substrings."""
    seen, result = set(), {}
    for doc_id, text in texts_by_id(rows).items():
        data = text.encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removal_mask = [False] * len(data)
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + length] = [True] * length
        seen.update(windows)
        runs = groupby(range(len(data)), removal_mask.__getitem__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = ([(run[0], run[-1] + 1) for run in removed_runs], retained)
    return result


def found(spark, rows, length=50):
    result = find_duplicate_substrings(documents(spark, rows), length).collect()
    assert len(result) == len({row.doc_id for row in result})
    return {
        row.doc_id: ([tuple(span) for span in row.spans], row.kept) for row in result
    }


@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2, 2**63, 2**64 - 1])] * 3), max_size=80
    )
)
def test_multikey_quicksort_sorts_lexicographically(rows):
    order = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 3))
    assert sorted(order) == list(range(len(rows)))
    assert [rows[index] for index in order] == sorted(rows)


@pytest.mark.parametrize(
    ("length", "letters"), [(1, "abcdefgé"), (12, "a\x00"), (9, "aé語")]
)
def test_finds_random_matches_across_bucket_boundaries(spark, length, letters):
    rng = random.Random(length)
    rows = make_document_rows(
        "".join(rng.choices(letters, k=rng.randint(0, 70))) for _ in range(60)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        assert found(spark, rows, length) == brute_force_dedup(rows, length)


def test_handles_overlapping_excerpts_periodic_texts_and_skew(spark):
    rng = random.Random(1)
    book = generate_text(1, 400)
    shared_passage = generate_text(2, 12)
    excerpts = [
        "#".join(
            book[rng.randrange(len(book)) :][: rng.randint(25, 70)] for _ in range(3)
        )
        for _ in range(100)
    ]
    periodic_texts = ["a" * 49, "a" * 50, "a" * 300, "ab" * 100, "b" + "ab" * 25]
    skewed_texts = [
        f"{generate_text(seed, 2)} {shared_passage} {generate_text(-seed, 2)}"
        for seed in range(300)
    ]
    rows = make_document_rows([*excerpts, *periodic_texts, *skewed_texts, book])
    assert found(spark, rows) == brute_force_dedup(rows)


def test_removal_requires_fifty_byte_match_in_single_earlier_document(spark):
    a, b, c = (hashlib.sha512(seed).hexdigest() for seed in (b"a", b"b", b"c"))
    texts = [a, f"<{a[:49]}>", f"<{a[60:110]}>", b + b, c[:30], c[30:60], c[:60]]
    spans = [
        spans
        for _, (spans, _) in sorted(found(spark, make_document_rows(texts)).items())
    ]
    assert spans == [[], [], [(1, 51)], [], [], [], []]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (10, "x" + generate_text(4, 60_000), "a")]
    assert found(spark, rows) == brute_force_dedup(rows)
    assert found(spark, []) == {}


def test_removal_preserves_schema_and_utf8_boundaries(spark):
    shared = "x" * 30 + "y" * 30
    rows = make_document_rows(
        [f"é{shared}é", f"one ©{shared}è two", None, f"é{shared}é"]
    )
    docs_df = documents(spark, rows).withColumn("n_chars", F.lit(7).cast("long"))
    deduped_df = remove_duplicate_substrings(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_tuples(
        deduped_df.orderBy("doc_id").select("text", "n_chars", "spans")
    ) == [
        (f"é{shared}é", 62, "extra"),
        ("one  two", 8, "extra"),
        (None, None, "extra"),
        ("", 0, "extra"),
    ]


def test_report_matches_brute_force_on_generated_documents(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert sorted(collect_tuples(queries.suffix_dedup(spark, str(data_dir)))) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (spans, retained) in brute_force_dedup(rows).items()
    ]
