import pytest
from pyspark.sql import functions as F

from playcurve.llm.fingerprints import Sketcher, containment, merge
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    split_words,
)
from tests.support import frame, physical_plan, collect_tuples


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    text = generate_text(1, 500) * 2
    shingles = list(zip(*(split_words(text)[offset:] for offset in range(5))))
    schema = ", ".join(f"w{n} string" for n in range(5))
    hashes_df = frame(spark, schema, shingles).selectExpr("xxhash64(*)")
    hashes_63bit = {value % 2**64 // 2 for (value,) in collect_tuples(hashes_df)}
    sketch = (
        Sketcher(scale=4)
        .fingerprints(documents(spark, make_document_rows([text])))
        .first()
        .sketch
    )
    assert sketch == sorted(value for value in hashes_63bit if value < 2**61)


def test_containment_with_unequal_text_lengths_and_merged_sketches(spark):
    excerpt = generate_text(1, 1000)
    other = generate_text(2, 1000)
    book = generate_text(1, 50_000)
    row = (f"{excerpt} {other}", other, book)
    texts_df = frame(spark, "mixed string, other string, book string", [row])
    mixed, other, book = (Sketcher().sketch(F.col(name)) for name in texts_df.columns)
    merged = merge(book, other)
    containment_cols = [
        containment(mixed, book),
        containment(book, mixed),
        containment(mixed, merged),
    ]
    mixed_in_book, book_in_mixed, mixed_in_merged = texts_df.select(
        *containment_cols
    ).first()
    assert mixed_in_book == pytest.approx(
        0.5, abs=0.1
    ) and book_in_mixed == pytest.approx(0.02, abs=0.01)
    assert mixed_in_merged > 0.98


def test_containment_in_corpus(spark):
    sketcher = Sketcher()
    corpus_sketch = sketcher.merged(
        documents(
            spark,
            make_document_rows(
                [generate_text(1, 900), generate_text(2, 900), None] * 2
            ),
        )
    )
    rows = make_document_rows(
        [
            generate_text(1, 300),
            f"{generate_text(2, 900)} {generate_text(3, 900)}",
            generate_text(4, 300),
            None,
        ]
    )
    actual = dict(
        collect_tuples(
            sketcher.containment_in(documents(spark, rows * 2), corpus_sketch)
        )
    )
    assert actual == {0: 1.0, 1: pytest.approx(0.5, abs=0.1), 2: 0.0, 3: None}


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumns(
        {"same": F.col("text"), "other": F.lit("else")}
    )
    result_df = Sketcher().fingerprints(docs_df, versus=["same", "other"])
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {(row.near_same, row.near_other) for row in rows} == {(1.0, 0.0)}
    assert all(row.fingerprint == row.same_fingerprint for row in rows)
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert "Python" not in physical_plan(result_df)
    assert Sketcher().fingerprints(documents(spark, [])).count() == 0
