"""FracMinHash document sketches, implemented with native Spark expressions.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so its size grows with
the text. Each shingle is consistently kept or dropped across all texts. Sketches can therefore be
merged by union and, unlike fixed-size sketches, can estimate the containment of a short text in a
much longer one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcurve.llm.corpus import (
    WORD_PATTERN,
    select_id_and_text,
    let,
    deduplicate_by_id,
)
from playcurve.operators.balance import lookup_join
from playcurve.sources.workspace import materialize


def merge(sketch: Column, other: Column) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(sketch, other))


def containment(sketch: Column, other: Column) -> Column:
    """Estimate the fraction of a text's shingles in another text; null if ``sketch`` is empty."""
    return F.try_divide(F.size(F.array_intersect(sketch, other)), F.size(sketch))


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def _fingerprint(sketch: Column, text: Column) -> Column:
    """Hex-encode the sketch. If it is empty, use ``~`` plus the text's hash to avoid collisions."""
    sketch_hex = F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )
    fallback = F.concat(F.lit("~"), F.hex(F.xxhash64(_null_to_empty(text))))
    return F.when(F.size(sketch) > 0, sketch_hex).otherwise(fallback)


@dataclass(frozen=True)
class Sketcher:
    """Samples about one in ``scale`` of a text's distinct shingles of ``shingle_words`` words.

    Shorter texts form a single shingle; null, empty or blank texts have none. Texts are never
    truncated. Rows are processed independently, so identical texts and duplicate rows get identical
    results, and IDs may be null. Empty input produces no rows. Other columns are ignored.
    """

    scale: int = 8
    shingle_words: int = 5

    def sketch(self, text: Column) -> Column:
        """Return the text's sampled 63-bit shingle hashes in ascending order."""
        word_offsets = range(self.shingle_words)

        def hash_shingles(words: Column) -> Column:
            num_shingles = F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
            return F.transform(
                F.slice(words, 1, num_shingles),
                lambda _, start: F.xxhash64(
                    *(F.get(words, start + offset) for offset in word_offsets)
                ),
            )

        signed_hashes = let(
            F.regexp_extract_all(_null_to_empty(text), F.lit(WORD_PATTERN), 0),
            hash_shingles,
        )
        unsigned_hashes = F.transform(
            signed_hashes, lambda value: F.shiftrightunsigned(value, 1)
        )
        sampled_hashes = F.filter(
            unsigned_hashes, lambda value: value <= (2**63 - 1) // self.scale
        )
        return F.sort_array(F.array_distinct(sampled_hashes))

    def fingerprints(self, docs: DataFrame, versus: Sequence[str] = ()) -> DataFrame:
        """Return each ``doc_id`` with its ``sketch`` and string-encoded ``fingerprint``.

        Each additional text column ``x`` in ``versus`` adds ``x_fingerprint`` and ``near_x``, the
        estimated containment of ``text`` in ``x``. If ``text`` has an empty sketch, ``near_x`` is 1
        for an exact match and 0 otherwise. The text columns are included in the output.
        """
        text_columns = ("text", *versus)
        sketches = {f"{name}_sketch": self.sketch(F.col(name)) for name in text_columns}
        text, sketch = F.col("text"), F.col("text_sketch")
        output_columns = [
            sketch.alias("sketch"),
            _fingerprint(sketch, text).alias("fingerprint"),
        ]
        for name in versus:
            other_text = F.col(name)
            other_sketch = F.col(f"{name}_sketch")
            exact_match = (_null_to_empty(text) == _null_to_empty(other_text)).cast(
                "double"
            )
            output_columns.append(
                _fingerprint(other_sketch, other_text).alias(f"{name}_fingerprint")
            )
            containment_score = F.coalesce(
                containment(sketch, other_sketch), exact_match
            )
            output_columns.append(containment_score.alias(f"near_{name}"))
        sketched_docs = docs.select("doc_id", *text_columns).withColumns(sketches)
        return sketched_docs.select("doc_id", *text_columns, *output_columns)

    def merged(self, docs: DataFrame) -> DataFrame:
        """Build a corpus-wide sketch, with one row per ``hash`` because its size is unbounded."""
        hashes = F.explode_outer(self.sketch(F.col("text"))).alias("hash")
        return docs.select(hashes).dropna().distinct()

    def containment_in(self, docs: DataFrame, corpus_sketch: DataFrame) -> DataFrame:
        """Estimate the ``containment`` of each document in ``corpus_sketch``, keyed by ``doc_id``.

        Containment is null for an empty document sketch. Unlike the other methods, this drops rows
        with a null ID and deduplicates by ID, keeping the greatest text.
        """
        hashes = F.explode_outer(self.sketch(F.col("text"))).alias("hash")
        doc_hashes = materialize(
            deduplicate_by_id(select_id_and_text(docs)).select("doc_id", hashes)
        )
        corpus_hashes = corpus_sketch.selectExpr("hash", "1 AS found")
        joined = lookup_join(doc_hashes, corpus_hashes, ["hash"], "doc_id", "left")
        containment_score = F.try_divide(F.count("found"), F.count("hash"))
        return joined.groupBy("doc_id").agg(containment_score.alias("containment"))
