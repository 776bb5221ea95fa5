"""Exact substring deduplication across documents, using suffix sorting.

A *window* is a substring of ``min_length`` bytes. Sorting the suffix at every byte would shuffle
about 50 times the corpus size, so a sparse suffix array is used that still finds every match:

1. Select an *anchor* (minimizer) for each window: the minimum-hash substring of about two thirds
   of its length. Identical windows have identical anchors, and adjacent windows usually share one.
   An anchor that occurs in only one document cannot be part of a duplicate.
2. Sort the suffixes at the remaining anchors, each with the span covered by its windows. Remove
   any span that also occurs in an earlier document. This resolves the interior of every duplicate.
3. Different spans with the same anchor indicate the boundary of a duplicate. Resolve these by
   sorting the suffix at every byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcurve.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    flatten_binary,
    list_array,
    sizes_to_group_ids,
    concat_ranges,
    union_batches,
    runs,
    mix64,
    split_text_batches,
)
from playcurve.llm.buckets import (
    DOCUMENT_VALUE_DTYPE,
    PACKED_SCHEMA,
    map_buckets,
    pack_by_document,
    find_shared_occurrences,
)
from playcurve.llm.corpus import (
    select_id_and_text,
    let,
    deduplicate_by_id,
    get_partition_count,
    steps,
    estimate_input_bytes,
)
from playcurve.llm.suffix_sort import (
    SuffixMatches,
    SuffixSorter,
    encode_locations,
    decode_locations,
)
from playcurve.operators.balance import ensure_min_parallelism
from playcurve.sources.workspace import materialize

_INPUT_BYTES_PER_BUCKET = 10 << 20
_CHUNK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)
_NO_WINDOW = np.uint64(2**64 - 1)

# Each row holds either duplicate spans, encoded as `start << 32 | end`, or one unresolved span.
_MATCHES_SCHEMA = f"{PACKED_SCHEMA}, doc_id long, offset long, text binary"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span on each pass."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * GOLDEN_RATIO_64
    mixed ^= mixed >> 29
    mixed += right
    return mixed


def _find_anchors(
    batch: pa.RecordBatch, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor hash, document id and location for each run of windows sharing an anchor."""
    data, offsets = flatten_binary(batch["text"])
    crosses_doc_end = np.zeros(len(data), bool)
    tail_lengths = np.minimum(np.diff(offsets), length - 1)
    crosses_doc_end[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = True

    hashes = [np.empty(0, np.uint64)]
    locations = [np.empty(0, np.int64)]
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_WINDOWS):
        chunk = data[chunk_start : chunk_start + _CHUNK_WINDOWS + length - 1].astype(
            np.uint64
        )
        candidate_hashes = (
            _rolling_reduce(chunk, anchor_length, _combine_hashes) * GOLDEN_RATIO_64
        )
        candidate_keys = candidate_hashes & ~_POSITION_MASK | np.arange(
            len(candidate_hashes), dtype=np.uint64
        )
        minimizers = _rolling_reduce(
            candidate_keys, length - anchor_length + 1, np.minimum
        )
        minimizers[crosses_doc_end[chunk_start : chunk_start + len(minimizers)]] = (
            _NO_WINDOW
        )

        first_window, run_lengths = runs(minimizers)
        is_valid = minimizers[first_window] != _NO_WINDOW
        first_window, last_window = (
            first_window[is_valid],
            (first_window + run_lengths - 1)[is_valid],
        )
        anchor = (minimizers[first_window] & _POSITION_MASK).astype(np.int64)
        hashes.append(mix64(candidate_hashes[anchor]))
        locations.append(
            encode_locations(
                chunk_start + anchor,
                anchor - first_window,
                last_window + length - anchor,
            )
        )

    locations = np.concatenate(locations)
    row_indices = sizes_to_group_ids(np.diff(np.searchsorted(locations >> 32, offsets)))
    doc_ids = batch["doc_id"].to_numpy()[row_indices]
    return np.concatenate(hashes), doc_ids, locations - (offsets[row_indices] << 32)


def _zero_outside_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Zero the bytes outside all spans so they compress well while offsets stay valid."""
    for batch in split_text_batches(batches, 1 << 20):
        data, offsets = flatten_binary(batch["text"])
        position, before, after = decode_locations(batch["places"].flatten().to_numpy())
        position += np.repeat(offsets[:-1], batch["places"].value_lengths())
        coverage_deltas = np.zeros(len(data) + 1, np.int32)
        np.add.at(coverage_deltas, position - before, np.int32(1))
        np.add.at(coverage_deltas, position + after, np.int32(-1))
        text = binary_array(
            data * (coverage_deltas.cumsum(dtype=np.int32)[:-1] > 0), np.diff(offsets)
        )
        yield batch.set_column(batch.schema.get_field_index("text"), "text", text)


def _pack_duplicate_spans(
    bucket: SuffixMatches, buckets: int
) -> Iterator[pa.RecordBatch]:
    position, before, after = decode_locations(bucket.places[bucket.repeated])
    spans = (position - before) << 32 | (position + after)
    yield pack_by_document(bucket.doc_ids[bucket.repeated], spans, buckets)


def _pack_duplicate_and_unresolved_spans(
    bucket: SuffixMatches, buckets: int, sorter: SuffixSorter
) -> list[pa.RecordBatch]:
    """Pack the duplicate spans along with the unresolved spans that need the dense pass.

    In a span's first occurrence, a window is unresolved if it ends within the prefix shared with
    a different span.
    """
    position, before, after = decode_locations(bucket.places)
    after = np.minimum(after, bucket.common)
    is_unresolved = ~bucket.repeated & (before + after >= sorter.after)
    before = before[is_unresolved]
    after = after[is_unresolved]
    unresolved_spans = {
        "doc_id": bucket.doc_ids[is_unresolved],
        "offset": position[is_unresolved] - before,
        "text": binary_array(
            sorter.stretches(bucket.keys[is_unresolved], before, after), before + after
        ),
    }
    return union_batches(*_pack_duplicate_spans(bucket, buckets), unresolved_spans)


def _merge_spans(_: int, records: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Merge adjacent or overlapping spans within each document.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end.
    """
    doc_ids, doc_indices = np.unique(records["doc_id"], return_inverse=True)
    starts = np.sort(doc_indices << 32 | records["value"] >> 32)
    ends = np.sort(doc_indices << 32 | records["value"] & 0xFFFFFFFF)
    gaps = starts[1:] > ends[:-1]
    starts = starts[np.append(True, gaps)]
    ends = ends[np.append(gaps, True)]
    bounds = [starts.astype(np.int32), ends.astype(np.int32)]
    merged = pa.StructArray.from_arrays(bounds, ["start", "end"])
    spans = list_array(merged, np.bincount(starts >> 32))
    yield pa.record_batch({"doc_id": doc_ids, "spans": spans})


def _find_duplicate_spans(texts: DataFrame, min_length: int) -> DataFrame:
    """Return ``spans`` for each document containing duplicate text. Input ids must be unique."""
    if not 1 <= min_length < 1 << 16:
        raise ValueError("min_length must be between 1 and 65535")
    spark = texts.sparkSession
    anchor_length = max(min_length * 16 // 25, 1)
    buckets = get_partition_count(
        spark, estimate_input_bytes(texts), _INPUT_BYTES_PER_BUCKET
    )
    texts = texts.select("doc_id", F.col("text").cast("binary"))

    with steps(spark) as save:
        find_anchors = partial(
            _find_anchors, length=min_length, anchor_length=anchor_length
        )
        shared_anchors = find_shared_occurrences(
            ensure_min_parallelism(texts, "doc_id"), find_anchors, buckets
        )
        anchors = save(
            shared_anchors.selectExpr("doc_id", "0L AS offset", "values AS places")
        )
        anchored_texts = texts.join(anchors, "doc_id")
        anchored_texts = save(
            anchored_texts.mapInArrow(_zero_outside_spans, anchored_texts.schema)
        )

        sparse_sorter = SuffixSorter(
            before=min_length - anchor_length, after=min_length
        )
        pack_spans = partial(
            _pack_duplicate_and_unresolved_spans, buckets=buckets, sorter=sparse_sorter
        )
        sparse_matches = save(
            sparse_sorter.compare(anchored_texts, pack_spans, _MATCHES_SCHEMA)
        )

        window_locations = F.transform(
            F.sequence("offset", F.col("offset") + F.length("text") - min_length),
            lambda position: F.shiftleft(position, 32) + min_length,
        )
        unresolved_spans = sparse_matches.select("doc_id", "offset", "text").dropna()
        windows = unresolved_spans.withColumn("places", window_locations)
        dense_sorter = SuffixSorter(before=0, after=min_length)
        pack_spans = partial(_pack_duplicate_spans, buckets=buckets)
        dense_matches = dense_sorter.compare(windows, pack_spans, PACKED_SCHEMA)

        duplicate_spans = (
            sparse_matches.select(*dense_matches.columns).dropna().union(dense_matches)
        )
        schema = f"doc_id long, spans {_SPANS_TYPE}"
        return materialize(
            map_buckets(
                duplicate_spans, buckets, DOCUMENT_VALUE_DTYPE, _merge_spans, schema
            )
        )


def _with_spans(docs: DataFrame, min_length: int) -> DataFrame:
    """Return each document as a ``doc`` struct with its text ``bytes`` and duplicate ``spans``."""
    docs = deduplicate_by_id(docs)
    spans = _find_duplicate_spans(select_id_and_text(docs), min_length)
    return (
        docs.select("doc_id", F.struct("*").alias("doc"))
        .join(spans, "doc_id", "left")
        .select(
            "doc",
            F.coalesce(F.col("doc.text").cast("binary"), F.lit(b"")).alias("bytes"),
            F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans"),
        )
    )


def _remove_spans(data: Column, spans: Column, whole_characters: bool) -> Column:
    """Concatenate the bytes outside the spans into a string, which may be invalid UTF-8."""

    def extract_segment(data: Column, start: Column, end: Column) -> Column:
        if whole_characters:
            start = _snap_to_char_boundary(data, start, 1)
            end = _snap_to_char_boundary(data, end, -1)
        return F.substring(data, start + 1, end - start).cast("string")

    def concat_segments(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.array_join(
            F.zip_with(
                starts, ends, lambda start, end: extract_segment(data, start, end)
            ),
            "",
        )

    return let(data, concat_segments)


def _snap_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Move ``offset`` to the nearest UTF-8 character boundary in the given direction."""

    def skip_continuation_byte(offset: Column, _: Column) -> Column:
        is_continuation = F.substring(data, offset + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )
        return offset + is_continuation.cast("int") * direction

    return F.aggregate(F.lit([1, 2, 3]), offset, skip_continuation_byte)


def find_duplicate_substrings(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Return ``n_bytes``, the removed byte ``spans`` and the ``kept`` bytes for each ``doc_id``.

    A byte is removed if it lies in a substring of ``min_length`` UTF-8 bytes that also occurs in a
    document with a smaller id. Matches are computed on the original input and never cross document
    boundaries. Duplicates within a single document are kept. Spans are maximal, sorted and half-open.

    Null text is treated as empty, rows with a null id are dropped, and duplicate ids resolve to the
    maximum text. Among identical texts, the one with the smallest id is kept. Long texts are never
    truncated. Empty input returns no rows. Other columns are ignored.
    """
    kept_bytes = _remove_spans(
        F.col("bytes"), F.col("spans"), whole_characters=False
    ).cast("binary")
    return _with_spans(select_id_and_text(docs), min_length).select(
        "doc.doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        kept_bytes.alias("kept"),
    )


def remove_duplicate_substrings(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove the spans found by ``find_duplicate_substrings`` from each text, keeping all columns.

    A character is dropped entirely if any of its bytes is removed. Null text stays null, and fully
    duplicated text becomes empty. The ``n_chars`` column is recomputed if present.
    """
    kept_text = _remove_spans(F.col("bytes"), F.col("spans"), whole_characters=True)
    text = F.when(F.size("spans") > 0, kept_text).otherwise(F.col("doc.text"))
    deduplicated = _with_spans(docs, min_length).select(
        F.col("doc").withField("text", text).alias("doc")
    )
    recomputed_columns = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return deduplicated.select("doc.*").withColumns(recomputed_columns)
