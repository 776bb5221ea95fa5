"""Shuffle small NumPy records, packed many per Spark row because they far outnumber documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from playcurve.llm.arrays import (
    binary_array,
    group_by_key,
    release_memory,
    runs,
    mix64,
    split_text_batches,
)

PACKED_SCHEMA = "bucket int, records binary, compressed boolean"

# Records hold hashes and text fragments, which Spark's own codec compresses poorly. Entropy coding
# pays off for rows of at least this size.
_MIN_COMPRESSION_BYTES = 512

_OCCURRENCE_DTYPE = np.dtype([("hash", "<u4"), ("doc_id", "<i8"), ("value", "<i8")])
DOCUMENT_VALUE_DTYPE = np.dtype([("doc_id", "<i8"), ("value", "<i8")])

# Returns the hash, document id and a 64-bit value for each occurrence in a batch of texts.
OccurrenceFinder = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable argsort of 32-bit keys via NumPy's sort, which is several times faster."""
    indexed_keys = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    indexed_keys.sort()
    return (indexed_keys & 0xFFFFFFFF).astype(np.intp)


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``PACKED_SCHEMA`` row per non-empty bucket."""
    order = _stable_argsort(buckets)
    starts, sizes = runs(buckets[order])
    rows = binary_array(records.take(order), sizes)
    if compressed := records.nbytes >= _MIN_COMPRESSION_BYTES * len(rows):
        compress = zstandard.ZstdCompressor(level=1).compress
        rows = pa.array([compress(row.as_buffer()) for row in rows], pa.binary())
    bucket_ids = buckets[order[starts]].astype(np.int32)
    flags = np.full(len(rows), compressed)
    return pa.record_batch({"bucket": bucket_ids, "records": rows, "compressed": flags})


def map_buckets(
    packed_df: DataFrame,
    num_buckets: int,
    record_dtype: np.dtype,
    process: Callable[[int, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle each bucket to its own partition and call ``process(bucket, records)`` on it."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = bytearray()
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for bucket, row, compressed in zip(*batch.to_pydict().values()):
                buffer += decompress(row) if compressed else row
        if buffer:
            yield from process(bucket, np.frombuffer(buffer, record_dtype))
        del buffer
        release_memory()

    return packed_df.repartitionById(num_buckets, "bucket").mapInArrow(
        process_partition, schema
    )


def pack_by_document(
    doc_ids: np.ndarray, values: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack ``DOCUMENT_VALUE_DTYPE`` records into buckets, hash-partitioned by document id."""
    records = np.empty(len(values), DOCUMENT_VALUE_DTYPE)
    records["doc_id"], records["value"] = doc_ids, values
    return pack_records(records, mix64(doc_ids.astype(np.uint64)) % buckets)


def _find_shared_hashes(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all indices of hashes shared across documents, and one representative per hash."""
    order = np.argsort(hashes)
    starts, sizes = runs(hashes[order])
    doc_ids = doc_ids[order]
    is_shared = np.minimum.reduceat(doc_ids, starts) != np.maximum.reduceat(
        doc_ids, starts
    )
    return order[np.repeat(is_shared, sizes)], order[starts[is_shared]]


def find_shared_occurrences(
    texts: DataFrame, finder: OccurrenceFinder, buckets: int
) -> DataFrame:
    """Collect, per ``doc_id``, the ``values`` of occurrences whose hash is in another document.

    The filter has no false negatives but may return duplicate values. Only part of each hash is
    shuffled, so the false positive rate is about one in a thousand.

    A hash shared within a batch is already known to match. To avoid skew from hot keys, its
    occurrences go to a bucket salted per batch, and only one representative goes to the unsalted
    bucket.
    """

    def bucket_by_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            hashes, doc_ids, values = finder(batch)
            records = np.empty(len(hashes), _OCCURRENCE_DTYPE)
            records["hash"], records["doc_id"], records["value"] = (
                hashes,
                doc_ids,
                values,
            )
            bucket_ids = (hashes >> 32) % buckets
            shared, representatives = _find_shared_hashes(hashes, doc_ids)
            unsalted_ids = bucket_ids[representatives]
            bucket_ids[shared] = (bucket_ids[shared] + hashes.sum() % buckets) % buckets
            yield pack_records(
                np.append(records, records.take(representatives)),
                np.append(bucket_ids, unsalted_ids),
            )

    def filter_shared(_: int, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        shared = records.take(
            _find_shared_hashes(records["hash"], records["doc_id"])[0]
        )
        yield pack_by_document(shared["doc_id"], shared["value"], buckets)

    def group_by_document(_: int, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        doc_ids, values = group_by_key(records["doc_id"], records["value"])
        yield pa.record_batch({"doc_id": doc_ids, "values": values})

    # Sort so that task retries produce the same batches; otherwise records would change buckets.
    packed_df = texts.sortWithinPartitions("doc_id").mapInArrow(
        bucket_by_hash, PACKED_SCHEMA
    )
    shared_df = map_buckets(
        packed_df, buckets, _OCCURRENCE_DTYPE, filter_shared, PACKED_SCHEMA
    )
    return map_buckets(
        shared_df,
        buckets,
        DOCUMENT_VALUE_DTYPE,
        group_by_document,
        "doc_id long, values array<long>",
    )
