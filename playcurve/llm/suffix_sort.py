"""A distributed sort of selected suffixes that detects duplicates of text in earlier documents.

A suffix is identified by a *location*, stored in ``places``, which encodes its position in the text,
the number of leading bytes to compare (``after``), and the number of preceding bytes used to break
ties (``before``). Together, those bytes form the location's *span*.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcurve.llm.arrays import (
    binary_array,
    flatten_binary,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    split_text_batches,
)
from playcurve.llm.buckets import PACKED_SCHEMA, map_buckets, pack_records
from playcurve.llm.corpus import in_hash_sample, get_partition_count

SUFFIXES_PER_BUCKET = 500_000
SAMPLES_PER_BUCKET = 64
# Approximate upper limit on the number of suffixes sampled to choose the splitters.
MAX_SAMPLE = 4_000_000
_SUFFIXES_PER_BATCH = 1 << 17
_SIGN_BIT = np.uint64(1 << 63)


def encode_locations(
    position: np.ndarray, before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    return position << 32 | before << 16 | after


def decode_locations(
    locations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return locations >> 32, locations >> 16 & 0xFFFF, locations & 0xFFFF


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the matrix rows lexicographically (Bentley and Sedgewick, 1997).

    Each segment is partitioned three ways around a pivot digit, and the equal partition advances to
    the next digit. All unsorted segments are partitioned at once, so each level takes only a few
    vectorized operations.
    """
    num_rows, width = keys.shape
    digits = keys.ravel()
    rng = np.random.default_rng(0)
    order = np.arange(num_rows)
    rows = np.arange(num_rows)
    starts = np.array([0])
    sizes = np.array([num_rows])
    depths = np.array([0])
    while len(rows):
        bounds = sizes_to_offsets(sizes)
        current_digits = digits[rows * width + np.repeat(depths, sizes)]
        pivots = np.repeat(current_digits[bounds[:-1] + rng.integers(sizes)], sizes)
        partitions = [
            np.flatnonzero(op(current_digits, pivots))
            for op in (np.less, np.equal, np.greater)
        ]
        less, equal, greater = (
            np.diff(np.searchsorted(partition, bounds)) for partition in partitions
        )

        rows = rows[np.concatenate(partitions)]
        starts = np.concatenate((starts, starts + less, starts + less + equal))
        sizes = np.concatenate((less, equal, greater))
        depths = np.concatenate((depths, depths + 1, depths))

        done = (sizes < 2) | (depths == width)
        rows_done = np.repeat(done, sizes)
        order[concat_ranges(starts[done], sizes[done])] = rows[rows_done]
        rows = rows[~rows_done]
        starts = starts[~done]
        sizes = sizes[~done]
        depths = depths[~done]
    return order


class SuffixMatches(NamedTuple):
    """Results of comparing each suffix in a bucket with its neighbours in sorted order.

    ``repeated`` is true if the same span occurs in a document with a smaller id. ``common`` is an
    upper bound on the longest common prefix, in bytes, with any different span in any bucket.
    """

    doc_ids: np.ndarray
    places: np.ndarray
    keys: np.ndarray
    repeated: np.ndarray
    common: np.ndarray


class SuffixSorter:
    """Sorts suffixes by up to ``after`` leading bytes, then by up to ``before`` preceding bytes.

    Input rows contain a ``doc_id``, the ``text`` starting at byte ``offset`` of that document, and
    ``places``, the encoded suffix locations within the document.
    """

    def __init__(self, before: int, after: int):
        self.before, self.after = before, after
        self._key_bytes = -(-(after + before + 4) // 8) * 8
        # Use big-endian fields so that bytewise comparison orders records by key, then by document.
        self._record = np.dtype(
            [("key", "u1", self._key_bytes), ("doc", ">u8"), ("place", ">i8")]
        )
        self._as_bytes = np.dtype(f"S{self._record.itemsize}")

    def compare(
        self,
        df: DataFrame,
        process: Callable[[SuffixMatches], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Range-partition and sort the suffixes in ``df``, then call ``process`` on each bucket.

        ``df`` should already be materialized. Splitters include a document id, so a span shared by
        many documents is spread over multiple buckets to avoid skew.
        """
        splitters = self._splitters(df)
        broadcast_splitters = df.sparkSession.sparkContext.broadcast(splitters)

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            boundaries = broadcast_splitters.value.view(self._as_bytes)
            for records in self._records(batches):
                yield pack_records(
                    records, np.searchsorted(boundaries, records.view(self._as_bytes))
                )

        def sort_bucket(bucket: int, records: np.ndarray) -> Iterable[pa.RecordBatch]:
            return process(
                self._compare(records, broadcast_splitters.value[:bucket][-1:])
            )

        packed = df.mapInArrow(assign_buckets, PACKED_SCHEMA)
        return map_buckets(
            packed, len(splitters) + 1, self._record, sort_bucket, schema
        )

    def stretches(
        self, keys: np.ndarray, before: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        """Concatenate each suffix's ``before`` preceding and ``after`` leading bytes in text order."""
        columns = np.arange(-self.before, self.after)
        text = keys[:, columns % (self.before + self.after)]
        return text[(columns >= -before[:, None]) & (columns < after[:, None])]

    def _records(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        leading_offsets = np.arange(self.after)
        preceding_offsets = np.arange(self.before, 0, -1)
        for batch in split_text_batches(batches):
            data, text_starts = flatten_binary(batch["text"])
            padded = np.pad(data, (self.before, self.after))
            windows = sliding_window_view(padded, self.before + self.after)
            base_offsets = text_starts[:-1] - batch["offset"].to_numpy()
            doc_keys = batch["doc_id"].to_numpy().view(np.uint64) ^ _SIGN_BIT
            all_locations = batch["places"].flatten().to_numpy()
            all_row_indices = sizes_to_group_ids(
                batch["places"].value_lengths().to_numpy()
            )

            for chunk_start in range(0, len(all_locations), _SUFFIXES_PER_BATCH):
                chunk = slice(chunk_start, chunk_start + _SUFFIXES_PER_BATCH)
                locations = all_locations[chunk]
                row_indices = all_row_indices[chunk]
                position, before, after = decode_locations(locations)
                preceding, leading = np.hsplit(
                    windows[position + base_offsets[row_indices]], [self.before]
                )
                records = np.zeros(len(locations), self._record)
                keys = records["key"]
                keys[:, : self.after] = leading * (leading_offsets < after[:, None])
                keys[:, self.after : self.after + self.before] = preceding * (
                    preceding_offsets <= before[:, None]
                )
                # Include both lengths in the key to distinguish padding from actual zero bytes.
                keys[:, -4:] = locations.astype(">u4")[:, None].view(np.uint8)
                records["doc"], records["place"] = doc_keys[row_indices], locations
                yield records

    def _splitters(self, df: DataFrame) -> np.ndarray:
        """Choose range-partition boundaries at evenly spaced positions in a sorted sample.

        Each splitter is adjusted to sort last among records with the same key and document.
        """
        num_suffixes = df.agg(F.sum(F.size("places"))).first()[0] or 0
        num_buckets = get_partition_count(
            df.sparkSession, num_suffixes, SUFFIXES_PER_BUCKET
        )
        stride = math.ceil(
            num_suffixes / min(SAMPLES_PER_BUCKET * num_buckets, MAX_SAMPLE)
        )
        sampled_locations = F.filter(
            "places", lambda location: in_hash_sample(stride, "doc_id", location)
        )
        sampled_df = df.withColumn("places", sampled_locations).filter(
            "size(places) > 0"
        )

        def serialize_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for records in self._records(batches):
                yield pa.record_batch(
                    {"records": binary_array(records, [len(records)])}
                )

        rows = sampled_df.mapInArrow(serialize_records, "records binary").collect()
        sample = np.frombuffer(b"".join(row.records for row in rows), self._as_bytes)
        num_buckets = min(num_buckets, len(sample))
        splitters = np.sort(sample)[
            np.arange(1, num_buckets) * len(sample) // max(num_buckets, 1)
        ]
        splitters = splitters.view(self._record)
        splitters["place"] = -1
        return splitters

    def _compare(self, records: np.ndarray, splitter: np.ndarray) -> SuffixMatches:
        """Sort and compare a bucket's records together with its lower-bound splitter, if any.

        The splitter is the last actual suffix of the previous bucket, so including it detects
        matches across the boundary. The next bucket is unknown, so the last span is conservatively
        assumed to share all its bytes.
        """
        keys = (
            np.concatenate((records["key"], splitter["key"]))
            .view(">u8")
            .astype(np.uint64)
        )
        doc_keys = np.concatenate((records["doc"], splitter["doc"]))
        order = multikey_quicksort(keys)
        keys = keys[order]
        is_group_start = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
        min_doc_keys = np.minimum.reduceat(
            doc_keys[order], np.flatnonzero(is_group_start)
        )

        distinct_keys = keys[is_group_start].astype(">u8").view(np.uint8)
        lcp_with_next = np.append(
            (distinct_keys[1:] != distinct_keys[:-1]).argmax(axis=1), self.after
        )
        max_lcp = np.maximum(lcp_with_next, np.append(0, lcp_with_next[:-1]))

        group_ids = np.empty(len(order), np.intp)
        group_ids[order] = np.cumsum(is_group_start) - 1
        group_ids = group_ids[: len(records)]
        doc_keys = doc_keys[: len(records)]
        return SuffixMatches(
            (doc_keys ^ _SIGN_BIT).view(np.int64),
            records["place"].astype(np.int64),
            records["key"],
            doc_keys > min_doc_keys[group_ids],
            max_lcp[group_ids],
        )
