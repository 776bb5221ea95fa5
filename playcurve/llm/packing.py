"""Pack tokenised documents into fixed-length sequences using best-two-fit bin packing."""

from __future__ import annotations

import math
from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcurve.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    split_text_batches,
)
from playcurve.llm.corpus import select_id_and_text
from playcurve.llm.tokenizing import END_ID, TextEncoder
from playcurve.operators.balance import ensure_min_parallelism
from playcurve.sources.workspace import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long"
_PLACEMENT_SCHEMA = (
    f"{_PIECE_SCHEMA}, ids_crc32 long, piece_key long, sequence_id long, offset long"
)


class _RemainingItems:
    """Counts of items not yet assigned to a bin, by length."""

    def __init__(self, lengths: np.ndarray):
        self._counts = np.bincount(lengths).tolist()
        self.lengths = np.unique(lengths).tolist()

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return length

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self.lengths, length)
        self._counts[length] += 1

    def longest(self, free_space: int) -> int:
        """Return the largest remaining length that fits in ``free_space``, or 0 if none does."""
        index = bisect_right(self.lengths, free_space)
        return self.lengths[index - 1] if index else 0

    def best_two(self, free_space: int, best_total: int) -> tuple[int, int] | None:
        """Return the pair that best fills ``free_space``, or None if none tops ``best_total``."""
        best_pair = None
        for shorter in self.lengths:
            if 2 * shorter > free_space or best_total == free_space:
                break
            longer = self.longest(free_space - shorter)
            if shorter + longer > best_total and (
                longer > shorter or self._counts[shorter] > 1
            ):
                best_pair = (longer, shorter)
                best_total = shorter + longer
        return best_pair


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin's item lengths (Friesen and Langston, 1991).

    Each bin is filled greedily with the longest item that fits. Its shortest item is then replaced
    by the best-fitting pair of unpacked items, if that leaves less free space.
    """
    unpacked, bins = _RemainingItems(lengths), []
    while unpacked.lengths:
        items, free_space = [], capacity
        while length := unpacked.longest(free_space):
            items.append(unpacked.take(length))
            free_space -= length
        # Never replace a bin's only item: it is the longest and would fit no better in a later bin.
        if len(items) > 1 and (
            pair := unpacked.best_two(free_space + items[-1], items[-1])
        ):
            unpacked.put_back(items.pop())
            items += map(unpacked.take, pair)
        bins.append(items)
    return bins


@dataclass(frozen=True)
class Packing:
    """The assignment of document pieces to sequences.

    ``placements`` has one row per piece: its ``doc_id``, ``piece`` index, ``start`` within the
    document, ``length``, ``ids_crc32`` checksum, ``sequence_id`` and ``offset`` within the
    sequence. ``pieces`` holds the token ``ids`` as little-endian unsigned 32-bit integers. The two
    join on the unique ``piece_key``.
    """

    pieces: DataFrame
    placements: DataFrame

    def sequences(self) -> DataFrame:
        """Return each ``sequence_id`` with its unpadded ``ids``, ``doc_ids`` and ``offsets``."""
        placed = self.placements.join(
            self.pieces.select("piece_key", "ids"), "piece_key"
        )
        parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "parts"
        )
        return (
            placed.groupBy("sequence_id")
            .agg(parts)
            .select(
                "sequence_id",
                F.aggregate(
                    "parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
                ).alias("ids"),
                F.col("parts.doc_id").alias("doc_ids"),
                F.col("parts.offset").alias("offsets"),
            )
        )


def _split_documents(
    batch: pa.RecordBatch, encoder: TextEncoder, capacity: int
) -> pa.RecordBatch:
    """Split documents into pieces of ``capacity`` tokens, with any remainder in the first piece."""
    token_ids, doc_lengths = encoder.encode(batch["text"])
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = sizes_to_group_ids(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    stop = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(stop - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": stop - start,
            "ids": binary_array(token_ids, stop - start),
        }
    )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Pack one pool of pieces. Each sequence uses its first piece's key as its ``sequence_id``."""
    bins = best_two_fit(pool["length"].to_numpy(), capacity)
    lengths = np.concatenate(bins)
    item_counts = np.array([len(items) for items in bins])
    by_length = pool.sort_by([("length", "ascending"), ("piece_key", "ascending")])
    placed = by_length.drop_columns("pool").take(
        np.argsort(np.argsort(lengths, kind="stable"))
    )
    bin_starts = np.repeat(sizes_to_offsets(item_counts)[:-1], item_counts)
    offsets = sizes_to_offsets(lengths)[:-1]
    placed = placed.append_column("sequence_id", placed["piece_key"].take(bin_starts))
    return placed.append_column("offset", pa.array(offsets - offsets[bin_starts]))


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    pool_size: int = 16_384,
) -> Packing:
    """Tokenise each full text, append ``end_id``, and pack into sequences of ``capacity`` tokens.

    Only documents longer than ``capacity`` are split; all pieces but the first are full length. A
    full piece forms its own sequence. The rest are hash-partitioned into pools of about
    ``pool_size`` that are packed independently; only their lengths are shuffled, not their tokens.

    Rows are not deduplicated, so a repeated row, such as an upsampled document, is packed again,
    and a null ``doc_id`` stays null. Null text is treated as empty and yields only ``end_id``.
    Empty input produces no sequences. Other columns are ignored. The result is deterministic for
    the same input files.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = TextEncoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _split_documents(batch, encoder, capacity)
            for batch in split_text_batches(batches)
        )

    def assign_sequences(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, capacity)

    pieces = ensure_min_parallelism(select_id_and_text(docs), "text").mapInArrow(
        tokenize_and_split, f"{_PIECE_SCHEMA}, ids binary"
    )
    metadata_cols = {
        "ids_crc32": F.crc32("ids"),
        "piece_key": F.monotonically_increasing_id(),
    }
    pieces = materialize(pieces.withColumns(metadata_cols))

    is_full = F.col("length") == capacity
    full_pieces = pieces.drop("ids").filter(is_full)
    short_pieces = pieces.drop("ids").filter(~is_full)
    num_pools = max(math.ceil(short_pieces.count() / pool_size), 1)
    pooled = short_pieces.withColumn(
        "pool", F.pmod(F.xxhash64("piece_key"), F.lit(num_pools))
    )
    full_placements = full_pieces.withColumns(
        {"sequence_id": F.col("piece_key"), "offset": F.lit(0).cast("long")}
    )
    short_placements = pooled.groupBy("pool").applyInArrow(
        assign_sequences, _PLACEMENT_SCHEMA
    )
    return Packing(pieces, short_placements.unionByName(full_placements))
