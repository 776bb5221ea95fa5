"""Executor-side NumPy and Arrow helpers shared by several operators."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20
# Per-row overhead added to the text size, which bounds the row count for batches of short texts.
ROW_BYTES = 512

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with SplitMix64."""
    mixed = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the distinct keys and the list of values for each key."""
    order = np.argsort(keys, kind="stable")
    starts, sizes = runs(keys[order])
    return keys[order[starts]], list_array(values[order], sizes)


def binary_array(items: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Wrap the raw bytes of ``items`` in a binary array with one value per consecutive group."""
    offsets = pa.array(sizes_to_offsets(sizes) * items.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(items.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def union_batches(
    first: Mapping | pa.RecordBatch, second: Mapping
) -> list[pa.RecordBatch]:
    """Union two batches by column name, filling missing columns with nulls."""
    tables = [pa.table(first), pa.table(second)]
    return pa.concat_tables(tables, promote_options="default").to_batches()


def release_memory() -> None:
    """Return freed memory to the OS so that reused Spark workers do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text``."""
    for batch in filter(len, batches):
        starts = sizes_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )[:-1]
        for start, stop in pairwise([*runs(starts // target_bytes)[0], len(batch)]):
            yield batch.slice(start, stop - start)
    release_memory()


class TokenizedTexts(NamedTuple):
    """Ordered word ``ids`` indexing into ``vocabulary``, with per-text word counts in ``sizes``."""

    vocabulary: pa.Array
    ids: np.ndarray
    sizes: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    text_indices = sizes_to_group_ids(token_lists.value_lengths().to_numpy())[non_empty]
    words = (
        tokens if non_empty.all() else tokens.filter(non_empty)
    ).dictionary_encode()
    sizes = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), sizes)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return pd.util.hash_array(values, categorize=False)


def ngram_hashes(
    tokens: np.ndarray, sizes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every n-gram of token hashes within each text.

    A text with fewer than ``n`` tokens, even an empty one, yields one n-gram of all its tokens.
    """
    starts = sizes_to_offsets(sizes + n)
    padded = np.zeros(starts[-1] + n, np.uint64)
    padded[concat_ranges(starts[:-1], sizes)] = tokens
    hashes = np.full(starts[-1], n, np.uint64)
    for position in range(n):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[position : position + len(hashes)]
    counts = np.maximum(sizes - n + 1, 1)
    return sizes_to_group_ids(counts), mix64(hashes[concat_ranges(starts[:-1], counts)])
