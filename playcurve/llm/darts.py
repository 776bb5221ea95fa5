"""Weighted shingle sets and their DartMinHash signatures (Christiani, 2020).

For each element, a Poisson process generates points ("darts") in the weight-rank plane. The process
is seeded by the element's hash, so the darts are identical across texts. A dart hits a text if its
weight is below the element's weight in that text. Each dart is hashed to one signature coordinate,
which stores the minimum-rank hit. The probability that two texts match in a coordinate equals their
weighted Jaccard similarity.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playcurve.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_strings,
    ngram_hashes,
    concat_ranges,
    runs,
    mix64,
    split_words,
)

# The text index and shingle hash are packed into one 64-bit sort key.
_HASH_BITS = 50
MAX_TEXTS = 1 << (64 - _HASH_BITS)

_CELLS_PER_BATCH = 1 << 16
_NO_HIT = np.uint64(2**64 - 1)


class WeightedSets(NamedTuple):
    """Each text's distinct ``elements`` and ``weights``, sorted by text index (``owners``)."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> WeightedSets:
    """Build each text's set of lowercased shingles, weighted by 1 + ln(term frequency)."""
    if len(texts) > MAX_TEXTS:
        raise ValueError(f"at most {MAX_TEXTS} texts at a time")
    tokenized = split_words(texts)
    token_hashes = hash_strings(pc.utf8_lower(tokenized.vocabulary))[tokenized.ids]
    text_indices, hashes = ngram_hashes(token_hashes, tokenized.sizes, shingle_words)
    keys = np.sort(
        text_indices.astype(np.uint64) << _HASH_BITS | hashes >> (64 - _HASH_BITS)
    )
    starts, counts = runs(keys)
    elements = mix64(keys[starts] << (64 - _HASH_BITS))
    return WeightedSets(text_indices[starts], elements, 1 + np.log(counts))


def _build_poisson_table() -> np.ndarray:
    """Build an inverse CDF lookup table from 16 random bits to a Poisson(1) dart count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def compute_dart_signatures(sets: WeightedSets, signature_length: int) -> np.ndarray:
    """Compute the minimum rank among dart hits for each text and signature coordinate.

    The plane is divided into unit cells, and only cells covered by a text's weights are visited.
    Rank rows are added until every coordinate of a text has a hit. For k coordinates this takes
    about k ln k darts regardless of the number of elements, plus one visit to each element.
    """
    total_weights = np.bincount(sets.owners, sets.weights)
    signatures = np.full((len(total_weights), signature_length), _NO_HIT)
    poisson_table = _build_poisson_table()

    widths = np.ceil(sets.weights).astype(np.int64)
    text_indices = np.repeat(sets.owners, widths)
    weight_offsets = concat_ranges(0, widths)
    seeds = np.repeat(sets.elements, widths) + (weight_offsets << 32).view(np.uint64)
    hit_thresholds = (np.repeat(sets.weights, widths) - weight_offsets) * (1 << 16)

    rows_processed = np.zeros(len(total_weights), np.int64)
    target_darts = signature_length * (math.log(signature_length) + 0.5)
    while len(text_indices):
        row_counts = np.ceil(target_darts / total_weights).astype(np.int64)
        cell_counts = row_counts[text_indices]
        for start, size in zip(*runs(np.cumsum(cell_counts) // _CELLS_PER_BATCH)):
            batch = slice(start, start + size)
            column_indices = np.repeat(
                np.arange(start, start + size), cell_counts[batch]
            )
            row_indices = concat_ranges(
                rows_processed[text_indices[batch]], cell_counts[batch]
            ).view(np.uint64)
            cell_hashes = mix64(seeds[column_indices] + row_indices)
            dart_counts = poisson_table[(cell_hashes >> 48).view(np.int64)]
            for dart_index in range(dart_counts.max()):
                active_cells = np.flatnonzero(dart_counts > dart_index)
                dart_hashes = mix64(
                    cell_hashes[active_cells] * GOLDEN_RATIO_64 + np.uint64(dart_index)
                )
                hits = np.flatnonzero(
                    (dart_hashes & 0xFFFF).view(np.int64)
                    < hit_thresholds[column_indices[active_cells]]
                )
                dart_hashes = dart_hashes[hits]
                active_cells = active_cells[hits]
                coordinates = (dart_hashes >> 16 & 0xFFFF).view(
                    np.int64
                ) * signature_length >> 16
                flat_indices = (
                    text_indices[column_indices[active_cells]] * signature_length
                    + coordinates
                )
                np.minimum.at(
                    signatures.ravel(),
                    flat_indices,
                    row_indices[active_cells] << 32 | dart_hashes >> 32,
                )

        rows_processed += row_counts
        target_darts = signature_length
        is_incomplete = (signatures == _NO_HIT).any(axis=1)[text_indices]
        text_indices = text_indices[is_incomplete]
        seeds = seeds[is_incomplete]
        hit_thresholds = hit_thresholds[is_incomplete]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive coordinates to one 64-bit key per text."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for coordinate in np.moveaxis(
        signatures.reshape(len(signatures), num_bands, -1), 2, 0
    ):
        keys = mix64(keys * GOLDEN_RATIO_64 + coordinate)
    return keys.view(np.int64)
