import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from playcurve.llm import queries
from playcurve.llm.packing import best_two_fit, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    reference_token_ids,
    generate_text,
    read_table_rows,
)


def test_replaces_smallest_item_with_better_fitting_pair():
    # Greedy packing gives 5 + 4 and 3 + 3 + 3, and needs a third bin for the 2.
    assert best_two_fit(np.array([5, 4, 3, 3, 3, 2]), 10) == [[5, 3, 2], [4, 3, 3]]


def test_does_not_pair_item_with_itself():
    assert best_two_fit(np.array([14, 5, 3]), 20) == [[14, 5], [3]]
    assert best_two_fit(np.array([14, 5, 3, 3]), 20) == [[14, 3, 3], [5]]


@given(st.lists(st.integers(1, 30), min_size=1, max_size=60))
def test_packs_every_item_once_within_capacity(lengths):
    bins = best_two_fit(np.array(lengths), 30)
    assert sorted(item for items in bins for item in items) == sorted(lengths)
    assert max(map(sum, bins)) <= 30
    assert sum(sum(items) <= 15 for items in bins) <= 1


def expected_pieces(rows, capacity):
    for doc_id, text, *_ in rows:
        token_ids = reference_token_ids(text)
        for chunk_index, stop in enumerate(sorted(range(len(token_ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            yield doc_id, chunk_index, start, stop - start, zlib.crc32(
                np.array(token_ids[start:stop], "<u4")
            )


def validate_packed_sequences(placements_df, rows, capacity):
    placements = placements_df.orderBy("offset").collect()
    assert Counter(row[:5] for row in placements) == Counter(
        expected_pieces(rows, capacity)
    )
    sequences = defaultdict(list)
    for row in placements:
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *offsets, total = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and total <= capacity
    return sequences


def test_packs_all_edge_case_rows_and_preserves_token_ids(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *make_document_rows(generate_text(seed, seed % 40) for seed in range(200)),
    ]
    packing = pack_documents(documents(spark, rows), capacity=128, pool_size=50)
    chunks_by_sequence = validate_packed_sequences(packing.placements, rows, 128)
    sequences = packing.sequences().collect()
    assert len(sequences) == len(chunks_by_sequence)
    for sequence in sequences:
        chunks = chunks_by_sequence[sequence.sequence_id]
        token_arrays = np.split(
            np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:]
        )
        assert [zlib.crc32(token_ids) for token_ids in token_arrays] == [
            chunk.ids_crc32 for chunk in chunks
        ]
        assert sequence.doc_ids == [chunk.doc_id for chunk in chunks]


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, [])).sequences().count() == 0


def test_packing_efficiency_on_generated_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    sequences = validate_packed_sequences(
        queries.sequence_packing(spark, str(data_dir)), rows, 2048
    )
    total_tokens = sum(
        chunk.length for chunks in sequences.values() for chunk in chunks
    )
    assert len(sequences) <= 1.01 * total_tokens / 2048
