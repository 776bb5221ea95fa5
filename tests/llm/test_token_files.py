import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playcurve.llm import queries, tokenizing
from playcurve.llm.token_files import (
    open_shard,
    pack_bits,
    read_document,
    read_token_files,
    unpack_bits,
    write_token_files,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    read_table_rows,
    texts_by_id,
    tokenizer_file,
)
from tests.support import collect_tuples

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\u2003\u3000", "  ", "\n\n"]
FRAGMENTS += ["'s", "'", "<|endoftext|>", *"<a1.é語😀"]


@pytest.fixture(scope="module")
def encoder(spark):
    return tokenizing.TextEncoder(spark)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_cached_segment_encoding_matches_full_text_encoding(encoder, texts):
    token_ids, lengths = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(token_ids, np.cumsum(lengths)[:-1])] == [
        reference_token_ids(text) for text in texts
    ]


def test_other_tokenizer_type_falls_back_to_full_text_encoding(spark):
    filename = "word_bpe_49k.json"
    texts = ["Hello  World\nagain", ""]
    token_ids, _ = tokenizing.TextEncoder(spark, tokenizer_file(filename)).encode(
        pa.array(texts)
    )
    assert token_ids.tolist() == [
        token_id for text in texts for token_id in reference_token_ids(text, filename)
    ]


@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=40))
def test_bit_packing_is_dense_and_round_trips(bit_width, values):
    token_ids = [value >> (32 - bit_width) for value in values]
    packed_int = sum(
        value << (index * bit_width) for index, value in enumerate(token_ids)
    )
    packed = pack_bits(np.array(token_ids, np.uint32), bit_width)
    assert packed == packed_int.to_bytes(
        (len(token_ids) * bit_width + 7) // 8, "little"
    )
    assert unpack_bits(packed, bit_width, len(token_ids)).tolist() == token_ids


def expected_rows(rows):
    token_ids = {
        doc_id: reference_token_ids(text) for doc_id, text in texts_by_id(rows).items()
    }
    offsets = accumulate(map(len, token_ids.values()), initial=0)
    return [
        (doc_id, offset, np.array(token_ids[doc_id], "<u4").tobytes())
        for doc_id, offset in zip(token_ids, offsets)
    ]


def test_edge_case_rows_round_trip_in_order_and_by_doc_id(spark, tmp_path):
    output_dir = str(tmp_path / "with space")
    write_token_files(documents(spark, EDGE_CASE_ROWS), output_dir, block_ids=1001)
    assert sorted(collect_tuples(read_token_files(spark, output_dir))) == expected_rows(
        EDGE_CASE_ROWS
    )
    for doc_id in (1, 5, 2**63 - 1):
        token_ids = read_document(spark, output_dir, doc_id)
        assert token_ids.tolist() == reference_token_ids(
            texts_by_id(EDGE_CASE_ROWS)[doc_id]
        )
    with pytest.raises(KeyError):
        read_document(spark, output_dir, 99)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, EDGE_CASE_ROWS), output_dir)


def test_bit_width_fits_max_token_id_and_unlisted_shards_are_ignored(spark, tmp_path):
    write_token_files(
        documents(spark, EDGE_CASE_ROWS[4:5]), str(tmp_path), end_id=70_000, block_ids=7
    )
    (shard_path,) = (tmp_path / "shards").glob("*.tok")
    token_ids = [*reference_token_ids(EDGE_CASE_ROWS[4][1])[:-1], 70_000]
    with open_shard(str(shard_path)) as shard:
        assert shard.bits == 17
        for start, stop in [
            (0, 0),
            (7, 14),
            (5, 30),
            (0, len(token_ids)),
            (len(token_ids), len(token_ids)),
        ]:
            assert shard.read(start, stop).tolist() == token_ids[start:stop]

    # Simulate a truncated shard left behind by a lost executor.
    (truncated_path := shard_path.with_name("0000000-lost.tok")).write_bytes(
        shard_path.read_bytes()[:-9]
    )
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(ValueError, match="complete"), open_shard(str(truncated_path)):
        pass


def test_handles_empty_input(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_report_matches_reference_on_generated_documents(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert sorted(collect_tuples(queries.token_files(spark, str(data_dir)))) == [
        (doc_id, offset, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for doc_id, offset, token_bytes in expected_rows(
            read_table_rows(data_dir, "documents", "doc_id", "text")
        )
    ]
