"""Executor-side tokenization using the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from playcurve.llm.arrays import binary_array, flatten_binary, sizes_to_offsets

END_ID = 0
MAX_CACHED_PIECES = 800_000
_PIECES_PER_CALL = 100

_BLANKS = b" \t\n"
# UTF-8 lead bytes of Unicode whitespace characters, excluding ASCII control characters.
_WHITE_SPACE_LEAD_BYTES = b" \xc2\xe1\xe2\xe3"


class TextEncoder:
    """Encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` plus an end token.

    The tokenizer file is broadcast, so executors do not need a local copy. It defaults to
    ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.

    Byte-level BPE never merges across the whitespace boundary before a word. For these tokenizers,
    texts are split at those boundaries and only pieces missing from the worker's cache are encoded.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, end_id: int = END_ID
    ):
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        definition = file.read_text(encoding="utf-8")
        self._definition = spark.sparkContext.broadcast(definition)
        # Workers reuse broadcast values across tasks, so this dict acts as a per-worker cache.
        self._cache = spark.sparkContext.broadcast({})
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )

        config = json.loads(definition)
        self._cuts_at_blanks = _cuts_at_blanks(config)
        self._opens_word = np.arange(256) > 0x20
        added_lead_bytes = [
            token["content"].encode()[0] for token in config["added_tokens"]
        ]
        self._opens_word[[*_WHITE_SPACE_LEAD_BYTES, *added_lead_bytes]] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat uint32 array of token ids and the token count of each text."""
        ids, sizes = (
            self._by_pieces(texts) if self._cuts_at_blanks else self._whole(texts)
        )
        return np.insert(ids, np.cumsum(sizes), self.end_id), sizes + 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Decoded byte length per token id; byte-level tokens use one character per byte."""
        lengths = np.zeros(self.largest_id + 1, np.int64)
        for token, token_id in self._tokenizer.get_vocab().items():
            lengths[token_id] = len(token)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return lengths

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids_per_text = [
            np.array(encode([text], add_special_tokens=False)[0].ids, "<u4")
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids_per_text), np.array(
            [len(ids) for ids in ids_per_text]
        )

    def _blanks_before_words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of whitespace bytes known to precede non-whitespace in the same text."""
        mask = np.zeros(len(data) + 1, bool)
        for whitespace_byte in _BLANKS:
            mask[:-1] |= data == whitespace_byte
        mask[offsets - 1] = False
        whitespace_indices = np.flatnonzero(mask)
        mask[whitespace_indices] = self._opens_word[data[whitespace_indices + 1]]
        return mask

    def _by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_binary(texts)
        is_boundary = self._blanks_before_words(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = binary_array(data, np.diff(boundaries)).dictionary_encode()

        if len(cache := self._cache.value) > MAX_CACHED_PIECES:
            cache.clear()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(cache.get, unique_pieces), object, len(unique_pieces))
        if len(cache_misses := np.flatnonzero(~encoded.astype(bool))):
            encoded[cache_misses] = self._encode_pieces(
                pieces.dictionary.take(cache_misses)
            )
            cache.update(zip(unique_pieces[cache_misses], encoded[cache_misses]))

        id_bytes, id_offsets = flatten_binary(
            pa.array(encoded, pa.binary()).take(pieces.indices)
        )
        return (
            id_bytes.view("<u4"),
            np.diff(id_offsets[np.searchsorted(boundaries, offsets)]) // 4,
        )

    def _encode_pieces(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's token ids as bytes, batching pieces that start at a safe boundary."""
        data, offsets = flatten_binary(pieces)
        is_batch_start = ~self._blanks_before_words(data, offsets)[offsets]
        is_batch_start[::_PIECES_PER_CALL] = True
        ids, _ = self._whole(
            binary_array(data, np.diff(offsets[is_batch_start])).cast(pa.string())
        )
        sizes = np.diff(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )
        return binary_array(ids, sizes).to_numpy(zero_copy_only=False)


def _cuts_at_blanks(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, which encodes words independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_keys = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(key) for key in unsupported_keys)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )
