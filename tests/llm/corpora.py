"""Small synthetic text corpora for tests."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bands block bucket bytes class_id copies count doc ids label length offset piece pivot "
    "quality row salt score size sketch spans start taken word words"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mé", "ni", "su", "tä", "ro", "pe", "wi", "zu", "語", "da"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Covers nulls; empty, blank and long texts; duplicate texts, rows and IDs; and int64 boundary IDs.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n\x0b\x0c\r ", "a"),
    (4, generate_text(4, 60_000), "b"),
    (5, generate_text(5, 80), "b"),
    (6, generate_text(5, 80), None),
    (7, generate_text(7, 40), "a"),
    (7, generate_text(7, 40), "a"),
    (8, "a lesser text", "a"),
    (8, "the greater text", "b"),
    (None, generate_text(9, 30), "a"),
    (-(2**63), "\x00 \xa0 😀 one", ""),
    (2**63 - 1, "word", "é"),
]


def texts_by_id(rows: Iterable[Sequence]) -> dict[int, str]:
    """Deduplicate as the operators do: keep the maximum text per non-null ID, sorted by ID."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with internal column names."""
    docs_df = frame(spark, DOCUMENT_SCHEMA, rows)
    return docs_df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)]


def read_table_rows(folder: Path, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(folder / f"{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Encode the full text directly with ``tokenizers`` and append the EOS token ID."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]
