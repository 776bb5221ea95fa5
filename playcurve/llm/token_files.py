"""Token ids stored as bit-packed binary shards, for data loaders that need random access.

The output directory contains shard files and a Parquet ``manifest`` that lists them in ascending
``doc_id`` order. Only listed files are valid, because a retried task writes to a new file name.

Shard file layout (all little-endian)::

    blocks          token ids of ``bits`` bits each, LSB first; each block is byte-aligned
    block offsets   int64 per block, plus an end offset: byte position in the file
    doc ids         int64 per document, ascending
    doc offsets     int64 per document, plus an end offset: token position in the shard
    footer          magic, bits, ids per block, number of blocks, number of documents
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playcurve.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    runs,
    split_text_batches,
)
from playcurve.llm.corpus import (
    select_id_and_text,
    compute_id_range_bounds,
    deduplicate_by_id,
    get_partition_count,
    find_range_index,
    steps,
    estimate_input_bytes,
)
from playcurve.llm.tokenizing import END_ID, TextEncoder
from playcurve.sources.files import Folder

MAGIC = b"PCTOKEN1"
_FOOTER_FORMAT = "<8sIIQQ"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_IDS_PER_READ = 1 << 20


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids using ``bits`` bits each (at most 32).

    Eight ids fill exactly ``bits`` bytes, so every eighth id has the same shift and each of the
    eight lanes can be written in one vectorized operation.
    """
    groups = np.pad(ids.astype("<u8"), (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), bits + 8), np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        packed[:, byte : byte + 8].view("<u8")[:, 0] |= groups[:, lane] << shift
    return packed[:, :bits].tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from the output of ``pack_bits``."""
    padded = packed + bytes(bits + 8)
    groups = np.empty(((count + 7) // 8, 8), "<u4")
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        words = np.ndarray(len(groups), "<u8", padded, byte, (bits,))
        groups[:, lane] = (words >> shift) & ((1 << bits) - 1)
    return groups.ravel()[:count]


class ShardReader:
    """Random-access shard reader that fetches only the blocks covering the requested range."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER_BYTES
        footer = file.read_at(_FOOTER_BYTES, max(footer_offset, 0))
        if footer_offset < 0 or not footer.startswith(MAGIC):
            raise ValueError("not a complete token shard")
        _, self.bits, self.block_ids, num_blocks, num_docs = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        index_bytes = 8 * (num_blocks + 1 + 2 * num_docs + 1)
        index = np.frombuffer(
            file.read_at(index_bytes, footer_offset - index_bytes), "<i8"
        )
        self._block_offsets, self.doc_ids, self.doc_offsets = np.split(
            index, [num_blocks + 1, num_blocks + 1 + num_docs]
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at shard-relative positions ``[start, stop)``."""
        num_tokens = self.doc_offsets[-1]
        if not 0 <= start <= stop <= num_tokens:
            raise IndexError(f"{start}:{stop} is not within {num_tokens} ids")
        blocks = [np.empty(0, "<u4")]
        for block_index in range(start // self.block_ids, -(-stop // self.block_ids)):
            begin, end = self._block_offsets[block_index : block_index + 2]
            count = min(self.block_ids, num_tokens - block_index * self.block_ids)
            blocks.append(
                unpack_bits(self._file.read_at(end - begin, begin), self.bits, count)
            )
        return np.concatenate(blocks)[start % self.block_ids :][: stop - start]

    def document(self, doc_id: int) -> np.ndarray:
        """Read one document's token ids, including its end token."""
        doc_index = np.searchsorted(self.doc_ids, doc_id)
        if doc_id not in self.doc_ids[doc_index : doc_index + 1]:
            raise KeyError(doc_id)
        return self.read(*self.doc_offsets[doc_index : doc_index + 2])


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path, handling Hadoop's unescaped ``file:/path`` pseudo-URIs."""
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def open_shard(uri: str) -> Iterator[ShardReader]:
    """Open a shard file for reading. Does not require a Spark session."""
    file_system, path = _resolve_uri(uri)
    with file_system.open_input_file(path) as file:
        yield ShardReader(file)


def _write_shard(
    batches: Iterable[pa.RecordBatch], uri: str, encoder: TextEncoder, block_ids: int
) -> dict[str, int]:
    """Tokenize documents into a new shard file, keeping one batch of ids in memory at a time."""
    bits = max(encoder.largest_id.bit_length(), 1)
    pending_ids = np.empty(0, "<u4")
    block_bytes = []
    doc_ids = []
    doc_sizes = []
    file_system, path = _resolve_uri(uri)
    with file_system.open_output_stream(path) as file:
        for batch in batches:
            ids, sizes = encoder.encode(batch["text"])
            doc_ids += batch["doc_id"].to_pylist()
            doc_sizes += sizes.tolist()
            ids = np.concatenate((pending_ids, ids))
            *blocks, pending_ids = np.split(
                ids, range(block_ids, len(ids) + 1, block_ids)
            )
            block_bytes += [file.write(pack_bits(block, bits)) for block in blocks]
        if len(pending_ids):
            block_bytes.append(file.write(pack_bits(pending_ids, bits)))
        index = np.concatenate(
            (sizes_to_offsets(block_bytes), doc_ids, sizes_to_offsets(doc_sizes))
        )
        file.write(index.astype("<i8").tobytes())
        file.write(
            struct.pack(
                _FOOTER_FORMAT, MAGIC, bits, block_ids, len(block_bytes), len(doc_ids)
            )
        )
    return {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_tokens": sum(doc_sizes),
    }


def write_token_files(
    docs: DataFrame,
    out_dir: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    block_ids: int = 1 << 16,
    shard_bytes: int = 128 << 20,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write in ascending ``doc_id`` order.

    Token ids use the minimum bit width for the vocabulary. Texts are range-partitioned by id in a
    single shuffle; each partition holds up to roughly ``shard_bytes`` of input and becomes one
    shard. ``out_dir`` must be accessible to both Spark and pyarrow and must not contain a manifest.

    Null text is treated as empty and stored as just the end token. Rows with a null id are dropped,
    and duplicate ids keep the lexicographically greatest text. Empty input produces an empty
    manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = deduplicate_by_id(select_id_and_text(docs))
    folder = Folder(spark, out_dir)
    if folder.exists("manifest"):
        raise FileExistsError(folder / "manifest")
    shard_dir = folder.make_folder("shards")
    encoder = TextEncoder(spark, tokenizer_path, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_text_batches(batches)
        if (first_batch := next(batches, None)) is not None:
            name = f"{first_batch['shard'][0].as_py():07d}-{uuid.uuid4().hex}.tok"
            uri = f"{shard_dir}/{name}"
            entry = _write_shard(chain([first_batch], batches), uri, encoder, block_ids)
            yield pa.RecordBatch.from_pylist([{"file": f"shards/{name}", **entry}])

    bounds = compute_id_range_bounds(
        texts, get_partition_count(spark, estimate_input_bytes(docs), shard_bytes)
    )
    sorted_df = (
        texts.withColumn("shard", find_range_index(F.col("doc_id"), bounds))
        .repartitionById(max(len(bounds), 1), "shard")
        .sortWithinPartitions("doc_id")
    )
    entry_schema = "file string, first_doc_id long, last_doc_id long, n_tokens long"
    with steps(spark) as materialize:
        shards = materialize(sorted_df.mapInArrow(write_partition, entry_schema))
        end_offset = F.sum("n_tokens").over(Window.orderBy("first_doc_id"))
        shards.withColumn("start", end_offset - F.col("n_tokens")).write.parquet(
            folder / "manifest"
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``) and token ``ids``.

    The ids are encoded as little-endian uint32, suitable for ``numpy.frombuffer``.
    """
    root = Folder(spark, path).path

    def read_partition(entries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in entries):
            with open_shard(f"{root}/{entry['file']}") as shard:
                batch_starts, _ = runs(shard.doc_offsets[:-1] // _IDS_PER_READ)
                for start, stop in pairwise([*batch_starts, len(shard.doc_ids)]):
                    offsets = shard.doc_offsets[start : stop + 1]
                    ids = shard.read(offsets[0], offsets[-1])
                    yield pa.record_batch(
                        {
                            "doc_id": shard.doc_ids[start:stop],
                            "start": entry["start"] + offsets[:-1],
                            "ids": binary_array(ids, np.diff(offsets)),
                        }
                    )

    manifest = spark.read.parquet(f"{root}/manifest")
    indexed_df = manifest.withColumn(
        "shard", F.row_number().over(Window.orderBy("start")) - 1
    )
    partitioned_df = indexed_df.repartitionById(max(manifest.count(), 1), "shard")
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray:
    """Read one document's token ids, fetching only the blocks that contain it."""
    folder = Folder(spark, path)
    in_id_range = F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
    entry = spark.read.parquet(folder / "manifest").filter(in_id_range).first()
    if entry is None:
        raise KeyError(doc_id)
    with open_shard(folder / entry.file) as shard:
        return shard.document(doc_id)
