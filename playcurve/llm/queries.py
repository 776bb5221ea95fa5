"""Jobs that run the corpus operators on a data directory and return compact per-document reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcurve.llm.chat import (
    format_reply_trees,
    extract_masked_text,
    parse_turns,
    turns_to_messages,
)
from playcurve.llm.class_lm import fit_class_model
from playcurve.llm.corpus import read_corpus_table
from playcurve.llm.fingerprints import Sketcher
from playcurve.llm.mixing import mix_sources
from playcurve.llm.near_dedup import NearDuplicates
from playcurve.llm.neighbours import build_index
from playcurve.llm.packing import pack_documents
from playcurve.llm.quality import THRESHOLD, fit_quality_model
from playcurve.llm.suffix_dedup import find_duplicate_substrings
from playcurve.llm.token_files import read_token_files, write_token_files
from playcurve.sources.workspace import output_folder

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# Folds held out from training, as (fold index, number of folds).
_TEXT_HOLDOUT_FOLD = (0, 10)
_LABEL_HOLDOUT_FOLD = (2, 4)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 25% held out to measure accuracy."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~_in_fold(*_LABEL_HOLDOUT_FOLD)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report the number of words sampled from each document."""
    return mix_sources(_read_documents(spark, data_dir), SOURCE_WEIGHTS).taken()


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document and report removals per document."""
    removed_bytes_expr = (
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return find_duplicate_substrings(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        f"{removed_bytes_expr} AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and report the placement of each piece."""
    return pack_documents(_read_documents(spark, data_dir)).placements.drop("piece_key")


def token_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as bit-packed token ids, then read them back and summarize each one."""
    out_dir = output_folder(spark, out_dir)
    write_token_files(_read_documents(spark, data_dir), out_dir)
    return read_token_files(spark, out_dir).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def class_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-based language model on 90% of the documents and score every document."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(*_TEXT_HOLDOUT_FOLD)
    scores = fit_class_model(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on 75% of the labels and score every document."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_quality_model(docs, read_training_labels(spark, data_dir))
    held_out = _in_fold(*_LABEL_HOLDOUT_FOLD).alias("held_out")
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select("doc_id", held_out, "score", predicted)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its cluster of exact and near duplicates."""
    return NearDuplicates().classes(_read_documents(spark, data_dir))


def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 50
) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(
        vectors.filter(F.col("vec_id") % query_every == 0), k=5
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, scale: int = 8
) -> DataFrame:
    """Fingerprint each document by sampling about one in ``scale`` of its shingles."""
    return Sketcher(scale).fingerprints(_read_documents(spark, data_dir)).drop("text")


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for training, with a loss mask over the assistant messages."""
    return format_reply_trees(
        turns_to_messages(read_corpus_table(spark, data_dir, "conversations"))
    )


def compute_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Parse formatted conversations and return counts and hashes of their turns and masked text."""
    turns = parse_turns(F.col("formatted")).alias("turns")
    loss_text = extract_masked_text(F.col("formatted"), F.col("loss_mask")).alias(
        "loss"
    )
    turn_lines_expr = (
        r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    )
    return conversations.select("conv_id", "formatted", turns, loss_text).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2(array_join({turn_lines_expr}, ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )
