"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. Its result is
materialized as Parquet in the shared checkpoint directory and read back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playcurve.llm.corpus import read_corpus_table
from playcurve.llm.mixing import mix_sources
from playcurve.llm.near_dedup import NearDuplicates
from playcurve.llm.packing import pack_documents
from playcurve.llm.quality import fit_quality_model
from playcurve.llm.queries import SOURCE_WEIGHTS, read_training_labels
from playcurve.llm.suffix_dedup import remove_duplicate_substrings
from playcurve.sources.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``."""
    return fit_quality_model(docs, read_training_labels(spark, sf_dir)).accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    """
    return NearDuplicates().representatives(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that also occur in a document with a smaller id."""
    return remove_duplicate_substrings(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, dropping documents with no words."""
    return mix_sources(docs, SOURCE_WEIGHTS).documents()


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including repeated rows, into 2048-token sequences."""
    return pack_documents(docs).placements.drop("piece_key")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Every stage except the last preserves its input columns, including extra ones. Null text is
    treated as empty, long texts are processed in full, and empty input produces empty output.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
