"""A class-based bigram language model (Brown et al., 1992) for scoring documents.

Each word has probability P(class | previous class) * P(word | class). Classes are learned with
exchange clustering (Kneser and Ney, 1993). Clustering operates on *units*: either a single frequent
word, or a bucket of the remaining words grouped by suffix hash, since their contexts are too sparse
to cluster individually. Exact counts are still kept for every word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcurve.llm.arrays import (
    TokenizedTexts,
    binary_array,
    flatten_binary,
    list_array,
    group_by_key,
    sizes_to_group_ids,
    union_batches,
    runs,
    mix64,
    split_words,
    split_text_batches,
)
from playcurve.llm.buckets import PACKED_SCHEMA, map_buckets, pack_records
from playcurve.llm.corpus import (
    prepare_corpus_texts,
    get_partition_count,
    steps,
    estimate_input_bytes,
)
from playcurve.sources.workspace import materialize

# Additive smoothing constant, applied to every word including the unknown word.
PSEUDO_COUNT = 0.1
# Interpolation weight of the class prior in each transition probability.
BACKOFF = 0.1
SUFFIX_LENGTH = 3
MIN_COMMON_WORD_COUNT = 20

_BATCH_BYTES = 8 << 20
_INPUT_BYTES_PER_BUCKET = 16 << 20
_MIN_GAIN_PER_TOKEN = 1e-3
_PAIR_COUNT_DTYPE = np.dtype([("pair", "<u4"), ("count", "<i8")])
_PARTIAL_SUMS_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, log_classes double"
)


class _Tokens(NamedTuple):
    """A tokenized batch. ``counts`` has one value per vocabulary entry, 0 for rare words."""

    words: TokenizedTexts
    counts: np.ndarray
    units: np.ndarray


@dataclass(frozen=True)
class UnitVocabulary:
    """Assigns unit IDs: ``words`` common words, then ``endings`` suffix buckets, then end-of-text.

    ``common`` holds the most frequent words and their counts, in descending order of frequency.
    """

    common: Broadcast
    words: int
    endings: int

    @property
    def count(self) -> int:
        return self.words + self.endings + 1

    def tokens(self, texts: pa.Array) -> _Tokens:
        """Tokenize the texts and map words to unit IDs, appending end-of-text to each text."""
        tokenized, (common_words, counts) = (
            _tokenize_lowercase(texts),
            self.common.value,
        )
        ranks = (
            pc.index_in(tokenized.vocabulary, common_words)
            .fill_null(len(common_words))
            .to_numpy()
        )
        unit_ids = np.where(
            ranks < self.words, ranks, self.of_endings(tokenized.vocabulary)
        )
        unit_sequence = np.insert(
            unit_ids[tokenized.ids], np.cumsum(tokenized.sizes), self.count - 1
        )
        return _Tokens(tokenized, np.append(counts, 0)[ranks], unit_sequence)

    def of_endings(self, words: pa.Array) -> np.ndarray:
        suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_LENGTH).dictionary_encode()
        checksums = [
            zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()
        ]
        return (self.words + np.array(checksums, np.int64) % self.endings)[
            suffixes.indices
        ]

    def distinct_words(self, word_counts: DataFrame) -> np.ndarray:
        """Count the distinct words of the full vocabulary that map to each unit."""
        suffix_unit = (
            F.crc32(F.right("word", F.lit(SUFFIX_LENGTH))) % self.endings + self.words
        )
        sizes = np.zeros(self.count, np.int64)
        for unit, size in word_counts.groupBy(suffix_unit).count().collect():
            sizes[unit] = size
        np.subtract.at(sizes, self.of_endings(self.common.value[0][: self.words]), 1)
        sizes[: self.words] = 1
        return sizes


def _tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _BATCH_BYTES):
        tokenized = _tokenize_lowercase(batch["text"])
        yield pa.record_batch(
            {"word": tokenized.vocabulary, "count": np.bincount(tokenized.ids)}
        )


def _select_common_words(
    word_counts: DataFrame, limit: int
) -> tuple[pa.Array, np.ndarray]:
    """Return up to ``limit`` most frequent words and their counts, without splitting ties."""
    count_histogram = word_counts.groupBy("count").agg(F.count("*").alias("words"))
    cumulative_words = F.sum("words").over(Window.orderBy(F.desc("count")))
    within_limit = count_histogram.withColumn("words", cumulative_words).filter(
        F.col("words") <= limit
    )
    (min_count,) = within_limit.agg(F.min("count")).first()
    common_words = word_counts.filter(F.col("count") >= F.lit(min_count)).toArrow()
    common_words = common_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    return common_words["word"].combine_chunks(), common_words["count"].to_numpy()


def _build_pair_count_records(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    records = np.empty(len(pairs), _PAIR_COUNT_DTYPE)
    records["pair"], records["count"] = pairs, counts
    return records


def _count_neighbours(texts: DataFrame, units: UnitVocabulary) -> DataFrame:
    """Count each unit's neighbours. ``side`` indexes all right contexts, then all left contexts."""
    num_units, spark = units.count, texts.sparkSession
    num_pair_buckets = get_partition_count(
        spark, estimate_input_bytes(texts), _INPUT_BYTES_PER_BUCKET
    )
    num_side_buckets = num_units * num_units // 2**20 + 1

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            unit_sequence = units.tokens(batch["text"]).units
            pairs = np.sort(np.roll(unit_sequence, 1) * num_units + unit_sequence).view(
                np.uint64
            )
            starts, counts = runs(pairs)
            yield pack_records(
                _build_pair_count_records(pairs[starts], counts),
                mix64(pairs[starts]) % num_pair_buckets,
            )

    def sum_pair_counts(_: int, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        pairs, inverse = np.unique(records["pair"], return_inverse=True)
        pairs = np.append(
            pairs, (num_units + pairs % num_units) * num_units + pairs // num_units
        )
        counts = np.tile(np.bincount(inverse, records["count"]), 2)
        yield pack_records(
            _build_pair_count_records(pairs, counts),
            pairs // num_units % num_side_buckets,
        )

    def group_by_side(_: int, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        records = records.take(np.argsort(records["pair"]))
        starts, sizes = runs(sides := (records["pair"] // num_units).astype(np.int32))
        yield pa.record_batch(
            {"side": sides[starts], "records": binary_array(records, sizes)}
        )

    pair_counts = map_buckets(
        texts.mapInArrow(count_pairs, PACKED_SCHEMA),
        num_pair_buckets,
        _PAIR_COUNT_DTYPE,
        sum_pair_counts,
        PACKED_SCHEMA,
    )
    return map_buckets(
        pair_counts,
        num_side_buckets,
        _PAIR_COUNT_DTYPE,
        group_by_side,
        "side int, records binary",
    )


def _count_class_contexts(neighbours: DataFrame, classes: np.ndarray) -> np.ndarray:
    """Return one row per unit: counts of following classes, then counts of preceding classes."""
    num_units = len(classes)
    num_classes = classes[-1] + 1

    def aggregate_by_class(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            data, offsets = flatten_binary(batch["records"])
            side_records = np.split(
                data.view(_PAIR_COUNT_DTYPE),
                offsets[1:-1] // _PAIR_COUNT_DTYPE.itemsize,
            )
            counts = [
                np.bincount(classes[s["pair"] % num_units], s["count"], num_classes)
                for s in side_records
            ]
            count_lists = list_array(
                np.concatenate(counts), np.full(len(batch), num_classes)
            )
            yield pa.record_batch({"side": batch["side"], "counts": count_lists})

    table = neighbours.mapInArrow(
        aggregate_by_class, "side int, counts array<double>"
    ).toArrow()
    side_counts = np.zeros((2 * num_units, num_classes))
    side_counts[table["side"].to_numpy()] = (
        pc.list_flatten(table["counts"]).to_numpy().reshape(-1, num_classes)
    )
    return np.hstack((side_counts[:num_units], side_counts[num_units:]))


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _sum_by_class(values: np.ndarray, classes: np.ndarray) -> np.ndarray:
    sums = np.zeros((classes[-1] + 1, *values.shape[1:]))
    np.add.at(sums, classes, values)
    return sums


def run_exchange_pass(contexts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Reassign each unit, most frequent first, to the class with the largest likelihood gain.

    As in distributed exchange clustering, neighbour counts use the class assignments from the start
    of the pass. The last class is reserved for the last unit, end-of-text.
    """
    frequencies = contexts.sum(axis=1) / 2
    unit_stats = np.column_stack((contexts, frequencies))
    coefficients = np.append(np.ones(contexts.shape[1]), -2)
    class_stats = _sum_by_class(unit_stats, classes)[:-1]
    classes = classes.copy()
    for unit in np.argsort(-frequencies[:-1], kind="stable")[
        : np.count_nonzero(frequencies[:-1])
    ]:
        class_stats[classes[unit]] -= unit_stats[unit]
        classes[unit] = np.argmax(
            (_n_log_n(class_stats + unit_stats[unit]) - _n_log_n(class_stats))
            @ coefficients
        )
        class_stats[classes[unit]] += unit_stats[unit]
    return classes


def _cluster(
    neighbours: DataFrame, units: UnitVocabulary, num_classes: int, passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run exchange clustering and return the best class assignments and their transition counts."""
    classes = np.append(
        np.minimum(np.arange(units.count - 1), num_classes - 1), num_classes
    )
    best_result, best_log_likelihood = None, -np.inf
    for _ in range(passes + 1):
        contexts = _count_class_contexts(neighbours, classes)
        transitions = _sum_by_class(contexts[:, : num_classes + 1], classes)
        log_likelihood = (
            _n_log_n(transitions).sum() - 2 * _n_log_n(transitions.sum(axis=1)).sum()
        )
        if (gain := log_likelihood - best_log_likelihood) > 0:
            best_result = (classes, transitions)
            best_log_likelihood = log_likelihood
        if gain <= _MIN_GAIN_PER_TOKEN * transitions.sum():
            break
        classes = run_exchange_pass(contexts, classes)
    return best_result


def _compute_partial_sums(
    units: UnitVocabulary,
    classes: np.ndarray,
    log_steps: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-document sums that treat rare words as unknown, plus rare word occurrences."""
    for batch in split_text_batches(batches, _BATCH_BYTES):
        tokenized, vocabulary_counts, unit_sequence = units.tokens(batch["text"])
        doc_indices = sizes_to_group_ids(tokenized.sizes)
        counts = vocabulary_counts[tokenized.ids]
        log_counts = np.log10(vocabulary_counts + PSEUDO_COUNT)
        transition_scores = log_steps[
            np.roll(classes[unit_sequence], 1), classes[unit_sequence]
        ]
        partial_sums = {
            "doc_id": batch["doc_id"],
            "n_tokens": tokenized.sizes + 1,
            "n_known": np.bincount(doc_indices[counts > 0], minlength=len(batch)),
            "log_counts": np.bincount(
                doc_indices, log_counts[tokenized.ids], len(batch)
            ).astype(float),
            "log_classes": np.bincount(
                sizes_to_group_ids(tokenized.sizes + 1), transition_scores
            ),
        }
        rare_word_doc_ids = batch["doc_id"].to_numpy()[doc_indices[counts == 0]]
        rare_word_ids, doc_ids = group_by_key(
            tokenized.ids[counts == 0], rare_word_doc_ids
        )
        yield from union_batches(
            partial_sums,
            {"word": tokenized.vocabulary.take(rare_word_ids), "doc_ids": doc_ids},
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``word_counts`` holds each training ``word`` and its ``count``.

    The log probability of a word in class b following class a is ``log_steps[a, b]`` plus the log
    of the word's smoothed count. ``tokens`` and ``distinct_tokens`` include the end-of-text token,
    which occurs once in each of the ``texts`` training documents.
    """

    word_counts: DataFrame
    units: UnitVocabulary
    classes: np.ndarray
    log_steps: np.ndarray
    texts: int
    tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute the log10 probability (``score``) and ``perplexity`` for each ``doc_id``.

        ``base_score`` is a unigram baseline with the same smoothing. ``n_tokens`` counts the words
        plus end-of-text, ``n_known`` counts those seen in training, and ``train_tokens`` is the
        total number of training tokens. Common words use a broadcast lookup; rare words are joined
        to the vocabulary once per distinct word per batch. Nulls and duplicates are handled as in
        ``fit_class_model``.
        """
        compute_sums = partial(
            _compute_partial_sums, self.units, self.classes, self.log_steps
        )
        with steps(docs.sparkSession) as save:
            schema = f"{_PARTIAL_SUMS_SCHEMA}, word string, doc_ids array<long>"
            partial_sums = save(
                prepare_corpus_texts(docs).mapInArrow(compute_sums, schema)
            )
            rare_word_corrections = partial_sums.join(self.word_counts, "word").select(
                F.explode("doc_ids").alias("doc_id"),
                F.lit(1).alias("n_known"),
                F.log10(F.col("count") / PSEUDO_COUNT + 1).alias("log_counts"),
            )
            partial_sums = partial_sums.filter("word IS NULL").unionByName(
                rare_word_corrections, allowMissingColumns=True
            )

            log_counts = F.sum("log_counts") + F.log10(F.lit(self.texts + PSEUDO_COUNT))
            smoothed_total = F.lit(
                self.tokens + PSEUDO_COUNT * (self.distinct_tokens + 1)
            )
            scores = partial_sums.groupBy("doc_id").agg(
                F.sum("n_tokens").alias("n_tokens"),
                (F.sum("n_known") + min(self.texts, 1)).alias("n_known"),
                F.lit(self.tokens).cast("long").alias("train_tokens"),
                (log_counts - F.sum("n_tokens") * F.log10(smoothed_total)).alias(
                    "base_score"
                ),
                (log_counts + F.sum("log_classes")).alias("score"),
            )
            return materialize(
                scores.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")
            )


def fit_class_model(
    docs: DataFrame,
    classes: int = 32,
    passes: int = 8,
    max_clustered_words: int = 4096,
    num_suffix_buckets: int = 1024,
    broadcast_words: int = 1 << 18,
) -> ClassModel:
    """Fit the model on all full texts, tokenized as ASCII-lowercased words plus end-of-text.

    Spark counts all words and unit bigrams, then aggregates each unit's neighbours by class for up
    to ``passes`` passes. Only those aggregates (two per unit and class) and at most
    ``broadcast_words`` common words are collected to the driver; the vocabulary stays distributed.

    Null text is treated as empty and contributes only end-of-text. Rows with a null ID are dropped,
    and duplicate IDs keep the greatest text. Identical texts with different IDs are each counted.
    Empty input produces a model with an empty vocabulary. Other columns are ignored.
    """
    if max_clustered_words + num_suffix_buckets >= 46_000:
        raise ValueError("pairs of that many units do not fit 32 bits")
    spark = docs.sparkSession
    texts = prepare_corpus_texts(docs)
    with steps(spark) as save:
        grouped_counts = texts.mapInArrow(
            _count_words, "word string, count long"
        ).groupBy("word")
        word_counts = materialize(grouped_counts.agg(F.sum("count").alias("count")))
        common_words, counts = _select_common_words(word_counts, broadcast_words)
        num_word_units = min(
            max_clustered_words, int((counts >= MIN_COMMON_WORD_COUNT).sum())
        )
        units = UnitVocabulary(
            spark.sparkContext.broadcast((common_words, counts)),
            num_word_units,
            num_suffix_buckets,
        )
        neighbours = save(_count_neighbours(texts, units))
        assignments, transitions = _cluster(neighbours, units, classes, passes)

    class_totals = transitions.sum(axis=1)
    class_vocab_sizes = _sum_by_class(units.distinct_words(word_counts), assignments)
    smoothed_totals = class_totals + PSEUDO_COUNT * (class_vocab_sizes + 1)
    prior = smoothed_totals / smoothed_totals.sum()
    transition_probs = (1 - BACKOFF) * (transitions + prior) / (
        class_totals[:, None] + 1
    ) + BACKOFF * prior
    num_texts = int(class_totals[-1])
    num_tokens = int(class_totals.sum())
    vocab_size = int(class_vocab_sizes.sum()) + min(num_texts, 1)
    log_steps = np.log10(transition_probs / smoothed_totals)
    return ClassModel(
        word_counts, units, assignments, log_steps, num_texts, num_tokens, vocab_size
    )
