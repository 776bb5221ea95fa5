"""An NBSVM text classifier (Wang and Manning, 2012).

Each text is represented by binary hashed n-gram features, scaled by the naive Bayes log-count ratio
of the two classes. A linear model with hinge loss is fitted to the scaled vectors by dual
coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcurve.llm.arrays import (
    hash_strings,
    list_array,
    ngram_hashes,
    sizes_to_offsets,
    release_memory,
    runs,
    split_words,
    split_text_batches,
)
from playcurve.llm.corpus import (
    select_id_and_text,
    in_hash_sample,
    deduplicate_by_id,
    steps,
)
from playcurve.operators.balance import ensure_min_parallelism

THRESHOLD = 0.7
SLOT_BITS = 22
MIN_EXAMPLES_PER_SLOT = 2
WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3)
# Word shapes keep punctuation and collapse each run of capitals, other letters or digits to a symbol.
_WORD_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lm}\p{Lo}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "0"),
)

_MAX_PASSES = 200
_TOLERANCE = 0.05
_FOLDS = 3
_PRIOR_CALIBRATION = np.array([3.0, 0.0])


def hash_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, hash slot) pairs of all n-grams as two arrays.

    Features are word n-grams and word-shape n-grams; the latter generalize to unseen vocabulary.
    A shape also encodes whether its word repeats the previous word.
    """
    words = split_words(texts)
    shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    is_repeat = np.append(np.diff(words.ids, prepend=-1) == 0, False)
    is_repeat[sizes_to_offsets(words.sizes)] = False

    token_streams = (
        (hash_strings(words.vocabulary)[words.ids], WORD_NGRAMS),
        (~hash_strings(shapes)[words.ids] + is_repeat[:-1], SHAPE_NGRAMS),
    )
    keys = []
    for tokens, ngram_sizes in token_streams:
        for ngram_size in ngram_sizes:
            text_indices, hashes = ngram_hashes(tokens, words.sizes, ngram_size)
            slots = (hashes >> (64 - SLOT_BITS)).view(np.int64)
            keys.append(_distinct(text_indices << SLOT_BITS | slots))
    keys = _distinct(np.concatenate(keys))
    return keys >> SLOT_BITS, keys & ((1 << SLOT_BITS) - 1)


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[runs(values)[0]]


def _l2_normalize_ratios(
    ratios: np.ndarray, text_indices: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    """Look up each slot's ratio and scale each text's vector to unit L2 norm."""
    values = ratios[slots]
    return (
        values
        / np.sqrt(np.bincount(text_indices, values * values) + 1e-12)[text_indices]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM with a log-count ratio and a weight per hash slot, both 0 for rare slots."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    examples: int = 0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted probability of label 1 for the full ``text``.

        Scores depend only on the text, so duplicate rows and texts get the same score and ids may
        be null. Null text is treated as empty. Any existing ``score`` column is replaced, and
        other columns are preserved.
        """
        return ensure_min_parallelism(docs, "text").withColumn(
            "score", self._score(docs.sparkSession)
        )

    def accepted(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return ensure_min_parallelism(docs, "text").filter(
            self._score(docs.sparkSession) >= threshold
        )

    def margins(self, text_indices: np.ndarray, slots: np.ndarray) -> np.ndarray:
        values = _l2_normalize_ratios(self.ratios, text_indices, slots)
        return np.bincount(text_indices, values * self.weights[slots]) + self.bias

    def _score(self, spark: SparkSession) -> Column:
        broadcast_tables = spark.sparkContext.broadcast((self.ratios, self.weights))
        bias = self.bias

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            model = QualityModel(*broadcast_tables.value, bias)
            batches = [pa.record_batch({"text": texts})]
            margins = [
                model.margins(*hash_ngram_features(batch["text"]))
                for batch in split_text_batches(batches)
            ]
            return pa.array(_sigmoid(np.concatenate([[], *margins])))

        return score(F.coalesce(F.col("text").cast("string"), F.lit("")))


def log_count_ratios(examples: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Compute ``log(P(slot | label 1) / P(slot | label 0))`` for each hash slot.

    The same smoothing term is added to both frequencies to avoid favouring the minority class.
    """
    counts = np.zeros((2, 1 << SLOT_BITS), np.float32)
    for slots, label in zip(examples, labels):
        counts[label, slots] += 1
    class_sizes = np.maximum(np.bincount(labels, minlength=2), 1).astype(np.float32)
    frequencies = counts / class_sizes[:, None] + 2 / class_sizes.sum()
    return np.log(frequencies[1] / frequencies[0]) * (
        counts.sum(axis=0) >= MIN_EXAMPLES_PER_SLOT
    )


def dual_coordinate_descent(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    num_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit a hinge-loss SVM to sparse (slots, values) vectors and return its weights and bias.

    Each step solves for one example's dual variable. Examples stuck at a bound leave the active
    set (shrinking) until the rest converge. A full pass then verifies the optimum.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = np.zeros(len(vectors))
    rng = np.random.default_rng(0)
    active_set = range(len(vectors))
    for _ in range(_MAX_PASSES):
        updated_indices, max_gradient = [], 0.0
        for i in rng.permutation(active_set):
            (slots, values), sign, dual = vectors[i], signs[i], duals[i]
            gradient = sign * (weights[slots] @ values + bias) - 1
            duals[i] = min(max(dual - gradient / (values @ values + 1), 0), cost)
            if step := (duals[i] - dual) * sign:
                weights[slots] += step * values
                bias = bias + step
                max_gradient = max(max_gradient, abs(gradient))
                updated_indices.append(i)
        if max_gradient < _TOLERANCE and len(active_set) == len(vectors):
            break
        active_set = (
            range(len(vectors)) if max_gradient < _TOLERANCE else updated_indices
        )
    return weights, float(bias)


def _fit_svm(
    examples: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    ratios = log_count_ratios(examples, labels)
    vectors = []
    for slots in examples:
        slots = slots[ratios[slots] != 0]
        vectors.append((slots, ratios[slots] / np.linalg.norm(ratios[slots])))
    weights, bias = dual_coordinate_descent(
        vectors, 2.0 * labels - 1, len(ratios), cost
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


def _fit_calibration(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept, regularized toward a prior for small samples."""
    inputs = np.column_stack((margins, np.ones(len(margins))))
    # Using an upper bound on the Hessian guarantees that every step reduces the loss.
    inverse_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    coefficients = _PRIOR_CALIBRATION
    for _ in range(2000):
        gradient = (
            inputs.T @ (_sigmoid(inputs @ coefficients) - labels)
            + coefficients
            - _PRIOR_CALIBRATION
        )
        coefficients = coefficients - inverse_hessian_bound @ gradient
    return coefficients


def _fit(
    examples: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    """Fit on all examples and calibrate on their out-of-fold margins."""
    margins = np.zeros(len(labels))
    fold_ids = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
    for fold in range(_FOLDS):
        train_indices = np.flatnonzero(fold_ids != fold)
        model = _fit_svm(
            [examples[i] for i in train_indices], labels[train_indices], cost
        )
        for i in np.flatnonzero(fold_ids == fold):
            (margins[i],) = model.margins(np.zeros_like(examples[i]), examples[i])
    slope, intercept = _fit_calibration(margins, labels).tolist()
    model = _fit_svm(examples, labels, cost)
    return QualityModel(
        model.ratios, model.weights * slope, model.bias * slope + intercept
    )


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        text_indices, slots = hash_ngram_features(batch["text"])
        slot_lists = list_array(slots.astype(np.int32), np.bincount(text_indices))
        yield batch.drop_columns("text").append_column("slots", slot_lists)


def _fit_in_task(
    batches: Iterator[pa.RecordBatch], cost: float
) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    order = np.argsort(table["draw"].to_numpy())
    examples = [table["slots"][i].values.to_numpy() for i in order]
    model = _fit(examples, table["label"].to_numpy()[order], cost)
    release_memory()
    compressed_tables = zstandard.compress(
        np.array([model.ratios, model.weights], np.float32).tobytes()
    )
    yield pa.record_batch(
        {
            "tables": [compressed_tables],
            "bias": [model.bias],
            "examples": [len(examples)],
        }
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    cost: float = 3.0,
    max_examples: int = 20_000,
    max_ngrams: int = 25_000_000,
) -> QualityModel:
    """Train a binary classifier on the full texts of ``docs`` to predict ``labels[label_col]``.

    The model is fitted on a deterministic random sample of at most ``max_examples`` labelled
    documents, whose distinct n-gram counts sum to at most ``max_ngrams``. This avoids shuffling
    the corpus and bounds the memory used by the training task.

    Labels that are null, are not 0 or 1, or have no matching document are ignored. Duplicate ids
    resolve to the minimum label and the maximum text. With no training examples, the model scores
    every text as 1.
    """
    texts = deduplicate_by_id(select_id_and_text(docs))
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).filter(
        "label IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label")
    )
    with steps(docs.sparkSession) as save:
        doc_labels = save(doc_labels.join(texts.select("doc_id"), "doc_id", "semi"))
        sampled_labels = (
            doc_labels.filter(
                in_hash_sample(doc_labels.count() // (2 * max_examples), "doc_id")
            )
            .withColumn("draw", F.xxhash64("doc_id"))
            .orderBy("draw")
            .limit(max_examples)
        )
        sampled_docs = texts.join(F.broadcast(sampled_labels), "doc_id").select(
            "draw", "label", "text"
        )
        examples = save(
            sampled_docs.mapInArrow(
                _featurize_examples, "draw long, label int, slots array<int>"
            )
        )
        sample_keys, ngram_counts = (
            examples.select("draw", F.size("slots")).toArrow().sort_by("draw").columns
        )
        keys_within_budget = sample_keys.to_numpy()[
            np.cumsum(ngram_counts.to_numpy()) <= max_ngrams
        ]
        if not len(keys_within_budget):
            return QualityModel(*np.zeros((2, 1 << SLOT_BITS), np.float32), math.inf)
        training_set = examples.filter(
            F.col("draw") <= int(keys_within_budget[-1])
        ).repartition(1)
        fit = partial(_fit_in_task, cost=cost)
        (model_row,) = training_set.mapInArrow(
            fit, "tables binary, bias double, examples long"
        ).collect()
    ratios, weights = np.frombuffer(
        zstandard.decompress(model_row.tables), np.float32
    ).reshape(2, -1)
    return QualityModel(ratios, weights, model_row.bias, model_row.examples)
