import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest

from playcurve.llm import queries
from playcurve.llm.class_lm import fit_class_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    read_table_rows,
    texts_by_id,
    split_words,
)

END = None
GRAMMAR = [["the", "a", "one"], ["cat", "dog", "owl", "elk"], ["runs", "sits", "eats"]]


def tokens(text):
    return [*split_words(text.encode().lower().decode()), END]


def check_unigram_columns(scores, training_texts, texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert sorted(row.doc_id for row in scores) == list(texts)
    for row in scores:
        token_counts = [counts[token] for token in tokens(texts[row.doc_id])]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.train_tokens == counts.total()
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < row.score <= 0


def test_held_out_likelihood_exceeds_unigram_baseline(spark, data_root):
    data_dir = data_root / "sf0.001"
    texts = texts_by_id(read_table_rows(data_dir, "documents", "doc_id", "text"))
    training_texts = [
        text for doc_id, text in texts.items() if zlib.crc32(str(doc_id).encode()) % 10
    ]
    scores = queries.class_lm_scores(spark, str(data_dir)).collect()
    check_unigram_columns(scores, training_texts, texts)
    held_out = [row for row in scores if row.held_out]
    assert len(held_out) == len(texts) - len(training_texts)
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


@pytest.mark.parametrize("training", [EDGE_CASE_ROWS[3:], []], ids=["odd", "empty"])
def test_scores_edge_case_rows_with_small_broadcast_vocabulary(spark, training):
    model = fit_class_model(documents(spark, training), passes=1, broadcast_words=20)
    rows = [*EDGE_CASE_ROWS, (30, "Unseen WORD wÖrd word", "a")]
    scores = model.score(documents(spark, rows)).collect()
    check_unigram_columns(scores, texts_by_id(training).values(), texts_by_id(rows))
    assert model.score(documents(spark, [])).count() == 0


@pytest.fixture(scope="module")
def grammar_model(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choice(word_group) for word_group in GRAMMAR * 5)
        for _ in range(100)
    ]
    return fit_class_model(
        documents(spark, make_document_rows([*texts, "the yak runs"])), classes=3
    )


def get_word_class(model, word):
    return model.classes[model.units.tokens(pa.array([word or ""])).units[0]]


def test_exchange_clustering_recovers_parts_of_speech(grammar_model):
    class_ids = [
        {get_word_class(grammar_model, word) for word in word_group}
        for word_group in GRAMMAR
    ]
    assert sorted(map(list, class_ids)) == [[0], [1], [2]]


def test_scores_are_sums_of_normalised_log_probabilities(spark, grammar_model):
    model = grammar_model
    counts = Counter({END: model.texts, **dict(model.word_counts.collect())})

    def bigram_probability(prev_word, word):
        log_transition = model.log_steps[
            get_word_class(model, prev_word), get_word_class(model, word)
        ]
        return 10**log_transition * (counts[word] + 0.1)

    for prev_word in ("the", "cat", END):
        # Every class except the last (end-of-text) has an out-of-vocabulary token.
        oov_mass = (
            0.1 * (10 ** model.log_steps[get_word_class(model, prev_word), :-1]).sum()
        )
        assert oov_mass + sum(
            bigram_probability(prev_word, word) for word in counts
        ) == pytest.approx(1)

    texts = ["the cat runs a dog sits", "runs cat the sits dog a", "the yak gnu"]
    scores = (
        model.score(documents(spark, make_document_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(scores, texts):
        bigrams = pairwise([END, *tokens(text)])
        assert row.score == pytest.approx(
            sum(math.log10(bigram_probability(*bigram)) for bigram in bigrams)
        )
    assert scores[0].perplexity < 5 < 50 < scores[1].perplexity
