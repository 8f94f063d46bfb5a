import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from titlemill.llm.language_model import ModelConfig, LanguageModel
from titlemill.llm.log_bilinear import LogBilinear, NoiseContrastiveTrainer


def reference_tokenize(text):
    return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), b" "]


def markov_text(seed, count):
    """Generate words from a Markov chain in which each word has three possible successors."""
    rng, state = random.Random(seed), 0
    return [f"w{(state := (7 * state + rng.randrange(3)) % 40)}" for _ in range(count)]


@pytest.fixture(scope="module")
def training():
    rows = [(doc_id, " ".join(markov_text(doc_id, 500))) for doc_id in range(300)]
    return (
        rows
        + [(400, random_text(1, 900, vocabulary=300).upper()), (401, "É é")]
        + edge_case_rows()
    )


@pytest.fixture(scope="module")
def model(cluster_like, training):
    docs = with_conflicting_columns(make_documents(cluster_like, training))
    return LanguageModel.fit(docs, ModelConfig(shortlist=100, broadcast_words=500))


def test_counts_and_base_scores_are_exact_when_vocabulary_exceeds_broadcast_limit(
    cluster_like, model, training
):
    counts = Counter(
        token for _, text in training for token in reference_tokenize(text)
    )
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert len(model.vocabulary.words) <= 500 < model.rare_counts.count()
    rows = [*edge_case_rows(), (1, "never seen " + random_text(2, 300))]
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts, encoded = [
            counts[token] for token in reference_tokenize(text)
        ], model.vocabulary.read(pa.array([text or ""]))
        histories, symbols = encoded.examples(model.network.context)
        within_symbol_probs = (
            np.array(token_counts) + 0.1
        ) / model.vocabulary.symbol_counts[symbols]
        score = (
            model.network.log_probabilities(histories, symbols)
            + np.log(within_symbol_probs)
        ).sum() / math.log(10)
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                base_score,
                float(score),
            )
        )
    assert_same_rows(
        model.score(with_conflicting_columns(make_documents(cluster_like, rows))),
        expected,
        1e-5,
    )


def test_probabilities_sum_to_one(model, training):
    symbols = np.arange(len(model.network.frequencies))
    for history in ([0, 0, 0], [3, 50, 200]):
        log_probs = model.network.log_probabilities(
            np.tile(history, (len(symbols), 1)), symbols
        )
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)
    encoded = model.vocabulary.read(pa.array([text or "" for _, text in training]))
    smoothed_counts = np.bincount(
        encoded.symbols, np.bincount(encoded.numbers) + 0.1, len(symbols)
    )
    assert set((model.vocabulary.symbol_counts - smoothed_counts).round(6)) == {0, 0.1}


def test_learns_word_order(spark, model):
    unseen_words = markov_text("unseen", 500)
    rows = [
        (1, " ".join(unseen_words)),
        (2, " ".join(random.Random(0).sample(unseen_words, 500))),
    ]
    ordered, shuffled = (
        model.score(make_documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > 0.6 * ordered.base_score
        and shuffled.score < shuffled.base_score
    )


def test_words_meeting_min_count_get_distinct_symbols(spark):
    text = " ".join(f"w{i}" for i in range(17_000))
    docs = make_documents(spark, [*enumerate([text] * 5), (5, "seldom")])
    fitted = LanguageModel.fit(docs, ModelConfig(broadcast_words=500))
    assert len(set(fitted.vocabulary.read(pa.array([text])).symbols)) == 17_001
    assert_same_rows(fitted.rare_counts.select("word", "n"), [("seldom", 1)])
    untrained = LogBilinear.untrained(fitted.vocabulary.symbol_counts, 3, 15)
    assert (
        (fitted.network.tables()[1] != untrained.tables()[1]).any(axis=1)[:17_001].all()
    )


def test_training_converges_to_true_probabilities():
    rng = np.random.default_rng(0)
    histories = rng.integers(64, size=(300_000, 1))
    symbols = (histories[:, 0] % 4 * 16 + rng.integers(16, size=len(histories))).astype(
        np.int32
    )
    trainer = NoiseContrastiveTrainer(LogBilinear.untrained(np.ones(64), 1, 8), [0])
    trainer.learn(histories, symbols)
    assert trainer.model.log_probabilities(histories, symbols).mean() == pytest.approx(
        -math.log(16), abs=0.05
    )


def test_scoring_does_not_copy_all_network_parameters():
    network = LogBilinear.untrained(np.ones(200_000), 3, 15)
    symbols = np.random.default_rng(0).integers(200_000, size=(1000, 4))
    tracemalloc.start()
    try:
        network.log_probabilities(symbols[:, 1:], symbols[:, 0])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 0.75 * network.parameters.nbytes


def test_trainer_stores_only_accessed_parameter_rows():
    network = LogBilinear.untrained(np.ones(50_000), 3, 15)
    initial_params = network.parameters.copy()
    symbols = np.random.default_rng(0).integers(100, size=(1000, 4))
    trainer = NoiseContrastiveTrainer(network, [0])
    for batch in np.split(symbols, 2):
        trainer.learn(batch[:, 1:], batch[:, 0])
    is_stored, updates = trainer.changes(slice(None))
    deltas = trainer.model.parameters - initial_params
    assert 200 <= is_stored.sum() < 1000
    assert (
        np.array_equal(deltas[is_stored], updates)
        and updates.any()
        and not deltas[~is_stored].any()
    )
    assert np.array_equal(network.parameters, initial_params)


@pytest.mark.parametrize("bias", [-500, 500])
def test_probabilities_are_invariant_to_large_uniform_bias(bias):
    baseline, shifted = (LogBilinear.untrained(np.ones(400), 1, 15) for _ in range(2))
    for output_table in shifted.tables()[1:3]:
        output_table[:, -1] += bias
    examples = np.zeros((400, 1), int), np.arange(400)
    assert shifted.log_probabilities(*examples) == pytest.approx(
        baseline.log_probabilities(*examples), abs=1e-3
    )
