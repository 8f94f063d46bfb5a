import random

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
from titlemill.llm.label_model import LabelModel
from titlemill.llm.toxicity import THRESHOLD, ToxicityModel
from titlemill.llm.voters import LexiconVoter, VoterEnsemble, RegexVoter, mine_lexicons
from titlemill.runtime.session import create_small_df


def make_labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


def test_estimates_voter_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.3
    independent_votes = np.column_stack(
        [
            true_labels ^ (rng.random(len(true_labels)) < error_rate)
            for error_rate in (0.05, 0.1, 0.1, 0.15, 0.2, 0.35)
        ]
    )
    votes = np.column_stack(
        [
            independent_votes,
            independent_votes[:, -1] ^ (rng.random(len(true_labels)) < 0.02),
        ]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns,
        counts,
        np.full(len(counts), np.nan),
        0.3 + 0.4 * patterns.mean(axis=1),
    )
    assert model.accuracies == pytest.approx(
        (votes == true_labels[:, None]).mean(axis=0), abs=0.02
    )
    assert model.correlations[5, 6] > 0.9 and abs(model.correlations[0, 5]) < 0.05
    assert (
        np.mean((model.posterior(votes) > 0.5) == true_labels)
        > np.mean((votes.mean(axis=1) > 0.5) == true_labels) + 0.02
    )


def test_voters_match_words_stems_and_patterns():
    ensemble = VoterEnsemble(
        [LexiconVoter("list", ["oaf", "grümb*"]), RegexVoter("marks", "!!")], ["extra"]
    )
    features, sizes = ensemble.features(
        pa.array(["An (OAF), an oaf!!", "loaf oafs ungrümb", "", "extra-GRÜMBLE"])
    )
    assert sizes.tolist() == [3, 0, 0, 3]
    assert [ensemble.feature_names[n] for n in features] == [
        "list",
        "marks",
        "oaf",
        "list",
        "extra",
        "grümb*",
    ]


def test_detects_unseen_variants_of_mined_insults(cluster_like):
    rng, rows, true_labels = random.Random(0), [], {}
    for i in range(900):
        true_labels[i] = i % 7 == 0
        # Synthetic insults: three stems with random suffixes.
        insults = [
            rng.choice(["zorb", "quux", "vrynt"]) + random_text(i + offset, 1)
            for offset in range(1 + i % 2)
        ]
        rows.append(
            (
                i,
                " ".join(
                    [random_text(i, rng.randint(5, 400)), *insults * true_labels[i]]
                ),
            )
        )
    noisy_labels = [(i, int(true_labels[i] ^ (i % 97 == 1))) for i in range(400)]
    noisy_labels += [noisy_labels[0], (None, 1), (500, None), (7, 0), (-5, 1)]
    docs = with_conflicting_columns(
        make_documents(cluster_like, rows + edge_case_rows())
    )
    model = ToxicityModel.fit(
        docs,
        make_labels(cluster_like, noisy_labels),
        lexicon_examples=350,
        classifier_examples=700,
    )
    predictions_df = model.score(docs).selectExpr(
        "doc_id", f"score >= {THRESHOLD}", "score BETWEEN 0 AND 1"
    )
    assert_same_rows(
        predictions_df,
        [
            (doc_id, true_labels.get(doc_id, False), True)
            for doc_id, _ in rows + edge_case_rows()
        ],
    )
    assert_same_rows(
        model.without_toxic(docs),
        docs.filter("doc_id IS NULL OR doc_id >= 900 OR doc_id % 7 <> 0"),
    )


def test_mines_rare_insult_despite_many_higher_ranked_candidates(spark):
    # Synthetic data: a made-up insult appears in a few toxic texts that all share 51,000 other words.
    common_words = [
        first + second
        for first in map(chr, range(0x4E00, 0x4EFF))
        for second in map(chr, range(0x5000, 0x50C8))
    ]
    rows = [
        (" ".join([*common_words, str(i), "zorb" * (i < 3)]), True) for i in range(4)
    ]
    ensemble = mine_lexicons(
        create_small_df(
            spark, [*rows, ("kind words", False)], "text string, toxic boolean"
        )
    )
    assert len({*common_words, "zorb", "zorb*"} ^ set(ensemble.terms)) == 0


def test_mines_rare_insults_from_long_documents(spark):
    # Synthetic data: 80 shared stems outrank a made-up insult, which is the only whole word that repeats.
    texts = [
        " ".join(f"s{stem:03}{chr(97 + i)}" for stem in range(80)) for i in range(20)
    ]
    rows = [(text + " oaf" * (i < 10), True) for i, text in enumerate(texts)] + [
        ("nothing shared", True)
    ]
    ensemble = mine_lexicons(
        create_small_df(spark, rows, "text string, toxic boolean").repartition(21)
    )
    assert {
        term
        for lexicon in ensemble.voters
        if "words" in lexicon.name
        for term in lexicon.terms
    } == {"oaf"}


def test_general_voters_filter_toxic_texts_without_labels(spark):
    # Synthetic abusive phrases written for this test.
    toxic_phrases = [
        "You idiot, shut up.",
        "What a pathetic moron!!!",
        "Worthless scum, you are a joke.",
        "Stupid loser.",
    ]
    rows = [
        (i, f"{random_text(i, 30)} {toxic_phrases[i % 4] * (i < 40)}")
        for i in range(300)
    ]
    docs = make_documents(spark, rows)
    assert_same_rows(
        ToxicityModel.fit(docs, make_labels(spark, [])).without_toxic(docs), rows[40:]
    )
