import pytest

from tests.llm.samples import (
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from titlemill.llm.language_id import LanguageMixture
from titlemill.runtime.session import create_small_df

# Three synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "abcdefghijklmnop", "bb": "aeiklmnrstuvwxyz", "cc": "aeioαβγδεжзий"}


def text(lang, seed, count):
    return random_text(seed, count, letters=ALPHABETS[lang], vocabulary=100_000)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (text(lang, seed, 200), lang)
        for lang, count in zip(ALPHABETS, (60, 15, 4))
        for seed in range(count)
    ]
    rows += [(text("bb", 0, 5000), None), (None, "aa"), ("123", "digits")]
    return LanguageMixture.fit(
        with_conflicting_columns(
            create_small_df(spark, rows, "text string, lang string")
        )
    )


def test_identifies_language_of_unseen_monolingual_texts(spark, model):
    langs = list(ALPHABETS) * 30
    docs = make_documents(
        spark,
        [(n, text(lang, f"new {n}", 3 + n).title()) for n, lang in enumerate(langs)],
    )
    assert model.languages == list(ALPHABETS)
    for row in model.identify(docs).collect():
        assert (row.lang_pred, len(row.mixture)) == (
            langs[row.doc_id],
            1,
        ) and 0.9 < row.score <= 1


def test_estimates_language_proportions_and_ignores_single_foreign_word(spark, model):
    mixtures = [
        {"aa": 140, "bb": 60},
        {"cc": 150, "aa": 90, "bb": 60},
        {"bb": 5000, "aa": 1},
    ]
    rows = [
        (n, " ".join(text(lang, "mix", count) for lang, count in word_counts.items()))
        for n, word_counts in enumerate(mixtures)
    ]
    actual = model.identify(make_documents(spark, rows)).orderBy("doc_id").collect()
    expected = [{"aa": 0.7, "bb": 0.3}, {"cc": 0.5, "aa": 0.3, "bb": 0.2}, {"bb": 1}]
    for row, proportions in zip(actual, expected, strict=True):
        assert dict(row.mixture) == pytest.approx(proportions, abs=0.03)
        assert (row.lang_pred, pytest.approx(row.score)) == tuple(row.mixture[0])


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (1, "12 + 34 = 🙂")]
    predictions_df = model.identify(
        with_conflicting_columns(make_documents(spark, rows))
    )
    has_letters = [
        (doc_id, any(map(str.isalpha, doc_text or ""))) for doc_id, doc_text in rows
    ]
    assert_same_rows(
        predictions_df.selectExpr("doc_id", "lang_pred <> 'und'"), has_letters
    )
    assert_same_rows(
        predictions_df.selectExpr("doc_id", "score > 0 AND score <= 1"), has_letters
    )


def test_predicts_undetermined_without_labelled_training_data(spark):
    empty_model = LanguageMixture.fit(
        create_small_df(spark, [("words", None)], "text string, lang string")
    )
    assert_same_rows(
        empty_model.identify(make_documents(spark, [(1, "words")])),
        [(1, "und", 0.0, [])],
    )
