import random
import re
from collections import Counter

import pytest

from tests.llm.samples import (
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows
from titlemill.llm.repeats import (
    remove_repeated_spans,
    find_repeated_spans,
    deduplicate_substrings,
)


def split(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force_dedup(rows, window):
    tokenized_docs = [split(text) for _, text in rows]
    ngrams_by_doc = [
        [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]
        for tokens in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), tokens, ngrams in zip(rows, tokenized_docs, ngrams_by_doc):
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, [
            word for position, word in enumerate(tokens) if position not in removed
        ], len(tokens), len(removed)


def assert_dedup_matches_reference(docs, rows, window):
    actual = [
        (doc_id, split(text), *counts)
        for doc_id, text, *counts in remove_repeated_spans(docs, window).collect()
    ]
    assert_same_rows(actual, brute_force_dedup(rows, window))


def test_finds_repeats_at_every_alignment_and_in_edge_case_rows(cluster_like):
    rows = edge_case_rows()
    for i in range(3 * 18 * 2):
        passage = random_text(f"passage {i}", 34 + i % 3)
        rows.append(
            (
                2 * i,
                f"{random_text(i, i // 3 % 18)} {passage}\n{random_text(-i - 1, i % 5)}",
            )
        )
        rows.append((2 * i + 1, f" {random_text(i + 500, i % 7)}\t{passage}"))
    rows += [
        (700, "la " * 36),
        (701, "lo " * 35),
        (702, random_text("own", 40) + " - " + random_text("own", 40)),
    ]
    rows += [
        (800 + i, f"{random_text(i + 900, i)} {random_text('hot', 80)} end{i}")
        for i in range(150)
    ]
    assert_dedup_matches_reference(
        with_conflicting_columns(make_documents(cluster_like, rows, 7)), rows, 35
    )


@pytest.mark.parametrize("window", [1, 8, 11])
def test_small_windows_match_reference_on_texts_with_random_repeats(spark, window):
    rng = random.Random(window)
    rows = [
        (i, random_text(i, rng.randrange(60), vocabulary=2 if window > 1 else 900))
        for i in range(20)
    ]
    assert_dedup_matches_reference(make_documents(spark, rows, 5), rows, window)


def test_spans_are_maximal_and_disjoint(spark):
    first, second = words(1, 50), words(2, 40)
    rows = [
        (1, " ".join(["a", *first, "b", *second])),
        (2, " ".join(first)),
        (3, " ".join([*second, "c"])),
    ]
    assert_same_rows(
        find_repeated_spans(make_documents(spark, rows)),
        [(1, 1, 51), (1, 52, 92), (2, 0, 50), (3, 0, 40)],
    )


def test_dedup_preserves_whitespace_and_schema_and_drops_only_emptied_texts(spark):
    passage = random_text(1, 40)
    rows = [
        (1, f"One\n\ttwo  {passage}\nthree\n"),
        (2, passage),
        (3, None),
        (None, ""),
        (5, " left\r\nalone "),
    ]
    deduplicated_df = deduplicate_substrings(
        with_conflicting_columns(make_documents(spark, rows))
    )
    expected_df = with_conflicting_columns(
        make_documents(spark, [(1, "One\n\ttwo  three\n"), *rows[2:]])
    )
    assert deduplicated_df.dtypes == expected_df.dtypes
    assert_same_rows(deduplicated_df, expected_df)
