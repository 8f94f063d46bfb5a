import random
import re
from itertools import combinations
from unittest import mock

import pytest

from tests.llm.samples import (
    make_documents,
    edge_case_rows,
    random_text,
    replace_words,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows
from titlemill.llm import corpus
from titlemill.llm.decontamination import SpacedSeeds, flag_contamination, find_overlaps
from titlemill.runtime.session import create_small_df

MIN_MATCHES_BY_LENGTH = {8: 8, 9: 9, 10: 9, 11: 10, 12: 11, 13: 11, 14: 12}


def make_benchmark(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


def brute_force_overlaps(rows, items):
    for doc_id, text in set(rows):
        doc_words = re.findall(r"[^\W_]+", (text or "").lower())
        for item_id, item in set(items):
            item = re.findall(r"[^\W_]+", (item or "").lower())
            min_matches = MIN_MATCHES_BY_LENGTH.get(len(item), 13)
            for shift in range(-len(item), len(doc_words)):
                matches = [
                    i
                    for i, word in enumerate(item)
                    if 0 <= shift + i < len(doc_words) and doc_words[shift + i] == word
                ]
                if windows := [
                    (start, end)
                    for start, end in zip(matches, matches[min_matches - 1 :])
                    if end - start < 16
                ]:
                    first, last = windows[0][0], windows[-1][1]
                    yield doc_id, item_id, shift + first, shift + last + 1, first, sum(
                        first <= i <= last for i in matches
                    )


@pytest.mark.parametrize(
    "seeds",
    [SpacedSeeds(), SpacedSeeds(broadcast_seeds=0)],
    ids=["broadcast", "shuffled"],
)
def test_overlaps_match_brute_force_alignment(cluster_like, seeds):
    rng = random.Random(0)
    items = [
        (length, random_text(f"item {length}", length))
        for length in (5, 8, 9, 10, 12, 13, 15, 16, 25, 60)
    ]
    rows = []
    for doc_id in range(150):
        item = rng.choice(items)[1].split()
        passage = replace_words(
            item,
            rng.sample(range(len(item)), rng.randrange(len(item) // 3 + 1)),
            doc_id,
        ).split()
        doc_words = [
            *words(doc_id, rng.randrange(3) * 6),
            *passage[rng.randrange(2) :],
            *words(-doc_id, doc_id % 4),
        ]
        rows.append((doc_id, rng.choice([" ", ",\n", " | "]).join(doc_words).title()))
    rows += [
        (None, items[-1][1]),
        (200, f"{items[-2][1]} and {items[-2][1]}"),
        (200, "clean"),
        *rows[:20],
    ]
    items += [(None, items[3][1]), (70, None), (71, ""), items[-1]]
    overlaps_df = find_overlaps(
        make_documents(cluster_like, rows), make_benchmark(cluster_like, items), seeds
    )
    assert_same_rows(overlaps_df, brute_force_overlaps(rows, items))


def test_detects_contamination_with_any_three_substitutions_in_window(spark):
    item = words("item", 16)
    rows = list(
        enumerate(
            replace_words(item, positions, 0)
            for positions in combinations(range(16), 3)
        )
    )
    clean_rows = [(-1, replace_words(item, [0, 1, 2, 15], 0)), *edge_case_rows()]
    benchmark_df = with_conflicting_columns(
        make_benchmark(spark, [(1, " ".join(item))])
    )
    result_df = flag_contamination(
        with_conflicting_columns(make_documents(spark, rows + clean_rows)), benchmark_df
    )
    assert_same_rows(
        result_df,
        [(n, True, 1, 13) for n, _ in rows] + [(n, False, 0, 0) for n, _ in clean_rows],
    )


def test_empty_benchmark_flags_nothing_and_plans_have_no_python_udfs(spark):
    with mock.patch.object(corpus, "_write", wraps=corpus._write) as write_spy:
        result_df = flag_contamination(
            make_documents(spark, [(1, random_text(1, 50))]), make_benchmark(spark, [])
        )
    assert_same_rows(result_df, [(1, False, 0, 0)])
    for df in (result_df, *(call.args[0] for call in write_spy.call_args_list)):
        assert not re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().optimizedPlan().toString()
        )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("1110111",))
