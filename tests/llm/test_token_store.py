from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, stopping_before
from titlemill.llm import rans
from titlemill.llm.jobs import VOCABULARY_FILE
from titlemill.llm.token_store import TokenStore
from titlemill.llm.tokenizing import TextEncoder, tokenize, resolve_tokenizer_path

FRAGMENTS = [
    "The",
    "it",
    "'s",
    "'S",
    "'",
    ".",
    ",",
    "!?",
    " ",
    "\n",
    " ",
    "É",
    "J",
    "̌",
    "Σ",
    "İ",
    "12",
    "<",
    "|",
]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>", "<|ENDOFTEXT|>"])
    | st.text(max_size=3)
).map("".join)


@pytest.mark.parametrize(
    "name, by_word", [(VOCABULARY_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json, cache_bytes=2000)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_word == by_word

    @given(st.lists(TEXTS, min_size=1, max_size=5))
    @settings(deadline=None, database=None, max_examples=300)
    def check_encoding(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        ids, sizes = encoder.encode(pa.array(texts))
        assert (ids.tolist(), sizes.tolist()) == (
            sum(expected, []),
            [len(token_ids) for token_ids in expected],
        )

    check_encoding()


@pytest.fixture(scope="module")
def ids():
    return np.minimum(np.random.default_rng(0).zipf(1.3, 600_000), 70_000).astype("<u4")


@pytest.fixture(scope="module")
def table(ids):
    return rans.FrequencyTable.from_counts(np.bincount(ids))


@pytest.mark.parametrize("count", [1, 7, 8, 9, 31, 32, 33, 1000])
def test_blocks_decode_in_full_and_from_any_checkpoint(ids, table, count):
    block = rans.encode(ids[:count], table, lanes=4, steps=8)
    assert rans.decode(block, table).tolist() == ids[:count].tolist()
    for start in range(0, count, 13):
        assert (
            rans.decode(block, table, start, start + 40).tolist()
            == ids[:count][start : start + 40].tolist()
        )


def test_compressed_size_is_close_to_entropy(ids, table):
    block = rans.encode(ids, table)
    assert np.array_equal(rans.decode(block, table), ids)
    assert len(block) * 8 < 1.04 * -np.log2(np.bincount(ids)[ids] / len(ids)).sum()


def test_corpus_with_one_distinct_id_round_trips():
    single_id_table = rans.FrequencyTable.from_counts(np.array([0, 0, 5]))
    assert (
        rans.decode(
            rans.encode(np.full(3000, 2), single_id_table), single_id_table
        ).tolist()
        == [2] * 3000
    )
    with pytest.raises(ValueError, match="lacks an id"):
        rans.encode(np.array([1]), single_id_table)


def test_detects_corruption_and_mismatched_frequency_table(ids, table):
    block = rans.encode(ids[:100], table)
    for offset in range(len(block)):
        # Flip one bit to simulate corruption.
        with pytest.raises(rans.CorruptDataError):
            rans.decode(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :], table
            )
    with pytest.raises(rans.CorruptDataError, match="another frequency table"):
        rans.decode(block, rans.FrequencyTable.from_counts(np.ones(9)))


def test_store_returns_all_rows_ordered_by_doc_id(cluster_like, tmp_path):
    rows = [
        (i * 7 % 101 - 20, random_text(i, i * 3)) for i in range(101)
    ] + edge_case_rows()
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY_FILE))
    tokens = tokenize(
        with_conflicting_columns(make_documents(cluster_like, rows)),
        resolve_tokenizer_path(VOCABULARY_FILE),
        2,
    )
    TokenStore.write(tokens, str(tmp_path), block_tokens=2000)
    with stopping_before("_done"), pytest.raises(InterruptedError):
        TokenStore.write(tokens.limit(1), str(tmp_path))

    store = TokenStore.open(cluster_like, str(tmp_path))
    stored_rows = sorted(collect_rows(store.read()), key=lambda row: row[1])
    expected = [
        (
            doc_id,
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        [
            (doc_id, np.frombuffer(ids, "<u4").tolist())
            for doc_id, _, ids in stored_rows
        ],
        expected,
    )
    assert [start for _, start, _ in stored_rows] == [
        0,
        *np.cumsum([len(ids) // 4 for *_, ids in stored_rows])[:-1],
    ]
    files = sorted(Path(store.path, "blocks").glob("*.parquet"))
    file_doc_ids = [
        doc_id
        for file in files
        for block in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in block
    ]
    assert (
        file_doc_ids
        == [row[0] for row in stored_rows]
        == [None, None, *sorted(n for n, _ in rows if n is not None)]
    )
    assert_same_rows(
        store.read((-30, 17)),
        [row for row in stored_rows if row[0] is not None and row[0] <= 17],
    )

    pq.write_table(
        pq.read_table(files[0]).slice(0, 1), Path(store.path, "blocks", "stray.parquet")
    )
    with pytest.raises(rans.CorruptDataError):
        store.read()
