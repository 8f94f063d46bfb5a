import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from titlemill.llm import arrays

TEXTS = st.lists(
    st.text("ab \t\n\x0b\x1c\x85 é日\x00", max_size=90), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_spans_and_dictionary_encoding_match_regex_split(texts):
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    all_words = [word for text in expected for word in text]
    column = pa.array(["cut off", *texts])[1:]
    spans, (dictionary, indices, counts) = arrays.WordSpans.of(
        column
    ), arrays.dictionary_encode_words(column)
    assert [
        bytes(spans.content[start:end]).decode()
        for start, end in zip(spans.starts, spans.ends)
    ] == all_words
    assert dictionary.take(indices).to_pylist() == all_words
    assert spans.counts.tolist() == counts.tolist() == [len(text) for text in expected]
    assert (
        len(set(zip(all_words, spans.hashes())))
        == len(set(all_words))
        == len(set(spans.hashes()))
    )


def test_word_hashes_depend_on_every_byte():
    words = [
        "a" * position + "b" + "a" * (length - position)
        for length in range(80)
        for position in range(length + 1)
    ]
    assert len(set(arrays.WordSpans.of(pa.array(words)).hashes())) == len(words)


def test_rolling_hashes_match_iff_windows_match():
    values = np.random.default_rng(0).integers(2, size=3000).astype(np.uint64)
    for width in (1, 2, 5, 11):
        windows = [
            tuple(values[start : start + width])
            for start in range(len(values) - width + 1)
        ]
        hashes = arrays.rolling_hashes(arrays.mix64(values + 1), width)[: len(windows)]
        assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_chunks_contain_each_row_exactly_once():
    batch = pa.record_batch({"text": ["", "a" * 50, "b", "", "c" * 9, "d" * 9]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in arrays.iter_text_chunks([batch.slice(0, 0), batch], 10)
    ]
    assert len(chunks) > 2 and sum(chunks, []) == batch["text"].to_pylist()
