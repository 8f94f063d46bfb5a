"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from titlemill.llm import arrays
from titlemill.llm.corpus import doc_id, configure_workers, text_or_empty

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 32 << 20

Ragged = tuple[np.ndarray, np.ndarray]

_CHUNK_BYTES = 10 << 20
_ENCODE_BATCH_BYTES = 64 << 10
_WORD_THEN_PUNCTUATION = r"([A-Za-z])([!-&*,.:;?])"
# Matching words are safe to lowercase early: Latin-1 has no combining marks, and special tokens need a bracket.
_PLAIN_WORD_PATTERN = r"^[!-;=-Z^-ÿ]*$"
_LOWERCASE_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(97, 123), *range(223, 256)])
    if letter.isalpha()
)
_PROBE_TEXTS = [
    " The CAT's  hat,\tit's 1,024.5%!\nDon't\r\nstop: e.g. A&B; x*y? \"Quoted\" US$ a#b c% ",
    "Éa É. J̌ ΣΟΦΟΣ 日本語。 a b <|endoftext|> <|ENDOFTEXT|> [SEP] 🙂!",
    _LOWERCASE_LETTERS,
    "",
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def smallest_id_dtype(vocab_path: str) -> np.dtype:
    """Return uint16 if every token id in the vocabulary file fits, otherwise uint32."""
    return (
        np.dtype("<u2")
        if max(Tokenizer.from_file(vocab_path).get_vocab().values()) < 1 << 16
        else ID_TYPE
    )


def tokenize(
    docs_df: DataFrame, vocab_path: str, eos_id: int, id_dtype: np.dtype = ID_TYPE
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` per row: the full text's token ids plus ``eos_id``, packed as ``id_dtype`` bytes.

    No other special tokens are added. Null or empty text yields only ``eos_id``. The file at ``vocab_path`` only
    needs to exist on the driver.
    """
    configure_workers(docs_df.sparkSession)
    definition_bc = docs_df.sparkSession.sparkContext.broadcast(
        Path(vocab_path).read_text(encoding="utf-8")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_worker_encoder(definition_bc.value)
        for chunk in arrays.iter_text_chunks(batches, _CHUNK_BYTES):
            ids, sizes = encoder.encode(chunk["text"])
            ids_with_eos = arrays.to_binary_array(
                np.insert(ids.astype(id_dtype), np.cumsum(sizes), eos_id), sizes + 1
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids_with_eos})

    return docs_df.select(doc_id(), text_or_empty()).mapInArrow(
        encode_batches, "doc_id bigint, ids binary"
    )


class TextEncoder:
    """Tokenizer wrapper that returns identical ids but caches them per word where possible.

    Caching requires a tokenizer that ignores case and whitespace and ends tokens at punctuation, which is checked
    once against probe texts. Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        self._cache_bytes = cache_bytes
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )
        probe_texts = pa.array(_PROBE_TEXTS)
        self._tokenizer = _load_tokenizer(definition)
        expected = self._encode_whole(probe_texts)
        self._spelling = {
            ord(letter): self._as_the_model_spells(letter)
            for letter in _LOWERCASE_LETTERS
        }
        self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self.by_word = all(
            map(np.array_equal, self._encode_by_word(probe_texts), expected)
        )
        if not self.by_word:
            self._tokenizer = _load_tokenizer(definition)

    def encode(self, texts: pa.Array) -> Ragged:
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        encoded_chunks = [
            self._ask(texts[start:end].to_pylist())
            for start, end in arrays.iter_chunk_bounds(texts, _ENCODE_BATCH_BYTES)
        ]
        ids, sizes = zip(*encoded_chunks, strict=True)
        return np.concatenate(ids), np.concatenate(sizes)

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        words, word_indices, words_per_text = arrays.dictionary_encode_words(texts)
        words = pc.if_else(
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN),
            pc.ascii_lower(words),
            words,
        )
        spaced_words = pc.replace_substring_regex(
            words, _WORD_THEN_PUNCTUATION, r"\1 \2"
        )
        parts, part_indices, parts_per_word = arrays.dictionary_encode_words(
            spaced_words
        )
        word_ids = arrays.to_binary_array(
            *_concat_word_ids(self._look_up(parts), part_indices, parts_per_word)
        )
        return _concat_word_ids(word_ids, word_indices, words_per_text)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words. A full cache evicts its newer half, as frequent words are cached early."""
        if self._known.nbytes > self._cache_bytes:
            self._known = self._known.slice(0, len(self._known) // 2)
        words = words.cast(pa.string())
        cache_indices = np.full(len(words), -1)
        word_indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_lower_alpha = np.asarray(
            pc.match_substring_regex(words.take(misses), f"^[{_LOWERCASE_LETTERS}]+$")
        )
        cache_indices[np.append(misses[is_lower_alpha], misses[~is_lower_alpha])] = len(
            self._known
        ) + np.arange(len(misses))
        new_entries = []
        for encode_fn, mask in (
            (self._learn_bare, is_lower_alpha),
            (self._learn, ~is_lower_alpha),
        ):
            new_words = words.take(misses[mask])
            new_entries += [
                encode_fn(new_words[start:end])
                for start, end in arrays.iter_chunk_bounds(
                    new_words, _ENCODE_BATCH_BYTES // 16
                )
            ]
        self._known = pa.concat_tables([self._known, *new_entries]).combine_chunks()
        return self._known["ids"].take(cache_indices).combine_chunks()

    def _learn_bare(self, words: pa.Array) -> pa.Table:
        """Encode words of lowercase letters directly with the model, as they need no normalization or splitting."""
        translated = "\n".join(words.to_pylist()).translate(self._spelling)
        tokenize_word = self._tokenizer.model.tokenize
        ids = _to_ragged(
            [
                [token.id for token in tokenize_word(word)]
                for word in translated.split("\n")
            ]
        )
        return pa.table({"word": words, "ids": arrays.to_binary_array(*ids)})

    def _as_the_model_spells(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )

    def _learn(self, words: pa.Array) -> pa.Table:
        """Encode many words in one call, using the added newline token as a separator."""
        ids, _ = self._ask(["\n".join(words.to_pylist()) + "\n"])
        is_separator = ids == self._tokenizer.token_to_id("\n")
        sizes = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return pa.table(
            {"word": words, "ids": arrays.to_binary_array(ids[~is_separator], sizes)}
        )

    def _ask(self, texts: Sequence[str]) -> Ragged:
        return _to_ragged(
            [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        )


def _to_ragged(id_lists: Sequence[Sequence[int]]) -> Ragged:
    return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), np.fromiter(
        map(len, id_lists), np.int64
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _concat_word_ids(ids: pa.Array, indices: np.ndarray, counts: np.ndarray) -> Ragged:
    values, sizes = arrays.to_ragged(ids.take(indices), ID_TYPE)
    return values, arrays.row_sums(sizes, counts)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> TextEncoder:
    """Return the encoder shared by a worker's tasks. Parallelism is off by default as each worker has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
