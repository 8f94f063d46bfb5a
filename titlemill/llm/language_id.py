"""Language identification for multilingual documents (based on Lui, Lau and Baldwin 2014).

Each word is assumed to come from one language, with a likelihood computed from its byte n-grams.
Expectation-maximisation estimates each document's language shares. Languages are selected greedily: starting from
the best single language, the next best candidate is added while the log-likelihood gain exceeds a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.llm import arrays
from titlemill.llm.corpus import doc_id, configure_workers, text_or_empty
from titlemill.llm.grouping import PACKED_BUCKET_SCHEMA, pack_partial_sum, total

UNDETERMINED = "und"
LANGUAGE_PENALTY = 4.0

_MAX_NGRAM_ORDER = 4
_MAX_HASH_BITS = 17
# Maximum number of values in the broadcast model. With many languages, fewer hash buckets are used to stay within it.
_MAX_MODEL_CELLS = 1 << 23
_SMOOTHING_WEIGHT = 0.01
_EM_ITERATIONS = 10
_LIKELIHOOD_BYTES = 8 << 20
_MIN_LOG_LIKELIHOOD = -30.0


@dataclass(frozen=True)
class LanguageMixture:
    """Mixture model over hashed byte n-grams of length 1 to 4, stored as ``log_probabilities[language, bucket]``."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageMixture:
        """Fit on n-gram counts of the full ``text`` per ``lang``. Rows with no language or no letters are ignored."""
        configure_workers(docs.sparkSession)
        labelled = docs.select(F.col("lang").cast("string"), text_or_empty()).filter(
            "lang IS NOT NULL"
        )
        languages = sorted(
            row.lang for row in labelled.select("lang").distinct().collect()
        )
        hash_bits = int(
            np.clip(
                np.log2(_MAX_MODEL_CELLS / max(len(languages), 1)), 1, _MAX_HASH_BITS
            )
        )

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((len(languages), 1 << hash_bits))
            for chunk in arrays.iter_text_chunks(batches):
                lang_indices = pc.index_in(
                    chunk["lang"], pa.array(languages)
                ).to_numpy()
                for lang_index in np.unique(lang_indices):
                    words, word_indices, _ = _encode_alphabetic_words(
                        chunk["text"].filter(lang_indices == lang_index)
                    )
                    buckets, padded_lengths = _hash_ngrams(words, hash_bits)
                    weights = np.bincount(word_indices, minlength=len(words)).repeat(
                        padded_lengths
                    )
                    counts[lang_index] += np.bincount(
                        buckets.ravel(),
                        np.tile(weights, _MAX_NGRAM_ORDER),
                        1 << hash_bits,
                    )
            if counts.any():
                yield pack_partial_sum(counts)

        counts = total(
            labelled.mapInArrow(count_ngrams, PACKED_BUCKET_SCHEMA),
            len(languages),
            1 << hash_bits,
        )
        observed_langs = np.flatnonzero(counts.any(axis=1))
        frequencies = counts[observed_langs] / counts[observed_langs].sum(
            axis=1, keepdims=True
        )
        # Smooth towards the mean distribution over languages, so none is favoured, however little training text it has.
        smoothed = (
            frequencies
            + _SMOOTHING_WEIGHT * frequencies.sum(axis=0) / max(len(observed_langs), 1)
            + 1e-12
        )
        return cls(
            [languages[lang_index] for lang_index in observed_langs],
            np.log(smoothed).astype(np.float32),
        )

    def identify(self, docs: DataFrame, penalty: float = LANGUAGE_PENALTY) -> DataFrame:
        """Return each row's ``doc_id``, ``lang_pred``, ``score`` and ``mixture`` of languages with their shares.

        ``lang_pred`` is the language with the largest share, with ties broken by name. ``score`` is that share times
        the probability that the language is more likely than the unselected ones. Each additional language must
        increase the log-likelihood by more than ``penalty * log(1 + word count)``.

        Null texts and texts without letters get ``und``, score 0 and an empty mixture, as do all texts if the model
        has no languages. Long texts are not truncated, and ids may be null or duplicated.
        """
        configure_workers(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        chunk_bytes = _LIKELIHOOD_BYTES // max(len(self.languages), 4)

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in arrays.iter_text_chunks(batches, chunk_bytes):
                score, mixture = broadcast_model.value.mixtures(chunk["text"], penalty)
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "score": score, "mixture": mixture}
                )

        schema = "doc_id bigint, score double, mixture array<struct<lang: string, share: double>>"
        primary_lang = F.coalesce(
            F.get("mixture", 0)["lang"], F.lit(UNDETERMINED)
        ).alias("lang_pred")
        predictions = docs.select(doc_id(), text_or_empty()).mapInArrow(
            predict_batches, schema
        )
        return predictions.select("doc_id", primary_lang, "score", "mixture")

    def mixtures(self, texts: pa.Array, penalty: float) -> tuple[np.ndarray, pa.Array]:
        """Return each text's score and its selected languages with their shares, in descending order of share."""
        words, word_indices, word_counts = _encode_alphabetic_words(texts)
        shares = np.zeros((len(texts), len(self.languages)))
        scores = np.zeros(len(texts))
        if self.languages and (has_words := word_counts > 0).any():
            buckets, padded_lengths = _hash_ngrams(
                words, self.log_probabilities.shape[1].bit_length() - 1
            )
            log_likelihoods = np.stack(
                [
                    arrays.row_sums(log_probs[buckets].mean(axis=0), padded_lengths)
                    for log_probs in self.log_probabilities
                ]
            )
            log_likelihoods = np.maximum(
                log_likelihoods - log_likelihoods.max(axis=0), _MIN_LOG_LIKELIHOOD
            ).take(word_indices, axis=1)
            selected_shares, scores[has_words] = _select_languages(
                log_likelihoods, word_counts[has_words], penalty
            )
            shares[has_words] = selected_shares.T
        order = np.argsort(-shares, axis=1, kind="stable")
        shares = np.take_along_axis(shares, order, axis=1)
        fields = (
            pa.array(self.languages, pa.string()).take(order[shares > 0]),
            shares[shares > 0],
        )
        return scores, arrays.to_list_array(
            pa.StructArray.from_arrays(fields, ["lang", "share"]), (shares > 0).sum(1)
        )


def _select_languages(
    log_likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select languages from ``log_likelihoods[language, word]``. Return shares ``[language, text]`` and scores."""
    monolingual_ll = arrays.row_sums(log_likelihoods, word_counts).astype(float)
    likelihoods = np.exp(log_likelihoods)
    unconstrained_shares, _ = _estimate_mixture_weights(
        likelihoods, word_counts, np.ones(monolingual_ll.shape, bool)
    )
    shares = np.eye(len(monolingual_ll))[:, monolingual_ll.argmax(axis=0)]
    best_ll = monolingual_ll.max(axis=0)
    active = np.arange(len(word_counts))
    for _ in range(len(monolingual_ll) - 1):
        allowed = shares[:, active] > 0
        allowed[
            np.where(allowed, -1, unconstrained_shares[:, active]).argmax(axis=0),
            np.arange(len(active)),
        ] = True
        candidate_shares, candidate_ll = _estimate_mixture_weights(
            likelihoods, word_counts[active], allowed
        )
        improved = candidate_ll - best_ll[active] > penalty * np.log1p(
            word_counts[active]
        )
        if not improved.any():
            break
        likelihoods = likelihoods[:, improved.repeat(word_counts[active])]
        active = active[improved]
        shares[:, active], best_ll[active] = (
            candidate_shares[:, improved],
            candidate_ll[improved],
        )
    shares /= shares.sum(axis=0)
    primary_ll = monolingual_ll[shares.argmax(axis=0), np.arange(len(word_counts))]
    unselected_ll = np.logaddexp.reduce(
        np.where(shares > 0, -np.inf, monolingual_ll), axis=0
    )
    return shares, shares.max(axis=0) * np.exp(
        -np.logaddexp(0, unselected_ll - np.maximum(primary_ll, best_ll))
    )


def _estimate_mixture_weights(
    likelihoods: np.ndarray, word_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each text's shares of its ``allowed`` languages by EM. Return the shares and final log-likelihoods."""
    shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
    for _ in range(_EM_ITERATIONS):
        responsibilities = shares.repeat(word_counts, axis=1) * likelihoods
        responsibilities /= responsibilities.sum(axis=0)
        # Clamp near-zero shares to avoid slow subnormal floating-point arithmetic.
        shares = (
            allowed
            * np.maximum(
                arrays.row_sums(responsibilities, word_counts) / word_counts, 1e-9
            )
        ).astype(np.float32)
    return shares, arrays.row_sums(
        np.log((shares.repeat(word_counts, axis=1) * likelihoods).sum(axis=0)),
        word_counts,
    )


def _encode_alphabetic_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Apply ``dictionary_encode_words``, lowercase the words and drop occurrences of words without letters."""
    words, word_indices, word_counts = arrays.dictionary_encode_words(texts)
    has_letter = pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)[
        word_indices
    ]
    return (
        pc.utf8_lower(words),
        word_indices[has_letter],
        arrays.row_sums(has_letter.astype(np.int64), word_counts),
    )


def _hash_ngrams(words: pa.Array, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams ending at each byte of each word, including one trailing padding byte.

    Return the hash buckets, indexed ``[order, position]``, and each word's padded length. Bytes before the start of a
    word are also treated as padding.
    """
    word_bytes, lengths = arrays.to_ragged(words, np.uint8)
    padded = np.insert(word_bytes, np.cumsum(lengths), 0).astype(np.uint32)
    ngrams = [padded]
    for _ in range(_MAX_NGRAM_ORDER - 1):
        prefixes = np.roll(np.where(padded > 0, ngrams[-1], 0), 1)
        ngrams.append(prefixes << 8 | padded)
    salts = np.arange(_MAX_NGRAM_ORDER, dtype=np.uint64)[:, None] << 32
    return ((np.stack(ngrams) + salts) * arrays.GOLDEN_GAMMA >> 64 - hash_bits).view(
        np.int64
    ), lengths + 1
