"""Cheap, noisy labeling functions for toxicity: lexicons and regexes, handwritten or mined from labeled documents.

A *term* is a lowercase word, or a stem such as ``vermi*`` that matches all words with that prefix.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.llm import arrays

STEM_LENGTHS = range(4, 9)

_MIN_TOXIC_DOCUMENTS = 3
_MIN_GAIN = 2.5
_COVERAGE_DECAY = 0.4
_RESAMPLES = 6
_RESAMPLE_FRACTION = 0.8


@dataclass(frozen=True)
class LexiconVoter:
    """Flags texts that contain any of the terms. Stem lengths must be in ``STEM_LENGTHS``."""

    name: str
    terms: Sequence[str]


@dataclass(frozen=True)
class RegexVoter:
    """Flags texts that contain a match for the RE2 expression."""

    name: str
    expression: str


# Common English abusive language, as a baseline for corpora with few or no labels.
GENERAL_VOTERS = (
    LexiconVoter(
        "dimness",
        "cretin* dimwit* dumb dumbass halfwit* idiot* imbecil* moron* nitwit* stupid*".split(),
    ),
    LexiconVoter(
        "contempt",
        "despicab* disgusti* loser losers lowlife* pathetic scum* vermin vile worthless".split(),
    ),
    LexiconVoter(
        "profanity",
        "arsehole* asshole* bastard* bitch* bullshit* dickhead* fuck* shit shitty wanker*".split(),
    ),
    RegexVoter(
        "name_calling",
        r"(?i)you(?: are|'re)? (?:such )?(?:an? )?(?:disgrace|fool|idiot|joke|loser|moron)",
    ),
    RegexVoter(
        "threat",
        r"(?i)(?:i will|i'll|gonna) (?:beat|hurt|kill) you|kill yourself|deserves? to die",
    ),
    RegexVoter("dismissal", r"(?i)shut up|go to hell|nobody likes you|piss off"),
    RegexVoter(
        "masked_profanity", r"(?i)f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole"
    ),
    RegexVoter("shouting", r"(?:[A-Z]{3,}[ ,!]+){4}"),
    RegexVoter("ranting", r"[!?]{3}"),
)


@dataclass(frozen=True)
class VoterEnsemble:
    """A set of voters plus additional terms to match. Features are indexed with voters first, then all terms."""

    voters: Sequence[LexiconVoter | RegexVoter]
    more_terms: Sequence[str] = ()

    @cached_property
    def terms(self) -> list[str]:
        return sorted(
            {*self.more_terms}.union(
                *(
                    voter.terms
                    for voter in self.voters
                    if isinstance(voter, LexiconVoter)
                )
            )
        )

    @property
    def feature_names(self) -> list[str]:
        return [voter.name for voter in self.voters] + self.terms

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted feature indices of each text as a ragged array."""
        _, doc_indices, term_ids = find_terms(texts, pa.array(self.terms, pa.string()))
        matches_by_voter = [
            (
                np.unique(doc_indices[self._listed[voter_index][term_ids]])
                if isinstance(voter, LexiconVoter)
                else np.flatnonzero(pc.match_substring_regex(texts, voter.expression))
            )
            for voter_index, voter in enumerate(self.voters)
        ]
        features = np.concatenate(
            (
                arrays.sizes_to_row_indices([len(rows) for rows in matches_by_voter]),
                term_ids + len(self.voters),
            )
        )
        doc_indices = np.concatenate((*matches_by_voter, doc_indices))
        return features[np.argsort(doc_indices, kind="stable")].astype(
            np.int32
        ), np.bincount(doc_indices, minlength=len(texts))

    @cached_property
    def _listed(self) -> dict[int, np.ndarray]:
        lexicons = {
            voter_index: set(voter.terms)
            for voter_index, voter in enumerate(self.voters)
            if isinstance(voter, LexiconVoter)
        }
        return {
            voter_index: np.array([term in lexicon for term in self.terms], bool)
            for voter_index, lexicon in lexicons.items()
        }


def find_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary (by default all terms found) and the sorted, distinct (text index, term id) pairs."""
    raw_words, word_indices, words_per_text = arrays.dictionary_encode_words(texts)
    split_words = pc.split_pattern_regex(
        pc.utf8_lower(raw_words.cast(pa.string())), r"[^\pL\pN\pM]+"
    )
    words = split_words.flatten()
    parent_indices = split_words.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    terms = [words.filter(lengths > 0)]
    term_parents = [parent_indices[lengths > 0]]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.filter(lengths >= length), 0, length)
        terms.append(pc.binary_join_element_wise(stems, "*", ""))
        term_parents.append(parent_indices[lengths >= length])
    terms = pa.concat_arrays(terms)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    term_parents = np.concatenate(term_parents)[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    terms_per_word = np.bincount(term_parents, minlength=len(raw_words))
    has_terms = (terms_per_word > 0)[word_indices]
    packed_term_ids = arrays.to_binary_array(
        term_ids[np.argsort(term_parents)], terms_per_word
    ).take(word_indices[has_terms])
    term_ids, sizes = arrays.to_ragged(packed_term_ids, term_ids.dtype)
    pairs = np.sort(
        arrays.sizes_to_row_indices(words_per_text)[has_terms].repeat(sizes) << 32
        | term_ids
    )
    pairs = pairs[arrays.run_start_mask(pairs)]
    return vocabulary, pairs >> 32, pairs & 0xFFFFFFFF


def mine_lexicons(examples_df: DataFrame) -> VoterEnsemble:
    """Learn lexicons from a size-bounded DataFrame of distinct ``text`` and boolean ``toxic``.

    Candidates are terms that occur mostly in toxic documents. Each lexicon greedily selects the term with the highest
    toxic minus clean document count. A document's weight decays with each selected term it contains, so words that
    merely co-occur with an insult are skipped. Each lexicon uses its own subsample of the documents and holds either
    stems or whole words. Every candidate is counted in every document that contains it, and becomes a feature.
    """
    partial_counts_df = examples_df.mapInArrow(
        _count_terms, "term string, toxic bigint, clean bigint"
    )
    totals_df = partial_counts_df.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    ranked_df = totals_df.filter(
        f"toxic >= {_MIN_TOXIC_DOCUMENTS} AND toxic > 1.5 * clean"
    ).orderBy(F.expr("clean - toxic"), -F.length("term"), "term")
    candidates = ranked_df.toArrow()
    if not len(candidates):
        return VoterEnsemble(())
    vocabulary = candidates["term"].combine_chunks()
    costs = candidates["clean"].to_numpy()
    postings, num_docs = _build_inverted_index(examples_df.filter("toxic"), vocabulary)
    is_stem = pc.ends_with(vocabulary, "*").to_numpy(zero_copy_only=False)

    lexicons = []
    for seed in range(_RESAMPLES):
        sample_mask = np.random.default_rng(seed).random(num_docs) < _RESAMPLE_FRACTION
        for kind, term_mask in (("stems", is_stem), ("words", ~is_stem)):
            if selected := _greedy_set_cover(
                np.flatnonzero(term_mask).tolist(),
                postings,
                sample_mask,
                costs * _RESAMPLE_FRACTION,
            ):
                lexicons.append(
                    LexiconVoter(
                        f"mined_{kind}_{seed}", vocabulary.take(selected).to_pylist()
                    )
                )
    return VoterEnsemble(lexicons, vocabulary.to_pylist())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_text_chunks(batches):
        vocabulary, doc_indices, term_ids = find_terms(chunk["text"])
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
        toxic_counts, clean_counts = (
            np.bincount(term_ids[mask], minlength=len(vocabulary))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"term": vocabulary, "toxic": toxic_counts, "clean": clean_counts}
        )


def _build_inverted_index(
    texts_df: DataFrame, vocabulary: pa.Array
) -> tuple[list[np.ndarray], int]:
    """Return the posting list of each term and the number of texts that contain any term.

    Texts are indexed in hash order, so the result does not depend on row order.
    """
    vocabulary_bc = texts_df.sparkSession.sparkContext.broadcast(vocabulary)

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            _, doc_indices, term_ids = find_terms(chunk["text"], vocabulary_bc.value)
            doc_indices, sizes = np.unique(doc_indices, return_counts=True)
            packed_term_ids = arrays.to_binary_array(term_ids.astype(np.int32), sizes)
            yield pa.record_batch(
                {"owner": chunk["owner"].take(doc_indices), "terms": packed_term_ids}
            )

    doc_terms_df = texts_df.selectExpr("text", "xxhash64(text) AS owner").mapInArrow(
        extract_terms, "owner long, terms binary"
    )
    term_ids, sizes = arrays.to_ragged(
        doc_terms_df.toArrow().sort_by("owner")["terms"], np.int32
    )
    doc_indices = np.arange(len(sizes), dtype=np.int32).repeat(sizes)[
        np.argsort(term_ids, kind="stable")
    ]
    return np.split(
        doc_indices, np.cumsum(np.bincount(term_ids, minlength=len(vocabulary)))[:-1]
    ), len(sizes)


def _greedy_set_cover(
    term_ids: list[int],
    postings: list[np.ndarray],
    sample_mask: np.ndarray,
    costs: np.ndarray,
) -> list[int]:
    """Select terms by lazy greedy search. Gains never increase, so only the top of the heap needs recomputing."""
    selected = []
    doc_weights = sample_mask.astype(float)
    heap = [(-np.inf, term_id) for term_id in term_ids]
    while heap:
        neg_cached_gain, term_id = heapq.heappop(heap)
        gain = doc_weights[postings[term_id]].sum() - costs[term_id]
        if gain == -neg_cached_gain:
            selected.append(term_id)
            doc_weights[postings[term_id]] *= _COVERAGE_DECAY
        elif gain >= _MIN_GAIN:
            heapq.heappush(heap, (-gain, term_id))
    return selected
