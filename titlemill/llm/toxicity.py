"""Toxicity scoring by weak supervision.

Lexicon and regex ``voters`` (labeling functions) are applied to every document. A ``label_model`` estimates their
accuracies and correlations from their agreement, and converts each document's votes to a probability. A logistic
regression on votes and terms is trained on those probabilities, and scores the corpus without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlemill.llm import arrays
from titlemill.llm.corpus import (
    bounded_sample,
    broadcast_if_small,
    doc_id,
    configure_workers,
    materialize,
    text_or_empty,
)
from titlemill.llm.label_model import LabelModel, sigmoid
from titlemill.llm.voters import (
    GENERAL_VOTERS,
    LexiconVoter,
    VoterEnsemble,
    RegexVoter,
    mine_lexicons,
)
from titlemill.operators.joins import lookup_join
from titlemill.runtime.scratch import scratch_scope

THRESHOLD = 0.3
LEXICON_EXAMPLES = 20_000
CLASSIFIER_EXAMPLES = 100_000

_TRAINING_STEPS = 400
_LEARNING_RATE = 1.0
_L1_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with one entry in ``weights`` per feature of the voter ensemble ``panel``."""

    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        voters: Sequence[LexiconVoter | RegexVoter] = GENERAL_VOTERS,
        lexicon_examples: int = LEXICON_EXAMPLES,
        classifier_examples: int = CLASSIFIER_EXAMPLES,
    ) -> ToxicityModel:
        """Fit the model on a corpus and any available labels in ``labels_df`` (``doc_id``, ``toxic`` 0 or 1).

        Additional lexicons are mined from about ``lexicon_examples`` labeled documents. The label model uses the
        votes on all documents, and the classifier is fitted on a sample of about ``classifier_examples``.

        Label rows containing a null are ignored, and conflicting labels resolve to toxic. Without labels, only
        ``voters`` are used. A model fitted on an empty corpus classifies nothing as toxic.
        """
        configure_workers(docs_df.sparkSession)
        texts_df = docs_df.select(doc_id(), text_or_empty())
        with scratch_scope():
            valid_labels_df = labels_df.select(
                doc_id(), F.col("toxic").cast("boolean")
            ).dropna()
            valid_labels_df = materialize(
                valid_labels_df.groupBy("doc_id")
                .agg(F.max("toxic").alias("toxic"))
                .join(texts_df, "doc_id", "left_semi")
            )
            sample_df = broadcast_if_small(
                bounded_sample(
                    valid_labels_df,
                    F.col("doc_id"),
                    lexicon_examples,
                    valid_labels_df.count(),
                )
            )
            mined = mine_lexicons(
                materialize(
                    texts_df.join(sample_df, "doc_id")
                    .groupBy("text")
                    .agg(F.expr("max(toxic) toxic"))
                )
            )
            ensemble = VoterEnsemble((*voters, *mined.voters), mined.more_terms)

            features_df = materialize(
                lookup_join(
                    _features(texts_df, ensemble), valid_labels_df, "doc_id", "left"
                )
            )
            vote_patterns = _count_feature_sets(
                features_df,
                F.filter("features", lambda feature: feature < len(ensemble.voters)),
            )
            label_model = _fit_label_model(vote_patterns, ensemble, len(mined.voters))
            sample_df = bounded_sample(
                features_df,
                F.col("draw"),
                classifier_examples,
                int(vote_patterns.counts.sum()),
            )
            examples = _count_feature_sets(sample_df, F.col("features"))
        posterior = np.where(
            np.isnan(examples.known),
            label_model.posterior(examples.votes(ensemble)),
            examples.known,
        )
        return cls(
            ensemble,
            label_model,
            *_fit_classifier(examples, posterior, len(ensemble.feature_names)),
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for the full text of each row.

        Duplicate rows and null ids are kept. Null and empty texts score the same as a text with no matching features.
        """
        return docs_df.select(doc_id(), self._score_column(docs_df).alias("score"))

    def without_toxic(
        self, docs_df: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, keeping all columns."""
        return docs_df.filter(self._score_column(docs_df) < threshold)

    def _score_column(self, docs_df: DataFrame) -> Column:
        configure_workers(docs_df.sparkSession)

        def score(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), self.bias)
            for start, end in arrays.iter_chunk_bounds(texts):
                features, sizes = self.panel.features(texts[start:end])
                logits[start:end] += arrays.row_sums(self.weights[features], sizes)
            return pa.array(sigmoid(logits))

        return F.arrow_udf(score, "double")(text_or_empty())


@dataclass(frozen=True)
class _FeatureSetCounts:
    """Distinct feature sets as a ragged array, with their labels (NaN if unlabeled) and document counts."""

    features: np.ndarray
    sizes: np.ndarray
    known: np.ndarray
    counts: np.ndarray

    def votes(self, ensemble: VoterEnsemble) -> np.ndarray:
        votes = np.zeros((len(self.sizes), len(ensemble.voters)), bool)
        is_vote = self.features < len(ensemble.voters)
        votes[
            arrays.sizes_to_row_indices(self.sizes)[is_vote], self.features[is_vote]
        ] = True
        return votes


def _features(texts_df: DataFrame, ensemble: VoterEnsemble) -> DataFrame:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            features = arrays.to_list_array(*ensemble.features(chunk["text"]))
            yield chunk.drop_columns("text").append_column("features", features)

    hashed_df = texts_df.withColumn("draw", F.xxhash64("doc_id", "text"))
    return hashed_df.mapInArrow(
        extract_features, "doc_id bigint, draw bigint, features array<int>"
    )


def _count_feature_sets(
    features_df: DataFrame, features_col: Column
) -> _FeatureSetCounts:
    counts_df = features_df.groupBy(
        features_col.alias("features"), F.expr("double(toxic) AS known")
    ).count()
    table = counts_df.orderBy("features", "known").toArrow()
    feature_lists = table["features"].combine_chunks()
    columns = (
        feature_lists.flatten(),
        feature_lists.value_lengths(),
        table["known"],
        table["count"],
    )
    return _FeatureSetCounts(*(column.to_numpy() for column in columns))


def _fit_label_model(
    vote_patterns: _FeatureSetCounts, ensemble: VoterEnsemble, num_mined: int
) -> LabelModel:
    """Fit the label model, initializing a document as toxic if at least half the mined lexicons match it.

    If no lexicons were mined, a match from any lexicon is enough.
    """
    votes = vote_patterns.votes(ensemble)
    lexicon_votes = votes[
        :,
        np.array([isinstance(voter, LexiconVoter) for voter in ensemble.voters], bool),
    ]
    vote_score = (
        2 * lexicon_votes[:, -num_mined:].mean(axis=1)
        if num_mined
        else lexicon_votes.sum(axis=1)
    )
    return LabelModel.fit(
        votes,
        vote_patterns.counts,
        vote_patterns.known,
        0.1 + 0.8 * np.minimum(vote_score, 1),
    )


def _fit_classifier(
    examples: _FeatureSetCounts, targets: np.ndarray, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft targets with adaptive gradient descent. Weights are sparse and non-negative."""
    weights = np.zeros(num_features + 1)
    squared_grads = np.ones(num_features + 1)
    toxic_count = examples.counts @ targets
    total_count = examples.counts.sum()
    weights[-1] = np.log((toxic_count + 0.1) / (total_count - toxic_count + 1))
    for _ in range(_TRAINING_STEPS):
        logits = weights[-1] + arrays.row_sums(
            weights[examples.features], examples.sizes
        )
        errors = examples.counts * (sigmoid(logits) - targets)
        feature_grads = np.bincount(
            examples.features, errors.repeat(examples.sizes), num_features
        )
        grads = np.append(feature_grads + _L1_PENALTY, errors.sum())
        squared_grads = 0.95 * squared_grads + grads**2
        weights -= _LEARNING_RATE * grads / np.sqrt(squared_grads + 1)
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights[:-1], float(weights[-1])
