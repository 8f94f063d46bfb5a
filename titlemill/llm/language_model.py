"""Score documents with a log-bilinear language model trained on a whole corpus.

A text is tokenized by splitting on ASCII whitespace, lowercasing A to Z, and appending an end-of-sequence (EOS) token.

The network predicts *symbols*: EOS, every word frequent enough to learn from, and a few hundred *suffix buckets* that
group the rarer words by a hash of their last two bytes. A rare word's probability is that of its bucket, times its
share of the bucket by exact corpus counts. Every word in the corpus therefore has its own probability, and the table
of rare word counts stays distributed.

Training sees every token once. Each of a few passes covers one shard of the documents: every task trains on its own
partition, and the results are averaged. A task's output depends only on its rows, so a failed task is safe to retry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.llm import arrays
from titlemill.llm.corpus import (
    doc_id,
    configure_workers,
    shuffle_partitions,
    materialize,
    stashed,
    text_or_empty,
)
from titlemill.llm.log_bilinear import LogBilinear, NoiseContrastiveTrainer
from titlemill.operators.joins import lookup_join
from titlemill.runtime.scratch import scratch_scope

PSEUDO_COUNT = 0.1

_SUFFIX_BUCKETS = 251
_COUNT_CHUNK_BYTES = 8 << 20
_TOKENS_PER_TRAINER = 250_000
_HASHED_WORDS = 1_000_000
_PARAMETER_BLOCK_ROWS = 4096
_DELTA_SCHEMA = "stretch bigint, tokens bigint, moved binary, steps binary"
_PARTIAL_SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, rare array<string>"


@dataclass(frozen=True)
class ModelConfig:
    """Model settings. Words seen at least ``min_count`` times get their own symbol, so the network grows with the corpus.

    The counts of those words are broadcast, along with those of rarer words up to ``broadcast_words`` in total. All
    other counts are looked up with a join. To bound the network size, set ``shortlist`` to limit how many of the
    ``broadcast_words`` get their own symbol.
    """

    context: int = 3
    dimensions: int = 15
    shortlist: int | None = None
    min_count: int = 5
    passes: int = 3
    broadcast_words: int = 250_000


@dataclass(frozen=True)
class TokenBatch:
    """Tokenized texts, stored as a ragged array of token ids (``numbers``) into ``words``. Id ``len(words)`` is EOS.

    ``symbols`` and ``counts`` are indexed by token id. Out-of-vocabulary words have a count of 0.
    """

    words: pa.Array
    numbers: np.ndarray
    sizes: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray

    def examples(self, context_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's history (most recent first, EOS-padded at the start of a text) and target symbol."""
        targets = self.symbols[self.numbers]
        text_starts = arrays.sizes_to_offsets(self.sizes)[:-1]
        columns = [targets]
        for _ in range(context_size):
            columns.append(np.roll(columns[-1], 1))
            columns[-1][text_starts] = self.symbols[-1]
        return np.column_stack(columns[1:]), targets


@dataclass(frozen=True)
class Vocabulary:
    """The frequent ``words`` and their ``counts``.

    ``symbol_of`` holds the symbol ids of the shortlisted words, the suffix buckets and EOS, in that order.
    """

    words: pa.Array
    counts: np.ndarray
    ends: int
    symbol_of: np.ndarray
    symbol_counts: np.ndarray

    def read(self, texts: pa.Array) -> TokenBatch:
        words, token_ids, sizes = arrays.dictionary_encode_words(pc.ascii_lower(texts))
        # Build the hash table on the chunk's words and probe it with the vocabulary, which is the larger side.
        chunk_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        ranks = np.full(len(words), len(self.words))
        ranks[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(chunk_indices >= 0)
        shortlist_size = len(self.symbol_of) - _SUFFIX_BUCKETS - 1
        symbols = self.symbol_of[
            np.append(
                np.where(
                    ranks < shortlist_size,
                    ranks,
                    shortlist_size + _hash_suffixes(words),
                ),
                -1,
            )
        ]
        counts = np.append(np.append(self.counts, 0)[ranks], self.ends)
        return TokenBatch(
            words,
            np.insert(token_ids, np.cumsum(sizes), len(words)),
            sizes + 1,
            symbols,
            counts,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``rare_counts`` holds each out-of-vocabulary ``word`` of the corpus with its count ``n``."""

    vocabulary: Vocabulary
    network: LogBilinear
    rare_counts: DataFrame
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def fit(cls, docs: DataFrame, config: ModelConfig = ModelConfig()) -> LanguageModel:
        """Count words and train on the full ``text`` of every row.

        Null texts are treated as empty. An empty DataFrame yields an untrained model.
        """
        configure_workers(docs.sparkSession)
        texts = docs.select(doc_id(), text_or_empty())
        partial_counts = texts.select("text").mapInArrow(
            _count_words, "word string, ending int, n bigint"
        )
        counts = materialize(
            partial_counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))
        )
        count_bin = F.expr("floor(8 * log2(n))")
        aggregations = F.count("*").alias("words"), F.sum("n").alias("tokens")
        histogram = (
            counts.groupBy("ending", count_bin.alias("level"))
            .agg(*aggregations)
            .toArrow()
        )
        suffix_buckets, bins, word_totals, token_totals = (
            column.to_numpy() for column in histogram.columns
        )

        words_at_or_above_bin = np.cumsum(np.bincount(bins, word_totals)[::-1])[::-1]
        is_frequent = count_bin >= int(
            (words_at_or_above_bin > config.broadcast_words).sum()
        )
        if config.shortlist is None:
            is_frequent |= F.col("n") >= config.min_count
        frequent_words = (
            counts.filter(is_frequent)
            .toArrow()
            .sort_by([("n", "descending"), ("word", "ascending")])
        )
        suffix_counts = np.bincount(
            suffix_buckets, token_totals + PSEUDO_COUNT * word_totals, _SUFFIX_BUCKETS
        )
        vocabulary = _build_vocabulary(
            frequent_words, suffix_counts, texts.count(), config
        )
        train_tokens = int(token_totals.sum()) + vocabulary.ends
        network = _train(texts, vocabulary, config, train_tokens)
        return cls(
            vocabulary,
            network,
            counts.filter(~is_frequent),
            train_tokens,
            int(word_totals.sum()) + (train_tokens > 0),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for every row.

        ``score`` is the model's log10 probability of the whole text. ``base_score`` is the unigram baseline,
        smoothed by ``PSEUDO_COUNT`` and with one slot for unknown words. A null or empty text is scored as a single
        EOS token. Ids may be null or duplicated.
        """
        return _score_documents(docs, self)


@stashed
def _score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score out-of-vocabulary words as unknown, then correct the scores for those found in ``rare_counts``."""
    configure_workers(docs.sparkSession)
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.network)
    )
    smoothed_total = model.train_tokens + PSEUDO_COUNT * (model.distinct_tokens + 1)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            yield _score_chunk(chunk, *model_broadcast.value, smoothed_total)

    partial_scores = docs.select(doc_id(), text_or_empty()).mapInArrow(
        score_partition, _PARTIAL_SCORE_SCHEMA
    )
    partial_scores = materialize(
        partial_scores.withColumn("row_no", F.monotonically_increasing_id())
    )
    model_broadcast.destroy()
    # If each partition's words fit in memory, a shuffle hash join avoids sorting all their occurrences.
    fits_in_memory = model.distinct_tokens <= _HASHED_WORDS * shuffle_partitions(
        docs.sparkSession
    )
    rare_counts = (
        model.rare_counts.hint("shuffle_hash") if fits_in_memory else model.rare_counts
    )
    matches = lookup_join(
        partial_scores.select("row_no", F.explode("rare").alias("word")),
        rare_counts,
        "word",
    )
    correction = F.sum(F.log10(F.col("n") / PSEUDO_COUNT + 1)).alias("gain")
    return partial_scores.join(
        matches.groupBy("row_no").agg(correction, F.count("*").alias("found")),
        "row_no",
        "left",
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + nvl(found, 0) AS n_known",
        "base_score + nvl(gain, 0) AS base_score",
        "score + nvl(gain, 0) AS score",
    )


def _score_chunk(
    chunk: pa.RecordBatch,
    vocabulary: Vocabulary,
    network: LogBilinear,
    smoothed_total: float,
) -> pa.RecordBatch:
    tokens = vocabulary.read(chunk["text"])

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return arrays.row_sums(word_values[tokens.numbers], tokens.sizes)

    smoothed_counts = tokens.counts + PSEUDO_COUNT
    symbol_log_probs = arrays.row_sums(
        network.log_probabilities(*tokens.examples(network.context)), tokens.sizes
    )
    is_rare = np.append(tokens.counts[:-1] == 0, False)
    rare_words = tokens.words.take(tokens.numbers[is_rare[tokens.numbers]])
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": tokens.sizes,
            "n_known": sum_per_text(np.sign(tokens.counts)),
            "base_score": sum_per_text(np.log10(smoothed_counts / smoothed_total)),
            "score": symbol_log_probs / np.log(10)
            + sum_per_text(
                np.log10(smoothed_counts / vocabulary.symbol_counts[tokens.symbols])
            ),
            "rare": arrays.to_list_array(
                rare_words, sum_per_text(is_rare.astype(np.int64))
            ),
        }
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_text_chunks(batches, _COUNT_CHUNK_BYTES):
        words, token_ids, _ = arrays.dictionary_encode_words(
            pc.ascii_lower(chunk["text"])
        )
        yield pa.record_batch(
            {
                "word": words,
                "ending": _hash_suffixes(words),
                "n": np.bincount(token_ids),
            }
        )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    word_bytes, lengths = arrays.to_ragged(words, np.uint8)
    end_offsets = np.cumsum(lengths)
    return (
        word_bytes[end_offsets - np.minimum(lengths, 2)].astype(np.int32) * 31
        + word_bytes[end_offsets - 1]
    ) % _SUFFIX_BUCKETS


def _build_vocabulary(
    frequent_words: pa.Table,
    suffix_counts: np.ndarray,
    eos_count: int,
    config: ModelConfig,
) -> Vocabulary:
    """Build the vocabulary, assigning symbol ids in descending order of count.

    A suffix bucket's count covers its words outside the shortlist, plus one unknown word.
    """
    counts = frequent_words["n"].to_numpy()
    shortlist_counts = (
        counts[counts >= config.min_count][: config.shortlist] + PSEUDO_COUNT
    )
    residual_counts = suffix_counts - np.bincount(
        frequent_words["ending"].to_numpy()[: len(shortlist_counts)],
        shortlist_counts,
        _SUFFIX_BUCKETS,
    )
    smoothed_counts = np.concatenate(
        (
            shortlist_counts,
            np.maximum(residual_counts, 0) + PSEUDO_COUNT,
            [eos_count + PSEUDO_COUNT],
        )
    ).round(1)
    order = np.argsort(-smoothed_counts, kind="stable")
    symbol_ids = order.argsort().astype(np.int32)
    return Vocabulary(
        frequent_words["word"].combine_chunks(),
        counts,
        eos_count,
        symbol_ids,
        smoothed_counts[order],
    )


def _train(
    texts: DataFrame, vocabulary: Vocabulary, config: ModelConfig, num_tokens: int
) -> LogBilinear:
    network = LogBilinear.untrained(
        vocabulary.symbol_counts, config.context, config.dimensions
    )
    vocabulary_broadcast = texts.sparkSession.sparkContext.broadcast(vocabulary)
    # Limit parallelism: averaging many short training runs learns less than averaging a few long ones.
    num_trainers = max(1, math.ceil(num_tokens / config.passes / _TOKENS_PER_TRAINER))
    for epoch in range(config.passes):
        shard = texts.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(config.passes)) == epoch
        )
        _train_epoch(
            shard.select("text").coalesce(num_trainers),
            vocabulary_broadcast,
            network,
            epoch,
        )
    vocabulary_broadcast.unpersist()
    return network


def _train_epoch(
    texts: DataFrame, vocabulary_broadcast: Broadcast, network: LogBilinear, epoch: int
) -> None:
    """Train one model per partition and update ``network`` in place to their average, weighted by token count."""
    network_broadcast = texts.sparkSession.sparkContext.broadcast(network)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = NoiseContrastiveTrainer(
            network_broadcast.value, [epoch, TaskContext.get().partitionId()]
        )
        num_tokens = 0
        for chunk in arrays.iter_text_chunks(batches):
            histories, symbols = vocabulary_broadcast.value.read(
                chunk["text"]
            ).examples(network_broadcast.value.context)
            trainer.learn(histories, symbols)
            num_tokens += len(symbols)
        if num_tokens:
            yield from _parameter_deltas(
                trainer, len(network_broadcast.value.parameters), num_tokens
            )

    width = network.parameters.shape[1]
    deltas = texts.mapInArrow(train_partition, _DELTA_SCHEMA).repartition("stretch")
    with scratch_scope():
        mean_deltas = materialize(
            deltas.mapInArrow(
                lambda batches: _average_deltas(batches, width),
                "stretch bigint, steps binary",
            )
        )
        network_broadcast.destroy()
        for block_start, delta_bytes in mean_deltas.toLocalIterator():
            network.parameters[
                block_start : block_start + _PARAMETER_BLOCK_ROWS
            ] += np.frombuffer(delta_bytes, np.float32).reshape(-1, width)


def _parameter_deltas(
    trainer: NoiseContrastiveTrainer, num_rows: int, num_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield one ``_DELTA_SCHEMA`` record per parameter block.

    A task sees only part of a large vocabulary, so it sends only the parameter rows that it updated.
    """
    for block_start in range(0, num_rows, _PARAMETER_BLOCK_ROWS):
        updated_mask, deltas = trainer.changes(
            slice(block_start, block_start + _PARAMETER_BLOCK_ROWS)
        )
        yield pa.record_batch(
            {
                "stretch": [block_start],
                "tokens": [num_tokens],
                "moved": [updated_mask.tobytes()],
                "steps": [deltas.tobytes()],
            }
        )


def _average_deltas(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    sums, weights = {}, {}
    for batch in batches:
        for block_start, num_tokens, updated_mask, deltas in zip(
            *batch.to_pydict().values(), strict=True
        ):
            if block_start not in sums:
                sums[block_start], weights[block_start] = (
                    np.zeros((len(updated_mask), width)),
                    0,
                )
            sums[block_start][
                np.frombuffer(updated_mask, bool)
            ] += num_tokens * np.frombuffer(deltas, np.float32).reshape(-1, width)
            weights[block_start] += num_tokens
    for block_start, deltas in sums.items():
        yield pa.record_batch(
            {
                "stretch": [block_start],
                "steps": [np.float32(deltas / weights[block_start]).tobytes()],
            }
        )
