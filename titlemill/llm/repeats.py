"""Substring deduplication: find and remove repeated passages using fixed-block anchors.

Each document is split into non-overlapping *blocks* of half a window, so that every window contains a complete block.

1. **Index and probe.** Blocks are indexed by hash and probed with every rolling window of the same length.
   A block that matches anywhere other than its own position is a *hit*. A probe is four bytes and has no position.
2. **Extend.** Each hit is extended to every full window that contains it. Both copies of a repeated passage contain
   a hit, so matching extensions can be grouped by fingerprint. Grouping by fingerprint avoids pairwise comparison,
   so a passage with a million copies produces only a million records.
3. **Chain.** Confirmed extensions that overlap or are adjacent are merged into maximal spans.

Hashes are deduplicated within each text chunk before being sent to their bucket, so hot passages do not cause skew.
A hash collision in step 1 only adds work. Step 2 compares 96 bits, plus those implied by the bucket assignment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlemill.llm import arrays
from titlemill.llm.arrays import WordSpans, mix64, rolling_hashes, run_start_mask
from titlemill.llm.corpus import (
    ROW_KEY_COLUMNS,
    doc_id,
    configure_workers,
    row_key,
    shuffle_partitions,
    stashed,
    text_or_empty,
    to_keyed_rows,
)
from titlemill.llm.grouping import PACKED_BUCKET_SCHEMA, pack_buckets, unpack_buckets

WINDOW = 35
RECORDS_PER_BUCKET = 500_000

_PROBES_PER_RECORD = 4
_BYTES_PER_WORD = 5

# ``place`` is a document's row key and a word position. ``settled`` marks records already duplicated within their chunk.
_LOCATION_DTYPE = np.dtype([("key", "<i8"), ("variant", "<i4"), ("position", "<i4")])
_ANCHOR_DTYPE = np.dtype(
    [("place", _LOCATION_DTYPE), ("settled", "?"), ("hash", "<u4")]
)
_EXTENSION_DTYPE = np.dtype(
    [("place", _LOCATION_DTYPE), ("settled", "?"), ("hash", "<u8"), ("check", "<u4")]
)


def find_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find the maximal spans covered by sequences of ``window`` words that occur more than once.

    Returns ``doc_id``, ``start`` and ``end`` as zero-based word offsets, with ``end`` exclusive. Repeats within the
    same document count. Words are split on ASCII whitespace and compared without normalization.

    Each row is treated as a separate document, so every window of a duplicate row is a repeat, and rows with a shared
    or null id are evaluated separately. Texts that are null, empty or shorter than the window have no spans. Long texts
    are not truncated.
    """
    return _with_spans(docs.select(doc_id(), "text"), window).select(
        "row.doc_id", F.inline("spans")
    )


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each row's text.

    Returns ``doc_id``, ``text``, ``n_words`` and ``n_removed`` for every row. All copies of a repeated span are removed
    along with their trailing whitespace, and all other bytes are preserved. Null text is treated as empty.
    """
    cleaned = _with_spans(docs.select(doc_id(), "text"), window).select(
        "row.doc_id", _remove_spans_column().alias("cut")
    )
    return cleaned.select("doc_id", "cut.*")


def deduplicate_substrings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return ``docs`` with texts cleaned as in ``remove_repeated_spans``, dropping rows whose words are all removed.

    Texts with no repeated spans are unchanged, including null and empty ones.
    """
    cleaned = _with_spans(docs, window).select(
        "row", F.inline(F.array(_remove_spans_column()))
    )
    retained = cleaned.filter("n_removed = 0 OR n_removed < n_words")
    text = F.expr("IF(n_removed = 0, row.text, text)")
    return retained.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_spans(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word")
    configure_workers(docs.sparkSession)
    return _join_positions(
        to_keyed_rows(docs),
        _find_spans(docs.select(*row_key(), text_or_empty()), window),
        "left",
    )


def _join_positions(texts: DataFrame, positions: DataFrame, how: str) -> DataFrame:
    """Join position lists to texts on the row key, using a sort-merge join.

    The lists grow with the corpus and compress so well that Spark could wrongly broadcast them based on file size.
    """
    return texts.join(positions.hint("merge"), ROW_KEY_COLUMNS, how)


@stashed
def _find_spans(texts: DataFrame, window: int) -> DataFrame:
    hits = _find_hits(texts, window)
    max_extensions = (hits.agg(F.sum(F.size("hits"))).first()[0] or 0) * (
        window // 2 + 1
    )
    search = _RepeatSearch(window, _bucket_count(texts, max_extensions))
    extended = _join_positions(texts, hits, "inner").mapInArrow(
        search.extend, PACKED_BUCKET_SCHEMA
    )
    confirmed = extended.groupBy("bucket").applyInArrow(
        lambda rows: search.confirm(rows), PACKED_BUCKET_SCHEMA
    )
    spans_schema = "key bigint, variant int, spans array<struct<start: int, end: int>>"
    return confirmed.groupBy("bucket").applyInArrow(
        lambda rows: search.chain(rows), spans_schema
    )


@stashed
def _find_hits(texts: DataFrame, window: int) -> DataFrame:
    """Find documents containing a block that occurs elsewhere, with those blocks' start positions in ``hits``."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    search = _RepeatSearch(
        window,
        _bucket_count(texts, total_bytes // (_BYTES_PER_WORD * _PROBES_PER_RECORD)),
    )
    indexed = texts.mapInArrow(
        search.index, f"{PACKED_BUCKET_SCHEMA}, are_anchors boolean"
    )
    hits = indexed.groupBy("bucket").applyInArrow(
        _probe_bucket, "key bigint, variant int, position int"
    )
    return hits.groupBy(*ROW_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("position")).alias("hits")
    )


def _bucket_count(texts: DataFrame, num_records: int) -> int:
    return max(
        2 * shuffle_partitions(texts.sparkSession),
        math.ceil(num_records / RECORDS_PER_BUCKET),
    )


@dataclass(frozen=True)
class _RepeatSearch:
    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def index(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition every block (anchor) and every distinct rolling window of the same length (probe) by hash."""
        for chunk in arrays.iter_text_chunks(batches):
            words = WordSpans.of(chunk["text"])
            window_hashes = rolling_hashes(words.hashes(), self.block)
            probes = np.sort(
                window_hashes[
                    arrays.concat_ranges(
                        words.firsts, np.maximum(words.counts - self.block + 1, 0)
                    )
                ]
            )
            is_first = run_start_mask(probes)
            block_counts = words.counts // self.block
            doc_idx = arrays.sizes_to_row_indices(block_counts)
            positions = arrays.concat_ranges(0, block_counts) * self.block
            hashes = window_hashes[words.firsts[doc_idx] + positions]
            anchors = _build_records(_ANCHOR_DTYPE, chunk, doc_idx, positions)
            anchors["hash"], anchors["settled"] = (
                hashes,
                arrays.find_sorted(probes[~is_first], hashes) >= 0,
            )
            probes = probes[is_first]
            for are_anchors, rows in (
                (
                    True,
                    pack_buckets(
                        anchors, self._route(hashes, anywhere=anchors["settled"])
                    ),
                ),
                (False, pack_buckets(probes.astype("<u4"), self._route(probes))),
            ):
                yield rows.append_column(
                    "are_anchors", pa.repeat(are_anchors, len(rows))
                )

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit every full window that contains a hit, partitioned by fingerprint."""
        for chunk in arrays.iter_text_chunks(batches):
            words = WordSpans.of(chunk["text"])
            hits = chunk["hits"].flatten().to_numpy()
            hit_doc_idx = arrays.sizes_to_row_indices(
                chunk["hits"].value_lengths().to_numpy()
            )
            min_start = words.firsts[hit_doc_idx] + np.maximum(
                hits + self.block - self.window, 0
            )
            max_start = words.firsts[hit_doc_idx] + np.minimum(
                hits, words.counts[hit_doc_idx] - self.window
            )
            starts = arrays.concat_ranges(
                min_start, np.maximum(max_start - min_start + 1, 0)
            )
            starts = starts[run_start_mask(starts)]
            doc_idx = arrays.sizes_to_row_indices(words.counts)[starts]
            hashes = words.hashes()
            check_hashes = rolling_hashes(mix64(~hashes), self.window)[starts]
            records = _build_records(
                _EXTENSION_DTYPE, chunk, doc_idx, starts - words.firsts[doc_idx]
            )
            records["hash"], records["check"] = (
                rolling_hashes(hashes, self.window)[starts],
                check_hashes,
            )
            records["settled"], is_first = _flag_duplicates(
                records["hash"], check_hashes
            )
            yield pack_buckets(records, self._route(check_hashes, anywhere=~is_first))

    def confirm(self, rows: pa.Table) -> pa.Table:
        """Keep the extensions that occur more than once and repartition them by document."""
        records = unpack_buckets(rows, _EXTENSION_DTYPE)
        locations = records["place"][
            records["settled"] | _flag_duplicates(records["hash"], records["check"])[0]
        ]
        doc_hashes = mix64(
            locations["key"].astype(np.uint64) * arrays.GOLDEN_GAMMA
            + locations["variant"].astype(np.uint64)
        )
        return pa.table(pack_buckets(locations, self._route(doc_hashes)))

    def chain(self, rows: pa.Table) -> pa.Table:
        """Merge each document's confirmed windows into maximal spans."""
        locations = unpack_buckets(rows, _LOCATION_DTYPE)
        locations = locations[
            np.lexsort((locations["position"], locations["variant"], locations["key"]))
        ]
        is_doc_start = run_start_mask(locations["key"], locations["variant"])
        is_span_start = is_doc_start | (
            np.diff(locations["position"], prepend=0) > self.window
        )
        bounds = (
            locations["position"][is_span_start],
            locations["position"][np.roll(is_span_start, -1)] + self.window,
        )
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        span_counts = np.bincount(np.cumsum(is_doc_start[is_span_start]) - 1)
        return pa.table(
            {name: locations[name][is_doc_start] for name in ROW_KEY_COLUMNS}
            | {"spans": arrays.to_list_array(spans, span_counts)}
        )

    def _route(
        self, hashes: np.ndarray, anywhere: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each hash to a bucket using its upper 32 bits.

        Records flagged in ``anywhere`` need not be co-located with their duplicates, so they are salted to avoid skew.
        """
        upper_bits = (hashes >> 32).astype(np.uint32)
        if anywhere is not None:
            upper_bits[anywhere] += np.flatnonzero(anywhere).astype(np.uint32)
        return upper_bits % self.buckets


def _probe_bucket(rows: pa.Table) -> pa.Table:
    """Return the locations of the hits in a bucket.

    Every block matches its own probe, so a block that is not already ``settled`` needs a probe from a second chunk.
    """
    are_anchors = rows["are_anchors"].to_numpy()
    anchors = unpack_buckets(rows.filter(are_anchors), _ANCHOR_DTYPE)
    probes = np.sort(unpack_buckets(rows.filter(~are_anchors), "<u4"))
    locations = anchors["place"][
        anchors["settled"]
        | (arrays.find_sorted(probes[~run_start_mask(probes)], anchors["hash"]) >= 0)
    ]
    return pa.table(
        {name: np.ascontiguousarray(locations[name]) for name in _LOCATION_DTYPE.names}
    )


def _build_records(
    dtype: np.dtype, chunk: pa.RecordBatch, doc_idx: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    records = np.empty(len(doc_idx), dtype)
    for name in ROW_KEY_COLUMNS:
        records["place"][name] = chunk[name].to_numpy()[doc_idx]
    records["place"]["position"] = positions
    return records


def _flag_duplicates(
    hashes: np.ndarray, check_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each fingerprint is duplicated, and whether this is its first occurrence."""
    order = np.lexsort((check_hashes, hashes))
    is_run_start = run_start_mask(hashes[order], check_hashes[order])
    is_duplicate = np.empty_like(is_run_start)
    is_first = np.empty_like(is_run_start)
    is_duplicate[order], is_first[order] = (
        ~(is_run_start & np.roll(is_run_start, -1)),
        is_run_start,
    )
    return is_duplicate, is_first


def _remove_spans_column() -> Column:
    remove_spans_udf = F.arrow_udf(
        _remove_spans_from_texts, "text string, n_words bigint, n_removed bigint"
    )
    return remove_spans_udf(
        F.expr("coalesce(string(row.text), '')"), F.expr("coalesce(spans, array())")
    )


def _remove_spans_from_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = WordSpans.of(texts)
    span_counts = spans.value_lengths().to_numpy()
    doc_idx, (start, end) = arrays.sizes_to_row_indices(span_counts), (
        field.to_numpy() for field in spans.flatten().flatten()
    )
    first_word = words.firsts[doc_idx]
    byte_start = words.starts[first_word + start]
    next_word_start = words.starts.take(first_word + end, mode="clip")
    byte_end = np.where(
        end < words.counts[doc_idx], next_word_start, words.text_offsets[doc_idx + 1]
    )
    run_lengths = np.diff(
        np.column_stack((byte_start, byte_end)).ravel(),
        prepend=0,
        append=len(words.content),
    )
    retained_bytes = words.content[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    cleaned_texts = arrays.to_binary_array(
        retained_bytes,
        np.diff(words.text_offsets)
        - arrays.row_sums(byte_end - byte_start, span_counts),
    )
    removed_counts = arrays.row_sums((end - start).astype(np.int64), span_counts)
    return pa.StructArray.from_arrays(
        [cleaned_texts.view(pa.string()), words.counts, removed_counts],
        ["text", "n_words", "n_removed"],
    )
