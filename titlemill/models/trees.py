"""Train a single full-depth regression tree on data that fits in one task's memory."""

from __future__ import annotations

from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

# Gains within this relative tolerance are tied. Ties are broken randomly to avoid bias from feature order.
_TIE_TOLERANCE = 1e-9

# A split is unambiguous if it leads by this fraction of the total absolute error, well above any rounding error.
_CLEAR_LEAD = 1e-10

# Up to this ratio of key range to input keys, a dense scan is faster than sorting.
_DENSE_SPAN_FACTOR = 3

# Above this ratio of key range to rows, a node only considers the ranks present in its parent.
_INHERITED_SPAN = 1

# Number of levels to traverse during prediction before filtering out points that have reached a leaf.
_STEPS = 4

# Prediction batch size, chosen to fit in the CPU cache.
_BLOCK_POINTS = 32_768


class _TreeLevel(NamedTuple):
    """One tree level: its node ``means``, and the ``features`` and ``thresholds`` of the nodes in ``split``."""

    means: np.ndarray
    split: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray


class _SplitCandidates(NamedTuple):
    """A feature's candidate splits: nodes (``owners``), cumulative ``sums`` and indices (``places``) into ``ranks``."""

    owners: np.ndarray
    sums: np.ndarray
    places: np.ndarray
    ranks: np.ndarray


@dataclass(frozen=True)
class _ActiveNodes:
    """A level's active nodes, with their ``sizes`` and their ``parents`` among the previous level's active nodes.

    Each entry in ``rows`` has a node id (``owners``), a term, and an index in the previous level's rows (``sources``).
    """

    sizes: np.ndarray
    parents: np.ndarray
    rows: np.ndarray
    owners: np.ndarray
    terms: np.ndarray
    sources: np.ndarray

    @cached_property
    def narrow_owners(self) -> np.ndarray:
        return self.owners.astype(np.min_scalar_type(len(self.sizes)))

    @cached_property
    def totals(self) -> np.ndarray:
        return _sum_dense(self.owners, len(self.sizes), self.terms)[1]


class _FeatureBins:
    """Tracks one feature's histogram bins across tree levels. A bin groups a node's rows that share a rank.

    Near the root, each node has a slot for every rank. Deeper nodes only have slots for their parent's bins, which are
    already sorted. The cost per row is therefore independent of the node count, and no re-sorting is needed.
    """

    def __init__(self, ranks: np.ndarray, bits: int):
        self._row_ranks = ranks
        self._taken = ranks
        self._bits = bits
        self._row_bins = self._bin_ranks = self._bounds = None

    def descend(self, nodes: _ActiveNodes) -> _SplitCandidates:
        """Advance one level and return its candidate splits, one between each pair of adjacent bins in a node."""
        if self._row_bins is None:
            span = len(nodes.sizes) << self._bits
            first_slots = np.left_shift(
                nodes.narrow_owners, self._bits, dtype=np.min_scalar_type(span)
            )
            slots = (first_slots | self._ranks_of(nodes.rows)).astype(np.int64)
            used_slots, sums = _sum_by(slots, span, nodes.terms)
            node_ids = used_slots >> self._bits
            ranks = used_slots & (1 << self._bits) - 1
        else:
            ends = self._bounds[1:].take(nodes.parents)
            widths = ends - self._bounds.take(nodes.parents)
            offsets = widths.cumsum() - ends
            span = widths.sum()
            slots = self._row_bins.take(nodes.sources)
            slots += offsets.take(nodes.owners)
            used_slots, sums = _sum_dense(slots, span, nodes.terms)
            node_ids = np.arange(len(widths)).repeat(widths).take(used_slots)
            ranks = self._bin_ranks.take(used_slots - offsets.take(node_ids))
        is_boundary = np.ones(len(used_slots) + 1, bool)
        np.not_equal(node_ids[1:], node_ids[:-1], out=is_boundary[1:-1])
        if self._row_bins is not None or span > _INHERITED_SPAN * len(slots):
            bins = np.empty(span, np.int64)
            bins[used_slots] = np.arange(len(used_slots))
            self._row_bins, self._bin_ranks, self._bounds = (
                bins.take(slots),
                ranks,
                is_boundary.nonzero()[0],
            )
        positions = (~is_boundary[1:-1]).nonzero()[0]
        return _SplitCandidates(
            node_ids.take(positions),
            sums.cumsum(out=sums).take(positions),
            positions,
            ranks,
        )

    def _ranks_of(self, rows: np.ndarray) -> np.ndarray:
        """Return cached ranks for ``rows``. Rows are never added or reordered, so equal length implies equal rows."""
        if len(rows) < len(self._taken):
            self._taken = self._row_ranks.take(rows)
        return self._taken


class _TwoBins(_FeatureBins):
    """Tracks a binary feature. It soon becomes constant in most nodes, whose rows can then skip aggregation."""

    _is_mixed: np.ndarray | None = None

    def descend(self, nodes: _ActiveNodes) -> _SplitCandidates:
        sums = np.zeros(2 * len(nodes.sizes), complex)
        was_mixed = (
            None if self._is_mixed is None else self._is_mixed.take(nodes.parents)
        )
        if was_mixed is None or 3 * (nodes.sizes * was_mixed).sum() > nodes.sizes.sum():
            node_ids = nodes.narrow_owners
            ranks = self._ranks_of(nodes.rows)
            terms = nodes.terms
        else:
            np.multiply(nodes.totals, ~was_mixed, out=sums[::2])
            indices = was_mixed.take(nodes.owners).nonzero()[0]
            node_ids, rows, terms = (
                column.take(indices)
                for column in (nodes.narrow_owners, nodes.rows, nodes.terms)
            )
            ranks = self._row_ranks.take(rows)
        slots = np.left_shift(node_ids, 1, dtype=np.min_scalar_type(len(sums))) | ranks
        np.add.at(sums, slots.astype(np.int64), terms)
        self._is_mixed = sums.real[::2] * sums.real[1::2] > 0
        mixed = self._is_mixed.nonzero()[0]
        return _SplitCandidates(
            mixed,
            sums.cumsum(out=sums).take(mixed << 1),
            np.zeros_like(mixed),
            np.arange(2),
        )


class TreeBuilder:
    """Grows regression trees level by level from features ``x[feature, row]`` and labels ``y``.

    Every feature is evaluated at every node, with candidate thresholds at the midpoints between adjacent values.

    A row may represent a large group of ``counts`` rows with identical features, whose labels have mean ``y`` and
    standard deviation ``stddevs``. The resampled mean of such a group is drawn from its normal approximation.
    """

    def __init__(
        self,
        x: np.ndarray,
        y: np.ndarray,
        counts: np.ndarray,
        stddevs: np.ndarray,
        min_leaf_rows: int,
    ):
        self._y = y
        self._counts = counts
        self._spreads = stddevs
        self._min_leaf_rows = min_leaf_rows
        distinct, ranks = zip(*(np.unique(values, return_inverse=True) for values in x))
        sizes = [len(values) for values in distinct]
        self._bits = {
            feature: (size - 1).bit_length()
            for feature, size in enumerate(sizes)
            if size > 1
        }
        self._values = np.concatenate(distinct)
        self._firsts = np.cumsum(sizes) - sizes
        self._features = np.arange(len(sizes)).repeat(sizes)
        self._ranks = np.stack(ranks).astype(np.min_scalar_type(max(sizes)))

    def grow(
        self, points: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit a tree on a bootstrap sample and return its predictions for ``points`` and the gain per feature."""
        rows, weights, y = self._resample(rng)
        levels, gains, nodes = self._clear_levels(rows, weights, y.take(rows), rng)
        # Sort rows by node to improve cache locality during aggregation.
        num_nodes = 1 << len(levels)
        order = nodes.astype(np.min_scalar_type(num_nodes)).argsort(kind="stable")
        nodes, rows, weights = (
            nodes.take(order),
            rows.take(order),
            weights.take(order).astype(float),
        )
        ranks, labels, rows = (
            self._ranks.take(rows, axis=1),
            y.take(rows),
            np.arange(len(rows)),
        )
        bins = {
            i: (_FeatureBins if bits > 1 else _TwoBins)(ranks[i], bits)
            for i, bits in self._bits.items()
        }
        parents = np.arange(num_nodes)
        while num_nodes:
            # Centre each node on one of its own labels, so pure nodes have no rounding noise to split on.
            means = np.zeros(num_nodes + 2)
            means[nodes] = labels

            # Single-row nodes cannot split. Renumber the remaining nodes to keep their keys dense.
            is_active = np.bincount(nodes, minlength=len(means)) > 1
            is_active[num_nodes:] = False
            active_ids, sources = (
                is_active.nonzero()[0],
                is_active.take(nodes).nonzero()[0],
            )
            if len(sources) < len(rows):
                nodes, rows, weights, labels = (
                    column.take(sources) for column in (nodes, rows, weights, labels)
                )
                nodes = (is_active.cumsum() - 1).take(nodes)
            residuals = labels - means.take(active_ids).take(nodes)
            terms = np.empty(len(nodes), complex)
            terms.real = weights
            np.multiply(weights, residuals, out=terms.imag)
            _, totals = _sum_dense(nodes, len(active_ids), terms)
            mean_residuals = totals.imag / totals.real
            means[active_ids] += mean_residuals
            residuals -= mean_residuals.take(nodes)
            np.multiply(weights, residuals, out=terms.imag)

            active = _ActiveNodes(
                totals.real.copy(),
                parents.take(active_ids >> 1),
                rows,
                nodes,
                terms,
                sources,
            )
            gain, feature, lower, upper = self._best_splits(
                active, bins, self._lucks(rng, num_nodes, active_ids, bins)
            )
            gains += np.bincount(feature, gain, len(gains))

            parents = np.flatnonzero(gain > 0)
            is_right = ranks.take(
                (feature * ranks.shape[1]).take(nodes) + rows
            ) > lower.take(nodes)
            split, feature, lower, upper = (
                column.take(parents) for column in (active_ids, feature, lower, upper)
            )
            levels.append(
                _TreeLevel(
                    means[:num_nodes],
                    split,
                    feature,
                    self._thresholds(feature, lower, upper),
                )
            )
            # Route the rows of unsplit nodes to two trailing sentinel nodes, which are never active.
            num_nodes = 2 * len(parents)
            left_children = np.full(len(active_ids), num_nodes)
            left_children[parents] = np.arange(0, num_nodes, 2)
            nodes = left_children.take(nodes) + is_right
        return _predict(levels, points), gains

    def _resample(
        self, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Draw a bootstrap sample and return the sampled row indices, their draw counts and labels for all rows."""
        sample_size = self._counts.sum()
        if sample_size == len(self._y):
            draw_counts = np.bincount(rng.integers(sample_size, size=sample_size))
            y = self._y
        else:
            draw_counts = rng.multinomial(sample_size, self._counts / sample_size)
            y = rng.normal(self._y, self._spreads / np.sqrt(np.maximum(draw_counts, 1)))
        rows = np.flatnonzero(draw_counts > 0)
        return rows, draw_counts.take(rows), y

    def _lucks(
        self,
        rng: np.random.Generator,
        num_nodes: int,
        active_ids: np.ndarray,
        features: Container[int],
    ) -> dict[int, np.ndarray]:
        """Return random tie-breaking multipliers for each of ``features``, one per active node in the level."""
        draws = ((feature, rng.random(num_nodes)) for feature in self._bits)
        return {
            feature: 1 + _TIE_TOLERANCE * noise.take(active_ids)
            for feature, noise in draws
            if feature in features
        }

    def _clear_levels(
        self,
        rows: np.ndarray,
        weights: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[list[_TreeLevel], np.ndarray, np.ndarray]:
        """Build the top levels while all best splits are unambiguous. Return the levels, gains and each row's node.

        Uses histogram subtraction: each node has a sum per feature value, only the smaller child is aggregated, and its
        sibling is derived from the parent. This rounds differently, so near-ties are left to the bin-based search.
        """
        levels = []
        gains = np.zeros(len(self._ranks))
        nodes = np.zeros(len(rows), np.int64)
        max_rank_span = 1 << max(self._bits.values(), default=0)
        # Beyond this depth, dense histograms would cost more than scanning the rows.
        max_depth = (
            _DENSE_SPAN_FACTOR * len(rows) // max(2 * max_rank_span, len(self._values))
        ).bit_length()
        if not max_depth:
            return levels, gains, nodes
        residuals = labels - labels[0]
        terms = weights + 1j * (weights * (residuals - residuals.mean()))
        ranks = self._ranks.take(rows, axis=1)
        positions = np.arange(len(rows))
        sums = self._value_sums(nodes, 1, ranks, terms)
        margin = _CLEAR_LEAD * np.abs(terms.imag).sum()
        while splits := self._clear_splits(sums, margin):
            (gain, feature, lower, upper, is_right_smaller), split = splits, np.arange(
                len(sums)
            )
            for i, jitter in self._lucks(rng, len(sums), split, self._bits).items():
                gains[i] += (gain * jitter).sum(where=feature == i)
            levels.append(
                _TreeLevel(
                    np.zeros(len(sums)),
                    split,
                    feature,
                    self._thresholds(feature, lower, upper),
                )
            )
            is_right = ranks.take(
                (feature * len(rows)).take(nodes) + positions
            ) > lower.astype(ranks.dtype).take(nodes)
            parents, nodes = nodes, (nodes << 1) + is_right
            if len(levels) == max_depth:
                break
            indices = (is_right == is_right_smaller.take(parents)).nonzero()[0]
            smaller = self._value_sums(
                parents.take(indices),
                len(sums),
                ranks.take(indices, axis=1),
                terms.take(indices),
            )
            sums = (sums - smaller).repeat(2, axis=0)
            sums[2 * split + is_right_smaller] = smaller
        return levels, gains, nodes

    def _value_sums(
        self, nodes: np.ndarray, count: int, ranks: np.ndarray, terms: np.ndarray
    ) -> np.ndarray:
        """Sum ``terms`` by node and feature value, returning ``count`` rows of concatenated feature histograms."""
        sums = np.zeros(count * len(self._values), complex)
        node_offsets = (nodes * len(self._values)).astype(np.min_scalar_type(len(sums)))
        for feature_offset, feature_ranks in zip(self._firsts, ranks):
            np.add.at(
                sums[feature_offset:],
                (node_offsets + feature_ranks).astype(np.int64),
                terms,
            )
        return sums.reshape(count, -1)

    def _clear_splits(
        self, sums: np.ndarray, margin: float
    ) -> tuple[np.ndarray, ...] | None:
        """Find each node's best split from the ``_value_sums`` histograms.

        Returns the same arrays as ``_best_splits`` plus whether each right child is the smaller one, or None if any
        node has no unambiguous best split.
        """
        used_slots = (sums.real > 0).ravel().nonzero()[0]
        node_ids, value_ids = np.divmod(used_slots, sums.shape[1])
        totals = sums[:, self._firsts[-1] :].sum(axis=1)
        terms = sums.take(used_slots)
        sizes = totals.real.take(node_ids)
        terms.imag -= terms.real * (totals.imag / totals.real).take(node_ids)
        features = self._features.take(value_ids)
        starts = np.flatnonzero(
            np.diff(node_ids * len(self._ranks) + features, prepend=-1)
        )
        prefix_sums = terms.cumsum()
        prefix_sums -= (
            (prefix_sums - terms)
            .take(starts)
            .repeat(np.diff(starts, append=len(used_slots)))
        )
        left = prefix_sums.real
        right = sizes - prefix_sums.real
        gain = prefix_sums.imag**2 * sizes / np.maximum(left * right, 1)
        gain *= np.minimum(left, right) >= max(self._min_leaf_rows, 1)
        cutoff = (
            np.sqrt(
                np.maximum.reduceat(gain, starts[:: len(self._ranks)])
                * (1 - _TIE_TOLERANCE)
            )
            - margin
        )
        best = (gain >= (cutoff**2).take(node_ids)).nonzero()[0]
        if not cutoff.min() > 0 or len(best) != len(sums):
            return None
        lower, upper = (
            value_ids.take(side) - self._firsts.take(features.take(best))
            for side in (best, best + 1)
        )
        return (
            gain.take(best),
            features.take(best),
            lower,
            upper,
            right.take(best) < left.take(best),
        )

    def _best_splits(
        self,
        nodes: _ActiveNodes,
        bins: dict[int, _FeatureBins],
        jitter_by_feature: Mapping[int, np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best split as its squared error reduction, feature, and lower and upper ranks.

        Features that are constant in every node are removed from ``bins``, since they stay constant at deeper levels.
        """
        sizes, scored_splits = nodes.sizes, []
        offsets = np.cumsum(sizes) - sizes
        max_gain = np.zeros(len(sizes))
        best_feature = np.zeros(len(sizes), np.int64)
        for feature, jitter in jitter_by_feature.items():
            candidates = bins[feature].descend(nodes)
            if not len(candidates.owners):
                del bins[feature]
                continue
            left = candidates.sums.real - offsets.take(candidates.owners)
            right = sizes.take(candidates.owners) - left
            gain = candidates.sums.imag**2
            if self._min_leaf_rows > 1:
                gain *= np.minimum(left, right) >= self._min_leaf_rows
            gain *= np.add(
                np.reciprocal(left, out=left), np.reciprocal(right, out=right), out=left
            )
            gain *= jitter.take(candidates.owners)
            np.maximum.at(max_gain, candidates.owners, gain)
            scored_splits.append(
                (feature, gain, candidates.owners, candidates.places, candidates.ranks)
            )
        lower, upper = np.zeros((2, len(sizes)), self._ranks.dtype)
        for feature, gain, node_ids, positions, ranks in scored_splits:
            best = (gain == max_gain.take(node_ids)).nonzero()[0]
            node = node_ids.take(best)
            positions = positions.take(best)
            best_feature[node], lower[node], upper[node] = (
                feature,
                ranks.take(positions),
                ranks[1:].take(positions),
            )
        return max_gain, best_feature, lower, upper

    def _thresholds(self, features: np.ndarray, *rank_bounds: np.ndarray) -> np.ndarray:
        """Return the midpoint between the feature values at each split's lower and upper ranks."""
        lower, upper = (
            self._values.take(self._firsts.take(features) + ranks)
            for ranks in rank_bounds
        )
        return np.minimum(lower / 2 + upper / 2, np.nextafter(upper, lower))


def _predict(levels: Sequence[_TreeLevel], points: np.ndarray) -> np.ndarray:
    """Return the leaf mean for each point in ``points[feature, row]``."""
    starts = np.cumsum([0, *(len(level.means) for level in levels)])
    # A leaf is its own left child, so finished points do not have to be filtered out at every step.
    left_ids = np.arange(starts[-1])
    offsets = np.zeros(starts[-1], np.int64)
    thresholds = np.full(starts[-1], np.inf)
    for level, start, end in zip(levels, starts, starts[1:]):
        split = start + level.split
        left_ids[split] = end + 2 * np.arange(len(split))
        offsets[split], thresholds[split] = (
            level.features * points.shape[1],
            level.thresholds,
        )
    leaves = np.zeros(points.shape[1], np.int64)
    for pending in np.array_split(
        np.arange(len(leaves)), len(leaves) // _BLOCK_POINTS + 1
    ):
        while len(pending):
            nodes = leaves.take(pending)
            for _ in range(_STEPS):
                nodes = left_ids.take(nodes) + (
                    points.take(offsets.take(nodes) + pending) > thresholds.take(nodes)
                )
            leaves[pending] = nodes
            pending = pending.compress(left_ids.take(nodes) != nodes)
    return np.concatenate([level.means for level in levels]).take(leaves)


def _sum_by(
    keys: np.ndarray, span: int, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``terms`` by key and return the sorted distinct ``keys`` with their sums.

    All keys must be less than ``span``. Dense keys skip the sort. Each term packs a weight and a weighted residual
    into one complex number, so both are summed in a single pass.
    """
    if span <= _DENSE_SPAN_FACTOR * len(keys):
        return _sum_dense(keys, span, terms)
    index_bits = len(keys).bit_length()
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    keys, is_new_key = packed >> index_bits, np.ones(len(keys), bool)
    is_new_key[1:] = keys[1:] != keys[:-1]
    distinct_keys = keys.take(np.flatnonzero(is_new_key))
    sums = np.zeros(len(distinct_keys) + 1, complex)
    np.add.at(
        sums,
        is_new_key.astype(np.int64).cumsum(),
        terms.take(packed & (1 << index_bits) - 1),
    )
    return distinct_keys, sums[1:]


def _sum_dense(
    keys: np.ndarray, span: int, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``_sum_by`` using a dense array with one accumulator per possible key."""
    sums = np.zeros(span, complex)
    np.add.at(sums, keys, terms)
    distinct_keys = (sums.real > 0).nonzero()[0]
    return distinct_keys, sums.take(distinct_keys)
