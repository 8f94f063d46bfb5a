"""A class-factored log-bilinear language model (Mnih and Hinton 2007), trained by noise-contrastive estimation.

The embeddings of the preceding symbols are each multiplied by a position-specific matrix and summed into a predicted
vector. An output's logit is the dot product of its embedding with that vector, plus a bias. A symbol's probability is
the softmax of its class over all classes, times its softmax within the class. This is exactly normalised, at a cost of
about twice the square root of the vocabulary size. Training needs no normalisation: it learns to distinguish each
target class and symbol from noise samples drawn by frequency (Mnih and Teh 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np

from titlemill.llm import arrays

_GROUP_SIZE = 16
_GROUPS_PER_STEP = 64
_INIT_BATCH_ROWS = 1 << 16
_PREDICT_BATCH_ROWS = 1 << 12
_SCORE_BATCH_CELLS = 1 << 16
_MAX_SAFE_EXPONENT = 90
_NOISE_CLASSES = 8
_NOISE_SYMBOLS = 2
_LEARNING_RATE = 0.15
_MATRIX_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model in which each class is a contiguous range of symbol ids between two ``class_bounds``.

    ``parameters`` stacks the symbol input embeddings, the symbol output embeddings, the class output embeddings and
    the context matrices. The last column holds the output biases, which are added to the log ``frequencies``, and
    is zero in the other rows.
    """

    frequencies: np.ndarray
    class_bounds: np.ndarray
    context: int
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, context_size: int, dimensions: int
    ) -> LogBilinear:
        """Initialise a model close to the unigram distribution. ``counts`` must be positive and in descending order."""
        cumulative_mass = np.cumsum(np.sqrt(counts)) - np.sqrt(counts)
        classes = (
            cumulative_mass / np.sqrt(counts).sum() * np.sqrt(len(counts)) / 2
        ).astype(int)
        bounds = np.append(np.flatnonzero(arrays.run_start_mask(classes)), len(counts))
        num_embeddings = 2 * len(counts) + len(bounds) - 1
        rng = np.random.default_rng(0)
        parameters = np.zeros(
            (num_embeddings + context_size * (dimensions + 1), dimensions + 1),
            np.float32,
        )
        for block in np.split(
            parameters[:num_embeddings, :-1],
            range(_INIT_BATCH_ROWS, num_embeddings, _INIT_BATCH_ROWS),
        ):
            block[:] = rng.normal(0, 0.1, block.shape)
        parameters[num_embeddings:, :-1] = np.tile(
            np.eye(dimensions + 1, dimensions) / np.sqrt(context_size),
            (context_size, 1),
        )
        return cls(counts / counts.sum(), bounds, context_size, parameters)

    @cached_property
    def class_of(self) -> np.ndarray:
        return arrays.sizes_to_row_indices(np.diff(self.class_bounds))

    @cached_property
    def class_frequencies(self) -> np.ndarray:
        return np.bincount(self.class_of, self.frequencies)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the input, symbol output and class output embeddings, and the stacked context matrices."""
        num_symbols = len(self.frequencies)
        num_classes = len(self.class_bounds) - 1
        return tuple(
            np.split(
                self.parameters,
                [num_symbols, 2 * num_symbols, 2 * num_symbols + num_classes],
            )
        )

    def log_probabilities(
        self, histories: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol given its row of ``histories`` (most recent first)."""
        symbol_embeddings, class_embeddings = self._outcome_rows
        input_embeddings, _, _, matrices = self.tables()
        matrices = np.split(matrices, self.context)
        classes = self.class_of.take(symbols).astype(np.uint16)
        log_probs = np.empty(len(symbols))
        order = np.argsort(classes, kind="stable")
        for class_id, (start, end) in enumerate(
            pairwise(arrays.sizes_to_offsets(np.bincount(classes)).tolist())
        ):
            class_start, class_end = self.class_bounds[class_id : class_id + 2].tolist()
            for batch in (
                order[offset : min(offset + _PREDICT_BATCH_ROWS, end)]
                for offset in range(start, end, _PREDICT_BATCH_ROWS)
            ):
                context_embeddings = input_embeddings.take(
                    histories.take(batch, axis=0).T, axis=0
                )
                predicted = reduce(np.add, map(np.matmul, context_embeddings, matrices))
                predicted[:, -1] = 1
                symbol_log_probs = _log2_softmax(
                    symbol_embeddings[class_start:class_end],
                    predicted,
                    symbols.take(batch) - class_start,
                )
                log_probs[batch] = symbol_log_probs + _log2_softmax(
                    class_embeddings, predicted, np.full(len(batch), class_id)
                )
        return log_probs * math.log(2)

    @cached_property
    def _outcome_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """The symbol and class output embeddings, with log frequencies added to the biases and scaled to base 2."""
        symbol_embeddings, class_embeddings = (
            embeddings.copy() for embeddings in self.tables()[1:3]
        )
        for embeddings, frequencies in (
            (symbol_embeddings, self.frequencies),
            (class_embeddings, self.class_frequencies),
        ):
            embeddings[:, -1] += np.log(frequencies)
            embeddings /= math.log(2)
        return symbol_embeddings, class_embeddings


class NoiseContrastiveTrainer:
    """Trains a model with row-wise AdaGrad, copying parameter rows only when they are first used.

    The noise distribution is the frequencies that the biases start from, so they cancel out of the data-versus-noise
    log-odds. A small *group* of examples from one class shares its noise samples (Zoph et al. 2016), so these can be
    scored with a matrix product.
    """

    def __init__(self, model: LogBilinear, seed: list[int]):
        self._start = model
        self._random = np.random.default_rng(seed)
        # The buffer is filled from the front, so its unused tail takes no physical memory.
        self._rows = np.empty(model.parameters.shape, np.float32)
        self._held = 0
        self._places = np.full(len(model.parameters), -1, np.int32)
        self._squares = np.full(len(model.parameters), 0.1, np.float32)
        self._hold(np.arange(-len(model.tables()[-1]), 0))
        self._matrices = self._rows[: self._held]
        # A group's candidates are its target class, the noise classes and the noise symbols.
        noise_counts = np.float32([_NOISE_CLASSES, _NOISE_SYMBOLS])
        self._log_noise = np.log(noise_counts).repeat(
            [1 + _NOISE_CLASSES, _NOISE_SYMBOLS]
        )
        # Scatter-add costs the same per element regardless of its size, so pack two columns into one complex number.
        self._elements = self._rows.view(
            np.float32 if model.parameters.shape[1] % 2 else np.complex64
        )
        self._columns = np.tile(
            np.arange(self._elements.shape[1]),
            _GROUPS_PER_STEP * _GROUP_SIZE * model.context,
        )

    @property
    def model(self) -> LogBilinear:
        """A snapshot of the full model with all updates so far applied."""
        parameters = self._start.parameters.copy()
        is_cached = self._places >= 0
        parameters[is_cached] = self._rows[self._places[is_cached]]
        return replace(self._start, parameters=parameters)

    def changes(self, rows: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the parameter ``rows`` that training has touched, and the delta of each touched row."""
        slots = self._places[rows]
        cached_indices = np.flatnonzero(is_cached := slots >= 0)
        return is_cached, self._rows.take(
            slots.take(cached_indices), axis=0
        ) - self._start.parameters[rows].take(cached_indices, axis=0)

    def learn(self, histories: np.ndarray, symbols: np.ndarray) -> None:
        """Train for one pass over the shuffled examples. Padding in a class's last group gets weight 0."""
        classes = self._start.class_of.take(symbols).astype(np.uint16)
        order = self._random.permutation(len(symbols))
        sizes = np.bincount(classes)
        padded_sizes = -(-sizes // _GROUP_SIZE) * _GROUP_SIZE
        example_ids = np.full(padded_sizes.sum(), -1)
        example_ids[
            arrays.concat_ranges(arrays.sizes_to_offsets(padded_sizes)[:-1], sizes)
        ] = order[np.argsort(classes[order], kind="stable")]
        example_ids = example_ids.reshape(-1, _GROUP_SIZE)[
            self._random.permutation(len(example_ids) // _GROUP_SIZE)
        ]
        candidates = self._draw_rivals(classes[example_ids[:, 0]].astype(np.intp))
        weights = (example_ids >= 0).astype(np.float32)
        row_indices = (
            histories.take(example_ids, axis=0),
            symbols[example_ids] + len(self._start.frequencies),
            candidates,
        )
        step_inputs = *map(self._hold, row_indices), weights
        for start in range(0, len(example_ids), _GROUPS_PER_STEP):
            self._step(
                *(values[start : start + _GROUPS_PER_STEP] for values in step_inputs)
            )

    def _hold(self, rows: np.ndarray) -> np.ndarray:
        """Return the slots of these parameter rows in the local buffer, copying in any that are not yet cached."""
        is_requested = np.zeros(len(self._places), bool)
        is_requested[rows] = True
        missing_rows = np.flatnonzero(is_requested & (self._places < 0))
        first_slot, self._held = self._held, self._held + len(missing_rows)
        self._places[missing_rows] = np.arange(first_slot, self._held)
        self._rows[first_slot : self._held] = self._start.parameters.take(
            missing_rows, axis=0
        )
        return self._places.take(rows)

    def _draw_rivals(self, classes: np.ndarray) -> np.ndarray:
        """Sample noise for groups with these target classes and return the parameter row indices of their candidates."""
        num_symbols = len(self._start.frequencies)
        class_probs = self._start.class_frequencies
        class_cdf = np.cumsum(class_probs)
        draws = self._random.random((len(classes), _NOISE_CLASSES + _NOISE_SYMBOLS))
        within_class_draws = (
            class_cdf[classes, None]
            - class_probs[classes, None] * draws[:, _NOISE_CLASSES:]
        )
        noise_classes = class_cdf[:-1].searchsorted(draws[:, :_NOISE_CLASSES])
        noise_symbols = np.cumsum(self._start.frequencies)[:-1].searchsorted(
            within_class_draws
        )
        return np.column_stack(
            (
                2 * num_symbols + classes,
                2 * num_symbols + noise_classes,
                num_symbols + noise_symbols,
            )
        )

    def _step(
        self,
        histories: np.ndarray,
        targets: np.ndarray,
        candidates: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        parameters, matrices = self._rows, self._matrices
        context_embeddings = parameters.take(histories, axis=0).reshape(
            targets.size, -1
        )
        predicted = context_embeddings @ matrices
        predicted[:, -1] = 1
        predicted_by_group = predicted.reshape(*targets.shape, -1)
        target_embeddings = parameters.take(targets.ravel(), axis=0)
        candidate_embeddings = parameters.take(candidates, axis=0)

        target_errors = (
            _noise_probability(
                _rowwise_dot(target_embeddings, predicted) - math.log(_NOISE_SYMBOLS)
            )
            * weights.ravel()
        )
        errors = _noise_probability(
            candidate_embeddings @ predicted_by_group.swapaxes(1, 2)
            - self._log_noise[:, None]
        )
        errors[:, 1:] -= 1
        errors *= weights[:, None]
        predicted_gradients = (errors.swapaxes(1, 2) @ candidate_embeddings).reshape(
            targets.size, -1
        ) + _scale_rows(target_embeddings, target_errors)
        predicted_gradients[:, -1] = 0

        self._move(targets, _scale_rows(predicted, target_errors))
        self._move(candidates, errors @ predicted_by_group)
        self._move(histories, predicted_gradients @ matrices.T)
        matrix_gradients = context_embeddings.T @ predicted_gradients
        squared_gradient_sums = self._squares[: len(matrices)]
        squared_gradient_sums += _rowwise_dot(matrix_gradients, matrix_gradients)
        matrices += _scale_rows(
            matrix_gradients, _MATRIX_LEARNING_RATE / np.sqrt(squared_gradient_sums)
        )

    def _move(self, slots: np.ndarray, gradients: np.ndarray) -> None:
        """Apply an AdaGrad update to the rows at ``slots``, which may contain duplicates."""
        slots, gradients, width = (
            slots.ravel().astype(np.intp),
            gradients.reshape(slots.size, -1),
            self._elements.shape[1],
        )
        np.add.at(self._squares, slots, _rowwise_dot(gradients, gradients))
        updates = _scale_rows(
            gradients, _LEARNING_RATE / np.sqrt(self._squares.take(slots))
        )
        flat_indices = (slots * width).repeat(width)
        flat_indices += self._columns[: len(flat_indices)]
        np.add.at(
            self._elements.ravel(),
            flat_indices,
            updates.ravel().view(self._elements.dtype),
        )


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("nd,nd->n", left, right)


def _scale_rows(vectors: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return np.einsum("nd,n->nd", vectors, factors)


def _noise_probability(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 - 0.5 * np.tanh(0.5 * log_odds)


def _log2_softmax(
    output_embeddings: np.ndarray, predicted: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the log2 probability of each predicted vector's target, given ``output_embeddings`` scaled to base 2."""
    batch_size = max(1, _SCORE_BATCH_CELLS // len(output_embeddings))
    ones = np.ones(len(output_embeddings), np.float32)
    target_logits, normalisers = np.empty((2, len(targets)), np.float32)
    columns = np.arange(min(batch_size, len(targets)))
    with np.errstate(over="ignore", invalid="ignore"):
        for batch in (
            slice(offset, offset + batch_size)
            for offset in range(0, len(targets), batch_size)
        ):
            logits = output_embeddings @ predicted[batch].T
            target_logits[batch] = logits[targets[batch], columns[: logits.shape[1]]]
            normalisers[batch] = ones @ np.exp2(logits, out=logits)
    for row in np.flatnonzero(
        ~(normalisers < 2.0**_MAX_SAFE_EXPONENT) | (target_logits < -_MAX_SAFE_EXPONENT)
    ):
        logits = output_embeddings @ predicted[row]
        logits -= logits.max()
        target_logits[row], normalisers[row] = (
            logits[targets[row]],
            np.exp2(logits).sum(),
        )
    return target_logits - np.log2(normalisers)
