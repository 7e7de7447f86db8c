"""A GRU language model with a class-factored softmax, implemented in NumPy.

Each text is a sequence of symbols terminated by an end symbol. Texts are batched into parallel
streams (lanes) and processed one window of time steps at a time. The hidden state carries over
between windows and is reset after an end symbol. Per-step arrays have one column per stream.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from citeweave.llm.batches import sizes_to_offsets

CLASSES = 32
CLASS_SIZE = 32
SYMBOLS = CLASSES * CLASS_SIZE
PADDING = -1
MAX_LANES = 256
# Short inputs are split into fewer streams so that they still yield about this many updates.
MIN_UPDATES = 96
SCORED_AT_ONCE = 8192


class Weights(NamedTuple):
    """Model parameters. The last column of ``inputs``, ``classes`` and ``members`` is the bias."""

    embeddings: np.ndarray
    inputs: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    members: np.ndarray

    @classmethod
    def within(cls, flat_params: np.ndarray, hidden: int) -> "Weights":
        """Return the weight matrices as views into a flat parameter array."""
        shapes = _parameter_shapes(hidden)
        parts = np.split(
            flat_params, np.cumsum([np.prod(shape) for shape in shapes])[:-1]
        )
        return cls(*(part.reshape(shape) for part, shape in zip(parts, shapes)))


class Gru(NamedTuple):
    """A GRU defined by its flat parameter array, hidden size and end-of-text symbol."""

    parameters: np.ndarray
    hidden: int
    end: int

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, hidden: int, end: int, seed: int
    ) -> "Gru":
        """Initialize a model that predicts the unigram ``frequencies`` regardless of context."""
        flat_params = np.zeros(
            sum(np.prod(shape) for shape in _parameter_shapes(hidden)), np.float32
        )
        weights = Weights.within(flat_params, hidden)
        rng = np.random.default_rng(seed)
        for matrix in (weights.embeddings, weights.inputs[:, :-1], weights.recurrent):
            matrix[:] = rng.normal(0, hidden**-0.5, matrix.shape)
        # Spread the update gate biases so initial memory spans range from one to dozens of steps.
        weights.inputs[hidden : 2 * hidden, -1] = np.linspace(-1, 4, hidden)
        freqs_by_class = np.maximum(frequencies, 1e-4).reshape(CLASSES, CLASS_SIZE)
        weights.classes[:, -1] = np.log(
            freqs_by_class.sum(axis=1) / freqs_by_class.sum()
        )
        weights.members[:, :, -1] = np.log(
            freqs_by_class / freqs_by_class.sum(axis=1, keepdims=True)
        )
        return cls(flat_params, hidden, end)

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the total log-likelihood (natural log) of each text in ``symbols``."""
        weights = Weights.within(self.parameters, self.hidden)
        stream_idx, step_idx = _pack_texts_into_streams(lengths)
        targets = np.full((step_idx.max() + 1, stream_idx.max() + 1), PADDING, np.int16)
        targets[step_idx, stream_idx] = symbols
        inputs = np.vstack([np.full_like(targets[:1], self.end), targets[:-1]])
        state = np.zeros((self.hidden, targets.shape[1]), self.parameters.dtype)
        log_probs = np.empty(targets.shape)
        for window in _iter_bptt_windows(
            len(targets), max(1, SCORED_AT_ONCE // targets.shape[1])
        ):
            outputs, state = self._forward(weights, inputs[window], state)
            log_probs[window] = _compute_target_log_probs(
                weights, outputs, targets[window]
            )[0]
        return np.add.reduceat(
            log_probs[step_idx, stream_idx], sizes_to_offsets(lengths)[:-1]
        )

    def trained(
        self, sequences: Iterable[np.ndarray], bptt_steps: int, learning_rate: float
    ) -> tuple["Gru", int]:
        """Train a copy for one epoch with Adam and return it with the number of symbols seen.

        Backpropagation through time (BPTT) is truncated to windows of ``bptt_steps`` symbols.
        """
        model = self._replace(parameters=self.parameters.copy())
        first_moment = np.zeros_like(self.parameters)
        second_moment = np.zeros_like(self.parameters)
        num_updates = num_symbols = 0
        for symbols in sequences:
            num_streams = int(
                np.clip(len(symbols) // (bptt_steps * MIN_UPDATES), 4, MAX_LANES)
            )
            targets = _split_into_streams(symbols, num_streams)
            inputs = _split_into_streams(np.roll(symbols, 1), num_streams)
            state = np.zeros((self.hidden, num_streams), self.parameters.dtype)
            for window in _iter_bptt_windows(len(targets), bptt_steps):
                _, gradient, state = model.gradient(
                    inputs[window], targets[window], state
                )
                num_updates += 1
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                step_size = (
                    learning_rate
                    * (1 - 0.99**num_updates) ** 0.5
                    / (1 - 0.9**num_updates)
                )
                model.parameters[:] -= (
                    step_size * first_moment / (np.sqrt(second_moment) + 0.1)
                )
                if num_updates % 64 == 0:
                    # Flush tiny values to zero, as arithmetic on subnormal floats is very slow.
                    first_moment[np.abs(first_moment) < 1e-20] = 0
            num_symbols += len(symbols)
        return model, num_symbols

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return one window's negative log-likelihood, its gradient and the final hidden state."""
        hidden = self.hidden
        flat_grads = np.zeros_like(self.parameters)
        tape = []
        weights = Weights.within(self.parameters, hidden)
        grads = Weights.within(flat_grads, hidden)
        outputs, state = self._forward(weights, inputs, state, tape)
        log_probs, d_outputs = _compute_target_log_probs(
            weights, outputs, targets, grads
        )

        d_state = np.zeros_like(state)
        d_embedded = np.empty((*inputs.shape, hidden), flat_grads.dtype)
        for step in reversed(range(len(inputs))):
            embedded, carry_mask, prev_state, gates, candidate_proj, candidate = tape[
                step
            ]
            reset_gate = gates[:hidden]
            update_gate = gates[hidden:]
            d_state += d_outputs[step, :, :hidden].T
            d_candidate = d_state * (1 - update_gate) * (1 - candidate * candidate)
            d_preact = np.concatenate(
                [
                    d_candidate * candidate_proj,
                    d_state * (prev_state - candidate),
                    d_candidate,
                ]
            )
            d_preact[: 2 * hidden] *= gates * (1 - gates)
            grads.inputs[:] += d_preact @ embedded
            d_embedded[step] = d_preact.T @ weights.inputs[:, :hidden]
            d_preact[2 * hidden :] *= reset_gate
            grads.recurrent[:] += d_preact @ prev_state.T
            d_state = (
                d_state * update_gate + weights.recurrent.T @ d_preact
            ) * carry_mask
        flat_indices = (inputs.astype(np.intp) % SYMBOLS)[
            ..., None
        ] * hidden + np.arange(hidden)
        embedding_grads = np.bincount(
            flat_indices.ravel(), d_embedded.ravel(), SYMBOLS * hidden
        )
        grads.embeddings[:] = embedding_grads.reshape(SYMBOLS, hidden)
        return -log_probs.sum(), flat_grads, state

    def _forward(
        self,
        weights: Weights,
        inputs: np.ndarray,
        state: np.ndarray,
        tape: list | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each step's hidden state, with a 1 appended for the bias, and the final state."""
        hidden = self.hidden
        embedded = np.ones((*inputs.shape, hidden + 1), state.dtype)
        outputs = np.ones_like(embedded)
        embedded[..., :hidden] = weights.embeddings.take(inputs, axis=0)
        carry_mask = (inputs != self.end).astype(state.dtype)
        for step, input_proj in enumerate(weights.inputs @ embedded.transpose(0, 2, 1)):
            prev_state = state * carry_mask[step]
            hidden_proj = weights.recurrent @ prev_state
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[: 2 * hidden] + hidden_proj[: 2 * hidden])
            )
            candidate_proj = hidden_proj[2 * hidden :]
            candidate = np.tanh(
                input_proj[2 * hidden :] + gates[:hidden] * candidate_proj
            )
            state = candidate + gates[hidden:] * (prev_state - candidate)
            outputs[step, :, :hidden] = state.T
            if tape is not None:
                tape.append(
                    (
                        embedded[step],
                        carry_mask[step],
                        prev_state,
                        gates,
                        candidate_proj,
                        candidate,
                    )
                )
        return outputs, state


def _compute_target_log_probs(
    weights: Weights,
    outputs: np.ndarray,
    targets: np.ndarray,
    grads: Weights | None = None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Compute ``log P(class) + log P(symbol | class)`` for each target, or 0 for padding.

    If ``grads`` is given, accumulate the gradients of both softmax layers into it and also return
    the gradient with respect to ``outputs``.
    """
    order = np.argsort(targets.ravel() // CLASS_SIZE, kind="stable")[
        np.sum(targets == PADDING) :
    ]
    class_ids, member_ids = np.divmod(targets.ravel()[order], CLASS_SIZE)
    features = outputs.reshape(targets.size, -1).take(order, axis=0)
    class_offsets = np.searchsorted(class_ids, np.arange(CLASSES + 1))
    class_slices = [
        (c, slice(class_offsets[c], class_offsets[c + 1]))
        for c in np.flatnonzero(np.diff(class_offsets))
    ]

    class_logits = weights.classes @ features.T
    member_logits = np.empty((CLASS_SIZE, len(order)), features.dtype)
    for class_id, rows in class_slices:
        member_logits[:, rows] = weights.members[class_id] @ features[rows].T
    log_probs = np.zeros(targets.size, features.dtype)
    log_probs[order] = _log_softmax(class_logits, class_ids) + _log_softmax(
        member_logits, member_ids
    )
    if grads is None:
        return log_probs.reshape(targets.shape), None

    grads.classes[:] += class_logits @ features
    d_features = class_logits.T @ weights.classes
    for class_id, rows in class_slices:
        grads.members[class_id] += member_logits[:, rows] @ features[rows]
        d_features[rows] += member_logits[:, rows].T @ weights.members[class_id]
    d_outputs = np.zeros_like(outputs)
    d_outputs.reshape(targets.size, -1)[order] = d_features
    return log_probs.reshape(targets.shape), d_outputs


def _log_softmax(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each column's target log-probability, overwriting ``logits`` with the loss gradient."""
    flat_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(flat_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / sum_exp
    logits.ravel()[flat_indices] -= 1
    return target_logits - np.log(sum_exp)


def _parameter_shapes(hidden: int) -> list[tuple[int, ...]]:
    return [
        (SYMBOLS, hidden),
        (3 * hidden, hidden + 1),
        (3 * hidden, hidden),
        (CLASSES, hidden + 1),
        (CLASSES, CLASS_SIZE, hidden + 1),
    ]


def _iter_bptt_windows(length: int, window_size: int) -> Iterator[slice]:
    return (
        slice(start, start + window_size) for start in range(0, length, window_size)
    )


def _split_into_streams(symbols: np.ndarray, num_streams: int) -> np.ndarray:
    padded = np.pad(symbols, (0, -len(symbols) % num_streams), constant_values=PADDING)
    return np.ascontiguousarray(padded.reshape(num_streams, -1).T)


def _pack_texts_into_streams(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack whole texts into streams sized to the longest; return each symbol's stream and step."""
    max_length = int(lengths.max())
    starts = np.empty(len(lengths), np.int64)
    next_start = 0
    for text_idx in np.argsort(-lengths).tolist():
        if next_start % max_length + lengths[text_idx] > max_length:
            next_start += -next_start % max_length
        starts[text_idx] = next_start
        next_start += lengths[text_idx]
    offsets = sizes_to_offsets(lengths)
    return np.divmod(
        np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), max_length
    )
