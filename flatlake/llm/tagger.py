"""A character-level bidirectional LSTM-CRF, with training and inference in NumPy.

The architecture follows Lample et al., "Neural Architectures for Named Entity Recognition" (2016), scaled down
to run over every character of a corpus. Tag 0 is the outside (O) tag and tag ``n`` is the nth span kind.

Arrays are time-major with the batch axis last. The two directions are stacked, with the second on reversed text.
"""

from __future__ import annotations

import itertools
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from flatlake.llm.arrays import sizes_to_offsets, enumerate_lists, find_run_starts

# Characters are encoded as ASCII. All digits share one symbol, and non-ASCII characters map to the last symbol.
N_SYMBOLS = 128
PAD_CHAR = "\n"

# Each window scores STRIDE characters, with MARGIN characters of context on either side.
STRIDE = 224
MARGIN = 20
WINDOW_BATCH_SIZE = 768


class Span(NamedTuple):
    """A labelled range of code points from ``start`` to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


Example = tuple[str, Sequence[Span]]


class Weights(NamedTuple):
    """Model parameters.

    For each direction, ``gates`` maps (state, embedding, 1) to the input, forget and output gates and the candidate.
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray


@dataclass(frozen=True)
class Tagger:
    """A trained model that detects spans of the given ``kinds``."""

    kinds: tuple[str, ...]
    weights: Weights

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted spans for each text.

        The network runs on overlapping windows, and each character is scored by the window whose central region
        contains it. Viterbi decoding then runs over the whole text, so a span may cross any number of windows.
        """
        if not texts:
            return []
        n_windows = [(len(text) + MARGIN) // STRIDE + 1 for text in texts]
        padded = "".join(
            text.ljust(count * STRIDE, PAD_CHAR)
            for text, count in zip(texts, n_windows, strict=True)
        )
        symbols = _encode_symbols(PAD_CHAR * MARGIN + padded + PAD_CHAR * MARGIN)
        windows = np.lib.stride_tricks.sliding_window_view(
            symbols, STRIDE + 2 * MARGIN
        )[::STRIDE]
        scores = np.empty((STRIDE, len(self.kinds), len(windows)), np.float32)
        for first in range(0, len(windows), WINDOW_BATCH_SIZE):
            batch_slice = slice(first, first + WINDOW_BATCH_SIZE)
            _score_windows(
                self.weights, windows[batch_slice].T, scores[:, :, batch_slice]
            )

        positions, tags = viterbi_decode(scores, self.weights.transitions)
        text_starts = sizes_to_offsets(n_windows) * STRIDE
        spans: list[list[Span]] = [[] for _ in texts]
        text_indices = np.searchsorted(text_starts, positions, "right") - 1
        for first, end in itertools.pairwise(
            [
                *find_run_starts(
                    text_indices, tags, positions - np.arange(len(positions))
                ),
                len(positions),
            ]
        ):
            text_idx = text_indices[first]
            start = int(positions[first] - text_starts[text_idx])
            if start < len(texts[text_idx]):
                stop = min(start + int(end - first), len(texts[text_idx]))
                spans[text_idx].append(Span(self.kinds[tags[first] - 1], start, stop))
        return spans


def train(
    examples: Sequence[Example],
    hidden_size: int = 12,
    embedding_dim: int = 7,
    n_steps: int = 400,
    batch_size: int = 32,
    seq_len: int = 96,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> Tagger:
    """Train a tagger with Adam on the CRF loss, sampling ``batch_size`` windows of ``seq_len`` characters per step."""
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    if not kinds:
        raise ValueError("The examples have no labelled span.")
    texts = [text + PAD_CHAR for text, _ in examples]
    symbols = _encode_symbols("".join(texts) + PAD_CHAR * seq_len)
    tags = np.zeros(len(symbols), np.intp)
    for offset, (_, spans) in zip(
        sizes_to_offsets([len(text) for text in texts]), examples, strict=False
    ):
        for kind, start, end in spans:
            tags[offset + start : offset + end] = kinds.index(kind) + 1

    rng = np.random.default_rng(seed)
    weights = init_weights(len(kinds) + 1, hidden_size, embedding_dim, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        indices = np.arange(seq_len)[:, None] + rng.integers(
            len(symbols) - seq_len, size=batch_size
        )
        _, grads = compute_loss_and_gradient(weights, symbols[indices], tags[indices])
        clip_scale = 1 / max(
            1.0, float(np.sqrt(sum(np.square(grad).sum() for grad in grads))) / 5
        )
        step_size = learning_rate * min(1.0, 2 * (1 - step / n_steps) + 0.02)
        for param, grad, m, v in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad * clip_scale - m)
            v += 0.01 * (np.square(grad * clip_scale) - v)
            param -= (
                step_size * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            )
    return Tagger(kinds, weights)


def init_weights(
    n_tags: int, hidden_size: int, embedding_dim: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights, with embeddings clustered by Unicode category and a positive forget-gate bias."""
    _, categories = np.unique(
        [unicodedata.category(chr(code)) for code in range(N_SYMBOLS)],
        return_inverse=True,
    )
    noise_scale = np.array(
        [0.1 if chr(code).isalpha() else 1 for code in range(N_SYMBOLS)]
    )
    category_vectors, noise = rng.normal(size=(2, embedding_dim, N_SYMBOLS))
    embedding = category_vectors[:, categories] + noise_scale * noise
    gates = rng.normal(
        scale=(hidden_size + embedding_dim) ** -0.5,
        size=(2, 4 * hidden_size, hidden_size + embedding_dim + 1),
    )
    gates[:, hidden_size : 2 * hidden_size, -1] = 2
    output = rng.normal(scale=hidden_size**-0.5, size=(2, n_tags, hidden_size))
    params = (
        embedding,
        gates,
        output,
        np.zeros((n_tags, 1)),
        np.zeros((n_tags, n_tags)),
    )
    return Weights(*(param.astype(np.float32) for param in params))


def compute_loss_and_gradient(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute a batch's mean negative log-likelihood and its gradient, using backpropagation through time."""
    (n_steps, batch_size), hidden_size, dtype = (
        symbols.shape,
        weights.output.shape[2],
        weights.gates.dtype,
    )
    bidir_symbols = np.stack([symbols, symbols[::-1]], axis=1)
    # The hidden state from step t is stored as the first part of the input to step t + 1.
    inputs = np.zeros((n_steps + 1, 2, weights.gates.shape[2], batch_size), dtype)
    inputs[:-1, :, hidden_size:-1] = weights.embedding[:, bidir_symbols].transpose(
        1, 2, 0, 3
    )
    inputs[:, :, -1] = 1
    gates = np.empty((n_steps, 2, 4 * hidden_size, batch_size), dtype)
    cells = np.zeros((n_steps + 1, 2, hidden_size, batch_size), dtype)
    scaled_weights = _scale_for_tanh(weights.gates)
    for step in range(n_steps):
        cells[step + 1] = cells[step]
        _lstm_step(
            scaled_weights,
            inputs[step],
            gates[step],
            cells[step + 1],
            inputs[step + 1, :, :hidden_size],
        )
    states = inputs[1:, :, :hidden_size]
    logits = weights.output @ states
    loss, d_scores, d_transitions = _crf_loss(
        logits[:, 0] + logits[::-1, 1] + weights.bias, tags, weights.transitions
    )

    d_logits = np.stack([d_scores, d_scores[::-1]], axis=1).astype(dtype)
    d_states = weights.output.swapaxes(1, 2) @ d_logits
    (input_gate, forget_gate, output_gate, candidate), tanh_cells = np.split(
        gates, 4, axis=2
    ), np.tanh(cells[1:])
    d_state_d_cell = output_gate * (1 - tanh_cells**2)
    d_gates = np.stack(
        [
            candidate * input_gate * (1 - input_gate),
            cells[:-1] * forget_gate * (1 - forget_gate),
            tanh_cells * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ],
        axis=2,
    )
    transposed_weights = weights.gates.swapaxes(1, 2).copy()
    d_inputs = np.zeros_like(inputs)
    d_cell = np.zeros_like(cells[0])
    for step in reversed(range(n_steps)):
        d_state = d_states[step] + d_inputs[step + 1, :, :hidden_size]
        d_cell += d_state * d_state_d_cell[step]
        d_gates[step] *= np.stack([d_cell, d_cell, d_state, d_cell], axis=1)
        np.matmul(
            transposed_weights,
            d_gates[step].reshape(2, -1, batch_size),
            out=d_inputs[step],
        )
        d_cell *= forget_gate[step]
    d_embedded = d_inputs[:-1, :, hidden_size:-1].transpose(2, 0, 1, 3)
    return loss, Weights(
        np.stack(
            [
                np.bincount(bidir_symbols.ravel(), row.ravel(), N_SYMBOLS)
                for row in d_embedded
            ]
        ),
        (d_gates.reshape(gates.shape) @ inputs[:-1].swapaxes(2, 3)).sum(axis=0),
        (d_logits @ states.swapaxes(2, 3)).sum(axis=0),
        d_scores.sum(axis=(0, 2))[:, None],
        d_transitions,
    )


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi-decode consecutive windows as one sequence and return the non-O positions and their tags.

    ``scores[position, kind, window]`` is a kind's emission score relative to the O tag. A segment can contain a span
    only if an upper bound on its gain over the all-O path is positive, so only those few segments are decoded.
    """
    stride = len(scores)
    rel_transitions = transitions.astype(np.float64) - transitions[0, 0]
    max_inner_score = rel_transitions[1:, 1:].max()
    boundary_score = (
        rel_transitions[0, 1:].max() + rel_transitions[1:, 0].max() - max_inner_score
    )
    cum_gains = np.zeros(scores.shape[2] * stride + 1)
    np.cumsum(scores.max(axis=1).T.ravel() + max_inner_score, out=cum_gains[1:])
    max_gain = (
        np.maximum.accumulate(cum_gains[::-1])[::-1][1:]
        - np.minimum.accumulate(cum_gains)[:-1]
    )
    positions = np.flatnonzero(max_gain + boundary_score > 0)

    starts = find_run_starts(positions - np.arange(len(positions)))
    lengths = np.diff(starts, append=len(positions))
    path_scores = np.pad(
        scores[positions % stride, :, positions // stride], [(0, 0), (1, 0)]
    ).astype(np.float64)
    path_scores[starts] += rel_transitions[0]
    path_scores[starts + lengths - 1] += rel_transitions[:, 0]
    # Vectorize across segments: each group holds the nth position of every segment that is long enough.
    _, steps = enumerate_lists(lengths)
    groups = np.split(np.argsort(steps), sizes_to_offsets(np.bincount(steps))[1:-1])[1:]
    backpointers = np.zeros(path_scores.shape, np.intp)
    for group in groups:
        candidate_scores = path_scores[group - 1, :, None] + rel_transitions
        backpointers[group] = candidate_scores.argmax(axis=1)
        path_scores[group] += candidate_scores.max(axis=1)
    tags = path_scores.argmax(axis=1)
    for group in reversed(groups):
        tags[group - 1] = backpointers[group, tags[group]]
    return positions[tags > 0], tags[tags > 0]


def _encode_symbols(text: str) -> np.ndarray:
    codes = np.minimum(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), N_SYMBOLS - 1
    ).astype(np.uint8)
    return np.frombuffer(
        codes.tobytes().translate(bytes.maketrans(b"123456789", b"0" * 9)), np.uint8
    )


def _scale_for_tanh(gate_weights: np.ndarray) -> np.ndarray:
    """Halve the sigmoid gates' weights so one tanh call covers all gates: ``sigmoid(x) = (1 + tanh(x / 2)) / 2``."""
    scaled_weights = gate_weights.copy()
    scaled_weights[:, : gate_weights.shape[1] * 3 // 4] /= 2
    return scaled_weights


def _lstm_step(
    scaled_weights: np.ndarray,
    inputs: np.ndarray,
    gates: np.ndarray,
    cell: np.ndarray,
    state: np.ndarray,
) -> None:
    """Run one LSTM step, updating ``gates``, ``state`` and ``cell`` in place without allocating memory."""
    hidden_size = cell.shape[1]
    np.tanh(np.matmul(scaled_weights, inputs, out=gates), out=gates)
    sigmoids = gates[:, : 3 * hidden_size]
    sigmoids += 1
    sigmoids *= 0.5
    cell *= gates[:, hidden_size : 2 * hidden_size]
    cell += np.multiply(gates[:, :hidden_size], gates[:, 3 * hidden_size :], out=state)
    np.tanh(cell, out=state)
    state *= gates[:, 2 * hidden_size : 3 * hidden_size]


def _score_windows(weights: Weights, symbols: np.ndarray, scores: np.ndarray) -> None:
    """Fill ``scores`` with each kind's emission score relative to the O tag, excluding the window margins."""
    (n_steps, batch_size), hidden_size = symbols.shape, weights.output.shape[2]
    scaled_weights = _scale_for_tanh(weights.gates)
    output_weights = weights.output[:, 1:] - weights.output[:, :1]
    embedded = weights.embedding.take(symbols, axis=1, mode="clip")
    inputs = np.zeros((2, scaled_weights.shape[2], batch_size), np.float32)
    inputs[:, -1] = 1
    state = inputs[:, :hidden_size]
    cell = np.zeros((2, hidden_size, batch_size), np.float32)
    gates = np.empty((2, 4 * hidden_size, batch_size), np.float32)
    logits = np.empty(
        (n_steps - MARGIN, 2, output_weights.shape[1], batch_size), np.float32
    )
    for step in range(n_steps - MARGIN):
        inputs[0, hidden_size:-1], inputs[1, hidden_size:-1] = (
            embedded[:, step],
            embedded[:, -1 - step],
        )
        _lstm_step(scaled_weights, inputs, gates, cell, state)
        np.matmul(output_weights, state, out=logits[step])
    np.add(logits[MARGIN:, 0], logits[MARGIN:, 1][::-1], out=scores)
    scores += weights.bias[1:] - weights.bias[:1]


def _crf_loss(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean negative log-likelihood and its score and transition gradients, using forward-backward."""
    n_steps, n_tags, batch_size = scores.shape
    scores = scores.astype(np.float64) - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty((n_steps, 1, batch_size))
    for step in range(n_steps):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    exp_scores /= scales
    for step in range(n_steps - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])
    one_hot = (tags[:, None] == np.arange(n_tags)[:, None]).astype(np.float64)
    observed_counts = (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (one_hot * scores).sum()
        - (observed_counts * transitions).sum()
    )
    return (
        loss / batch_size,
        (forward * backward - one_hot) / batch_size,
        (expected_counts - observed_counts) / batch_size,
    )
