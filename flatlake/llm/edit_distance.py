"""Word-level edit distance: locality-sensitive hashing (LSH) and exact computation.

Uses the CGK embedding of Chakraborty, Goldenberg and Koucky (2016). A random walk emits the word at its pointer, then
advances or stays based on a random bit derived from the step and the word. Walks over similar sequences resynchronise
after each edit, so a small edit distance maps to a small Hamming distance. Sampling positions of the embedding then
gives a locality-sensitive hash, as in Zhang and Zhang, "EmbedJoin" (2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from flatlake.llm.arrays import mix64, generate_hash_multipliers

# Padding value that a walk reads past the end of its window.
PAD = np.uint64(0)

KEYS_PER_WALK = 8
POSITIONS_PER_KEY = 4
CALIBRATION_TRIALS = 500


@dataclass(frozen=True)
class WalkHash:
    """An LSH family for windows of ``width`` words: ``n_walks`` embeddings, each sampled several times."""

    width: int
    n_walks: int

    @classmethod
    def calibrated(cls, width: int, n_edits: int, recall: float) -> WalkHash:
        """Return the family with the fewest walks that reaches ``recall`` in trials with ``n_edits`` random edits."""
        if not 0 < recall < 1:
            raise ValueError("The recall must lie between 0 and 1.")
        rng = np.random.default_rng(width)
        originals = rng.integers(1, 2**64, (CALIBRATION_TRIALS, width), np.uint64)
        edited = np.array(
            [
                _apply_random_edits(window, n_edits, rng)
                for window in originals.tolist()
            ],
            np.uint64,
        )
        n_walks = 8
        while True:
            hasher = cls(width, n_walks)
            collided = (
                (hasher.keys(originals) == hasher.keys(edited))
                .reshape(len(edited), n_walks, -1)
                .any(axis=2)
            )
            meets_recall = (
                np.logical_or.accumulate(collided, axis=1).mean(axis=0) >= recall
            )
            if meets_recall.any():
                return cls(width, int(meets_recall.argmax()) + 1)
            n_walks *= 2

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of hash keys per row of ``windows``. Identical windows get identical keys."""
        # A walk advances every other step on average, so it needs about twice the width to traverse the window.
        n_steps, n_windows = 2 * self.width, len(windows)
        words = np.pad(windows, [(0, 0), (0, 1)], constant_values=PAD).ravel()
        step_multipliers = generate_hash_multipliers(
            self.n_walks * n_steps, seed=4
        ).reshape(self.n_walks, n_steps, 1)
        pointers = np.tile(np.arange(n_windows) * (self.width + 1), (self.n_walks, 1))
        embeddings = np.empty((n_steps, self.n_walks, n_windows), np.uint64)
        for step in range(n_steps):
            embeddings[step] = words[pointers]
            # The product's sign bit decides whether to advance. It is never set for PAD, so the pointer stops there.
            pointers += (embeddings[step] * step_multipliers[:, step]).view(
                np.int64
            ) < 0

        key_multipliers = generate_hash_multipliers(
            self.n_walks * KEYS_PER_WALK * POSITIONS_PER_KEY, seed=5
        ).reshape(-1, POSITIONS_PER_KEY)
        walk_indices = np.arange(len(key_multipliers)) // KEYS_PER_WALK
        keys = np.zeros((len(key_multipliers), n_windows), np.uint64)
        for pos, multipliers in enumerate(key_multipliers.T):
            # No walk finishes in fewer than ``width`` steps, so a key's first sample is always a word of the window.
            sampled_steps = mix64(multipliers) % np.uint64(
                n_steps if pos else self.width
            )
            keys += embeddings[sampled_steps, walk_indices] * multipliers[:, None]
        return keys.T


def _apply_random_edits(
    window: list[int], n_edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random substitutions, insertions and deletions, then truncate or pad with new words to the same width."""
    width = len(window)
    new_words = rng.integers(1, 2**64, 2 * n_edits, np.uint64).tolist()
    for relative_pos, edit_type in zip(
        rng.random(n_edits), rng.integers(3, size=n_edits), strict=True
    ):
        pos = int(relative_pos * len(window))
        n_removed, n_added = ((1, 1), (0, 1), (1, 0))[edit_type]
        window[pos : pos + n_removed] = [new_words.pop()] * n_added
    return (window + new_words)[:width]


def find_closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the first such span's end offset.

    Implements the bit-vector algorithm of Myers (1999), using integers with one bit per pattern word.
    """
    match_masks: dict[int, int] = {}
    for pos, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, start=1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best
