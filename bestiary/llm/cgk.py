"""CGK embedding of word sequences, bit-sampling LSH keys, and exact edit distance.

A random walk scans a sequence from the start. At each step it emits the current word, and a random
bit derived from the step and the word decides whether it advances. Walks over two sequences diverge
at an edit and tend to realign, so a small edit distance maps to a small Hamming distance
(Chakraborty, Goldenberg and Koucký, 2016). Each LSH key samples a few steps of one walk.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

from bestiary.llm.arrays import mix_hash

STEPS_PER_KEY = 4
KEYS_PER_WALK = 12
_WALKS_PER_TRY, _MAX_WALKS = 4, 2048
_MIN_TRIALS, _MISSES_TO_OBSERVE = 200, 4


class RandomWalks:
    """Seeded random walks over windows of ``length`` words, with the steps sampled by each key."""

    def __init__(self, length: int, seeds: range):
        self.length = length
        n_steps = 2 * length
        shape = (KEYS_PER_WALK, STEPS_PER_KEY)
        samplers = [np.random.default_rng([length, seed]).integers for seed in seeds]
        self._coins = np.stack(
            [sampler(2**32, size=n_steps, dtype="u4") for sampler in samplers]
        )
        self._sampled = np.stack([sampler(n_steps, size=shape) for sampler in samplers])
        self._salts = np.stack(
            [sampler(2**64, size=shape, dtype="u8") for sampler in samplers]
        )

    @property
    def keys_per_window(self) -> int:
        """The number of LSH keys that ``keys`` returns per window."""
        return len(self._coins) * KEYS_PER_WALK

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings of each row of word hashes, indexed by step, walk and row."""
        # Pad each window with a zero sentinel. Its advance bit is always 0, so walks stop there.
        symbols = np.pad(windows.astype(np.uint32), ((0, 0), (0, 1))).ravel()
        positions = np.tile(
            np.arange(len(windows)) * (self.length + 1), (len(self._coins), 1)
        )
        embeddings = np.empty((2 * self.length, *positions.shape), np.uint32)
        for step, multipliers in enumerate(self._coins.T):
            embeddings[step] = symbols[positions]
            positions += embeddings[step] * multipliers[:, None] >> 31
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return LSH keys for each row of word hashes. Similar rows are likely to share a key."""
        walks = np.arange(len(self._coins))[:, None, None]
        samples = self.embed(windows)[self._sampled, walks] + np.uint64(1)
        keys = (samples * self._salts[..., None]).sum(axis=2)
        return mix_hash(keys.reshape(self.keys_per_window, len(windows)).T.copy())


@cache
def walks_for_recall(length: int, edits: int, recall: float) -> RandomWalks:
    """Return enough walks to reach the target ``recall`` on windows with ``edits`` random edits.

    Recall is estimated as the fraction of simulated windows that still share a key after editing.
    It is higher on real text, because windows shifted by a word can also match.
    """
    rng = np.random.default_rng([length, edits])
    n_trials = max(_MIN_TRIALS, round(_MISSES_TO_OBSERVE / (1 - recall)))
    originals = rng.integers(1, 2**32, (n_trials, length + edits))
    edited = originals
    for _ in range(edits):
        edited = _apply_random_edit(edited, length, rng)
    missed = np.arange(n_trials)
    for n_walks in range(_WALKS_PER_TRY, _MAX_WALKS + 1, _WALKS_PER_TRY):
        new_walks = RandomWalks(length, range(n_walks - _WALKS_PER_TRY, n_walks))
        matches = new_walks.keys(originals[missed, :length]) == new_walks.keys(
            edited[missed, :length]
        )
        missed = missed[~matches.any(axis=1)]
        if len(missed) <= (1 - recall) * n_trials:
            return RandomWalks(length, range(n_walks))
    raise ValueError(
        f"A recall of {recall} is out of reach for {edits} edits in {length} words."
    )


def _apply_random_edit(
    rows: np.ndarray, prefix_len: int, rng: np.random.Generator
) -> np.ndarray:
    """Insert, replace or delete one symbol within the first ``prefix_len`` of each row."""
    columns = np.arange(rows.shape[1])
    position = rng.integers(prefix_len, size=(len(rows), 1))
    shift = rng.integers(-1, 2, size=position.shape)
    shifted = np.take_along_axis(
        rows, (columns + shift * (columns >= position)) % len(columns), axis=1
    )
    new_symbols = rng.integers(1, 2**32, position.shape)
    return np.where((columns == position) & (shift < 1), new_symbols, shifted)


def find_closest_substring(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of ``text`` closest to ``pattern``.

    Uses the bit-parallel algorithm of Myers (1999), which stores each column of the distance matrix
    as bit vectors of positive and negative vertical deltas.
    """
    match_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = match_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best
