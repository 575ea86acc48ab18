"""Exact top-k dot product search over sparse vectors, using a block-max inverted index.

Selective terms are scored from their posting lists. The posting lists of *common* terms are too
long to scan, so the index stores each common term's maximum weight per block of examples as an
upper bound on its contribution. A query fully scores examples in descending order of upper bound,
and stops at the first that cannot reach the current k-th best score. No terms are dropped.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

from bestiary.llm.arrays import counts_to_offsets, concat_ranges, find_runs

# One sparse row: (row index, column indices, weights).
type Vector = tuple[int, np.ndarray, np.ndarray]

BLOCK_EXAMPLES = 32
_SHORT_POSTINGS = 128
_MAX_EXAMPLES_AT_ONCE = 512


class SparseVectors(NamedTuple):
    """The positive entries of a sparse matrix in coordinate (COO) format, sorted by row."""

    row: np.ndarray
    column: np.ndarray
    weight: np.ndarray

    def by_row(self) -> Iterator[Vector]:
        """Yield each non-empty row."""
        for start, size in zip(*find_runs(self.row)):
            row_slice = slice(start, start + size)
            yield self.row[start], self.column[row_slice], self.weight[row_slice]


class _BlockScans(NamedTuple):
    """A batch of blocks to score against one query.

    ``row`` holds the block indices, ``due`` masks the examples to score in each block, and
    ``query`` holds the query's weight for each common term.
    """

    row: np.ndarray
    due: np.ndarray
    query: np.ndarray


class BlockMaxIndex:
    """Block-max index over ``examples``, whose columns are term ids less than ``n_terms``.

    ``examples`` may also be a callable that yields the non-empty vectors in any order. It is called
    three times, and only one example at a time is held in memory alongside the index.
    """

    def __init__(
        self, examples: SparseVectors | Callable[[], Iterable[Vector]], n_terms: int
    ):
        read_vectors = (
            examples.by_row if isinstance(examples, SparseVectors) else examples
        )
        doc_freqs, is_common = _classify_terms(read_vectors(), n_terms)
        self._common = np.full(n_terms, -1, np.int32)
        self._common[is_common] = np.arange(n_common := is_common.sum())

        # Group examples with similar common-term weights into blocks to keep the bounds tight.
        common_weights = (
            (row, weights[is_common[terms]]) for row, terms, weights in read_vectors()
        )
        row_stats = sorted(
            (row, values.max(initial=0), len(values)) for row, values in common_weights
        )
        rows, max_weights, common_counts = (
            np.array([stats[n] for stats in row_stats]) for n in range(3)
        )
        order = np.argsort(max_weights, kind="stable")[::-1]
        self._examples = rows[order].astype(np.int64)
        self._n_blocks = -(-len(rows) // BLOCK_EXAMPLES)

        weight_dtype = max_weights.dtype
        self._posting_bounds = counts_to_offsets(doc_freqs * ~is_common)
        self._posting_slots = np.empty(
            self._posting_bounds[-1], np.min_scalar_type(len(rows))
        )
        self._posting_weights = np.empty(self._posting_bounds[-1], weight_dtype)
        self._rest_bounds = counts_to_offsets(common_counts[order].astype(np.int64))
        self._rest_terms = np.empty(self._rest_bounds[-1], np.min_scalar_type(n_common))
        self._rest_weights = np.empty(len(self._rest_terms), weight_dtype)
        self._maxima = np.zeros((n_common, self._n_blocks), weight_dtype)
        cursors = self._posting_bounds[:-1].copy()
        slot_by_row = {row: slot for slot, row in enumerate(self._examples.tolist())}
        for row, terms, weights in read_vectors():
            self._seat(slot_by_row[row], terms, weights, cursors)

    def nearest(self, queries: SparseVectors, k: int) -> SparseVectors:
        """Return the ``k`` examples with the highest positive dot product for each query row.

        In the result, columns are example ids and weights are dot products. Matches are sorted by
        descending score, with ties broken by the lowest example id.
        """
        results = [
            SparseVectors(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        ]
        for row, terms, weights in queries.by_row() if self._n_blocks else ():
            top_k = self._search(terms, weights.astype(float), k)
            results.append(SparseVectors(np.full(len(top_k[0]), row), *top_k))
        return SparseVectors(*map(np.concatenate, zip(*results)))

    def _seat(
        self, slot: int, terms: np.ndarray, weights: np.ndarray, cursors: np.ndarray
    ) -> None:
        """Insert an example into the index at ``slot``.

        Selective terms are appended to their posting lists, advancing the write ``cursors``.
        Common terms are stored in a forward index (``_rest_*``) and update the block maxima.
        """
        common_ids = self._common[terms]
        is_selective = common_ids < 0
        positions = cursors[terms[is_selective]]
        self._posting_slots[positions], self._posting_weights[positions] = (
            slot,
            weights[is_selective],
        )
        cursors[terms[is_selective]] += 1

        common_ids = common_ids[~is_selective]
        weights = weights[~is_selective]
        span = slice(*self._rest_bounds[slot : slot + 2])
        self._rest_terms[span], self._rest_weights[span] = common_ids, weights
        maxima = self._maxima[:, slot // BLOCK_EXAMPLES]
        maxima[common_ids] = np.maximum(maxima[common_ids], weights)

    def _search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        partial_scores = self._add_postings(terms, weights)
        common_ids = self._common[terms]
        common_ids, weights = common_ids[common_ids >= 0], weights[common_ids >= 0]
        query = np.zeros(len(self._maxima))
        query[common_ids] = weights
        # The margin prevents rounding error from pushing an upper bound below the true score.
        margin = 1 + 2 * (len(common_ids) + 2) * np.finfo(self._maxima.dtype).eps
        common_bounds = (
            weights.astype(self._maxima.dtype)
            @ self._maxima.take(common_ids, axis=0)
            * margin
        )
        bounds = partial_scores + common_bounds[:, None]
        slot_bounds = bounds.ravel()
        slot_bounds[len(self._examples) :] = 0
        block_bounds = np.maximum.reduceat(
            slot_bounds, np.arange(0, bounds.size, BLOCK_EXAMPLES)
        )

        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        threshold = np.finfo(float).tiny
        cutoff = np.inf
        batch_size = k
        while cutoff > threshold:
            # The highest per-example bounds are always in the blocks with the highest bounds.
            blocks = np.flatnonzero(
                block_bounds >= max(_kth_largest(block_bounds, batch_size), threshold)
            )
            pending_bounds = bounds[blocks]
            cutoff = max(_kth_largest(pending_bounds.ravel(), batch_size), threshold)
            should_scan = block_bounds[blocks] >= cutoff
            if not should_scan.any():
                break
            blocks = blocks[should_scan]
            pending_bounds = pending_bounds[should_scan]
            slots, common_scores = self._score(
                _BlockScans(blocks, pending_bounds >= cutoff, query)
            )
            pending_bounds[pending_bounds >= cutoff] = 0
            bounds[blocks], block_bounds[blocks] = pending_bounds, pending_bounds.max(
                axis=1
            )

            top_ids = np.concatenate([top_ids, self._examples[slots]])
            scores = np.concatenate(
                [scores, partial_scores.ravel()[slots] + common_scores]
            )
            top_indices = np.lexsort((top_ids, -scores))[
                : min(k, np.count_nonzero(scores))
            ]
            top_ids = top_ids[top_indices]
            scores = scores[top_indices]
            if len(top_ids) == k:
                threshold = scores[-1]
            batch_size = min(2 * batch_size, _MAX_EXAMPLES_AT_ONCE)
        return top_ids, scores

    def _add_postings(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a query's dot products over selective terms, indexed by block and position."""
        starts = self._posting_bounds[terms]
        sizes = self._posting_bounds[terms + 1] - starts
        postings = concat_ranges(starts, sizes)
        products = np.repeat(weights, sizes) * self._posting_weights.take(postings)
        n_slots = self._n_blocks * BLOCK_EXAMPLES
        scores = np.bincount(self._posting_slots.take(postings), products, n_slots)
        return scores.astype(float, copy=False).reshape(-1, BLOCK_EXAMPLES)

    def _score(self, scans: _BlockScans) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots of the selected examples and their dot products over common terms."""
        scan_indices, positions = np.nonzero(scans.due)
        slots = scans.row[scan_indices] * BLOCK_EXAMPLES + positions
        starts = self._rest_bounds[slots]
        ends = self._rest_bounds[slots + 1]
        spans = list(map(slice, starts.tolist(), ends.tolist()))
        sizes = ends - starts
        products = scans.query.take(
            np.concatenate([self._rest_terms[span] for span in spans])
        )
        products *= np.concatenate([self._rest_weights[span] for span in spans])
        scores = np.zeros(len(slots))
        scores[sizes > 0] = np.add.reduceat(
            products, counts_to_offsets(sizes)[:-1][sizes > 0]
        )
        return slots, scores


def _classify_terms(
    vectors: Iterable[Vector], n_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's document frequency and whether the term is common.

    A term with a long posting list is common if it occurs in most examples or its mean squared
    weight is below average. The classification affects only performance, not results.
    """
    doc_freqs = np.zeros(n_terms, np.int32)
    sum_squares = np.zeros(n_terms)
    n_vectors = 0
    for _, terms, weights in vectors:
        n_vectors += 1
        doc_freqs[terms] += 1
        sum_squares[terms] += weights**2
    is_low_weight = sum_squares * doc_freqs.sum() < doc_freqs * sum_squares.sum()
    return doc_freqs, (doc_freqs > _SHORT_POSTINGS) & (
        is_low_weight | (2 * doc_freqs > n_vectors)
    )


def _kth_largest(values: np.ndarray, k: int) -> float:
    """Return the ``k``-th largest value, or 0 if there are fewer than ``k`` values."""
    return np.partition(values, -k)[-k] if k <= len(values) else 0.0
