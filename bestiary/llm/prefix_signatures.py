"""Prefix filtering with token combinations: any two similar sets share at least one signature.

With tokens sorted by ascending frequency, two similar sets must share a token in their prefixes. A
frequent prefix token would generate too many candidate pairs, so frequent tokens are only indexed
in combinations of ``k`` from the same class, which are far more selective. A set's first ``k - 1``
tokens of a class form no combination, so its prefix is extended by that many tokens (Wang, Xiao,
Qin, Wang, Zhang and Ishikawa, 2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from bestiary.llm.arrays import (
    counts_to_offsets,
    combine_hashes,
    concat_ranges,
    find_runs,
)


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for a Jaccard similarity of at least ``threshold``.

    Tokens with a frequency level above the first of ``combination_levels`` are indexed in pairs,
    above the second in triples, and so on. A level ``n`` token occurs in up to ``2 ** n`` sets.
    """

    threshold: Fraction
    combination_levels: tuple[int, ...]

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for a match, which is also a matching set's minimum size."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def signatures(
        self,
        sizes: np.ndarray,
        set_ids: np.ndarray,
        tokens: np.ndarray,
        levels: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated signatures of all sets and the signature count per set.

        Tokens must be sorted by set id, level and value. Tokens unique to one set may be omitted.

        Larger sets need more classes to limit the number of combinations, but both sets in a pair
        must use the same classes. Classes therefore depend on a power-of-two size band, and each
        set gets signatures for its own band and for every lower band that could contain a match.
        """
        bands, min_bands = (
            np.frexp(size)[1] - 1 for size in (sizes, self.least_overlap(sizes))
        )
        max_misses = np.bincount(set_ids, minlength=len(sizes)) - self.least_overlap(
            sizes
        )
        results = [(set_ids[:0], tokens[:0])]
        while len(set_ids):
            results.extend(self._sign_band(bands, max_misses, set_ids, tokens, levels))
            bands = bands - 1
            has_more_bands = (bands >= min_bands)[set_ids]
            set_ids, tokens, levels = (
                array[has_more_bands] for array in (set_ids, tokens, levels)
            )
        set_ids, signatures = map(np.concatenate, zip(*results))
        counts = np.bincount(set_ids, minlength=len(sizes))
        return signatures[np.argsort(set_ids, kind="stable")], counts

    def _classes_per_arity(self, bands: np.ndarray) -> np.ndarray:
        """Return the number of token classes per combination size for each band.

        Uses about one class per token of a standard prefix, capped by what the band's smallest set
        has enough tokens for.
        """
        min_size = 2 ** np.maximum(bands, 0).astype(np.int64)
        overlap = self.least_overlap(min_size)
        extension = sum(range(len(self.combination_levels) + 1))
        return np.minimum(min_size - overlap + 1, (overlap - 1) // max(extension, 1))

    def _sign_band(
        self,
        bands: np.ndarray,
        max_misses: np.ndarray,
        set_ids: np.ndarray,
        tokens: np.ndarray,
        levels: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield set ids and signatures for each set's current band.

        ``max_misses`` is the number of a set's tokens that may be absent from a similar set.
        """
        n_classes = self._classes_per_arity(bands)[set_ids]
        n_extra = np.searchsorted(self.combination_levels, levels) * (n_classes > 0)
        token_class = (
            (tokens >> 32).view(np.int64) % np.maximum(n_classes, 1) * (n_extra > 0)
        )
        order = np.lexsort((token_class, n_extra, set_ids))
        rank_in_class = concat_ranges(
            0, find_runs(set_ids[order], n_extra[order], token_class[order])[1]
        )

        # If no combination is shared, each token that completes one implies another missing token.
        ends_combination = np.empty(len(tokens), bool)
        ends_combination[order] = rank_in_class >= n_extra[order]
        misses, (starts, counts) = counts_to_offsets(ends_combination)[:-1], find_runs(
            set_ids
        )
        in_prefix = misses - np.repeat(misses[starts], counts) <= max_misses[set_ids]

        positions = np.flatnonzero((ends_combination & in_prefix)[order])
        set_ids = set_ids[order]
        tokens = tokens[order]
        n_extra = n_extra[order]
        signatures = combine_hashes(bands[set_ids[positions]], tokens[positions])
        for n_added in range(len(self.combination_levels) + 1):
            is_complete = n_extra[positions] == n_added
            yield set_ids[positions[is_complete]], signatures[is_complete]
            positions = positions[~is_complete]
            signatures = signatures[~is_complete]
            n_choices = rank_in_class[positions]
            positions = concat_ranges(positions - n_choices, n_choices)
            signatures = combine_hashes(
                np.repeat(signatures, n_choices), tokens[positions]
            )
