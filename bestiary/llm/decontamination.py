"""Detect documents that contain an exact or approximate match of a benchmark item.

Items are indexed by the LSH keys of their CGK embeddings. Item-length sliding windows over each
document are embedded the same way, and candidates that share a key are verified by exact edit
distance. The index is broadcast to avoid shuffling document text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from bestiary.llm.arrays import (
    HashIndex,
    count_pairs,
    covered,
    counts_to_row_indices,
    concat_ranges,
    find_runs,
)
from bestiary.llm.cgk import find_closest_substring, walks_for_recall
from bestiary.llm.documents import TEXT_EXPR, select_text_rows
from bestiary.llm.tasks import Columns, map_chunks
from bestiary.llm.words import Words, window_hashes
from bestiary.operators.joins import lookup
from bestiary.operators.relational import aggregate, union_all
from bestiary.storage.scratch import materialize

# Embedding distortion grows with the number of edits, so longer items are indexed in pieces. By the
# pigeonhole principle, a matching item has a piece with at most its proportional share of edits.
MAX_PIECE_WORDS = 64
_WINDOW_BATCH_SIZE = 256
_ITEM_OVERHEAD_BYTES = 64
_LEAKS_SCHEMA = (
    "doc_id bigint, item_id bigint, item_words int, edit_distance int, end_word bigint"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.2,
    recall: float = 0.99,
    shard_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    An item matches if inserting, deleting or replacing at most the fraction ``edit_share`` of its
    words yields a span of the document. Case and ASCII punctuation are ignored. Exact matches are
    always found, and items with the maximum number of edits at random positions are found at a rate
    of at least ``recall``. There are no false positives. The corpus is scanned once per
    ``shard_bytes`` of benchmark text. Each shard's results are materialized and its index is
    released before the next is built, so only one index is in memory at a time.

    The output columns are ``doc_id``, ``item_id``, ``item_words``, the minimum ``edit_distance``
    and ``end_word``, the exclusive end offset in words of the first span with that distance.

    Null and empty texts never match. Documents with a null id are skipped, but items with a null id
    are still searched for. Rows are searched independently, so duplicate rows produce duplicate
    leaks. Empty input produces no rows. Texts are never truncated, and other columns are ignored.
    """
    if not (0 <= edit_share < 1 and 0 < recall < 1):
        raise ValueError(
            "edit_share must be at least 0, recall above 0, and both below 1."
        )
    texts = select_text_rows(docs)
    items = benchmark.selectExpr(
        "CAST(item_id AS bigint) AS item_id", f"{TEXT_EXPR} AS text"
    )
    total_bytes = items.selectExpr(
        f"sum(octet_length(text) + {_ITEM_OVERHEAD_BYTES})"
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)

    def search_shard(shard: int) -> DataFrame:
        shard_items = items.filter(
            f"pmod(xxhash64(item_id, text), {n_shards}) = {shard}"
        ).distinct()
        index = _ItemIndex(shard_items.toArrow(), Fraction(str(edit_share)), recall)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
        try:
            return materialize(
                map_chunks(
                    texts,
                    lambda chunk: broadcast_index.value.search(chunk),
                    _LEAKS_SCHEMA,
                )
            )
        finally:
            broadcast_index.destroy()

    return union_all([search_shard(shard) for shard in range(n_shards)])


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with ``contaminated``, ``n_items`` and the closest match.

    ``item_id`` and ``edit_distance`` describe the closest match and are null if there is none.
    Ties are broken by the lowest ``item_id``.
    """
    leak_stats = aggregate(
        leaks,
        ["doc_id"],
        "count(DISTINCT struct(item_id)) AS n_items",
        "min(struct(edit_distance, item_id)) AS closest",
    )
    doc_ids = select_text_rows(docs).select("doc_id").distinct()
    return doc_ids.join(leak_stats, "doc_id", "left").selectExpr(
        "doc_id",
        "closest IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.item_id",
        "closest.edit_distance",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is null or appears in ``leaks``, preserving all columns."""
    contaminated_ids = materialize(leaks.select("doc_id").distinct())
    rows = docs.filter("doc_id IS NOT NULL").select("doc_id", struct("*").alias("row"))
    return lookup(rows, contaminated_ids, ["doc_id"], "left_anti").select("row.*")


@dataclass(frozen=True)
class _Pieces:
    """Contiguous spans of items, each with an item index, a word offset within it and a length."""

    item: np.ndarray
    offset: np.ndarray
    length: np.ndarray

    @classmethod
    def evenly(cls, item_words: np.ndarray) -> "_Pieces":
        """Split each item evenly into the fewest pieces of at most ``MAX_PIECE_WORDS`` words."""
        counts = -(-item_words // MAX_PIECE_WORDS)
        item = counts_to_row_indices(counts)
        piece_index = concat_ranges(0, counts)
        start, end = (
            item_words[item] * i // counts[item] for i in (piece_index, piece_index + 1)
        )
        return cls(item, start, end - start)


class _WindowIndex:
    """LSH index over all pieces of the same length."""

    def __init__(
        self, pieces: np.ndarray, hashes: np.ndarray, edits: int, recall: float
    ):
        self.pieces = pieces
        self.length = hashes.shape[1]
        self.edits = edits
        self.gram = next((n for n in (3, 2) if self._intact_grams(n) > 1), 1)
        self._walks = walks_for_recall(self.length, edits, recall)
        batches = np.split(
            hashes, range(_WINDOW_BATCH_SIZE, len(hashes), _WINDOW_BATCH_SIZE)
        )
        self._keys = HashIndex(
            np.concatenate([self._walks.keys(rows) for rows in batches]).ravel()
        )

    def _intact_grams(self, n: int) -> int:
        """Return a lower bound on the number of a piece's n-grams left intact by allowed edits."""
        return self.length - n + 1 - n * self.edits

    def possible_starts(self, words: Words, ngram_positions: np.ndarray) -> np.ndarray:
        """Return the start offsets of windows that share enough n-grams with the pieces to match.

        Embedding is expensive, and this count filter prunes most windows with no false negatives.
        """
        min_ngrams = self._intact_grams(self.gram)
        max_span = self.length + self.edits - self.gram
        last = ngram_positions[min_ngrams - 1 :]
        first = ngram_positions[: len(last)]
        return covered(
            np.maximum(last - max_span, words.bounds[words.owners[last]]), first + 1
        )

    def candidates(self, words: Words, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield two-row arrays of the piece indices and window starts that share an LSH key."""
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_starts = starts[offset : offset + _WINDOW_BATCH_SIZE]
            positions = batch_starts[:, None] + np.arange(self.length)
            in_bounds = (
                positions < words.bounds[words.owners[batch_starts] + 1][:, None]
            )
            keys = self._walks.keys(
                words.hashes.take(positions, mode="clip") * in_bounds
            )
            window, piece = (
                indices // keys.shape[1] for indices in self._keys.find(keys.ravel())
            )
            piece, window, _ = count_pairs(piece, window)
            yield np.stack([self.pieces[piece], batch_starts[window]])


class _ItemIndex:
    """Search index over one shard of benchmark items."""

    def __init__(self, items: pa.Table, edit_share: Fraction, recall: float):
        words = Words.folded(items["text"])
        self._ids = items["item_id"].combine_chunks()
        self._edit_share = edit_share
        self._hashes = words.hashes
        self._bounds = words.bounds
        self._counts = words.counts
        self._pieces = pieces = _Pieces.evenly(words.counts)
        self._by_length: list[_WindowIndex] = []
        ngrams = []
        for length in np.unique(pieces.length).tolist():
            piece_indices = np.flatnonzero(pieces.length == length)
            starts = (
                words.bounds[pieces.item[piece_indices]] + pieces.offset[piece_indices]
            )
            hashes = words.hashes[starts[:, None] + np.arange(length)]
            index = _WindowIndex(
                piece_indices, hashes, int(edit_share * length), recall
            )
            self._by_length.append(index)
            piece_ngrams = window_hashes(hashes.ravel(), index.gram).reshape(
                hashes.shape
            )
            ngrams.append(np.unique(piece_ngrams[:, : length - index.gram + 1]))
        self._grams = HashIndex(np.concatenate([np.empty(0, np.uint64), *ngrams]))
        self._gram_owners = counts_to_row_indices(
            np.array([len(group) for group in ngrams], np.int64)
        )

    def search(self, chunk: pa.RecordBatch) -> Columns:
        """Return the leaks in a chunk of documents, verified by exact edit distance."""
        words = Words.folded(chunk["text"])
        best_matches: dict[tuple[int, int], tuple[int, int]] = {}
        for doc, item, start, end in self._regions(words):
            pattern = self._hashes[self._bounds[item] : self._bounds[item + 1]]
            distance, match_end = find_closest_substring(
                pattern.tolist(), words.hashes[start:end].tolist()
            )
            if distance <= self._edit_share * len(pattern):
                match = distance, start + match_end - words.bounds[doc]
                best_matches[doc, item] = min(
                    match, best_matches.get((doc, item), match)
                )
        leaks = np.array(
            [pair + match for pair, match in best_matches.items()], np.int64
        )
        doc_indices, item_indices, distances, ends = leaks.reshape(-1, 4).T
        return {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "item_id": self._ids.take(item_indices),
            "item_words": self._counts[item_indices],
            "edit_distance": distances,
            "end_word": ends,
        }

    def _candidates(self, words: Words) -> Iterator[np.ndarray]:
        for ngram_size in {index.gram for index in self._by_length}:
            positions, ngrams = self._grams.find(
                window_hashes(words.hashes, ngram_size)
            )
            in_bounds = (
                positions + ngram_size <= words.bounds[words.owners[positions] + 1]
            )
            index_ids, positions, _ = count_pairs(
                self._gram_owners[ngrams[in_bounds]], positions[in_bounds]
            )
            for first, count in zip(*find_runs(index_ids)):
                index = self._by_length[index_ids[first]]
                if index.gram == ngram_size:
                    starts = index.possible_starts(
                        words, positions[first : first + count]
                    )
                    yield from index.candidates(words, starts)

    def _regions(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Return ``(doc, item, start, end)`` word ranges to verify, merging nearby candidates."""
        piece, window = np.hstack(
            [np.empty((2, 0), np.int64), *self._candidates(words)]
        )
        doc = words.owners[window]
        item = self._pieces.item[piece]
        start = window - self._pieces.offset[piece]
        order = np.lexsort((start, item, doc))
        doc = doc[order]
        item = item[order]
        start = start[order]
        length = self._counts[item]
        first, counts = find_runs(
            doc, item, np.cumsum(np.diff(start, prepend=0) > 2 * length)
        )
        doc = doc[first]
        item = item[first]
        length = length[first]
        low = np.maximum(start[first] - length, words.bounds[doc])
        high = np.minimum(start[first + counts - 1] + 2 * length, words.bounds[doc + 1])
        return zip(doc.tolist(), item.tolist(), low.tolist(), high.tolist())
