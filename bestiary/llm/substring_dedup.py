"""Deduplicate long passages across documents using difference-cover anchors.

A difference cover is a set of residues whose differences include every value modulo a period.
Whatever the offset between two copies of a passage, each period has a position where both copies
fall on a residue in the cover. It is therefore enough to hash short *anchors* starting at those
residues: any two identical windows share one. Only anchors that occur in multiple documents are
extended to full windows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bestiary.llm.arrays import (
    GOLDEN_RATIO_64,
    covered,
    mix_hash,
    pack,
    concat_ranges,
    find_runs,
    to_list_array,
)
from bestiary.llm.documents import select_distinct_documents
from bestiary.llm.tasks import Columns, map_batches, map_chunks, iter_text_chunks
from bestiary.llm.words import Words, window_hashes
from bestiary.operators.relational import aggregate, derive
from bestiary.storage.scratch import materialize_and_release

# Minimal difference cover for each period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# Number of occurrences a task buffers for each map-side combine before the shuffle.
_COMBINE_BATCH_SIZE = 2**19
_OCCURRENCES_SCHEMA = "key bigint, check int, doc_id bigint, places array<int>, shared boolean, late boolean"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and are not normalized. Windows are compared by 96-bit
    fingerprint against the original input. Passages repeated only within one document are kept.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining
    words, joined by single spaces) and ``removed``, a list of word ranges ``[start, end)``.

    Null or empty text has no words. Rows with a null id are dropped, and duplicate ids keep only
    the lexicographically greatest text. Empty input returns no rows. Texts are never truncated,
    and extra columns are ignored.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    cover = _DifferenceCover(window)
    texts = select_distinct_documents(docs)

    anchors = derive(
        _find_occurrences(texts, cover.anchors),
        shared="shared OR count(*) OVER (PARTITION BY key) > 1",
    )
    shared_anchors = materialize_and_release(
        _build_position_bitsets(anchors.filter("shared"))
    )

    # Shuffle the texts once and reuse the result for both joins.
    partitioned = texts.repartition("doc_id")
    windows = derive(
        _find_occurrences(
            partitioned.join(shared_anchors.hint("merge"), "doc_id"), cover.extensions
        ),
        late="late OR doc_id > min(doc_id) OVER (PARTITION BY key, check)",
    )
    return map_chunks(
        partitioned.join(
            _build_position_bitsets(windows.filter("late")).hint("merge"),
            "doc_id",
            "left",
        ),
        cover.cut,
        "doc_id bigint, n_words bigint, n_removed bigint, text string, "
        "removed array<struct<start: bigint, end: bigint>>",
    )


class _Occurrences(NamedTuple):
    """Fingerprints of word sequences, each with its document id and starting word position."""

    key: np.ndarray
    check: np.ndarray
    doc_id: np.ndarray
    place: np.ndarray


@dataclass(frozen=True)
class _DifferenceCover:
    """Per-chunk deduplication steps for a given window length."""

    window: int

    @property
    def period(self) -> int:
        """The largest period whose anchors span at least a third of the window, keeping them rare."""
        return max(
            period for period in DIFFERENCE_COVERS if period <= self.window * 2 // 3 + 1
        )

    @property
    def anchor_words(self) -> int:
        """The anchor length that fits in a window when starting anywhere in its first period."""
        return self.window - self.period + 1

    def anchors(self, chunk: pa.RecordBatch) -> _Occurrences:
        """Extract anchors from all texts with at least ``window`` words."""
        words = Words(chunk["text"])
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        starts = np.flatnonzero(
            in_cover[concat_ranges(0, words.counts) % self.period]
            & words.has_room(self.anchor_words)
            & np.repeat(words.counts >= self.window, words.counts)
        )
        # Anchors need no secondary hash because a collision only costs an unnecessary extension.
        keys = window_hashes(words.hashes, self.anchor_words)[starts]
        return _Occurrences(
            keys, np.zeros(len(keys), np.int32), *_locate(chunk, words, starts)
        )

    def extensions(self, chunk: pa.RecordBatch) -> _Occurrences:
        """Extend each marked anchor to the windows that start within one period before it."""
        words = Words(chunk["text"])
        anchors = _decode_marked_words(chunk, words)
        min_starts = np.maximum(
            anchors - self.period + 1, words.bounds[words.owners[anchors]]
        )
        starts = covered(min_starts, anchors + 1)
        starts = starts[words.has_room(self.window)[starts]]
        keys = window_hashes(words.hashes, self.window)[starts]
        secondary_hashes = window_hashes(words.hashes ^ GOLDEN_RATIO_64, self.window)[
            starts
        ].astype(np.int32)
        return _Occurrences(keys, secondary_hashes, *_locate(chunk, words, starts))

    def cut(self, chunk: pa.RecordBatch) -> Columns:
        """Remove all words covered by the marked windows."""
        words = Words(chunk["text"])
        starts = _decode_marked_words(chunk, words)
        removed = covered(starts, starts + self.window)
        row_indices = words.owners[removed]
        run_starts, lengths = find_runs(row_indices, removed - np.arange(len(removed)))
        positions = removed[run_starts] - words.bounds[row_indices[run_starts]]
        spans = pa.StructArray.from_arrays(
            [positions, positions + lengths], ["start", "end"]
        )
        return {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "n_removed": np.bincount(row_indices, minlength=len(chunk)),
            "text": _join_words(words, np.delete(np.arange(len(words)), removed)),
            "removed": to_list_array(
                spans, np.bincount(row_indices[run_starts], minlength=len(chunk))
            ),
        }


def _find_occurrences(
    texts: DataFrame, extract: Callable[[pa.RecordBatch], _Occurrences]
) -> DataFrame:
    """Run ``extract`` on each chunk and pre-aggregate per task with ``_combine_occurrences``."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[_Occurrences] = []
        for chunk in iter_text_chunks(batches):
            buffer.append(extract(chunk))
            if (
                sum(len(occurrences.key) for occurrences in buffer)
                >= _COMBINE_BATCH_SIZE
            ):
                yield from _combine_occurrences(buffer)
                buffer = []
        if buffer:
            yield from _combine_occurrences(buffer)

    # The combined output depends on row order, so sort to keep task retries deterministic.
    return map_batches(
        texts.sortWithinPartitions("doc_id"), process_partition, _OCCURRENCES_SCHEMA
    )


def _combine_occurrences(occurrences: list[_Occurrences]) -> Iterator[Columns]:
    """Reduce each fingerprint, however frequent, to one row of positions in its earliest document.

    Occurrences in later documents are duplicates (``late``) regardless of what other tasks find.
    They are emitted as one row per document, keyed by a hash of the document id.
    """
    keys, secondary_hashes, doc_ids, positions = map(np.concatenate, zip(*occurrences))
    order = np.lexsort((secondary_hashes, keys))
    starts, counts = find_runs(keys[order], secondary_hashes[order])
    min_doc_ids = np.minimum.reduceat(doc_ids[order], starts)
    is_duplicate = doc_ids[order] > np.repeat(min_doc_ids, counts)
    duplicate_counts = np.add.reduceat(is_duplicate, starts)
    yield {
        "key": keys[order[starts]].view(np.int64),
        "check": secondary_hashes[order[starts]],
        "doc_id": min_doc_ids,
        "places": to_list_array(
            positions[order[~is_duplicate]], counts - duplicate_counts
        ),
        "shared": duplicate_counts > 0,
        "late": np.zeros(len(starts), bool),
    }
    duplicate_indices = np.sort(order[is_duplicate])
    starts, counts = find_runs(doc_ids[duplicate_indices])
    yield {
        "key": mix_hash(doc_ids[duplicate_indices[starts]].view(np.uint64)).view(
            np.int64
        ),
        "check": pa.nulls(len(starts), pa.int32()),
        "doc_id": doc_ids[duplicate_indices[starts]],
        "places": to_list_array(positions[duplicate_indices], counts),
        "shared": np.ones(len(starts), bool),
        "late": np.ones(len(starts), bool),
    }


def _build_position_bitsets(occurrences: DataFrame) -> DataFrame:
    """Aggregate word positions into one sparse bitset, ``marks``, per document."""
    positions = occurrences.selectExpr(
        "doc_id", "explode(places) AS place"
    ).repartition("doc_id")
    blocks = aggregate(
        positions,
        ["doc_id", "shiftright(place, 6) AS block"],
        "bit_or(shiftleft(1L, place % 64)) AS bits",
    )
    return aggregate(blocks, ["doc_id"], "collect_list(struct(block, bits)) AS marks")


def _decode_marked_words(chunk: pa.RecordBatch, words: Words) -> np.ndarray:
    """Decode the ``marks`` bitsets into sorted word indices within the chunk."""
    blocks, bits = (field.to_numpy() for field in chunk["marks"].flatten().flatten())
    block_starts = (
        words.bounds[chunk["marks"].value_parent_indices().to_numpy()] + 64 * blocks
    )
    set_bits = np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
    return np.sort(block_starts[set_bits // 64] + set_bits % 64)


def _locate(
    chunk: pa.RecordBatch, words: Words, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Map chunk-level word indices to document ids and positions within those documents."""
    row_indices = words.owners[starts]
    return chunk["doc_id"].to_numpy()[row_indices], (
        starts - words.bounds[row_indices]
    ).astype(np.int32)


def _join_words(words: Words, word_indices: np.ndarray) -> pa.Array:
    """Rebuild each text from the words at ``word_indices``, joined by single spaces."""
    row_indices = words.owners[word_indices]
    needs_separator = np.diff(row_indices, append=-1) == 0
    content = np.frombuffer(words.content, np.uint8).copy()
    content[words.ends] = ord(" ")
    sizes = words.ends[word_indices] - words.starts[word_indices] + needs_separator
    text_sizes = np.bincount(row_indices, sizes, len(words.counts)).astype(np.int64)
    boundaries = np.column_stack(
        [words.starts[word_indices], words.starts[word_indices] + sizes]
    ).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(content))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
    return pack(content[keep_mask], text_sizes).view(pa.string())
