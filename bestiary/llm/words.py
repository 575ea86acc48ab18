"""Split a chunk of texts into words and hash them without allocating a Python object per word."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from bestiary.llm.arrays import (
    counts_to_offsets,
    combine_hashes,
    counts_to_row_indices,
    unpack,
)

_IS_WORD_BYTE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class Words:
    """The words in a chunk of texts, split on ASCII whitespace. Null texts have no words.

    Words are indexed consecutively across all texts. Text ``i`` has the words
    ``bounds[i]:bounds[i + 1]``, and word ``j`` is ``content[starts[j]:ends[j]]``.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, translation: bytes | None = None
    ):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        content, sizes = unpack(padded, np.uint8)
        # Pad with spaces so that 8-byte reads of the last word stay in bounds.
        self.content = b"".join([content, b" " * 8])
        if translation:
            self.content = self.content.translate(translation)
        is_word_byte = np.frombuffer(self.content.translate(_IS_WORD_BYTE), bool)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.byte_bounds = counts_to_offsets(sizes)
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    @classmethod
    def folded(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split texts into lowercase words, treating ASCII punctuation as whitespace."""
        return cls(pc.utf8_lower(texts), _PUNCTUATION_TO_SPACE)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return counts_to_row_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across tasks."""
        return self.hash_bytes(self.starts, self.ends - self.starts)

    def hash_bytes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Hash arbitrary byte ranges of ``content``."""
        uint64_view = np.ndarray(
            len(self.content) - 7, "<u8", self.content, strides=(1,)
        )
        hashes = combine_hashes(
            sizes, uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            blocks = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = combine_hashes(hashes[pending], blocks)
            pending = pending[remaining > 8]
        for index, start, size in zip(pending, starts[pending], sizes[pending]):
            hashes[index] = xxh3_64_intdigest(self.content[start : start + size])
        return hashes

    def has_room(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full ``width``-word window within their text."""
        return np.repeat(self.bounds[1:] - width, self.counts) >= np.arange(len(self))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes that starts at each position.

    Each pass doubles the window length, up to ``width``. Windows past the end are zero-padded.
    """
    windows = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        windows = combine_hashes(windows[:-step], windows[step:])
        current_width += step
    return windows
