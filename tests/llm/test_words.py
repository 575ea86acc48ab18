"""Tests for NumPy-based word splitting and hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bestiary.llm.arrays import HashIndex, mix_hash
from bestiary.llm.words import Words, window_hashes
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("ab é\x00\n\x0b\x1c", max_size=30), min_size=1, max_size=6
)


def is_same_grouping(left, right):
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 7))
def test_word_and_window_hashes_match_only_for_equal_content(texts, width):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert [
        words.content[a:b].decode() for a, b in zip(words.starts, words.ends)
    ] == expected
    windows = [tuple(expected[start : start + width]) for start in range(len(expected))]
    assert is_same_grouping(windows, window_hashes(words.hashes, width).tolist())


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "a" * pos + "b" + "a" * (size - pos)
        for size in range(80)
        for pos in range(size)
    ]
    assert len(set(Words(pa.array([" ".join(variants)] * 2)).hashes.tolist())) == len(
        variants
    )


def test_hash_index_finds_all_matching_keys():
    keys, values = (
        mix_hash(np.array(numbers, np.uint64)) for numbers in ([7, 3, 7, 9], [1, 7, 9])
    )
    assert [indices.tolist() for indices in HashIndex(keys).find(values)] == [
        [1, 1, 2],
        [0, 2, 3],
    ]
    assert not len(HashIndex(keys[:0]).find(values)[0])
