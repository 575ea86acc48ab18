"""Tokenize batches of text using a tokenizer file from the ``tokenizers`` library."""

from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from bestiary.llm.arrays import counts_to_offsets, pack, unpack

# Larger chunks have a lower proportion of distinct words to encode.
ENCODING_CHUNK_BYTES = 4 * 2**20
_MAX_KNOWN_WORDS = 600_000
_MAX_KNOWN_WORD_LENGTH = 32
_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's  a probe,\tof 12\n\nwords:\r\nÉté , (x) \x0b'll\x0cend. "


class Encoder:
    """Encodes texts as token ids, appending ``end_id`` instead of the tokenizer's special tokens.

    With ``specials_as_text``, special-token strings in the input are encoded as plain text, which
    prevents special-token injection. Broadcast the encoder: it includes the vocabulary, and each
    worker then reuses its word cache across tasks.
    """

    def __init__(
        self, tokenizer_file: str, end_id: int, specials_as_text: bool = False
    ):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._specials_as_text = specials_as_text
        self._known_words: dict[str, bytes] = {}
        tokenizer = self._load()
        self._by_word = _ignores_whitespace(tokenizer)
        self.end_id = end_id
        max_id = max(end_id, *tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts as flat token ids and per-text counts, including ``end_id``."""
        ids, offsets = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, self.dtype
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), counts_to_offsets([len(ids) for ids in encoded])

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize only uncached words, giving the same ids as ``_encode_whole`` much faster."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known_words.get, distinct))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for indices in batched(cache_misses, _WORDS_PER_CALL):
            new_words = [distinct[index] for index in indices]
            has_capacity = len(self._known_words) < _MAX_KNOWN_WORDS
            for index, word, ids in zip(
                indices, new_words, self._encode_words(new_words)
            ):
                encoded[index] = ids
                if has_capacity and len(word) <= _MAX_KNOWN_WORD_LENGTH:
                    self._known_words[word] = ids
        ids, counts = unpack(
            pa.array(encoded, pa.large_binary()).take(words.indices), self.dtype
        )
        return ids, counts_to_offsets(counts)[word_lists.offsets.to_numpy()]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_starts = counts_to_offsets([len(word) + 1 for word in words])
        token_offsets = np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )
        packed = pack(np.array(encoding.ids, self.dtype), np.diff(token_offsets))
        return packed.to_numpy(zero_copy_only=False).tolist()


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether words encode independently: word ends are marked and whitespace is dropped."""

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        bool(getattr(tokenizer.model, "end_of_word_suffix", None))
        and all(token.split() == [token] for token in added_tokens)
        and encode(_PROBE_TEXT)
        == [token for word in _PROBE_TEXT.split() for token in encode(word)]
    )
