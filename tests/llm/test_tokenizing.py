"""Tests that the encoder's fast paths produce the same token IDs as the tokenizer."""

import random

import pyarrow as pa
from tokenizers import Tokenizer

from bestiary.llm.queries import default_vocabulary
from bestiary.llm.tokenizing import Encoder
from tests.llm.corpus import read_sample_rows


def test_plain_word_fast_path_matches_tokenizer_on_mixed_text(samples):
    rng = random.Random(3)
    characters = [*map(chr, range(32, 384)), *" .,aeinst" * 60]
    texts = ["".join(rng.choices(characters, k=200)) for _ in range(1000)]
    texts += [
        text for (text,) in read_sample_rows(samples / "sf0.01", "documents", "text")
    ]
    tokenizer = Tokenizer.from_file(default_vocabulary())
    expected = [
        [*encoding.ids, 2]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    ids, counts = Encoder(default_vocabulary(), end_id=2).encode(pa.array(texts))
    assert counts.tolist() == list(map(len, expected))
    assert ids.tolist() == [token for tokens in expected for token in tokens]
