"""Tests that token files round-trip the tokenizer's exact output for each full document."""

import math
import os
import random
from io import BytesIO
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bestiary.llm.elias_fano import EliasFano
from bestiary.llm.queries import default_vocabulary
from bestiary.llm.token_files import read_token_files, write_token_files
from bestiary.llm.tokenizing import Encoder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_words
from tests.support.tables import rows_of

EDGE_CASE_STRINGS = [*" \t\n\x0b\x85\xa0 \x1c'sSΣİßéÅ가7.#😀", "<|endoftext|>", "'ll"]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(default_vocabulary(), end_id=2)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9), min_size=1).map(
        sorted
    )
)
def test_elias_fano_round_trips_sorted_sequences(values):
    buffer = BytesIO(EliasFano.encode(np.array(values)).to_bytes() + b"next")
    assert (
        EliasFano.read(buffer).select(np.arange(len(values))[::-1]).tolist()
        == values[::-1]
    )
    assert buffer.read() == b"next"


def test_elias_fano_encodes_boundaries_in_near_optimal_space():
    boundaries = np.random.default_rng(9).geometric(1 / 800, 100_000).cumsum()
    encoded = EliasFano.encode(boundaries)
    assert 8 * len(encoded.to_bytes()) / len(boundaries) < math.log2(800) + 2.2
    assert (encoded.select(np.arange(len(boundaries))) == boundaries).all()
    with pytest.raises(IndexError):
        encoded.select(np.array([len(boundaries)]))
    with pytest.raises(ValueError, match="fall"):
        EliasFano.encode(boundaries[::-1])


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_on_full_texts(vocabulary):
    vocab_path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    tokenizer = Tokenizer.from_file(vocab_path)
    encoder = Encoder(vocab_path, end_id=70_000)

    @settings(deadline=None, database=None, max_examples=300)
    @given(TEXTS)
    def check(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 70_000]
            for text in texts
        ]
        ids, counts = encoder.encode(pa.array(["cut off", *texts])[1:])
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    check()


def test_token_files_round_trip_all_rows_in_order(spark, encoder, target):
    rng = random.Random(10)
    tokenizer = Tokenizer.from_file(default_vocabulary())
    rows = [
        (7 * n, " ".join(generate_words(rng, rng.randrange(80)))) for n in range(300)
    ]
    rows += [(8, "long text # " * 100_000), *EDGE_CASE_ROWS]
    manifest_df = write_token_files(
        documents(spark, rows), target, encoder, shard_tokens=3000
    )
    assert manifest_df.count() > 8
    # Simulate a partial shard left by a task attempt on a lost executor.
    Path(target, "lost-000000.bin").write_bytes(b"half a shard")

    expected, start = [], 0
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert rows_of(read_token_files(spark, target)) == expected
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), target, encoder)


def test_reading_truncated_shard_raises(spark, encoder, target):
    write_token_files(documents(spark, [(1, "some words")]), target, encoder)
    [shard] = Path(target).glob("*.bin")
    shard.write_bytes(shard.read_bytes()[:-2])
    with pytest.raises(Exception, match="size that its index gives"):
        read_token_files(spark, target).collect()


def test_empty_input_writes_no_shards(spark, encoder, target):
    assert rows_of(write_token_files(documents(spark, []), target, encoder)) == []
    assert rows_of(read_token_files(spark, target)) == []
