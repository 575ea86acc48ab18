"""Tests that the separator scan finds the same document boundaries for any block size."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from bestiary.llm.queries import default_vocabulary
from bestiary.llm.token_counts import count_tokens, list_token_files
from bestiary.llm.token_files import write_flat_token_files
from bestiary.llm.tokenizing import Encoder
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support.tables import create_df, rows_of

END = 1
FILES = {
    "random": np.random.default_rng(11).choice(
        [END, 256, 0, 257], 300, p=[0.1, 0.3, 0.3, 0.3]
    ),
    "long": [5] * 500 + [END],
    "ends": [END] * 9,
    "open": [5, END, *[5] * 40],
    "endless": [5] * 20,
    "empty": [],
}


def brute_force(ids):
    ends = sorted(
        {n + 1 for n, token in enumerate(ids) if token == END or n + 1 == len(ids)}
    )
    spans = zip([0, *ends], ends)
    return [
        (n, start, end - start, ids[end - 1] == END)
        for n, (start, end) in enumerate(spans)
    ]


@pytest.mark.parametrize(
    ("id_bytes", "block_tokens"), [(2, 1), (2, 7), (4, 64), (2, 2**20)]
)
def test_counts_tokens_across_block_boundaries(spark, tmp_path, id_bytes, block_tokens):
    folder = tmp_path / "my tokens"
    folder.mkdir()
    for name, ids in FILES.items():
        trailing_byte = b"\x01" * (name == "long")
        (folder / f"{name}.bin").write_bytes(
            np.array(ids, f"<u{id_bytes}").tobytes() + trailing_byte
        )
    (folder / "notes.txt").write_text("no tokens")
    files_df = list_token_files(spark, str(folder))
    counts_df = count_tokens(files_df.union(files_df), END, id_bytes, block_tokens)
    expected = [
        (f"{name}.bin", *row) for name, ids in FILES.items() for row in brute_force(ids)
    ]
    actual = rows_of(
        counts_df, "substring_index(path, '/', -1)", *counts_df.columns[1:]
    )
    assert actual == sorted(expected)


def test_literal_end_token_in_text_does_not_split_document(spark, target):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    tokenizer.encode_special_tokens = True
    end_id = tokenizer.token_to_id("<|endoftext|>")
    rows = [(1, "before <|endoftext|> after"), (2, "long " * 300_000), *EDGE_CASE_ROWS]
    encoder = Encoder(default_vocabulary(), end_id, specials_as_text=True)
    locations_df = write_flat_token_files(documents(spark, rows), target, encoder)
    counts_df = count_tokens(locations_df, end_id, block_tokens=50_000).join(
        locations_df, ["path", "document_no"], "full"
    )
    assert rows_of(counts_df, "doc_id", "n_tokens") == sorted(
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)) + 1)
        for doc_id, text in rows
        if doc_id is not None
    )


@pytest.mark.parametrize("paths", [[], [(None, 1, 1)]])
def test_empty_input_or_null_path_returns_no_rows(spark, paths):
    files_df = create_df(spark, "path string, size int, offset int", paths)
    assert rows_of(count_tokens(files_df, END)) == []
