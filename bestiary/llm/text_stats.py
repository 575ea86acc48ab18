"""Compute statistics for quality filtering over full texts, in one pass and without a shuffle."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bestiary.llm.arrays import combine_hashes, covered, find_runs
from bestiary.llm.documents import select_text_rows
from bestiary.llm.tasks import Columns, map_chunks
from bestiary.llm.words import Words, window_hashes

REPEAT_WINDOW = 3

# Byte values included in each character count. 0x80 to 0xBF are UTF-8 continuation bytes.
_CHARACTER_COUNTS = {
    "word_chars": set(range(256))
    - set(range(0x80, 0xC0))
    - set(string.whitespace.encode()),
    "n_symbols": set(b"#*$%&|<>"),
    "n_capitals": set(string.ascii_uppercase.encode()),
    "n_digits": set(string.digits.encode()),
    "n_stops": set(b".,;:!?"),
}
COUNT_COLUMNS = (
    "n_words",
    *_CHARACTER_COUNTS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and these counts for each row with a non-null id. All are 0 for null text.

    * ``n_words``: words, split on ASCII whitespace; ``word_chars``: their total character count.
    * ``n_symbols``, ``n_capitals``, ``n_digits``, ``n_stops``: characters in ``#*$%&|<>``, ``A-Z``,
      ``0-9`` and ``.,;:!?``, respectively.
    * ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *COUNT_COLUMNS))
    return map_chunks(select_text_rows(docs), _compute_chunk_statistics, schema)


def _compute_chunk_statistics(chunk: pa.RecordBatch) -> Columns:
    words = Words(chunk["text"])
    texts = chunk["text"].cast(pa.binary()).to_pylist()
    histograms = np.stack(
        [np.bincount(np.frombuffer(text, "u1"), minlength=256) for text in texts]
    )
    lines_per_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "doc_id": chunk["doc_id"],
        "n_words": words.counts,
        **{
            name: histograms[:, [*byte_values]].sum(axis=1)
            for name, byte_values in _CHARACTER_COUNTS.items()
        },
        "n_lines": [len(lines) for lines in lines_per_doc],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.has_room(REPEAT_WINDOW))
    keys = combine_hashes(words.owners, window_hashes(words.hashes, REPEAT_WINDOW))[
        starts
    ]
    order = np.argsort(keys)
    _, counts = find_runs(keys[order])
    repeat_starts = np.sort(starts[order[np.repeat(counts > 1, counts)]])
    row_indices = words.owners[covered(repeat_starts, repeat_starts + REPEAT_WINDOW)]
    return np.bincount(row_indices, minlength=len(words.counts))
