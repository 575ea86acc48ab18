"""Helpers for small synthetic corpora, plus edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "size score row count n_words copies start block bucket chance label key kept".split()

EDGE_CASE_ROWS = [
    (-(2**63), "lowest id of all"),
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-2, "no break   \x1c \x00 ÉTÉ été 😀😀 " + "x" * 300),
    (None, "a row without an id"),
    (-1, "a row that comes twice"),
    (-1, "a row that comes twice"),
    (-1, "Another text under that id"),
    (2**63 - 1, "highest id of all"),
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 5000
) -> list[str]:
    """Generate random words with a long-tailed frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` insertions, substitutions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) or 1)
        new_words = [f"new{rng.randrange(10**9)}"]
        length, replacement = rng.choice([(0, new_words), (1, new_words), (1, [])])
        words[position : position + length] = replacement
    return words


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, any extra columns and ``CONFLICTING_COLUMNS``."""
    docs = create_df(spark, f"doc_id bigint, text string{extra_schema}", list(rows))
    return docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("clash"))
    ).repartition(3)


def deduplicate_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Return the maximum text value for each non-null ID, ordered by ID."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))


def read_sample_rows(sf_dir, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample Parquet table as tuples."""
    table = pq.read_table(sf_dir / f"{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]
