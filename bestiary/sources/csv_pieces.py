"""Split raw CSV files at record boundaries, so that one file can be parsed in parallel.

A line break ends a record only outside quotes, and the quote state at any offset depends on all
preceding bytes. Each block of lines is therefore read once and summarised for both initial states,
and a prefix scan over the summaries resolves the actual state. The split size only affects where
files are split, never how records are parsed.
"""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from bestiary.functions.csv_text import QUOTED_TEXT, RECORD_TEXT
from bestiary.operators.relational import derive, spread
from bestiary.shipping import ship_package
from bestiary.storage.direct import open_location
from bestiary.storage.folder import Folder

PIECE_BYTES = 4 * 2**20

_LINE_END = re.compile(rb"\n|\r(?=[^\n])")
_LOOKAHEAD_BYTES = 2**14
_RECORD = re.compile(rf"{RECORD_TEXT}(?:\r\n?|\n)".encode())
_ALL_QUOTES_CLOSED = re.compile(
    rf'(?:[^"]++|(?<=[^,\r\n])"|"{QUOTED_TEXT}")*+'.encode()
)


def read_csv_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` recursively, one row per split: ``file``, ``sent_at``, ``start``, ``content``.

    Only files larger than ``PIECE_BYTES`` are split.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    metadata = "_metadata.file_path AS file", "modificationTime AS sent_at"
    splits = files.where(f"length <= {PIECE_BYTES}").selectExpr(
        *metadata, "0L AS start", "content"
    )
    if Folder(spark, path).total_bytes() > PIECE_BYTES:
        large_files = files.where(f"length > {PIECE_BYTES}").selectExpr(
            *metadata, "length"
        )
        splits = splits.unionByName(_split_files(large_files).select(*splits.columns))
    return derive(splits, content="CAST(content AS string)")


def _split_files(files: DataFrame) -> DataFrame:
    blocks = derive(files, offset=f"explode(sequence(0L, length - 1, {PIECE_BYTES}L))")
    summaries = _map_blocks(
        derive(blocks, until=f"offset + {PIECE_BYTES}"),
        _summarise_block,
        "first_line bigint, first_record bigint, opens int, stays_open int",
    )
    # A block either flips the quote state, preserves it, or sets it regardless of the initial state.
    window = "OVER (PARTITION BY file ORDER BY offset)"
    flip_counts = derive(summaries, flips=f"sum(int(opens > stays_open)) {window}")
    last_known_state = (
        f"last(IF(opens = stays_open, opens + flips, NULL), true) {window}"
    )
    states = derive(
        flip_counts, ends_open=f"(coalesce({last_known_state}, 0) + flips) % 2"
    )
    boundaries = derive(
        states, start=f"IF(lag(ends_open) {window} = 1, first_record, first_line)"
    )
    splits = derive(
        boundaries.where("start IS NOT NULL"),
        end=f"coalesce(lead(start) {window}, length)",
    )
    return _map_blocks(splits.where("start < end"), _read_split, "content binary")


def _map_blocks(
    blocks: DataFrame, func: Callable[[pa.NativeFile, dict], dict], new_columns_ddl: str
) -> DataFrame:
    """Apply ``func`` to each row and its open ``file``, appending the columns it returns."""
    ship_package(blocks.sparkSession)
    spark_schema = DataType.fromDDL(
        ", ".join([*map(" ".join, blocks.dtypes), new_columns_ddl])
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            filesystem, path = open_location(block["file"])
            with filesystem.open_input_file(path) as file:
                yield pa.RecordBatch.from_pylist(
                    [block | func(file, block)], arrow_schema
                )

    return spread(blocks, "file", "offset").mapInArrow(process_batches, spark_schema)


def _summarise_block(file: pa.NativeFile, block: dict) -> dict:
    """Return a block's first record offset and final quote state for both initial quote states."""
    start, end = (
        _find_next_line_start(file, block[bound]) for bound in ("offset", "until")
    )
    lines = file.read_at(end - start, start)
    with_open_quote = b'"' + lines
    rest_of_record = _RECORD.match(with_open_quote)
    return {
        "first_line": start,
        "first_record": start + rest_of_record.end() - 1 if rest_of_record else None,
        "opens": int(not _ALL_QUOTES_CLOSED.fullmatch(lines)),
        "stays_open": int(not _ALL_QUOTES_CLOSED.fullmatch(with_open_quote)),
    }


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the position after the first line ending from ``offset`` on, or EOF if there is none.

    Offset 0 is already a line start and is returned unchanged.
    """
    while 0 < offset < file.size():
        if line_end := _LINE_END.search(file.read_at(_LOOKAHEAD_BYTES + 1, offset)):
            return offset + line_end.end()
        offset += _LOOKAHEAD_BYTES
    return min(offset, file.size())


def _read_split(file: pa.NativeFile, piece: dict) -> dict:
    return {"content": file.read_at(piece["end"] - piece["start"], piece["start"])}
