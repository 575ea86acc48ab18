"""Count the tokens per document in flat, unindexed token files.

Files are split into blocks, which tasks scan for the end-of-document (EOD) token. A document may
span many blocks. A prefix scan over one summary row per block computes the number of documents
completed before each block and the start offset of the document in progress.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bestiary.llm.tasks import Columns, map_batches
from bestiary.operators.relational import derive, spread
from bestiary.storage.direct import open_location
from bestiary.storage.scratch import materialize


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Return the ``path`` of each file in ``folder`` whose name matches the glob ``pattern``."""
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return listing.selectExpr("_metadata.file_path AS path")


def count_tokens(
    files: DataFrame, end_id: int, id_bytes: int = 2, block_tokens: int = 2**22
) -> DataFrame:
    """Count the tokens of each document in the files listed in the ``path`` column.

    Token ids are little-endian unsigned integers of ``id_bytes`` bytes. Returns one row per document
    with ``path``, ``document_no`` and ``start`` (both zero-based within the file), ``n_tokens``
    (including the EOD token ``end_id``) and ``terminated``.

    Two consecutive EOD tokens produce a one-token document. Tokens after a file's last EOD token
    form an unterminated document, and trailing bytes too short for a token id are ignored. Paths
    are deduplicated. Null paths, empty files and empty input produce no rows. Documents may be of
    any length, and extra columns are ignored.
    """
    paths = spread(files.select("path").dropna().distinct())
    file_sizes = map_batches(
        paths,
        lambda batches: map(_get_file_sizes, batches),
        "path string, bytes bigint",
    )
    blocks = derive(
        file_sizes.selectExpr("path", f"bytes DIV {id_bytes} AS size").filter(
            "size > 0"
        ),
        offset=f"explode(sequence(0L, size - 1, {block_tokens}L))",
    )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            n_tokens = min(block_tokens, block["size"] - block["offset"])
            is_end = (
                _read_ids(block["path"], block["offset"], n_tokens, id_bytes) == end_id
            )
            is_unterminated = (
                block["offset"] + n_tokens == block["size"] and not is_end[-1]
            )
            is_end[-1] |= is_unterminated
            if len(ends := np.flatnonzero(is_end) + 1):
                yield {
                    "path": [block["path"]],
                    "offset": [block["offset"]],
                    "n_ends": [len(ends)],
                    "last_end": block["offset"] + ends[-1:],
                    "breaks_off": [is_unterminated],
                    "ends": [ends.astype(np.int32)],
                }

    schema = (
        "path string, offset bigint, n_ends bigint, last_end bigint, breaks_off boolean, "
        "ends array<int>"
    )
    return _merge_block_boundaries(
        materialize(map_batches(spread(blocks), scan_blocks, schema))
    )


def _merge_block_boundaries(blocks: DataFrame) -> DataFrame:
    """Convert block-relative ``ends`` to file-level document spans.

    ``blocks`` contains only the blocks in which at least one document ends.
    """
    file_window = "OVER (PARTITION BY path ORDER BY offset)"
    prefix_scan = blocks.selectExpr(
        "path",
        "offset",
        f"sum(n_ends) {file_window} - n_ends AS documents_before",
        f"lag(last_end, 1, 0) {file_window} AS open_since",
    )
    starts_expr = (
        "transform(ends, (end, i) -> IF(i = 0, open_since, offset + ends[i - 1]))"
    )
    joined = derive(blocks.join(prefix_scan, ["path", "offset"]), starts=starts_expr)
    documents = joined.selectExpr(
        "*", "posexplode(arrays_zip(starts, ends)) AS (number, span)"
    )
    return documents.selectExpr(
        "path",
        "documents_before + number AS document_no",
        "span.starts AS start",
        "offset + span.ends - span.starts AS n_tokens",
        "NOT (breaks_off AND number = n_ends - 1) AS terminated",
    )


def _get_file_sizes(batch: pa.RecordBatch) -> Columns:
    sizes = []
    for fs, path in map(open_location, batch["path"].to_pylist()):
        with fs.open_input_file(path) as file:
            sizes.append(file.size())
    return {"path": batch["path"], "bytes": sizes}


def _read_ids(uri: str, offset: int, n_tokens: int, id_bytes: int) -> np.ndarray:
    fs, path = open_location(uri)
    with fs.open_input_file(path) as file:
        return np.frombuffer(
            file.read_at(n_tokens * id_bytes, offset * id_bytes), f"<u{id_bytes}"
        )
