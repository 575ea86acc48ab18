"""Compute the word shingle sets of a corpus and the document frequency of each shingle.

One row per shingle would be expensive to shuffle, count and join back. Instead, documents are
partitioned into blocks and shingles into buckets, both bounded in size. Each block sends each bucket
one packed row of its distinct shingles in that bucket and receives one byte per shingle in response.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bestiary.llm.arrays import (
    counts_to_offsets,
    count_pairs,
    counts_to_row_indices,
    pack,
    concat_ranges,
    find_runs,
    unpack,
)
from bestiary.llm.tasks import Columns, arrow_schema, map_groups, slice_by_text_bytes
from bestiary.llm.words import Words, window_hashes
from bestiary.operators.relational import derive, task_count

_ROW_OVERHEAD_BYTES = 64
_BLOCKS_PER_BUCKET = 2
_COUNT_REQUEST_SCHEMA = "asker int, bucket int, keys binary, counts binary"
_COUNT_RESPONSE_SCHEMA = "asker int, bucket int, levels binary"


class ShingleSets:
    """The distinct shingles of a batch of texts, as 64-bit hashes.

    ``distinct`` holds the sorted unique hashes. Text ``owners[i]`` contains ``distinct[members[i]]``;
    these pairs are also sorted. Only ASCII letters are lowercased. A text with fewer than ``width``
    words produces a single shingle of all its words, and a text with no words produces none.
    """

    def __init__(self, texts: pa.ChunkedArray, width: int):
        hashed_chunks = [
            _hash_shingles(texts[row_slice], width)
            for row_slice in slice_by_text_bytes(texts)
        ]
        hashes, counts = map(np.concatenate, zip(*hashed_chunks))
        self.distinct, shingle_indices = np.unique(hashes, return_inverse=True)
        self.owners, self.members, _ = count_pairs(
            counts_to_row_indices(counts), shingle_indices
        )
        self.sizes = np.bincount(self.owners, minlength=len(texts))


def map_counted_sets(
    texts: DataFrame,
    width: int,
    func: Callable[[pa.ChunkedArray, ShingleSets, np.ndarray], Columns],
    columns: str,
    block_bytes: int,
) -> DataFrame:
    """Apply ``func(doc_ids, shingle_sets, levels)`` to blocks of about ``block_bytes`` of text.

    ``levels`` holds ``ceil(log2(document frequency))`` for each of ``shingle_sets.distinct``.
    Frequencies are corpus-wide, so a shingle has the same level in every block. Shingles with
    colliding hashes are counted together, so level 0 guarantees that no other document contains it.
    """
    total_bytes = texts.selectExpr(
        f"sum(octet_length(text) + {_ROW_OVERHEAD_BYTES})"
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    n_buckets = math.ceil(n_blocks / _BLOCKS_PER_BUCKET)
    # Shuffle the texts once and reuse the result for both passes over the blocks.
    partitioned = _partition_round_robin(
        derive(texts, block=f"int(pmod(xxhash64(doc_id), {n_blocks}))"), "block"
    )

    build_requests = partial(_build_count_requests, width=width, buckets=n_buckets)
    requests = map_groups(partitioned, ["block"], build_requests, _COUNT_REQUEST_SCHEMA)
    responses = map_groups(
        _partition_round_robin(requests, "bucket"),
        ["bucket"],
        _build_count_responses,
        _COUNT_RESPONSE_SCHEMA,
    )
    schema = arrow_schema(columns)

    def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        levels, _ = unpack(block_responses.sort_by("bucket")["levels"], np.uint8)
        shingle_sets = ShingleSets(block["text"], width)
        return pa.table(func(block["doc_id"], shingle_sets, levels), schema=schema)

    grouped_responses = _partition_round_robin(responses, "asker").groupBy("asker")
    return (
        partitioned.groupBy("block")
        .cogroup(grouped_responses)
        .applyInArrow(process_block, columns)
    )


def _partition_round_robin(df: DataFrame, id_column: str) -> DataFrame:
    """Partition groups round-robin by id. With few groups per task, hashing would cause skew."""
    return df.repartitionById(task_count(df.sparkSession), id_column)


def _hash_shingles(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
    lengths = words.counts + padding
    counts = np.maximum(lengths - width + 1, 0)
    return (
        window_hashes(padded, width)[
            concat_ranges(counts_to_offsets(lengths)[:-1], counts)
        ],
        counts,
    )


def _build_count_requests(block: pa.Table, width: int, buckets: int) -> Columns:
    """Pack a block's shingle keys and local document counts into one request row per bucket.

    The high 32 bits of a hash determine its bucket, so buckets follow the order of ``distinct``.
    """
    shingle_sets = ShingleSets(block["text"], width)
    bucket_ids = ((shingle_sets.distinct >> 32) * np.uint64(buckets) >> 32).view(
        np.int64
    )
    starts, sizes = find_runs(bucket_ids)
    return {
        "asker": pa.repeat(block["block"][0], len(starts)),
        "bucket": bucket_ids[starts],
        "keys": pack(shingle_sets.distinct.astype(np.uint32), sizes),
        "counts": pack(np.bincount(shingle_sets.members).astype(np.uint32), sizes),
    }


def _build_count_responses(bucket: pa.Table) -> Columns:
    keys, sizes = unpack(bucket["keys"], np.uint32)
    counts, _ = unpack(bucket["counts"], np.uint32)
    _, key_indices = np.unique(keys, return_inverse=True)
    levels = np.ceil(np.log2(np.bincount(key_indices, counts))).astype(np.uint8)
    return {
        "asker": bucket["asker"],
        "bucket": bucket["bucket"],
        "levels": pack(levels[key_indices], sizes),
    }
