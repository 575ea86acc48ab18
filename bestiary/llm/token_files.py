"""Write documents as binary token files for model training, and read them back.

An output folder contains shards and a Parquet ``manifest`` table, written last, that lists them.

* ``<shard>.bin`` contains the concatenated token ids of its documents as little-endian unsigned
  integers, with the width given by the manifest's ``id_bytes``.
* ``<shard>.idx`` contains ``INDEX_MAGIC`` followed by two Elias-Fano sequences: the document
  boundaries in the token array, from 0 to its length, and the ``doc_id`` values.

Each task attempt uses unique shard names, and Spark commits the manifest rows of only one attempt.
Orphaned files from a lost executor therefore never appear in the manifest and are never read.
"""

from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bestiary.llm.arrays import counts_to_offsets, pack
from bestiary.llm.documents import select_text_rows
from bestiary.llm.elias_fano import EliasFano
from bestiary.llm.tasks import Columns, map_batches, slice_by_size, iter_text_chunks
from bestiary.llm.tokenizing import ENCODING_CHUNK_BYTES, Encoder
from bestiary.operators.relational import derive, spread
from bestiary.storage.direct import open_location
from bestiary.storage.folder import Folder
from bestiary.storage.scratch import materialize, materialize_and_release

INDEX_MAGIC = b"EFTOKEN1"
_MANIFEST_SCHEMA = "shard string, id_bytes int, first_doc_id bigint, n_documents bigint, n_tokens bigint"
_MAX_SHARD_DOCUMENTS = 2**20
_DOCUMENTS_PER_READ = 2**14
_TOKENS_PER_READ = 2**20


def write_token_files(
    docs: DataFrame, target: str, encoder: Encoder, shard_tokens: int = 2**28
) -> DataFrame:
    """Tokenize all rows into a new folder, ordered by ``doc_id``, and return the manifest.

    A shard is closed shortly after reaching ``shard_tokens`` tokens. Null or empty text is encoded
    as just the end-of-document (EOD) token. Rows with a null id are dropped. Rows with duplicate
    ids, such as those upsampled by source mixing, are all written, ordered by text. Empty input
    produces an empty manifest. Texts are never truncated, and extra columns are ignored.
    """
    spark = docs.sparkSession
    folder = _create_output_folder(spark, target)
    folder_uri = folder.uri(".")
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = iter_text_chunks(batches, min(ENCODING_CHUNK_BYTES, shard_tokens))
        attempt_id = uuid4().hex
        for shard_index, first_chunk in enumerate(chunks):
            shard = f"{attempt_id}-{shard_index:06d}"
            yield _write_shard(
                folder_uri,
                shard,
                chain([first_chunk], chunks),
                broadcast_encoder.value,
                shard_tokens,
            )

    sorted_docs = (
        select_text_rows(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shards = materialize_and_release(
        map_batches(sorted_docs, write_partition, _MANIFEST_SCHEMA)
    )
    running_total = (
        "sum(n_tokens) OVER (ORDER BY first_doc_id, shard ROWS UNBOUNDED PRECEDING)"
    )
    derive(shards, start=f"{running_total} - n_tokens").write.parquet(
        folder.path("manifest")
    )
    return read_manifest(spark, target)


def read_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Read the manifest, one row per shard. ``start`` is the shard's global token offset."""
    manifest_path = Folder(spark, source).path("manifest")
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(manifest_path)


def read_token_files(spark: SparkSession, source: str) -> DataFrame:
    """Read every document in a folder as ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's global token offset. ``token_ids`` is binary, with four
    little-endian bytes per id regardless of the on-disk width, and includes the EOD token.
    """
    folder_uri = Folder(spark, source).uri(".")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(folder_uri, **shard)

    shards = spread(read_manifest(spark, source).select("shard", "id_bytes", "start"))
    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    return map_batches(shards, read_shards, schema)


def write_flat_token_files(docs: DataFrame, target: str, encoder: Encoder) -> DataFrame:
    """Write token ids with no sort, index or shuffle, for trainers that split on the EOD token.

    Returns ``doc_id``, the ``path`` of its file and its zero-based ``document_no`` in that file.
    Only the returned paths are guaranteed to be complete files. Null ids, duplicate ids and null or
    empty text are handled as in ``write_token_files``.
    """
    spark = docs.sparkSession
    folder_uri = _create_output_folder(spark, target).uri(".")
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = iter_text_chunks(batches, ENCODING_CHUNK_BYTES)
        if (first_chunk := next(chunks, None)) is None:
            return
        filename, n_written = f"{uuid4().hex}.bin", 0
        with _open_output_stream(folder_uri, filename) as output:
            for chunk in chain([first_chunk], chunks):
                output.write(broadcast_encoder.value.encode(chunk["text"])[0])
                yield {
                    "doc_id": chunk["doc_id"],
                    "path": pa.repeat(f"{folder_uri}/{filename}", len(chunk)),
                    "document_no": n_written + np.arange(len(chunk)),
                }
                n_written += len(chunk)

    schema = "doc_id bigint, path string, document_no bigint"
    return materialize(map_batches(select_text_rows(docs), write_partition, schema))


def _create_output_folder(spark: SparkSession, target: str) -> Folder:
    folder = Folder(spark, target)
    if folder.children("."):
        raise FileExistsError(f"{target} is not empty")
    return folder


def _open_output_stream(address: str, filename: str) -> pa.NativeFile:
    fs, root = open_location(address)
    fs.create_dir(root)
    return fs.open_output_stream(f"{root}/{filename}")


def _write_shard(
    address: str,
    shard: str,
    chunks: Iterator[pa.RecordBatch],
    encoder: Encoder,
    token_limit: int,
) -> Columns:
    """Encode and write chunks until the shard is full, then return its manifest row."""
    doc_ids = []
    lengths = []
    n_documents = 0
    n_tokens = 0
    with _open_output_stream(address, f"{shard}.bin") as output:
        for chunk in chunks:
            token_ids, counts = encoder.encode(chunk["text"])
            output.write(token_ids)
            doc_ids.append(chunk["doc_id"].to_numpy().copy())
            lengths.append(counts)
            n_documents, n_tokens = n_documents + len(chunk), n_tokens + len(token_ids)
            if n_tokens >= token_limit or n_documents >= _MAX_SHARD_DOCUMENTS:
                break
    with _open_output_stream(address, f"{shard}.idx") as output:
        output.write(INDEX_MAGIC)
        output.write(
            EliasFano.encode(counts_to_offsets(np.concatenate(lengths))).to_bytes()
        )
        output.write(EliasFano.encode(np.concatenate(doc_ids)).to_bytes())
    return {
        "shard": [shard],
        "id_bytes": [encoder.dtype.itemsize],
        "first_doc_id": doc_ids[0][:1],
        "n_documents": [n_documents],
        "n_tokens": [n_tokens],
    }


def _read_shard(
    address: str, shard: str, id_bytes: int, start: int
) -> Iterator[Columns]:
    fs, root = open_location(address)
    with fs.open_input_file(f"{root}/{shard}.idx") as index_file:
        if index_file.read(len(INDEX_MAGIC)) != INDEX_MAGIC:
            raise ValueError(f"{shard}.idx is no token index")
        boundaries = EliasFano.read(index_file)
        doc_ids = EliasFano.read(index_file)
    with fs.open_input_file(f"{root}/{shard}.bin") as token_file:
        if (
            token_file.size()
            != boundaries.select(np.array([doc_ids.count]))[0] * id_bytes
        ):
            raise ValueError(f"{shard}.bin does not have the size that its index gives")
        for batch_start in range(0, doc_ids.count, _DOCUMENTS_PER_READ):
            doc_indices = np.arange(
                batch_start, min(batch_start + _DOCUMENTS_PER_READ, doc_ids.count)
            )
            starts = boundaries.select(doc_indices)
            lengths = boundaries.select(doc_indices + 1) - starts
            for row_slice in slice_by_size(lengths, _TOKENS_PER_READ):
                content = token_file.read_at(
                    lengths[row_slice].sum() * id_bytes, starts[row_slice][0] * id_bytes
                )
                token_ids = np.frombuffer(content, f"<u{id_bytes}")
                yield {
                    "doc_id": doc_ids.select(doc_indices[row_slice]),
                    "start": start + starts[row_slice],
                    "n_tokens": lengths[row_slice],
                    "token_ids": pack(token_ids.astype("<u4"), lengths[row_slice]),
                }
