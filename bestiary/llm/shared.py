"""Share large arrays built in one task with all other tasks through scratch space.

Unlike a broadcast variable, the data never passes through the driver. Files on a mounted
filesystem are memory-mapped, so all Python workers on a node share one copy.
"""

import mmap
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from tempfile import TemporaryFile
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from bestiary.llm.tasks import Columns, map_batches
from bestiary.storage.direct import open_location
from bestiary.storage.folder import Folder
from bestiary.storage.scratch import scratch_path

# Align buffers because NumPy copies an unaligned array on every search.
_ALIGNMENT = 64


@dataclass(frozen=True)
class SharedValue[Value]:
    """Handle to a serialized value: its URI and the sizes of its pickle and out-of-band buffers."""

    address: str
    sizes: tuple[int, ...]

    @property
    def value(self) -> Value:
        """The deserialized value, which must not be mutated. Each worker caches the last one read."""
        return _read(self)


def share[Value](
    df: DataFrame, build: Callable[[pa.Table], Value], folder: str | None = None
) -> SharedValue[Value]:
    """Run ``build`` on materialized rows in one task and write the result to ``folder``.

    ``folder`` defaults to scratch space. The caller must ensure that ``df`` is bounded in size.
    """
    spark = df.sparkSession
    schema = to_arrow_schema(df.schema)
    folder_uri = Folder(spark, folder or scratch_path(spark, "shared")).uri("values")

    def build_and_write(batches: Iterator[pa.RecordBatch]) -> list[Columns]:
        return [_write(build(_spool_to_disk(batches, schema)), folder_uri)]

    [file_info] = map_batches(
        df.coalesce(1), build_and_write, "address string, sizes array<bigint>"
    ).collect()
    return SharedValue(file_info.address, tuple(file_info.sizes))


def _spool_to_disk(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> pa.Table:
    """Spool batches to local disk and return a memory-mapped table that can be read repeatedly."""
    with TemporaryFile() as file:
        with pa.ipc.new_stream(file, schema) as stream:
            for batch in batches:
                stream.write_batch(batch.cast(schema))
        file.flush()
        mapped_file = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    return pa.ipc.open_stream(pa.py_buffer(mapped_file)).read_all()


def _write(value: object, folder: str) -> Columns:
    """Serialize ``value`` to a uniquely named file so that task attempts never collide."""
    buffers, filename = [], uuid4().hex
    pickled = pickle.dumps(value, protocol=5, buffer_callback=buffers.append)
    parts = [pickled, *(buffer.raw() for buffer in buffers)]
    fs, root = open_location(folder)
    fs.create_dir(root)
    with fs.open_output_stream(f"{root}/{filename}") as file:
        for part in parts:
            file.write(part)
            file.write(bytes(-len(part) % _ALIGNMENT))
    return {"address": [f"{folder}/{filename}"], "sizes": [list(map(len, parts))]}


@lru_cache(maxsize=1)
def _read[Value](shared: SharedValue[Value]) -> Value:
    fs, path = open_location(shared.address)
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    with open_file(path) as file:
        parts = [
            file.read_buffer(size + -size % _ALIGNMENT)[:size] for size in shared.sizes
        ]
    return pickle.loads(parts[0], buffers=parts[1:])
