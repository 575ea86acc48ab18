"""Run NumPy code in Spark tasks on chunks bounded by byte size rather than row count."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from bestiary.llm.arrays import counts_to_offsets, find_runs
from bestiary.shipping import ship_package

type Columns = Mapping[str, object]

# Small enough for the arrays derived from one chunk of text to fit in the CPU cache.
CHUNK_BYTES = 2**20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * 2**20


def prepare(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless already configured."""
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous row slices. Each may exceed ``limit`` by less than its last row's size."""
    for start, count in zip(*find_runs(counts_to_offsets(sizes)[:-1] // limit)):
        yield slice(start, start + count)


def slice_by_text_bytes(
    texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Apply ``slice_by_size`` to the byte lengths of ``texts``. A single text is never split."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of about ``limit`` bytes of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_text_bytes(batch["text"], limit)
    )


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow form of a column list such as ``"doc_id bigint, text string"``."""
    return to_arrow_schema(DataType.fromDDL(columns))


def map_batches(
    rows: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    columns: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a ``task`` that yields mappings of column names to arrays."""
    prepare(rows.sparkSession)
    schema = arrow_schema(columns)
    return rows.mapInArrow(
        lambda batches: (
            pa.record_batch(result, schema=schema) for result in task(batches)
        ),
        columns,
    )


def map_chunks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], columns: str
) -> DataFrame:
    """Apply ``func`` to each chunk of ``rows``, which must have a ``text`` column."""
    return map_batches(
        rows, lambda batches: map(func, iter_text_chunks(batches)), columns
    )


def map_groups(
    rows: DataFrame,
    group_keys: list[str],
    func: Callable[[pa.Table], Columns],
    columns: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that groups are bounded in size."""
    prepare(rows.sparkSession)
    schema = arrow_schema(columns)
    return rows.groupBy(*group_keys).applyInArrow(
        lambda group: pa.table(func(group), schema=schema), columns
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of texts and returns ``return_type``."""
    prepare(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice]).cast(arrow_type)
            for row_slice in slice_by_text_bytes(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply, return_type)
