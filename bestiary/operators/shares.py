"""Repartition narrow rows so that partition count, not partition size, grows with the input.

Map-side aggregation on a nearly unique key does not reduce the shuffle, but still loads a whole
file split into a hash table, which then spills. Repartitioning first lets the aggregation run on
small partitions instead.
"""

from pyspark.sql import DataFrame

from bestiary.operators.sizes import scanned_bytes

# Target Parquet input size per partition: about one million learnset rows.
SHARE_BYTES = 4 * 2**20
MAX_PARTITIONS = 100_000


def hash_partition(df: DataFrame, *keys: str) -> DataFrame:
    """Hash partition by ``keys``, so grouping by them needs no further shuffle."""
    return df.repartition(*_partition_count_args(df), *keys)


def range_partition(df: DataFrame, *keys: str) -> DataFrame:
    """Range partition by ``keys``, with the same partition count as ``hash_partition``.

    Spark reads the input twice because it samples the range boundaries first.
    """
    return df.repartitionByRange(*_partition_count_args(df), *keys)


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the partition count from the size of the files that ``df`` reads."""
    return min(-(-scanned_bytes(df) // SHARE_BYTES), MAX_PARTITIONS)


def _partition_count_args(df: DataFrame) -> list[int]:
    """Return the partition count as an argument list, empty for small inputs so Spark decides."""
    count = estimate_partition_count(df)
    return [count] if count > df.sparkSession.sparkContext.defaultParallelism else []
