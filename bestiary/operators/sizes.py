"""Size checks for broadcasts and large shuffles. They use file sizes and trigger no Spark job."""

from pyspark.sql import DataFrame

# Lookup tables such as types or learn methods do not grow with the catalogue. Any that still
# exceed this limit are treated as regular tables.
SHORT_LIST_BYTES = 8 * 2**20
# Maximum ratio of in-memory size to Parquet size for narrow, low-cardinality numeric rows.
EXPANSION_FACTOR = 20
_UNKNOWN_BYTES = 2**63 - 1


def fits_broadcast(table: DataFrame) -> bool:
    """Whether ``table`` is within ``spark.sql.autoBroadcastJoinThreshold`` even once unpacked.

    Spark sizes a join as the product of its sides. A table with one row per key is no larger than
    the files that it reads, so these are a bound too, and often a far closer one.
    """
    plan = table._jdf.queryExecution().optimizedPlan()
    limit = table._jdf.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    return (
        EXPANSION_FACTOR * _estimate(plan) <= limit
        or EXPANSION_FACTOR * _input_bytes(plan) <= limit
    )


def is_small_table(table: DataFrame) -> bool:
    """Check whether the input files of ``table`` total at most ``SHORT_LIST_BYTES``."""
    return _input_bytes(table._jdf.queryExecution().analyzed()) <= SHORT_LIST_BYTES


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the files that ``df`` reads, or 0 if unknown."""
    size = _input_bytes(df._jdf.queryExecution().analyzed())
    return size if size < _UNKNOWN_BYTES else 0


def _estimate(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _input_bytes(plan) -> int:
    scans = plan.collectLeaves()
    return sum(_estimate(scans.apply(index)) for index in range(scans.size()))
