"""Helpers for common DataFrame operations. Like ``selectExpr``, they take Spark SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr


def aggregate(df: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Return ``SELECT group_by, agg_exprs FROM df GROUP BY group_by``."""
    if not agg_exprs:
        return df.selectExpr(*group_by).distinct()
    return df.groupBy(*map(expr, group_by)).agg(*map(expr, agg_exprs))


def derive(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns({name: expr(sql) for name, sql in columns.items()})


def stack(rows: Iterable[Sequence[object]], *column_names: str) -> str:
    """Build a ``stack`` expression that unpivots one row into ``rows``, one value per column."""
    row_exprs = [", ".join(map(str, values)) for values in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(column_names)})"


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    combined_df = dfs[0]
    for df in dfs[1:]:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python worker."""
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` per ``table_name``, including empty tables, in one aggregation."""
    spark = next(iter(tables.values())).sparkSession
    tagged_dfs = [
        df.selectExpr(f"'{name}' AS table_name", "1 AS n")
        for name, df in tables.items()
    ]
    zero_counts_df = literal_rows(
        spark, [{"table_name": name, "n": 0} for name in tables]
    )
    return aggregate(
        union_all([*tagged_dfs, zero_counts_df]), ["table_name"], "sum(n) AS row_count"
    )


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition across all cores, for compute-heavy data too small for Spark to parallelize."""
    return df.repartition(task_count(df.sparkSession), *partition_cols)


def task_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of two per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(2 * spark.sparkContext.defaultParallelism, shuffle_partitions)
