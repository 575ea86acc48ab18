"""Assign global row numbers without moving all rows to a single partition."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from bestiary.operators.joins import join_list
from bestiary.operators.relational import aggregate, derive
from bestiary.storage.scratch import materialize

# The counter is the largest column in narrow rows, and the default codec barely compresses it.
_COMPRESSION_OPTIONS = {"compression": "zstd"}


def with_position(df: DataFrame, *order_cols: str) -> DataFrame:
    """Add a consecutive, one-based ``position`` ordered by ``order_cols``, which must not tie."""
    sorted_df = derive(
        df.orderBy(*order_cols),
        _range="spark_partition_id()",
        _row="monotonically_increasing_id()",
    )
    return number_runs(sorted_df, ["_range"], "_row").drop("_range", "_row")


def number_runs(df: DataFrame, run_cols: Sequence[str], counter_col: str) -> DataFrame:
    """Add a global ``position`` to rows grouped into sorted runs, with about one run per task.

    ``run_cols`` identify and order the runs. Within a run, ``counter_col`` increments by one from
    any starting value. The rows are materialized first so that task retries cannot change these
    values, and only per-run statistics are collected to the driver.
    """
    materialized_df = materialize(df, _COMPRESSION_OPTIONS)
    run_stats = aggregate(
        materialized_df, run_cols, "count(*) AS size", f"max({counter_col}) AS last"
    ).toArrow()
    run_stats = run_stats.sort_by([(column, "ascending") for column in run_cols])
    offsets = pa.array(
        run_stats["size"].to_numpy().cumsum() - run_stats["last"].to_numpy()
    )
    offsets_df = df.sparkSession.createDataFrame(
        run_stats.select(run_cols).append_column("_shift", offsets)
    )
    return derive(
        join_list(materialized_df, offsets_df, run_cols),
        position=f"{counter_col} + _shift",
    ).drop("_shift")
