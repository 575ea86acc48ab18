"""Helpers for inspecting the physical plans of the DataFrames a job writes."""

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame, SparkSession


def get_plan_outline(df: DataFrame) -> str:
    """Return the physical plan with one operator per line, root first."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def find_shuffles(df: DataFrame, column: str) -> list[tuple[str, str]]:
    """Return the partitioning type and child operator name of each shuffle on ``column``."""
    return re.findall(
        rf"Exchange (hash|range)partitioning.*\b{column}#.*\n\W+(\w+)",
        get_plan_outline(df),
    )


def record_writes(spark: SparkSession, monkeypatch) -> list[DataFrame]:
    """Patch ``DataFrame.write`` and return a list that captures each DataFrame written afterwards."""
    written_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    return written_dfs
