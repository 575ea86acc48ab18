"""Deduplicate, compare and update rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bestiary.functions.scalars import all_non_null
from bestiary.operators.joins import lookup, prefilter_by_keys
from bestiary.operators.relational import aggregate, derive


def keep_first_per_key(
    df: DataFrame, key: Sequence[str], order_col: str = "line_no"
) -> DataFrame:
    """Return the row with the lowest ``order_col`` per key, dropping rows with a null in the key.

    Rows that tie on ``order_col`` must be identical. Uses an aggregate rather than a window, so
    duplicates are combined before the shuffle and unused columns are pruned.
    """
    return _select_row_per_key(df.filter(all_non_null(key)), key, "min", order_col)


def keep_last_per_key(
    df: DataFrame, key: Sequence[str], order_col: str = "line_no"
) -> DataFrame:
    """Like ``keep_first_per_key``, but keep the row with the highest ``order_col``."""
    return _select_row_per_key(df.filter(all_non_null(key)), key, "max", order_col)


def deduplicate_non_null_keys(
    df: DataFrame, key: Sequence[str], order_col: str = "line_no"
) -> DataFrame:
    """Like ``keep_first_per_key``, but keep rows with a null in the key so they can be reported."""
    tagged_df = derive(df, _keyless=f"IF({all_non_null(key)}, NULL, {order_col})")
    return _select_row_per_key(tagged_df, [*key, "_keyless"], "min", order_col).drop(
        "_keyless"
    )


def flag_duplicates(
    df: DataFrame, key: Sequence[str], flag_col: str, order_col: str = "line_no"
) -> DataFrame:
    """Add ``flag_col``, indicating whether an earlier row has the same key."""
    key_stats_df = aggregate(
        df, key, f"min({order_col}) AS _first", "count(*) AS _rows"
    )
    joined_df = lookup(df, key_stats_df.filter("_rows > 1").drop("_rows"), key)
    return derive(
        joined_df, **{flag_col: f"coalesce({order_col} > _first, false)"}
    ).drop("_first")


def missing_from(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``."""
    return df.join(
        prefilter_by_keys(existing_df.select(*key), df, key), list(key), "left_anti"
    )


def update_from(df: DataFrame, updates_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Update rows that match on ``key``, overwriting the columns present in ``updates_df``.

    ``updates_df`` must have one row per key. Its nulls also overwrite existing values.
    """
    update_cols = [column for column in updates_df.columns if column not in key]
    packed_df = updates_df.selectExpr(
        *key, f"struct({', '.join(update_cols)}) AS _patch"
    )
    select_exprs = [
        (
            f"IF(_patch IS NULL, {name}, _patch.{name}) AS {name}"
            if name in update_cols
            else name
        )
        for name in df.columns
    ]
    return df.join(packed_df, list(key), "left").selectExpr(*select_exprs)


def _select_row_per_key(
    df: DataFrame, key: Sequence[str], agg_fn: str, order_col: str
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in (*key, order_col)]
    agg_exprs = (f"{agg_fn}_by({name}, {order_col}) AS {name}" for name in value_cols)
    return aggregate(df, key, *agg_exprs, f"{agg_fn}({order_col}) AS {order_col}")
