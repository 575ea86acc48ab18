"""Skew-tolerant joins between a large DataFrame and a keyed lookup table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bestiary.operators.relational import aggregate, derive, spread
from bestiary.operators.sizes import fits_broadcast, is_small_table
from bestiary.storage.scratch import materialize

# Target number of right-side rows per salt bucket in ``salted_join``.
TILE_ROWS = 256
# Maximum number of 64-bit words, one per row, in the ``prefilter_with_bloom`` Bloom filter.
FILTER_WORDS = 2**18


def lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Use a broadcast join if ``table`` is small, and ``adaptive_skew_join`` otherwise."""
    if fits_broadcast(table):
        return rows.join(table.hint("broadcast"), list(key), how)
    return adaptive_skew_join(rows, prefilter_by_keys(table, rows, key), key, how)


def hashed_lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``lookup``, but use a hash join to avoid sorting. Expects one narrow table row per key.

    Each task holds only its partition of ``table`` in memory, however many rows a hot key has.
    """
    if fits_broadcast(table):
        return lookup(rows, table, key, how)
    return adaptive_skew_join(rows, table.hint("shuffle_hash"), key, how)


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter a large table, keeping at least the rows whose key appears in ``rows``.

    If ``rows`` is small, such as a streaming micro-batch, a broadcast semi join on its keys filters
    the table, leaving very little for a later join to shuffle.
    """
    keys_df = rows.select(*key)
    if fits_broadcast(keys_df):
        return table.join(keys_df.distinct().hint("broadcast"), list(key), "left_semi")
    return table


def prefilter_with_bloom(
    table: DataFrame, rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Prefilter a large table, keeping at least the rows that match ``rows`` on ``columns``.

    Unlike the keys in ``prefilter_by_keys``, a Bloom filter can be broadcast for any input size.
    The false positive rate is 1% at a million distinct values and rises beyond that. The columns
    must have the same types on both sides.
    """
    hash_expr = f"xxhash64({', '.join(columns)})"
    word_index = f"pmod({hash_expr}, {FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {n}) & 63))" for n in (46, 52, 58)
    )
    masks_df = rows.selectExpr(f"{word_index} AS _word", f"{bitmask} AS _bits")
    bloom_df = aggregate(masks_df, ["_word"], "bit_or(_bits) AS _bits")
    might_contain = expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")
    return table.join(bloom_df.hint("broadcast"), might_contain, "left_semi")


def join_list(
    rows: DataFrame, short_list: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``lookup``, but broadcast a small fixed-size table even when other broadcasts are off.

    Shuffling on its low-cardinality key would concentrate all rows in a few tasks.
    """
    if is_small_table(short_list):
        return rows.join(short_list.hint("broadcast"), list(key), how)
    return lookup(rows, short_list, key, how)


def adaptive_skew_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Shuffle join so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and no later
    step relies on the join's partitioning. A table that was just grouped by the key breaks the
    first condition, and grouping the result by the key breaks the second. Adding a temporary join
    column derived from the key forces dedicated shuffles, which satisfies both.
    """
    derived_key = f"length(CAST({key[0]} AS string))"
    left_df = derive(rows, _echo=derived_key)
    right_df = derive(table, _echo=derived_key)
    return left_df.join(right_df, [*key, "_echo"], how).drop("_echo")


def salted_join(
    left_df: DataFrame, right_df: DataFrame, key: str, right_id_col: str
) -> DataFrame:
    """Inner join with salting, for keys that have many rows on both sides.

    Such keys are small in bytes but expensive to join, so AQE would not split them. Right-side rows
    are salted into as many buckets as needed, and left-side rows are replicated to every bucket.
    """
    bucket_counts_df = aggregate(
        right_df, [key], f"int(ceil(count(*) / {TILE_ROWS})) AS _tiles"
    )
    hot_keys_df = materialize(bucket_counts_df.filter("_tiles > 1"))
    num_buckets = "coalesce(_tiles, 1)"
    replicated_df = derive(
        lookup(left_df, hot_keys_df, [key]),
        _tile=f"explode(sequence(0, {num_buckets} - 1))",
    )
    salted_df = derive(
        lookup(right_df, hot_keys_df, [key]),
        _tile=f"pmod(hash({right_id_col}), {num_buckets})",
    )
    joined_df = spread(replicated_df.drop("_tiles"), key, "_tile").join(
        salted_df.drop("_tiles"), [key, "_tile"]
    )
    return joined_df.drop("_tile")


def filter_known_ids(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Keep rows whose ``column`` is in ``ids``, a one-column DataFrame that may have duplicates."""
    ids = ids.toDF(column)
    if fits_broadcast(ids):
        return rows.join(ids.distinct().hint("broadcast"), column, "left_semi")
    candidates_df = prefilter_by_keys(ids, rows, [column]).distinct()
    return adaptive_skew_join(rows, candidates_df, [column], "left_semi")


def flag_known_ids(
    rows: DataFrame,
    column: str,
    ids: DataFrame,
    flag_col: str,
    join_fn: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Add ``flag_col``, indicating whether ``column`` is in ``ids``, which must be distinct."""
    joined_df = join_fn(
        rows,
        ids.toDF(column).selectExpr(column, f"true AS {flag_col}"),
        [column],
        "left",
    )
    return derive(joined_df, **{flag_col: f"{flag_col} IS NOT NULL"})


def drop_orphans(rows: DataFrame, known_ids: Mapping[str, DataFrame]) -> DataFrame:
    """Like ``filter_known_ids`` on several columns, for data cheap to scan but too big to shuffle.

    When the known ids are too large to broadcast, there are usually still few orphan keys. These
    are computed eagerly from the column's distinct values, then filter the rows without a shuffle.
    """
    valid_df = rows
    for column, ids in known_ids.items():
        ids = ids.toDF(column)
        if fits_broadcast(ids):
            valid_df = valid_df.join(
                ids.distinct().hint("broadcast"), column, "left_semi"
            )
        else:
            orphans_df = _find_orphan_keys(rows, column, ids)
            valid_df = lookup(
                valid_df.filter(f"{column} IS NOT NULL"),
                orphans_df,
                [column],
                "left_anti",
            )
    return valid_df


def flag_orphans(rows: DataFrame, known_ids: Mapping[str, DataFrame]) -> DataFrame:
    """Like ``drop_orphans``, but keep all rows and add ``unknown_<column>`` for each column."""
    flagged_df = rows
    for column, ids in known_ids.items():
        ids = ids.toDF(column)
        flag_col = f"unknown_{column}"
        if fits_broadcast(ids):
            lookup_df = ids.distinct()
            is_unknown = f"NOT {flag_col}"
        else:
            lookup_df = _find_orphan_keys(rows, column, ids)
            is_unknown = f"{flag_col} OR {column} IS NULL"
        flagged_df = derive(
            flag_known_ids(flagged_df, column, lookup_df, flag_col),
            **{flag_col: is_unknown},
        )
    return flagged_df


def anti_join_groups(grouped_df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Return the aggregated rows whose ``column`` is not in ``ids``, a one-column DataFrame.

    Spark may push an anti join below the aggregation, which shuffles and sorts every input row and
    sends all rows of a hot key to one task. An outer join is not pushed down.
    """
    known_df = ids.toDF(column).distinct().selectExpr(column, "true AS _known")
    return (
        grouped_df.join(known_df, column, "left")
        .filter("_known IS NULL")
        .select(*grouped_df.columns)
    )


def _find_orphan_keys(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    keys_df = rows.select(column).distinct()
    return materialize(
        anti_join_groups(keys_df, column, prefilter_by_keys(ids, rows, [column]))
    )
