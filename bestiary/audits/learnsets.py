"""Audit the rows that the learnsets load silently rejects or deduplicates."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.functions.scalars import all_non_null
from bestiary.operators.bitsets import bitset_agg, block_index
from bestiary.operators.joins import flag_orphans, join_list, filter_known_ids, lookup
from bestiary.operators.relational import aggregate, derive
from bestiary.operators.shares import hash_partition
from bestiary.plans.conversion import convert, get_required_parent_ids
from bestiary.plans.tables import LEARNSETS
from bestiary.sources.raw import RawSources
from bestiary.storage.scratch import materialize

REJECTION_REASONS = ("unknown_method", "unknown_form", "unknown_move", "rejected")


def with_rejection_reason(df: DataFrame, sources: RawSources) -> DataFrame:
    """Add ``learn_method`` and ``fault`` (the first match in ``REJECTION_REASONS``) to raw rows."""
    methods_df = sources.names("move_methods").selectExpr(
        "id AS method_id", "identifier AS learn_method", "true AS known_method"
    )
    df = flag_orphans(df, get_required_parent_ids(LEARNSETS, sources))
    return derive(
        join_list(df, methods_df, ["method_id"], "left"),
        fault="""CASE
            WHEN known_method IS NULL THEN 'unknown_method'
            WHEN unknown_form_id THEN 'unknown_form'
            WHEN unknown_move_id THEN 'unknown_move'
            WHEN version_group_id IS NULL OR learn_method IS NULL THEN 'rejected' END""",
    )


def learnset_load_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Break down ``rows_read`` per game into rejection reasons, ``repeated`` and ``loaded``."""
    sources = RawSources(spark, source)
    flagged_df = hash_partition(
        with_rejection_reason(sources.table("learnsets"), sources), *LEARNSETS.key
    )
    key_counts_df = aggregate(flagged_df, [*LEARNSETS.key, "fault"], "count(*) AS n")
    return aggregate(
        key_counts_df,
        ["version_group_id"],
        "sum(n) AS rows_read",
        *(
            f"sum(IF(fault = '{reason}', n, 0)) AS {reason}"
            for reason in REJECTION_REASONS
        ),
        "sum(IF(fault IS NULL, n - 1, 0)) AS repeated",
        "count_if(fault IS NULL) AS loaded",
    )


def learnset_lost_levels(spark: SparkSession, source: str) -> DataFrame:
    """Report ``kept_level`` and ``lost_levels`` for entries with conflicting source levels.

    Conflicts are rare. A first pass aggregates each form, move and method across games to find
    groups with duplicate games and differing levels, so only their rows are shuffled individually.
    """
    sources = RawSources(spark, source)
    key = LEARNSETS.key
    converted_df = convert(
        LEARNSETS, sources.file("learnsets"), sources, keep_orphans=True
    )
    learnsets_df = converted_df.filter(all_non_null(key)).selectExpr(
        "*", block_index("version_group_id")
    )
    group_keys = ["form_id", "move_id", "learn_method", "block"]
    has_duplicate_game = f"count(*) > bit_count({bitset_agg('version_group_id')})"
    groups_df = aggregate(
        learnsets_df,
        group_keys,
        f"{has_duplicate_game} AND min(level) < max(level) AS suspect",
    )
    candidates_df = groups_df.filter("suspect")
    for column, parent_ids in get_required_parent_ids(LEARNSETS, sources).items():
        candidates_df = filter_known_ids(candidates_df, column, parent_ids)

    entries_df = aggregate(
        lookup(learnsets_df, materialize(candidates_df), group_keys, "left_semi"),
        key,
        "min_by(level, line_no) AS kept_level",
        "collect_set(level) AS levels",
    )
    return entries_df.filter("size(levels) > 1").selectExpr(
        *key,
        "kept_level",
        "sort_array(array_remove(levels, kept_level)) AS lost_levels",
    )
