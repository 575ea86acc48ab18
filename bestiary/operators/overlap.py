"""Count members that share a group, without a pairwise self-join of the members."""

from pyspark.sql import DataFrame

from bestiary.operators.joins import adaptive_skew_join
from bestiary.operators.relational import aggregate, derive
from bestiary.storage.scratch import materialize

# Sets of up to this many groups are expanded into their non-empty subsets (at most 4,095).
MAX_EXPANDED_GROUPS = 12


def overlap_counts(members_df: DataFrame) -> DataFrame:
    """For each distinct non-empty ``groups``, count the members in any of them as ``overlap``.

    ``members_df`` has one row per member with its ``groups`` as a sorted array. Members with equal
    sets are counted together, and the size of each union of groups is computed from intersection
    sizes by inclusion-exclusion. The rare sets with too many subsets to expand are joined against
    the other sets instead. Both methods are exact.
    """
    sets_df = materialize(
        aggregate(members_df.filter("size(groups) > 0"), ["groups"], "count(*) AS n")
    )
    small_sets_df = sets_df.filter(f"size(groups) <= {MAX_EXPANDED_GROUPS}")
    large_sets_df = sets_df.filter(f"size(groups) > {MAX_EXPANDED_GROUPS}")
    terms_df = _inclusion_exclusion(small_sets_df)
    if not large_sets_df.isEmpty():
        terms_df = terms_df.union(
            _count_overlapping_members(large_sets_df, sets_df)
        ).union(_count_overlapping_members(small_sets_df, large_sets_df))
    return aggregate(terms_df, ["groups"], "sum(term) AS overlap")


def _inclusion_exclusion(sets_df: DataFrame) -> DataFrame:
    masks_df = derive(
        sets_df, choice="explode(sequence(1, shiftleft(1, size(groups)) - 1))"
    )
    subsets_df = derive(
        masks_df, subset="filter(groups, (id, i) -> getbit(choice, i) = 1)"
    )
    intersections_df = aggregate(subsets_df, ["subset"], "sum(n) AS in_all")
    return subsets_df.join(intersections_df, "subset").selectExpr(
        "groups", "IF(size(subset) % 2 = 1, in_all, -in_all) AS term"
    )


def _count_overlapping_members(
    sets_df: DataFrame, other_sets_df: DataFrame
) -> DataFrame:
    """For each set, return the member count of every intersecting set in ``other_sets_df``.

    Pairs are deduplicated by keeping only the match on their lowest shared group.
    """
    pairs_df = adaptive_skew_join(
        sets_df.selectExpr("groups", "explode(groups) AS id"),
        other_sets_df.selectExpr("groups AS other", "n", "explode(groups) AS id"),
        ["id"],
        "inner",
    )
    return pairs_df.filter("id = array_min(array_intersect(groups, other))").selectExpr(
        "groups", "n"
    )
