"""Exact set similarity self-join that avoids comparing all pairs.

Uses prefix filtering (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", 2007):
with items globally ordered by ascending frequency, two similar sets must share an item in their
prefixes. Frequent items outside the prefixes therefore generate no candidate pairs. Sets are never
collected into a single row or task, so they can be arbitrarily large.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from bestiary.operators.joins import lookup, adaptive_skew_join, salted_join
from bestiary.operators.relational import aggregate, derive
from bestiary.storage.scratch import materialize

# Prevents floating-point error from shortening a prefix.
_EPSILON = 1e-9


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``members`` must have two columns (set id, item) and no duplicate rows. The result contains
    ``id`` (the lower of the two), ``other_id``, the ``shared`` item count and ``similarity``.
    """
    min_similarity = Fraction(str(threshold)).limit_denominator(10**6)
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    members = materialize(members.toDF("id", "item"))
    # Bucket the ranks so that large sets have few distinct values. Ties only lengthen a prefix.
    rank = "int(log2(count(*)) * 8) * 256 + (hash(item) & 255) AS rank"
    ranked = lookup(
        members, materialize(aggregate(members, ["item"], rank)), ["item"], "inner"
    )
    sets = _with_duplicate_counts(materialize(_summarize_sets(ranked, min_similarity)))

    # Search one representative per group of identical sets, then expand its pairs to the group.
    representatives = lookup(ranked, sets.filter("id = original"), ["id"], "inner")
    matches = _verify_candidates(
        _candidates(representatives, min_similarity), members, min_similarity
    )
    identical = sets.filter("id = original AND copies > 1").selectExpr(
        "id", "id", "size", "1D"
    )
    pairs = materialize(
        matches.union(identical).toDF("partner", "original", "shared", "similarity")
    )

    id_mapping = sets.selectExpr("original", "id")
    left_expanded = lookup(
        id_mapping.toDF("partner", "left_id"), pairs, ["partner"], "inner"
    )
    expanded = salted_join(left_expanded, id_mapping, "original", "id")
    return expanded.filter("partner != original OR left_id < id").selectExpr(
        "least(left_id, id) AS id",
        "greatest(left_id, id) AS other_id",
        "shared",
        "similarity",
    )


def _summarize_sets(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each set's ``size``, digests, 64-bit ``sketch`` and prefix cutoff ranks."""

    def prefix_cutoff_expr(min_overlap: Fraction) -> str:
        # At least this fraction of the set ranks at or above the first shared item.
        return f"percentile_disc({min_overlap - _EPSILON}) WITHIN GROUP (ORDER BY rank DESC)"

    return aggregate(
        ranked,
        ["id"],
        "count(*) AS size",
        "bit_xor(xxhash64(item)) AS digest",
        "bit_xor(xxhash64(item, 1)) AS second_digest",
        "bit_xor(shiftleft(1L, hash(item) & 63)) AS sketch",
        f"{prefix_cutoff_expr(threshold)} AS as_larger",
        f"{prefix_cutoff_expr(2 * threshold / (1 + threshold))} AS as_smaller",
    )


def _with_duplicate_counts(sets: DataFrame) -> DataFrame:
    """Add the number of identical sets as ``copies`` and their lowest id as ``original``."""
    fingerprint = ["digest", "second_digest", "size"]
    groups = aggregate(sets, fingerprint, "min(id) AS original", "count(*) AS copies")
    joined = lookup(sets, groups.filter("copies > 1"), fingerprint)
    return derive(
        joined, original="coalesce(original, id)", copies="coalesce(copies, 1)"
    )


def _candidates(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs that share a prefix item and pass the size and sketch filters."""
    prefixes = materialize(
        members.filter("rank <= as_larger").selectExpr(
            "item", "id", "size", "sketch", "rank <= as_smaller AS in_short_prefix"
        )
    )
    larger = prefixes.selectExpr("item", "id", "size", "sketch")
    smaller = prefixes.filter("in_short_prefix").selectExpr(
        "item", "id AS other_id", "size AS other_size", "sketch AS other_sketch"
    )
    # Each item flips one bit, so the Hamming distance between two sketches is a lower bound on
    # the size of their sets' symmetric difference.
    distance = "bigint(bit_count(sketch ^ other_sketch))"
    conditions = [
        "(other_size < size OR (other_size = size AND other_id < id))",
        _meets_threshold("other_size", threshold, "size"),
        _meets_threshold(
            f"size + other_size - {distance}",
            threshold,
            f"size + other_size + {distance}",
        ),
    ]
    pairs = salted_join(larger, smaller, "item", "other_id").filter(
        " AND ".join(conditions)
    )
    return pairs.selectExpr("id", "other_id", "size + other_size AS sizes").distinct()


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    items = adaptive_skew_join(
        candidates, members.toDF("other_id", "item"), ["other_id"], "inner"
    )
    shared_items = lookup(items, members, ["id", "item"], "left_semi")
    overlap_counts = aggregate(
        shared_items, ["id", "other_id", "sizes"], "count(*) AS shared"
    )
    return overlap_counts.filter(
        _meets_threshold("shared", threshold, "sizes - shared")
    ).selectExpr("id", "other_id", "shared", "shared / (sizes - shared) AS similarity")


def _meets_threshold(numerator: str, threshold: Fraction, denominator: str) -> str:
    """Build the SQL predicate ``numerator >= threshold * denominator``.

    Uses integer arithmetic so that pairs exactly at the threshold are included.
    """
    return f"({numerator}) * {threshold.denominator} >= ({denominator}) * {threshold.numerator}"
