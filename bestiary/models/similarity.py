"""Find forms with similar movesets or stats."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.functions.scalars import STATS
from bestiary.operators.clustering import k_means
from bestiary.operators.neighbours import nearest_neighbours
from bestiary.operators.set_similarity import find_similar_sets
from bestiary.plans.catalogue import open_catalogue
from bestiary.plans.overview import get_complete_form_stats
from bestiary.storage.scratch import materialize

_STAT_NAMES = list(STATS.values())


def similar_movesets(
    spark: SparkSession, folder: str, threshold: float = 0.8
) -> DataFrame:
    """Return all pairs of forms whose movesets have a Jaccard similarity of at least ``threshold``.

    A form's moveset covers all games and learn methods. The search is exact.
    """
    form_moves = open_catalogue(spark, folder).summarise(
        "learnsets", ["form_id", "move_id"]
    )
    pairs = find_similar_sets(form_moves, threshold)
    return pairs.toDF("form_id", "other_form_id", "shared_moves", "similarity")


def nearest_forms_by_stats(
    spark: SparkSession, folder: str, count: int = 5
) -> DataFrame:
    """Find the exact Euclidean nearest neighbours of each form that has all six base stats."""
    form_stats = get_complete_form_stats(open_catalogue(spark, folder))
    neighbours = nearest_neighbours(
        form_stats.withColumnRenamed("form_id", "id"), _STAT_NAMES, count
    )
    return neighbours.withColumnRenamed("id", "form_id")


def stat_archetypes(spark: SparkSession, folder: str, count: int = 6) -> DataFrame:
    """Cluster forms on base stats normalised by their total, so overall strength has no effect.

    ``distance`` is measured from a form's normalised stats to the centroid of its ``archetype``.
    """
    form_stats = get_complete_form_stats(open_catalogue(spark, folder)).filter(
        "base_stat_total > 0"
    )
    ratio_exprs = (f"{stat} / base_stat_total AS {stat}" for stat in _STAT_NAMES)
    clustered = k_means(
        materialize(form_stats.selectExpr("form_id", *ratio_exprs)), _STAT_NAMES, count
    )
    return clustered.selectExpr("form_id", "cluster AS archetype", "distance")
