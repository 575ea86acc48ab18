"""Reports on the effectiveness of each attacking type against a form."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.operators.joins import join_list
from bestiary.operators.relational import aggregate, derive
from bestiary.plans.catalogue import Catalogue, open_catalogue
from bestiary.plans.overview import pivot_form_types

NEUTRAL_PERCENT = 100
TYPE_PAIR = ("low_type_id", "high_type_id")


def type_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``damage_percent`` of every attacking type against every form that has a type.

    The factors for a form's two types are multiplied; a missing factor defaults to neutral.
    """
    catalogue = open_catalogue(spark, folder)
    matchups = _join_attack_types(_type_pairs(catalogue), catalogue)
    return matchups.selectExpr("form_id", "attack_type_id", "damage_percent")


def type_pair_defences(spark: SparkSession, folder: str) -> DataFrame:
    """Count the forms, weaknesses, resistances and immunities of each type pair in use."""
    catalogue = open_catalogue(spark, folder)
    pair_counts = aggregate(_type_pairs(catalogue), TYPE_PAIR, "count(*) AS form_count")
    return aggregate(
        _join_attack_types(pair_counts, catalogue),
        [*TYPE_PAIR, "form_count"],
        f"int(count_if(damage_percent > {NEUTRAL_PERCENT})) AS weaknesses",
        f"int(count_if(damage_percent > 0 AND damage_percent < {NEUTRAL_PERCENT})) AS resistances",
        "int(count_if(damage_percent = 0)) AS immunities",
    )


def pair_matchups(catalogue: Catalogue) -> DataFrame:
    """Return ``exact_factor``, in ten-thousandths, per type pair in use and ``attack_type_id``."""
    pairs = _type_pairs(catalogue).select(*TYPE_PAIR).distinct()
    low = f"coalesce(low_factor, {NEUTRAL_PERCENT})"
    high = f"coalesce(IF(low_type_id != high_type_id, high_factor, NULL), {NEUTRAL_PERCENT})"
    return _join_attack_types(pairs, catalogue).selectExpr(
        *TYPE_PAIR, "attack_type_id", f"bigint({low}) * {high} AS exact_factor"
    )


def _type_pairs(catalogue: Catalogue) -> DataFrame:
    """Return the lower and higher type id of each form; they are equal for single-type forms."""
    pairs = pivot_form_types(catalogue).selectExpr(
        "form_id",
        "least(type1_id, type2_id) AS low_type_id",
        "greatest(type1_id, type2_id) AS high_type_id",
    )
    non_null_pairs = pairs.filter("low_type_id IS NOT NULL")
    return non_null_pairs.join(
        catalogue.ids("forms").toDF("form_id"), "form_id", "left_semi"
    )


def _join_attack_types(defenders: DataFrame, catalogue: Catalogue) -> DataFrame:
    # The type list is small and fixed, so it can be exploded per defender without a shuffle.
    type_ids = catalogue.ids("types").selectExpr("collect_list(id)").scalar()
    matchups = derive(
        defenders.withColumn("ids", type_ids), attack_type_id="explode_outer(ids)"
    )
    factors = catalogue.read("type_efficacy")
    for side in ("low", "high"):
        join_key = ["attack_type_id", f"{side}_type_id"]
        matchups = join_list(
            matchups, factors.toDF(*join_key, f"{side}_factor"), join_key, "left"
        )
    low, high = (
        f"double(coalesce({side}_factor, {NEUTRAL_PERCENT}))"
        for side in ("low", "high")
    )
    return derive(
        matchups,
        damage_percent=f"IF(low_type_id = high_type_id, {low}, {low} * {high} / 100)",
    )
