"""The form overview and common queries against it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc_nulls_first

from bestiary.functions.scalars import STATS, is_one_of
from bestiary.operators.joins import join_list, filter_known_ids, lookup
from bestiary.plans.catalogue import Catalogue, open_catalogue
from bestiary.plans.overview import OVERVIEW_VIEW, build_overview

# Lookups of up to this many forms use predicate pushdown; larger ones run the full overview joins.
MAX_LISTED_FORMS = 1000

CARD_COLUMNS = (
    "id",
    "name",
    "genus",
    "generation",
    "region",
    "type1",
    "type2",
    "height",
    "weight",
    "habitat",
    "capture_rate",
    *STATS.values(),
)


def form_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return one wide row per form: species traits, origin, types, stats, effort yields and image.

    The result is also registered as the temporary view ``form_overview``.
    """
    overview = build_overview(open_catalogue(spark, folder))
    overview.createOrReplaceTempView(OVERVIEW_VIEW)
    return overview


def top_forms_by_stat_total(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return the top forms by base stat total with their types, breaking ties by lowest id.

    Forms without any stats have a null total and sort first, to make the missing data visible.
    """
    columns = ("id", "name", "type1", "type2", "base_stat_total")
    overview = build_overview(open_catalogue(spark, folder), columns)
    top_forms = overview.orderBy(desc_nulls_first("base_stat_total"), "id").limit(count)
    return top_forms.selectExpr(
        "row_number() OVER (ORDER BY base_stat_total DESC NULLS FIRST, id) AS position",
        *columns
    )


def form_card(spark: SparkSession, folder: str, name: str = "thistlenub") -> DataFrame:
    """Return the origin, types, size, habitat and stats of every form named exactly ``name``."""
    catalogue = open_catalogue(spark, folder)
    forms = catalogue.lines("forms", "id", "species_id", "identifier")
    candidates = forms.filter(col("identifier") == name).take(MAX_LISTED_FORMS + 1)
    if len(candidates) <= MAX_LISTED_FORMS:
        catalogue = _filter_catalogue(catalogue, candidates)
    return build_overview(catalogue, CARD_COLUMNS).filter(col("name") == name)


def overview_preview(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return a few arbitrary overview rows as a quick check, reading only those forms' details."""
    catalogue = open_catalogue(spark, folder)
    forms = catalogue.read("forms", "id", "species_id")
    sample = filter_known_ids(forms, "species_id", catalogue.ids("species")).take(count)
    columns = ("id", "name", "genus", "generation", "region", "official_artwork_url")
    preview = (
        build_overview(_filter_catalogue(catalogue, sample), columns)
        .orderBy("id")
        .limit(count)
    )
    return preview.selectExpr("row_number() OVER (ORDER BY id) AS position", *columns)


def form_abilities_described(spark: SparkSession, folder: str) -> DataFrame:
    """Return each form's ability slots with the hidden flag and the English short description."""
    catalogue = open_catalogue(spark, folder)
    abilities = catalogue.read("abilities", ability_id="id", ability="identifier")
    forms = catalogue.read("forms", form_id="id", form_name="identifier")
    slots = lookup(catalogue.read("form_abilities"), forms, ["form_id"], "inner")
    with_names = join_list(slots, abilities, ["ability_id"])
    with_effects = join_list(
        with_names, catalogue.read("ability_prose"), ["ability_id"], "left"
    )
    return with_effects.selectExpr(
        "form_id",
        "slot",
        "form_name",
        "ability_id",
        "ability",
        "is_hidden",
        "short_effect",
    )


def _filter_catalogue(catalogue: Catalogue, forms: Sequence[Row]) -> Catalogue:
    """Filter to these forms and their species; Spark propagates the predicates to joined tables."""
    return catalogue.narrowed(
        forms=is_one_of("id", {form.id for form in forms}),
        species=is_one_of("id", {form.species_id for form in forms} - {None}),
    )
