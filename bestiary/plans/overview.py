"""The denormalized overview: one wide row per form that has a known species."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bestiary.functions.scalars import STATS, all_non_null, sum_non_null
from bestiary.operators.joins import join_list, lookup
from bestiary.operators.relational import derive
from bestiary.plans.catalogue import Catalogue

OVERVIEW_VIEW = "form_overview"

_FORM_COLUMNS = ("height", "weight", "base_experience")
_SPECIES_COLUMNS = (
    "color",
    "shape",
    "habitat",
    "genus",
    "gender_rate",
    "capture_rate",
    "base_happiness",
    "is_baby",
    "hatch_counter",
    "growth_rate",
    "is_legendary",
    "is_mythical",
    "evolves_from_species_id",
    "evolution_chain_id",
)
_GENERATION_COLUMNS = ("generation", "region")
_TYPE_COLUMNS = ("type1", "type2")
_STAT_COLUMNS = (
    *STATS.values(),
    "base_stat_total",
    *(f"ev_{stat}" for stat in STATS.values()),
)
_SPRITE_COLUMNS = ("front_default", "official_artwork_url")

OVERVIEW_COLUMNS = (
    "id",
    "name",
    *_FORM_COLUMNS,
    *_SPECIES_COLUMNS,
    *_GENERATION_COLUMNS,
    *_TYPE_COLUMNS,
    *_STAT_COLUMNS,
    *_SPRITE_COLUMNS,
)


def build_overview(
    catalogue: Catalogue, columns: Sequence[str] = OVERVIEW_COLUMNS
) -> DataFrame:
    """Build the overview, joining only the tables needed for ``columns``.

    Stats and types are pivoted to one row per form before the join, to avoid grouping by the wide
    row. Sprites are joined last, so their binary content is shuffled only once.
    """

    def filter_requested(group: Sequence[str]) -> list[str]:
        return [name for name in group if name in columns]

    species = catalogue.read(
        "species", "generation_id", *filter_requested(_SPECIES_COLUMNS), species_id="id"
    )
    if filter_requested(_GENERATION_COLUMNS):
        generations = catalogue.read(
            "generations",
            generation_id="id",
            generation="identifier",
            region="main_region",
        )
        species = join_list(species, generations, ["generation_id"], "left")
    forms = catalogue.read(
        "forms",
        "species_id",
        *filter_requested(_FORM_COLUMNS),
        form_id="id",
        name="identifier",
    )
    overview = lookup(forms, species, ["species_id"], "inner")
    if filter_requested(_TYPE_COLUMNS):
        overview = overview.join(pivot_form_types(catalogue), "form_id", "left")
    if filter_requested(_STAT_COLUMNS):
        overview = overview.join(stat_sheets(catalogue), "form_id", "left")
    if filter_requested(_SPRITE_COLUMNS):
        sprites = catalogue.read(
            "sprites", "form_id", *filter_requested(_SPRITE_COLUMNS)
        )
        overview = overview.join(sprites.hint("merge"), "form_id", "left")
    return overview.withColumnRenamed("form_id", "id").selectExpr(*columns)


def stat_sheets(catalogue: Catalogue) -> DataFrame:
    """Return the six base stats, their total and six ``ev_`` yields per ``form_id`` with any stat."""
    pivoted = catalogue.pivot("form_stats", STATS, base_stat="{}", effort="ev_{}")
    return derive(pivoted, base_stat_total=sum_non_null(STATS.values()))


def get_complete_form_stats(catalogue: Catalogue) -> DataFrame:
    """Return the pivoted stats of known forms that have all six base stats."""
    complete = stat_sheets(catalogue).filter(all_non_null(STATS.values()))
    return complete.join(catalogue.ids("forms").toDF("form_id"), "form_id", "left_semi")


def pivot_form_types(catalogue: Catalogue) -> DataFrame:
    """Return ``type1_id``, ``type2_id`` and their names for each ``form_id`` with a type slot.

    Unknown type ids are returned as null.
    """
    pivoted = catalogue.pivot("form_types", {1: 1, 2: 2}, type_id="slot{}")
    types = catalogue.read("types", "id", "identifier", slot="id")
    for slot in (1, 2):
        type_lookup = types.toDF(f"type{slot}_id", f"type{slot}", f"slot{slot}")
        pivoted = join_list(pivoted, type_lookup, [f"slot{slot}"], "left")
    return pivoted.drop("slot1", "slot2")


def get_primary_types(catalogue: Catalogue) -> DataFrame:
    """Return the slot 1 ``type_id`` for each ``form_id`` with a known type in that slot."""
    primary_types = catalogue.pivot("form_types", {1: "type_id"}, type_id="{}")
    return join_list(primary_types, catalogue.ids("types").toDF("type_id"), ["type_id"])
