"""The 17 tables of the catalogue. Loads, audits, deliveries and views all work from this list."""

from bestiary.functions.scalars import (
    ENGLISH_LANGUAGE_ID,
    STATS,
    damage_class,
    null_if_empty,
    single_line,
    zero_if_null,
)
from bestiary.plans.model import CheckConstraint, Column, Patch, Table

ENGLISH_FILTER = f"language_id = {ENGLISH_LANGUAGE_ID}"

_ID = Column("id", "bigint")
_IDENTIFIER = Column("identifier", "string", required=True)
_GENERATION = Column("generation_id", "bigint", references="generations")
_DAMAGE_CLASS = Column(
    "damage_class", "string", source="damage_class_id", clean=damage_class
)
_FORM = Column("form_id", "bigint", references="forms")
_TYPE = Column("type_id", "bigint", references="types")


def _flag_column(name: str, default: bool = False) -> Column:
    return Column(name, "boolean", required=True, default=str(default).lower())


def _lookup_column(name: str, lookup_file: str) -> Column:
    return Column(name, "string", source=f"{name}_id", named_by=lookup_file)


def _known(name: str, parent_table: str) -> Column:
    return Column(name, "bigint", references=parent_table, drop_unknown=True)


GENERATIONS = Table(
    "generations",
    key=("id",),
    columns=(_ID, _lookup_column("main_region", "regions"), _IDENTIFIER),
)

TYPES = Table(
    "types", key=("id",), columns=(_ID, _IDENTIFIER, _GENERATION, _DAMAGE_CLASS)
)

SPECIES = Table(
    "species",
    key=("id",),
    columns=(
        _ID,
        _IDENTIFIER,
        _GENERATION,
        Column("evolves_from_species_id", "bigint", references="species"),
        Column("evolution_chain_id", "bigint"),
        _lookup_column("color", "colors"),
        _lookup_column("shape", "shapes"),
        _lookup_column("habitat", "habitats"),
        Column("gender_rate", "int"),
        Column("capture_rate", "int"),
        Column("base_happiness", "int"),
        _flag_column("is_baby"),
        Column("hatch_counter", "int"),
        _flag_column("has_gender_differences"),
        _lookup_column("growth_rate", "growth_rates"),
        _flag_column("forms_switchable"),
        _flag_column("is_legendary"),
        _flag_column("is_mythical"),
        Column("sort_order", "int"),
        Column("conquest_order", "int"),
        Column(
            "genus",
            "string",
            patch=Patch(
                "species_names", "species_id", f"{ENGLISH_FILTER} AND genus != ''"
            ),
        ),
    ),
)

FORMS = Table(
    "forms",
    key=("id",),
    columns=(
        _ID,
        _IDENTIFIER,
        Column("species_id", "bigint", references="species"),
        Column("height", "int"),
        Column("weight", "int"),
        Column("base_experience", "int"),
        Column("sort_order", "int"),
        _flag_column("is_default", default=True),
    ),
)

FORM_STATS = Table(
    "form_stats",
    key=("form_id", "stat_id"),
    columns=(
        _FORM,
        Column("stat_id", "int", check=CheckConstraint("stat_id_range", tuple(STATS))),
        Column("base_stat", "int", required=True),
        Column("effort", "int", required=True, default="0"),
    ),
    rejects_repeats=True,
)

FORM_TYPES = Table(
    "form_types",
    key=("form_id", "slot"),
    columns=(
        _FORM,
        Column("slot", "int", check=CheckConstraint("slot_value", (1, 2))),
        _TYPE,
    ),
    rejects_repeats=True,
)

ABILITIES = Table(
    "abilities",
    key=("id",),
    columns=(
        _ID,
        _IDENTIFIER,
        _GENERATION,
        _flag_column("is_main_series", default=True),
    ),
)

FORM_ABILITIES = Table(
    "form_abilities",
    key=("form_id", "slot"),
    columns=(
        _FORM,
        Column("slot", "int"),
        Column("ability_id", "bigint", references="abilities"),
        _flag_column("is_hidden"),
    ),
)

MOVES = Table(
    "moves",
    key=("id",),
    columns=(
        _ID,
        _IDENTIFIER,
        Column("name", "string", patch=Patch("move_names", "move_id", ENGLISH_FILTER)),
        _GENERATION,
        _TYPE,
        Column("power", "int"),
        Column("pp", "int"),
        Column("accuracy", "int"),
        Column("priority", "int", required=True, default="0"),
        _lookup_column("target", "move_targets"),
        _DAMAGE_CLASS,
        Column("effect_id", "int"),
        Column("effect_chance", "int"),
        Column("contest_type_id", "int"),
        Column("contest_effect_id", "int"),
        Column("super_contest_effect_id", "int"),
    ),
)

EGG_GROUPS = Table("egg_groups", key=("id",), columns=(_ID, _IDENTIFIER))

SPECIES_EGG_GROUPS = Table(
    "species_egg_groups",
    key=("species_id", "egg_group_id"),
    columns=(
        _known("species_id", "species"),
        Column("egg_group_id", "bigint", references="egg_groups"),
    ),
)

TYPE_EFFICACY = Table(
    "type_efficacy",
    key=("damage_type_id", "target_type_id"),
    columns=(
        _known("damage_type_id", "types"),
        _known("target_type_id", "types"),
        Column("damage_factor", "int", required=True),
    ),
)

ABILITY_PROSE = Table(
    "ability_prose",
    key=("ability_id",),
    columns=(_known("ability_id", "abilities"), Column("short_effect", "string")),
    where=ENGLISH_FILTER,
)

FLAVOR_TEXTS = Table(
    "flavor_texts",
    key=("species_id", "version_id"),
    columns=(
        _known("species_id", "species"),
        Column("version_id", "int"),
        Column("flavor_text", "string", clean=single_line, required=True),
    ),
    source="flavor_text",
    where=ENGLISH_FILTER,
)

EVOLUTIONS = Table(
    "evolutions",
    key=("id",),
    columns=(
        _ID,
        Column("evolved_species_id", "bigint", references="species"),
        _lookup_column("evolution_trigger", "evolution_triggers"),
        Column("minimum_level", "int"),
        _lookup_column("trigger_item", "items"),
        _lookup_column("held_item", "items"),
        Column("time_of_day", "string", clean=null_if_empty),
        Column("minimum_happiness", "int"),
        Column("minimum_beauty", "int"),
        Column("minimum_affection", "int"),
        Column("known_move_id", "bigint", references="moves"),
        Column("trade_species_id", "bigint", references="species"),
        Column("relative_physical_stats", "int"),
        _flag_column("needs_overworld_rain"),
        _flag_column("turn_upside_down"),
    ),
)

LEARNSETS = Table(
    "learnsets",
    key=("form_id", "version_group_id", "move_id", "learn_method"),
    columns=(
        _known("form_id", "forms"),
        Column("version_group_id", "int"),
        _known("move_id", "moves"),
        Column(
            "learn_method",
            "string",
            source="method_id",
            named_by="move_methods",
            drop_unknown=True,
        ),
        Column("level", "int", clean=zero_if_null, required=True, default="0"),
    ),
    partition=("version_group_id",),
)

# Populated from the image folder rather than from a source file; see ``plans.sprites``.
SPRITES = Table(
    "sprites",
    key=("form_id",),
    columns=(
        _FORM,
        Column("front_default", "binary"),
        Column("front_shiny", "binary"),
        Column("back_default", "binary"),
        Column("official_artwork_url", "string"),
    ),
)

FILE_TABLES = (
    GENERATIONS,
    TYPES,
    SPECIES,
    FORMS,
    FORM_STATS,
    FORM_TYPES,
    ABILITIES,
    FORM_ABILITIES,
    MOVES,
    EGG_GROUPS,
    SPECIES_EGG_GROUPS,
    TYPE_EFFICACY,
    ABILITY_PROSE,
    FLAVOR_TEXTS,
    EVOLUTIONS,
    LEARNSETS,
)

TABLES = {table.name: table for table in (*FILE_TABLES, SPRITES)}
