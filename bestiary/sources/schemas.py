"""Schema definitions for the 27 source files and the raw Parquet tables that store them."""

from collections.abc import Mapping
from dataclasses import dataclass

from bestiary.functions.scalars import int_to_boolean, parse_integer


@dataclass(frozen=True)
class FieldType:
    """A source field's physical type (``stored``) and logical type (``meant``)."""

    stored: str
    meant: str

    @property
    def is_number_text(self) -> bool:
        """Whether the field is a number stored as a string, which may be empty or malformed."""
        return self.stored == "string" and self.meant != "string"

    def convert(self, expr: str) -> str:
        """Return SQL that casts ``expr`` to the logical type, yielding null if it is malformed."""
        if self.is_number_text:
            return parse_integer(expr, self.meant)
        return int_to_boolean(expr) if self.meant == "boolean" else expr


ID = FieldType("bigint", "bigint")
INT = FieldType("int", "int")
TEXT = FieldType("string", "string")
FLAG = FieldType("int", "boolean")
ID_TEXT = FieldType("string", "bigint")
INT_TEXT = FieldType("string", "int")


@dataclass(frozen=True)
class SourceFile:
    """A source file definition: its raw table and its columns in CSV order.

    ``unused_fields`` is the number of trailing CSV fields that are dropped.
    """

    table: str
    columns: Mapping[str, FieldType]
    unused_fields: int = 0


_LOOKUP_COLUMNS = {"id": ID, "identifier": TEXT}

SOURCE_FILES = {
    "generations": SourceFile(
        "lookups", {"id": ID, "main_region_id": ID, "identifier": TEXT}
    ),
    "regions": SourceFile("lookups", _LOOKUP_COLUMNS),
    "types": SourceFile(
        "lookups", {**_LOOKUP_COLUMNS, "generation_id": ID, "damage_class_id": INT}
    ),
    "colors": SourceFile("lookups", _LOOKUP_COLUMNS),
    "shapes": SourceFile("lookups", _LOOKUP_COLUMNS),
    "habitats": SourceFile("lookups", _LOOKUP_COLUMNS),
    "growth_rates": SourceFile("lookups", _LOOKUP_COLUMNS, unused_fields=1),
    "abilities": SourceFile(
        "lookups", {**_LOOKUP_COLUMNS, "generation_id": ID, "is_main_series": FLAG}
    ),
    "ability_prose": SourceFile(
        "lookups",
        {"ability_id": ID, "language_id": INT, "short_effect": TEXT, "effect": TEXT},
    ),
    "move_targets": SourceFile("lookups", _LOOKUP_COLUMNS),
    "move_methods": SourceFile("lookups", _LOOKUP_COLUMNS),
    "egg_groups": SourceFile("lookups", _LOOKUP_COLUMNS),
    "evolution_triggers": SourceFile("lookups", _LOOKUP_COLUMNS),
    "items": SourceFile("lookups", _LOOKUP_COLUMNS, unused_fields=4),
    "type_efficacy": SourceFile(
        "type_efficacy",
        {"damage_type_id": ID, "target_type_id": ID, "damage_factor": INT},
    ),
    "species": SourceFile(
        "species",
        {
            **_LOOKUP_COLUMNS,
            "generation_id": ID,
            "evolves_from_species_id": ID,
            "evolution_chain_id": ID,
            "color_id": ID,
            "shape_id": ID,
            "habitat_id": ID_TEXT,
            "gender_rate": INT,
            "capture_rate": INT,
            "base_happiness": INT,
            "is_baby": FLAG,
            "hatch_counter": INT,
            "has_gender_differences": FLAG,
            "growth_rate_id": ID,
            "forms_switchable": FLAG,
            "is_legendary": FLAG,
            "is_mythical": FLAG,
            "sort_order": INT,
            "conquest_order": INT_TEXT,
        },
    ),
    "forms": SourceFile(
        "forms",
        {
            **_LOOKUP_COLUMNS,
            "species_id": ID,
            "height": INT,
            "weight": INT,
            "base_experience": INT_TEXT,
            "sort_order": INT,
            "is_default": FLAG,
        },
    ),
    "form_stats": SourceFile(
        "form_stats", {"form_id": ID, "stat_id": INT, "base_stat": INT, "effort": INT}
    ),
    "form_types": SourceFile(
        "memberships", {"form_id": ID, "type_id": ID, "slot": INT}
    ),
    "form_abilities": SourceFile(
        "memberships", {"form_id": ID, "ability_id": ID, "is_hidden": FLAG, "slot": INT}
    ),
    "species_egg_groups": SourceFile(
        "memberships", {"species_id": ID, "egg_group_id": ID}
    ),
    "moves": SourceFile(
        "moves",
        {
            **_LOOKUP_COLUMNS,
            "generation_id": ID,
            "type_id": ID,
            "power": INT_TEXT,
            "pp": INT_TEXT,
            "accuracy": INT_TEXT,
            "priority": INT,
            "target_id": ID,
            "damage_class_id": INT,
            "effect_id": INT,
            "effect_chance": INT_TEXT,
            "contest_type_id": INT_TEXT,
            "contest_effect_id": INT_TEXT,
            "super_contest_effect_id": INT_TEXT,
        },
    ),
    "species_names": SourceFile(
        "local_texts",
        {"species_id": ID, "language_id": INT, "name": TEXT, "genus": TEXT},
    ),
    "move_names": SourceFile(
        "local_texts", {"move_id": ID, "language_id": INT, "name": TEXT}
    ),
    "flavor_text": SourceFile(
        "local_texts",
        {"species_id": ID, "version_id": INT, "language_id": INT, "flavor_text": TEXT},
    ),
    # The five ID columns unused downstream are declared as text, so they are never validated.
    "evolutions": SourceFile(
        "evolutions",
        {
            "id": ID,
            "evolved_species_id": ID,
            "evolution_trigger_id": ID,
            "trigger_item_id": ID_TEXT,
            "minimum_level": INT_TEXT,
            "gender_id": TEXT,
            "location_id": TEXT,
            "held_item_id": ID_TEXT,
            "time_of_day": TEXT,
            "known_move_id": ID_TEXT,
            "known_move_type_id": TEXT,
            "minimum_happiness": INT_TEXT,
            "minimum_beauty": INT_TEXT,
            "minimum_affection": INT_TEXT,
            "relative_physical_stats": INT_TEXT,
            "party_species_id": TEXT,
            "party_type_id": TEXT,
            "trade_species_id": ID_TEXT,
            "needs_overworld_rain": FLAG,
            "turn_upside_down": FLAG,
        },
    ),
    "learnsets": SourceFile(
        "learnsets",
        {
            "form_id": ID,
            "version_group_id": INT,
            "move_id": ID,
            "method_id": ID,
            "level": INT,
            "sort_order": TEXT,
            "mastery": TEXT,
        },
    ),
}

# Raw tables that combine multiple source files, with ``file_name`` as the discriminator column.
STACKED_TABLES = ("lookups", "memberships", "local_texts")
# Small lookup tables whose size does not depend on the number of creatures.
LOOKUP_TABLES = ("lookups", "type_efficacy")


def source_files_for(table: str) -> list[str]:
    """Return the names of the source files stored in a raw table."""
    return [name for name, source in SOURCE_FILES.items() if source.table == table]


def is_lookup_file(file_name: str) -> bool:
    """Return whether a source file belongs to a lookup table."""
    return SOURCE_FILES[file_name].table in LOOKUP_TABLES


def source_file_filter(file_name: str) -> str:
    """Return the SQL predicate that selects a source file's rows from its raw table."""
    return (
        f"file_name = '{file_name}'"
        if SOURCE_FILES[file_name].table in STACKED_TABLES
        else "true"
    )


def _build_raw_schemas() -> dict[str, dict[str, str]]:
    schemas = {}
    for source in SOURCE_FILES.values():
        columns = schemas.setdefault(source.table, {"line_no": "bigint"})
        if source.table in STACKED_TABLES:
            columns["file_name"] = "string"
        columns.update(
            {name: field_type.stored for name, field_type in source.columns.items()}
        )
    schemas["learnsets"]["sent_at"] = "timestamp"
    schemas["sprite_files"] = {
        "path": "string",
        "landed_at": "timestamp",
        "content": "binary",
    }
    schemas["csv_files"] = {
        "file_no": "bigint",
        "delivery_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp",
        "content": "string",
    }
    return schemas


RAW_TABLES = _build_raw_schemas()
