"""CSV layouts and validation rules for the six files in a delivery."""

from dataclasses import replace

from bestiary.operators.csv_records import CsvLayout
from bestiary.plans.model import Table
from bestiary.plans.tables import (
    EVOLUTIONS,
    FLAVOR_TEXTS,
    FORM_STATS,
    FORM_TYPES,
    FORMS,
    LEARNSETS,
)
from bestiary.sources.files import source_layout
from bestiary.sources.schemas import SOURCE_FILES

_NEW_FORM_COLUMNS = ("id", "identifier", "species_id", "height", "is_default")


def _get_row_level_rules(table: Table) -> dict[str, str]:
    """Return the table's not-null and check constraints, which can be evaluated per record."""
    rules = {
        f"null_{c.name}": f"{c.name} IS NULL"
        for c in table.columns
        if table.requires(c)
    }
    return rules | {
        c.check.name: c.check.broken_by(c.name) for c in table.columns if c.check
    }


# These records load directly into the target table, so its constraints and key apply to the file.
FORM_TYPES_LAYOUT = CsvLayout(
    source_layout("form_types").columns,
    rules=_get_row_level_rules(FORM_TYPES),
    unique=FORM_TYPES.key,
)

NEW_FORMS_LAYOUT = CsvLayout(
    {name: source_layout("forms").columns[name] for name in _NEW_FORM_COLUMNS},
    rules=_get_row_level_rules(FORMS),
    optional={
        name: FORMS.column(name).default
        for name in ("species_id", "height", "is_default")
    },
)

# Read the source columns as strings, without type validation.
EVOLUTIONS_LAYOUT = replace(
    source_layout("evolutions"),
    columns=dict.fromkeys(SOURCE_FILES["evolutions"].columns, "string"),
    blank_is_null=tuple(SOURCE_FILES["evolutions"].columns),
)

# Target table and layout for each file required in a complete delivery.
DELIVERY_TARGETS = {
    "evolutions": (EVOLUTIONS, source_layout("evolutions")),
    "flavor_text": (FLAVOR_TEXTS, source_layout("flavor_text")),
    "form_stats": (FORM_STATS, source_layout("form_stats")),
    "form_types": (FORM_TYPES, FORM_TYPES_LAYOUT),
    "learnsets": (LEARNSETS, source_layout("learnsets")),
    "new_forms": (FORMS, NEW_FORMS_LAYOUT),
}
