"""Load individual catalogue tables from the raw sources.

All loads share the same arguments and behaviour:

* ``source`` is the folder of raw tables. It is validated against the declared schemas first.
* ``target`` is the catalogue folder. If omitted, the load is a dry run into scratch space.
* Rows are deduplicated by key, keeping the lowest ``line_no``. Existing rows take precedence over
  source rows, so loads are idempotent.
* Rows that violate a constraint in ``plans.tables`` go to ``<table>_rejected`` with a reason. With
  ``strict``, the load raises ``RejectedRowsError`` instead and publishes nothing.
* The return value is the stored table after the load.
"""

from pyspark.sql import DataFrame, SparkSession

from bestiary.plans import tables
from bestiary.plans.inserts import (
    raw_tables_for,
    raise_on_rejected_rows,
    stage_insert,
    stage_sprites,
)
from bestiary.plans.model import Table
from bestiary.plans.validation import validate
from bestiary.sources.raw import RawSources
from bestiary.storage.store import Store


def load_table(
    table: Table, sources: RawSources, store: Store, strict: bool = False
) -> DataFrame:
    """Insert the source rows that are not already in the stored table."""
    sources.verify(raw_tables_for([table]))
    validated = validate(
        table, sources.file(table.source_name), sources, store.find(table.name)
    )
    insert = stage_insert(store, table, validated)
    if strict:
        raise_on_rejected_rows(store, [insert])
    store.publish([insert.accepted, *store.replacing(insert.rejected)])
    return store.read(table.name).selectExpr(
        *(c.name for c in table.columns if not c.patch)
    )


def get_or_load_table(table: Table, sources: RawSources, store: Store) -> DataFrame:
    """Return a stored table, loading it first if it does not exist."""
    if table.name not in store.snapshot():
        load_table(table, sources, store)
    return store.read(table.name)


def load_generations(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load generations with the name of their main region (null if unknown)."""
    return load_table(
        tables.GENERATIONS, RawSources(spark, source), Store(spark, target), strict
    )


def load_types(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load types with their damage class decoded. The referenced generation must exist."""
    return load_table(
        tables.TYPES, RawSources(spark, source), Store(spark, target), strict
    )


def load_species(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load species, resolving color, shape, habitat and growth rate ids to names.

    A parent species may appear anywhere in the source, even after its children. The genus is added
    by ``patch_species_genus``.
    """
    return load_table(
        tables.SPECIES, RawSources(spark, source), Store(spark, target), strict
    )


def load_forms(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load forms. The species id must be null or reference an existing species."""
    return load_table(
        tables.FORMS, RawSources(spark, source), Store(spark, target), strict
    )


def load_form_stats(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load base stats and effort yields for stats 1 to 6 of known forms.

    Each stat may have only one value, so duplicate or already stored keys are rejected.
    """
    return load_table(
        tables.FORM_STATS, RawSources(spark, source), Store(spark, target), strict
    )


def load_form_types(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load type slots 1 and 2 of known forms. Duplicate or already stored keys are rejected."""
    return load_table(
        tables.FORM_TYPES, RawSources(spark, source), Store(spark, target), strict
    )


def load_abilities(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load abilities. The referenced generation must exist."""
    return load_table(
        tables.ABILITIES, RawSources(spark, source), Store(spark, target), strict
    )


def load_form_abilities(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load ability slots of known forms. Each must be null or reference an existing ability."""
    return load_table(
        tables.FORM_ABILITIES, RawSources(spark, source), Store(spark, target), strict
    )


def load_moves(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load moves, casting numeric fields, decoding the damage class and resolving the target name.

    The English name is added by ``patch_move_names``.
    """
    return load_table(
        tables.MOVES, RawSources(spark, source), Store(spark, target), strict
    )


def load_egg_groups(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load egg groups. Both id and identifier are required."""
    return load_table(
        tables.EGG_GROUPS, RawSources(spark, source), Store(spark, target), strict
    )


def load_species_egg_groups(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load egg group memberships. Unknown species are dropped; unknown groups are rejected."""
    return load_table(
        tables.SPECIES_EGG_GROUPS,
        RawSources(spark, source),
        Store(spark, target),
        strict,
    )


def load_type_efficacy(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the damage factors between known types. Missing pairs are not filled in."""
    return load_table(
        tables.TYPE_EFFICACY, RawSources(spark, source), Store(spark, target), strict
    )


def load_ability_prose(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the first English short description of each known ability."""
    return load_table(
        tables.ABILITY_PROSE, RawSources(spark, source), Store(spark, target), strict
    )


def load_flavor_texts(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load one English description per known species and game version, collapsed to one line."""
    return load_table(
        tables.FLAVOR_TEXTS, RawSources(spark, source), Store(spark, target), strict
    )


def load_evolutions(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load evolution conditions with trigger and item names. Referenced species and moves must exist."""
    return load_table(
        tables.EVOLUTIONS, RawSources(spark, source), Store(spark, target), strict
    )


def load_learnsets(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the moves each form learns, by game and learn method.

    Rows with unknown forms, moves or methods are dropped. The level is not part of the key, so
    deduplication keeps only the first one; ``learnset_lost_levels`` reports the others.
    """
    return load_table(
        tables.LEARNSETS, RawSources(spark, source), Store(spark, target), strict
    )


def load_sprites(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load three images and an artwork URL per form. Missing images are stored as null."""
    sources = RawSources(spark, source)
    store = Store(spark, target)
    table = tables.SPRITES
    sources.verify(raw_tables_for([table]))
    store.publish([stage_sprites(store, sources, store.find(table.name))])
    return store.read(table.name).selectExpr(*table.column_names)
