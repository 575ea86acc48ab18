"""Update one text column of a stored table from the English rows of a names file."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.operators.joins import flag_known_ids
from bestiary.operators.keyed import keep_first_per_key, update_from
from bestiary.plans.conversion import convert, get_first_patch_values
from bestiary.plans.inserts import raw_tables_for
from bestiary.plans.loads import get_or_load_table
from bestiary.plans.model import Table
from bestiary.plans.tables import MOVES, SPECIES
from bestiary.sources.raw import RawSources
from bestiary.storage.store import Store


def patch_table(
    table: Table, patches: DataFrame, sources: RawSources, target: str | None
) -> DataFrame:
    """Apply patches to a stored table and return it, leaving all other values unchanged.

    If the table is missing from ``target``, it is loaded first. A dry run (no ``target``) starts
    from the first source row per id, without validation, to show the effect of every patch.
    """
    store = Store(sources.spark, target)
    if target:
        df = get_or_load_table(table, sources, store)
    else:
        unvalidated = keep_first_per_key(
            convert(table, sources.file(table.source_name), sources), table.key
        )
        unvalidated = unvalidated.selectExpr(*table.column_names, "line_no")
        df = store.rows_of(store.stage(table.name, unvalidated))
    patched = store.stage(table.name, update_from(df, patches, table.key))
    store.publish(store.replacing(patched))
    return store.read(table.name)


def patch_species_genus(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update each species with its first non-empty English genus, if there is one."""
    sources = RawSources(spark, source)
    sources.verify(raw_tables_for([SPECIES], patched=True))
    patches = get_first_patch_values(SPECIES.column("genus"), sources)
    species = patch_table(SPECIES, patches, sources, target)
    return species.selectExpr("id", "identifier", "genus")


def patch_move_names(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update each move with its first English name, even if null; ``matched`` flags those moves."""
    sources = RawSources(spark, source)
    sources.verify(raw_tables_for([MOVES], patched=True))
    patches = get_first_patch_values(MOVES.column("name"), sources)
    moves = patch_table(MOVES, patches, sources, target)
    flagged = flag_known_ids(moves, "id", patches.selectExpr("id"), "matched")
    return flagged.selectExpr("id", "identifier", "name", "matched")
