"""Build the whole catalogue in one run."""

from collections.abc import Iterator, Mapping
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession

from bestiary.concurrency import map_concurrently
from bestiary.operators.relational import aggregate, row_counts, union_all
from bestiary.plans.catalogue import BuiltCatalogue
from bestiary.plans.conversion import with_patches
from bestiary.plans.inserts import (
    StagedInsert,
    raw_tables_for,
    raise_on_rejected_rows,
    stage_insert,
    stage_sprites,
)
from bestiary.plans.model import Table
from bestiary.plans.overview import OVERVIEW_VIEW, build_overview
from bestiary.plans.tables import SPRITES, TABLES
from bestiary.plans.validation import validate
from bestiary.sources.landed import LandedSources
from bestiary.sources.raw import RawSources
from bestiary.storage.store import Change, Store


def build(sources: RawSources, store: Store, strict: bool = False) -> None:
    """Stage all tables in dependency order and publish them as one release, replacing the old ones.

    Anything derived from the old tables is also dropped, so streams and deliveries are reset.

    An interrupted build can be resumed: completed tables are reused as long as the source files
    are unchanged and nothing has been published since.
    """
    raw_tables = raw_tables_for(list(TABLES.values()), patched=True)
    sources.verify(raw_tables)
    run_id = f"build-{store.release() + 1}-{sources.fingerprint(raw_tables)}"

    def stage_table(table: Table) -> tuple[Change, ...]:
        if table is SPRITES:
            return (stage_sprites(store, sources, run=run_id),)
        validated = validate(table, sources.file(table.source_name), sources)
        return stage_insert(
            store, table, with_patches(table, validated, sources), run_id
        )

    staged = [
        result
        for batch in get_build_stages()
        for result in map_concurrently(store.spark, stage_table, batch)
    ]
    if strict:
        raise_on_rejected_rows(
            store, [result for result in staged if isinstance(result, StagedInsert)]
        )
    store.publish([change for result in staged for change in result], fresh=True)


def get_build_stages() -> Iterator[list[Table]]:
    """Yield batches of tables in topological order, with each table's parents in earlier batches."""
    sorter = TopologicalSorter({name: table.parents for name, table in TABLES.items()})
    sorter.prepare()
    while sorter.is_active():
        ready_names = sorter.get_ready()
        yield [TABLES[name] for name in ready_names]
        sorter.done(*ready_names)


def open_or_build_store(spark: SparkSession, folder: str) -> Store:
    """Open the store in ``folder``, or build one in scratch space if it holds raw sources."""
    store = Store(spark, folder)
    if not store.release():
        store = Store(spark)
        build(RawSources(spark, folder), store)
    return store


def build_catalogue(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the catalogue from scratch and give ``table_name`` and ``row_count`` of its tables.

    Rejected rows are published beside each table as ``<table>_rejected``; with ``strict`` any such
    row fails the build and the old catalogue stays. The view ``form_overview`` is registered over
    the new tables.
    """
    catalogue = _build_with_view(RawSources(spark, source), target, strict)
    return row_counts(
        {name: catalogue.read(name, *table.key) for name, table in TABLES.items()}
    )


def build_from_landed_files(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    pictures: str | None = None,
    strict: bool = False,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the catalogue straight from the 27 CSV files in ``folder`` and from ``pictures``.

    The files are read as by ``import_landed_sources``: descriptions have their quotes repaired and
    evolutions their extra fields cut, and any other fault stops the run, naming file and record.
    ``pictures`` is a folder of them, or a table ``sprite_files.parquet``. All else is as in
    ``build_catalogue``.

    The result has control totals per ``table_name``: ``row_count``, ``null_count``, the
    ``byte_count`` of texts and pictures, and the ``int_sum`` of all 32-bit numbers.
    """
    catalogue = _build_with_view(
        LandedSources(spark, folder, pictures, file_names), target, strict
    )
    return union_all(
        [_control_totals(table, catalogue.read(name)) for name, table in TABLES.items()]
    )


def _build_with_view(
    sources: RawSources, target: str | None, strict: bool
) -> BuiltCatalogue:
    store = Store(sources.spark, target)
    build(sources, store, strict)
    catalogue = BuiltCatalogue(store)
    build_overview(catalogue).createOrReplaceTempView(OVERVIEW_VIEW)
    return catalogue


def _control_totals(table: Table, df: DataFrame) -> DataFrame:
    def sum_expr(template: str, *types: str) -> str:
        columns = [
            column.name for column in table.columns if column.type in types or not types
        ]
        return (
            " + ".join(f"coalesce(sum({template.format(name)}), 0)" for name in columns)
            or "0L"
        )

    return aggregate(
        df,
        [],
        f"'{table.name}' AS table_name",
        "count(*) AS row_count",
        f"{sum_expr('int({} IS NULL)')} AS null_count",
        f"{sum_expr('octet_length({})', 'string', 'binary')} AS byte_count",
        f"{sum_expr('{}', 'int')} AS int_sum",
    )
