"""Compare delivered rows with the catalogue, and add the new ones to it.

Delivered records pass the same conversions and rules as the rows of a load. Stored rows never
change, and among delivered ones the earliest file and record wins. A table that ``target`` lacks is
loaded from the raw sources first. Each file is handled once: its number is published with its rows,
in ``delivered_<name>_handled``, and later runs do not parse it again.

Malformed files are reported as in ``deliveries.staging``, and records of other files that break a
rule of their table in ``delivered_<name>_rejected_rows``.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from bestiary.concurrency import run_concurrently, map_concurrently
from bestiary.deliveries.layouts import DELIVERY_TARGETS
from bestiary.deliveries.manifest import check_delivery_manifest
from bestiary.operators.csv_records import (
    first_bad_records,
    parse_files,
    exclude_rejected_files,
)
from bestiary.operators.joins import filter_known_ids
from bestiary.operators.keyed import keep_last_per_key
from bestiary.operators.relational import aggregate, derive, literal_rows, union_all
from bestiary.plans.catalogue import open_catalogue
from bestiary.plans.inserts import stage_insert
from bestiary.plans.loads import get_or_load_table
from bestiary.plans.tables import LEARNSETS
from bestiary.plans.validation import validate
from bestiary.sources.files import source_layout
from bestiary.sources.raw import RawSources
from bestiary.sources.schemas import SOURCE_FILES
from bestiary.storage.merge import build_range_predicate
from bestiary.storage.scratch import materialize
from bestiary.storage.store import Change, Store


class StagedAppend(NamedTuple):
    """Staged, unpublished changes from appending the delivered files with a given name."""

    added_rows: Change
    rejected_rows: Change
    rejected_files: Change
    handled_files: Change


def stat_delivery_diff(
    spark: SparkSession, source: str, against: str | None = None
) -> DataFrame:
    """Report stats that an upgrade would have ``added`` or ``changed``, with old and new values.

    New values come from each stat's first record in the latest well-formed file that contains it.
    Old values come from the ``against`` catalogue if given, otherwise from the raw sources.
    """
    key = ["form_id", "stat_id"]
    files_df = RawSources(spark, source).delivered("form_stats")
    records_df = parse_files(files_df, source_layout("form_stats"))
    delivered_df = exclude_rejected_files(
        records_df, first_bad_records(records_df)
    ).selectExpr(
        *key,
        "base_stat AS new_base_stat",
        "effort AS new_effort",
        "file_no",
        "struct(file_no, -record_no) AS precedence",
    )
    current_df = open_catalogue(spark, against or source).read(
        "form_stats",
        *key,
        old_base_stat="base_stat",
        old_effort="effort",
        old_stat_id="stat_id",
    )
    diff_df = derive(
        keep_last_per_key(delivered_df, key, "precedence").join(
            current_df, key, "left"
        ),
        change="""CASE
            WHEN old_stat_id IS NULL THEN 'added'
            WHEN NOT (old_base_stat <=> new_base_stat AND old_effort <=> new_effort) THEN 'changed'
            END""",
    )
    return diff_df.filter("change IS NOT NULL").selectExpr(
        *key,
        "change",
        "old_base_stat",
        "new_base_stat",
        "old_effort",
        "new_effort",
        "file_no",
    )


def append_delivered_learnsets(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append new learnset entries from delivered files and return them with ``file_no``.

    Malformed files are rejected in full, existing rows are unchanged, and reruns are idempotent.
    """
    sources = RawSources(spark, source)
    store = Store(spark, target)
    staged = stage_append("learnsets", sources.delivered("learnsets"), sources, store)
    store.publish(staged)
    schema = f"{LEARNSETS.schema}, file_no bigint"
    return store.rows_of(replace(staged.added_rows, schema=schema))


def apply_deliveries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append new rows from all complete deliveries to the six target tables in a single commit.

    New forms are staged first so that the other files can reference them. Quoting in flavor texts
    is repaired. Incomplete deliveries are deferred to a later run. The result contains this run's
    ``added_rows``, ``rejected_rows`` and ``rejected_files`` counts for each ``table_name``.
    """
    sources = RawSources(spark, source)
    store = Store(spark, target)
    manifest_df = check_delivery_manifest(spark, source)
    complete_ids_df = materialize(manifest_df.filter("complete").select("delivery_id"))

    def stage(name: str, reference_sources: RawSources) -> StagedAppend:
        files_df = filter_known_ids(
            sources.delivered(name), "delivery_id", complete_ids_df
        )
        return stage_append(name, files_df, reference_sources, store)

    forms = stage("new_forms", sources)
    extended_sources = sources.also_knowing(
        "forms", store.read("forms"), store.rows_of(forms.added_rows)
    )
    other_names = [name for name in DELIVERY_TARGETS if name != "new_forms"]
    appends = [
        forms,
        *map_concurrently(
            spark, lambda name: stage(name, extended_sources), other_names
        ),
    ]
    store.publish([change for append in appends for change in append])
    return _count_outcomes(store, appends)


def stage_append(
    name: str, files_df: DataFrame, sources: RawSources, store: Store
) -> StagedAppend:
    """Stage new rows from unprocessed files with the given name; the caller publishes them."""
    table, layout = DELIVERY_TARGETS[name]
    tracking_table = f"delivered_{name}_handled"
    if (processed_df := store.find(tracking_table)) is not None:
        pending_df = materialize(
            files_df.select("file_no").join(processed_df, "file_no", "left_anti")
        )
        files_df = filter_known_ids(
            files_df.filter(build_range_predicate(pending_df, "file_no")),
            "file_no",
            pending_df,
        )

    def load_target_table() -> DataFrame:
        return get_or_load_table(table, RawSources(store.spark, sources.folder), store)

    def validate_files() -> tuple[DataFrame, Change]:
        records_df = parse_files(files_df, layout)
        bad_files = store.stage(
            f"delivered_{name}_rejected", first_bad_records(records_df)
        )
        return exclude_rejected_files(records_df, store.rows_of(bad_files)), bad_files

    existing_df, (records_df, bad_files), handled_files = run_concurrently(
        store.spark,
        load_target_table,
        validate_files,
        lambda: store.stage(tracking_table, files_df.select("file_no")),
    )
    missing_columns = {
        column: f"CAST(NULL AS {dtype.stored})"
        for column, dtype in SOURCE_FILES[table.source_name].columns.items()
        if column not in layout.columns
    }
    incoming_df = derive(
        records_df, origin="struct(file_no, record_no)", **missing_columns
    )
    validated_df = validate(table, incoming_df, sources, existing_df, order="origin")
    added, rejected = stage_insert(
        store, table, validated_df.selectExpr("*", "origin.*").drop("origin")
    )
    report_schema = f"file_no bigint, record_no int, reason string, {table.schema}"
    bad_rows = replace(
        rejected, table=f"delivered_{name}_rejected_rows", schema=report_schema
    )
    reports = (
        store.replacing(bad_rows, bad_files)
        if processed_df is None
        else (bad_rows, bad_files)
    )
    return StagedAppend(added, *reports, handled_files)


def _count_outcomes(store: Store, appends: list[StagedAppend]) -> DataFrame:
    by_table = {append.added_rows.table: append for append in appends}
    metrics = ("added_rows", "rejected_rows", "rejected_files")
    outcome_dfs = [
        store.rows_of(getattr(append, metric)).selectExpr(
            f"'{table}' AS table_name", f"1 AS {metric}"
        )
        for table, append in by_table.items()
        for metric in metrics
    ]
    tables_df = literal_rows(store.spark, [{"table_name": table} for table in by_table])
    count_exprs = (f"count({metric}) AS {metric}" for metric in metrics)
    return aggregate(union_all([tables_df, *outcome_dfs]), ["table_name"], *count_exprs)
