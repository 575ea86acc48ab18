"""Load delivered CSV files into staging tables, accepting or rejecting each file as a whole.

Each job reads all delivered files with a given name and publishes two tables to ``target``
(scratch space by default), overwriting the output of any previous run:

* ``delivered_<name>``: the records from valid files, also returned as the result;
* ``delivered_<name>_rejected``: ``file_no``, ``record_no``, ``fault`` and text of the first invalid
  ``record`` in each rejected file. Record 0 is the header.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bestiary.deliveries.layouts import (
    EVOLUTIONS_LAYOUT,
    FORM_TYPES_LAYOUT,
    NEW_FORMS_LAYOUT,
)
from bestiary.functions.scalars import int_to_boolean
from bestiary.operators.csv_records import (
    CsvLayout,
    first_bad_records,
    parse_files,
    exclude_rejected_files,
)
from bestiary.plans.inserts import StagedInsert
from bestiary.plans.tables import FORM_TYPES
from bestiary.sources.files import source_layout
from bestiary.sources.raw import RawSources
from bestiary.storage.store import Store


def stage_files(
    store: Store,
    name: str,
    files_df: DataFrame,
    layout: CsvLayout,
    columns: Sequence[str] = (),
) -> StagedInsert:
    """Write the staging table and rejection report for the given files; the caller publishes them.

    The staging table contains ``file_no`` followed by ``columns``, which defaults to ``record_no``
    and the layout's columns.
    """
    records_df = parse_files(files_df, layout)
    rejected = store.stage(f"delivered_{name}_rejected", first_bad_records(records_df))
    valid_df = exclude_rejected_files(records_df, store.rows_of(rejected))
    output_df = valid_df.selectExpr(
        "file_no", *(columns or ["record_no", *layout.columns])
    )
    return StagedInsert(
        *store.replacing(store.stage(f"delivered_{name}", output_df), rejected)
    )


def csv_strict_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the ``form_stats`` files, mapping columns by position and ignoring header names.

    A file is rejected if it has an unclosed quote, a record with the wrong field count or a
    non-null field that is not an integer.
    """
    return _load(spark, source, target, "form_stats", source_layout("form_stats"))


def csv_reordered_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the ``form_types`` files, reordering columns to match the target table.

    Files must pass the strict format checks and the table's constraints: (``form_id``, ``slot``)
    must be non-null and unique, and ``slot`` must be 1 or 2.
    """
    return _load(
        spark, source, target, "form_types", FORM_TYPES_LAYOUT, FORM_TYPES.column_names
    )


def csv_clamp_width(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the first 20 fields of the ``evolutions`` files as strings; empty fields become null.

    ``dropped_fields`` counts the extra fields. A file is rejected only if a record has too few.
    """
    fields = EVOLUTIONS_LAYOUT.columns
    columns = ["record_no", *fields, f"field_count - {len(fields)} AS dropped_fields"]
    return _load(spark, source, target, "evolutions", EVOLUTIONS_LAYOUT, columns)


def csv_insert_with_defaults(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the ``new_forms`` files, mapping columns by header name.

    Omitted columns use the forms table's defaults. Explicit nulls are never replaced, so a null in
    a required column causes the file to be rejected.
    """
    passthrough_columns = ["record_no", "id", "identifier", "species_id", "height"]
    columns = [*passthrough_columns, f"{int_to_boolean('is_default')} AS is_default"]
    return _load(spark, source, target, "new_forms", NEW_FORMS_LAYOUT, columns)


def _load(
    spark: SparkSession,
    source: str,
    target: str | None,
    name: str,
    layout: CsvLayout,
    columns: Sequence[str] = (),
) -> DataFrame:
    store = Store(spark, target)
    staged = stage_files(
        store, name, RawSources(spark, source).delivered(name), layout, columns
    )
    store.publish(staged)
    return store.rows_of(staged.accepted)
