"""Rewrite text CSV files with stray or unclosed quotes so that a strict parser accepts them."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.functions.csv_text import quote_all, split_fields
from bestiary.operators.csv_records import split_files
from bestiary.operators.relational import aggregate, derive
from bestiary.sources.raw import RawSources
from bestiary.storage.scratch import materialize
from bestiary.storage.store import Store

RECORDS_PER_PART = 10_000


def requote_records(files_df: DataFrame) -> DataFrame:
    """Split files into records, including headers, with every field quoted in ``repaired``."""
    return derive(split_files(files_df), fields=split_fields("record")).selectExpr(
        "file_no",
        "record_no",
        "size(fields) AS field_count",
        "IF(size(fields) > 3, coalesce(fields[3], ''), NULL) AS flavor_text",
        f"{quote_all('fields')} AS repaired",
    )


def assemble_file_parts(records_df: DataFrame) -> DataFrame:
    """Concatenate each file's repaired records into ``content`` chunks numbered by ``part_no``."""
    sorted_lines = "sort_array(collect_list(struct(record_no, repaired))).repaired"
    return aggregate(
        records_df,
        ["file_no", f"record_no DIV {RECORDS_PER_PART} AS part_no"],
        f"array_join({sorted_lines}, chr(10)) || chr(10) AS content",
    )


def export_files(parts_df: DataFrame, output_dir: str) -> None:
    """Write text partitioned by ``file_no``; large files span part files ordered by name."""
    sorted_df = parts_df.orderBy("file_no", "part_no")
    # Strip the trailing newline because the text writer appends one.
    text_df = sorted_df.selectExpr("file_no", "left(content, length(content) - 1)")
    text_df.write.partitionBy("file_no").text(output_dir)


def csv_requote(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    export: str | None = None,
) -> DataFrame:
    """Repair quoting in delivered ``flavor_text`` files without rejecting files or losing text.

    The repaired files, including headers, are published as ``repaired_flavor_text`` (``file_no``,
    ``part_no``, ``content``) to avoid creating millions of small files. Set ``export`` to a new
    directory to also write them as plain files.

    The result has one row per data record: ``field_count``, the ``flavor_text`` field and the
    ``repaired`` record.
    """
    store = Store(spark, target)
    records_df = materialize(
        requote_records(RawSources(spark, source).delivered("flavor_text"))
    )
    staged = store.stage("repaired_flavor_text", assemble_file_parts(records_df))
    store.publish(store.replacing(staged))
    if export:
        export_files(store.rows_of(staged), export)
    return records_df.filter("record_no > 0")
