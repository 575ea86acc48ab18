"""Validate and stage CSV deliveries as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.operators.csv_records import read_records, exclude_rejected_files
from bestiary.operators.relational import aggregate, derive, union_all
from bestiary.sources.files import source_layout
from bestiary.sources.raw import RawSources
from bestiary.storage.scratch import materialize
from bestiary.storage.store import Change, Store
from bestiary.streaming.runner import DEFAULT_TRIGGER, TriggerConfig, run_stream

LAYOUTS = {
    name: source_layout(name) for name in ("form_stats", "form_types", "learnsets")
}
VERDICTS = "delivery_verdicts"
STAGING_SCHEMAS = {
    f"staged_{name}": "file_no bigint, record_no int, "
    + ", ".join(
        f"{column} {column_type}" for column, column_type in layout.columns.items()
    )
    for name, layout in LAYOUTS.items()
}


def stream_csv_deliveries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Validate incoming stats, types and learnsets files, and stage the accepted ones.

    Each file's verdict is the first match among ``failed`` (no content), ``open_quote``,
    ``bad_width``, ``bad_number`` and ``accepted``. Verdicts are appended to ``delivery_verdicts``,
    which is returned. Typed records from accepted files are appended to ``staged_<file name>``.
    """
    store = Store(spark, target)

    def stage_batch(files_df: DataFrame) -> list[Change]:
        records_df = materialize(
            union_all([_parse_records(files_df, name) for name in LAYOUTS])
        )
        verdicts_change = store.stage(VERDICTS, _classify_files(files_df, records_df))
        rejected_df = store.rows_of(verdicts_change).filter("verdict != 'accepted'")
        valid_df = exclude_rejected_files(records_df, rejected_df).drop(
            "field_count", "fault", "record"
        )
        return [verdicts_change, *store.stage_split(valid_df, STAGING_SCHEMAS)]

    stream_df = RawSources(spark, source).stream("csv_files", trigger.files_per_batch)
    supported_files_df = stream_df.filter(stream_df["file_name"].isin(*LAYOUTS))
    run_stream("csv_deliveries", supported_files_df, store, stage_batch, trigger)
    return store.read(VERDICTS)


def _parse_records(files_df: DataFrame, file_name: str) -> DataFrame:
    records_df = read_records(
        files_df.filter(f"file_name = '{file_name}'"), LAYOUTS[file_name]
    )
    return derive(records_df, destination=f"'staged_{file_name}'")


def _classify_files(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    validation_df = aggregate(
        records_df,
        ["file_no"],
        "max(record_no) AS last_record",
        "bool_or(fault = 'open_quote') AS open_quote",
        "min(IF(fault = 'bad_width', record_no, NULL)) AS bad_width",
        "min(IF(fault = 'bad_number', record_no, NULL)) AS bad_number",
    )
    file_status_df = files_df.selectExpr(
        "file_no", "file_name", "content IS NULL AS failed"
    )
    return file_status_df.join(validation_df, "file_no", "left").selectExpr(
        "file_no",
        "file_name",
        """CASE
            WHEN failed THEN 'failed'
            WHEN open_quote THEN 'open_quote'
            WHEN bad_width IS NOT NULL THEN 'bad_width'
            WHEN bad_number IS NOT NULL THEN 'bad_number'
            ELSE 'accepted' END AS verdict""",
        "IF(failed, NULL, coalesce(last_record, 0)) AS record_count",
        "IF(open_quote, NULL, coalesce(bad_width, bad_number)) AS first_bad_record",
    )
