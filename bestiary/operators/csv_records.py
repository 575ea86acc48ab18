"""Parse a DataFrame of whole CSV files (``file_no``, ``content``) into validated, typed records."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from bestiary.functions.csv_text import (
    digit_fields,
    field_value,
    has_digits_only,
    has_open_quote,
    raw_fields,
    split_fields,
    split_records,
)
from bestiary.functions.scalars import null_if_empty, parse_integer
from bestiary.operators.joins import lookup
from bestiary.operators.keyed import keep_first_per_key, flag_duplicates
from bestiary.operators.relational import derive
from bestiary.storage.scratch import materialize

# Records from files above this size are repartitioned before their fields are parsed.
LARGE_FILE_BYTES = 4 * 2**20


@dataclass(frozen=True)
class CsvLayout:
    """Schema and validation rules for one type of CSV file.

    Attributes:
        columns: name and type (``string``, ``int`` or ``bigint``) of each field, in file order.
        rules: named predicates on the typed columns that mark a record as invalid.
        unique: columns that form a unique key within a file.
        optional: default SQL values for columns that a file may omit. If set, the header
            determines which columns a file has and in which order. Otherwise fields are mapped
            by position and the header is ignored.
        open_quote: whether to allow an unclosed quote, which consumes the rest of the file.
        extra_fields: whether to allow fields after the last column, which are dropped.
        blank_is_null: columns in which an empty field is null even if it is quoted.
    """

    columns: Mapping[str, str]
    rules: Mapping[str, str] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    optional: Mapping[str, str] | None = None
    open_quote: bool = False
    extra_fields: bool = False
    blank_is_null: tuple[str, ...] = ()


def explode_records(files_df: DataFrame, with_header: bool = False) -> DataFrame:
    """Return one row per record: ``file_no``, ``record_no`` (0 for the header) and raw ``record``.

    ``with_header`` adds the column names from the file's header to each row.
    """
    split_df = files_df.selectExpr("file_no", f"{split_records('content')} AS texts")
    file_cols = ["file_no"]
    if with_header:
        split_df = derive(split_df, header=split_fields("get(texts, 0)"))
        file_cols.append("header")
    # Exploding an expression stops Spark from re-splitting each file in an inferred non-empty filter.
    return split_df.selectExpr(
        *file_cols, "posexplode(coalesce(texts, array())) AS (record_no, record)"
    )


def split_files(files_df: DataFrame, with_header: bool = False) -> DataFrame:
    """Apply ``explode_records`` and repartition the records of large files."""
    is_large = f"octet_length(content) > {LARGE_FILE_BYTES}"
    large_df = explode_records(files_df.filter(is_large), with_header).repartition(
        "file_no", "record_no"
    )
    return explode_records(files_df.filter(f"NOT {is_large}"), with_header).union(
        large_df
    )


def read_records(files_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Split whole files into records and apply ``validate_records``."""
    return validate_records(
        split_files(files_df, with_header=layout.optional is not None), layout
    )


def validate_records(records_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add ``field_count``, the layout's typed columns and ``fault`` to ``split_files`` output.

    ``fault`` is the first failed check among ``open_quote``, ``bad_header``, ``bad_width``,
    ``bad_number`` and the layout's rules, or null for a valid record. Materialize the result before
    filtering it, or Spark will re-parse each record for every column in the filter.
    """
    field_exprs = {name: _field_expr(layout, name) for name in layout.columns}
    field_exprs |= {
        name: null_if_empty(field_exprs[name]) for name in layout.blank_is_null
    }
    numeric_cols = [
        name for name, column_type in layout.columns.items() if column_type != "string"
    ]
    typed_exprs = field_exprs | {
        name: _integer_expr(field_exprs[name], layout.columns[name])
        for name in numeric_cols
    }
    for name, default in (layout.optional or {}).items():
        default_expr = f"CAST({default} AS {layout.columns[name]})"
        typed_exprs[name] = (
            f"IF(array_contains(header, '{name}'), {typed_exprs[name]}, {default_expr})"
        )
    split_expr = f"IF(digits_only, {digit_fields('record')}, {raw_fields('record')})"
    split_df = derive(
        derive(records_df, digits_only=has_digits_only("record")), fields=split_expr
    )
    typed_df = derive(split_df, **typed_exprs)

    cast_failures = [
        f"({name} IS NULL AND {field_exprs[name]} IS NOT NULL)" for name in numeric_cols
    ]
    checks = {
        "bad_width": _has_invalid_field_count(layout),
        "bad_number": " OR ".join(cast_failures) or "false",
    }
    checks |= layout.rules
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{error_code}'"
        for error_code, condition in checks.items()
    )
    has_unclosed_quote = f"NOT digits_only AND {has_open_quote('record')}"
    validated_df = derive(
        typed_df,
        fault=f"""CASE
            WHEN {"false" if layout.open_quote else has_unclosed_quote} THEN 'open_quote'
            WHEN record_no = 0 THEN IF({_has_valid_header(layout)}, NULL, 'bad_header')
            {when_clauses} END""",
    )
    # Keep the raw text only where it may be needed for error reporting.
    record_expr = (
        "record" if layout.unique else "IF(fault IS NULL, NULL, record) AS record"
    )
    return validated_df.selectExpr(
        "file_no",
        "record_no",
        "size(fields) AS field_count",
        *layout.columns,
        "fault",
        record_expr,
    )


def parse_files(files_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Materialize ``read_records`` and flag duplicate keys with the ``repeated_key`` fault."""
    records_df = materialize(read_records(files_df, layout))
    if not layout.unique:
        return records_df
    # A header may look like a data record, but must not count towards duplicates.
    key = ["file_no", "is_header", *layout.unique]
    flagged_df = flag_duplicates(
        derive(records_df, is_header="record_no = 0"), key, "repeated", "record_no"
    )
    fault_expr = "coalesce(fault, IF(repeated, 'repeated_key', NULL))"
    return derive(flagged_df, fault=fault_expr).drop("is_header", "repeated")


def first_bad_records(records_df: DataFrame) -> DataFrame:
    """Return ``file_no``, ``record_no``, ``fault`` and text of each file's first invalid record."""
    report_cols = ["file_no", "record_no", "fault", "record"]
    invalid_df = records_df.filter("fault IS NOT NULL").selectExpr(*report_cols)
    return keep_first_per_key(invalid_df, ["file_no"], "record_no").selectExpr(
        *report_cols
    )


def exclude_rejected_files(records_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the data records of files whose ``file_no`` is not in ``rejected_df``."""
    return lookup(
        records_df.filter("record_no > 0"),
        rejected_df.select("file_no"),
        ["file_no"],
        "anti",
    )


def _field_expr(layout: CsvLayout, name: str) -> str:
    if layout.optional is None:
        return field_value(f"get(fields, {list(layout.columns).index(name)})")
    return field_value(f"get(fields, int(array_position(header, '{name}')) - 1)")


def _integer_expr(text: str, data_type: str) -> str:
    """Build a ``parse_integer`` expression that skips the regex for digit-and-comma records."""
    return f"IF(digits_only, try_cast({text} AS {data_type}), {parse_integer(text, data_type)})"


def _has_invalid_field_count(layout: CsvLayout) -> str:
    expected_count = len(layout.columns) if layout.optional is None else "size(header)"
    return f"size(fields) {'<' if layout.extra_fields else '!='} {expected_count}"


def _has_valid_header(layout: CsvLayout) -> str:
    if layout.optional is None:
        return "true"
    allowed_cols = ", ".join(f"'{name}'" for name in layout.columns)
    required_checks = [
        f"array_contains(header, '{n}')"
        for n in layout.columns
        if n not in layout.optional
    ]
    return " AND ".join(
        [
            f"size(array_intersect(header, array({allowed_cols}))) = size(header)",
            *required_checks,
        ]
    )
