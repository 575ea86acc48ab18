"""Read raw CSV and sprite files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from bestiary.functions.csv_text import has_open_quote
from bestiary.operators.csv_records import CsvLayout, validate_records, explode_records
from bestiary.operators.numbering import number_runs
from bestiary.operators.relational import union_all
from bestiary.sources.csv_pieces import read_csv_splits
from bestiary.sources.raw import SourceError
from bestiary.sources.schemas import SOURCE_FILES
from bestiary.storage.folder import Folder

_EVOLUTION_NUMERIC_COLUMNS = tuple(
    name
    for name, column_type in SOURCE_FILES["evolutions"].columns.items()
    if column_type.stored != "string"
)
# Descriptions are entered manually and may lack a closing quote. The upstream source adds columns
# to the evolutions. A species without a parent may use a quoted empty field for null.
_PARSE_TOLERANCES = {
    "flavor_text": {"open_quote": True},
    "evolutions": {
        "open_quote": True,
        "extra_fields": True,
        "blank_is_null": _EVOLUTION_NUMERIC_COLUMNS,
    },
    "species": {"blank_is_null": ("evolves_from_species_id",)},
}


def source_layout(name: str) -> CsvLayout:
    """Return a source file's ordered fields, their declared types and its parse tolerances."""
    source = SOURCE_FILES[name]
    columns = {
        column: column_type.stored for column, column_type in source.columns.items()
    }
    unused_columns = {f"unused_{i}": "string" for i in range(source.unused_fields)}
    return CsvLayout(columns | unused_columns, **_PARSE_TOLERANCES.get(name, {}))


def read_source_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each source's CSV file or folder, skipping headers and mapping columns by position.

    Adds ``file_name``, the file modification time ``sent_at``, and ``line_no`` for record order.
    The grammar is defined in ``functions.csv_text``. Raises ``SourceError`` for the first unclosed
    quote, wrong field count, blank line or invalid number, unless ``source_layout`` allows it.
    """
    records = union_all(
        [_read_records(spark, name, path) for name, path in paths.items()]
    )
    numbered = number_runs(records, ["file", "start"], "record_no")
    if invalid := numbered.filter("fault IS NOT NULL").orderBy("position").first():
        preceding = numbered.filter(numbered["file"] == invalid.file).filter(
            f"position < {invalid.position}"
        )
        location = f"record {preceding.count() + 1}" if invalid.record_no else "header"
        raise SourceError(
            f"{invalid.file}, {location}: {invalid.fault} in {invalid.record[:200]!r}"
        )
    return numbered.withColumnRenamed("position", "line_no")


def read_sprite_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively into each file's relative ``path``, ``landed_at`` and ``content``."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    prefix_length = len(Folder(spark, folder).qualified_root()) + len("/")
    return files.selectExpr(
        f"substring(path, {prefix_length + 1}) AS path",
        "modificationTime AS landed_at",
        "content",
    )


def _read_records(spark: SparkSession, name: str, path: str) -> DataFrame:
    # Prepend a blank header line to every split but the first, so each parses as a standalone file.
    splits = read_csv_splits(spark, path).selectExpr(
        "struct(file, start, sent_at) AS file_no",
        "IF(start = 0, content, chr(10) || content) AS content",
    )
    layout = source_layout(name)
    is_malformed_header = "false" if layout.open_quote else has_open_quote("record")
    records = explode_records(splits).filter(f"record_no > 0 OR {is_malformed_header}")
    return validate_records(records, layout).selectExpr(
        f"'{name}' AS file_name",
        "file_no.*",
        "record_no",
        "fault",
        "record",
        *SOURCE_FILES[name].columns,
    )
