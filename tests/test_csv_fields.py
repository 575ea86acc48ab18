"""Tests that the fast path for digit-only CSV records matches the general parser."""

import re

from bestiary.functions.csv_text import has_digits_only
from bestiary.operators.csv_records import CsvLayout, validate_records, explode_records
from tests.support.tables import create_df, rows_of


def test_fast_path_rejects_overflow_and_wrong_field_count(spark):
    # Synthetic files with deliberately malformed records.
    texts = ["h\n007,\r2147483648,1\r\n\n1\n", 'h\n"007",""\n"",1\n +7 ,a"b']
    files = create_df(spark, "file_no bigint, content string", list(enumerate(texts)))
    records = validate_records(
        explode_records(files), CsvLayout({"n": "int", "s": "string"})
    )
    assert rows_of(
        records.filter("record_no > 0"), "file_no", "record_no", "n", "s", "fault"
    ) == [
        (0, 1, 7, None, None),
        (0, 2, None, "1", "bad_number"),
        (0, 3, None, None, "bad_width"),
        (0, 4, 1, None, "bad_width"),
        (1, 1, 7, "", None),
        (1, 2, None, "1", "bad_number"),
        (1, 3, 7, 'a"b', None),
    ]


def test_parser_codegen_stays_below_jit_method_size_limit(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    files = session.range(2).selectExpr("id AS file_no", "string(id) AS content")
    layout = CsvLayout({f"n{i}": "int" for i in range(20)})
    validate_records(explode_records(files), layout).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_fast_path_allows_quotes_only_around_digit_fields(spark):
    # Synthetic records, some with deliberately malformed quoting.
    fast_path = ['1,"2"', '"007",', ",", '"1","2",3']
    slow_path = ["", '1,""', '"1,2"', '1"2"', '"1"2', '"1""2"', '1,"2', '" 1"', "1\n"]
    records = create_df(
        spark, "record string", [(record,) for record in fast_path + slow_path]
    )
    matched_df = records.filter(has_digits_only("record"))
    assert sorted(row.record for row in matched_df.collect()) == sorted(fast_path)
