"""Tests for ingesting CSV deliveries. All malformed records are synthetic."""

import csv
import io
from itertools import product
from pathlib import Path

import pytest

from bestiary.deliveries.manifest import check_delivery_manifest
from bestiary.deliveries.repair import csv_requote
from bestiary.deliveries.staging import (
    csv_clamp_width,
    csv_insert_with_defaults,
    csv_reordered_load,
    csv_strict_load,
)
from bestiary.deliveries.upgrades import (
    append_delivered_learnsets,
    apply_deliveries,
    stat_delivery_diff,
)
from bestiary.functions.csv_text import split_fields, split_records
from bestiary.operators import csv_records
from bestiary.plans.catalogue import open_catalogue
from bestiary.plans.overview import stat_sheets
from bestiary.storage.store import Store
from tests.support.compare import assert_matches_reference_sql
from tests.support.tables import delivered, create_df, timestamp_at_minute, rows_of


def collect_faults(spark, target, name):
    rejected_df = Store(spark, target).read(f"delivered_{name}_rejected")
    return rows_of(rejected_df, "file_no", "record_no", "fault")


def parse_with_python(text):
    return list(csv.reader(io.StringIO(text, newline="")))


def parse_with_spark(spark, texts):
    parse_expr = (
        f"transform({split_records('text')}, record -> {split_fields('record')})"
    )
    return create_df(spark, "text string", [(text,) for text in texts]).selectExpr(
        "text", parse_expr
    )


def test_parser_matches_stdlib_csv_on_all_short_inputs(spark):
    texts = [
        "".join(chars) for size in range(7) for chars in product('a,"\r\n', repeat=size)
    ]
    for text, records in parse_with_spark(spark, texts).collect():
        assert [
            [field or "" for field in record] for record in records
        ] == parse_with_python(text)


def test_long_quoted_field_does_not_overflow_parser(spark):
    [(_, records)] = parse_with_spark(
        spark, ['"' + 'x""\n' * 200_000 + '",' * 50_001]
    ).collect()
    assert records[0][0] == 'x"\n' * 200_000
    assert records[0][1:] == [","] * 25_000 + [None]


def test_strict_load_rejects_entire_file_on_malformed_record(spark, raw, target):
    files = delivered(
        "form_stats",
        'any header\r\n"1", +2 ,,4',
        "h\n1,1,1,1\n\n1,1,x,1\n",
        'h\n1,1,1,1\n1,1,"",1\n',
        "h\n1,2147483648,1,1\n",
        'h\n1,1,1,"1\n',
        "only a header\n",
        "",
        None,
    )
    for _ in range(2):
        staged_df = csv_strict_load(spark, raw(csv_files=files), target)
        assert rows_of(Store(spark, target).read("delivered_form_stats")) == [
            (1, 1, 1, 2, None, 4)
        ]
    assert staged_df.count() == 1
    assert collect_faults(spark, target, "form_stats") == [
        (2, 2, "bad_width"),
        (3, 2, "bad_number"),
        (4, 1, "bad_number"),
        (5, 1, "open_quote"),
    ]


def test_reordered_load_enforces_table_constraints(spark, raw, target):
    files = delivered(
        "form_types", "5,9,1\n5,9,1\n5,,2", "h\n5,1,1\n+5,2,01", "h\n5,1,3", "h\n,1,1"
    )
    staged_df = csv_reordered_load(spark, raw(csv_files=files), target)
    assert rows_of(staged_df) == [(1, 5, 1, 9), (1, 5, 2, None)]
    assert collect_faults(spark, target, "form_types") == [
        (2, 2, "repeated_key"),
        (3, 1, "slot_value"),
        (4, 1, "null_form_id"),
    ]


def test_clamp_width_drops_extra_fields_and_rejects_short_records(spark, raw, target):
    record = ' 1,"",' + "x," * 17 + "last"
    files = delivered(
        "evolutions", f'h\n{record}\n{record},"a,\nb","open\n', f"h\n{record}\n1,2"
    )
    staged_df = csv_clamp_width(spark, raw(csv_files=files), target)
    assert rows_of(
        staged_df, "id", "evolved_species_id", "turn_upside_down", "dropped_fields"
    ) == [
        (" 1", None, "last", 0),
        (" 1", None, "last", 2),
    ]
    assert collect_faults(spark, target, "evolutions") == [(2, 2, "bad_width")]


def test_defaults_fill_omitted_columns_but_not_nulls(spark, raw, target):
    files = delivered(
        "new_forms",
        'identifier,id\n"",1',
        "id,identifier,is_default,height\n2,b,0,",
        "id,identifier,is_default\n3,c,",
        "id,identifier,id\n4,d,4",
        "id,Identifier\n5,e",
    )
    staged_df = csv_insert_with_defaults(spark, raw(csv_files=files), target)
    assert rows_of(staged_df, "id", "identifier", "height", "is_default") == [
        (1, "", None, True),
        (2, "b", None, False),
    ]
    assert collect_faults(spark, target, "new_forms") == [
        (3, 1, "null_is_default"),
        (4, 0, "bad_header"),
        (5, 0, "bad_header"),
    ]


def test_requoted_files_parse_with_strict_csv_reader(spark, raw, tmp_path):
    content = 'a,b,c,text\r1,,9,six" tall\n\n1,2,9,"so"on\r\n1,3,9,"never\r\nclosed\n'
    export = tmp_path / "export"
    csv_requote(
        spark, raw(csv_files=delivered("flavor_text", content, "")), export=str(export)
    )
    [part_file] = Path(export).glob("file_no=*/part-*")
    with part_file.open(newline="") as file:
        assert list(csv.reader(file, strict=True)) == parse_with_python(content)


@pytest.mark.parametrize(
    "job", [csv_reordered_load, csv_insert_with_defaults, csv_requote]
)
def test_large_file_parsing_matches_reference_sql(spark, dirty, job, monkeypatch):
    monkeypatch.setattr(csv_records, "LARGE_FILE_BYTES", 60)
    assert_matches_reference_sql(job(spark, dirty), job, dirty)


def test_delivery_completes_on_first_arrival_of_last_required_file(spark, raw):
    names = (
        "evolutions",
        "flavor_text",
        "form_stats",
        "form_types",
        "learnsets",
        "new_forms",
    )
    files = [(1, name, n, "") for n, name in enumerate(names)]
    files += [
        (1, "new_forms", 50, "again"),
        (2, "learnsets", 0, None),
        (2, "evolutions", 0, "x"),
    ]
    rows = [
        (n, d, name, timestamp_at_minute(minute), text)
        for n, (d, name, minute, text) in enumerate(files)
    ]
    status_df = check_delivery_manifest(spark, raw(csv_files=rows))
    assert rows_of(
        status_df, "delivery_id", "complete", "missing", "minute(completed_at)"
    ) == [
        (1, True, [], 5),
        (2, False, list(names[1:]), None),
    ]


def test_stat_diff_uses_latest_valid_file_per_key(spark, raw):
    files = delivered(
        "form_stats",
        "h\n1,1,99,0\n1,2,,0",
        "h\n1,1,11,0\n1,1,98,0\n7,1,5,0",
        "h\n1,3,97,0\nbad",
    )
    assert rows_of(stat_delivery_diff(spark, raw(csv_files=files))) == [
        (1, 2, "changed", 12, None, 0, 0, 1),
        (7, 1, "added", None, 5, None, 0, 2),
    ]


def test_append_preserves_existing_rows_and_is_idempotent(spark, raw, target):
    files = delivered(
        "learnsets",
        "h\n1,25,1,1,99,,\n2,7,1,3,,,\n2,,1,3,1,,",
        "h\n2,7,1,3,8,,",
        "h\n3,7,1,3,8,",
    )
    source = raw(learnsets=[(1, 25, 1, 1, 5)], csv_files=files)
    store = Store(spark, target)
    assert rows_of(append_delivered_learnsets(spark, source, target)) == [
        (2, 7, 1, "taught", 0, 1)
    ]
    assert append_delivered_learnsets(spark, source, target).isEmpty()
    assert rows_of(store.read("learnsets"), "form_id", "level") == [(1, 5), (2, 0)]
    assert collect_faults(spark, target, "learnsets") == [(3, 1, "bad_width")]
    rejected_df = store.read("delivered_learnsets_rejected_rows")
    assert rows_of(rejected_df, "file_no", "record_no", "reason") == [
        (1, 3, "null version_group_id")
    ]


def test_complete_delivery_is_applied_once_with_new_forms_first(spark, raw, target):
    contents = {
        "learnsets": "h\n77,25,1,1,9,,\n78,25,1,1,9,,",
        "form_stats": "h\n77,1,50,0\n1,1,99,0\n78,1,50,0",
        "form_types": "h\n77,1,3",
        "flavor_text": 'h\n2,1,9,"never\nclosed',
        "evolutions": 'h\n5,"",1,2' + "," * 14 + ",0,1,extra",
        "new_forms": "identifier,id\nnewcomer,77\nrepeat,1",
    }
    files = [
        (n, 1, name, timestamp_at_minute(n), text)
        for n, (name, text) in enumerate(contents.items())
    ]
    incomplete = (9, 2, "new_forms", timestamp_at_minute(9), "id,identifier\n78,early")
    source = raw(csv_files=[*files, incomplete])
    store = Store(spark, target)
    assert rows_of(apply_deliveries(spark, source, target)) == [
        ("evolutions", 1, 0, 0),
        ("flavor_texts", 1, 0, 0),
        ("form_stats", 1, 2, 0),
        ("form_types", 0, 0, 1),
        ("forms", 1, 0, 0),
        ("learnsets", 1, 0, 0),
    ]
    # Corrupt the processed files so that parsing them again would cause rejections.
    corrupt = raw(csv_files=[(*file[:-1], 'h\n"') for file in files])
    assert set(
        rows_of(apply_deliveries(spark, corrupt, target).drop("table_name"))
    ) == {(0, 0, 0)}
    assert store.read("delivered_form_stats_rejected_rows").count() == 2

    def get_inserted(table, *columns):
        return rows_of(store.read(table).filter("line_no IS NULL"), *columns)

    assert get_inserted("forms", "id", "identifier", "is_default") == [
        (77, "newcomer", True)
    ]
    assert get_inserted("flavor_texts", "flavor_text") == [("never closed",)]
    assert get_inserted("evolutions", "evolved_species_id", "trigger_item") == [
        (None, "old-bell")
    ]
    stats_df = stat_sheets(open_catalogue(spark, target))
    assert rows_of(stats_df, "form_id", "hp") == [(1, 11), (2, 21), (77, 50)]
