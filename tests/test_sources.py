"""Tests for raw table ingestion, using a local directory as the site and synthetic bad files."""

import csv
import io
import random
from pathlib import Path
from urllib.error import HTTPError

import pytest

from bestiary.plans.build import build_catalogue, build_from_landed_files
from bestiary.plans.catalogue import open_catalogue
from bestiary.plans.tables import TABLES
from bestiary.sources import csv_pieces, remote
from bestiary.sources.files import read_source_files
from bestiary.sources.landed import import_landed_sources
from bestiary.sources.raw import RawSources, SourceError
from bestiary.sources.remote import fetch_remote_sources
from bestiary.sources.schemas import RAW_TABLES, SOURCE_FILES
from bestiary.storage.direct import to_arrow_uri
from tests.support.clean import CLEAN_SOURCES
from tests.support.tables import as_dict, rows_of


@pytest.fixture(params=["whole", "in pieces"])
def read(request, spark, tmp_path, monkeypatch):
    """Return a function that parses text as a source file, either whole or in splits."""

    def read_text(name, text, *columns):
        path = tmp_path / "my file.csv"
        path.write_bytes(text.encode())
        if request.param == "in pieces":
            monkeypatch.setattr(csv_pieces, "PIECE_BYTES", 7)
        df = read_source_files(spark, {name: str(path)}).orderBy("line_no")
        return list(
            map(tuple, df.select(*columns or SOURCE_FILES[name].columns).collect())
        )

    return read_text


def records_of(name):
    columns = SOURCE_FILES[name].columns
    return [
        tuple(map(as_dict(row, columns).get, columns)) for row in CLEAN_SOURCES[name]
    ]


def write_site(site: Path, without: str = "") -> Path:
    for path, _, content in [*CLEAN_SOURCES["sprite_files"], ("2.png", None, b"")]:
        (site / "sprites" / path).parent.mkdir(parents=True, exist_ok=True)
        (site / "sprites" / path).write_bytes(content)
    for name in SOURCE_FILES.keys() - {without}:
        spec = SOURCE_FILES[name]
        with (site / f"{name}.csv").open("w", newline="") as output:
            writer = csv.writer(output, quoting=csv.QUOTE_STRINGS, lineterminator="\n")
            unused = ["x"] * spec.unused_fields
            writer.writerows(
                [*row, *unused] for row in [spec.columns, *records_of(name)]
            )
    return site


def test_download_and_import_preserve_all_rows_in_order(spark, tmp_path):
    site = write_site(tmp_path / "site", without="learnsets")
    target = str(tmp_path / "my raw")
    lines = [
        ",".join("" if v is None else str(v) for v in row)
        for row in records_of("learnsets")
    ]
    for part, part_lines in (("z.csv", lines[:4]), ("a.csv", lines[4:])):
        (site / part).write_text("\n".join(["header", *part_lines]))

    parts = {"learnsets": ["z.csv", "a.csv"]}
    report_df = fetch_remote_sources(
        spark, site.as_uri(), target, f"{site.as_uri()}/sprites", parts
    )
    assert rows_of(report_df.groupBy("kind", "status").count()) == [
        ("picture", "empty", 1),
        ("picture", "failed", 7),
        ("picture", "stored", 4),
        ("source", "stored", 28),
    ]
    with pytest.raises(FileExistsError):
        fetch_remote_sources(spark, site.as_uri(), target)

    import_landed_sources(spark, f"{target}/csv", target)
    imported = RawSources(spark, target)
    imported.verify([table for table in RAW_TABLES if table != "csv_files"])
    for name, spec in SOURCE_FILES.items():
        rows = imported.file(name).orderBy("line_no").select(*spec.columns).collect()
        assert list(map(tuple, rows)) == records_of(name)


def test_download_aborts_when_source_file_fails(spark, tmp_path):
    site = write_site(tmp_path / "site", without="items")
    target = tmp_path / "raw"
    with pytest.raises(SourceError, match="items.csv"):
        fetch_remote_sources(
            spark, site.as_uri(), str(target), f"{site.as_uri()}/sprites"
        )
    assert not (target / "sprite_files.parquet").exists()


def test_sprite_directory_is_imported_byte_for_byte(spark, tmp_path, target):
    site = write_site(tmp_path / "my site")
    counts_df = import_landed_sources(spark, str(site), target, str(site / "sprites"))
    assert dict(rows_of(counts_df))["learnsets"] == 6
    sprites_df = (
        RawSources(spark, target).table("sprite_files").filter("length(content) > 0")
    )
    expected = sorted(
        (path, content) for path, _, content in CLEAN_SOURCES["sprite_files"]
    )
    assert rows_of(sprites_df, "path", "content") == expected


def test_missing_file_aborts_import_before_any_write(spark, tmp_path, target):
    with pytest.raises(SourceError, match="regions.csv"):
        import_landed_sources(
            spark, str(write_site(tmp_path / "site", without="regions")), target
        )
    assert not Path(target).exists()


def test_build_from_files_matches_build_from_tables(spark, raw, tmp_path, target):
    site = write_site(tmp_path / "site")
    expected_path = str(tmp_path / "from tables")
    totals = rows_of(
        build_from_landed_files(spark, str(site), target, str(site / "sprites"), True)
    )
    assert ("form_stats", 12, 0, 0, 266) in totals and (
        "generations",
        1,
        0,
        16,
        0,
    ) in totals
    build_catalogue(spark, raw(), expected_path)
    actual = open_catalogue(spark, target)
    expected = open_catalogue(spark, expected_path)
    for name in TABLES:
        assert rows_of(actual.read(name)) == rows_of(expected.read(name)), name


@pytest.mark.parametrize("job", [import_landed_sources, build_from_landed_files])
def test_unclosed_quote_in_unused_field_aborts_before_any_write(
    spark, tmp_path, target, job
):
    site = write_site(tmp_path / "site")
    (site / "learnsets.csv").write_text('h\n1,1,1,1,1,,"\n1,2,1,1,1,,\n1,3,1,1,1,,\n')
    with pytest.raises(SourceError, match="learnsets.csv, record 1: open_quote"):
        job(spark, str(site), target)
    assert not Path(target).exists()


@pytest.mark.parametrize(
    ("record", "fault"),
    [
        *((record, "bad_width") for record in ("1,2,3", "1,2,3,4,5", "", "  ")),
        *((record, "bad_number") for record in ("1,2,x,4", '1,2,"",4', "1,2,1.5,4")),
        ('1,2,3,"4', "open_quote"),
    ],
)
def test_error_reports_first_malformed_record(read, record, fault):
    with pytest.raises(SourceError, match=f"record 3: {fault}"):
        read("form_stats", f"a,b,c,d\n1,2,3,4\r\n1,2,3,4\n{record}\n1,2,3,4\nworse\n")


@pytest.mark.parametrize(
    "endings", [["\n"], ["\r\n"], ["\r"], ["\n", "\r\n", "\r"]], ids=repr
)
def test_parsing_is_independent_of_line_endings_and_split_boundaries(read, endings):
    fields = {
        "é": "é",
        "": None,
        '""': "",
        'six" tall': 'six" tall',
        '"so"on': "soon",
        '"a\r\n\n,""b""\r"': 'a\r\n\n,"b"\r',
        '"\n1,one\n2,""two\n3,three,"': '\n1,one\n2,"two\n3,three,',
    }
    rng = random.Random(len(endings))
    sampled = rng.choices(list(fields), k=150)
    text = "".join(
        f"{rng.choice(endings)}{n},{field}" for n, field in enumerate(sampled)
    )
    assert read("regions", f'"the\nheader"{text}') == list(
        enumerate(map(fields.get, sampled))
    )


def test_large_multiline_csv_is_split_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", 500)
    (tmp_path / "large.csv").write_text(
        "".join(f'{n},"two\nlines"\n' for n in range(1000))
    )
    splits_df = csv_pieces.read_csv_splits(spark, str(tmp_path / "large.csv"))
    sizes, partition_ids = zip(
        *rows_of(splits_df, "length(content)", "spark_partition_id()")
    )
    assert max(sizes) < 550 and len(set(partition_ids)) > 3


def test_flavor_text_tolerates_stray_and_unclosed_quotes(read):
    text = 'h\n1,1,9,six" tall\n1,,9,\n1,3,9,""\n1,4,9,"so"on\n1,5,9,"no\nend\n'
    assert read("flavor_text", text, "version_id", "flavor_text") == [
        (1, 'six" tall'),
        (None, None),
        (3, ""),
        (4, "soon"),
        (5, "no\nend\n"),
    ]


def test_evolutions_ignore_extra_columns_but_reject_missing_columns(read):
    wide_csv = "h\n7,2,1" + "," * 15 + ',0,1,"new,\ncolumn",more\n'
    flags = "needs_overworld_rain", "turn_upside_down"
    assert read("evolutions", wide_csv, "id", *flags) == [(7, 0, 1)]
    with pytest.raises(SourceError, match="record 2: bad_width"):
        read("evolutions", wide_csv + "8,2,1")


@pytest.mark.parametrize(
    ("statuses", "content"),
    [([429, 503, 200], b"png"), ([404], None), ([503] * 4, None)],
)
def test_transient_http_errors_are_retried_with_backoff(monkeypatch, statuses, content):
    responses, delays = iter(statuses), []

    def fake_urlopen(url, timeout):
        if (status := next(responses)) != 200:
            raise HTTPError(url, status, "", {}, None)
        return io.BytesIO(b"png")

    monkeypatch.setattr(remote, "urlopen", fake_urlopen)
    monkeypatch.setattr(remote, "sleep", delays.append)
    assert remote.fetch_picture("https://assets.example/1.png") == content
    assert len(delays) == len(statuses)
    assert all(2 * earlier < later for earlier, later in zip(delays, delays[1:]))


def test_hadoop_uris_are_converted_to_arrow_uris():
    assert to_arrow_uri("s3a://bucket/s3a:") == "s3://bucket/s3a:"
    assert to_arrow_uri("hdfs://node/raw") == "hdfs://node/raw"
