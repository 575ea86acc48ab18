"""Tests for the CLI, which reuses the test SparkSession."""

from pathlib import Path

import pytest

from bestiary import session
from bestiary.cli import build_parser, main
from bestiary.jobs import JOBS

pytestmark = pytest.mark.usefixtures("spark")


def test_job_parameters_become_typed_options():
    parse = build_parser().parse_args
    assert parse(["form_moves_in_game", "here", "--form-id", "7"]).form_id == 7
    assert parse(["similar_movesets", "here", "--threshold", "0.5"]).threshold == 0.5
    assert parse(["suggest_missing_moves", "here", "--no-hold-out"]).hold_out is False
    assert parse(
        ["query_catalogue_by_sql", "x", "--parameters", '{"n": 1}']
    ).parameters == {"n": 1}


def test_result_is_printed_or_written_to_output(raw, tmp_path, capsys):
    main(["stream_stat_pivot", raw(), "--files-per-batch", "1"])
    assert "141" in capsys.readouterr().out
    main(
        ["sprite_coverage", raw(), "--output", str(tmp_path / "out"), "--format", "csv"]
    )
    [part_file] = (tmp_path / "out").glob("part-*")
    assert part_file.read_text().splitlines()[1] == "4,1,1,2,16"


def test_data_errors_exit_with_message(raw, tmp_path, target):
    with pytest.raises(SystemExit, match="types: 1 x unknown generation_id"):
        main(
            ["load_types", raw(types=[(1, "moss", 99)]), "--target", target, "--strict"]
        )
    with pytest.raises(SystemExit, match="lookups is missing"):
        main(["load_types", str(tmp_path)])


def test_partition_tuning_uses_input_size_and_preserves_user_config(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "BYTES_PER_TASK", 10)
    (tmp_path / "input").write_bytes(bytes(7000))
    isolated_session = spark.newSession()
    isolated_session.conf.unset("spark.sql.shuffle.partitions")
    isolated_session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    session.tune_partition_sizes(isolated_session, str(tmp_path))
    assert isolated_session.conf.get("spark.sql.shuffle.partitions") == "700"
    assert isolated_session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
