"""Tests for CLI argument passing and exit codes."""

import subprocess
import sys
from pathlib import Path

import pytest

from adtally import cli
from adtally.streaming.outputs import read_report
from tests.support import (
    event,
    read_text,
    collect_rows,
    write_parquet_table,
    write_text,
)

LINE = "1|apple|15|1|11|1.1|1|d1|20190107"


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name, settings: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.mark.parametrize("command", [*cli.BATCH_COMMANDS, *cli.STREAM_COMMANDS])
def test_every_command_has_help_and_requires_paths(command, capsys):
    for args, exit_code in [([command, "--help"], 0), ([command], 2)]:
        with pytest.raises(SystemExit) as exc_info:
            cli.main(args)
        assert exc_info.value.code == exit_code
    assert "required" in capsys.readouterr().err


def test_name_areas_requires_lookup_argument():
    with pytest.raises(SystemExit, match="2"):
        cli.main(["name-areas", "report", "output"])


def test_existing_output_fails_without_replace_flag(run, tmp_path, output, capsys):
    source = write_text(tmp_path / "in" / "words", ["b a b"])
    assert run("words", source, output) == 0
    assert run("words", source, output) == 1
    assert "already exists" in capsys.readouterr().err
    assert run("words", source, tmp_path / "in", "--replace") == 1
    assert "overlaps" in capsys.readouterr().err
    assert run("words", source, output, "--replace", "--separator", " ") == 0
    assert read_text(output) == ["a|1", "b|2"]


def test_missing_input_or_malformed_line_exits_nonzero(run, tmp_path, output, capsys):
    assert run("daily", tmp_path / "absent", output) == 1
    assert (
        run("daily", write_text(tmp_path / "ad.txt", [LINE, "cut"]), output, "--strict")
        == 1
    )
    assert "ad.txt (short): cut" in capsys.readouterr().err
    assert not Path(output).exists()


def test_merge_areas_accepts_multiple_inputs(run, tmp_path, output):
    files = {"users_1": "d|1|5", "a": "d|1|7|2", "b": "d|2|1|1"}
    sources = [write_text(tmp_path / name, [line]) for name, line in files.items()]
    assert (
        run("merge-areas", *sources, output, "--prefix", "users", "--how", "inner") == 0
    )
    assert read_text(output) == ["d|1|7|2|5"]


def test_path_arguments_are_converted_to_tables_and_streams(run, spark, tmp_path):
    log_path = write_parquet_table(
        tmp_path / "data" / "ad_log.parquet", "ad_log", [event()]
    )
    write_text(tmp_path / "inbox" / "ad.txt", [LINE])
    assert run("upsert-events", log_path, tmp_path / "events") == 0
    assert run("export-table", tmp_path / "events", tmp_path / "plain") == 0
    assert collect_rows(spark.read.parquet(f"{tmp_path}/plain")) == [
        (*event(), "20190107")
    ]
    assert run("stream-daily", tmp_path / "inbox", tmp_path / "daily") == 0
    assert collect_rows(read_report(spark, f"{tmp_path}/daily")) == [
        ("20190107", 1, 0, 0.0)
    ]
    assert run("query", "week_ranking", tmp_path / "data", tmp_path / "week") == 0
    assert collect_rows(spark.read.parquet(f"{tmp_path}/week")) == [
        (1, "20190107", 1, 0, 0.0)
    ]


def test_package_runs_as_main_module(tmp_path, output):
    source = write_text(tmp_path / "ad.txt", [LINE, LINE.replace("apple", "birch")])
    command = [sys.executable, "-m", "adtally", "--conf", "spark.master=local[1]"]
    root = Path(cli.__file__).parents[1]
    subprocess.run(
        [*command, "extract", source, output, "apple"],
        cwd=root,
        check=True,
        timeout=300,
    )
    assert read_text(output) == [LINE]
