"""Tests for text sinks, output publishing and versioned tables."""

import os
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, lit

from adtally.errors import (
    JobError,
    MissingInputError,
    OutputExistsError,
    OutputOverlapError,
)
from adtally.sinks.publish import publishing, validate_no_path_overlap
from adtally.sinks.text import append_sharded_files, write_partitioned_tsv, write_tsv
from adtally.sinks.versioned import MergeRule, VersionedTable
from adtally.sources.filesystem import FileSystem
from adtally.sources.text import read_lines
from tests.support import list_data_files, make_df, read_text, collect_rows, write_text


def publish(spark, output, text, **options):
    with publishing(spark, output, **options) as staging_path:
        write_tsv(make_df(spark, [(text,)], "text string"), staging_path)


def parts(spark, *rows):
    return make_df(spark, rows, "part string, n int")


def test_write_tsv_writes_values_verbatim(spark, output):
    df = make_df(
        spark, [(' "a" ', None, ""), ("\\", 7, "词")], "a string, b int, c string"
    )
    write_tsv(df.coalesce(1), output, null_as="null", file_prefix="named")
    assert read_text(output) == [' "a" |null|', "\\|7|词"]
    assert all(path.name.startswith("named-") for path in list_data_files(output))


def test_write_tsv_rejects_value_containing_delimiter(spark, output):
    with pytest.raises(PySparkException, match="holds a tab"):
        write_tsv(make_df(spark, [("a\tb",)], "text string"), output)


@pytest.mark.usefixtures("as_if_large")
def test_sort_order_is_preserved_across_files_and_within_partitions(spark, tmp_path):
    df = spark.range(3000).select((col("id") % 2).alias("kind"), "id").repartition(4)
    write_tsv(df.orderBy(desc("id")).drop("kind"), f"{tmp_path}/flat")
    write_partitioned_tsv(df.orderBy(desc("id")), f"{tmp_path}/filed", "kind")
    assert (
        len(list_data_files(tmp_path / "flat"))
        == len(list_data_files(tmp_path / "filed/kind=1"))
        == 5
    )
    assert read_text(tmp_path / "flat") == [str(n) for n in range(2999, -1, -1)]
    assert read_text(tmp_path / "filed/kind=1") == [str(n) for n in range(2999, 0, -2)]


def test_partitioned_tsv_preserves_bom_on_any_line(spark, output):
    rows = [
        ("a", "\ufeffx"),
        ("b", "y"),
        ("a", "\ufeffz"),
        ("b", "\ufeff"),
        ("c", "\ufeff\ufeff"),
    ]
    write_partitioned_tsv(
        make_df(spark, rows, "kind string, text string").coalesce(1), output, "kind"
    )
    for kind in "abc":
        lines = read_lines(spark, f"{output}/kind={kind}").orderBy("place").collect()
        assert [line.raw_line for line in lines] == [
            text for row_kind, text in rows if row_kind == kind
        ]


def test_overwrite_requires_replace_and_backs_up_previous_output(
    spark, tmp_path, output
):
    publish(spark, output, "first")
    with pytest.raises(OutputExistsError):
        publish(spark, output, "second")
    assert read_text(output) == ["first"]
    publish(spark, output, "third", replace=True)
    assert read_text(tmp_path) == ["third"]
    assert [read_text(backup) for backup in tmp_path.glob(".output.replaced-*")] == [
        ["first"]
    ]


def test_failed_job_keeps_previous_output_and_removes_staging_dir(
    spark, tmp_path, output
):
    publish(spark, output, "first")
    with pytest.raises(PySparkException):
        publish(spark, output, "un\twritable", replace=True)
    assert os.listdir(tmp_path) == ["output"]
    assert read_text(output) == ["first"]


def test_publish_restores_previous_output_when_rename_fails(spark, output, monkeypatch):
    publish(spark, output, "first")
    original_rename = FileSystem.rename

    def fail_staging_rename(fs, source, target):
        if ".draft-" in source:
            raise JobError("refused")
        original_rename(fs, source, target)

    monkeypatch.setattr(FileSystem, "rename", fail_staging_rename)
    with pytest.raises(JobError, match="refused"):
        publish(spark, output, "second", replace=True)
    assert read_text(output) == ["first"]


def test_overlap_check_avoids_per_file_jvm_calls(spark, tmp_path, output, monkeypatch):
    for n in range(3000):
        write_text(tmp_path / "logs" / f"{n}.txt", [])
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda cmd, *args, **kwargs: calls.append(cmd) or send(cmd, *args, **kwargs),
    )
    validate_no_path_overlap(FileSystem(spark), output, f"{tmp_path}/logs/*")
    assert 0 < sum(cmd.startswith("c") for cmd in calls) < 100


def test_sharded_files_preserve_special_names_and_leading_bom(spark, output):
    names = ["a:b.txt", "ad.txt.gz", "x.parquet", "词 %41", "_unfinished"]
    rows = [
        ("edge:1", name, line) for name in names for line in ("\ufeffa", "\ufeffa", "b")
    ]
    append_sharded_files(
        make_df(spark, rows, "folder string, file_name string, raw_line string"), output
    )
    result_df = read_lines(spark, f"{output}/*").select("file_name", "raw_line")
    assert sorted(collect_rows(result_df)) == sorted(row[1:] for row in rows[:-3])


def test_merge_compacts_only_small_layers(spark, output):
    table = VersionedTable(spark, output)
    rule = MergeRule(["id"], ["n"])
    for n, size in enumerate([100, 2, 2, 2]):
        table.merge(spark.range(size).withColumn("n", lit(n)), rule)
    assert sorted(table.parts()) == ["layer-0", "layer-1"]
    assert dict(table.read().groupBy("n").count().collect()) == {0: 98, 3: 2}


def test_concurrent_publish_fails_for_second_committer(spark, output):
    with pytest.raises(JobError), publishing(spark, output) as staging_path:
        write_tsv(spark.range(1), staging_path)
        publish(spark, output, "winner")
    assert read_text(output) == ["winner"]


@pytest.mark.parametrize(
    "source", ["logs/day", "logs/*", "link/day", "logs/other/../day/"]
)
@pytest.mark.parametrize(
    "target", ["logs/day", "logs/day/report", "logs", "link/day", "."]
)
def test_publish_rejects_output_overlapping_input(spark, tmp_path, source, target):
    write_text(tmp_path / "logs/day/ad.txt", ["kept"])
    (tmp_path / "link").symlink_to(tmp_path / "logs")
    with pytest.raises(OutputOverlapError):
        publish(
            spark,
            f"file://{tmp_path}/{target}",
            "",
            inputs=f"{tmp_path}/{source}",
            replace=True,
        )
    assert read_text(tmp_path / "logs") == ["kept"]


def test_publish_allows_output_sharing_name_prefix_with_input(spark, tmp_path):
    write_text(tmp_path / "my logs/ad.txt", ["kept"])
    publish(spark, f"{tmp_path}/my logs-report", "beside", inputs=f"{tmp_path}/my logs")
    assert read_text(tmp_path) == ["kept", "beside"]


def test_update_writes_only_affected_partitions(spark, output):
    table = VersionedTable(spark, output)
    with pytest.raises(MissingInputError):
        table.read()
    table.update(parts(spark, ("007", 1), ("008", 2)))
    snapshot_df = table.read()
    table.update(parts(spark, ("008", 3), ("009", 4)), notes={"step": 2})
    assert sorted(collect_rows(VersionedTable(spark, output).read())) == [
        (1,),
        (3,),
        (4,),
    ]
    assert sorted(collect_rows(snapshot_df)) == [(1,), (2,)]
    assert collect_rows(table.read_parts(parts(spark).schema, ["007"])) == [("007", 1)]
    assert {path.parent.name for path in list_data_files(f"{output}/version=1")} == {
        "part=008",
        "part=009",
    }
    assert table.notes() == {"step": 2}
    assert table.outdated_folders() == [f"{output}/version=0/part=008"]


def test_interrupted_update_leaves_table_unchanged(spark, output):
    table = VersionedTable(spark, output)
    table.update(parts(spark, ("a", 1)))
    with pytest.raises(KeyboardInterrupt), table.updating(parts(spark, ("a", 2))):
        assert collect_rows(table.read()) == [(1,)]
        raise KeyboardInterrupt
    assert collect_rows(table.read()) == [(1,)]


def test_writer_removes_only_its_own_outdated_versions(spark, output):
    VersionedTable(spark, output).update(parts(spark, ("a", 0)))
    table = VersionedTable(spark, output)
    table.update(parts(spark, ("a", 1), ("b", 1)))
    for n in range(2, 8):
        table.update(parts(spark, ("a", n)))
    assert sorted(path.name[-1] for path in Path(output).glob("version=*")) == list(
        "01567"
    )
    assert sorted(collect_rows(table.read())) == [(1,), (7,)]
