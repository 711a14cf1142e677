"""Tests for reading text files, feeds and lookups. The malformed lines are synthetic test data."""

import gzip
import zipfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from adtally.errors import MissingInputError
from adtally.operators.areas import build_area_name_lookup
from adtally.sources.layouts import DAILY_REPORT, LOG
from adtally.sources.lookup import read_lookup
from adtally.sources.text import (
    read_lines,
    read_tagged_area_feeds,
    read_tsv,
    decode_uri,
)
from tests.support import collect_rows, write_parquet_table, write_text


def read_sorted_lines(spark, paths):
    return sorted(row.raw_line for row in read_lines(spark, paths).collect())


def names(entries):
    return {
        area_id: name
        for area_id, name, _ in collect_rows(build_area_name_lookup(entries))
    }


def test_read_lines_accepts_files_directories_and_globs(spark, tmp_path):
    file_path = write_text(tmp_path / "a" / "one.txt", ["1"])
    write_text(tmp_path / "b" / "deeper" / "two.txt", ["2", ""])
    (tmp_path / "b" / "three.txt.gz").write_bytes(gzip.compress(b"3\r\n4"))
    assert read_sorted_lines(spark, file_path) == ["1"]
    assert read_sorted_lines(spark, str(tmp_path)) == ["", "1", "2", "3", "4"]
    assert read_sorted_lines(spark, f"{tmp_path}/*/t*") == ["3", "4"]
    assert read_sorted_lines(spark, [file_path, f"{tmp_path}/b/deeper"]) == [
        "",
        "1",
        "2",
    ]


def test_overlapping_input_paths_are_deduplicated(spark, tmp_path):
    file_path = write_text(tmp_path / "a" / "one.txt", ["1"])
    assert read_sorted_lines(
        spark, [file_path, file_path, str(tmp_path), f"{tmp_path}/*"]
    ) == ["1"]


@pytest.mark.parametrize("pattern", ["", "/*", "/*/*"])
def test_hidden_files_and_directories_are_skipped(spark, tmp_path, pattern):
    for name in [
        "a/ok",
        "a/_new",
        "a/.new",
        "a/_k=v",
        "a/_metadata",
        "_tmp/x",
        ".tmp/x",
    ]:
        write_text(tmp_path / name, [name])
    assert read_sorted_lines(spark, f"{tmp_path}{pattern}") == ["a/ok"]


def test_glob_matching_only_hidden_files_returns_no_rows(spark, tmp_path):
    write_text(tmp_path / "_new", ["x"])
    assert read_sorted_lines(spark, f"{tmp_path}/*") == []


def test_missing_input_raises_error(spark, tmp_path):
    for path in (f"{tmp_path}/absent", f"{tmp_path}/ad_*"):
        with pytest.raises(MissingInputError):
            read_lines(spark, path)


def test_special_characters_in_paths_are_preserved(spark, tmp_path):
    write_text(tmp_path / "edge [1]+%" / "a b+%41{x}.txt", ["x"])
    paths_df = read_lines(spark, f"{tmp_path}/*").select(
        decode_uri(col("folder")), "file_name"
    )
    assert collect_rows(paths_df) == [(f"file:{tmp_path}/edge [1]+%", "a b+%41{x}.txt")]


def test_glob_match_with_parquet_suffix_is_read_as_text(spark, tmp_path):
    write_text(tmp_path / "x.parquet" / "ad.txt", ["text"])
    assert read_sorted_lines(spark, f"{tmp_path}/*") == ["text"]


def test_place_column_preserves_line_order_across_input_splits(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [str(n * 7919 % 1000) for n in range(1000)]
    write_text(tmp_path / "a", lines[:300])
    write_text(tmp_path / "b", lines[300:])
    lines_df = read_lines(spark, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() > 4
    assert [row.raw_line for row in lines_df.orderBy("place").collect()] == lines


def test_parquet_line_archive_is_read_like_text_files(spark, tmp_path):
    rows = [
        ("a", "f", 10, "second"),
        ("a", "f", 9, "first"),
        ("a", "_f", 1, "unfinished"),
    ]
    archive_path = write_parquet_table(tmp_path / "lines.parquet", "word_lines", rows)
    lines_df = read_lines(
        spark, [write_text(tmp_path / "new", ["third"]), archive_path]
    )
    assert [row.raw_line for row in lines_df.orderBy("place").collect()] == [
        "first",
        "second",
        "third",
    ]


def test_read_tsv_casts_fields_without_trimming_or_unquoting(spark, tmp_path):
    path = write_text(tmp_path / "log", ['1| "a" |\\N||11|1.10||d|20190107|extra||'])
    expected = ("1", ' "a" ', "\\N", "", "11", "1.10", None, "d", "20190107")
    assert collect_rows(read_tsv(spark, path, LOG)) == [expected]


@pytest.mark.parametrize(
    ("line", "problem"),
    [
        ("20190101|1|2", "short"),
        ("", "blank"),
        ("d|x|1|0.5", "bad_pv"),
        ("d|1||0.5", "bad_click"),
    ],
)
def test_malformed_report_line_raises_despite_filters_and_projections(
    spark, tmp_path, line, problem
):
    report_df = read_tsv(
        spark, write_text(tmp_path / "report", ["ok|2|1|0.5", line]), DAILY_REPORT
    )
    for df in (
        report_df,
        report_df.filter(col("pv") > 1),
        report_df.filter("log_date = 'ok'").select("pv"),
    ):
        with pytest.raises(PySparkException, match=f"report \\({problem}\\)"):
            df.count()


def test_area_feeds_are_tagged_by_basename_prefix_only(spark, tmp_path):
    for name in [
        "a/sum_user_count_1",
        "a/old_sum_user_count",
        "a/Sum_User_Count",
        "sum_user_count/b",
    ]:
        write_text(tmp_path / name, ["d|11|+4|007"])
    tagged_df = read_tagged_area_feeds(spark, str(tmp_path))
    assert sorted(
        collect_rows(tagged_df.select("file_name", "flag", "pv", "click", "user_count"))
    ) == [
        ("Sum_User_Count", "2", 4, 7, 0),
        ("b", "2", 4, 7, 0),
        ("old_sum_user_count", "2", 4, 7, 0),
        ("sum_user_count_1", "1", 0, 0, 4),
    ]
    assert (
        read_tagged_area_feeds(spark, str(tmp_path), prefix="b")
        .filter("flag = '1'")
        .first()
        .file_name
        == "b"
    )


LOOKUP = ["12|old", "11|广东", "12| 北京 |ignored", "12", "", "012|null", "12|"]
LOOKUP_NAMES = {"11": "广东", "12": " 北京 ", "012": "null"}


def test_lookup_keeps_last_valid_line_per_key(spark, tmp_path):
    lookup_df = read_lookup(spark, write_text(tmp_path / "areas.txt", LOOKUP))
    assert names(lookup_df) == LOOKUP_NAMES
    assert collect_rows(lookup_df.filter("problem = 'no_name'").select("raw_line")) == [
        ("12",),
        ("",),
        ("12\t",),
    ]
    assert names(
        read_lookup(spark, f"{tmp_path}/areas.txt", empty_names=True)
    ) == LOOKUP_NAMES | {"12": ""}


def test_parquet_lookup_deduplicates_by_line_number_not_storage_order(spark, tmp_path):
    rows = [(30, "1", None), (20, "1", "new"), (3, "1", "old"), (4, None, "nowhere")]
    assert names(
        read_lookup(
            spark, write_parquet_table(tmp_path / "a.parquet", "area_info", rows)
        )
    ) == {"1": "new"}


def test_zipped_lookup_reads_only_named_member(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "1.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("areas.txt", "\r\n".join(LOOKUP).replace("|", "\t"))
        archive.writestr("old/areas.txt", "11\tstale\n")
    assert names(read_lookup(spark, f"{tmp_path}/1.zip", "areas.txt")) == LOOKUP_NAMES

    with zipfile.ZipFile(tmp_path / "2.zip", "w") as archive:
        archive.writestr("areas.txt", "11\tlater\x85\n")
    assert names(read_lookup(spark, str(tmp_path), "areas.txt"))["11"] == "later\x85"
    with pytest.raises(PySparkException, match="2.zip has no member old/areas.txt"):
        read_lookup(spark, str(tmp_path), "old/areas.txt").collect()
