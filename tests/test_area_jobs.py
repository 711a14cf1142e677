"""End-to-end tests for the area jobs on text files. The metrics and malformed lines are synthetic."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from adtally.errors import OutputOverlapError
from adtally.jobs import area_reports, lookup_check
from adtally.operators.areas import rank_areas
from adtally.operators.metrics import DAY_AREA_KEYS
from adtally.sinks.rejects import read_rejected
from adtally.sources.layouts import AREA_TRAFFIC, AREA_USERS
from adtally.sources.lookup import read_lookup
from adtally.sources.text import read_tsv
from tests.support import (
    row_multiset,
    event,
    read_text,
    collect_rows,
    write_parquet_table,
    write_text,
)

USERS = ["20190107|11|24", "20190107|12|20", "20190107|13|7", "20190107|9|3"]
TRAFFIC = [
    "20190107|11|25|13",
    "20190106|12|25|9",
    "20190107|14|30|2",
    "20190107|9|4|1",
]
LOOKUP = ["11|广东", "12|old name", "12|北京", "13|上海", "14|浙江", "15|四川"]
MERGED = [
    "20190107|11|25|13|24",
    "20190107|12|25|9|20",
    "20190107|13|0|0|7",
    "|14|30|2|0",
    "20190107|9|4|1|3",
]
NAMED = [
    "|浙江|30|2|0",
    "20190107|广东|25|13|24",
    "20190107|北京|25|9|20",
    "20190107|null|4|1|3",
    "20190107|上海|0|0|7",
]
WIDE = [
    "|浙江|30|2|0|30|2",
    "20190107|广东|25|13|24|25|13",
    "20190107|北京|25|13|20|25|9",
    "20190107|null|4|1|3|4|1",
    "20190107|上海|0|0|7|0|0",
]


@pytest.fixture
def feeds(tmp_path):
    users_path = write_text(tmp_path / "users" / "sum_user_count_by_area.txt", USERS)
    return [write_text(tmp_path / "traffic" / "part-0", TRAFFIC), users_path]


@pytest.fixture
def lookup(tmp_path):
    return write_text(tmp_path / "lookup" / "areas.txt", LOOKUP)


@pytest.mark.usefixtures("as_if_large")
def test_merge_name_and_sort_jobs_run_end_to_end(spark, feeds, lookup, tmp_path):
    merged_dir, named_dir, wide_dir, narrow_dir = (
        f"{tmp_path}/step{n}" for n in range(4)
    )
    area_reports.merge_areas(spark, feeds, merged_dir, strict=True)
    area_reports.name_areas(spark, merged_dir, named_dir, lookup, strict=True)
    area_reports.sort_areas(spark, named_dir, wide_dir)
    area_reports.sort_areas(spark, named_dir, narrow_dir, wide=False)
    assert read_text(merged_dir) == MERGED
    assert sorted(read_text(named_dir)) == sorted(NAMED)
    assert read_text(wide_dir) == WIDE
    assert read_text(narrow_dir) == NAMED


@pytest.mark.parametrize("strict", [False, True])
def test_merge_scans_input_once(spark, feeds, output, stored_plans, strict):
    area_reports.merge_areas(spark, feeds, output, strict=strict)
    assert len(re.findall(r"\(\d+\) Scan text", "".join(stored_plans))) == 1
    assert read_text(output) == MERGED


def test_ranking_is_identical_without_intermediate_files(spark, feeds, lookup):
    traffic_df = read_tsv(spark, feeds[0], AREA_TRAFFIC)
    users_df = read_tsv(spark, feeds[1], AREA_USERS)
    ranking_df = rank_areas(traffic_df, users_df, read_lookup(spark, lookup), wide=True)
    assert [
        "|".join(map(str, row)) for row in ranking_df.fillna("null").collect()
    ] == WIDE


def test_inner_joins_drop_unmatched_rows(spark, feeds, lookup, tmp_path, output):
    area_reports.merge_areas(spark, feeds, f"{tmp_path}/merged", how="inner")
    assert read_text(tmp_path / "merged") == [MERGED[0], MERGED[1], MERGED[4]]
    area_reports.name_areas(spark, f"{tmp_path}/merged", output, lookup, how="inner")
    assert sorted(read_text(output)) == sorted(NAMED[1:3])


def test_duplicate_areas_keep_max_row_and_malformed_lines_are_rejected(
    spark, tmp_path, output
):
    write_text(
        tmp_path / "in/t",
        ["d1|7|99|9", "d2|7|9|8", "d2|7|10|-1", "d9|7|3.0|1", "d9|7|1", "d||1|2|x"],
    )
    write_text(tmp_path / "in/sum_user_count", ["d1|7|-5", "d0|7|50", "d9|7|"])
    with pytest.raises(PySparkException, match="bad line"):
        area_reports.merge_areas(spark, f"{tmp_path}/in", output, strict=True)
    area_reports.merge_areas(spark, f"{tmp_path}/in", output)
    assert read_text(output) == ["||1|2|0", "d1|7|10|-1|-5"]
    expected_rejects = {
        ("t", "bad_pv"): 1,
        ("t", "short"): 1,
        ("sum_user_count", "short"): 1,
    }
    assert (
        row_multiset(read_rejected(spark, output).select("file_name", "problem"))
        == expected_rejects
    )

    area_reports.store_area_feeds(spark, f"{tmp_path}/in", output, replace=True)
    assert row_multiset(spark.read.parquet(output).select("flag")) == {
        ("1",): 2,
        ("2",): 4,
    }
    assert (
        row_multiset(read_rejected(spark, output).select("file_name", "problem"))
        == expected_rejects
    )


def test_malformed_lookup_line_is_rejected_or_fails_in_strict_mode(
    spark, tmp_path, output
):
    lookup_path = write_text(tmp_path / "areas.txt", [*LOOKUP, "12"])
    with pytest.raises(PySparkException, match="no_name"):
        area_reports.store_area_lookup(spark, lookup_path, output, strict=True)
    area_reports.store_area_lookup(spark, lookup_path, output)
    assert ("12", "北京", 2) in collect_rows(spark.read.parquet(output))
    assert collect_rows(read_rejected(spark, output).select("raw_line")) == [("12",)]


def test_lookup_check_reports_dropped_lines_and_writes_cleaned_lookup(
    spark, log, tmp_path, output
):
    lookup_path = write_text(
        tmp_path / "areas.txt", ["9|old", "9|new", "9|", "", "11|null"]
    )
    with pytest.raises(PySparkException, match="no_name"):
        lookup_check.check_area_lookup(spark, lookup_path, log, output, strict=True)
    assert sorted(
        collect_rows(lookup_check.check_area_lookup(spark, lookup_path, log, output))
    ) == [
        (1, "9", "old", "replaced", "new", 2),
        (3, "9", None, "refused", "new", 2),
        (4, "", None, "refused", None, 0),
    ]
    assert sorted(read_text(f"{output}/lookup")) == ["11|null", "9|new"]


def test_output_cannot_overwrite_lookup_input(spark, lookup, tmp_path):
    report_path = write_text(tmp_path / "merged", MERGED)
    with pytest.raises(OutputOverlapError):
        area_reports.name_areas(
            spark, report_path, str(Path(lookup).parent), lookup, replace=True
        )


@pytest.mark.usefixtures("as_if_large")
def test_sort_areas_supports_bucketed_output(spark, tmp_path, output):
    area_reports.sort_areas(
        spark, write_text(tmp_path / "named", reversed(NAMED)), output, buckets=3
    )
    assert read_text(f"{output}/bucket=0") == [WIDE[0], WIDE[4]]
    assert read_text(f"{output}/bucket=1") == WIDE[1:4]


def test_sort_fails_on_malformed_report(spark, tmp_path, output):
    with pytest.raises(PySparkException, match="bad_user_count"):
        area_reports.sort_areas(
            spark, write_text(tmp_path / "named", [*NAMED, "d|n|1|1|x"]), output
        )
    assert not Path(output).exists()


@pytest.mark.usefixtures("as_if_large")
def test_writes_sorted_partition_per_non_empty_bucket(spark, lookup, tmp_path, output):
    rows = [("11", 25, 13), ("12", 25, 9), ("14", 30, 2), ("9", 4, 1)]
    traffic_path = write_parquet_table(
        tmp_path / "t.parquet", "area_traffic", [("d", *row) for row in rows]
    )
    audience_path = write_parquet_table(
        tmp_path / "u.parquet", "area_audience", [("d", "13", 7)]
    )
    area_reports.sort_areas_into_buckets(
        spark, traffic_path, audience_path, lookup, output, buckets=3
    )
    assert read_text(f"{output}/bucket=0") == ["d|浙江|30|2|0", "d|上海|0|0|7"]
    assert read_text(f"{output}/bucket=1") == [
        "d|广东|25|13|0",
        "d|北京|25|9|0",
        "d|null|4|1|0",
    ]
    assert not Path(output, "bucket=2").exists()


@pytest.fixture
def log(tmp_path):
    events = [
        event(),
        event(view_type=2, device_id="d2"),
        *[event(area_id="9")] * 2,
        event(area_id="13", view_type=None),
        event(log_date="20190106"),
        event(log_date="2019/01/07"),
    ]
    return write_parquet_table(tmp_path / "log.parquet", "ad_log", events)


def test_merge_reads_traffic_and_user_job_outputs(spark, log, tmp_path, output):
    area_reports.write_area_traffic(spark, log, f"{tmp_path}/sides/traffic")
    area_reports.write_area_users(spark, log, f"{tmp_path}/sides/users")
    area_reports.merge_areas(
        spark, f"{tmp_path}/sides", output, on=DAY_AREA_KEYS, strict=True
    )
    assert read_text(output) == [
        "2019/01/07|11|1|0|1",
        "20190106|11|1|0|1",
        "20190107|11|1|1|2",
        "20190107|13|0|0|1",
        "20190107|9|2|0|1",
    ]


def test_null_area_id_is_rejected_and_empty_area_id_is_kept(spark, tmp_path, output):
    log_path = write_parquet_table(
        tmp_path / "log.parquet",
        "ad_log",
        [event(area_id=None)] * 3 + [event(area_id="")] * 2,
    )
    assert area_reports.write_area_traffic(spark, log_path, output).count() == 2
    assert read_text(output) == ["20190107||2|0"]
    assert collect_rows(read_rejected(spark, output)) == [("20190107", None, 3, 0)]


@pytest.mark.usefixtures("as_if_large")
def test_pipeline_writes_each_day_partition_in_rank_order(spark, log, lookup, output):
    area_reports.rank_areas_by_day(spark, log, lookup, output)
    assert read_text(f"{output}/day=20190107") == [
        "20190107|null|2|0|1",
        "20190107|广东|1|1|2",
        "20190107|上海|0|0|1",
    ]
    assert read_text(f"{output}/day=20190106") == ["20190106|广东|1|0|1"]
    assert read_text(f"{output}/day=undated") == ["2019/01/07|广东|1|0|1"]
