"""End-to-end tests for the raw log file jobs, using synthetic valid and malformed lines."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from adtally.errors import ChangedInputError, JobError, TotalsMismatchError
from adtally.jobs import deliveries, ingest, log_reports, suite, word_counts
from adtally.operators.metrics import merge_metrics
from adtally.plans import predictions, storage, traffic
from adtally.plans.streams import STREAM_DAILY_METRICS_SQL
from adtally.plans.words import WORD_COUNT_SQL
from adtally.sinks.rejects import read_rejected
from adtally.sources.layouts import DAILY_REPORT, WORD_COUNTS
from adtally.sources.tables import read_stored, table_path
from adtally.sources.text import read_tsv
from tests.support import (
    assert_matches_sql,
    row_multiset,
    list_data_files,
    read_text,
    collect_rows,
    write_parquet_table,
    unreadable,
    write_text,
)

LOG = [
    "1|birch|30|2|11|1.2||d1|20190103",
    "2|birch|30|2|11|1.2|3|d1|20190104",
    "3|birch|30|2|11|2.1|2|d1|20190105",
    "4|apple|15|1|11|1.1|1|d1|20190106",
    "5|birch|30|2|11|3.1|2|d2|20190106",
    "6|birch|30|2|12|3.1|2|d2|20190106",
    "7|apple|15|1|11|1.1|1|d1|20190107",
    "8|apple|15|1|11|4.1|2|d1|20190107",
    "9|Apple|15|1|11|2.2|1|d2|20190107",
    "10|birch|30|2|12|5.1|1|d3|20190107",
    "11|birch|30|2|12|6.1|3|d4|20190107",
    "12|apple|15|1|13|3.1||d5|20190107",
    "13|cedar|60|3|99|1.10|2|d6|20190107",
]
DAILY = [
    "20190104|0|0|0.0",
    "20190105|0|1|0.0",
    "20190106|1|2|2.0",
    "20190107|3|2|0.6666667",
]

# Maps each line to whether it is accepted by the (extract, daily report, terminal report) jobs.
MALFORMED_LINES = {
    "": (False, False, False),
    "1|apple|15|1|11|1.1": (False, False, False),
    "2|apple|15|1|11|1.1|1": (False, False, True),
    "3|apple|15|1|11|1.1|1|d|": (False, False, True),
    "4|apple|15|1|11|1.1|1|d|20190107|extra": (False, True, True),
    "5|apple|15|1|11|1.1|1|d|20190107||": (True, True, True),
    "6|apple|15|1|11|1.1|+01|d|20190107": (True, True, True),
    "7|apple|15|1|11|1.1|1.0|d|20190107": (True, False, False),
    "8|apple|15|1|11|1.1| 1|d|20190107": (True, False, False),
    "9|apple|15|1|11|1.1|2147483648|d|20190107": (True, False, False),
    "10|birch|apple|1|11|1.1|1|d|20190107": (False, True, True),
}


@pytest.fixture
def logs(tmp_path):
    for day in {line[-8:] for line in LOG}:
        write_text(
            tmp_path / "logs" / f"ad_{day}.txt",
            [line for line in LOG if line[-8:] == day],
        )
    return str(tmp_path / "logs")


@pytest.fixture
def damaged(tmp_path):
    return write_text(tmp_path / "damaged" / "ad_20190107.txt", MALFORMED_LINES)


def lines_usable_by(job_index):
    return [line for line, usable in MALFORMED_LINES.items() if usable[job_index]]


def rejected_lines(spark, output):
    return {
        row.raw_line.replace("\t", "|")
        for row in read_rejected(spark, output).collect()
    }


def test_extract_copies_lines_unchanged(spark, logs, damaged, output):
    log_reports.extract_advertiser(spark, f"{logs}/ad_20190107.txt", output, "apple")
    assert read_text(output) == [LOG[6], LOG[7], LOG[11]]
    log_reports.extract_advertiser(spark, damaged, output, "apple", replace=True)
    assert read_text(output) == lines_usable_by(0)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job", [log_reports.report_days, log_reports.report_days_from_partials]
)
def test_daily_report_is_sorted_by_date(spark, logs, damaged, output, job):
    job(spark, logs, output, strict=True)
    assert read_text(output) == DAILY
    job(spark, damaged, output, replace=True)
    assert read_text(output) == [f"20190107|{len(lines_usable_by(1))}|0|0.0"]
    assert rejected_lines(spark, output) == MALFORMED_LINES.keys() - lines_usable_by(1)
    assert row_multiset(
        read_rejected(spark, output).select("file_name", "problem")
    ) == {
        ("ad_20190107.txt", "blank"): 1,
        ("ad_20190107.txt", "short"): 3,
        ("ad_20190107.txt", "bad_view_type"): 3,
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("job", "table", "layout", "sql"),
    [
        (
            log_reports.report_days,
            "ad_log_lines",
            DAILY_REPORT,
            STREAM_DAILY_METRICS_SQL,
        ),
        (word_counts.count_words, "word_lines", WORD_COUNTS, WORD_COUNT_SQL),
    ],
    ids=["days", "words"],
)
def test_written_reports_match_reference_sql(
    spark, request, output, tables, job, table, layout, sql
):
    data_dir = request.getfixturevalue(tables)
    job(spark, table_path(data_dir, table), output)
    assert_matches_sql(read_tsv(spark, output, layout), data_dir, sql)


def test_merges_partial_counts_from_multiple_runs(spark, logs, damaged, tmp_path):
    log_reports.report_days_from_partials(spark, logs, f"{tmp_path}/runs/1")
    log_reports.report_days_from_partials(spark, damaged, f"{tmp_path}/runs/2")
    merged_df = merge_metrics(
        log_reports.read_partials(spark, f"{tmp_path}/runs/*"), ["log_date"]
    )
    row = merged_df.filter("log_date = '20190107'").first()
    assert (row.pv, row.click, row.partial_count) == (7, 2, 2)


@pytest.mark.parametrize(
    "job",
    [
        log_reports.report_days,
        log_reports.report_days_from_partials,
        log_reports.report_terminals,
        ingest.ingest_log,
    ],
)
def test_strict_mode_fails_on_malformed_line_without_publishing(
    spark, logs, output, job
):
    write_text(Path(logs, "ad_20190108.txt"), ["1|apple|15|1|11|1.1|x|d|20190108"])
    with pytest.raises(PySparkException, match=r"ad_20190108.txt \(bad_view_type\)"):
        job(spark, logs, output, strict=True)
    assert not list(Path(output).glob("*"))


@pytest.mark.usefixtures("as_if_large")
def test_rank_days_sorts_numerically_and_preserves_rates(spark, tmp_path, output):
    extra = ["20190101|1025|475|0.46341464", "20190102|10000|1|1.0E-4"]
    log_reports.rank_days(spark, write_text(tmp_path / "daily", DAILY + extra), output)
    assert read_text(output) == [
        extra[1],
        extra[0],
        DAILY[3],
        DAILY[2],
        DAILY[0],
        DAILY[1],
    ]


def test_terminal_report_writes_one_file_per_slot(spark, logs, output):
    log_reports.report_terminals(spark, f"{logs}/ad_20190107.txt", output)
    assert [path.parent.name for path in list_data_files(output)] == [
        f"slot={n}" for n in range(4)
    ]
    assert read_text(output) == ["Mobile|2|1", "|0|0", "WeChat|1|0", "null|0|1"]
    labels = dict(
        row[:2] for row in collect_rows(log_reports.read_terminal_report(spark, output))
    )
    assert labels == {0: "Mobile", 1: "", 2: "WeChat", 3: None}


def test_terminal_report_requires_only_seven_fields(spark, damaged, output):
    log_reports.report_terminals(spark, damaged, output, classes={"Phone": ["1.1"]})
    assert read_text(output) == [f"Phone|{len(lines_usable_by(2))}|0", "|0|0"]
    assert rejected_lines(spark, output) == MALFORMED_LINES.keys() - lines_usable_by(2)


@pytest.mark.usefixtures("as_if_large")
def test_word_counts_are_exact_and_sorted_in_byte_order(spark, tmp_path, output):
    source = write_text(tmp_path / "words", ["a|b|a", "A||b||", "", "||", "a b"])
    word_counts.count_words(spark, source, output)
    assert read_text(output) == ["|2", "A|1", "a|2", "a b|1", "b|2"]
    word_counts.count_words(spark, source, output, separator=" ", replace=True)
    assert read_text(output) == ["|1", "|||1", "A||b|||1", "a|1", "a|b|a|1", "b|1"]


def test_folder_scan_is_unaffected_by_compression(spark, tmp_path, output):
    uncompressed_path = Path(write_text(tmp_path / "in/a/ad.txt", [LOG[0], "", "词|"]))
    (tmp_path / "in/b").mkdir()
    (tmp_path / "in/b/ad.txt.gz").write_bytes(
        gzip.compress(uncompressed_path.read_bytes())
    )
    ingest.write_folder_scan(spark, f"{tmp_path}/in/*", output)
    assert read_text(output) == [
        f"{folder}|ad.txt|3|1|1|{len(LOG[0]) + 4}" for folder in "ab"
    ]


def test_ingest_loads_each_file_once_without_data_loss(spark, logs, damaged, output):
    assert ingest.ingest_log(spark, logs, output) == 5
    assert ingest.ingest_log(spark, f"{logs}/ad_*", output) == 0
    assert ingest.ingest_log(spark, [logs, damaged], output) == 1
    ingested_df = ingest.read_ingested(spark, output)
    assert ingested_df.count() == len(LOG) + len(lines_usable_by(1))
    assert rejected_lines(
        spark, f"{output}/load=*"
    ) == MALFORMED_LINES.keys() - lines_usable_by(1)
    assert row_multiset(read_stored(spark, output, "ad_log")) == row_multiset(
        ingested_df.drop("file_name")
    )


def test_ingest_limits_files_per_load_and_detects_changed_files(
    spark, logs, output, monkeypatch
):
    monkeypatch.setattr(ingest, "FILES_PER_LOAD", 2)
    assert [ingest.ingest_log(spark, logs, output) for _ in range(2)] == [5, 0]
    assert len(list(Path(output).glob("load=*"))) == 3
    assert ingest.read_ingested(spark, output).count() == len(LOG)
    write_text(Path(logs, "ad_20190103.txt"), LOG[:2])
    with pytest.raises(ChangedInputError, match="ad_20190103.txt"):
        ingest.ingest_log(spark, logs, output)


def test_date_range_reports_prune_partitions(spark, logs, tmp_path, output):
    write_text(
        Path(logs, "ad_20190120.txt"),
        [f"1|late|1|1|1|1|1|d|{day}" for day in ("20190120", "20190103 ")],
    )
    data_dir = str(tmp_path / "data")
    date_range = {"start": "20190101", "end": "20190107"}
    log_path = table_path(data_dir, "ad_log")
    areas_path = str(tmp_path / "areas")
    ingest.ingest_log(spark, logs, log_path)
    deliveries.publish_area_metrics(read_stored(spark, log_path, "ad_log"), areas_path)
    with unreadable(list_data_files(f"{log_path}/load=0/day=20190120")):
        assert (
            sum(row.pv for row in traffic.week_ranking(spark, data_dir).collect()) == 5
        )
        assert storage.advertiser_week_export(spark, data_dir).count() == len(LOG) + 1
        assert len(predictions.impression_forecast(spark, data_dir).collect()) == 21
        assert (
            deliveries.backfill_from_stored_log(
                spark, log_path, areas_path, **date_range
            )
            .filter("restated")
            .count()
            == 7
        )
        log_reports.report_period(spark, log_path, output, **date_range)
    assert read_text(output) == [
        "Apple|1|0|0.0|1|1",
        "apple|2|1|0.5|1|2",
        "birch|1|3|3.0|4|4",
        "cedar|0|1|0.0|1|1",
        "late|1|0|0.0|1|1",
    ]


def test_parquet_line_archive_can_be_scanned_and_ingested(spark, tmp_path, output):
    line = LOG[3].replace("|", "\t")
    archive = write_parquet_table(
        tmp_path / "lines.parquet", "ad_log_lines", [("edge%", "ad.txt", 1, line)]
    )
    assert collect_rows(ingest.scan_log_folders(spark, archive)) == [
        ("edge%", "ad.txt", 1, 0, 1, len(line))
    ]
    assert [ingest.ingest_log(spark, archive, output) for _ in range(2)] == [1, 0]
    assert collect_rows(
        ingest.read_ingested(spark, output).select("id", "file_date")
    ) == [("4", "")]


def test_reading_one_ingested_day_prunes_other_partitions(spark, logs, output):
    write_text(
        Path(logs, "ad_20190109.txt"),
        ["14||15|1|11|1.1|01|d|20190105", "15|a|1|1|1|1|1|d|?/"],
    )
    ingest.ingest_log(spark, logs, output)
    for path in list_data_files(f"{output}/load=0/day=20190107"):
        path.write_bytes(b"not Parquet")
    assert sorted(
        collect_rows(ingest.read_ingested(spark, output, "20190105").drop("file_name"))
    ) == [
        ("14", "", "15", "1", "11", "1.1", 1, "d", "20190105", "20190109"),
        ("3", "birch", "30", "2", "11", "2.1", 2, "d1", "20190105", "20190105"),
    ]
    assert ingest.read_ingested(spark, output, "?/").first().id == "15"


SUITE_TOTALS = {
    ("extract", 4, 2, 1),
    ("daily", 4, 4, 5),
    ("area", 7, 4, 5),
    ("terminal", 4, 4, 5),
}


def test_suite_resumes_without_recomputing_completed_reports(
    spark, logs, output, monkeypatch
):
    write_text(Path(logs, "ad_20190108.txt"), [f"{LOG[3]}|extra"])

    def raise_interrupt(log_df):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(suite, "area_metrics", raise_interrupt)
        suite.run_report_suite(spark, logs, output, "apple")
    assert not Path(output, suite.COMPLETE).exists()
    completed_files = list_data_files(output)
    assert {path.parent.name for path in completed_files} == {"extract", "daily"}

    write_text(Path(logs, "ad_20190109.txt"), [LOG[3]])
    assert (
        set(collect_rows(suite.run_report_suite(spark, logs, output, "apple")))
        == SUITE_TOTALS
    )
    assert set(completed_files) < set(list_data_files(output))
    assert read_text(f"{output}/daily") == DAILY
    assert read_rejected(spark, output).first().problem == "extra_fields"
    assert Path(output, suite.COMPLETE).exists()
    with pytest.raises(JobError, match="another input, advertiser or mode"):
        suite.run_report_suite(spark, logs, output, "birch")


def test_suite_is_not_marked_complete_on_totals_mismatch(spark, logs, output):
    write_text(Path(output, "daily", "part-0"), DAILY[:-1])
    with pytest.raises(TotalsMismatchError):
        suite.run_report_suite(spark, logs, output, "apple", strict=True)
    assert not Path(output, suite.COMPLETE).exists()
