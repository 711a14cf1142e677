"""Tests for stored log exports and for tables updated incrementally from deliveries."""

import itertools
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import raise_error, substring_index

from adtally.errors import ChangedInputError, MissingInputError, OutputExistsError
from adtally.jobs import deliveries, exports, log_reports
from adtally.sinks.rejects import read_rejected
from adtally.sinks.versioned import VersionedTable
from adtally.sources.filesystem import FileSystem
from tests.support import (
    row_multiset,
    list_data_files,
    event,
    make_log_df,
    read_text,
    collect_rows,
    write_parquet_table,
    unreadable,
)


@pytest.fixture
def stored(tmp_path):
    return lambda events: write_parquet_table(
        tmp_path / "log.parquet", "ad_log", events
    )


def test_text_export_is_valid_input_for_report_jobs(spark, stored, tmp_path, output):
    invalid_events = [event(device_id="a\tb"), event(id="1\n")]
    log_path = stored(
        [
            event(),
            event(duration=None, view_type=2, file_date="20190108"),
            *invalid_events,
        ]
    )
    exports.export_log_text(spark, log_path, output)
    assert read_text(f"{output}/file_date=20190108") == [
        "1|apple||1|11|1.1|2|d1|20190107"
    ]
    assert row_multiset(read_rejected(spark, output)) == Counter(invalid_events)
    log_reports.report_days(spark, output, f"{tmp_path}/daily", strict=True)
    assert read_text(tmp_path / "daily") == ["20190107|1|1|1.0"]

    with pytest.raises(OutputExistsError):
        exports.export_log_text(spark, log_path, output)
    with pytest.raises(ValueError, match="text for null"):
        exports.export_log_text(spark, log_path, output, null_as="\t", replace=True)
    exports.export_log_text(spark, log_path, output, null_as="\\N", replace=True)
    assert read_text(f"{output}/file_date=20190108") == [
        "1|apple|\\N|1|11|1.1|2|d1|20190107"
    ]


def test_terminal_split_preserves_all_rows_and_columns(spark, stored, output):
    events = [
        event(),
        event(),
        event(terminal_id="3.1", view_type=None),
        event(terminal_id=None),
    ]
    exports.split_log_by_terminal(
        spark, stored(events), output, classes={"Desk": ["3.1"]}
    )
    assert collect_rows(spark.read.parquet(f"{output}/slot=0")) == [events[2]]
    assert row_multiset(spark.read.parquet(output).drop("slot")) == Counter(events)


def test_terminal_split_writes_without_sorting(spark, stored, output, monkeypatch):
    original_write = DataFrameWriter.parquet
    captured_writes = []
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"

    def write_and_capture_plan(writer, path):
        original_write(writer, path)
        tables = {"filed": spark.read.parquet(path), "rows": writer._df}
        (plan,) = spark.sql(
            "EXPLAIN INSERT INTO {filed} SELECT * FROM {rows}", **tables
        ).first()
        captured_writes.append((plan, int(spark.conf.get(max_writers_key))))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture_plan)
    events = [
        event(terminal_id=terminal) for terminal in ("1.1", "3.1", "5.1", None)
    ] * 2
    exports.split_log_by_terminal(spark, stored(events), output)
    ((plan, max_writers),) = captured_writes
    assert "WriteFiles" in plan
    assert "Sort [" not in plan
    assert max_writers > len(list_data_files(output)) == 4
    assert row_multiset(spark.read.parquet(output).drop("slot")) == Counter(events)
    assert spark.conf.get(max_writers_key, None) is None


def test_advertiser_partition_directories_do_not_collide(spark, stored, output):
    ids = [
        "apple",
        "Apple",
        "apple ",
        "",
        "a/b=%",
        "..",
        "é",
        "é",
        "x" * 500,
        "007",
        "7",
    ]
    ids += ["__HIVE_DEFAULT_PARTITION__"]
    excluded_events = [
        event(log_date="20190108"),
        event(log_date=None),
        event(advertiser_id=None),
    ]
    log_path = stored(
        [event(advertiser_id=advertiser_id) for advertiser_id in ids] + excluded_events
    )
    exports.export_by_advertiser(
        spark, log_path, output, start="20190101", end="20190107"
    )
    files = list_data_files(output)
    assert len({path.parent.name.lower() for path in files}) == len(files) == len(ids)
    ids_per_file = [
        pq.ParquetFile(path).read()["advertiser_id"].to_pylist() for path in files
    ]
    assert sorted(ids_per_file) == [[advertiser_id] for advertiser_id in sorted(ids)]
    for advertiser_id in ("007", "a/b=%"):
        assert collect_rows(
            exports.read_advertiser_export(spark, output, advertiser_id)
        ) == [event(advertiser_id=advertiser_id)[:9]]


DELIVERIES = [
    [event(id="1", file_date="20190101"), event(id="2", file_date="20190101")],
    [
        event(id="1", area_id=None, file_date="20190102"),
        event(id="3", file_date="20190102"),
    ],
    [event(id="3", area_id=area, file_date="20190103") for area in ("10", "9")],
]
CURRENT_EVENTS = {
    (*DELIVERIES[1][0], "20190101"): 1,
    (*DELIVERIES[0][1], "20190101"): 1,
    (*DELIVERIES[2][1], "20190102"): 1,
}


@pytest.mark.parametrize(
    "groups", [[[0], [1], [2]], [[2], [1], [0], [1]], [[0, 2], [0, 1, 2]]]
)
def test_upsert_is_independent_of_delivery_order_and_batching(spark, output, groups):
    for group in groups:
        rows = list(itertools.chain.from_iterable(DELIVERIES[n] for n in group))
        events_df = deliveries.upsert_events(make_log_df(spark, rows), output)
    assert row_multiset(events_df) == CURRENT_EVENTS


def test_upserting_correction_does_not_read_or_rewrite_existing_events(spark, output):
    deliveries.upsert_events(
        make_log_df(spark, [event(id=str(n)) for n in range(50)]), output
    )
    correction = event(id="7", area_id="12", file_date="20190120")
    missing_id_events = [
        event(id=None, file_date="20190120"),
        event(id="", file_date="20190120"),
    ]
    with unreadable(list_data_files(output)):
        events_df = deliveries.upsert_events(
            make_log_df(spark, [correction, *missing_id_events]), output
        )
    assert spark.read.parquet(f"{output}/version=1").count() == 1
    assert events_df.count() == 50
    assert collect_rows(events_df.filter("id = '7'")) == [(*correction, "20190107")]
    assert row_multiset(read_rejected(spark, f"{output}/version=*")) == Counter(
        missing_id_events
    )


@pytest.mark.parametrize(
    "job", [deliveries.upsert_events, deliveries.update_advertiser_report]
)
def test_interrupted_update_preserves_previous_version(
    spark, tmp_path, output, monkeypatch, job
):
    initial_rows = row_multiset(job(make_log_df(spark, DELIVERIES[0]), output))
    updates_df = make_log_df(spark, DELIVERIES[1])
    with pytest.raises(PySparkException, match="lost"):
        job(
            updates_df.repartition(2).withColumn(
                "log_date", raise_error("lost").cast("string")
            ),
            output,
        )

    def interrupt_rename(fs, source, target):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FileSystem, "rename", interrupt_rename)
        patch.setattr(FileSystem, "discard", lambda fs, folder: None)
        job(updates_df, output)
    assert row_multiset(VersionedTable(spark, output).read()) == initial_rows
    single_batch_df = job(
        make_log_df(spark, DELIVERIES[0] + DELIVERIES[1]), f"{tmp_path}/at-once"
    )
    assert row_multiset(job(updates_df, output)) == row_multiset(single_batch_df)


def test_report_aggregates_late_events_by_event_date_without_double_counting(
    spark, output
):
    initial_events = [event(), event(), event(advertiser_id=None, log_date=None)]
    late_events = [
        event(view_type=2, file_date="20190130"),
        event(advertiser_id=None, log_date=None, file_date="20190130"),
    ]
    out_of_order_events = [event(file_date="20190110")] * 2
    for rows in (
        initial_events,
        initial_events + late_events,
        late_events,
        out_of_order_events,
    ):
        report_df = deliveries.update_advertiser_report(
            make_log_df(spark, rows), output
        )
    assert set(collect_rows(report_df)) == {
        ("apple", "20190107", 4, 1, 0.25, "20190130"),
        (None, None, 2, 0, 0.0, "20190130"),
    }


def test_processed_delivery_with_added_rows_raises_error(spark, output):
    deliveries.update_advertiser_report(make_log_df(spark, [event()]), output)
    with pytest.raises(ChangedInputError, match="20190107"):
        deliveries.update_advertiser_report(make_log_df(spark, [event()] * 6), output)


def test_text_export_preserves_leading_bom(spark, stored, output):
    events = [
        event(id="\ufeff1", file_date=day) for day in ("20190101", "20190102") * 2
    ] + [event()]
    exports.export_log_text(spark, stored(events), output)
    ids_df = exports.read_log_text_export(spark, output).select(
        substring_index("raw_line", "\t", 1)
    )
    assert row_multiset(ids_df) == {("\ufeff1",): 4, ("1",): 1}


def test_backfill_overwrites_only_partitions_in_date_range(spark, output):
    events = [event(log_date=day, file_date=day) for day in ("20190101", "20190104")]
    for day in ("20190101", "20190102", "20190104"):
        events.append(event(log_date=day, file_date="20190120", view_type=2))
    deleted_event = event(log_date="20190103", file_date="20190103")
    log_df = make_log_df(spark, events)
    backfill = partial(
        deliveries.backfill_area_metrics,
        log_df,
        output,
        start="20190101",
        end="20190103",
    )
    with pytest.raises(MissingInputError):
        backfill()

    deliveries.publish_area_metrics(
        make_log_df(spark, [*events, deleted_event]), output
    )
    (out_of_range_file,) = list_data_files(f"{output}/version=0/part=20190104")
    original_mtime = out_of_range_file.stat().st_mtime_ns
    for report_df in (
        backfill(),
        backfill(),
        deliveries.publish_area_metrics(log_df, output),
    ):
        assert sorted(collect_rows(report_df)) == [
            ("20190101", "11", 1, 1, True),
            ("20190102", "11", 0, 1, True),
            ("20190104", "11", 1, 0, False),
        ]
        assert f"file://{out_of_range_file}" in report_df.inputFiles()
    assert out_of_range_file.stat().st_mtime_ns == original_mtime
