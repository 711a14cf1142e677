"""Tests for streaming queries with incremental input, restarts and replay of the last micro-batch."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from adtally.plans import streams
from adtally.sinks.rejects import read_rejected
from adtally.sources.lookup import load_lookup
from adtally.sources.tables import stream_table, table_path
from adtally.sources.text import stream_lines
from adtally.streaming import feeds, outputs, reports
from adtally.streaming.outputs import read_report
from adtally.streaming.runtime import STATE_SETTINGS, await_queries
from tests.support import (
    assert_matches_sql,
    row_multiset,
    list_data_files,
    event,
    collect_rows,
    write_parquet_table,
    unreadable,
    write_text,
)

STREAMED_TABLES = {
    "stream_advertiser_extract": ["ad_log_lines"],
    "stream_daily_metrics": ["ad_log_lines"],
    "stream_terminal_report": ["ad_log"],
    "stream_area_report": ["ad_log"],
    "stream_area_merge": ["area_traffic", "area_audience"],
    "stream_word_count": ["word_lines"],
    "stream_event_dedup": ["ad_log"],
    "stream_click_match": ["ad_log"],
    "stream_frequency_alerts": ["ad_log"],
}


def inject_failure_after_write(patch):
    """Make micro-batches fail after their output is published but before the checkpoint commit."""
    original_for_each_update = outputs.for_each_update

    def failing_for_each_update(updates, handle, checkpoint, every):
        def handle_then_crash(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise RuntimeError("crashed on purpose")

        return original_for_each_update(updates, handle_then_crash, checkpoint, every)

    patch.setattr(outputs, "for_each_update", failing_for_each_update)
    patch.setattr(feeds, "for_each_update", failing_for_each_update)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_restarts_and_replays_are_idempotent(
    spark, awkward_dir, tmp_path, output, monkeypatch, name
):
    input_dir = tmp_path / "inbox"
    run_stream = getattr(streams, name)
    monkeypatch.setattr(streams, "scratch_path", lambda spark, label: output)
    monkeypatch.setattr(
        streams, "load_lookup", lambda spark, _: load_lookup(spark, awkward_dir)
    )
    for file_index in (2, 0, 1):
        for table in STREAMED_TABLES[name]:
            Path(table_path(input_dir, table)).mkdir(parents=True, exist_ok=True)
            arrow_table = pq.read_table(
                f"{table_path(awkward_dir, table)}/{file_index}.parquet"
            )
            pq.write_table(
                arrow_table, f"{table_path(input_dir, table)}/{file_index}.parquet"
            )
        if file_index == 0 and name != "stream_advertiser_extract":
            with monkeypatch.context() as patch:
                inject_failure_after_write(patch)
                with pytest.raises(StreamingQueryException, match="crashed on purpose"):
                    run_stream(spark, str(input_dir))
        result_df = run_stream(spark, str(input_dir))
    assert_matches_sql(result_df, awkward_dir, getattr(streams, f"{name.upper()}_SQL"))


@pytest.fixture
def arrive(spark, tmp_path, settings):
    """Return a function that appends a file to a table and returns the table's streaming DataFrame."""
    settings({"spark.sql.shuffle.partitions": "2"})
    file_counts = Counter()

    def append_file(table, rows):
        file_counts[table] += 1
        write_parquet_table(
            f"{table_path(tmp_path, table)}/{file_counts[table]}.parquet", table, rows
        )
        return stream_table(spark, str(tmp_path), table)

    return append_file


def test_frequency_alert_fires_once_when_threshold_is_exceeded(spark, arrive, output):
    alert_counts = []
    for impressions in (2, 1, 1, 5):
        await_queries(
            feeds.feed_frequency_alerts(
                arrive("ad_log", [event()] * impressions), output
            )
        )
        alert_counts.append(feeds.read_feed(spark, output, feeds.ALERT).count())
    assert alert_counts == [0, 0, 1, 1]


def test_click_matches_impression_regardless_of_arrival_order(spark, arrive, output):
    def ingest_and_get_confirmed_ids(*rows):
        await_queries(feeds.feed_confirmed_clicks(arrive("ad_log", rows), output))
        return sorted(
            row.id
            for row in feeds.read_feed(spark, output, feeds.CONFIRMED_CLICK).collect()
        )

    click = event(id="early", view_type=2, log_date="20190101")
    assert (
        ingest_and_get_confirmed_ids(
            click, event(log_date="20181230"), event(log_date="20190102")
        )
        == []
    )
    assert ingest_and_get_confirmed_ids(event(log_date="20181231")) == ["early"]
    later_click = event(id="late", view_type=2, log_date="20190103")
    assert ingest_and_get_confirmed_ids(
        click, event(log_date="20190101"), later_click
    ) == ["early", "late"]


@pytest.mark.parametrize(
    ("feed", "layout"),
    [
        (feeds.feed_frequency_alerts, feeds.ALERT),
        (feeds.feed_confirmed_clicks, feeds.CONFIRMED_CLICK),
    ],
)
def test_batch_does_not_read_unrelated_date_partitions(
    spark, arrive, output, feed, layout
):
    def ingest_day(day):
        await_queries(
            feed(
                arrive(
                    "ad_log",
                    [event(log_date=day)] * 4 + [event(log_date=day, view_type=2)],
                ),
                output,
            )
        )

    ingest_day("20190101")
    with unreadable(Path(output).rglob("part-*.parquet")):
        ingest_day("20190120")
    assert row_multiset(feeds.read_feed(spark, output, layout).select("log_date")) == {
        ("20190101",): 1,
        ("20190120",): 1,
    }


def test_small_batch_writes_only_updated_word_counts(spark, arrive, output):
    for size in (1000, 100):
        lines_df = arrive(
            "word_lines", [("in", "words", n, f"w{n}") for n in range(size)]
        )
        await_queries(reports.keep_word_counts(lines_df, output))
    assert spark.read.parquet(f"{output}/report/version=1").count() == 100
    assert row_multiset(read_report(spark, output).select("n")) == {
        (1,): 900,
        (2,): 100,
    }


def test_area_merge_emits_unmatched_rows_and_preserves_negative_values(
    spark, arrive, output
):
    def ingest_and_get_merged_rows(traffic_rows, audience_rows):
        input_streams = arrive("area_traffic", traffic_rows), arrive(
            "area_audience", audience_rows
        )
        await_queries(reports.keep_area_merge(*input_streams, output))
        return sorted(collect_rows(read_report(spark, output)))

    unchanged_row = ("20190102", "1", 0, 0, 9)
    assert ingest_and_get_merged_rows(
        [], [("20190101", "1", -2), ("20190102", "1", 9)]
    ) == [
        ("20190101", "1", 0, 0, -2),
        unchanged_row,
    ]
    assert ingest_and_get_merged_rows([("20190101", "1", -5, 1)], []) == [
        ("20190101", "1", -5, 1, -2),
        unchanged_row,
    ]
    rewritten_partitions = {
        path.parent.name for path in list_data_files(f"{output}/report/version=1")
    }
    assert rewritten_partitions == {"part=20190101"}


def test_rows_past_grace_period_go_to_side_output(spark, arrive, output):
    late_event = event(file_date="20190110")
    log_df = arrive(
        "ad_log",
        [
            event(file_date="20190109"),
            event(file_date="20190101"),
            late_event,
            late_event,
        ],
    )
    await_queries(reports.keep_terminal_report(log_df, output, grace_days=2))
    assert collect_rows(read_report(spark, output)) == [
        ("20190107", 0, "Mobile", 2, 0, 2)
    ]
    assert row_multiset(spark.read.parquet(f"{output}/{reports.LATE}")) == {
        late_event: 2
    }


def test_stream_glob_skips_hidden_directories(spark, tmp_path, output):
    for folder in ("edge", "_upload"):
        write_text(
            tmp_path / "my inbox" / folder / "ad.txt",
            [f"{folder}|apple|15|1|11|1.1|1|d|20190107"],
        )
    await_queries(
        feeds.feed_advertiser(
            stream_lines(spark, f"{tmp_path}/my inbox/*"), output, "apple"
        )
    )
    assert [
        row.raw_line[:4] for row in feeds.read_advertiser_feed(spark, output).collect()
    ] == ["edge"]


def test_running_stream_ingests_new_files_and_rejects_malformed_lines(
    spark, tmp_path, output
):
    template = "1|apple|15|1|11|1.1|{}|d|20190107"
    write_text(
        tmp_path / "inbox/a/ad_1.txt", [template.format(1), template.format("x")]
    )
    lines_df = stream_lines(spark, f"{tmp_path}/inbox")
    queries = reports.keep_daily_report(lines_df, output, every="100 milliseconds")
    try:
        upload_path = write_text(
            tmp_path / "inbox/b/_ad_2.txt",
            [template.format(1), template.format(2), "cut"],
        )
        for query in queries:
            query.processAllAvailable()
        assert collect_rows(read_report(spark, output)) == [("20190107", 1, 0, 0.0)]
        Path(upload_path).rename(tmp_path / "inbox/b/ad_2.txt")
        for query in queries * 2:
            query.processAllAvailable()
        assert (
            "rocksdbPutCount" in queries[0].lastProgress.stateOperators[0].customMetrics
        )
    finally:
        for query in queries:
            query.stop()
    assert collect_rows(read_report(spark, output)) == [("20190107", 2, 1, 0.5)]
    rejected_df = read_rejected(spark, output).select("file_name", "problem")
    assert row_multiset(rejected_df) == {
        ("ad_1.txt", "bad_view_type"): 1,
        ("ad_2.txt", "short"): 1,
    }
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_advertiser_feed_preserves_leading_bom_and_writes_exactly_once(
    spark, tmp_path, output
):
    line = "\ufeff1\tapple\t15\t1\t11\t1.1\t1\td\t20190107"
    write_text(tmp_path / "inbox" / "ad.txt", ["cut", line, line])
    for _ in range(2):
        await_queries(
            feeds.feed_advertiser(
                stream_lines(spark, f"{tmp_path}/inbox"), output, "apple"
            )
        )
        assert (
            collect_rows(feeds.read_advertiser_feed(spark, output))
            == [("ad.txt", line)] * 2
        )
        # Delete the checkpoint commits to simulate a crash and force the batch to replay.
        for commit_file in list(Path(output).glob("**/commits/*")):
            commit_file.unlink()
