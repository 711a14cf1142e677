"""Tests for archiving old days of the retained log and erasing devices from it."""

import json
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adtally.errors import ChangedInputError, ErasureIncompleteError, MissingInputError
from adtally.jobs.retention import RECEIPT_FILE, RetainedLog, archive_log, erase_devices
from adtally.sinks.versioned import VersionedTable
from adtally.sources.filesystem import FileSystem
from tests.support import row_multiset, list_data_files, event, make_log_df, write_text

CUTOFF = "20190101"
OLD = event(log_date="20181231")
ON_CUTOFF = event(log_date=CUTOFF)


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "log")


def make_stored_log(spark, table, events):
    log = RetainedLog(spark, table)
    log.add(make_log_df(spark, events))
    return log


def interrupt_before_publish(monkeypatch, table, job):
    original_rename = FileSystem.rename

    def failing_rename(self, source, target):
        if target.startswith(f"{table}/version="):
            raise InterruptedError
        original_rename(self, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "rename", failing_rename)
        job()


def devices_on_disk(table):
    return {
        row["device_id"]
        for file in list_data_files(table)
        for row in pq.ParquetFile(file).read().to_pylist()
    }


def read_receipt(output):
    return json.loads(Path(output, RECEIPT_FILE).read_text())


def test_archive_merges_late_rows_and_compacts_only_fragmented_days(
    spark, table, output
):
    retained_events = [
        ON_CUTOFF,
        event(),
        event(log_date="20181232"),
        event(log_date=None, view_type=None),
    ]
    log = make_stored_log(spark, table, [OLD, OLD, *retained_events])
    archive_log(spark, table, output, cutoff=CUTOFF)
    late_events = [
        event(log_date=day, view_type=2, file_date="20190109")
        for day in ("20181231", CUTOFF)
    ]
    log.add(make_log_df(spark, late_events))
    for _ in range(2):
        archive_log(spark, table, output, cutoff=CUTOFF)
    assert row_multiset(log.read()) == Counter([*retained_events, late_events[1]])
    assert set(row_multiset(log.totals(output).drop("advertiser_id", "area_id"))) == {
        ("20181231", True, 3, 2, 1),
        ("20181232", False, 1, 1, 0),
        (CUTOFF, False, 2, 1, 1),
        ("20190107", False, 1, 1, 0),
        (None, False, 1, 0, 0),
    }
    (compacted_file,) = list_data_files(max(Path(table).glob("version=*")))
    assert compacted_file.parent.name.startswith(f"part={CUTOFF}-")


def test_interruption_between_archive_and_log_commits_does_not_double_count(
    spark, table, output, monkeypatch
):
    log = make_stored_log(spark, table, [OLD, ON_CUTOFF])
    expected = {
        ("20181231", "apple", "11", True, 1, 1, 0): 1,
        (CUTOFF, "apple", "11", False, 1, 1, 0): 1,
    }
    interrupt_before_publish(monkeypatch, table, lambda: log.archive(output, CUTOFF))
    assert row_multiset(log.totals(output)) == expected
    archive_log(spark, table, output, cutoff="20180101")
    assert (row_multiset(log.totals(output)), row_multiset(log.read())) == (
        expected,
        {ON_CUTOFF: 1},
    )


def test_add_is_idempotent_and_rejects_changed_delivery(spark, table, output):
    with pytest.raises(MissingInputError):
        archive_log(spark, table, output, cutoff=CUTOFF)
    make_stored_log(spark, table, [event()])
    assert row_multiset(make_stored_log(spark, table, [event()]).read()) == {event(): 1}
    with pytest.raises(ChangedInputError):
        make_stored_log(spark, table, [event(), event()])


@pytest.mark.usefixtures("as_if_large")
def test_erased_device_is_removed_from_all_files_and_future_deliveries(
    spark, table, output, monkeypatch
):
    unmatched_events = [event(device_id=device) for device in ("D1", "d1 ", "", None)]
    other_day_event = event(device_id="d2", log_date="20190105")
    log = make_stored_log(
        spark,
        table,
        [event(), event(), event(log_date=None), other_day_event, *unmatched_events],
    )
    requests_df = make_log_df(
        spark, [event(device_id=device) for device in ("d1", "d1", "unseen", "", None)]
    )
    interrupt_before_publish(monkeypatch, table, lambda: log.erase(requests_df, output))
    log.erase(requests_df, output)
    log.add(make_log_df(spark, [event(file_date="20190108")]))
    assert row_multiset(log.read()) == Counter([other_day_event, *unmatched_events])
    assert "d1" not in devices_on_disk(table)
    assert devices_on_disk(f"{table}/version=0") == {"d2"}
    assert read_receipt(output) == {
        "rows_erased": {"20190107": 2, "undated": 1},
        "folders_to_remove": [],
    }


def test_erasure_requires_manual_cleanup_of_files_from_earlier_runs(
    spark, table, output, tmp_path
):
    make_stored_log(spark, table, [event(), event(device_id="d2")])
    requests_path = write_text(tmp_path / "requests.txt", ["d1"])
    with pytest.raises(ErasureIncompleteError):
        erase_devices(spark, table, requests_path, output)
    assert row_multiset(VersionedTable(spark, table).read()) == {
        event(device_id="d2"): 1
    }
    (folder,) = read_receipt(output)["folders_to_remove"]
    assert Path(folder).is_relative_to(tmp_path) and "d1" in devices_on_disk(folder)
    shutil.rmtree(folder)
    erase_devices(spark, table, requests_path, output)
    assert devices_on_disk(table) == {"d2"}
    assert read_receipt(output) == {
        "rows_erased": {"20190107": 1},
        "folders_to_remove": [],
    }
