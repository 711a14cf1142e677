"""Log retention: archive expired days and erase device data on request.

The log is a versioned table with one partition per day and delivery, named ``<day>-<origin>``.
Each change is committed by a single rename, so an interrupted write leaves the log unchanged.
"""

import uuid
from collections import Counter
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, concat_ws, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from adtally.errors import ChangedInputError, ErasureIncompleteError, MissingInputError
from adtally.functions.dates import UNDATED, date_partition_value, parse_day
from adtally.functions.measures import event_counts, sum_columns
from adtally.operators.joins import join_lookup
from adtally.sinks.publish import publishing, validate_no_path_overlap
from adtally.sinks.versioned import PARTITION_COLUMN, VersionedTable
from adtally.sources.filesystem import FileSystem
from adtally.sources.layouts import Layout
from adtally.sources.tables import SCHEMAS
from adtally.sources.text import Paths, read_lines, resolve_visible_paths

STORAGE_LAYOUT = Layout.of(SCHEMAS["ad_log"])
ARCHIVE_KEYS = ("log_date", "advertiser_id", "area_id")
REQUESTS_DIR = "_requests"
RECEIPT_FILE = "receipt.json"


class RetainedLog:
    """The log table at ``path`` and its device erasure requests. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = VersionedTable(spark, path)
        self._requests = VersionedTable(spark, f"{self._table.path}/{REQUESTS_DIR}")

    def read(self) -> DataFrame:
        """Return the rows that have not been archived or erased."""
        return self._table.read()

    def add(self, deliveries: DataFrame) -> None:
        """Append new deliveries, partitioned by day and delivery, excluding rows from erased devices.

        Previously loaded deliveries are skipped. The call fails if their row counts have changed.
        """
        metadata = self._table.notes()
        loaded_counts = metadata.get("deliveries", {})
        incoming_counts = dict(deliveries.groupBy("file_date").count().collect())
        if changed := sorted(
            day
            for day, count in incoming_counts.items()
            if loaded_counts.get(day, count) != count
        ):
            raise ChangedInputError(
                f"the deliveries {changed} were stored with other rows"
            )
        new_dates = sorted(incoming_counts.keys() - loaded_counts.keys())
        if new_dates or not self._table.exists():
            new_df = self._without_requested(
                deliveries.filter(col("file_date").isin(new_dates))
            )
            # Hash file_date because a malformed value may not be a valid directory name.
            partition_col = _generate_partition_name(F.hex(xxhash64("file_date")))
            self._table.update(
                new_df.select(*STORAGE_LAYOUT.names, partition_col),
                metadata | {"deliveries": loaded_counts | incoming_counts},
            )

    def archive(self, archive: str, cutoff: str) -> None:
        """Replace rows with valid dates before ``cutoff`` with aggregates, and compact the other days.

        The aggregates are committed first, along with the names of their source partitions. If the job
        fails at that point, neither :meth:`totals` nor the next run double-counts those partitions.
        """
        parse_day(cutoff)
        self._require_stored()
        validate_no_path_overlap(FileSystem(self.spark), archive, self._table.path)
        archive_table = VersionedTable(self.spark, archive)
        partitions = set(self._table.parts())
        archived = partitions.intersection(archive_table.notes().get("covered", ()))
        expired = archived | {
            part
            for part in partitions
            if _get_partition_day(part) != UNDATED and _get_partition_day(part) < cutoff
        }
        if to_archive := expired - archived:
            new_totals_df = _aggregate_archive_counts(self._rows(to_archive))
            combined_df = archive_table.read_parts(
                new_totals_df.schema, set(map(_get_partition_day, to_archive))
            ).unionByName(new_totals_df)
            totals_df = combined_df.groupBy(*ARCHIVE_KEYS).agg(
                *sum_columns("row_count", "pv", "click")
            )
            archive_table.update(
                totals_df.withColumn(PARTITION_COLUMN, col("log_date")),
                {"covered": sorted(expired)},
            )

        partitions_per_day = Counter(map(_get_partition_day, partitions - expired))
        to_compact = {
            part
            for part in partitions - expired
            if partitions_per_day[_get_partition_day(part)] > 1
        }
        if expired or to_compact:
            compacted_df = self._rows(to_compact).select(
                *STORAGE_LAYOUT.names, _generate_partition_name(lit("merged"))
            )
            self._table.update(
                compacted_df, self._table.notes(), clear=expired | to_compact
            )

    def totals(self, archive: str) -> DataFrame:
        """Count rows, impressions and clicks per day, advertiser and area across the archive and the log."""
        archive_table = VersionedTable(self.spark, archive)
        retained_df = _aggregate_archive_counts(
            self._rows(
                set(self._table.parts()).difference(
                    archive_table.notes().get("covered", ())
                )
            )
        )
        archived_df = archive_table.read_parts(retained_df.schema).withColumn(
            "archived", lit(True)
        )
        # Late-arriving rows for an archived day stay in the log until the next run, so a key can be in both.
        combined_df = retained_df.withColumn("archived", lit(False)).unionByName(
            archived_df
        )
        is_archived = bool_and("archived").alias("archived")
        return combined_df.groupBy(*ARCHIVE_KEYS).agg(
            is_archived, *sum_columns("row_count", "pv", "click")
        )

    def erase(self, requests_df: DataFrame, output: str) -> None:
        """Delete the log rows for each requested ``device_id`` and publish an erasure receipt.

        Null and empty ids are ignored. Requests are persisted first, and each run applies all stored
        requests. The receipt reports cumulative erased row counts per day and contains no device ids.

        Raises:
            ErasureIncompleteError: If stale directories from earlier runs still contain matching rows.
                This run does not delete them; the receipt lists them for manual cleanup.
        """
        self._require_stored()
        with publishing(
            self.spark, output, self._table.path, replace=True
        ) as staging_path:
            devices_df = (
                requests_df.select("device_id")
                .filter(col("device_id") != "")
                .distinct()
            )
            self._requests.update(
                self._without_requested(devices_df).withColumn(
                    PARTITION_COLUMN, lit(uuid.uuid4().hex)
                )
            )
            self._rewrite_without_requested()
            self._table.discard_own_outdated_parts()
            stale_dirs = (
                self._outdated_with_requested() + self._table.abandoned_drafts()
            )
            receipt = {
                "rows_erased": self._table.notes().get("erased", {}),
                "folders_to_remove": stale_dirs,
            }
            FileSystem(self.spark).write_note(f"{staging_path}/{RECEIPT_FILE}", receipt)
        if stale_dirs:
            raise ErasureIncompleteError(
                f"the log no longer returns the devices, but {len(stale_dirs)} folders of earlier runs may"
                f" hold their rows; remove those listed in {output}/{RECEIPT_FILE} and run again"
            )

    def _rewrite_without_requested(self) -> None:
        match_counts = dict(
            self._only_requested(self._rows())
            .groupBy(PARTITION_COLUMN)
            .count()
            .collect()
        )
        if not match_counts:
            return
        metadata = self._table.notes()
        erased_counts = Counter(metadata.get("erased", {}))
        for part, count in match_counts.items():
            erased_counts[_get_partition_day(part)] += count
        # Preserve partition names: the archive uses them to track what it has already aggregated.
        self._table.update(
            self._without_requested(self._rows(match_counts)),
            metadata | {"erased": erased_counts},
            clear=match_counts,
        )

    def _outdated_with_requested(self) -> list[str]:
        stale_dirs = self._table.outdated_folders()
        if not stale_dirs:
            return []
        reader = self.spark.read.schema(
            f"device_id string, version int, {PARTITION_COLUMN} string"
        )
        stale_df = reader.option("basePath", self._table.path).parquet(
            *resolve_visible_paths(self.spark, stale_dirs)
        )
        affected_df = (
            self._only_requested(stale_df)
            .select("version", PARTITION_COLUMN)
            .distinct()
        )
        return [
            self._table.part_folder(version, part)
            for version, part in sorted(affected_df.collect())
        ]

    def _only_requested(self, df: DataFrame) -> DataFrame:
        return join_lookup(df, self._requests.read(), ["device_id"], "inner")

    def _without_requested(self, df: DataFrame) -> DataFrame:
        if not self._requests.parts():
            return df
        flagged_df = join_lookup(
            df, self._requests.read().withColumn("requested", lit(True)), ["device_id"]
        )
        return flagged_df.filter(isnull("requested")).select(*df.columns)

    def _rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self._table.read_parts(
            StructType.fromDDL(f"{STORAGE_LAYOUT.ddl}, {PARTITION_COLUMN} string"),
            partitions,
        )

    def _require_stored(self) -> None:
        if not self._table.exists():
            raise MissingInputError(f"there is no stored log at {self._table.path}")


def retain_deliveries(deliveries: DataFrame, table: str) -> None:
    """Append new deliveries to a log that supports archival and erasure, excluding erased devices."""
    RetainedLog(deliveries.sparkSession, table).add(deliveries)


def archive_log(spark: SparkSession, table: str, archive: str, *, cutoff: str) -> None:
    """Replace the retained log's days before the cutoff with aggregates, and compact the other days.

    Late-arriving rows are merged into their day's aggregates. Unaffected days are not rewritten. An
    interrupted run neither loses nor double-counts rows, and a rerun completes the work.
    """
    RetainedLog(spark, table).archive(archive, cutoff)


def erase_devices(spark: SparkSession, table: str, source: Paths, output: str) -> None:
    """Erase the devices listed in text files, one per line, from the retained log and write a receipt.

    Only partitions containing those devices are rewritten. Files from earlier runs are never deleted:
    the receipt lists directories that still contain erased rows, and the job fails until they are removed.
    """
    requests_df = read_lines(spark, source).select(col("raw_line").alias("device_id"))
    validate_no_path_overlap(FileSystem(spark), output, source)
    RetainedLog(spark, table).erase(requests_df, output)


def _generate_partition_name(origin: Column) -> Column:
    """Generate a unique partition name so a new partition is never mistaken for an archived one."""
    return concat_ws(
        "-", date_partition_value("log_date"), origin, lit(uuid.uuid4().hex[:12])
    ).alias(PARTITION_COLUMN)


def _get_partition_day(part: str) -> str:
    return part.partition("-")[0]


def _aggregate_archive_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*ARCHIVE_KEYS).agg(
        F.count("*").alias("row_count"), *event_counts()
    )
