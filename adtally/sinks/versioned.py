"""A versioned Parquet table that can be updated while it is being read."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from adtally.errors import MissingInputError
from adtally.sinks.parquet import write_partitioned
from adtally.sinks.publish import publishing
from adtally.sources.filesystem import FileSystem
from adtally.sources.tables import empty_dataframe

PARTITION_COLUMN = "part"
MANIFEST_FILE = "_contents.json"
RETAINED_VERSIONS = 3
# Each layer of a table is more than this many times as large as the next.
LAYER_SIZE_RATIO = 2


@dataclass(frozen=True)
class MergeRule:
    """An idempotent, order-independent rule for merging rows that share a key.

    Attributes:
        precedence: Ordering columns, whose values are taken from the highest-sorting row.
        smallest: Columns aggregated to their minimum value.
    """

    keys: Sequence[str]
    precedence: Sequence[str]
    smallest: Sequence[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        """Merge ``df`` into one row per key."""
        min_exprs = [F.min(column).alias(column) for column in self.smallest]
        merged_df = df.groupBy(*self.keys).agg(
            F.max(struct(*self.precedence)).alias("current"), *min_exprs
        )
        return merged_df.select("*", "current.*").select(*df.columns)


class VersionedTable:
    """A table stored as ``version=<n>/part=<name>``, where updates write only changed partitions.

    Each update is committed by a single rename, together with a manifest that maps each current
    partition to its version. An interrupted update therefore leaves the table unchanged.
    Only one writer may run at a time. Partition names must be low-cardinality and path-safe, e.g. dates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark)
        # Maps each version written by this instance to the versions that hold its data.
        self._written: dict[int, set[int]] = {}

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._versions())

    def parts(self) -> list[str]:
        """Return the current partition names."""
        return list(self._contents().get("parts", {}))

    def notes(self) -> dict[str, Any]:
        """Return the metadata recorded by the latest update."""
        return self._contents().get("notes", {})

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        manifest = self._contents()
        if not manifest:
            raise MissingInputError(f"nothing has been stored at {self.path} yet")
        df = self.read_parts(StructType.fromJson(manifest["schema"])).drop(
            PARTITION_COLUMN
        )
        metadata = manifest["notes"]
        return (
            MergeRule(**metadata["rule"]).apply(df)
            if len(metadata.get("layers", ())) > 1
            else df
        )

    def read_parts(
        self, schema: StructType, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all) with ``schema``. A new table returns no rows."""
        paths = [
            self.part_folder(version, partition)
            for partition, version in self._contents().get("parts", {}).items()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def update(
        self,
        df: DataFrame,
        notes: Mapping[str, Any] | None = None,
        clear: Collection[str] = (),
    ) -> None:
        """Overwrite the partitions that appear in the ``part`` column of ``df``.

        Partitions listed in ``clear`` are cleared even if ``df`` has no rows for them.
        """
        with self.updating(df, notes, clear):
            pass

    @contextmanager
    def updating(
        self,
        df: DataFrame,
        notes: Mapping[str, Any] | None = None,
        clear: Collection[str] = (),
    ) -> Iterator[str]:
        """Like :meth:`update`, but yield the new version's staging path before committing."""
        version = max(self._versions(), default=-1) + 1
        partition_versions = {
            name: v
            for name, v in self._contents().get("parts", {}).items()
            if name not in clear
        }
        with publishing(self.spark, self._folder(version)) as staging_path:
            write_partitioned(df, staging_path, PARTITION_COLUMN)
            partition_versions |= dict.fromkeys(
                self._files.partition_values(staging_path, PARTITION_COLUMN), version
            )
            manifest = {
                "schema": df.schema.jsonValue(),
                "parts": partition_versions,
                "notes": notes or {},
            }
            self._files.write_note(f"{staging_path}/{MANIFEST_FILE}", manifest)
            yield staging_path
        self._written[version] = {version, *partition_versions.values()}
        self._discard_own_outdated_versions()

    def merge(
        self,
        changes: DataFrame,
        rule: MergeRule,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert ``changes`` at roughly the cost of writing them, regardless of table size.

        Changes are written to their own partition (a layer), and :meth:`read` merges layers by ``rule``.
        Layers that are not much larger are compacted into the new one, so the layer count and the
        number of rewrites per row both grow logarithmically. ``changes`` is read twice.
        """
        with self.merging(changes, rule, notes):
            pass

    @contextmanager
    def merging(
        self,
        changes: DataFrame,
        rule: MergeRule,
        notes: Mapping[str, Any] | None = None,
    ) -> Iterator[str]:
        """Like :meth:`merge`, but yield the new version's staging path before committing."""
        layer_sizes = self.notes().get("layers", [])
        new_layer_size = changes.count()
        while layer_sizes and layer_sizes[-1] <= LAYER_SIZE_RATIO * new_layer_size:
            new_layer_size += layer_sizes.pop()
        layers_to_compact = set(self.parts()) - {
            f"layer-{index}" for index in range(len(layer_sizes))
        }
        merged_df = rule.apply(
            self.read_parts(changes.schema, layers_to_compact).unionByName(changes)
        )
        metadata = {
            **(notes or {}),
            "layers": [*layer_sizes, new_layer_size],
            "rule": asdict(rule),
        }
        with self.updating(
            merged_df.withColumn(PARTITION_COLUMN, lit(f"layer-{len(layer_sizes)}")),
            metadata,
            layers_to_compact,
        ) as staging_path:
            yield staging_path

    def outdated_folders(self) -> list[str]:
        """List superseded partition directories, which an operator may delete."""
        # List versions before reading the manifest, so a concurrent commit is not treated as outdated.
        return self._outdated_folders(self._versions())

    def abandoned_drafts(self) -> list[str]:
        """List staging directories orphaned by killed updates. Only valid while no update is running."""
        return [
            f"{self.path}/{name}"
            for name in self._files.children(self.path)
            if ".draft-" in name
        ]

    def discard_own_outdated_parts(self) -> None:
        """Delete superseded partitions written by this instance, without waiting for active readers."""
        for path in self._outdated_folders(self._written):
            self._files.discard(path)

    def part_folder(self, version: int, partition: str) -> str:
        """Return the directory of a partition written by ``version``."""
        return f"{self._folder(version)}/{PARTITION_COLUMN}={partition}"

    def _outdated_folders(self, versions: Collection[int]) -> list[str]:
        partition_versions = self._contents().get("parts", {})
        return [
            self.part_folder(version, partition)
            for version in versions
            for partition in self._files.partition_values(
                self._folder(version), PARTITION_COLUMN
            )
            if partition_versions.get(partition) != version
        ]

    def _discard_own_outdated_versions(self) -> None:
        # A stream would accumulate versions indefinitely. Versions from earlier runs are never deleted.
        referenced_versions = set().union(
            *list(self._written.values())[-RETAINED_VERSIONS:]
        )
        for version in self._written.keys() - referenced_versions:
            self._files.discard(self._folder(version))
            del self._written[version]

    def _versions(self) -> list[int]:
        return sorted(map(int, self._files.partition_values(self.path, "version")))

    def _contents(self) -> dict[str, Any]:
        versions = self._versions()
        return (
            self._files.read_note(f"{self._folder(versions[-1])}/{MANIFEST_FILE}")
            if versions
            else {}
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"


def collect_partition_names(df: DataFrame) -> list[str]:
    """Collect the distinct partition names in ``df`` to the driver (one short string per partition)."""
    return [
        row[PARTITION_COLUMN]
        for row in df.select(PARTITION_COLUMN).distinct().collect()
    ]
