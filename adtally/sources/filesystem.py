"""Path operations on the session's configured file system: local, HDFS or an object store.

This module handles only paths and small metadata files. Executors read and write all table data.
"""

import json
import os
import re
from typing import Any

from pyspark.sql import SparkSession

from adtally.errors import JobError, MissingInputError

HIDDEN_PREFIXES = ("_", ".")
PATH_SEPARATOR = "\0"
GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


def literal_pattern(path: str) -> str:
    """Escape glob characters so that ``path`` is matched literally."""
    return GLOB_CHARACTERS.sub(r"\\\g<0>", path)


def get_glob_base_path(pattern: str) -> str:
    """Return the directory before the first wildcard, or the whole pattern if it has no wildcard."""
    wildcard = GLOB_CHARACTERS.search(pattern)
    return pattern[: wildcard.start()].rpartition("/")[0] if wildcard else pattern


def resolve_symlinks(qualified_path: str) -> str:
    """Resolve symlinks in a ``file:`` path. Other paths are returned unchanged."""
    scheme, _, local_path = qualified_path.partition(":")
    return (
        f"file:{os.path.realpath(local_path)}" if scheme == "file" else qualified_path
    )


class FileSystem:
    """A Hadoop FileSystem wrapper for operations that Spark's readers and writers don't provide."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._scala = getattr(spark._jvm, "scala.Predef")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def _paths(self, statuses) -> list[str]:
        """Return the paths of ``statuses``, fetched as one string to avoid Py4J calls for each path."""
        if not statuses:
            return []
        paths = self._scala.genericWrapArray(self._file_util.stat2Paths(statuses))
        return paths.mkString(PATH_SEPARATOR).split(PATH_SEPARATOR)

    def absolute(self, path: str) -> str:
        """Return the fully qualified ``path``, without ``..`` or duplicate or trailing slashes."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def canonical(self, path: str) -> str:
        """Return the canonical path: fully qualified, with local symlinks resolved."""
        return resolve_symlinks(self.absolute(path))

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def children(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            path.rpartition("/")[2] for path in self._paths(fs.listStatus(hadoop_path))
        )

    def partition_values(self, folder: str, partition_col: str) -> list[str]:
        """Return the sorted values of the ``<partition_col>=<value>`` directories in ``folder``."""
        names = self.children(folder)
        return [
            name.partition("=")[2]
            for name in names
            if name.startswith(f"{partition_col}=")
        ]

    def matches(self, pattern: str, required: bool = True) -> list[str]:
        """Expand a file path, directory path or glob pattern into fully qualified paths.

        Wildcards never match names that start with ``_`` or ``.``.
        """
        qualified_pattern = self.absolute(pattern)
        fs, hadoop_path = self._locate(qualified_pattern)
        matched_paths = self._paths(fs.globStatus(hadoop_path))
        if required and not matched_paths:
            raise MissingInputError(f"nothing matches the input {pattern}")
        pattern_segments = set(qualified_pattern.split("/"))
        return [
            path
            for path in matched_paths
            if not any(
                segment.startswith(HIDDEN_PREFIXES)
                for segment in set(path.split("/")) - pattern_segments
            )
        ]

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        fs, source_path = self._locate(source)
        target_path = self._path_class(target)
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise JobError(f"could not rename {source} to {target}")

    def discard(self, path: str) -> None:
        """Recursively delete a directory. Use only on paths the caller named and created in this run."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def write_note(self, path: str, metadata: Any) -> None:
        """Write ``metadata`` to a small JSON file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(metadata, indent=1, sort_keys=True).encode())
        finally:
            stream.close()

    def read_note(self, path: str) -> Any:
        """Read a JSON metadata file written by :meth:`write_note`."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
