"""Atomic publishing of output directories.

A job writes to a hidden staging directory next to its output and renames it on success, so
readers never see partial output and a failed job leaves the previous output intact. Replaced
output is retained as a sibling backup named ``.<name>.replaced-<time>-<id>``.
"""

import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from adtally.errors import OutputExistsError, OutputOverlapError
from adtally.sources.filesystem import FileSystem, resolve_symlinks
from adtally.sources.text import Paths, to_path_list

logger = logging.getLogger(__name__)


@contextmanager
def publishing(
    spark: SparkSession, output: str, inputs: Paths = (), replace: bool = False
) -> Iterator[str]:
    """Yield a staging path to write to, and publish it as ``output`` on success.

    Raises:
        OutputOverlapError: If ``output`` overlaps one of the ``inputs``.
        OutputExistsError: If ``output`` exists and ``replace`` is not set.
    """
    fs = FileSystem(spark)
    validate_no_path_overlap(fs, output, inputs)
    if not replace and fs.exists(output):
        raise OutputExistsError(f"the output {output} already exists")
    staging_path = _hidden_sibling_path(fs, output, "draft")
    try:
        yield staging_path
        if replace and fs.exists(output):
            _replace_output(fs, staging_path, output)
        else:
            fs.rename(staging_path, output)
    except BaseException:
        fs.discard(staging_path)
        raise
    logger.info("published %s", output)


def validate_no_path_overlap(fs: FileSystem, output: str, inputs: Paths) -> None:
    """Raise if ``output`` equals, is nested under or contains an input path."""
    target = fs.canonical(output).rstrip("/") + "/"
    for pattern in to_path_list(inputs):
        for match in fs.matches(pattern):
            source = resolve_symlinks(match).rstrip("/") + "/"
            if source.startswith(target) or target.startswith(source):
                raise OutputOverlapError(
                    f"the output {output} overlaps the input {match}"
                )


def _replace_output(fs: FileSystem, staging_path: str, output: str) -> None:
    backup_path = _hidden_sibling_path(fs, output, "replaced")
    fs.rename(output, backup_path)
    try:
        fs.rename(staging_path, output)
    except BaseException:
        fs.rename(backup_path, output)
        raise
    logger.info("kept the earlier %s as %s", output, backup_path)


def _hidden_sibling_path(fs: FileSystem, path: str, kind: str) -> str:
    parent, _, name = fs.absolute(path).rpartition("/")
    timestamp = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
    return f"{parent}/.{name}.{kind}-{timestamp}-{uuid.uuid4().hex}"
