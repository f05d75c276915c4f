"""Helpers for small files and versioned output directories on any Hadoop file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

COMMIT_MARKER = "_FINISHED"
VERSION_DIR_PATTERN = re.compile(r"([0-9]{8,})-[0-9a-f]{8}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so the catalog and readers resolve the same location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as one string, since a Py4J call per entry costs more than the listing.
    statuses = fs.listStatus(hadoop_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    if not len(paths):
        return []
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    return sorted(f",{listing}".split(f",{paths[0].getParent().toString()}/")[1:])


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 metadata file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by ``write_note``, or return ``None`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


@contextmanager
def new_write(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield the next version directory under ``parent`` and commit it if the block succeeds."""
    next_version = 1 + max(
        (version for version, _ in _list_version_dirs(spark, parent)), default=0
    )
    version_dir = f"{parent}/{next_version:08d}-{uuid.uuid4().hex[:8]}"
    yield version_dir
    write_note(spark, f"{version_dir}/{COMMIT_MARKER}", "")


def get_latest_version_dir(spark: SparkSession, parent: str) -> str | None:
    """Return the latest committed version directory under ``parent``, if any."""
    newest_first = (
        path for _, path in sorted(_list_version_dirs(spark, parent), reverse=True)
    )
    return next(
        (path for path in newest_first if exists(spark, f"{path}/{COMMIT_MARKER}")),
        None,
    )


def list_version_dirs_before(spark: SparkSession, parent: str, later: str) -> list[str]:
    """List the version directories older than ``later``, whether committed or not."""
    version_dirs = [path for _, path in sorted(_list_version_dirs(spark, parent))]
    return version_dirs[: version_dirs.index(later)]


def _list_version_dirs(spark: SparkSession, parent: str) -> list[tuple[int, str]]:
    matches = filter(
        None, map(VERSION_DIR_PATTERN.fullmatch, list_names(spark, parent))
    )
    return [(int(match[1]), f"{parent}/{match[0]}") for match in matches]


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
