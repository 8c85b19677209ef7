"""File utilities for any Hadoop-compatible file system (HDFS, S3, local, ...)."""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, left, lit, regexp_replace, sha2


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_child_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in `folder` matching a glob, or [] if the folder is missing."""
    file_system, glob = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return [status.getPath().getName() for status in file_system.globStatus(glob) or []]


def find_last_file_number(
    spark: SparkSession, folder: str, format_name: Callable[[int], str]
) -> int:
    """Return the highest number among files numbered consecutively from 1, or 0 if none exist.

    Uses exponential search, since the cost of listing grows with the number of files.
    """
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)

    def is_missing(number: int) -> bool:
        return not file_system.exists(hadoop_path.suffix(f"/{format_name(number)}"))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. The path must not already exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job in the meantime")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. The destination must not already exist."""
    file_system, source = _get_filesystem_and_path(spark, path)
    _, destination = _get_filesystem_and_path(spark, new_path)
    if file_system.exists(destination) or not file_system.rename(source, destination):
        raise OSError(f"{path} could not be renamed to {new_path}")


class TemporaryFolder:
    """A new, uniquely named folder that is deleted on `release` or at application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def release(self) -> None:
        """Delete the folder and its contents."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_folder_label(text: Column) -> Column:
    """Build a short, path-safe label from a sanitized prefix of `text` and its hash."""
    prefix = regexp_replace(left(text, lit(40)), "[^A-Za-z0-9]", "_")
    return concat(prefix, lit("-"), left(sha2(text, 256), lit(24)))
