"""File operations that Spark does not expose, for any Hadoop-compatible file system."""

import os
import re
from datetime import datetime, timedelta
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or directory in a listing. ``changed_at`` is its modification time in UTC."""

    name: str
    is_file: bool
    size: int
    changed_at: datetime


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified absolute path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root to ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def to_glob_pattern(path: str) -> str:
    """Like ``escape_glob``, but always return a glob, since streaming sources accept plain paths only for directories."""
    path = path.rstrip("/")
    return f"{escape_glob(path[:-1])}[{escape_glob(path[-1])}]"


def entries(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List a directory's contents, including hidden files. For a file, return just its own entry."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return [
        FileEntry(
            status.getPath().getName(),
            status.isFile(),
            status.getLen(),
            datetime(1970, 1, 1) + timedelta(milliseconds=status.getModificationTime()),
        )
        for status in fs.listStatus(hadoop_path)
    ]


def copy(spark: SparkSession, source: str, target: str) -> None:
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *resolve_hadoop_path(spark, source),
        *resolve_hadoop_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. Fails if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def move_into_place(spark: SparkSession, staged: str, path: str) -> None:
    """Atomically publish a staged file or directory at ``path``. Fails if ``path`` already exists.

    On a local or mounted file system, a rename would overwrite a concurrently created file, so files
    are published with a hard link instead.
    """
    fs, target_path = resolve_hadoop_path(spark, path)
    source_path = resolve_hadoop_path(spark, staged)[1]
    fs.mkdirs(target_path.getParent())
    if fs.getUri().getScheme() == "file" and fs.isFile(source_path):
        os.link(source_path.toUri().getPath(), target_path.toUri().getPath())
    elif fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise (
            FileExistsError(path)
            if fs.exists(target_path)
            else OSError(f"could not move {staged} to {path}")
        )
