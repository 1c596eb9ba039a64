"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """Metadata for a listed file. Spark's readers skip ``hidden`` files."""

    path: str
    size: int
    modified_ms: int
    hidden: bool


def join(*parts: str) -> str:
    """Join a base directory or URI with child path segments."""
    return "/".join(str(part).rstrip("/") for part in parts)


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_directory(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it is a directory, otherwise its parent directory."""
    fs, hadoop_path = _locate(spark, path)
    return (
        path
        if fs.isDirectory(hadoop_path)
        else fs.makeQualified(hadoop_path).getParent().toString()
    )


def walk(spark: SparkSession, path: str) -> Iterator[FileInfo]:
    """Recursively yield every file at or under ``path``, which may be a glob pattern."""
    fs, hadoop_path = _locate(spark, path)
    for root in fs.globStatus(hadoop_path) or []:
        base = (
            root.getPath() if root.isDirectory() else root.getPath().getParent()
        ).toString()
        files = fs.listFiles(root.getPath(), True)
        while files.hasNext():
            status = files.next()
            file_path = status.getPath().toString()
            hidden = re.search("/[_.]", file_path[len(base.rstrip("/")) :]) is not None
            yield FileInfo(
                file_path, status.getLen(), status.getModificationTime(), hidden
            )


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file to ``target``, which must not already exist."""
    fs, source = _locate(spark, path)
    _, destination = _locate(spark, target)
    if not (fs.mkdirs(destination.getParent()) and fs.rename(source, destination)):
        raise OSError(f"could not move {path} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    create_file_atomically(spark, path, text.encode("utf-8"))


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Fail if the path already exists."""
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(f"could not create a new folder at {path}")
    fs.deleteOnExit(hadoop_path)
