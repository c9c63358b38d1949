"""File utilities built on the Hadoop FileSystem API, so they work with any storage that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, *folders: str) -> int:
    """Return the total size of `folders` in bytes."""
    resolved_paths = (_get_fs_and_path(spark, folder) for folder in folders)
    return sum(
        fs.getContentSummary(hadoop_path).getLength()
        for fs, hadoop_path in resolved_paths
    )


def iter_data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield all non-empty data files under `path`, skipping marker files and hidden paths as Spark does."""
    fs, root = _get_fs_and_path(spark, path)
    pending = [root]
    while pending:
        statuses = fs.listStatusIterator(pending.pop())
        while statuses.hasNext():
            status = statuses.next()
            hadoop_path = status.getPath()
            if hadoop_path.getName().startswith(_HIDDEN_PREFIXES):
                continue
            if status.isDirectory():
                pending.append(hadoop_path)
            elif status.getLen():
                yield hadoop_path.toString()


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List the file and directory names directly under `folder`, excluding those Spark treats as hidden."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [name for name in names if not name.startswith(_HIDDEN_PREFIXES)]


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the immediate subdirectories of `folder`."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return [
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    ]


def last_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last path in `folder` matching a glob pattern, or None if nothing matches."""
    fs, hadoop_path = _get_fs_and_path(spark, join(folder, pattern))
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def parquet_layout(spark: SparkSession, path: str) -> str:
    """Return the schema from a Parquet file's footer as a string."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(), _get_fs_and_path(spark, path)[1]
    )
    return footer.getFileMetaData().getSchema().toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system. The target must not exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def create_atomically(
    spark: SparkSession, folder: str, name: str, content: bytes
) -> bool:
    """Create a small file atomically by renaming a temporary file. Return False if it already exists."""
    fs, target_path = _get_fs_and_path(spark, join(folder, name))
    if fs.exists(target_path):
        return False
    _, temp_path = _get_fs_and_path(spark, join(folder, unique_name("_draft")))
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return not fs.exists(target_path) and fs.rename(temp_path, target_path)


def unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex}"


@contextmanager
def new_folder(
    spark: SparkSession, parent: str, label: str, transient: bool = False
) -> Iterator[str]:
    """Yield a unique directory path for the caller to write to.

    The directory is deleted if the block raises. If `transient` is set, it is also deleted on application exit.
    """
    folder = join(parent, unique_name(label))
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    try:
        yield folder
    except Exception:
        fs.delete(hadoop_path, True)
        raise
    if transient:
        fs.deleteOnExit(hadoop_path)


@contextmanager
def working_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a unique temporary directory path and delete it recursively when the block exits."""
    folder = join(parent, unique_name(label))
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


# Data file names for each directory that the current run has written and may later replace.
_written_in_this_run: set[frozenset[str]] = set()


def _data_file_names(spark: SparkSession, folder: str) -> frozenset[str]:
    return frozenset(file.rpartition("/")[2] for file in iter_data_files(spark, folder))


def claim(spark: SparkSession, folder: str) -> None:
    """Mark a directory as written entirely by this run, identifying it by Spark's unique file names."""
    if names := _data_file_names(spark, folder):
        _written_in_this_run.add(names)


def remove_if_written_by_run(spark: SparkSession, folder: str) -> None:
    """Delete `folder` only if its data files exactly match those of a directory written by this run."""
    if (names := _data_file_names(spark, folder)) in _written_in_this_run:
        _written_in_this_run.discard(names)
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)
