"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, excluding those Spark treats as hidden."""
    if not exists(spark, folder):
        return []
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def create_temp_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
    folder = f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically; fail if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, staging_path = _get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(staging_path, hadoop_path):
        raise FileExistsError(path)


def write_folder_atomically(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a hidden staging directory, then atomically rename it to ``folder``."""
    staging_path = f"{folder.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write(staging_path)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, staging_path)[1], hadoop_path
    ):
        raise FileExistsError(folder)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Call ``write`` unless an earlier run completed, and return the output path in ``folder``.

    Each attempt writes to a unique path, and a marker file records the one that succeeded.
    Partial output from interrupted attempts is ignored, not deleted.
    """
    marker_path = f"{folder}/finished"
    if not exists(spark, marker_path):
        attempt_id = uuid.uuid4().hex
        write(f"{folder}/{attempt_id}")
        write_text(spark, marker_path, attempt_id)
    return f"{folder}/{read_text(spark, marker_path)}"
