"""File listings, managed folders and small JSON marker files on any Hadoop-compatible file system."""

import hashlib
import json
import uuid
from collections.abc import Container
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = _locate(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def get_data_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each Parquet file directly in ``folder``, keyed by file name."""
    file_system, hadoop_path = _locate(spark, folder)
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in file_system.listStatus(hadoop_path)
    }
    return {name: size for name, size in sizes.items() if name.endswith(".parquet")}


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its path."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder under ``parent`` that is deleted on application exit, and return its fully qualified URI."""
    file_system, hadoop_path = _locate(spark, f"{parent}/{uuid.uuid4().hex}")
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


class ManagedFolder:
    """A folder under ``parent`` that a run owns and can therefore safely delete.

    The name is always generated internally, so no caller, setting or stored value can redirect a delete to
    other files. It is random by default, or derived from ``run_id`` so that a resumed run reuses its folder.
    """

    def __init__(self, spark: SparkSession, parent: str, run_id: str | None = None):
        self.name = (
            hashlib.sha256(run_id.encode()).hexdigest()[:32]
            if run_id
            else uuid.uuid4().hex
        )
        self.path = f"{parent}/{self.name}"
        self._spark = spark

    def file_count(self) -> int:
        """Count the files in the folder recursively."""
        file_system, hadoop_path = _locate(self._spark, self.path)
        return (
            file_system.getContentSummary(hadoop_path).getFileCount()
            if file_system.exists(hadoop_path)
            else 0
        )

    def remove(self, file_names: Container[str] | None = None) -> None:
        """Delete the folder if it exists, or only the files in ``file_names`` if given."""
        file_system, hadoop_path = _locate(self._spark, self.path)
        if file_names is None:
            file_system.delete(hadoop_path, True)
            return
        for status in file_system.listStatus(hadoop_path):
            if status.getPath().getName() in file_names:
                file_system.delete(status.getPath(), False)


def write_marker(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Create or overwrite a JSON marker file."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON marker file, returning an empty dict if it is missing or was truncated by a crash."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path. PySpark has no file system API, so the JVM lookup is isolated here."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
