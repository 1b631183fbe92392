"""Direct access to the cluster's file system through the Hadoop and Arrow APIs."""

from __future__ import annotations

import json
import uuid
from typing import Any
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import SparkSession

from factorloom.operators.vectors import register_pickle_by_value

register_pickle_by_value(__name__)


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or Hadoop-style URI to an Arrow file system and path for Python tasks."""
    uri = f"file:{path}" if path.startswith("/") else path.replace("s3a://", "s3://", 1)
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def arrow_can_open(path: str) -> bool:
    """Check whether Arrow can access an existing path. It supports fewer file systems than Spark."""
    try:
        fs, arrow_path = resolve_arrow_path(path)
        return fs.get_file_info(arrow_path).type != FileType.NotFound
    except (OSError, ArrowException):
        return False


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark uses for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class JsonRecordStore:
    """A directory of atomically written JSON records."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs, self._path = resolve_hadoop_path(spark, path)

    @property
    def location(self) -> str:
        """The fully qualified directory path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def __contains__(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self._fs.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read(self, name: str) -> Any:
        """Read and deserialize a record."""
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: Any) -> None:
        """Write a new record to a hidden temporary file, then commit it with an atomic rename."""
        temp_path = self._new_path(self._path, f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        target_path = self._new_path(self._path, name)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"another writer has already published {target_path.toString()}"
            )
