"""A cache of precomputed table metadata and bucketed data, shared across queries.

Each entry is keyed by a fingerprint of its source files. Any change to those files causes a cache
miss, and queries fall back to the source tables.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from factorloom.sources.files import JsonRecordStore, resolve_hadoop_path
from factorloom.sources.schemas import Table


class PreparedCache:
    """A cache stored at ``location`` for the typed tables in the ``tables`` directory."""

    def __init__(
        self, spark: SparkSession, tables: str, location: str | None = None
    ) -> None:
        self._spark, self._tables = spark, tables
        self._entries = JsonRecordStore(spark, location or f"{tables}/_prepared")

    def recall(self, name: str, sources: Sequence[Table]) -> dict[str, Any]:
        """Return the entry for the current fingerprint of ``sources``, or an empty dict on a miss."""
        if not self._entries.names():
            return {}
        file_name = self._file(name, sources)
        return self._entries.read(file_name) if file_name in self._entries else {}

    def record(
        self, name: str, sources: Sequence[Table], entry: dict[str, Any]
    ) -> None:
        """Store an entry keyed by the current fingerprint of ``sources``."""
        self._entries.publish(self._file(name, sources), entry)

    def write_buckets(
        self, df: DataFrame, sort_cols: Sequence[str], n_buckets: int
    ) -> dict[str, Any]:
        """Write ``df`` bucketed by the first sort column and return the spec for ``read_buckets``.

        Each bucket is a single file, sorted by ``sort_cols``.
        """
        name = f"buckets_{uuid.uuid4().hex}"
        writer = (
            df.repartition(n_buckets, sort_cols[0])
            .write.bucketBy(n_buckets, sort_cols[0])
            .sortBy(*sort_cols)
        )
        writer.saveAsTable(self._table_name(name), "parquet", path=self._path(name))
        schema = df.schema.toNullable().toDDL()
        return {"name": name, "schema": schema, "order": sort_cols, "n": n_buckets}

    def read_buckets(self, bucket_spec: dict[str, Any]) -> DataFrame:
        """Register and read a bucketed table. Spark only gets bucketing metadata from the catalog."""
        table_name = self._table_name(bucket_spec["name"])
        sort_cols = bucket_spec["order"]
        location = (
            self._path(bucket_spec["name"]).replace("\\", "\\\\").replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({bucket_spec['schema']}) USING parquet "
            f"CLUSTERED BY ({sort_cols[0]}) SORTED BY ({', '.join(sort_cols)}) INTO {bucket_spec['n']} BUCKETS "
            f"LOCATION '{location}'"
        )
        return self._spark.table(table_name)

    def _path(self, name: str) -> str:
        return f"{self._entries.location}/{name}"

    def _table_name(self, name: str) -> str:
        return f"factorloom_{_digest(self._path(name))}"

    def _file(self, name: str, sources: Sequence[Table]) -> str:
        return f"{name}-{_digest([self._stamp(table) for table in sources])}.json"

    def _stamp(self, table: Table) -> tuple | None:
        """Fingerprint a table by its size and part file names, which change on every Spark write.

        A single-file table uses its size and modification time instead.
        """
        path = f"{self._tables}/{table.name}.parquet"
        fs, hadoop_path = resolve_hadoop_path(self._spark, path)
        if not fs.exists(hadoop_path):
            return None
        if (status := fs.getFileStatus(hadoop_path)).isFile():
            return status.getLen(), status.getModificationTime()
        part_files = (
            self._spark.read.schema(table.source_schema).parquet(path).inputFiles()
        )
        file_names = sorted(part_file.rpartition("/")[2] for part_file in part_files)
        return fs.getContentSummary(hadoop_path).getLength(), file_names


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:24]
