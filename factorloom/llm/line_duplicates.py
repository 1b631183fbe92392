"""Remove boilerplate lines shared by many documents, such as menus, banners and footers.

Distinct lines are counted by their 128-bit hash. The hashes are partitioned into shards of bounded
size, each stored as a ``CountTable``. Documents probe these tables instead of joining on lines.

* If the whole index fits on a worker, each worker loads it once and documents are not shuffled.
* Otherwise, the line hashes of each distinct text are shuffled to their shards. Shards are
  replicated in proportion to their load, so even a line present in every document causes no task
  skew. Results are joined back with a salted join, so duplicate texts stay spread across tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.frames import StepStore
from factorloom.llm.perfect_hash import KEY_DTYPE, CountTable
from factorloom.llm.tasks import (
    Columns,
    map_batches,
    cache_per_worker,
    split_batches,
    to_strings,
    make_text_udf,
)
from factorloom.operators.vectors import Batches, register_pickle_by_value
from factorloom.sources.files import JsonRecordStore, arrow_can_open, resolve_arrow_path
from factorloom.sources.scratch import (
    materialize_with_size,
    new_scratch_path,
    own_tables_released,
)

register_pickle_by_value(__name__)

SHARD_LINES = 1 << 19
WORKER_BYTES = 128 << 20

_SHARDS, _SUMMARY = "shards", "summary.json"
_ADDED_COLUMNS = ["n_lines", "n_dropped"]
_ROW_BYTES = 64


def hash_lines(text: str, min_chars: int) -> dict[int, bytes]:
    """Return the hash of each normalized line, keyed by line number.

    Normalization strips leading and trailing ASCII whitespace and lowercases ASCII letters.
    Lines shorter than ``min_chars`` after normalization are skipped.
    """
    lines = enumerate(line.strip() for line in text.encode().lower().split(b"\n"))
    return {
        n: xxhash.xxh3_128_digest(line)
        for n, line in lines
        if len(line.decode()) >= min_chars
    }


def _keys(hashes: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), KEY_DTYPE)


def _keys_to_columns(keys: np.ndarray) -> Columns:
    return {field: keys[field].astype(np.int64) for field in KEY_DTYPE.names}


def _keys_from_columns(table: pa.Table) -> np.ndarray:
    return (
        np.column_stack([table[field].to_numpy() for field in KEY_DTYPE.names])
        .view(KEY_DTYPE)
        .ravel()
    )


def _extract_line_keys(
    texts: pa.Array, min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of the text index, line number and key of every hashed line."""
    hashes_by_text = [hash_lines(text, min_chars) for text in to_strings(texts)]
    text_indices = np.repeat(
        np.arange(len(texts)), [len(hashes) for hashes in hashes_by_text]
    )
    line_numbers = np.array([n for hashes in hashes_by_text for n in hashes], np.int32)
    return (
        text_indices,
        line_numbers,
        _keys(key for hashes in hashes_by_text for key in hashes.values()),
    )


@dataclass(frozen=True)
class LineIndex:
    """A sharded index of each line's document frequency in a corpus, stored under ``folder``."""

    folder: str
    min_chars: int
    n_lines: int
    n_shards: int
    n_bytes: int

    @classmethod
    def build(
        cls,
        docs_df: DataFrame,
        index_dir: str,
        min_chars: int = 1,
        shard_lines: int = SHARD_LINES,
    ) -> LineIndex:
        """Build an index from the ``text`` column and write it to a new shared directory.

        Every row, including duplicates, is a document and counts once for each of its distinct
        lines. The shard count is based only on the number of lines, because each batch of texts
        probes every shard.
        """

        def count_lines(batches: Batches) -> Iterator[Columns]:
            for batch in split_batches(batches):
                counts = Counter()
                for text in to_strings(batch["text"]):
                    counts.update(set(hash_lines(text, min_chars).values()))
                yield _keys_to_columns(_keys(counts)) | {
                    "documents": list(counts.values())
                }

        def build_shard(rows: pa.Table) -> pa.Table:
            table = CountTable.build(
                _keys_from_columns(rows), rows["documents"].to_numpy()
            )
            return pa.table({"shard": rows["shard"][:1], "arrays": [table.to_bytes()]})

        spark = docs_df.sparkSession
        schema = "high bigint, low bigint, documents bigint"
        partial_counts_df = map_batches(docs_df.select("text"), count_lines, schema)
        totals_df = partial_counts_df.groupBy(*KEY_DTYPE.names).agg(
            F.sum("documents").alias("documents")
        )
        with own_tables_released(spark):
            lines_df, n_lines, _ = materialize_with_size(totals_df)
            n_shards = n_lines // shard_lines + 1
            shard_groups = lines_df.withColumn(
                "shard", F.pmod("high", F.lit(n_shards))
            ).groupBy("shard")
            shards_df = shard_groups.applyInArrow(
                build_shard, "shard bigint, arrays binary"
            )
            shards_df.write.parquet(f"{index_dir}/{_SHARDS}")
        written_df = spark.read.parquet(f"{index_dir}/{_SHARDS}")
        n_bytes = written_df.agg(F.sum(F.octet_length("arrays"))).first()[0] or 0
        summary = dict(
            min_chars=min_chars, n_lines=n_lines, n_shards=n_shards, n_bytes=n_bytes
        )
        JsonRecordStore(spark, index_dir).publish(_SUMMARY, summary)
        return cls.open(spark, index_dir)

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str) -> LineIndex:
        """Open an existing index."""
        store = JsonRecordStore(spark, index_dir)
        return cls(store.location, **store.read(_SUMMARY))

    def drop_common_lines(
        self,
        docs_df: DataFrame,
        min_documents: int = 10,
        worker_bytes: int = WORKER_BYTES,
    ) -> DataFrame:
        """Remove lines from ``text`` that occur in at least ``min_documents`` indexed documents.

        Text is split on line feeds, and the remaining lines are rejoined unchanged. Adds or
        replaces the ``n_lines`` and ``n_dropped`` columns and preserves all others; document IDs
        are not used. Null or empty text counts as one empty line and yields an empty string. Texts
        are never truncated, and each input row produces one output row, so empty input gives
        empty output.

        ``worker_bytes`` is the maximum index size a worker loads. It does not affect the result.
        """
        if min_documents < 1:
            raise ValueError("min_documents must be at least 1")
        row_struct = F.struct("*").withField("text", F.lit("")).alias("row")
        packed_df = docs_df.drop(*_ADDED_COLUMNS).select(
            row_struct, F.coalesce("text", F.lit("")).alias("text")
        )
        if self.n_bytes <= worker_bytes and arrow_can_open(self.folder):
            dropped_indices = self._probe_in_place(docs_df.sparkSession, min_documents)
            flagged_df = packed_df.withColumn("dropped", dropped_indices)
        else:
            flagged_df = self._probe_at_shards(
                packed_df.withColumn("content", _content_hash()), min_documents
            )

        lines = F.col("lines")
        dropped_indices = F.coalesce("dropped", F.array())
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
        )
        cleaned_text = F.array_join(
            F.transform(retained_indices, lambda i: lines[i]), "\n"
        )
        cleaned_df = flagged_df.withColumn("lines", F.split("text", "\n")).select(
            F.col("row").withField("text", cleaned_text).alias("row"),
            F.size(lines).cast("bigint").alias("n_lines"),
            F.size(dropped_indices).cast("bigint").alias("n_dropped"),
        )
        return cleaned_df.select("row.*", *_ADDED_COLUMNS)

    def _probe_in_place(self, spark: SparkSession, min_documents: int) -> Column:
        """Return the line numbers of common lines in ``text``, using shards cached per worker."""
        index_dir = self.folder
        min_chars = self.min_chars
        n_shards = self.n_shards

        def load_shards() -> Mapping[int, CountTable]:
            filesystem, path = resolve_arrow_path(f"{index_dir}/{_SHARDS}")
            rows = pq.read_table(path, filesystem=filesystem)
            count_tables = (
                CountTable.from_bytes(blob.as_py()) for blob in rows["arrays"]
            )
            return dict(zip(rows["shard"].to_pylist(), count_tables))

        get_shards = cache_per_worker(spark, load_shards)

        def find_common_lines(texts: pa.Array) -> pa.Array:
            text_indices, line_numbers, keys = _extract_line_keys(texts, min_chars)
            shard_ids = _keys_to_columns(keys)["high"] % n_shards
            is_common = np.zeros(len(keys), bool)
            for shard_id in get_shards().keys() & shard_ids.tolist():
                in_shard = shard_ids == shard_id
                is_common[in_shard] = (
                    get_shards()[shard_id].lookup(keys[in_shard]) >= min_documents
                )
            offsets = text_indices[is_common].searchsorted(np.arange(len(texts) + 1))
            return pa.ListArray.from_arrays(offsets, line_numbers[is_common])

        return make_text_udf(find_common_lines, "array<int>")("text")

    def _probe_at_shards(self, docs_df: DataFrame, min_documents: int) -> DataFrame:
        """Add a ``dropped`` column of common line numbers, joined on the ``content`` hash."""
        min_chars = self.min_chars

        def build_probes(batches: Batches) -> Iterator[Columns]:
            for batch in split_batches(batches):
                text_indices, line_numbers, keys = _extract_line_keys(
                    batch["text"], min_chars
                )
                yield _keys_to_columns(keys) | {
                    "content": batch["content"].take(text_indices),
                    "line": line_numbers,
                }

        def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
            counts = CountTable.from_bytes(shard["arrays"][0].as_py()).lookup(
                _keys_from_columns(probes)
            )
            return probes.filter(counts >= min_documents).select(["content", "line"])

        spark = docs_df.sparkSession
        step_store = StepStore.for_rows(spark, self.n_lines)
        lines_per_shard = self.n_lines // self.n_shards + 1
        shards_df = spark.read.parquet(f"{self.folder}/{_SHARDS}")
        texts_df = docs_df.select("text", "content")
        probes_df = step_store.store(
            map_batches(
                texts_df,
                build_probes,
                "high bigint, low bigint, content binary, line int",
            )
            .distinct()
            .withColumn("shard", F.pmod("high", F.lit(self.n_shards)))
        )
        shard_loads_df = probes_df.groupBy("shard").agg(
            F.ceil(F.count("*") / lines_per_shard).alias("copies")
        )
        replica_counts_df = step_store.lookup(
            shard_loads_df.join(shards_df, "shard", "left_semi")
        )
        probe_salt = F.pmod(F.xxhash64("content", "line"), F.col("copies")).alias(
            "copy"
        )
        shard_salts = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
        salted_probes_df = probes_df.join(replica_counts_df, "shard").select(
            *probes_df.columns, probe_salt
        )
        replicated_shards_df = shards_df.join(replica_counts_df, "shard").select(
            *shards_df.columns, shard_salts
        )
        common_lines_df = (
            salted_probes_df.groupBy("shard", "copy")
            .cogroup(replicated_shards_df.groupBy("shard", "copy"))
            .applyInArrow(probe_shard, "content binary, line int")
        )
        dropped_df = common_lines_df.groupBy("content").agg(
            F.collect_list("line").alias("dropped")
        )
        return _salted_left_join(docs_df, dropped_df, step_store)


def _salted_left_join(
    left_df: DataFrame, right_df: DataFrame, step_store: StepStore
) -> DataFrame:
    """Left join on ``content``, salting keys with more bytes than the average shuffle partition.

    The salt is derived from the partition ID, so it is deterministic across task retries.
    """
    n_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_bytes = F.sum(F.octet_length("text") + _ROW_BYTES).alias("size")
    key_sizes_df = step_store.store(left_df.groupBy("content").agg(key_bytes))
    bytes_per_partition = key_sizes_df.select(F.sum("size") / n_partitions).scalar()
    salt_counts_df = key_sizes_df.select(
        "content", F.ceil(F.col("size") / bytes_per_partition).alias("parts")
    )
    # Safe to broadcast: there are always fewer skewed keys than shuffle partitions.
    skewed_keys_df = F.broadcast(
        step_store.store(salt_counts_df.filter(F.col("parts") > 1))
    )
    n_salts = F.coalesce("parts", F.lit(1))
    salted_df, replicated_df = (
        df.join(skewed_keys_df, "content", "left").select(
            *df.columns, salt.alias("part")
        )
        for df, salt in [
            (left_df, F.spark_partition_id() % n_salts),
            (right_df, F.explode(F.sequence(F.lit(0), n_salts - 1))),
        ]
    )
    return salted_df.join(step_store.lookup(replicated_df), ["content", "part"], "left")


def _content_hash() -> Column:
    return F.unhex(F.sha2("text", 256))


def drop_repeated_lines(
    docs_df: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Index the lines of ``docs_df`` and apply ``LineIndex.drop_common_lines`` to the same rows."""
    index = LineIndex.build(
        docs_df, new_scratch_path(docs_df.sparkSession, "lines"), min_chars
    )
    return index.drop_common_lines(docs_df, min_documents)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents.

    Return each document's total and dropped line counts and the SHA-256 of its remaining text.
    """
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    cleaned_df = drop_repeated_lines(docs_df)
    return cleaned_df.select(
        "doc_id", *_ADDED_COLUMNS, F.sha2("text", 256).alias("kept_sha256")
    )
