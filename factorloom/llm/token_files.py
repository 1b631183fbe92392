"""Write a corpus to binary token files in doc_id order, and read it back.

Token ids are split into fixed-size blocks. Each block is transposed into byte planes, least
significant byte first, and each plane is compressed as a Zstandard frame with a checksum.
High-order planes compress well, and all-zero planes take no space. The file layout is::

    frames       the planes of block 0, then those of block 1, ...
    chunk index  for each block, the sizes of its four frames
    documents    for each document, its id and token count
    trailer      block size, number of blocks, number of documents, magic bytes

All numbers are little-endian. Reading a token range only accesses the blocks that contain it.

Each task attempt writes uniquely named files. The manifest lists only those from successful
attempts and is committed last, so failed or speculative tasks cannot corrupt the output.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.frames import StepStore
from factorloom.llm.tasks import (
    Columns,
    to_binary_array,
    sizes_to_bounds,
    map_batches,
    runs,
    split_batches,
)
from factorloom.llm.tokens import ENCODE_BYTES, ID_DTYPE, Vocabulary
from factorloom.operators.vectors import Batches, register_pickle_by_value
from factorloom.sources.files import JsonRecordStore, resolve_arrow_path
from factorloom.sources.scratch import new_scratch_path, stored

register_pickle_by_value(__name__)

_MAGIC = b"IDPLANE1"
_TRAILER_FORMAT = "<QQQ8s"
_N_BYTE_PLANES = ID_DTYPE.itemsize
_FRAME_SIZE_DTYPE = np.dtype("<u4")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")]
)

MANIFEST = "manifest"

_FILES_SCHEMA = """task int, part int, file string, n_documents bigint, n_tokens bigint,
    first_doc_id bigint, last_doc_id bigint"""
_DOCUMENTS_PER_FILE = 1 << 20
_IDS_PER_READ = 1 << 20


class BytePlaneWriter:
    """Streaming token file writer that buffers less than one block of token ids between appends."""

    def __init__(self, stream: pa.NativeFile, block_ids: int, level: int) -> None:
        self._stream, self._block_ids = stream, block_ids
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = np.empty(0, ID_DTYPE)
        self._frame_sizes: list[int] = []
        self._documents: list[bytes] = []
        self.n_documents = self.n_tokens = 0

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Append documents, where document ``i`` is ``token_ids[bounds[i]:bounds[i + 1]]``."""
        fields = [doc_ids.fill_null(0), doc_ids.is_null(), np.diff(bounds)]
        self._documents.append(
            np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE).tobytes()
        )
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the indexes and trailer."""
        if len(self._pending):
            self._write_block()
        n_blocks = len(self._frame_sizes) // _N_BYTE_PLANES
        self._stream.write(np.array(self._frame_sizes, _FRAME_SIZE_DTYPE).tobytes())
        self._stream.write(b"".join(self._documents))
        self._stream.write(
            struct.pack(
                _TRAILER_FORMAT, self._block_ids, n_blocks, self.n_documents, _MAGIC
            )
        )

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._block_ids])
        for plane in block.view(np.uint8).reshape(-1, _N_BYTE_PLANES).T.copy():
            frame = self._compressor.compress(plane) if plane.max() else b""
            self._stream.write(frame)
            self._frame_sizes.append(len(frame))


class BytePlaneReader:
    """Random-access token file reader. Document ``i`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = file.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = file.read_at(struct.calcsize(_TRAILER_FORMAT), max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        self._block_ids, n_blocks, n_documents, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )

        index_bytes = n_blocks * _N_BYTE_PLANES * _FRAME_SIZE_DTYPE.itemsize
        footer_bytes = index_bytes + n_documents * _DOCUMENT_DTYPE.itemsize
        footer = file.read_at(footer_bytes, trailer_offset - footer_bytes)
        self._frames = sizes_to_bounds(
            np.frombuffer(footer[:index_bytes], _FRAME_SIZE_DTYPE)
        )
        documents = np.frombuffer(footer[index_bytes:], _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
        )
        self.bounds = sizes_to_bounds(documents["n_tokens"])

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the range ``[start, end)``, relative to this file."""
        start_block = start // self._block_ids
        end_block = -(-end // self._block_ids)
        frame_offsets = self._frames[
            start_block * _N_BYTE_PLANES : end_block * _N_BYTE_PLANES + 1
        ]
        data = self._file.read_at(
            frame_offsets[-1] - frame_offsets[0], frame_offsets[0]
        )
        frame_offsets = frame_offsets - frame_offsets[0]
        blocks = np.zeros(
            (end_block - start_block, self._block_ids, _N_BYTE_PLANES), np.uint8
        )
        for i in np.flatnonzero(np.diff(frame_offsets)):
            plane = self._decompressor.decompress(
                data[frame_offsets[i] : frame_offsets[i + 1]]
            )
            blocks[i // _N_BYTE_PLANES, : len(plane), i % _N_BYTE_PLANES] = (
                np.frombuffer(plane, np.uint8)
            )
        base_offset = start_block * self._block_ids
        return blocks.reshape(-1).view(ID_DTYPE)[
            start - base_offset : end - base_offset
        ]


def write_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    block_ids: int = 1 << 16,
    file_ids: int = 1 << 28,
    level: int = 1,
) -> DataFrame:
    """Tokenize each row's ``text``, write token files under ``folder``, and return the manifest.

    ``folder`` must be a shared path or URI accessible to both Spark and Arrow, with no existing
    manifest. Files roll over shortly after ``file_ids`` tokens, and documents never span files.
    Null or empty text is encoded as just the end token. Null document ids sort first, and rows with
    duplicate ids are all written, ordered by text. Other columns are ignored. Empty input produces
    an empty manifest.
    """
    spark = docs.sparkSession
    if MANIFEST in JsonRecordStore(spark, folder):
        raise FileExistsError(f"{folder} already holds token files")
    get_encoder = vocabulary.on_workers(spark)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        filesystem, root = resolve_arrow_path(folder)
        partition_id = TaskContext.get().partitionId()
        part_numbers = count()
        remaining_batches = iter(split_batches(batches, min(ENCODE_BYTES, file_ids)))
        for part_number, first_batch in zip(part_numbers, remaining_batches):
            file_name, doc_id_bounds = (
                f"{partition_id:06d}-{part_number:04d}-{uuid.uuid4().hex}.planes",
                [],
            )
            filesystem.create_dir(root)
            with filesystem.open_output_stream(f"{root}/{file_name}") as stream:
                writer = BytePlaneWriter(stream, block_ids, level)
                for batch in chain([first_batch], remaining_batches):
                    writer.append(batch["doc_id"], *get_encoder().encode(batch["text"]))
                    doc_id_bounds += pc.min_max(batch["doc_id"]).as_py().values()
                    if (
                        writer.n_tokens >= file_ids
                        or writer.n_documents >= _DOCUMENTS_PER_FILE
                    ):
                        break
                writer.finish()
            yield {
                "task": [partition_id],
                "part": [part_number],
                "file": [file_name],
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
                "first_doc_id": [
                    next(
                        (doc_id for doc_id in doc_id_bounds if doc_id is not None), None
                    )
                ],
                "last_doc_id": doc_id_bounds[-1:],
            }

    partitioned_docs = docs.select("doc_id", "text").repartitionByRange("doc_id")
    written_files = stored(
        map_batches(
            partitioned_docs.sortWithinPartitions("doc_id", "text"),
            write_partition,
            _FILES_SCHEMA,
        )
    )
    steps = StepStore.sized_for(written_files)
    manifest = steps.total_before(
        written_files, [], ["task"], ["part"], F.col("n_tokens"), "start"
    )
    manifest.drop("task", "part").coalesce(steps.tasks).write.parquet(
        f"{folder}/{MANIFEST}"
    )
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    Token ids are little-endian 32-bit integers. A truncated file or corrupt plane raises an error.
    """

    def read_partition(batches: Batches) -> Iterator[Columns]:
        filesystem, root = resolve_arrow_path(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{root}/{entry['file']}") as file:
                reader = BytePlaneReader(file)
                for doc_slice in runs(np.diff(reader.bounds), _IDS_PER_READ):
                    bounds = reader.bounds[doc_slice.start : doc_slice.stop + 1]
                    yield {
                        "doc_id": reader.doc_ids[doc_slice],
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary_array(
                            reader.read(bounds[0], bounds[-1]), bounds - bounds[0]
                        ),
                    }

    manifest = spark.read.parquet(f"{folder}/{MANIFEST}").select("file", "start")
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "start"
    )
    return map_batches(
        partitioned_manifest,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def token_file_contents(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and read back token files, returning each document's metadata and token checksum."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    output = output or new_scratch_path(spark, "tokens")
    write_tokens(docs, Vocabulary.load("byte_bpe_50k.json", end_id=0), output)
    return (
        read_tokens(spark, output).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
