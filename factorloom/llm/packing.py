"""Pack tokenized documents into as few training sequences as possible.

Pieces of equal length are interchangeable, so the bin packing plan for the whole corpus is computed
from its length histogram, at a cost that depends only on the capacity. Spark then ranks the pieces
of each length and joins them to the plan to get their positions.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.frames import StepStore, draw
from factorloom.llm.tasks import (
    Columns,
    to_binary_array,
    map_batches,
    concat_ranges,
    split_batches,
)
from factorloom.llm.tokens import ENCODE_BYTES, WORD_CACHE_SIZE, Vocabulary
from factorloom.operators.vectors import Batches, register_pickle_by_value
from factorloom.sources.scratch import create_local_dataframe, self_cleaning, stored

register_pickle_by_value(__name__)

SEQUENCE_LENGTH = 4096

_PLAN_SCHEMA = """length bigint, first_rank bigint, last_rank bigint, copies bigint,
    first_sequence bigint, first_offset bigint, dominant boolean"""


class BinPattern(NamedTuple):
    """A layout shared by ``count`` identical bins, given as runs of ``(length, copies)``."""

    runs: tuple[tuple[int, int], ...]
    count: int


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], list[BinPattern]]:
    """Return the dominant bin patterns, and the best-fit patterns for the remaining items."""
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    return _extract_dominant_bins(counts), _best_fit_decreasing(counts)


def _extract_dominant_bins(counts: np.ndarray) -> list[BinPattern]:
    """Extract bins that are part of some optimal packing (Martello and Toth, 1990).

    A bin dominates another if the other's items can be merged into groups that are each no larger
    than a distinct item of its own. Removing items only reduces the alternatives, so a dominant bin
    is repeated until its items run out. Passes continue until no dominant bin is found, and
    ``counts`` is updated in place.
    """
    dominant_bins: list[BinPattern] = []
    while True:
        previous_count = len(dominant_bins)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (other_items := _find_dominant_items(counts, length)) is not None
            ):
                runs = tuple(Counter([length, *other_items]).items())
                n_bins = min(int(counts[size]) // copies for size, copies in runs)
                for size, copies in runs:
                    counts[size] -= copies * n_bins
                dominant_bins.append(BinPattern(runs, n_bins))
        if len(dominant_bins) == previous_count:
            return dominant_bins


def _find_dominant_items(counts: np.ndarray, length: int) -> list[int] | None:
    """Return up to two items that form a dominant bin with an item of ``length``, or None."""
    free_space = len(counts) - 1 - length
    other_counts = counts[: free_space + 1].copy()
    other_counts[length : length + 1] -= 1
    if other_counts[free_space]:
        return [free_space]
    # The checks below need at most three items of each length.
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if len(candidates) < 2 or candidates[:2].sum() > free_space:
        return candidates[-1:].tolist()
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    largest = int(candidates[-1])
    pair_indices = candidates.searchsorted(free_space - candidates, "right") - 1
    smaller_indices = np.flatnonzero(pair_indices > np.arange(len(candidates)))
    if (
        candidates[smaller_indices] + candidates[pair_indices[smaller_indices]]
    ).max() <= largest:
        return [largest]
    second = int(candidates[smaller_indices[-1]])
    return [largest, second] if largest + second <= free_space else None


def _best_fit_decreasing(counts: np.ndarray) -> list[BinPattern]:
    """Pack items with best-fit decreasing, processing identical bins together."""
    capacity = len(counts) - 1
    bins: list[tuple[int, BinPattern]] = [(capacity, BinPattern((), int(counts.sum())))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            free_space, (runs, available) = bins.pop(
                bisect_left(bins, length, key=lambda entry: entry[0])
            )
            # The best-fitting bin remains the best fit until this length no longer fits in it.
            copies = min(free_space // length, remaining)
            used = min(available, remaining // copies)
            remaining -= used * copies
            insort(
                bins,
                (
                    free_space - copies * length,
                    BinPattern((*runs, (length, copies)), used),
                ),
            )
            if used < available:
                insort(bins, (free_space, BinPattern(runs, available - used)))
    return [pattern for _, pattern in bins if pattern.runs]


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    frugal: bool = False,
) -> DataFrame:
    """Tokenize each row's ``text``, splitting only documents longer than ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` within the document, its
    ``length``, and its token ``ids`` as little-endian 32-bit integers. A null or empty text produces
    only the end token. Duplicate rows and rows with a null id are encoded like any other, and extra
    columns are ignored.

    With ``frugal``, workers produce the same ids more slowly, using about 90 MB less memory each for
    cache and buffers.
    """
    divisor = 4 if frugal else 1
    get_encoder = vocabulary.on_workers(docs.sparkSession, WORD_CACHE_SIZE // divisor)

    def tokenize_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, ENCODE_BYTES // divisor):
            token_ids, bounds = get_encoder().encode(batch["text"])
            piece_counts = -(-np.diff(bounds) // capacity)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            piece_bounds = np.append(
                bounds[row_indices] + piece_indices * capacity, len(token_ids)
            )
            yield {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices,
                "start": piece_indices * capacity,
                "length": np.diff(piece_bounds),
                "ids": to_binary_array(token_ids, piece_bounds),
            }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(docs.select("doc_id", "text"), tokenize_batches, schema)


@self_cleaning
def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each (doc_id, piece, length) row a ``sequence_id`` and an ``offset``, leaving no gaps.

    Sequences proven optimal by Martello-Toth dominance are flagged ``dominant``; the rest are packed
    with best-fit decreasing. Pieces of equal length are ordered by a hash of doc_id and piece, and
    duplicate rows each get their own position. Other columns are preserved unless they share a name
    with one of the three new columns. A length that is null or outside 1 to ``capacity`` raises an
    error, and empty input returns no rows.
    """
    rows = stored(
        pieces.drop("sequence_id", "offset", "dominant").select(
            F.struct("*").alias("row"),
            "length",
            F.xxhash64("doc_id", "piece").alias("key"),
            F.monotonically_increasing_id().alias("tie_break"),
        )
    )
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = dict(rows.groupBy(length).count().collect())
    # The plan is small: at most a few patterns per length, regardless of the number of pieces.
    plan = create_local_dataframe(
        pieces.sparkSession,
        _iter_placements(*plan_bins(histogram, capacity)),
        _PLAN_SCHEMA,
    )
    steps = StepStore.sized_for(rows)
    with_sort_key = steps.with_copies_apart(rows, "key").withColumn(
        "draw", draw("key", "copy")
    )
    with_blocks = with_sort_key.withColumn("block", steps.block_of(F.col("draw")))
    order_cols = ["draw", "tie_break"]
    ranked = steps.total_before(
        with_blocks, ["length"], ["block"], order_cols, F.lit(1), "rank"
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(plan), "length")
        .filter(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .select(
            "row.*",
            (F.col("first_sequence") + F.floor(relative_rank / F.col("copies"))).alias(
                "sequence_id"
            ),
            (
                F.col("first_offset")
                + relative_rank % F.col("copies") * F.col("length")
            ).alias("offset"),
            "dominant",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _iter_placements(
    dominant_bins: list[BinPattern], best_fit_bins: list[BinPattern]
) -> Iterator[tuple]:
    """Yield a plan row for each run of each pattern, mapping a range of piece ranks to positions."""
    assigned: Counter[int] = Counter()
    sequence_id = 0
    for index, (runs, count) in enumerate([*dominant_bins, *best_fit_bins]):
        offset = 0
        for length, copies in runs:
            first_rank = assigned[length]
            assigned[length] += copies * count
            yield length, first_rank, assigned[
                length
            ] - 1, copies, sequence_id, offset, index < len(dominant_bins)
            offset += length * copies
        sequence_id += count


def _tokenize_with_default_vocabulary(docs: DataFrame, frugal: bool) -> DataFrame:
    return tokenize_into_pieces(
        docs, Vocabulary.load("word_bpe_49k.json", end_id=1), frugal=frugal
    )


def pack_documents(docs: DataFrame, frugal: bool = False) -> DataFrame:
    """Return each piece's position in the 4,096-token sequences, with a checksum of its token ids."""
    return pack(
        _tokenize_with_default_vocabulary(docs, frugal)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def build_training_sequences(docs: DataFrame, frugal: bool = False) -> DataFrame:
    """Build the sequences planned by ``pack_documents``, each with its token ids."""
    return assemble_sequences(pack(_tokenize_with_default_vocabulary(docs, frugal)))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible, splitting only oversized ones."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
