"""Exact top-k BM25 search using only sequential reads of posting lists.

The corpus is indexed in *segments* of bounded size, which keeps every posting list short. A posting
list holds the segment's documents that contain a term, sorted by descending impact score.
Spark joins the posting lists with the query terms, and each segment evaluates a block of queries
with the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2003).

The search runs in two passes. The first reads only posting list prefixes to give each query a
*floor*, a lower bound on its k-th best score. The second uses it to exit most segments early.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorloom.llm.frames import StepStore
from factorloom.llm.tasks import (
    Columns,
    to_binary_array,
    sizes_to_bounds,
    map_batches,
    concat_ranges,
    find_run_starts,
    split_batches,
    to_strings,
    make_text_udf,
)
from factorloom.operators.vectors import Batches, register_pickle_by_value
from factorloom.sources.scratch import materialize_with_size, self_cleaning, stored

register_pickle_by_value(__name__)

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEGMENT_BYTES = 1 << 24
# Sentinel term for the row that lists a segment's document ids. Real terms are never empty.
DIRECTORY_TERM = ""

_INDEX_SCHEMA = "segment bigint, term string, df int, places binary, impacts binary, doc_ids array<bigint>"
_HITS_SCHEMA = "query bigint, doc_id bigint, score bigint"
_PLACE_TYPE = np.dtype("<u2")
_IMPACT_TYPE = np.dtype("<u4")
_PLACE_BITS, _IMPACT_BITS = 16, 20
_FIRST_READ = 64
_READ_GROWTH_FACTOR = 3
# Translation table for UTF-8 bytes: lowercases ASCII letters and maps delimiters to 0.
_TERM_TRANSLATION_TABLE = bytes(
    byte * (byte > 127 or chr(byte).isalnum()) for byte in range(256)
).lower()


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring in integer arithmetic, so scores do not depend on summation order."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("expected k1_tenths >= 0 and b_percent from 0 to 100")

    def damping(self, length: int, n_documents: int, n_terms: int) -> int:
        """Return the length normalization factor for a document with ``length`` terms."""
        relative_length = self.b_percent * length * n_documents // n_terms
        return self.k1_tenths * (100 - self.b_percent + relative_length)

    @staticmethod
    def impacts(term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return each term's score contribution per unit of IDF weight, at most one million."""
        return 10**9 * term_freqs // (1000 * term_freqs + length_norms)

    @staticmethod
    def weight(df: Column, n_documents: Column) -> Column:
        """Return the IDF of a term with document frequency ``df``, scaled by 1000."""
        return F.floor(1000 * F.log((2 * n_documents + 2) / (2 * df + 1)))


class PostingLists(NamedTuple):
    """A query's posting lists, each sorted by descending score contribution (``gains``).

    List ``i`` is ``starts[i]:ends[i]`` of ``places``, the segment-local document ordinals.
    """

    starts: np.ndarray
    ends: np.ndarray
    places: np.ndarray
    gains: np.ndarray


class Answer(NamedTuple):
    """The top document ordinals, their exact scores, and the number of postings read."""

    places: np.ndarray
    scores: np.ndarray
    reads: int


def top_k_no_random_access(
    posting_lists: PostingLists, n_documents: int, k: int, floor: int = 1
) -> Answer:
    """Return the top ``k`` documents scoring at least ``floor``, breaking ties by lowest ordinal.

    A document's lower bound is the sum of its postings read so far. Its upper bound adds the next
    contribution of every list in which it has not yet appeared. Reading stops once the top ``k``
    upper bounds equal their lower bounds, at which point membership, order and scores are final.
    """
    starts, ends, ordinals, contributions = posting_lists
    lower = np.zeros(n_documents, np.int64)
    cursors = starts.copy()
    read_size = _FIRST_READ
    while True:
        sizes = np.minimum(ends - cursors, read_size)
        posting_indices = concat_ranges(cursors, sizes)
        np.add.at(lower, ordinals[posting_indices], contributions[posting_indices])
        cursors = cursors + sizes
        read_size = read_size * _READ_GROWTH_FACTOR

        has_more = cursors < ends
        next_contributions = contributions[cursors[has_more]]
        depths = (cursors - starts)[has_more]
        upper = lower + next_contributions.sum()
        np.subtract.at(
            upper,
            ordinals[concat_ranges(starts[has_more], depths)],
            np.repeat(next_contributions, depths),
        )

        threshold = np.partition(upper, -k)[-k] if n_documents > k else 0
        candidates = np.flatnonzero(upper >= max(threshold, floor))
        top_k = candidates[np.argsort(-upper[candidates], kind="stable")[:k]]
        if (lower[top_k] == upper[top_k]).all():
            return Answer(top_k, lower[top_k], int((cursors - starts).sum()))


def extract_distinct_terms(text: str | Column) -> Column:
    """Return a text's distinct terms, lowercasing A-Z and splitting on non-alphanumeric ASCII."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_distinct(
        F.regexp_extract_all(F.coalesce(lowercased, F.lit("")), F.lit(TERM_PATTERN), 0)
    )


def _tokenize_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all terms in a batch of texts, and the term count of each text.

    Tokenization matches ``extract_distinct_terms``, except that duplicates are kept.
    """
    encoded = [text.encode() for text in to_strings(texts)]
    data = np.frombuffer(
        b"\0".join([b"", *encoded, b""]).translate(_TERM_TRANSLATION_TABLE), np.uint8
    )
    is_term_byte = data != 0
    boundaries = np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1])
    text_offsets = sizes_to_bounds(np.array([len(text) + 1 for text in encoded]))
    terms = to_binary_array(
        data[is_term_byte], sizes_to_bounds(boundaries[1::2] - boundaries[::2])
    )
    return terms, np.diff(boundaries[::2].searchsorted(text_offsets))


def build_index(
    docs: DataFrame, scorer: Bm25 = Bm25(), segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build an inverted index of ``docs`` (doc_id, text), with one row per segment and term.

    Every row is treated as a document, even if its id is null or duplicated. Texts are never
    truncated. Texts that are null or have no terms are excluded from corpus statistics and never
    match. Other columns are ignored, and empty input produces an empty index.

    ``docs`` is scanned twice and not shuffled. Materialize the result to reuse it.
    """
    count_terms = make_text_udf(lambda texts: _tokenize_batch(texts)[1], "bigint")
    doc_lengths = docs.select(count_terms("text").alias("n"))
    n_documents, n_terms = doc_lengths.agg(
        F.count_if(F.col("n") > 0), F.sum("n")
    ).first()

    def index_partition(batches: Batches) -> Iterator[Columns]:
        for segment_number, segment in enumerate(
            _iter_segments(batches, segment_bytes)
        ):
            segment_id = TaskContext.get().partitionId() << 32 | segment_number
            for columns in _invert_segment(segment, scorer, n_documents, n_terms):
                n_rows = len(columns["term"])
                null_defaults = dict.fromkeys(
                    ["places", "impacts", "doc_ids"], pa.nulls(n_rows)
                )
                yield null_defaults | columns | {"segment": np.full(n_rows, segment_id)}

    return map_batches(docs.select("doc_id", "text"), index_partition, _INDEX_SCHEMA)


def _iter_segments(
    batches: Batches, segment_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group batches into segments of about ``segment_bytes`` whose ordinals fit ``_PLACE_BITS``."""
    segment, n_bytes, n_rows = [], 0, 0
    for batch in split_batches(batches, min(segment_bytes, 1 << 19)):
        if n_bytes >= segment_bytes or n_rows + len(batch) > 1 << _PLACE_BITS:
            yield segment
            segment, n_bytes, n_rows = [], 0, 0
        segment.append(batch)
        n_bytes = n_bytes + batch.nbytes
        n_rows = n_rows + len(batch)
    if segment:
        yield segment


def _invert_segment(
    segment: list[pa.RecordBatch], scorer: Bm25, n_documents: int, n_terms: int
) -> Iterator[Columns]:
    """Yield a segment's document directory and posting lists.

    Ordinals are assigned in ``doc_id`` order, so local and global tie-breaking agree.
    """
    term_arrays, doc_lengths = zip(
        *(_tokenize_batch(batch["text"]) for batch in segment)
    )
    doc_lengths = np.concatenate(doc_lengths)
    if not doc_lengths.any():
        return
    doc_ids = pa.concat_arrays([batch["doc_id"] for batch in segment])
    id_order = pc.sort_indices(doc_ids)
    directory = doc_ids.take(id_order).tolist()
    yield {
        "term": [DIRECTORY_TERM],
        "df": [np.count_nonzero(doc_lengths)],
        "doc_ids": [directory],
    }

    terms = pa.concat_arrays(term_arrays).dictionary_encode()
    term_doc_keys = terms.indices.to_numpy().astype(np.int64) << _PLACE_BITS
    term_doc_keys |= np.repeat(np.argsort(id_order).astype(_PLACE_TYPE), doc_lengths)
    term_doc_keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
    term_ids = term_doc_keys >> _PLACE_BITS
    ordinals = term_doc_keys.astype(_PLACE_TYPE)
    length_norms = np.array(
        [
            scorer.damping(n, n_documents, n_terms)
            for n in doc_lengths[id_order].tolist()
        ]
    )

    # Bit-pack the postings so that a single sort orders them by term, descending impact and ordinal.
    max_impact = (1 << _IMPACT_BITS) - 1
    postings = term_ids << _IMPACT_BITS | max_impact - scorer.impacts(
        term_freqs, length_norms[ordinals]
    )
    postings = np.sort(postings << _PLACE_BITS | ordinals)
    impacts = max_impact - (postings >> _PLACE_BITS & max_impact)
    bounds = np.append(find_run_starts(term_ids), len(term_ids))
    yield {
        "term": terms.dictionary,
        "df": np.diff(bounds),
        "places": to_binary_array(postings.astype(_PLACE_TYPE), bounds),
        "impacts": to_binary_array(impacts.astype(_IMPACT_TYPE), bounds),
    }


@self_cleaning
def top_documents(
    index: DataFrame, queries: DataFrame, k: int = 10, block_queries: int = 1024
) -> DataFrame:
    """Return the top ``k`` documents in a materialized ``index`` for each query (item_id, text).

    The result has ``item_id``, a 1-based ``rank``, ``doc_id`` and a positive ``score``. Ties are
    broken by ascending id, nulls last. Duplicate query terms count once. A query returns no rows
    if its text is null, empty or unmatched, or if the index is empty. Each query row is evaluated
    independently, even if its id is null or duplicated. Other columns are ignored.

    Each task holds one segment's posting lists for about ``block_queries`` queries in memory.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_with_ids = queries.select(
        "item_id",
        extract_distinct_terms("text").alias("terms"),
        F.monotonically_increasing_id().alias("query"),
    )
    stored_queries, n_queries, _ = materialize_with_size(queries_with_ids)
    steps = StepStore.for_rows(queries.sparkSession, n_queries, block_queries)
    query_terms = stored_queries.select(
        "query",
        F.pmod(F.xxhash64("query"), F.lit(n_queries // block_queries + 1)).alias(
            "block"
        ),
        F.explode(F.array_append("terms", DIRECTORY_TERM)).alias("term"),
    )
    doc_freqs = steps.store(
        index.join(steps.lookup(query_terms.select("term").distinct()), "term")
        .groupBy("term")
        .agg(F.sum("df").alias("df"))
    )
    n_documents = (
        doc_freqs.filter(F.col("term") == DIRECTORY_TERM).select("df").scalar()
    )
    idf_weights = doc_freqs.select(
        "term", Bm25.weight(F.col("df"), n_documents).alias("weight")
    )

    def search(posting_lists: DataFrame, terms_with_floors: DataFrame) -> DataFrame:
        queries_agg = F.collect_list(F.struct("query", "floor")).alias("askers")
        queries_by_term = (
            terms_with_floors.groupBy("term", "block")
            .agg(queries_agg)
            .join(idf_weights, "term")
        )
        hits = (
            posting_lists.join(steps.lookup(queries_by_term), "term")
            .groupBy("segment", "block")
            .applyInArrow(lambda table: _search_segment(table, k), _HITS_SCHEMA)
        )
        rank_window = Window.partitionBy("query").orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )

    posting_prefixes = index.withColumns(
        {
            "places": F.substring("places", 1, _FIRST_READ * _PLACE_TYPE.itemsize),
            "impacts": F.substring("impacts", 1, _FIRST_READ * _IMPACT_TYPE.itemsize),
        }
    )
    kth_hits = search(
        posting_prefixes, query_terms.withColumn("floor", F.lit(1))
    ).filter(F.col("rank") == k)
    score_floors = steps.lookup(kth_hits.select("query", F.col("score").alias("floor")))
    top_hits = search(
        index,
        query_terms.join(score_floors, "query", "left").fillna(1, subset=["floor"]),
    )
    return top_hits.join(stored_queries, "query").select(
        "item_id", "rank", "doc_id", "score"
    )


def _search_segment(table: pa.Table, k: int) -> pa.Table:
    """Return one segment's top ``k`` documents for each query in a block."""
    doc_ids = table["doc_ids"].drop_null()[0].values
    table = table.filter(table["doc_ids"].is_null())
    packed_ordinals = table["places"].to_pylist()
    sizes = np.array(
        [len(packed) // _PLACE_TYPE.itemsize for packed in packed_ordinals], np.int64
    )
    ordinals = np.frombuffer(b"".join(packed_ordinals), _PLACE_TYPE).astype(np.intp)
    impacts = np.frombuffer(b"".join(table["impacts"].to_pylist()), _IMPACT_TYPE)
    contributions = impacts * np.repeat(table["weight"].to_numpy(), sizes)
    bounds = sizes_to_bounds(sizes)

    list_indices_by_query: dict[tuple[int, int], list[int]] = {}
    for list_index, term_queries in enumerate(table["askers"].to_pylist()):
        for query in term_queries:
            list_indices_by_query.setdefault(
                (query["query"], query["floor"]), []
            ).append(list_index)
    hits = []
    for (query_id, floor), list_indices in list_indices_by_query.items():
        posting_lists = PostingLists(
            bounds[list_indices], bounds[1:][list_indices], ordinals, contributions
        )
        top_k = top_k_no_random_access(posting_lists, len(doc_ids), k, floor)
        hits += [(query_id, *hit) for hit in zip(top_k.places, top_k.scores)]
    query_ids, hit_ordinals, scores = np.array(hits, np.int64).reshape(-1, 3).T
    return pa.table(
        {"query": query_ids, "doc_id": doc_ids.take(hit_ordinals), "score": scores}
    )


@self_cleaning
def benchmark_search_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Index all documents and return the top ten matches for each benchmark item."""
    index = stored(build_index(spark.read.parquet(f"{folder}/documents.parquet")))
    return top_documents(index, spark.read.parquet(f"{folder}/benchmark.parquet"))
