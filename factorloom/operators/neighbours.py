"""Approximate nearest neighbour search by cosine similarity.

The search is iterative. Each pass uses locality-sensitive hashing (LSH) to assign vectors to
buckets, whose number grows with the data, compares vectors within each bucket, and then compares
every vector's close neighbours with each other. The number of passes depends on the data: an audit
sample is searched exactly as ground truth, and a group is finished once it reaches the target
recall on that sample. The search budget doubles with each pass. If a group has too few close pairs
to estimate recall, it gets a single pass, provided that missing all of them would barely lower the
overall recall. Otherwise it falls back to exact search.

All comparisons run in *tiles*: bounded sets of query vectors (flagged ``visits``) and candidate
vectors (flagged ``hosts``) processed by one task. Shuffling a vector to a tile costs as much as
thousands of comparisons, and a pass sends it to about twenty tiles. Large tiles are therefore more
efficient, and for a group of only a few tiles an all-pairs comparison shuffles the least data.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from itertools import accumulate, count, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.operators.vectors import (
    Batches,
    to_dense_matrices,
    register_pickle_by_value,
    split_batches_by_key,
)
from factorloom.sources.scratch import stored

register_pickle_by_value(__name__)

# A tile's similarity matrix is computed in chunks of at most this many rows and columns.
_CHUNK_ROWS = 1_024
_INITIAL_HASH_TABLES = 4
_MIN_AUDITED_PAIRS = 30
_NEGLIGIBLE_SHARE = 0.02
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchParams:
    """Parameters for the nearest neighbour search.

    Attributes:
        width: Vector dimension.
        k: Number of neighbours to return per vector.
        close: Minimum similarity for a true neighbour to count towards recall.
        recall: Fraction of the audit sample's close neighbours that must be found.
        audited: Audit sample size, searched exactly; at least 4 * sqrt(n) for a group of ``n``.
        bucket_rows: Target number of vectors per bucket in the first pass.
        tile_rows: Approximate maximum number of candidates per tile, and likewise of queries.
        exact_tiles: Groups that fit in this many tiles are searched exactly, without LSH passes.
    """

    width: int
    k: int = 5
    close: float = 0.3
    recall: float = 0.95
    audited: int = 1_024
    bucket_rows: int = 64
    tile_rows: int = 2_048
    exact_tiles: int = 0


class NeighbourResult(NamedTuple):
    """The neighbours found by a search and the number of similarities it computed."""

    peers: DataFrame
    comparisons: int


def nearest_neighbours(
    vectors: DataFrame, group_col: str, id_col: str, params: SearchParams
) -> NeighbourResult:
    """Find each entity's ``k`` nearest neighbours in its group, or all if there are fewer.

    ``vectors`` is a vector frame of nonzero vectors with a few groups, such as years; missing
    values count as 0. Returns ``peer_rank``, ``peer_id`` and the pair's exact ``similarity``.
    """
    normalized = stored(
        _normalize_vectors(vectors.select(group_col, id_col, "cells"), params.width)
    )
    sizes = dict(normalized.groupBy("group").count().collect())
    scorer = _TileScorer(params.k)
    pending = {
        key: n for key, n in sizes.items() if _needs_approximate_search(n, params)
    }
    small_groups = {key: n for key, n in sizes.items() if key not in pending}
    exact_pairs = scorer.compare(_all_pair_tiles(normalized, small_groups, params))
    if pending:
        sample_tiles = _audit_tiles(
            normalized.filter(F.col("group").isin(*pending)), pending, params
        )
        exact_pairs = exact_pairs.union(scorer.compare(sample_tiles))
    exact_pairs = stored(exact_pairs)
    ground_truth = exact_pairs.filter(
        _is_audited(sizes, params) & (F.col("similarity") >= params.close)
    )

    approx_pairs = exact_pairs.limit(0)
    pair_counts = (
        dict(ground_truth.groupBy("group").count().collect()) if pending else {}
    )
    undersampled = [
        key for key in pending if pair_counts.get(key, 0) < _MIN_AUDITED_PAIRS
    ]
    negligible = _find_negligible_groups(undersampled, pair_counts, sizes, params)
    fallback_groups = {key: sizes[key] for key in undersampled if key not in negligible}
    if fallback_groups:
        exact_pairs = exact_pairs.union(
            scorer.compare(_all_pair_tiles(normalized, fallback_groups, params))
        )
        pending = {key: n for key, n in pending.items() if key not in fallback_groups}
    for pass_index in count():
        if not pending:
            break
        is_pending = F.col("group").isin(*pending)
        bucket_tiles = _lsh_tiles(
            normalized.filter(is_pending), pending, pass_index, params
        )
        approx_pairs = stored(scorer.compare(bucket_tiles, approx_pairs))
        for _ in range(2):
            close_pairs = approx_pairs.filter(
                is_pending & (F.col("similarity") >= params.close)
            )
            approx_pairs = stored(
                scorer.compare(
                    _neighbourhood_tiles(normalized, close_pairs), approx_pairs
                )
            )
        recalls = _compute_recall_by_group(ground_truth, approx_pairs) | dict.fromkeys(
            negligible, 1.0
        )
        _log.info("recall after pass %d: %s", pass_index + 1, recalls)
        pending = {
            key: sizes[key] for key in pending if recalls.get(key, 1) < params.recall
        }

    top_k = _keep_top_k(exact_pairs.union(approx_pairs), params.k).withColumnsRenamed(
        {"group": group_col, "id": id_col}
    )
    peers = top_k.select(group_col, id_col, "peer_rank", "peer_id", "similarity")
    return NeighbourResult(peers, scorer.comparisons)


def _needs_approximate_search(n: int, params: SearchParams) -> bool:
    return _audit_fraction(n, params) < 1 and n > params.exact_tiles * params.tile_rows


def _find_negligible_groups(
    groups: list, pair_counts: dict, sizes: dict, params: SearchParams
) -> list:
    """Return groups whose combined upper bound on close pairs is a negligible share of the total."""
    estimated_total = sum(
        n / _audit_fraction(sizes[key], params) for key, n in pair_counts.items()
    )
    upper_bounds = {
        key: (math.sqrt(pair_counts.get(key, 0)) + 2) ** 2
        / _audit_fraction(sizes[key], params)
        for key in groups
    }
    ranked = sorted(groups, key=lambda key: (upper_bounds[key], key))
    losses = accumulate(map(upper_bounds.get, ranked))
    return [
        key
        for key, loss in zip(ranked, losses)
        if loss <= _NEGLIGIBLE_SHARE * estimated_total
    ]


def _normalize_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """L2-normalize the vectors, returning ``group``, ``id`` and the ``unit`` vector as bytes."""
    renamed = vectors.toDF("group", "id", "cells")

    def normalize(batches: Batches) -> Batches:
        for batch in batches:
            filled = np.nan_to_num(*to_dense_matrices(batch["cells"], width))
            unit_vectors = filled / np.linalg.norm(filled, axis=1, keepdims=True)
            yield batch.set_column(
                2, "unit", pa.array(map(bytes, unit_vectors), pa.binary())
            )

    return renamed.mapInArrow(
        normalize, f"{renamed.drop('cells').schema.toDDL()}, unit binary"
    )


def _decode_unit_vectors(encoded: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(encoded.to_pylist())).reshape(len(encoded), -1)


def _chunk_slices(n: int) -> list[slice]:
    return [slice(start, start + _CHUNK_ROWS) for start in range(0, n, _CHUNK_ROWS)]


def _lookup_by_group(values: dict) -> Column:
    cases = (F.when(F.col("group") == key, value) for key, value in values.items())
    return F.coalesce(*cases, F.lit(1))


def _audit_fraction(n: int, params: SearchParams) -> float:
    return min(max(params.audited, 4 * math.sqrt(n)) / n, 1.0)


def _is_audited(sizes: dict, params: SearchParams) -> Column:
    fraction = _lookup_by_group(
        {key: _audit_fraction(n, params) for key, n in sizes.items()}
    )
    return F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < fraction * float(1 << 40)


def _all_pair_tiles(vectors: DataFrame, sizes: dict, params: SearchParams) -> DataFrame:
    """Split each group in ``sizes`` into blocks, with one tile per block and per pair of blocks."""
    block_counts = {key: math.ceil(n / params.tile_rows) for key, n in sizes.items()}
    block = F.pmod(F.hash("id"), _lookup_by_group(block_counts))
    other_block = F.col("other")
    all_blocks = F.explode(
        F.sequence(F.lit(0), _lookup_by_group(block_counts) - 1)
    ).alias("other")
    replicated = vectors.filter(F.col("group").isin(list(sizes))).select(
        "*", all_blocks
    )
    tiles = replicated.select(
        *vectors.columns,
        F.xxhash64(F.least(block, other_block), F.greatest(block, other_block)).alias(
            "tile"
        ),
        (block <= other_block).alias("visits"),
        (block >= other_block).alias("hosts"),
    )
    n_tiles = sum(n * (n + 1) // 2 for n in block_counts.values())
    return tiles.repartition(max(n_tiles, 1), "group", "tile")


def _audit_tiles(vectors: DataFrame, sizes: dict, params: SearchParams) -> DataFrame:
    """Build tiles that pair each block of the audit sample with each block of its whole group."""
    tile_counts = {key: n / params.tile_rows for key, n in sizes.items()}
    n_candidate_blocks = _lookup_by_group(
        {key: math.ceil(n) for key, n in tile_counts.items()}
    )
    n_query_blocks = _lookup_by_group(
        {
            key: math.ceil(tile_counts[key] * _audit_fraction(n, params))
            for key, n in sizes.items()
        }
    )

    def replicate(df: DataFrame, n_blocks: Column, n_replicas: Column) -> DataFrame:
        replica = F.explode(F.sequence(F.lit(0), n_replicas - 1))
        return df.select(
            "*", F.pmod(F.hash("id"), n_blocks).alias("own"), replica.alias("every")
        )

    candidates = replicate(vectors, n_candidate_blocks, n_query_blocks).select(
        *vectors.columns,
        F.xxhash64("own", "every").alias("tile"),
        F.lit(False).alias("visits"),
        F.lit(True).alias("hosts"),
    )
    queries = replicate(
        vectors.filter(_is_audited(sizes, params)), n_query_blocks, n_candidate_blocks
    ).select(*vectors.columns, F.xxhash64("every", "own"), F.lit(True), F.lit(False))
    return candidates.union(queries)


def _lsh_tiles(
    vectors: DataFrame, sizes: dict, pass_index: int, params: SearchParams
) -> DataFrame:
    """Hash vectors by nearest random direction. Later passes enlarge buckets, then add tables."""
    budget = params.bucket_rows << pass_index
    bucket_rows = min(budget, params.tile_rows // 2)
    n_tables = _INITIAL_HASH_TABLES * budget // bucket_rows

    def assign_buckets(batches: Batches) -> Batches:
        for key, batch in split_batches_by_key(batches, "group"):
            unit_vectors = _decode_unit_vectors(batch["unit"])
            n_buckets = math.ceil(sizes[key] / bucket_rows)
            # For large bucket counts, concatenate several hashes, each with its own directions.
            n_hashes = max(math.ceil(math.log(n_buckets, 512)), 1)
            base = math.ceil(n_buckets ** (1 / n_hashes))
            rng = np.random.default_rng(pass_index)
            for table in range(n_tables if n_buckets > 1 else 1):
                bucket = np.full(len(batch), table)
                for directions in rng.standard_normal((n_hashes, params.width, base)):
                    bucket = bucket * base + (unit_vectors @ directions).argmax(axis=1)
                yield batch.set_column(2, "bucket", pa.array(bucket))

    assignments = vectors.mapInArrow(
        assign_buckets, f"{vectors.drop('unit').schema.toDDL()}, bucket bigint"
    )
    return _assign_to_tiles(vectors, stored(assignments), 2 * bucket_rows, pass_index)


def _neighbourhood_tiles(vectors: DataFrame, close_pairs: DataFrame) -> DataFrame:
    """Build one bucket per vector, containing it and its forward and reverse neighbours."""
    symmetric_edges = F.stack(F.lit(2), "id", "peer_id", "peer_id", "id")
    neighbours = close_pairs.select("group", symmetric_edges.alias("id", "bucket"))
    assignments = neighbours.union(close_pairs.select("group", "id", "id")).distinct()
    return _assign_to_tiles(vectors, stored(assignments), 64, 0)


def _assign_to_tiles(
    vectors: DataFrame, assignments: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Join vectors to their bucket assignments, salting buckets larger than ``max_rows``."""
    keys = ["group", "bucket"]
    oversized = assignments.groupBy(*keys).count().filter(F.col("count") > max_rows)
    salt = F.pmod(
        F.xxhash64("id", "bucket", F.lit(seed)), F.ceil(F.col("count") / max_rows)
    )
    tiles = assignments.join(oversized, keys, "left").withColumn(
        "tile", F.xxhash64("bucket", salt)
    )
    return tiles.join(vectors, ["group", "id"]).select(
        *vectors.columns,
        "tile",
        F.lit(True).alias("visits"),
        F.lit(True).alias("hosts"),
    )


class _TileScorer:
    """Scores each tile's query vectors against its candidates and counts the comparisons."""

    def __init__(self, k: int) -> None:
        self._k = k
        self.comparisons = 0

    def compare(self, tiles: DataFrame, existing: DataFrame | None = None) -> DataFrame:
        """Return each vector's top ``k`` pairs from the tiles and any ``existing`` pairs."""
        k = self._k
        counter = tiles.sparkSession.sparkContext.accumulator(0)

        def search_tile(tile: pa.Table) -> pa.Table:
            order = np.argsort(tile["id"].to_numpy())
            ids = tile["id"].to_numpy()
            unit_vectors = _decode_unit_vectors(tile["unit"])
            queries, candidates = (
                order[tile[role].to_numpy()[order]] for role in ("visits", "hosts")
            )
            query_top_k = _TopKPeers(ids[queries], k)
            candidate_top_k = _TopKPeers(ids[candidates], k)
            is_asymmetric = not np.array_equal(queries, candidates)
            for rows, cols in product(
                _chunk_slices(len(queries)), _chunk_slices(len(candidates))
            ):
                left, right = queries[rows], candidates[cols]
                scores = np.round(unit_vectors[left] @ unit_vectors[right].T, 13)
                scores[ids[left][:, None] == ids[right]] = -np.inf
                query_top_k.offer(rows, ids[right], scores)
                if is_asymmetric:
                    candidate_top_k.offer(cols, ids[left], scores.T)
            counter.add(len(queries) * len(candidates))
            pairs = pa.concat_tables([query_top_k.pairs(), candidate_top_k.pairs()])
            return pairs.add_column(0, "group", pa.repeat(tile["group"][0], len(pairs)))

        schema = f"{tiles.select('group', 'id').schema.toDDL()}, peer_id bigint, similarity double"
        pairs = stored(tiles.groupBy("group", "tile").applyInArrow(search_tile, schema))
        self.comparisons += counter.value
        return _keep_top_k(
            pairs if existing is None else pairs.union(existing), k
        ).drop("peer_rank")


class _TopKPeers:
    """Tracks the top ``k`` peers for each of ``ids``, breaking ties by insertion order."""

    def __init__(self, ids: np.ndarray, k: int) -> None:
        self._ids, self._k = ids, k
        self._peers = np.zeros((len(ids), k), dtype=np.int64)
        self._scores = np.full((len(ids), k), -np.inf)

    def offer(self, rows: slice, peer_ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the top ``k`` for ``rows`` from ``scores``, which has one column per peer ID."""
        k = self._k
        prev_peers = self._peers[rows].copy()
        merged = np.hstack([self._scores[rows], scores])
        row = np.arange(len(merged))
        for rank in range(k):
            best = merged.argmax(axis=1)
            old = prev_peers[row, np.minimum(best, k - 1)]
            new = peer_ids[np.maximum(best - k, 0)]
            self._peers[rows, rank] = np.where(best < k, old, new)
            self._scores[rows, rank], merged[row, best] = merged[row, best], -np.inf

    def pairs(self) -> pa.Table:
        valid = np.isfinite(self._scores)
        columns = [
            self._ids[np.nonzero(valid)[0]],
            self._peers[valid],
            self._scores[valid],
        ]
        return pa.table(columns, ["id", "peer_id", "similarity"])


def _keep_top_k(pairs: DataFrame, k: int) -> DataFrame:
    distinct = pairs.groupBy("group", "id", "peer_id").agg(
        F.max("similarity").alias("similarity")
    )
    window = Window.partitionBy("group", "id").orderBy(F.desc("similarity"), "peer_id")
    ranked = distinct.withColumn("peer_rank", F.row_number().over(window))
    return ranked.filter(F.col("peer_rank") <= k)


def _compute_recall_by_group(
    ground_truth: DataFrame, approx_pairs: DataFrame
) -> dict[object, float]:
    join_keys = ["group", "id", "peer_id"]
    joined = ground_truth.select(*join_keys).join(approx_pairs, join_keys, "left")
    return dict(
        joined.groupBy("group").agg(F.count("similarity") / F.count("*")).collect()
    )
