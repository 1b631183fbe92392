"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

The trees follow Beygelzimer, Kakade and Langford (2006), simplified to enforce separation between
siblings only. They index unit vectors, where cosine similarity ``t`` is distance ``sqrt(2 - 2t)``.

The top-level centres are selected by farthest-first traversal of a bounded sample. Each vector is
assigned to its nearest centre, oversized cells are split into blocks, and a subtree is built per
block. Block pairs are pruned using their cells' covering radii. The remaining pairs are grouped
into tiles, so a block is shuffled once for many comparisons. Tasks emit link counts and local
components rather than individual vector pairs.

The result is exact regardless of the sample. The cost depends on the data's intrinsic dimension:
pruning removes nearly all pairs for clustered vectors, but few for vectors spread uniformly over
dozens of dimensions, where the work approaches a blocked all-pairs comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorloom.llm.frames import StepStore, connected_components, draw
from factorloom.llm.tasks import (
    Columns,
    sizes_to_bounds,
    map_batches,
    cache_per_worker,
    concat_ranges,
    iter_sorted_groups,
)
from factorloom.operators.vectors import (
    Batches,
    register_pickle_by_value,
    split_batches_by_key,
)
from factorloom.sources.scratch import self_cleaning, stored

register_pickle_by_value(__name__)

# A node covers ``size`` consecutive points starting at ``first``, which is its centre.
NODE_DTYPE = np.dtype(
    [
        ("first", "<i4"),
        ("size", "<i4"),
        ("child", "<i4"),
        ("children", "<i4"),
        ("radius", "<f8"),
    ]
)
# Distances are derived from cosines, which loses half of the significant digits near zero.
TOLERANCE = 1e-6

_MIN_RADIUS = 2.0**-6
_TILE_CELLS = 1 << 20

_BLOCKS_SCHEMA = """cell bigint, block bigint, dim int,
    ids binary, weights binary, vectors binary, nodes binary"""
_SAMPLE_PER_CELL = 8
_BLOCKS_PER_GROUP = 16
# A cell id encodes the vector dimension in its high bits.
_CELL_BITS = 32


class CoverTree(NamedTuple):
    """A cover tree: the original and unit vectors in tree order, and the nodes, root first."""

    vectors: np.ndarray
    units: np.ndarray
    nodes: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, nodes: np.ndarray) -> CoverTree:
        """Create a tree from vectors already in the order returned by ``build_tree``."""
        return cls(vectors, normalize_vectors(vectors), nodes)

    def points(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated indices of all points under the given nodes."""
        return concat_ranges(self.nodes["first"][nodes], self.nodes["size"][nodes])

    def descend(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes' children and each child's parent index. A leaf is its own child."""
        counts = self.nodes["children"][nodes]
        return concat_ranges(self.nodes["child"][nodes], counts), np.repeat(
            np.arange(len(nodes)), counts
        )


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to double and scale by a power of two, which is exact and keeps squares in range."""
    return np.ldexp(
        vectors.astype(float), -np.frexp(np.abs(vectors).max(axis=1))[1][:, None]
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, nonzero vectors."""
    scaled = _rescale(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine_to_euclidean(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_tree(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a cover tree and return its point order and nodes. Each level halves the radius."""
    order = np.arange(len(unit_vectors))
    spans = [(0, len(unit_vectors))]
    nodes = []
    for node_idx, (start, size) in enumerate(spans):
        if size == 1:
            nodes.append((start, 1, node_idx, 1, 0.0))
            continue
        members = order[start : start + size]
        radius = float(
            cosine_to_euclidean(
                (unit_vectors[members] @ unit_vectors[members[0]]).min()
            )
        )
        if radius <= _MIN_RADIUS:
            centres = np.arange(size)
        else:
            centres = _build_epsilon_net(
                unit_vectors[members],
                2.0 ** math.ceil(math.log2(radius - TOLERANCE) - 1),
            )
        members[:] = members[np.argsort(centres, kind="stable")]
        sizes = np.unique(centres, return_counts=True)[1]
        nodes.append((start, size, len(spans), len(sizes), radius))
        spans += zip((start + np.cumsum(sizes) - sizes).tolist(), sizes.tolist())
    return order, np.array(nodes, NODE_DTYPE)


def _build_epsilon_net(unit_vectors: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre within ``radius``; centres are more than ``radius`` apart."""
    centres = np.full(len(unit_vectors), -1)
    while len(unassigned := np.flatnonzero(centres < 0)):
        within_radius = (
            unit_vectors[unassigned[:128]] @ unit_vectors[unassigned].T
            >= 1 - radius**2 / 2
        )
        for point, row in zip(unassigned.tolist(), within_radius):
            if centres[point] < 0:
                covered = unassigned[row]
                centres[covered[centres[covered] < 0]] = point
    return centres


def find_linked_node_pairs(
    a: CoverTree, b: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of node pairs that cover each point pair meeting the threshold exactly once.

    Uses dual-tree traversal. A node pair is pruned if its lower distance bound is too large, and
    emitted without further descent if its upper distance bound is small enough.
    """
    max_distance = cosine_to_euclidean(threshold)
    root = np.zeros(1, int)
    stack = [((root, root), (root, root), np.ones((1, 1), bool))]
    while stack:
        (nodes_a, rows), (nodes_b, columns), parent_mask = stack.pop()
        centres_b = b.units[b.nodes["first"][nodes_b]]
        tile_size = max(_TILE_CELLS // len(nodes_b), 1)
        # With s = max_distance + both radii, "distance <= s" is "cosine + s * s / 2 >= 1". Adding two
        # coordinates lets one matrix product compute the left side for all pairs. Single precision
        # is sufficient because pairs within the error margin remain candidates down to the leaves.
        search_radii_b = b.nodes["radius"][nodes_b] + max_distance + TOLERANCE
        augmented_b = (
            np.column_stack([centres_b, search_radii_b, search_radii_b**2 / 2])
            .astype(np.float32)
            .T
        )
        margin = TOLERANCE * len(augmented_b)
        for start in range(0, len(nodes_a), tile_size):
            tile = nodes_a[start : start + tile_size]
            centres_a = a.units[a.nodes["first"][tile]]
            radii_a = a.nodes["radius"][tile]
            augmented_a = np.column_stack(
                [centres_a, radii_a, np.ones(len(tile))]
            ).astype(np.float32)
            bounds = (1 - radii_a**2 / 2 - margin).astype(np.float32)
            products = augmented_a @ augmented_b
            i, j = np.divmod(np.flatnonzero(products >= bounds[:, None]), len(nodes_b))
            is_candidate = parent_mask[rows[start + i], columns[j]]
            i, j = i[is_candidate], j[is_candidate]

            cosines = (
                products[i, j]
                - (radii_a[i] + search_radii_b[j] / 2) * search_radii_b[j]
            )
            left, right = tile[i], nodes_b[j]
            both_leaves = (a.nodes["size"][left] == 1) & (b.nodes["size"][right] == 1)
            upper_bounds = (
                cosine_to_euclidean(cosines - margin)
                + radii_a[i]
                + b.nodes["radius"][right]
            )
            is_linked = upper_bounds <= max_distance - TOLERANCE
            borderline = np.flatnonzero(both_leaves & ~is_linked)
            is_linked[borderline] = (
                _compute_leaf_cosines(a, b, left[borderline], right[borderline])
                >= threshold
            )
            if is_linked.any():
                yield left[is_linked], right[is_linked]

            # Left leaves pair only with the few internal nodes, so expand them in a smaller matrix.
            is_internal = a.nodes["size"][left] > 1
            for mask in (
                ~is_linked & is_internal,
                ~is_linked & ~is_internal & ~both_leaves,
            ):
                if mask.any():
                    stack.append(_expand_node_pairs(a, b, left[mask], right[mask]))


def _compute_leaf_cosines(
    a: CoverTree, b: CoverTree, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute cosines from the original vectors for leaf pairs sensitive to rounding error."""
    x = _rescale(a.vectors[a.nodes["first"][left]])
    y = _rescale(b.vectors[b.nodes["first"][right]])
    return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))


def _expand_node_pairs(
    a: CoverTree, b: CoverTree, left: np.ndarray, right: np.ndarray
) -> tuple:
    """Return the children of both sides and a boolean matrix marking the given parent pairs."""
    rows, i = np.unique(left, return_inverse=True)
    columns, j = np.unique(right, return_inverse=True)
    parent_mask = np.zeros((len(rows), len(columns)), bool)
    parent_mask[i, j] = True
    return a.descend(rows), b.descend(columns), parent_mask


@self_cleaning
def duplicate_components(
    embeddings: DataFrame,
    threshold: float = 0.9,
    block_size: int = 4096,
    sample_size: int = 65_536,
) -> DataFrame:
    """Group vectors (vec_id, embedding) into connected components of near duplicates.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``.
    Returns one row per ``vec_id`` with ``n_links`` (links to other vectors), ``component_id`` (the
    smallest id in its component) and ``kept`` (true for that smallest id). Vectors that are null,
    empty or zero, or contain a null or non-finite value, have no links, nor do rows with a null id.
    Vectors of different dimensions are never linked. Rows are deduplicated by id, keeping the
    smallest valid vector. Other columns are ignored, and empty input returns no rows.

    A task holds roughly 32 blocks of about ``block_size`` distinct vectors. At most ``sample_size``
    vectors are used to select the centres.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        is_finite & F.exists("embedding", lambda x: x != 0) & F.isnotnull("vec_id")
    )
    digest = F.struct(
        F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")
    )
    vectors = stored(
        embeddings.groupBy("vec_id")
        .agg(F.min(F.when(is_valid, F.col("embedding"))).alias("vector"))
        .withColumn("digest", F.when(F.isnotnull("vector"), digest))
    )
    step_store = StepStore.sized_for(vectors, block_size)
    distinct_vectors = step_store.store(
        vectors.dropna()
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("weight"),
            F.first("vector").alias("vector"),
        )
        .withColumn("dim", F.size("vector"))
    )
    centres = _select_centres(distinct_vectors, block_size, sample_size)
    assigned_vectors = step_store.store(
        _assign_cells(distinct_vectors.drop("digest"), centres)
    )
    cell_aggs = F.count("*").alias("size"), F.max("gap").alias("radius")
    cells = step_store.store(assigned_vectors.groupBy("cell").agg(*cell_aggs))
    blocks = step_store.store(_build_block_trees(assigned_vectors, cells, block_size))
    pairs = step_store.store(
        _block_pairs(blocks, _find_candidate_cell_pairs(cells, centres, threshold))
    )
    matches = _traverse_block_pairs(blocks, pairs, threshold)

    link_counts = matches.groupBy("node").agg((F.sum("linked") - 1).alias("n_links"))
    roots = connected_components(
        step_store.store(matches.select("node", "other").distinct())
    )
    linked_nodes = distinct_vectors.select("digest", "node").join(
        link_counts.filter(F.col("n_links") > 0), "node"
    )
    component_lookup = step_store.lookup(linked_nodes.join(roots, "node", "left"))
    component_id = F.coalesce("root", "node", "vec_id")
    return vectors.join(component_lookup, "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _select_centres(
    distinct_vectors: DataFrame, block_size: int, sample_size: int
) -> dict[int, np.ndarray]:
    """Select about one centre per block for each vector dimension in the sample."""
    num_vectors = distinct_vectors.count()
    target_size = min(_SAMPLE_PER_CELL * -(-num_vectors // block_size), sample_size)
    sample_df = (
        distinct_vectors.filter(draw("node") * num_vectors < 2 * target_size)
        .orderBy(draw("node"))
        .limit(target_size)
    )
    sample = sample_df.select("dim", "vector").toArrow().combine_chunks()
    centres = {}
    for dim, batch in split_batches_by_key(sample.to_batches(), "dim"):
        unit_vectors = normalize_vectors(_to_matrix(batch["vector"]))
        selected = []
        max_cosines = np.full(len(unit_vectors), -np.inf)
        for _ in range(-(-len(unit_vectors) // _SAMPLE_PER_CELL)):
            selected.append(max_cosines.argmin())
            max_cosines = np.maximum(
                max_cosines, unit_vectors @ unit_vectors[selected[-1]]
            )
        centres[dim] = unit_vectors[selected]
    return centres


def _get_centres_for_dim(centres: dict[int, np.ndarray], dim: int) -> np.ndarray:
    """Return the centres for ``dim``, or a single default centre if it was not sampled."""
    return centres.get(dim, np.eye(1, dim))


def _assign_cells(
    distinct_vectors: DataFrame, centres: dict[int, np.ndarray]
) -> DataFrame:
    """Add each vector's nearest ``cell`` and ``gap``, its distance to that cell's centre."""
    get_centres = cache_per_worker(distinct_vectors.sparkSession, lambda: centres)

    def assign_batches(batches: Batches) -> Iterator[Columns]:
        for dim, dim_batch in split_batches_by_key(batches, "dim"):
            for batch in (
                dim_batch[start : start + 512]
                for start in range(0, len(dim_batch), 512)
            ):
                cosines = (
                    normalize_vectors(_to_matrix(batch["vector"]))
                    @ _get_centres_for_dim(get_centres(), dim).T
                )
                yield dict(zip(batch.schema.names, batch.columns)) | {
                    "cell": (dim << _CELL_BITS) + cosines.argmax(axis=1),
                    "gap": cosine_to_euclidean(cosines.max(axis=1)),
                }

    return map_batches(
        distinct_vectors,
        assign_batches,
        f"{distinct_vectors.schema.toDDL()}, cell bigint, gap double",
    )


def _find_candidate_cell_pairs(
    cells: DataFrame, centres: dict[int, np.ndarray], threshold: float
) -> DataFrame:
    """Return the ordered pairs of cells that may contain linked vectors."""
    radii: dict[int, np.ndarray] = {}
    for cell, radius in cells.select("cell", "radius").collect():
        dim, cell_idx = divmod(cell, 1 << _CELL_BITS)
        if dim not in radii:
            radii[dim] = np.full(len(_get_centres_for_dim(centres, dim)), -np.inf)
        radii[dim][cell_idx] = radius
    get_centres_and_radii = cache_per_worker(
        cells.sparkSession, lambda: (centres, radii)
    )

    def find_neighbours(batches: Batches) -> Iterator[Columns]:
        all_centres, all_radii = get_centres_and_radii()
        for cell in (cell for batch in batches for cell in batch["cell"].to_pylist()):
            dim, cell_idx = divmod(cell, 1 << _CELL_BITS)
            dim_centres = _get_centres_for_dim(all_centres, dim)
            dim_radii = all_radii[dim]
            lower_bounds = (
                cosine_to_euclidean(dim_centres @ dim_centres[cell_idx])
                - dim_radii
                - dim_radii[cell_idx]
            )
            neighbours = np.flatnonzero(
                lower_bounds <= cosine_to_euclidean(threshold) + TOLERANCE
            )
            yield {
                "cell": np.full(len(neighbours), cell),
                "other_cell": cell - cell_idx + neighbours,
            }

    return map_batches(
        cells.select("cell"), find_neighbours, "cell bigint, other_cell bigint"
    )


def _build_block_trees(
    assigned_vectors: DataFrame, cells: DataFrame, block_size: int
) -> DataFrame:
    """Split cells into blocks and return one row per block, with its points in tree order."""

    def build_block_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by([("gap", "ascending"), ("node", "ascending")])
        vectors = _to_matrix(block["vector"].combine_chunks())
        vectors = vectors.astype(np.promote_types(vectors.dtype, np.float32))
        order, nodes = build_tree(normalize_vectors(vectors))
        arrays = {
            "ids": block["node"].to_numpy().astype(np.int64)[order],
            "weights": block["weight"].to_numpy()[order],
            "vectors": vectors[order],
            "nodes": nodes,
        }
        keys = {name: block[name][:1] for name in ("cell", "block", "dim")}
        return pa.table(
            keys | {name: [array.tobytes()] for name, array in arrays.items()}
        )

    # The unpartitioned window is safe because the sample size bounds the number of cells.
    num_blocks = F.ceil(F.col("size") / block_size)
    cell_offsets = cells.withColumn(
        "first", F.sum(num_blocks).over(Window.orderBy("cell")) - num_blocks
    )
    block_id = F.col("first") + F.pmod(F.xxhash64("node"), num_blocks)
    blocked_vectors = assigned_vectors.join(
        F.broadcast(cell_offsets), "cell"
    ).withColumn("block", block_id)
    return blocked_vectors.groupBy("block").applyInArrow(
        build_block_tree, _BLOCKS_SCHEMA
    )


def _block_pairs(blocks: DataFrame, touching: DataFrame) -> DataFrame:
    """Expand the candidate cell pairs in ``touching`` into unique block pairs."""
    cell_blocks = blocks.select("cell", "block")
    # Orient each pair by id parity to balance the number of partners per block.
    block = F.col("block")
    other_block = F.col("other_block")
    is_canonical = (block < other_block) == (
        block.bitwiseXOR(other_block).bitwiseAND(1) == 1
    )
    return (
        touching.join(cell_blocks, "cell")
        .join(cell_blocks.toDF("other_cell", "other_block"), "other_cell")
        .filter(is_canonical)
        .select("block", "other_block")
    )


def _traverse_block_pairs(
    blocks: DataFrame, pairs: DataFrame, threshold: float
) -> DataFrame:
    """Return each vector's link count (``linked``) and local component (``other``) per block pair.

    Blocks are assigned to groups round-robin, and a tile is a pair of groups. There are enough
    tiles to use every core.
    """

    def traverse_tiles(batches: Batches) -> Iterator[Columns]:
        for tile in iter_sorted_groups(batches, "tile"):
            blocks_by_id = {block["block"]: block for block in tile.to_pylist()}
            for left_block in blocks_by_id.values():
                yield from (
                    _join_blocks(left_block, blocks_by_id[right_id], threshold)
                    for right_id in left_block["partners"]
                )

    num_cores = blocks.sparkSession.sparkContext.defaultParallelism
    num_groups = max(
        -(-blocks.count() // _BLOCKS_PER_GROUP), math.isqrt(2 * num_cores) + 1
    )
    group_ids = [F.pmod(name, F.lit(num_groups)) for name in ("block", "other_block")]
    low = F.least(*group_ids)
    high = F.greatest(*group_ids)
    tiled_pairs = pairs.withColumn("tile", F.shiftright(high * (high + 1), 1) + low)
    tile_blocks = tiled_pairs.select("tile", "block", "other_block").union(
        tiled_pairs.select("tile", "other_block", F.lit(None))
    )
    tile_blocks = tile_blocks.groupBy("tile", "block").agg(
        F.collect_list("other_block").alias("partners")
    )
    step_store = StepStore.sized_for(pairs, _BLOCKS_PER_GROUP**2)
    partition_id = (F.col("tile") % (2 * step_store.tasks)).cast("int")
    tiles = blocks.join(step_store.lookup(tile_blocks), "block").repartitionById(
        2 * step_store.tasks, partition_id
    )
    schema = "node bigint, linked bigint, other bigint"
    return stored(
        map_batches(tiles.sortWithinPartitions("tile"), traverse_tiles, schema)
    )


def _join_blocks(left_block: dict, right_block: dict, threshold: float) -> Columns:
    ids = np.frombuffer(left_block["ids"] + right_block["ids"], np.int64)
    weights = np.frombuffer(left_block["weights"] + right_block["weights"], np.int64)
    a, b = _load(left_block), _load(right_block)
    offsets = (0, len(a.units))
    cumulative_weights = sizes_to_bounds(weights)
    count_deltas = np.zeros(len(ids) + 1, np.int64)
    labels = np.arange(len(ids))
    for node_pairs in find_linked_node_pairs(a, b, threshold):
        spans = [tree.nodes[nodes] for tree, nodes in zip((a, b), node_pairs)]
        starts = [span["first"] + offset for span, offset in zip(spans, offsets)]
        ends = [start + span["size"] for span, start in zip(spans, starts)]
        for side, other_side in (0, 1), (1, 0):
            added_links = (
                cumulative_weights[ends[other_side]]
                - cumulative_weights[starts[other_side]]
            )
            np.add.at(count_deltas, starts[side], added_links)
            np.subtract.at(count_deltas, ends[side], added_links)
        _union_sets(labels, *starts)
        for tree, nodes, offset in zip((a, b), node_pairs, offsets):
            internal_nodes = np.unique(nodes[tree.nodes["size"][nodes] > 1])
            centres = np.repeat(
                tree.nodes["first"][internal_nodes], tree.nodes["size"][internal_nodes]
            )
            _union_sets(labels, centres + offset, tree.points(internal_nodes) + offset)

    # In a self-join, the left copy of the block already counts every link in both directions.
    link_counts = np.cumsum(count_deltas)[
        : len(a.units) if left_block["block"] == right_block["block"] else len(ids)
    ]
    matched = np.flatnonzero(link_counts)
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    return {
        "node": ids[matched],
        "linked": link_counts[matched],
        "other": min_ids[labels[matched]],
    }


def _load(block: dict) -> CoverTree:
    num_values = len(block["ids"]) // 8 * block["dim"]
    vectors = np.frombuffer(
        block["vectors"], f"<f{len(block['vectors']) // num_values}"
    )
    return CoverTree.of(
        vectors.reshape(-1, block["dim"]), np.frombuffer(block["nodes"], NODE_DTYPE)
    )


def _union_sets(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge disjoint sets in place, labelling every point with the smallest index in its set."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings connected by cosine similarity >= 0.9 and flag one per group as kept."""
    return duplicate_components(
        spark.read.parquet(f"{folder}/embeddings.parquet"), threshold=0.9
    )
