"""Tests for cover tree invariants and the similarity join against a brute-force baseline."""

import math

import numpy as np
import pytest

from factorloom.llm import embedding_duplicates
from factorloom.llm.embedding_duplicates import (
    CoverTree,
    build_tree,
    normalize_vectors,
    duplicate_components,
    find_linked_node_pairs,
)
from tests.llm import brute_force
from tests.llm.corpus import frame, with_conflicting_columns


def make_clustered_vectors(seed, count, dim, clusters, spread):
    rng = np.random.default_rng(seed)
    centres = normalize_vectors(np.random.default_rng(0).normal(size=(clusters, dim)))
    noise = rng.normal(size=(count, dim)) * spread / math.sqrt(dim)
    return centres[rng.integers(clusters, size=count)] + noise


def build_cover_tree(vectors):
    order, nodes = build_tree(normalize_vectors(vectors))
    return CoverTree.of(vectors[order], nodes)


def make_embeddings(spark, rows, element_type="double"):
    return frame(spark, rows, f"vec_id bigint, embedding array<{element_type}>")


def test_cover_tree_nesting_covering_and_radius_invariants():
    tree = build_cover_tree(make_clustered_vectors(1, 400, 4, 5, 0.3))
    for node in tree.nodes[tree.nodes["size"] > 1]:
        points = tree.units[node["first"] : node["first"] + node["size"]]
        children = tree.nodes[node["child"] : node["child"] + node["children"]]
        assert np.linalg.norm(points - points[0], axis=1).max() == pytest.approx(
            node["radius"]
        )
        assert (
            children["first"][0] == node["first"]
            and children["size"].sum() == node["size"]
        )
        assert (
            children["radius"].max() <= 2.0 ** math.ceil(math.log2(node["radius"])) / 2
        )


@pytest.mark.parametrize(
    "dim, spread", [(2, 1), (5, 0.4), (64, 0.33), (64, 1e-9), (64, 9)]
)
def test_dual_traversal_reports_each_linked_pair_once(dim, spread):
    a, b = (
        build_cover_tree(make_clustered_vectors(seed, 250, dim, 6, spread))
        for seed in (1, 2)
    )
    pair_counts = np.zeros((250, 250), int)
    for left, right in find_linked_node_pairs(a, b, 0.9):
        for x, y in zip(left, right):
            pair_counts[np.ix_(a.points([x]), b.points([y]))] += 1
    assert (pair_counts == (a.units @ b.units.T >= 0.9)).all()


def test_dense_cluster_yields_a_single_node_pair():
    tree = build_cover_tree(make_clustered_vectors(1, 1000, 64, 1, 0.1))
    assert sum(len(left) for left, _ in find_linked_node_pairs(tree, tree, 0.9)) == 1


@pytest.mark.parametrize("dim, spread, clusters", [(64, 0.33, 8), (16, 0.05, 12)])
def test_blocked_join_matches_brute_force(spark, monkeypatch, dim, spread, clusters):
    vectors = make_clustered_vectors(1, 600, dim, clusters, spread).astype(np.float32)
    vectors[::3] = vectors[0]
    unit_vectors = normalize_vectors(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(600, dtype=bool)
    roots = brute_force.components(range(600), np.argwhere(adjacency).tolist())

    cell_pairs = []
    original_block_pairs = embedding_duplicates._block_pairs
    monkeypatch.setattr(
        embedding_duplicates,
        "_block_pairs",
        lambda blocks, cells: cell_pairs.extend(cells.collect())
        or original_block_pairs(blocks, cells),
    )
    result_df = duplicate_components(
        make_embeddings(spark, enumerate(vectors), "float"), block_size=25
    )
    assert sorted(result_df.collect()) == [
        (i, adjacency[i].sum(), roots[i], roots[i] == i) for i in roots
    ]
    assert len(cell_pairs) < len({row.cell for row in cell_pairs}) ** 2


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 0],
        [1, math.nan, 0],
        [math.inf, 0, 0],
    ]
    rows = [
        (1, [3, 1, 0]),
        (2, [3, 0, 1]),  # Cosine similarity to the first vector equals the threshold.
        (2, [3, 0, 1]),
        (3, [-1e300, 0, 0]),
        (4, [-1e-300, 0, 0]),
        (5, [3, 1]),
        (6, [3, 1]),
        (None, [3, 1, 0]),
        *enumerate(invalid_vectors * 2, 10),
    ]
    result_df = duplicate_components(
        with_conflicting_columns(make_embeddings(spark, rows), "node", "vector", "kept")
    )
    pairs = [(i, 1, i - 1 + i % 2, i % 2 == 1) for i in range(1, 7)]
    singletons = [(i, 0, i, True) for i in range(10, 22)]
    assert result_df.orderBy("vec_id").collect() == [
        (None, 0, None, True),
        *pairs,
        *singletons,
    ]


def test_empty_input(spark):
    assert duplicate_components(make_embeddings(spark, [])).collect() == []
