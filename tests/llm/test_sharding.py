"""Test that shards are balanced, slots are contiguous and linked documents are co-located."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from factorloom.llm import sharding
from factorloom.llm.sharding import assign_shards, document_shards, link_within_groups
from tests.llm.corpus import frame, get_sample_dir, with_conflicting_columns

LINKS_SCHEMA = "doc_id bigint, other_id bigint"


def get_shard_sizes(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(len(slots_by_shard[shard]) for shard in range(n_shards))


def test_sample_documents(spark):
    docs = spark.read.parquet(f"{get_sample_dir()}/documents.parquet")
    texts = {row.doc_id: row.text.encode() for row in docs.collect()}
    rows = document_shards(spark, get_sample_dir()).collect()
    assert get_shard_sizes(rows, 40) == [len(texts) // 40] * 40
    expected = [
        (i, len(text) + 16, zlib.crc32(text), "rows") for i, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_label_propagation_finds_communities(spark, unmerged_partitions):
    rng = random.Random(0)
    links = [
        (i, i // 10 * 10 + rng.randrange(10)) for i in range(200) for _ in range(4)
    ]
    docs = frame(spark, [(i,) for i in range(202)], "doc_id bigint")
    rows = assign_shards(
        docs, frame(spark, links, LINKS_SCHEMA), 4, slack=0.15
    ).collect()
    assignment = {row.doc_id: row.shard for row in rows}
    assert get_shard_sizes(rows, 4) == [50, 50, 51, 51]
    # With random assignment, two thirds of these links would cross shards.
    assert sum(assignment[a] != assignment[b] for a, b in links) < 0.25 * len(links)


def test_each_iteration_reduces_edge_cut_until_local_optimum(spark):
    rng, quotas = random.Random(3), [12] * 3
    links = {tuple(sorted(rng.sample(range(30), 2))) for _ in range(50)}
    nodes = frame(spark, [(i, 1) for i in range(30)], "node bigint, weight bigint")
    graph = sharding._LabelPropagation(nodes, frame(spark, links, LINKS_SCHEMA), 3)
    cut_sizes = []

    def get_cut_size(assignment):
        return sum(assignment[a] != assignment[b] for a, b in links)

    while not cut_sizes or graph.move(quotas):
        assignment = {row.node: row.shard for row in graph.placed.collect()}
        cut_sizes.append(get_cut_size(assignment))
    assert len(cut_sizes) > 2 and cut_sizes == sorted(set(cut_sizes), reverse=True)
    under_quota = [
        shard
        for shard in range(3)
        if Counter(assignment.values())[shard] < quotas[shard]
    ]
    assert all(
        get_cut_size(assignment | {node: shard}) >= cut_sizes[-1]
        for node in assignment
        for shard in under_quota
    )


def test_small_graph_gets_minimum_balanced_cut(spark):
    links = [(0, 1), (1, 2), (0, 2), (3, 4), (5, 6)]
    docs = frame(spark, [(i,) for i in range(14)], "doc_id bigint")
    rows = assign_shards(docs, frame(spark, links, LINKS_SCHEMA), 2).collect()

    def get_cut_size(partition):
        return sum((a in partition) != (b in partition) for a, b in links)

    min_cut = min(map(get_cut_size, combinations(range(14), 7)))
    assert (
        get_shard_sizes(rows, 2) == [7, 7]
        and get_cut_size({row.doc_id for row in rows if row.shard}) == min_cut
    )


def test_handles_oversized_group_and_edge_case_rows(spark, unmerged_partitions):
    members = [(i, "hot" if i % 3 == 0 else None) for i in range(120)]
    docs = frame(
        spark,
        [*members, (None, "hot"), (3, "hot"), (3, "hot")],
        "doc_id bigint, g string",
    )
    edge_case_links = frame(spark, [(1, 1), (1, 999), (None, 2), (6, 0)], LINKS_SCHEMA)
    links = link_within_groups(docs, "g").union(edge_case_links)
    rows = assign_shards(
        with_conflicting_columns(docs, "node", "weight", "Shard"), links, 10
    ).collect()
    assert get_shard_sizes(rows, 10) == [12] * 7 + [13] * 3
    assert Counter(row.doc_id for row in rows) == Counter([*range(120), None, 3, 3])
    assert max(Counter(row.shard for row in rows if row.g).values()) >= 12
    assert {(row.node, row.weight) for row in rows} == {("extra", "extra")}


def test_weights_are_balanced(spark):
    sizes = [(i, None if i == 7 else 1 + i * i % 97) for i in range(300)]
    docs = frame(spark, sizes, "doc_id bigint, size bigint")
    links = frame(spark, [(i, i + 1) for i in range(0, 100, 2)], LINKS_SCHEMA)
    totals = Counter()
    for row in assign_shards(docs, links, 5, weight="size").collect():
        totals[row.shard] += row.size or 1
    assert all(abs(total - totals.total() / 5) <= 97 for total in totals.values())


def test_fewer_documents_than_shards(spark):
    docs = frame(spark, [(1,), (2,)], "doc_id bigint")
    links = frame(spark, [(1, 2)], LINKS_SCHEMA)
    assert get_shard_sizes(assign_shards(docs, links, 4).collect(), 4) == [0, 0, 1, 1]
    assert assign_shards(docs.limit(0), links, 4).collect() == []
