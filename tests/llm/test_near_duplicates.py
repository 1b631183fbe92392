"""Tests for near-duplicate clustering and connected components against a brute-force baseline."""

import random

import pytest

from factorloom.llm import near_duplicates
from factorloom.llm.frames import connected_components
from factorloom.llm.near_duplicates import (
    drop_duplicates,
    find_duplicate_clusters,
    near_duplicate_classes,
)
from factorloom.sources.files import JsonRecordStore
from factorloom.sources.scratch import get_scratch_dir
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents,
    replace_words,
    frame,
    make_text,
    get_sample_dir,
    with_conflicting_columns,
)


def collect_cluster_ids(clusters_df):
    rows = clusters_df.collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row.class_id for row in rows}


def test_connected_components_with_path_star_and_duplicate_edges(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (7, 7),
        (500, 400),
    ]
    actual = connected_components(
        frame(spark, edges, "node bigint, other bigint")
    ).collect()
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )


def test_sample_documents_match_brute_force(spark):
    sample_dir = get_sample_dir("sf0.001")
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    texts = dict(docs.select("doc_id", "text").collect())
    actual = collect_cluster_ids(near_duplicate_classes(spark, sample_dir))
    assert actual == brute_force.duplicate_classes(texts)


def test_threshold_transitivity_word_order_and_edge_case_rows(spark):
    base_text = make_text(1, 100)
    other_text = make_text(2, 100)
    long_text = make_text(3, 150_000)
    halves = make_text(4, 60), make_text(5, 60)
    rows = [
        (1, base_text),
        (
            2,
            replace_words(base_text, *range(0, 40, 2)),
        ),  # 20 of 100 words differ: just meets the threshold.
        (3, replace_words(base_text, *range(0, 70, 2))),  # Similar only to document 2.
        (4, other_text),
        (
            5,
            replace_words(other_text, *range(0, 42, 2)),
        ),  # 21 words differ: just misses the threshold.
        (6, " ".join(halves)),
        (7, " ".join(halves[::-1])),
        (8, long_text),
        (9, replace_words(long_text, 149_990)),
        (10, None),
        (11, ""),
        (12, "?!"),
        (13, "Too short."),
        (14, "too SHORT"),
        (15, "too brief"),
        (4, other_text),
        (None, base_text),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "node", "version", "kept", "digest", "row"
    )
    canonical_ids = {2: 1, 3: 1, 9: 8, 11: 10, 14: 13}
    assert collect_cluster_ids(find_duplicate_clusters(docs)) == {
        i: canonical_ids.get(i, i) for i in range(1, 16)
    }


def test_drop_duplicates_keeps_one_row_per_cluster(spark):
    text = make_text(1, 30)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (3, "a"),
        (3, "b"),
        (None, text),
        (4, None),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "row", "version", "kept"
    )
    deduplicated_df = drop_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [0, 1, 3, 4]


@pytest.fixture
def visits(monkeypatch):
    """Record the number of text-to-tile assignments in each step."""
    counts = []
    original_tile_links = near_duplicates._tile_links
    monkeypatch.setattr(
        near_duplicates,
        "_tile_links",
        lambda tiled_df, *args: counts.append(tiled_df.count())
        or original_tile_links(tiled_df, *args),
    )
    return counts


def test_large_clusters_and_boilerplate_need_few_tile_assignments(spark, visits):
    rng = random.Random(0)
    base_text = make_text(1, 80)
    boilerplate = make_text(2, 60)
    variants = [
        replace_words(base_text, *rng.sample(range(80), 1 + i % 3)) for i in range(150)
    ]
    boilerplate_texts = [f"{boilerplate} {make_text(i, 60)}" for i in range(9, 600)]
    texts = dict(enumerate([*variants, base_text, *boilerplate_texts]))
    actual = collect_cluster_ids(
        find_duplicate_clusters(make_documents(spark, texts.items()), block_words=2_000)
    )
    assert actual == {i: 0 if i <= len(variants) else i for i in texts}
    assert visits[0] < 1.2 * len(texts) and visits[2] < len(texts)


def test_oversized_group_is_split_instead_of_pairing_all_blocks(spark, visits):
    """Boilerplate makes every text a candidate. Without splitting, each is sent to 286 tiles."""
    texts = {i: f"{make_text(0, 60)} {make_text(i, 25)}" for i in range(1, 2_001)}
    texts |= {-i: replace_words(texts[i], *range(61, 85, 2)) for i in range(1, 21)}
    actual = collect_cluster_ids(
        find_duplicate_clusters(make_documents(spark, texts.items()), block_words=600)
    )
    assert actual == {i: -abs(i) if abs(i) <= 20 else i for i in texts}
    assert 0 < visits[2] < 50 * len(texts)


@pytest.mark.parametrize("block_words", [100, 700, 1_000_000])
def test_group_without_a_central_document_matches_brute_force(spark, block_words):
    rng = random.Random(1)
    base_text = make_text(1, 64)
    texts = {i: replace_words(base_text, *rng.sample(range(40), 14)) for i in range(70)}
    expected = brute_force.duplicate_classes(texts)
    assert 5 < len(set(expected.values())) < 60
    clusters_df = find_duplicate_clusters(
        make_documents(spark, texts.items()), block_words=block_words
    )
    assert collect_cluster_ids(clusters_df) == expected


def test_removes_intermediate_data_from_scratch_dir(spark):
    scratch_store = JsonRecordStore(spark, get_scratch_dir(spark))
    initial_count = len(scratch_store.names())
    clusters_df = find_duplicate_clusters(
        make_documents(
            spark, [(1, make_text(1, 50)), (2, replace_words(make_text(1, 50), 3))]
        )
    )
    assert (
        collect_cluster_ids(clusters_df) == {1: 1, 2: 1}
        and len(scratch_store.names()) <= initial_count + 1
    )


def test_empty_input(spark):
    assert find_duplicate_clusters(make_documents(spark, [])).collect() == []
