"""Tests for SimHash, LSH tables and BK-trees against brute-force reference implementations."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from matchlake.llm.bk_trees import (
    NO_PARENT,
    BKForest,
    hamming_distances,
    build_bk_trees,
)
from matchlake.llm.fingerprints import (
    fingerprint_to_hex,
    build_lsh_buckets,
    hamming_similarity,
    find_near_fingerprints,
    simhash,
    build_table_masks,
)
from matchlake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fingerprints,
    reference_components,
    reference_neighbours,
    reference_simhash,
    get_executed_plan,
    generate_text,
)


def create_fingerprint_df(spark, fingerprints):
    return spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )


def test_weighted_simhash_matches_reference(spark):
    texts = {
        None: "no id",
        **dict(
            enumerate(
                [
                    *EDGE_CASE_TEXTS,
                    generate_text(1, 300),
                    generate_text(1, 300).upper(),
                    generate_text(2, 100_000),
                ]
            )
        ),
    }
    docs_df = documents(
        spark,
        [*texts.items(), (3, texts[3])],
        clashing=["term", "_hash", "_words", "fingerprint"],
    )
    fingerprints_df = simhash(docs_df)
    assert dict(fingerprints_df.collect()) == {
        doc_id: reference_simhash(text, 5, len) for doc_id, text in texts.items()
    }
    assert "Python" not in get_executed_plan(
        fingerprints_df
    ) and "Arrow" not in get_executed_plan(fingerprints_df)


def test_hamming_similarity_and_hex_encoding(spark):
    all_ones = lit(-1).cast("bigint")
    five = lit(5).cast("bigint")
    row = (
        spark.range(1)
        .select(
            hamming_similarity(all_ones, all_ones),
            hamming_similarity(all_ones, five),
            fingerprint_to_hex(all_ones),
            fingerprint_to_hex(five),
        )
        .first()
    )
    assert tuple(row) == (1.0, 2 / 64, "f" * 16, "0" * 15 + "5")


@given(st.sets(st.integers(0, 63), max_size=6), st.integers(1, 3))
def test_at_least_one_mask_excludes_all_flipped_bits(flipped_bits, key_blocks):
    assert any(
        not mask & sum(1 << bit for bit in flipped_bits)
        for mask in build_table_masks(len(flipped_bits), key_blocks)
    )


@pytest.mark.parametrize(
    ("radius", "key_blocks", "tile_size"), [(3, 3, 16), (5, 1, 1024)]
)
def test_lsh_finds_each_neighbour_exactly_once(spark, radius, key_blocks, tile_size):
    fingerprints = generate_fingerprints(radius)
    neighbours_df = find_near_fingerprints(
        create_fingerprint_df(spark, [*fingerprints, *fingerprints[:9], None]),
        radius,
        key_blocks,
        tile_size,
    )
    assert dict(neighbours_df.collect()) == {
        value: neighbours
        for value, neighbours in reference_neighbours(fingerprints, radius).items()
        if neighbours
    }


def test_skewed_bucket_is_split_into_tiles(spark):
    tiles = build_lsh_buckets(
        spark.range(5000).toDF("fingerprint"), [-1 << 32], tile_size=100
    ).collect()
    assert (
        sum(len(tile.members) for tile in tiles) == 5000
        and max(len(tile.members) for tile in tiles) < 150
    )


@given(
    st.lists(st.sets(st.integers(-300, 300), min_size=1), min_size=1, max_size=4),
    st.integers(0, 64),
)
def test_bk_tree_search_matches_linear_scan(trees, radius):
    nodes = np.array([node for tree in trees for node in tree])
    offsets = np.cumsum([0, *map(len, trees)])
    forest = BKForest(nodes, build_bk_trees(nodes, offsets), offsets)
    probes = np.arange(-20, 20)
    for tree_index, tree in enumerate(trees):
        actual = zip(
            *forest.search(probes, np.full(len(probes), tree_index), radius),
            strict=True,
        )
        expected = [
            (a, b)
            for a in probes.tolist()
            for b in tree
            if ((a ^ b) % 2**64).bit_count() <= radius
        ]
        assert sorted(actual) == sorted(expected)


def test_bk_tree_children_are_keyed_by_distance_to_parent():
    nodes = np.array(generate_fingerprints(0))
    parents = build_bk_trees(nodes, np.array([0, len(nodes)]))
    assert parents[0] == NO_PARENT
    assert (
        len(
            set(
                zip(
                    parents[1:],
                    hamming_distances(nodes[1:], nodes[parents[1:]]),
                    strict=True,
                )
            )
        )
        == len(nodes) - 1
    )


@pytest.mark.parametrize("broadcast_nodes", [0, 10_000])
def test_spanning_edges_preserve_components_with_and_without_broadcast(
    spark, broadcast_nodes
):
    fingerprints = generate_fingerprints(7)
    adjacency = {value: [] for value in fingerprints}
    for a, b in find_spanning_edges(
        create_fingerprint_df(spark, fingerprints),
        3,
        tree_size=16,
        broadcast_nodes=broadcast_nodes,
    ).collect():
        adjacency[a].append(b)
        adjacency[b].append(a)
    assert reference_components(adjacency) == reference_components(
        reference_neighbours(fingerprints, 3)
    )


def test_near_duplicate_groups_match_brute_force(spark):
    prefix_texts = [generate_text(5, 2000 + 8 * step) for step in range(25)]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *reversed(prefix_texts),
                *[generate_text(6, 50)] * 40,
                generate_text(7, 50_000),
            ],
            start=-5,
        )
    )
    fingerprints = {
        doc_id: reference_simhash(text, 3) for doc_id, text in texts.items()
    }
    component_ids = reference_components(reference_neighbours(fingerprints.values(), 3))
    members = defaultdict(list)
    for doc_id, fingerprint in fingerprints.items():
        members[component_ids[fingerprint]].append(doc_id)
    assert len(members) < len(component_ids)
    actual = find_near_duplicate_groups(
        documents(spark, texts.items(), clashing=["component_id", "root"])
    ).collect()
    assert sorted(actual) == [
        (doc_id, value, min(members[component_ids[value]]))
        for doc_id, value in fingerprints.items()
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    a, b, c = (generate_text(seed, 60) for seed in range(3))
    rows = [
        (4, a),
        (2, a.upper()),
        (2, a.upper()),
        (9, b),
        (7, None),
        (8, " "),
        (None, c),
        (None, c),
    ]
    docs_df = documents(
        spark, rows, clashing=["leads", "count", "whole", "ids", "docs", "a.b"]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id or 0, row.text) for row in deduplicated_df.collect()) == [
        (0, c),
        (2, a.upper()),
        (7, None),
        (9, b),
    ]


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert find_near_fingerprints(simhash(docs_df)).count() == 0
    assert find_near_duplicate_groups(docs_df).count() == 0
