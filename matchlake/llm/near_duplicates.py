"""Near-duplicate detection over SimHash fingerprints using sharded BK-trees.

Sending every fingerprint to every shard would take quadratic time. Instead, shards are keyed by bit blocks
so that any two fingerprints within the Hamming radius share at least one shard, and each fingerprint is
only searched against the trees of its own shards.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from matchlake.functions.shipping import register_pickle_by_value
from matchlake.llm.arrays import (
    Batches,
    to_list_array,
    unpack_list_array,
    offsets_to_segment_ids,
)
from matchlake.llm.bk_trees import BKForest, build_bk_trees
from matchlake.llm.fingerprints import (
    TILE_SIZE,
    build_lsh_buckets,
    simhash,
    build_table_masks,
)
from matchlake.operators.components import with_connected_component
from matchlake.operators.joins import fits_broadcast, skew_safe_join
from matchlake.operators.versions import deduplicate_by_key
from matchlake.sources.scratch import materialize

register_pickle_by_value(__name__)

MAX_BROADCAST_NODES = 500_000
_PROBE_BATCH_SIZE = 1024
_SHARD_KEY = ["table_no", "key", "tile"]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """One row (doc_id, fingerprint bigint, component_id) per document.

    All shingles of the whole text vote with equal weight. Documents are linked if their fingerprints differ
    in at most `radius` bits, and `component_id` is the smallest id that a chain of links reaches.

    Null, empty and blank texts have fingerprint 0, which links like any other. Rows with the same id are
    one document. So are all rows without an id; their `component_id` is null unless they reach another.
    """
    fingerprints = materialize(
        simhash(docs, shingle_words=shingle_words, weight=lambda term: lit(1))
    )
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    components = materialize(
        with_connected_component(
            distinct, "fingerprint", find_spanning_edges(fingerprints, radius), "root"
        )
    )
    component_ids = components.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    groups = skew_safe_join(components, component_ids, ["root"], "inner")
    return skew_safe_join(fingerprints, groups, ["fingerprint"], "inner").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one row with the smallest id per group from `find_near_duplicate_groups`, preserving all columns.

    Texts are not shuffled as long as the set of ids to drop is small enough to broadcast.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, radius)
    rows_per_id = docs.groupBy(col("doc_id").alias("counted_id")).count()
    duplicate_ids = materialize(
        groups.join(rows_per_id, expr("doc_id <=> counted_id"))
        .selectExpr("doc_id", "doc_id <=> component_id AS leads", "count")
        .filter("NOT leads OR count > 1")
    )
    maybe_broadcast = broadcast if fits_broadcast(duplicate_ids) else lambda ids: ids

    def join_on_doc_id(ids: DataFrame, how: str) -> DataFrame:
        return docs.alias("docs").join(
            maybe_broadcast(ids).alias("ids"), expr("docs.doc_id <=> ids.doc_id"), how
        )

    repeated_canonical_docs = join_on_doc_id(duplicate_ids.filter("leads"), "left_semi")
    deduplicated = deduplicate_by_key(
        repeated_canonical_docs.selectExpr("doc_id", "struct(*) AS whole"), ["doc_id"]
    ).select("whole.*")
    return join_on_doc_id(duplicate_ids, "left_anti").union(deduplicated)


def find_spanning_edges(
    fingerprints: DataFrame,
    radius: int,
    key_blocks: int = 3,
    tree_size: int = TILE_SIZE,
    broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return edges (fingerprint, least) with the same connected components as all pairs within `radius`.

    Each shard's tree is built once, on an executor; a skewed shard is split into trees of about `tree_size`
    nodes. The trees are broadcast if they total at most `broadcast_nodes` nodes, and otherwise each is shuffled
    to the tasks that search it. Each task reduces its matches to star graphs, so a dense cluster of near
    duplicates is never emitted as all pairs.
    """
    shards = build_lsh_buckets(
        fingerprints, build_table_masks(radius, key_blocks), tree_size
    )
    trees = materialize(
        shards.mapInArrow(
            _build_shard_trees, f"{shards.schema.toDDL()}, parents array<int>"
        )
    )
    probes = trees.selectExpr(
        "table_no", "key", "members AS probes", "explode(sequence(0, tile)) AS tile"
    )
    if trees.selectExpr("zeroifnull(sum(size(members)))").first()[0] <= broadcast_nodes:
        trees = broadcast(trees)
    joined = probes.join(trees, _SHARD_KEY).select("probes", "members", "parents")
    return joined.mapInArrow(
        partial(_search_trees, radius), "fingerprint bigint, least bigint"
    )


def _build_shard_trees(batches: Batches) -> Batches:
    for batch in batches:
        nodes, offsets = unpack_list_array(batch["members"])
        yield batch.append_column(
            "parents", to_list_array(build_bk_trees(nodes, offsets), offsets)
        )


def _search_trees(radius: int, batches: Batches) -> Batches:
    for batch in batches:
        nodes, offsets = unpack_list_array(batch["members"])
        forest = BKForest(nodes, unpack_list_array(batch["parents"])[0], offsets)
        probes, probe_offsets = unpack_list_array(batch["probes"])
        tree_ids = offsets_to_segment_ids(probe_offsets)
        fingerprints = np.union1d(nodes, probes)
        parents = np.arange(len(fingerprints))
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            chunk = slice(start, start + _PROBE_BATCH_SIZE)
            matched_probes, matched_nodes = forest.search(
                probes[chunk], tree_ids[chunk], radius
            )
            _union_sets(
                parents,
                np.searchsorted(fingerprints, matched_probes),
                np.searchsorted(fingerprints, matched_nodes),
            )
        roots = fingerprints[_roots(parents, np.arange(len(fingerprints)))]
        yield pa.record_batch(
            {
                "fingerprint": fingerprints[roots != fingerprints],
                "least": roots[roots != fingerprints],
            }
        )


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each (left, right) pair in place, in a union-find forest rooted at the smallest index."""
    while len(left):
        left = _roots(parents, left)
        right = _roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[nodes] = roots = ancestors
    return roots
