"""Vectorised construction and search of many BK-trees over 64-bit fingerprints.

See Burkhard and Keller, "Some Approaches to Best-Match File Searching" (1973). A tree is stored as two
arrays: its distinct fingerprints, root first, and the index of each node's parent. A child's edge key is
its Hamming distance to its parent, and is unique among its siblings.
"""

import numpy as np

from matchlake.functions.shipping import register_pickle_by_value
from matchlake.llm.arrays import offsets_to_segment_ids, concat_ranges

register_pickle_by_value(__name__)

NO_PARENT = -1
_NUM_EDGE_KEYS = 65


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distances between signed 64-bit fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_bk_trees(nodes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one tree per segment of `nodes` and return each node's parent index, relative to its tree."""
    roots = offsets[offsets_to_segment_ids(offsets)]
    is_root = roots == np.arange(len(nodes))
    parents = roots.copy()
    pending = np.flatnonzero(~is_root)
    while len(pending):
        # When nodes collide on an edge key, the first becomes the child and the rest are reinserted under it.
        edge_keys = parents[pending] * _NUM_EDGE_KEYS + hamming_distances(
            nodes[pending], nodes[parents[pending]]
        )
        _, first_indices, edge_ids = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices][edge_ids]
        has_collision = children != pending
        pending = pending[has_collision]
        parents[pending] = children[has_collision]
    return np.where(is_root, NO_PARENT, parents - roots).astype(np.int32)


class BKForest:
    """Search index over the trees from `build_bk_trees`, with edges sorted by parent and key."""

    def __init__(self, nodes: np.ndarray, parents: np.ndarray, offsets: np.ndarray):
        children = np.flatnonzero(parents != NO_PARENT)
        parent_indices = (parents + offsets[offsets_to_segment_ids(offsets)])[children]
        edges = parent_indices * _NUM_EDGE_KEYS + hamming_distances(
            nodes[children], nodes[parent_indices]
        )
        order = np.argsort(edges)
        self._nodes = nodes
        self._roots = offsets[:-1]
        self._edges = edges[order]
        self._children = children[order]

    def search(
        self, probes: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (probe, fingerprint) pairs within `radius`, searching each probe's tree in `tree_ids`.

        By the triangle inequality, only the edges whose key is within the radius of the probe's distance to
        the parent can lead to a match.
        """
        frontier = self._roots[tree_ids]
        matched_probes = [probes[:0]]
        matched_nodes = [probes[:0]]
        while len(probes):
            distance = hamming_distances(probes, self._nodes[frontier])
            matched_probes.append(probes[distance <= radius])
            matched_nodes.append(self._nodes[frontier[distance <= radius]])
            start = np.searchsorted(
                self._edges,
                frontier * _NUM_EDGE_KEYS + np.maximum(distance - radius, 0),
            )
            stop = np.searchsorted(
                self._edges,
                frontier * _NUM_EDGE_KEYS
                + np.minimum(distance + radius + 1, _NUM_EDGE_KEYS),
            )
            probes = np.repeat(probes, stop - start)
            frontier = self._children[concat_ranges(start, stop - start)]
        return np.concatenate(matched_probes), np.concatenate(matched_nodes)
