"""A Burkhard-Keller tree of 64-bit fingerprints under the Hamming distance."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from spanhouse.llm.arrays import concat_ranges, find_run_starts

# Distances range from 0 to 64, so this radix encodes (parent, distance) as a single integer.
_NUM_DISTANCES = 65


@dataclass(frozen=True)
class BKTree:
    """An array-backed BK-tree with nodes stored in breadth-first order.

    ``edges[i]`` is ``65 * parent + distance`` for node ``i + 1``. The edges are sorted, so a node's
    children within a distance range are contiguous.
    """

    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> BKTree:
        """Build a tree level by level, inserting distinct fingerprints in input order."""
        nodes = fingerprints[:1]
        edges = np.empty(0, np.int64)
        pending = fingerprints[1:]
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = parents * _NUM_DISTANCES + hamming_distance(
                pending, nodes[parents]
            )
            order = np.argsort(edge_keys, kind="stable")
            pending = pending[order]
            edge_keys = edge_keys[order]
            is_first = np.zeros(len(pending), bool)
            is_first[find_run_starts(edge_keys)] = True
            parents = (len(nodes) - 1 + np.cumsum(is_first))[~is_first]
            nodes = np.append(nodes, pending[is_first])
            edges = np.append(edges, edge_keys[is_first])
            pending = pending[~is_first]
        return cls(nodes, edges)

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, fingerprint) pairs that differ in at most ``radius`` bits.

        By the triangle inequality, a query at distance d from a node only needs to follow the edges
        from d - radius to d + radius.
        """
        node_ids = np.zeros(len(queries), np.int64)
        pairs = [np.empty((2, 0), queries.dtype)]
        while len(queries):
            distances = hamming_distance(queries, self.fingerprints[node_ids])
            is_match = distances <= radius
            pairs.append(
                np.stack([queries[is_match], self.fingerprints[node_ids[is_match]]])
            )
            min_keys = node_ids * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            max_keys = node_ids * _NUM_DISTANCES + np.minimum(
                distances + radius, _NUM_DISTANCES - 1
            )
            starts = np.searchsorted(self.edges, min_keys)
            counts = np.searchsorted(self.edges, max_keys, side="right") - starts
            queries = np.repeat(queries, counts)
            node_ids = concat_ranges(starts + 1, counts)
        return tuple(np.hstack(pairs))


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between 64-bit integers, element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
