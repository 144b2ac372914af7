"""BK-trees over 64-bit fingerprints, many at once.

A tree's nodes are fingerprints; the children of a node are keyed by their Hamming
distance to it. By the triangle inequality, a search within a radius follows only the
edges whose key differs from the distance to the node by no more than the radius. Trees
are built and searched level by level with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Pairs of a query and a node looked at together.
FRONTIER = 1 << 20


class Forest:
    """One tree for each value of ``tree``."""

    def __init__(self, points: np.ndarray, tree: np.ndarray):
        n = len(points)
        self.points = points
        parent, edge = np.full(n, -1), np.zeros(n, np.int64)
        rest, branch = np.arange(n), np.unique(tree, return_inverse=True)[1].astype(np.int64)
        self.root = np.zeros(n, np.int64)  # of each point's tree
        level = 0
        while len(rest):
            _, head, own = np.unique(branch, return_index=True, return_inverse=True)
            node = rest[head][own]
            if level == 0:
                self.root[rest] = node
            left = rest != node
            rest, node = rest[left], node[left]
            key = np.bitwise_count(points[rest] ^ points[node]).astype(np.int64)
            parent[rest], edge[rest] = node, key  # the last ones written are right
            branch, level = node * 65 + key, level + 1
        keys = np.where(parent < 0, -1, parent * 65 + edge)
        self.children = np.argsort(keys, kind="stable")
        self.keys = keys[self.children]

    def pairs(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of points of one tree within ``radius`` bits, in bounded portions."""
        waiting = [(np.arange(len(self.points)), self.root)]
        while waiting:
            query, node = waiting.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                waiting += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            far = np.bitwise_count(self.points[query] ^ self.points[node]).astype(np.int64)
            near = (far <= radius) & (query < node)
            if near.any():
                yield query[near], node[near]
            low = np.searchsorted(self.keys, node * 65 + np.maximum(far - radius, 0))
            count = np.searchsorted(self.keys, node * 65 + np.minimum(far + radius, 64), "right") - low
            total = int(count.sum())
            if total:
                place = np.arange(total) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
                waiting.append((np.repeat(query, count), self.children[place]))


def joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking each ``a`` with its ``b``; a group's label is its lowest member."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(la, lb)[apart], np.minimum(la, lb)[apart])
        while (label[label] != label).any():
            label = label[label]
