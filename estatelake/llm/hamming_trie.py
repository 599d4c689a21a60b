"""Cluster 64-bit keys by Hamming distance, using a pairwise traversal of trie nodes."""

import numpy as np

PAIRS_PER_BATCH = 32 * 1024


class HammingTrie:
    """A path-compressed binary trie over distinct `keys` sorted in ascending order.

    If `split` is set, `keys[:split]` and `keys[split:]` get separate roots, and only pairs with
    one key from each side are compared.
    """

    def __init__(self, keys: np.ndarray, split: int = 0):
        bounds = np.unique([0, split, len(keys)])
        start, end = bounds[:-1], bounds[1:]
        self._root_count = len(start)
        levels = []
        num_nodes = 0
        while len(start):
            suffix_mask = bits_below_prefix(keys[start], keys[end - 1])
            is_internal = suffix_mask != 0
            num_nodes += len(start)
            levels.append(
                (start, end, suffix_mask, num_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            start = start[is_internal]
            end = end[is_internal]
            suffix_mask = suffix_mask[is_internal]
            middle = np.searchsorted(keys, keys[end - 1] & ~(suffix_mask >> 1))
            start = np.stack([start, middle], 1).ravel()
            end = np.stack([middle, end], 1).ravel()
        # A node covers keys[_first:_end]; its children are at indices `_left` and `_left + 1`.
        self._first, self._end, self._open_bits, self._left = map(
            np.concatenate, zip(*levels)
        )
        self._prefixes = keys[self._first]
        self._size = len(keys)

    def link(self, max_distance: int, exact_bits: int) -> np.ndarray:
        """Label each key with the lowest key index in its connected component.

        Two keys match if they differ in at most `max_distance` bits, none of them in the leading
        `exact_bits`. A node pair is pruned as soon as its prefixes violate that rule or all of its
        keys are already connected, so dense clusters are never enumerated pair by pair.
        """
        components = _UnionFind(self._size)
        exact_mask = ~np.uint64((1 << (64 - exact_bits)) - 1)
        stack = [(np.array([0]), np.array([self._root_count - 1]))]
        while stack:
            a, b = stack.pop()
            suffix_mask = self._open_bits[a] | self._open_bits[b]
            prefix_diff = (self._prefixes[a] ^ self._prefixes[b]) & ~suffix_mask
            is_candidate = (np.bitwise_count(prefix_diff) <= max_distance) & (
                prefix_diff & exact_mask == 0
            )
            is_leaf_match = is_candidate & (suffix_mask == 0)
            components.unite(
                self._first[a[is_leaf_match]], self._first[b[is_leaf_match]]
            )

            a, b = a[is_candidate], b[is_candidate]
            label_a = components.common_label(self._first[a], self._end[a])
            unmerged = (label_a < 0) | (
                label_a != components.common_label(self._first[b], self._end[b])
            )
            a, b = self._descend(a[unmerged], b[unmerged])
            stack += [
                (
                    a[offset : offset + PAIRS_PER_BATCH],
                    b[offset : offset + PAIRS_PER_BATCH],
                )
                for offset in range(0, len(a), PAIRS_PER_BATCH)
            ]
        return components.labels

    def _descend(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand the shallower node of each pair. A node paired with itself yields three pairs."""
        swap = self._open_bits[a] < self._open_bits[b]
        left = self._left[np.where(swap, b, a)]
        other = np.where(swap, a, b)
        is_self_pair, right = a == b, left + 1
        paired_nodes = [
            np.where(is_self_pair, left, other),
            np.where(is_self_pair, right, other),
            right[is_self_pair],
        ]
        return np.concatenate([left, right, left[is_self_pair]]), np.concatenate(
            paired_nodes
        )


def bits_below_prefix(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return a mask of all bits after the common prefix of `low` and `high`."""
    mask = low ^ high
    for shift in (1, 2, 4, 8, 16, 32):
        mask = mask | mask >> shift
    return mask


class _UnionFind:
    """Union-find over key indices that can also check whether a range is in a single component."""

    def __init__(self, size: int):
        self.labels = np.arange(size)
        self._changes = np.arange(size)

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        while (unmerged := self.labels[a] != self.labels[b]).any():
            a = self.labels[a[unmerged]]
            b = self.labels[b[unmerged]]
            np.minimum.at(self.labels, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(roots := self.labels[self.labels], self.labels):
                self.labels = roots
            self._changes = np.cumsum(np.diff(self.labels, prepend=0) != 0)

    def common_label(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the label shared by all keys in each range, or -1 if their labels differ."""
        return np.where(
            self._changes[start] == self._changes[end - 1], self.labels[start], -1
        )
