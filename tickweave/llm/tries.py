"""Double-array tries that follow many text positions at once."""

from __future__ import annotations

import numpy as np


class DoubleArrayTrie:
    """A trie of byte strings in two arrays: a child by byte c lies at base + c and names its parent.

    ``number`` gives the index of the key that ends in a state, or -1. Nodes take at most half
    the slots, so the arrays have about 24 bytes for every node.
    """

    def __init__(self, keys: list[bytes]):
        order = sorted(range(len(keys)), key=keys.__getitem__)
        data = np.frombuffer(b"".join([keys[i] for i in order]), np.uint8)
        length = np.array([len(keys[i]) for i in order], np.int64)
        begin = np.cumsum(length) - length
        node, alive, nodes = np.zeros(len(keys), np.int64), np.flatnonzero(length), 1
        parents, labels, depth = [], [], 0
        while len(alive):  # keys are sorted, so those that share a node stand together
            label, up = data[begin[alive] + depth], node[alive]
            new = np.append(True, (up[1:] != up[:-1]) | (label[1:] != label[:-1]))
            parents.append(up[new])
            labels.append(label[new])
            node[alive] = nodes - 1 + np.cumsum(new)
            nodes += new.sum()
            depth += 1
            alive = alive[length[alive] > depth]
        parent, label = np.concatenate([[], *parents]).astype(np.int64), np.concatenate([[], *labels]).astype(np.int64)
        slot = self._place(parent, label, nodes)
        size = self.base.shape[0]
        self.check, self.number = np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        self.check[slot[1:]] = slot[parent]
        self.number[slot[node]] = order

    def _place(self, parent: np.ndarray, label: np.ndarray, nodes: int) -> np.ndarray:
        """Find a base for every family of siblings so that no two nodes share a slot."""
        first = np.flatnonzero(np.diff(parent, prepend=-1))
        many = np.diff(first, append=len(parent))
        size = 2 * nodes + 256
        taken, claim, rng = np.zeros(size + 256, bool), np.zeros(size + 256, np.int64), np.random.default_rng(0)
        taken[0] = True
        slot, base = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
        for least in (32, 8, 4, 2, 1):  # large families need the emptiest table
            open_ = np.flatnonzero((many >= least) & (slot[first + 1] == 0))
            while len(open_):
                count = many[open_]
                starts = np.cumsum(count) - count
                child = np.arange(count.sum()) + np.repeat(first[open_] - starts, count)
                offer, family = rng.integers(0, size, len(open_)), np.repeat(np.arange(len(open_)), count)
                at = offer[family] + label[child]
                claim[at] = family
                fits = np.logical_and.reduceat(~taken[at] & (claim[at] == family), starts)
                placed = fits[family]
                slot[child[placed] + 1] = at[placed]
                taken[at[placed]] = True
                base[parent[first[open_[fits]]]] = offer[fits]
                open_ = open_[~fits]
        self.base = np.zeros(size + 512, np.int32)
        self.base[slot] = base
        return slot

    def follow(self, key: bytes) -> int:
        """The state behind ``key``, or -1."""
        state = 0
        for byte in key:
            child = int(self.base[state]) + byte
            if self.check[child] != state:
                return -1
            state = child
        return state

    def count(self, text: np.ndarray, at: np.ndarray, state: int, keys: int) -> np.ndarray:
        """How often each key starts at the positions ``at`` of ``text``, continuing from ``state``.

        All positions advance by one byte at a time, and those without a child drop out.
        """
        states, ended = np.full(len(at), state, np.int32), []
        while len(at):
            child = self.base[states] + text[at]
            on = self.check[child] == states
            states, at = child[on], at[on] + 1
            number = self.number[states]
            ended.append(number[number >= 0])
        return np.bincount(np.concatenate([np.zeros(0, np.int32), *ended]), minlength=keys)
