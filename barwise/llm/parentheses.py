"""Tries as balanced parentheses.

A trie over sorted sequences is written as one opening and one closing parenthesis for
each node, in the order of a walk through it. The excess of opening over closing ones is
a node's depth. Where a node closes is found with the least excess of fixed blocks and of
ever larger groups of blocks, so that only two blocks are read through for each node.
What lies between the two parentheses is the node's subtree; sums over it are differences
of running totals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 64


def shared_steps(steps: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first steps each sequence shares with the one before it.

    ``steps`` holds the steps of all sequences one after the other, a row of numbers for each.
    """
    starts = np.cumsum(lengths) - lengths
    common = np.minimum(lengths[1:], lengths[:-1])
    row = np.repeat(np.arange(len(common)), common)
    at = np.arange(len(row)) - np.repeat(np.cumsum(common) - common, common)
    differ = (steps[starts[1:][row] + at] != steps[starts[:-1][row] + at]).any(axis=1)
    np.minimum.at(common, row[differ], at[differ])
    return np.concatenate([[0], common])


def find_close(signs: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where each opening parenthesis at ``opens`` is closed; signs are 1 and -1."""
    excess = np.cumsum(signs)
    padded = np.full(-(-len(excess) // BLOCK) * BLOCK, np.iinfo(np.int64).max)
    padded[:len(excess)] = excess
    least = [padded.reshape(-1, BLOCK).min(axis=1)]
    while len(least[-1]) > 1:
        pairs = np.append(least[-1], np.iinfo(np.int64).max) if len(least[-1]) % 2 else least[-1]
        least.append(pairs.reshape(-1, 2).min(axis=1))

    closed = np.full(len(opens), -1)

    def scan(waiting: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Read on from ``at`` to the end of the block; returns those that do not close there."""
        left = []
        while len(waiting):
            over = at % BLOCK == 0
            left.append(waiting[over])
            waiting, at = waiting[~over], at[~over]
            found = padded[at] < excess[opens[waiting]]
            closed[waiting[found]] = at[found]
            waiting, at = waiting[~found], at[~found] + 1
        return np.concatenate([np.zeros(0, int), *left])

    first = opens + 1
    # a scan stops where a block begins, so one that begins there takes no step of its own
    edge = first % BLOCK == 0
    waiting = np.concatenate([np.flatnonzero(edge), scan(np.flatnonzero(~edge), first[~edge])])
    group, level = opens[waiting] // BLOCK + 1, np.zeros(len(waiting), int)
    wanted = excess[opens[waiting]]
    sizes = np.array([len(x) for x in least])
    flat, offsets = np.concatenate(least), np.cumsum(sizes) - sizes
    climbing = np.ones(len(waiting), bool)
    while climbing.any():  # up to the first group of blocks that holds the place
        i = np.flatnonzero(climbing)
        holds = flat[offsets[level[i]] + group[i]] < wanted[i]
        climbing[i[holds]] = False
        i = i[~holds]
        up = group[i] % 2 == 1
        level[i[up]] += 1
        group[i] = np.where(up, group[i] // 2 + 1, group[i] + 1)
    while (level > 0).any():  # and down to its first such block
        i = np.flatnonzero(level > 0)
        level[i] -= 1
        group[i] *= 2
        group[i] += flat[offsets[level[i]] + group[i]] >= wanted[i]
    if len(waiting):
        at = group * BLOCK
        here = padded[at] < wanted
        closed[waiting[here]] = at[here]
        scan(waiting[~here], at[~here] + 1)
    return closed


@dataclass
class Trie:
    """The nodes of sorted sequences, in the order of a walk; node 0 is the root."""

    depth: np.ndarray
    parent: np.ndarray
    # the node's subtree is the nodes from its own number up to this one
    stop: np.ndarray
    # the sequences that begin with the node are those from first_row up to stop_row
    first_row: np.ndarray
    stop_row: np.ndarray
    # where a node's step stands among all steps; the root has none
    step: np.ndarray
    leaves: np.ndarray
    _by_depth: np.ndarray

    def on_path(self, row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The node at a depth of each sequence."""
        last = np.searchsorted(self.first_row, row, side="right") - 1
        return self._last_at(depth, last)

    def _last_at(self, depth: np.ndarray, node: np.ndarray) -> np.ndarray:
        n = len(self.depth)
        return self._by_depth[np.searchsorted(self._by_depth, depth * n + node, side="right") - 1] % n

    def below(self, values: np.ndarray) -> np.ndarray:
        """The sum of the nodes' values over each subtree."""
        running = np.concatenate([[0], np.cumsum(values)])
        return running[self.stop] - running[:-1]


def build_trie(steps: np.ndarray, lengths: np.ndarray) -> Trie:
    """The trie of at least one sequence; the sequences must be sorted, and may be repeated or empty."""
    shared = shared_steps(steps, lengths)
    opened, closing = lengths - shared, np.append(0, lengths[:-1] - shared[1:])
    runs = np.column_stack([closing, opened]).ravel()
    signs = np.concatenate([[1], np.repeat(np.tile([-1, 1], len(lengths)), runs), np.full(lengths[-1] + 1, -1)])
    opens = np.flatnonzero(signs == 1)
    closes = find_close(signs, opens)
    depth = np.cumsum(signs)[opens] - 1
    # each sequence ends after its last opening parenthesis
    ends = np.cumsum(runs)[1::2]
    row = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    leaf = signs[opens + 1] == -1
    n = len(opens)
    trie = Trie(depth=depth, parent=np.full(n, -1), stop=np.arange(n) + (closes - opens + 1) // 2,
                first_row=np.searchsorted(ends, opens), stop_row=np.searchsorted(ends, closes),
                step=np.append(-1, np.flatnonzero(at >= shared[row])), leaves=leaf,
                _by_depth=np.sort(depth * n + np.arange(n)))
    trie.parent[1:] = trie._last_at(depth[1:] - 1, np.arange(1, n))
    trie.leaves = trie.below(leaf.astype(np.int64))
    return trie
