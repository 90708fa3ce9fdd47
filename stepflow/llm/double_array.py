"""A double-array trie over number sequences, built and walked with NumPy.

A state is a place in two arrays. From state s, symbol c leads to place base[s] + c, if check there is s.
"""

from __future__ import annotations

import numpy as np

WINDOW = 4096


class DoubleArrayTrie:
    """Holds distinct rows of symbols 0, 1, ...; shorter rows are padded with -1 at their ends."""

    def __init__(self, rows: np.ndarray):
        self.n_rows, self.depth = rows.shape
        self._free = np.ones(4 * WINDOW, bool)
        self._free[0] = False  # place 0 is the root
        starts: dict[int, int] = {}
        bases, checks = [(0, 0)], []
        order, state = np.lexsort(rows.T[::-1]), np.zeros(len(rows), np.int64)
        for level in range(self.depth):
            order = order[rows[order, level] >= 0]
            if not len(order):
                break
            parents, symbols = state[order], rows[order, level].astype(np.int64)
            new = np.append(True, (np.diff(parents) != 0) | (np.diff(symbols) != 0))
            edges = np.flatnonzero(new)
            groups = np.flatnonzero(np.append(True, np.diff(parents[edges]) != 0))
            ends, places = np.append(groups[1:], len(edges)), np.zeros(len(edges), np.int64)
            for g in np.argsort(groups - ends, kind="stable"):  # most children first, while there is room
                children, parent = symbols[edges[groups[g] : ends[g]]], int(parents[edges[groups[g]]])
                kind = len(children).bit_length()
                starts[kind] = first = self._room(children - children[0], starts.get(kind, 1))
                bases.append((parent, first - int(children[0])))
                places[groups[g] : ends[g]] = taken = children - children[0] + first
                self._free[taken] = False
                checks.append((taken, parent))
            state[order] = places[np.cumsum(new) - 1]
        size = 2 + max((int(taken[-1]) for taken, _ in checks), default=0)
        self.base, self.check, self.row = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        for parent, base in bases:
            self.base[parent] = base
        for taken, parent in checks:
            self.check[taken] = parent
        self.row[state] = np.arange(len(rows))
        self.row[0] = -1
        del self._free

    def _room(self, offsets: np.ndarray, start: int) -> int:
        """The first place from start on where these offsets are all free."""
        while True:
            if start + offsets[-1] + WINDOW > len(self._free):
                self._free = np.append(self._free, np.ones(len(self._free) + offsets[-1], bool))
            ok = self._free[start : start + WINDOW].copy()
            for offset in offsets[1:]:
                ok &= self._free[start + offset : start + offset + WINDOW]
                if not ok.any():
                    break
            if ok.any():
                return start + int(ok.argmax())
            start += WINDOW

    def occurrences(self, text: np.ndarray) -> np.ndarray:
        """How often each row occurs in a text of symbols, overlaps included; -1 stands for any other symbol.

        All positions advance by one symbol at a time, and those whose state has no such transition drop out.
        """
        total, padded = np.zeros(self.n_rows, np.int64), np.append(text, np.full(self.depth, -1, text.dtype))
        at = np.flatnonzero(text >= 0)
        state = np.zeros(len(at), np.int32)
        for level in range(self.depth):
            place = np.clip(self.base[state] + padded[at + level], 0, len(self.check) - 1)
            known = self.check[place] == state
            at, state = at[known], place[known]
            rows = self.row[state]
            total += np.bincount(rows[rows >= 0], minlength=self.n_rows)
        return total
