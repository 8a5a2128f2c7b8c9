"""A grid of terms and documents as a compressed quadtree whose cells hold the greatest impact below them.

Rows are terms, columns documents; a point's value is what the term adds to the document's score.
Only filled cells exist.  The best documents for a set of terms are found by following the terms'
rows down the tree together, most promising range of documents first: the sum of the rows' greatest
impacts within a range bounds the score of every document in it.
"""

from __future__ import annotations

import numpy as np

#: Ranges of documents that are looked into at once.
STEP = 1024


def _interleaved(row: np.ndarray, column: np.ndarray, levels: int) -> np.ndarray:
    code = np.zeros(len(row), np.int64)
    for bit in range(levels):
        code |= ((column >> bit & 1) << (2 * bit)) | ((row >> bit & 1) << (2 * bit + 1))
    return code


class ImpactTreap:
    """The quadtree over points ``(row, column, value)``, each cell given once, with positive integer values.

    ``names`` has the id of every column's document.
    """

    def __init__(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, names: np.ndarray) -> None:
        self.names = names
        self.levels = max(1, int(max(row.max(initial=0), column.max(initial=0))).bit_length())
        code = _interleaved(row.astype(np.int64), column.astype(np.int64), self.levels)
        order = np.argsort(code)
        cells = [(code[order], value[order].astype(np.int64))]
        for _ in range(self.levels):
            code, value = cells[-1]
            starts = np.flatnonzero(np.diff(code >> 2, prepend=-1))
            cells.append((code[starts] >> 2, np.maximum.reduceat(value, starts) if len(starts) else value))
        # Cells are numbered from the root down; cell 0 stands for all empty ones.
        cells.reverse()
        self.greatest = np.concatenate([[0], *[value for _, value in cells]])
        self.below = np.zeros((len(self.greatest), 4), np.int32)
        first = 1
        for (above, _), (code, _) in zip(cells, cells[1:]):
            parent = first + np.searchsorted(above, code >> 2)
            first += len(above)
            self.below[parent, code & 3] = first + np.arange(len(code))

    def best(self, rows: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Ids and sums of the ``k`` documents with the greatest sums over ``rows``, none below ``least``; equal sums by id."""
        found, sums = np.empty(0, np.int64), np.empty(0, np.int64)
        if len(self.greatest) == 1 or not len(rows):
            return found, sums
        # A range of documents: its level, its place among the ranges of that level, its bound, and each row's cell.
        level, place = np.array([self.levels]), np.zeros(1, np.int64)
        cells = np.ones((1, len(rows)), np.int32)
        bound = self.greatest[cells].sum(axis=1)
        while len(bound):
            first = np.argpartition(-bound, STEP)[:STEP] if len(bound) > STEP else np.arange(len(bound))
            rest = np.ones(len(bound), bool)
            rest[first] = False
            half = 2 * (rows[None, :] >> (level[first, None] - 1) & 1)
            inner = np.concatenate([self.below[cells[first], half], self.below[cells[first], half + 1]])
            below = np.tile(level[first] - 1, 2)
            at = np.concatenate([2 * place[first], 2 * place[first] + 1])
            most = self.greatest[inner].sum(axis=1)
            single = (below == 0) & (most >= least)
            if single.any():
                found, sums = np.concatenate([found, self.names[at[single]]]), np.concatenate([sums, most[single]])
                top = np.lexsort((found, -sums))[:k]
                found, sums = found[top], sums[top]
                if len(sums) == k:
                    least = max(least, int(sums[-1]))
            # A range whose bound equals the last sum may still hold a smaller id.
            old, new = rest & (bound >= least), (below > 0) & (most >= least)
            level, place = np.concatenate([level[old], below[new]]), np.concatenate([place[old], at[new]])
            bound, cells = np.concatenate([bound[old], most[new]]), np.concatenate([cells[old], inner[new]])
        return found, sums
