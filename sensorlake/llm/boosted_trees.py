"""Gradient-boosted decision trees on binned columns, for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """An ensemble flattened into arrays: node ``k`` sends a row to ``child[k]`` or the node after it.

    A leaf is its own child with an infinite threshold, so all rows can take the same number of steps.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int
    start: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Chance of class 1 for each row of features."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots))).copy()
        line = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = self.child[at] + (rows[line, self.feature[at]] > self.threshold[at])
        return 1 / (1 + np.exp(-self.start - self.value[at].sum(axis=1)))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.1, bins: int = 64, least_weight: float = 2.0, penalty: float = 1.0
) -> Trees:
    """Trees that predict ``labels`` (0 or 1) from ``rows`` (finite numbers).

    Columns are cut into at most ``bins`` quantile bins once; each level of a tree
    then takes one histogram of gradients over (node, column, bin). With no rows
    or one class only, the result is a constant.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    nodes: list[tuple[int, float, int, float]] = []
    roots = []
    if 0 < labels.sum() < len(labels):
        columns = rows.shape[1]
        cuts = [np.unique(np.quantile(rows[:, c], np.linspace(0, 1, bins + 1)[1:-1])) for c in range(columns)]
        binned = np.stack([np.searchsorted(cuts[c], rows[:, c]) for c in range(columns)], axis=1)
        slot = binned + np.arange(columns) * bins
        margin = np.full(len(rows), start)
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-margin))
            slope, weight = labels - chance, chance * (1 - chance)
            roots.append(len(nodes))
            nodes.append((0, np.inf, len(nodes), 0.0))
            at = np.full(len(rows), roots[-1])
            level = [roots[-1]]
            for step in range(depth + 1):
                place = np.searchsorted(level, at)
                active = np.flatnonzero((place < len(level)) & (np.take(level, np.minimum(place, len(level) - 1)) == at))
                place = place[active]
                cells = (place[:, None] * columns * bins + slot[active]).ravel()
                size = len(level) * columns * bins
                g = np.bincount(cells, np.repeat(slope[active], columns), size).reshape(len(level), columns, bins)
                h = np.bincount(cells, np.repeat(weight[active], columns), size).reshape(len(level), columns, bins)
                total_g, total_h = g[:, 0].sum(axis=1), h[:, 0].sum(axis=1)
                for k, node in enumerate(level):
                    nodes[node] = (0, np.inf, node, float(rate * total_g[k] / (total_h[k] + penalty)))
                if step == depth:
                    break
                left_g, left_h = g.cumsum(axis=2), h.cumsum(axis=2)
                right_g, right_h = total_g[:, None, None] - left_g, total_h[:, None, None] - left_h
                gain = left_g**2 / (left_h + penalty) + right_g**2 / (right_h + penalty) - (total_g**2 / (total_h + penalty))[:, None, None]
                gain[(left_h < least_weight) | (right_h < least_weight)] = 0
                following = []
                for k, node in enumerate(level):
                    column, cut = divmod(int(gain[k].argmax()), bins)
                    if gain[k, column, cut] > 1e-6 and cut < len(cuts[column]):
                        child = len(nodes)
                        nodes += [(0, np.inf, child, 0.0), (0, np.inf, child + 1, 0.0)]
                        nodes[node] = (column, float(cuts[column][cut]), child, 0.0)
                        own = active[place == k]
                        at[own] = child + (binned[own, column] > cut)
                        following += [child, child + 1]
                level = following
                if not level:
                    break
            margin += np.array([n[3] for n in nodes[roots[-1] :]])[at - roots[-1]]
    table = nodes or [(0, np.inf, 0, 0.0)]
    feature, threshold, child, value = (np.array(x) for x in zip(*table, strict=True))
    return Trees(np.array(roots or [0]), feature, threshold, child, value, depth, start)
