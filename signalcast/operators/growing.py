"""Regression trees on binned features, grown from sums over rows that share their bins."""

from __future__ import annotations

import numpy as np


def grow(bins: np.ndarray, tree: np.ndarray, row: np.ndarray, sums: list[np.ndarray], size: int, depth: int) -> tuple[np.ndarray, ...]:
    """Grows ``size`` trees on binned features (feature, row).

    Entry ``i`` is what tree ``tree[i]`` has of ``row[i]``: ``sums`` holds the entries' weights, their weighted labels and any further sums.
    Returns for every node its feature (-1: leaf), the last bin that goes to its first child, that child (the other follows it), the
    drop in squared error by its split, and its total of each sum.  Nodes 0, 1, ... are the roots.
    """
    at, width, levels, made = tree, int(bins.max(initial=0)) + 1, [], 0
    for level in range(depth + 1):
        totals = [np.bincount(at, s, size) for s in sums]
        n, total = totals[:2]
        best, feature, cut = np.full(size, 1e-12 * (1 + total**2 / n)), np.full(size, -1), np.zeros(size, np.int64)
        for f in range(len(bins)) if level < depth else ():
            key = at * width + bins[f, row]
            left, part = (np.bincount(key, s, size * width).reshape(size, width).cumsum(1)[:, :-1] for s in sums[:2])
            right = n[:, None] - left
            inside = (left > 0) & (right > 0)
            gain = part**2 / np.where(inside, left, 1) + (total[:, None] - part) ** 2 / np.where(inside, right, 1) - (total**2 / n)[:, None]
            gain = np.where(inside, gain, -np.inf)
            if gain.shape[1]:
                most = gain.argmax(1)
                found = gain[np.arange(size), most]
                better = found > best
                best[better], feature[better], cut[better] = found[better], f, most[better]
        splits = feature >= 0
        place = np.cumsum(splits) - 1
        made += size
        levels.append((feature, cut, np.where(splits, made + 2 * place, 0), np.where(splits, best, 0.0), *totals))
        size = 2 * int(splits.sum())
        if not size:
            break
        goes_on = splits[at]
        at, row, sums = at[goes_on], row[goes_on], [s[goes_on] for s in sums]
        at = 2 * place[at] + (bins[feature[at], row] > cut[at])
    return tuple(np.concatenate(column) for column in zip(*levels, strict=True))
