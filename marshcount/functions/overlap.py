"""Shared area of two polygons, each given by the edges of all its rings (even-odd rule).

The plane is cut into horizontal strips at every vertex and every crossing of edges.  Inside a strip no two edges
cross, so widths change evenly and the width at mid-height times the height is the exact area.  Holes, several
parts, shared borders and rings that cross themselves need no special case.
"""

from __future__ import annotations

import numpy as np

STRIPS = 512  # at a time, which bounds memory for shapes with very many vertices


def _crossing_heights(edges: np.ndarray) -> np.ndarray:
    """The y of every point where two of the edges (rows of x1, y1, x2, y2) meet."""
    heights = []
    step = edges[:, 2:] - edges[:, :2]
    for begin in range(0, len(edges), STRIPS):
        p, r = edges[begin : begin + STRIPS, None, :2], step[begin : begin + STRIPS, None]
        gap = edges[None, :, :2] - p
        turn = r[..., 0] * step[:, 1] - r[..., 1] * step[:, 0]
        with np.errstate(divide="ignore", invalid="ignore"):  # parallel edges give no finite place
            t = (gap[..., 0] * step[:, 1] - gap[..., 1] * step[:, 0]) / turn
            u = (gap[..., 0] * r[..., 1] - gap[..., 1] * r[..., 0]) / turn
            met = (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1)
        heights.append((p[..., 1] + np.where(met, t, 0) * r[..., 1])[met])
    return np.concatenate(heights)


def _crossings(edges: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The x at which each edge passes each height; infinite where it does not."""
    x1, y1, x2, y2 = edges.T
    rise = np.where(y1 == y2, 1, y2 - y1)
    x = x1 + (y[:, None] - y1) * ((x2 - x1) / rise)
    return np.where((y1 < y[:, None]) != (y2 < y[:, None]), x, np.inf)


def shared_area(one: np.ndarray, other: np.ndarray) -> float:
    """The area of the points that lie in both polygons, in squared units of the coordinates."""
    if not len(one) or not len(other):
        return 0.0
    low = max(one[:, 1::2].min(), other[:, 1::2].min())
    high = min(one[:, 1::2].max(), other[:, 1::2].max())
    one, other = (e[(e[:, 1::2].max(axis=1) >= low) & (e[:, 1::2].min(axis=1) <= high)] for e in (one, other))
    if high <= low or not len(one) or not len(other):
        return 0.0
    origin = np.tile([one[0, 0], low], 2)  # small numbers lose fewer digits
    one, other = one - origin, other - origin
    both = np.unique(np.concatenate([one, other]), axis=0)
    levels = np.concatenate([both[:, 1], both[:, 3], _crossing_heights(both), [0, high - low]])
    levels = np.unique(levels[(levels >= 0) & (levels <= high - low)])
    area = 0.0
    for begin in range(0, len(levels) - 1, STRIPS):
        edge = levels[begin : begin + STRIPS + 1]
        x = np.concatenate([_crossings(e, (edge[1:] + edge[:-1]) / 2) for e in (one, other)], axis=1)
        order = np.argsort(x, axis=1)
        x = np.take_along_axis(x, order, axis=1)
        passed, first = np.isfinite(x), order < len(one)
        inside = (np.cumsum(passed & first, axis=1) % 2 == 1) & (np.cumsum(passed & ~first, axis=1) % 2 == 1)
        width = np.diff(np.where(passed, x, 0), axis=1)
        area += float((np.where(inside[:, :-1], width, 0).sum(axis=1) * np.diff(edge)).sum())
    return area
