"""Trees of balls over small vectors that assign whole groups to their nearest entry.

A tree is built from the middle out. Anchors come first: each next one is the point
furthest from its owner, and takes over the points that are nearer to it. Above them
the two balls that make the smallest one together are joined, again and again; below
them every anchor's points are split in the same way. A ball knows how many points it
holds, their sum, their centre and how far they reach.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Distances are compared with this much room for rounding, relative to their size.
ROOM = 1e-9


class Tree(NamedTuple):
    """Points in an order in which every ball holds a run of them; the last ball holds all.

    ``order`` has each point's place before. Ball i holds the points from start[i] up to
    stop[i]; its parts are balls first[i] and those after it up to last[i] in ``parts``.
    """

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    sums: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    parts: np.ndarray
    first: np.ndarray
    last: np.ndarray


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(axis=-1))


def anchored(points: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """Split each run of points into up to ``most`` balls: the ball of every point.

    Runs begin at ``starts`` and are split side by side.
    """
    runs = np.repeat(np.arange(len(starts)), np.diff([*starts, len(points)]))
    pivots = np.zeros((len(starts), most, points.shape[1]))
    pivots[:, 0] = points[starts]
    owner = np.zeros(len(points), int)
    reach = distance(points, pivots[runs, 0])
    for n in range(1, most):
        furthest = np.flatnonzero(reach == np.maximum.reduceat(reach, starts)[runs])
        _, at = np.unique(runs[furthest], return_index=True)
        pivots[:, n] = points[furthest[at]]
        # A point nearer to its owner than half the way to the new anchor stays.
        half = distance(pivots[:, :n], pivots[:, n:n + 1]) / 2
        tried = np.flatnonzero(reach > half[runs, owner])
        new = distance(points[tried], pivots[runs[tried], n])
        taken = new < reach[tried]
        owner[tried[taken]], reach[tried[taken]] = n, new[taken]
    return owner


def joined(sums: np.ndarray, counts: np.ndarray, radius: np.ndarray) -> list[tuple[int, int, float]]:
    """Pairs of balls to join, and how far each pair reaches, until one ball is left.

    Balls made on the way are numbered on from the given ones.
    """
    n = len(sums)
    sums, counts, radius = sums.astype(float), counts.astype(float), radius.copy()
    names, pairs = np.arange(n), []

    def together(i: int) -> np.ndarray:
        middle = (sums + sums[i]) / (counts + counts[i])[:, None]
        return np.maximum(distance(middle, sums / counts[:, None]) + radius,
                          distance(middle, sums[i] / counts[i]) + radius[i])

    cost = np.array([together(i) for i in range(n)])
    np.fill_diagonal(cost, np.inf)
    for made in range(n, 2 * n - 1):
        i, j = sorted(np.unravel_index(cost.argmin(), cost.shape))
        pairs.append((int(names[i]), int(names[j]), float(cost[i, j])))
        names[i], radius[i] = made, cost[i, j]
        sums[i] += sums[j]
        counts[i] += counts[j]
        gone = np.isinf(cost[i])
        gone[[i, j]] = True
        cost[j], cost[:, j] = np.inf, np.inf
        cost[i] = np.where(gone, np.inf, together(i))
        cost[:, i] = cost[i]
    return pairs


def balls(points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sums, counts, radius) of runs of points."""
    sums = np.add.reduceat(points, starts, dtype="int64")
    counts = np.diff([*starts, len(points)])
    apart = distance(points, np.repeat(sums / counts[:, None], counts, axis=0))
    return sums, counts, np.maximum.reduceat(apart, starts)


def build_tree(points: np.ndarray) -> Tree:
    """The tree of one or more points with whole components."""
    most = int(np.ceil(len(points) ** 0.5))
    anchor = anchored(points, np.array([0]), most)
    order = np.argsort(anchor, kind="stable")
    starts = np.flatnonzero(np.diff(anchor[order], prepend=-1))
    n = len(starts)
    pairs = joined(*balls(points[order], starts))
    # From the top down, the anchors of a joined ball are put side by side.
    runs = {n + i: pair for i, pair in enumerate(pairs)}
    sequence, todo = [], [n + len(pairs) - 1]
    while todo:
        ball = todo.pop()
        if ball < n:
            sequence.append(ball)
        else:
            todo += runs[ball][:2]
    bounds = [*starts, len(points)]
    order = np.concatenate([order[bounds[a]:bounds[a + 1]] for a in sequence])
    lengths = np.diff(bounds)[sequence]
    starts = np.cumsum(lengths) - lengths
    inner = anchored(points[order], starts, int(np.ceil(most ** 0.5)))
    runs_of = np.repeat(np.arange(n), lengths)
    fine = np.lexsort((inner, runs_of))
    order, inner = order[fine], inner[fine]
    cuts = np.flatnonzero(np.diff(runs_of * (most + 1) + inner, prepend=-1))
    held = points[order]

    small, small_counts, small_radius = balls(held, cuts)
    large, large_counts, large_radius = balls(held, starts)
    place = np.empty(n, int)
    place[sequence] = np.arange(n)
    k = len(cuts)
    names = [k + int(place[a]) for a in range(n)] + [k + n + i for i in range(len(pairs))]
    begin, end = [*cuts, *starts], [*(cuts + small_counts), *(starts + large_counts)]
    sums, radius = [*small, *large], [*small_radius, *large_radius]
    parts = [*range(k)]
    first = [0] * k + np.searchsorted(cuts, starts).tolist()
    last = [0] * k + np.searchsorted(cuts, starts + large_counts).tolist()
    for a, b, reach in pairs:
        a, b = names[a], names[b]
        begin.append(min(begin[a], begin[b]))
        end.append(max(end[a], end[b]))
        sums.append(sums[a] + sums[b])
        radius.append(reach)
        first.append(len(parts))
        parts += [a, b]
        last.append(len(parts))
    start, stop, sums = np.array(begin), np.array(end), np.array(sums)
    return Tree(held, order, start, stop, sums, sums / (stop - start)[:, None], np.array(radius),
                np.array(parts), np.array(first), np.array(last))


def nearest_entries(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, sums, counts): each point's nearest entry, and what each entry gets.

    Of equally near entries the first counts. A ball passes on to its parts only the
    entries that can be nearest to one of its points. When one is left it owns the ball,
    whose cached sum and count are added whole.
    """
    k = len(entries)
    codes = np.empty(len(tree.points), "int64")
    sums, counts = np.zeros_like(entries), np.zeros(k, "int64")
    alone = np.zeros(k, bool)
    alone[np.unique(entries, axis=0, return_index=True)[1]] = True  # equal entries: only the first
    ball, listed = np.array([len(tree.start) - 1]), alone[None, :]
    while len(ball):
        away = np.where(listed, distance(tree.centre[ball, None], entries[None]), np.inf)
        least, reach = away.min(axis=1), tree.radius[ball]
        listed = away <= (least + 2 * reach + ROOM * (1 + least + reach))[:, None]
        owned = listed.sum(axis=1) == 1
        entry, whole = listed[owned].argmax(axis=1), ball[owned]
        np.add.at(sums, entry, tree.sums[whole])
        np.add.at(counts, entry, tree.stop[whole] - tree.start[whole])
        codes[runs_from(tree.start[whole], tree.stop[whole])] = np.repeat(
            entry, tree.stop[whole] - tree.start[whole])
        ball, listed = ball[~owned], listed[~owned]
        parts = tree.last[ball] - tree.first[ball]
        leaf = parts == 0
        points = runs_from(tree.start[ball[leaf]], tree.stop[ball[leaf]])
        codes[points] = found = nearest_listed(
            tree.points[points], entries,
            np.repeat(listed[leaf], (tree.stop - tree.start)[ball[leaf]], axis=0))
        np.add.at(sums, found, tree.points[points])
        counts += np.bincount(found, minlength=k)
        listed = np.repeat(listed, parts, axis=0)
        ball = tree.parts[runs_from(tree.first[ball], tree.last[ball])]
    return codes, sums, counts


def runs_from(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The numbers from each start up to its stop, one run after the other."""
    sizes = stop - start
    return np.repeat(start - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def nearest_listed(points: np.ndarray, entries: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """The first nearest entry of each point, exactly, among those listed for it."""
    found = np.empty(len(points), "int64")
    sizes = listed.sum(axis=1)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        candidates = np.nonzero(listed[rows])[1].reshape(-1, size)
        away = ((points[rows, None] - entries[candidates]) ** 2).sum(axis=2)
        found[rows] = candidates[np.arange(len(rows)), away.argmin(axis=1)]
    return found
