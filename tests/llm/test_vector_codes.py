"""Vector codes against plain rounds in numpy, and metric trees against full search."""

from __future__ import annotations

import numpy as np
import pytest

from quayside.llm import vector_codes
from quayside.llm.metric_trees import build_tree, nearest_entries

DRAW = np.random.default_rng(11)
POINTS = {
    "one": DRAW.integers(0, 9, (1, 3)), "equal": np.full((90, 2), -4),
    "spread": DRAW.normal(0, 99, (3000, 4)).astype("int64"), "ties": DRAW.integers(0, 3, (2000, 3)),
    "far": np.vstack([np.zeros((900, 2), "int64"), DRAW.integers(-1 << 26, 1 << 26, (50, 2))]),
    "groups": DRAW.integers(0, 9, (4000, 1)) * 500 + DRAW.integers(-3, 4, (4000, 4)),
}


@pytest.mark.parametrize("name", POINTS)
def test_trees_find_what_a_full_search_finds(name):
    points = POINTS[name]
    entries = points[DRAW.integers(0, len(points), 40)]
    tree = build_tree(points)
    codes, sums, counts = nearest_entries(tree, entries)
    known = ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
    assert (codes == known[tree.order]).all() and sorted(tree.order) == [*range(len(points))]
    assert (counts == np.bincount(known, minlength=40)).all()
    assert (sums == [points[known == i].sum(axis=0) for i in range(40)]).all()


def test_codes_against_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "VECTORS_PER_TREE", 100)
    base = DRAW.normal(size=(700, 7)).round(1)
    base[500:] = base[3]
    rows = [(int(i), v.tolist(), [None, 1, 2][i % 3]) for i, v in enumerate(base)]
    odd = [(-9, None, 1), (-8, [], 1), (-7, [None] * 7, 1), (-6, [float("nan")] * 7, 1), (5, [1.0] * 6, 1),
           (-5, [1e9] * 7, 1)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd],
                                  "id long, v array<double>, kind int, code string").repartition(4)
    found = vector_codes.compress(frame, "id", "v", "kind", 256, parts=4, entries=20)

    x = np.pad(np.floor(base * 256).astype("int64"), ((0, 0), (0, 1))).reshape(-1, 4, 2)
    books = x[:20].copy()
    for turn in range(3):
        away = ((x[:, None] - books[None]) ** 2).sum(axis=3)
        codes = away.argmin(axis=1)
        if turn < 2:
            for part in range(4):
                for entry in set(codes[:, part]):
                    books[entry, part] = x[codes[:, part] == entry, part].sum(axis=0) // (
                        codes[:, part] == entry).sum()
    assert (found.codebooks == books.swapaxes(0, 1)).all()
    assert {tuple(r) for r in found.vectors.collect()} == {
        (i, kind, bytes(c.astype("uint8")).hex(), int(e))
        for (i, _, kind), c, e in zip(rows, codes, away.min(axis=1).sum(axis=1))}


def test_nothing_to_compress(spark):
    rows = spark.createDataFrame([(1, None, None)], "vec_id long, v array<float>, label int")
    assert vector_codes.compress(rows, "vec_id", "v", "label", 256) is None
