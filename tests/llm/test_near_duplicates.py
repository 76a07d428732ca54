"""Near-duplicate groups against comparing all pairs; all texts are made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from quayside.llm import near_duplicates
from quayside.llm.components import connected_components


def groups_by_hand(texts: dict[int, str]) -> dict[int, int]:
    """The smallest id that each text reaches over links, by comparing every pair."""
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in
            ((i, text.split()) for i, text in texts.items())}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in texts:
        for j in texts:
            if i < j and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in texts}


@pytest.mark.parametrize("per_block", [8, 256])
def test_edited_copies_against_all_pairs(spark, monkeypatch, per_block):
    """Copies of two texts with up to 14 changed words each: some are linked over others only."""
    monkeypatch.setattr(near_duplicates, "TEXTS_PER_BLOCK", per_block)
    monkeypatch.setattr(near_duplicates, "BROADCAST_BYTES", 0 if per_block == 8 else 32_000_000)
    draw, texts = random.Random(4), {}
    sources = [[f"w{draw.randrange(5000)}" for _ in range(200)] for _ in range(2)]
    for i in range(150):
        copy = list(sources[i % 2])
        for _ in range(draw.randrange(15)):
            copy[draw.randrange(200)] = f"x{draw.randrange(9999)}"
        texts[i * 3 + 1] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    expected = groups_by_hand(texts)
    assert found == expected and 2 < len(set(expected.values())) < 100


def test_pairs_of_a_large_group_stay_inside_tasks(spark, monkeypatch):
    """200 copies with four changed words each, most of them just too different to be linked."""
    monkeypatch.setattr(near_duplicates, "TEXTS_IN_PAIRS", 8)
    monkeypatch.setattr(near_duplicates, "SETS_PER_BLOCK", 70)
    draw, texts, moved = random.Random(6), {}, []
    source = [f"w{i}" for i in range(200)]
    for i in range(200):
        copy = list(source)
        for place in draw.sample(range(200), 4):
            copy[place] = f"x{i}-{place}"
        texts[i] = " ".join(copy)
    confirmed = near_duplicates.confirmed

    def counted(pairs, docs):
        moved.append(pairs.count())
        return confirmed(pairs, docs)

    monkeypatch.setattr(near_duplicates, "confirmed", counted)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == groups_by_hand(texts) and len(set(found.values())) > 20
    assert sum(moved) < 10 * len(texts), moved  # of 19,900 pairs


def test_small_link_tables_take_few_tasks(spark):
    links = spark.createDataFrame([(7, 3), (3, 9), (9, 1), (20, 30), (30, 25), (5, 5)], "a long, b long")
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        components = connected_components(links)
        assert components.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        assert sorted(map(tuple, components.collect())) == [
            (1, 1), (3, 1), (7, 1), (9, 1), (20, 20), (25, 20), (30, 20)]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_links_found_in_several_entries_are_returned_once():
    forest = near_duplicates.Forest()
    links = pa.table({"a": [1, 1, 2], "b": [2, 3, 3]})
    assert forest.new(links).to_pydict() == {"a": [1, 1], "b": [2, 3]}
    assert forest.new(links).num_rows == 0
    assert forest.new(pa.table({"a": [2, 7], "b": [7, 8]})).to_pydict() == {"a": [2, 7], "b": [7, 8]}
