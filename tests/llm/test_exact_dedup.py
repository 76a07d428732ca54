"""Exact duplicates against grouping in plain Python; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from quayside.llm.exact_dedup import DigestIndex, exact_duplicates, text_digest


def test_copies_against_plain_grouping(spark):
    draw = random.Random(1)
    texts = ["", None, "a", "A", "a ", "é", "é", "long " * 100_000, "hot"]
    rows = [(i * 7 - 300, draw.choice([*texts, "hot", "hot", "hot", "hot"]), "old")
            for i in range(200)]
    docs = spark.createDataFrame(rows, "id long, body string, keep_id string").repartition(5)
    groups: dict[str, list[int]] = {}
    for i, text, _ in rows:
        groups.setdefault(text or "", []).append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_duplicates(docs, "id", "body").collect()} == expected
    assert exact_duplicates(docs.limit(0), "id", "body").collect() == []


def test_shared_and_missing_ids(spark):
    docs = spark.createDataFrame(
        [(1, "x"), (1, "x"), (None, "x"), (None, "y"), (None, "y"), (2, "y2")], "doc_id long, text string")
    found = [tuple(r)[:4] for r in exact_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted(
        [(1, 1, 3, True)] * 2 + [(None, 1, 3, False)] + [(None, None, 2, True)] * 2 + [(2, 2, 1, True)],
        key=str)


def test_index_outlives_its_session_and_is_not_moved(spark, tmp_path):
    def digests(*rows):
        return (spark.createDataFrame(rows, "doc_id long, text string")
                .select("doc_id", text_digest("text").alias("digest")))

    index = DigestIndex(spark, str(tmp_path / "index"), buckets=5)
    index.add(digests((1, "a"), (2, "a"), (3, "b")))
    reopened = DigestIndex(spark, str(tmp_path / "index"), buckets=5)
    more = digests((9, "a"), (8, "c"))
    plan = reopened.missing(more)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1 and "Bucketed: true" in plan
    for _ in range(2):
        reopened.add(more)
    assert sorted(r.keep_id for r in reopened.entries().collect()) == [2, 3, 8]
