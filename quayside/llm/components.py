"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import few_tasks


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); component is the smallest id.

    Each step hangs the neighbours of a node from the smallest of them, first the
    larger ones, then the smaller ones, until every node hangs from its root. The
    steps grow with the logarithm of the graph's size. No node's neighbours are
    gathered; only their minimum is.
    """
    size = links.count()  # no step makes more rows than twice as many
    tree = few_tasks(links.where("a <> b")
                     .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), size).checkpoint()
    ends = F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    state = None
    while True:
        both = tree.select(F.inline(F.array(*ends)))
        least = both.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        larger = few_tasks(both.join(least, F.col("a") == F.col("u")).where("b > a")
                           .select(F.col("b").alias("a"), F.least("u", "m").alias("b")), size)
        root = larger.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        hung = few_tasks(larger.join(root, F.col("a") == F.col("u"))
                         .select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                 F.col("m").alias("b")), size)
        tree = few_tasks(hung.distinct(), size).checkpoint()
        found = tree.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            roots = tree.select("b").distinct()
            return few_tasks(tree.select(F.col("a").alias("id"), F.col("b").alias("component"))
                             .union(roots.select("b", "b")), size).checkpoint()
        state = found
