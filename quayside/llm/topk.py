"""Exact top-k search by distributed selection on score histograms.

Every query is scored against every vector, block by block. Instead of sorting
the scores, each pass counts them in a histogram per query and narrows the range
that must hold the k-th best score, until the range is that one score. A last
pass keeps the scores above it and, of those equal to it, the smallest ids that
still fit. What leaves a task is a few counts or rows per query, however many
vectors it has scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Vectors in a block, and queries in a block: a task holds one of each at a time.
VECTORS_PER_BLOCK = 2048
QUERIES_PER_BLOCK = 512
# Each pass splits the range of possible scores of a query into so many parts.
BINS = 512
# Products are summed exactly in single precision below this size.
SINGLE_EXACT = 1 << 24
# Scores must lie below this size, so that their distances fit in 64 bits.
LARGEST_SCORE = (1 << 62) - 1
# Every shard gets a copy of the queries; so many for each core balance the work.
SHARDS_PER_CORE = 4


def whole_vectors(rows: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """(vec_id, v): components as floor(scale * x), for vectors without odd ones.

    Rows whose id or vector is null, or that hold a null or non-finite
    component, are left out.
    """
    x = F.col("v").cast("array<double>")
    usable = ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("v"))
            .where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & usable)
            .select("vec_id", F.transform(x, lambda c: F.floor(c * scale)).alias("v")))


def blocks(vectors: DataFrame, size: int, *extra: str) -> DataFrame:
    """(width, ids, matrix, ...): vectors of equal width packed by ``size``.

    ``extra`` long columns are packed beside the ids. The rows of a partition are
    packed as they come, so nothing is shuffled.
    """
    def packed(width: int, rows: list[tuple]) -> pd.DataFrame:
        columns = {name: [np.array([row[i] for row in rows], "int64").tobytes()]
                   for i, name in enumerate(["ids", "matrix", *extra])}
        return pd.DataFrame({"width": [width], **columns})

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list[tuple]] = {}
        for part in parts:
            for row in part[["vec_id", "v", *extra]].itertuples(index=False, name=None):
                rows = waiting.setdefault(len(row[1]), [])
                rows.append(row)
                if len(rows) == size:
                    yield packed(len(row[1]), waiting.pop(len(row[1])))
        for width, rows in waiting.items():
            yield packed(width, rows)

    schema = ", ".join(["width int", *(f"{c} binary" for c in ("ids", "matrix", *extra))])
    return vectors.mapInPandas(pack, schema)


def block_pairs(queries: DataFrame, vectors: DataFrame, shards: int) -> DataFrame:
    """Every query block beside every vector block of the same width.

    The stated query set is copied once to each shard of vector blocks.
    """
    asked = (blocks(queries, QUERIES_PER_BLOCK, "low", "need")
             .withColumnsRenamed({"ids": "query_ids", "matrix": "query_matrix"})
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    held = (blocks(vectors, VECTORS_PER_BLOCK)
            .withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int")))
    return held.join(asked, ["width", "shard"])


class Scored:
    """Scores of one query block against one vector block.

    ``low`` is where the range that holds a query's k-th best score begins and
    ``need`` how many scores of that range are among the best k.
    """

    def __init__(self, row):
        self.ids = np.frombuffer(row.ids, "int64")
        self.queries, self.low, self.need = (
            np.frombuffer(part, "int64") for part in (row.query_ids, row.low, row.need))
        a = np.frombuffer(row.query_matrix, "int64").reshape(len(self.queries), row.width)
        b = np.frombuffer(row.matrix, "int64").reshape(len(self.ids), row.width)
        most = row.width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
        kind = np.float32 if most < SINGLE_EXACT else np.float64 if most < 2 ** 53 else np.int64
        self.scores = (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
        self.other = self.queries[:, None] != self.ids[None, :]


def range_counts(pairs: DataFrame, step: int) -> DataFrame:
    """(query_id, need, low, n): scores per part of each query's range.

    Each of the range's BINS parts is ``step`` wide. Of a block only the best
    parts that together hold ``need`` scores are sent: the score sought cannot
    lie below the one that a single block would give.
    """
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples(index=False):
                block = Scored(row)
                cells = (block.scores - block.low[:, None]) // step
                inside = (cells >= 0) & (cells < BINS) & block.other
                cells += np.arange(len(cells))[:, None] * BINS
                counts = np.bincount(cells[inside], minlength=len(cells) * BINS)
                counts = counts.reshape(-1, BINS)
                above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
                query, cell = np.nonzero((counts > 0) & (above < block.need[:, None]))
                yield pd.DataFrame({
                    "query_id": block.queries[query], "need": block.need[query],
                    "low": block.low[query] + cell * step, "n": counts[query, cell]})

    return (pairs.mapInPandas(count, "query_id long, need long, low long, n long")
            .groupBy("query_id", "need", "low").agg(F.sum("n").alias("n")))


def best_rows(pairs: DataFrame) -> DataFrame:
    """(query_id, vec_id, score) above each query's k-th score, and the ties that may fit."""
    def keep(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples(index=False):
                block = Scored(row)
                order = np.argsort(block.ids, kind="stable")
                scores, other = block.scores[:, order], block.other[:, order]
                tied = (scores == block.low[:, None]) & other
                kept = (((scores > block.low[:, None]) & other)
                        | (tied & (tied.cumsum(axis=1) <= block.need[:, None])))
                query, at = np.nonzero(kept)
                yield pd.DataFrame({"query_id": block.queries[query],
                                    "vec_id": block.ids[order][at], "score": scores[query, at]})

    return pairs.mapInPandas(keep, "query_id long, vec_id long, score long")


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query.

    Both tables hold (vec_id, v) with whole components. Vectors of another width
    and the query's own id are no candidates; equal scores go to the smaller id;
    with fewer than ``k`` candidates all are returned. A query id that comes
    twice is asked once, with its smallest vector. Scores beyond LARGEST_SCORE are
    not supported; large components that lead to smaller ones are.
    """
    size = vectors.agg(
        F.count("*").alias("n"), F.max(F.size("v")).alias("width"),
        F.max(F.array_max(F.transform("v", F.abs))).alias("most")).first()
    reach = min((size.width or 1) * max(1, size.most or 1) ** 2, LARGEST_SCORE)
    shards = min(1 + size.n // VECTORS_PER_BLOCK,
                 SHARDS_PER_CORE * vectors.sparkSession.sparkContext.defaultParallelism)
    passes = 1
    while BINS ** passes < 2 * reach + 1:
        passes += 1
    asked = queries.groupBy("vec_id").agg(F.min("v").alias("v"))
    ranged = asked.withColumns({"low": F.lit(-reach).cast("long"), "need": F.lit(k).cast("long")})
    best_first = Window.partitionBy("query_id").orderBy(F.desc("low"))
    for left in reversed(range(passes)):
        counts = range_counts(block_pairs(ranged, vectors, shards), BINS ** left)
        reached = F.sum("n").over(best_first)
        # The part where the count reaches what is needed; the last part if none does.
        found = (counts.withColumn("before", reached - F.col("n")).where("before < need")
                 .groupBy(F.col("query_id").alias("vec_id"))
                 .agg(F.min(F.struct("low", (F.col("need") - F.col("before")).alias("need")))
                      .alias("part")))
        ranged = asked.join(found, "vec_id").select("vec_id", "v", "part.low", "part.need")
    by_rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best_rows(block_pairs(ranged, vectors, shards))
            .withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"),
                            "vec_id", "embedding", scale=64)
    return top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)
