"""Following parent links to the end of each chain.

Each node has at most one outgoing link. A chain ends successfully at an end
node, is ``broken`` where a link is NULL or points at a missing node, and is a
``cycle`` when it revisits a node without reaching an end.

The walk uses pointer doubling: every round, each unfinished node jumps to
where its current target would jump, so after k rounds it has followed 2^k
links. Every round is one distributed join and a checkpoint, and the number of
rounds grows with the logarithm of the longest chain, never with the number of
nodes or the size of any group of nodes sharing an ancestor.

Nodes still unfinished after enough rounds to cover every node lie in or lead
into a cycle. Their depth is the number of distinct nodes they reach: the
tail length to the cycle (found by binary lifting over the stored jump tables)
plus the cycle's length (found by labelling each cycle with its smallest node
through the same doubling).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import ensure_checkpoint_dir


def _freeze(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def walk_links(nodes: DataFrame, id_col: str, next_col: str, is_end: Column) -> DataFrame:
    """Resolve every node's chain.

    Returns ``id, final, hops, status``: ``final`` is the end node for ``ok``
    chains and the last existing node for ``broken`` ones (NULL for cycles);
    ``hops`` counts links followed, and for a cycle the links followed until
    the first revisit."""
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    base = nodes.select(F.col(id_col).alias("id"), F.col(next_col).alias("nxt"),
                        F.coalesce(is_end, F.lit(False)).alias("_end"))
    ids = base.select(F.col("id").alias("_known")).distinct()
    start = base.join(ids, F.col("nxt") == F.col("_known"), "left").select(
        "id",
        F.when(F.col("_end"), F.col("id"))
         .when(F.col("_known").isNull(), F.col("id")).otherwise(F.col("nxt")).alias("ptr"),
        F.when(F.col("_end") | F.col("_known").isNull(), F.lit(0)).otherwise(F.lit(1))
         .cast("long").alias("dist"),
        F.when(F.col("_end"), F.lit("ok"))
         .when(F.col("_known").isNull(), F.lit("broken")).alias("status"))
    state = _freeze(start)
    total = state.count()
    rounds_needed = max(1, (max(total, 1) - 1).bit_length() + 1)
    jumps = [state.where(F.col("status").isNull()).select("id", "ptr")]
    for _ in range(rounds_needed):
        if state.where(F.col("status").isNull()).limit(1).count() == 0:
            break
        target = state.select(F.col("id").alias("_t"), F.col("ptr").alias("_tptr"),
                              F.col("dist").alias("_tdist"), F.col("status").alias("_tstatus"))
        pending = state.where(F.col("status").isNull()).join(
            target, F.col("ptr") == F.col("_t"), "inner")
        moved = pending.select("id", F.col("_tptr").alias("ptr"),
                               (F.col("dist") + F.col("_tdist")).alias("dist"),
                               F.col("_tstatus").alias("status"))
        state = _freeze(state.where(F.col("status").isNotNull()).unionByName(moved))
        jumps.append(state.where(F.col("status").isNull()).select("id", "ptr"))
    done = state.where(F.col("status").isNotNull()).select(
        "id", F.col("ptr").alias("final"), F.col("dist").alias("hops"), "status")
    stuck = state.where(F.col("status").isNull())
    if stuck.limit(1).count() == 0:
        return done
    return done.unionByName(_cycle_depths(stuck, jumps))


def _cycle_depths(stuck: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """Depth of nodes caught in cycles: tail length plus cycle length.

    ``jumps[k]`` maps each such node to the node 2^k links ahead."""
    on_cycle = stuck.select(F.col("ptr").alias("c")).distinct()
    on_cycle = _freeze(on_cycle)
    cyc = on_cycle.withColumnRenamed("c", "_c")
    # Smallest node of each cycle, by doubling the window of nodes seen.
    label = jumps[0].join(cyc, F.col("id") == F.col("_c"), "left_semi").select(
        "id", F.least("id", "ptr").alias("m"))
    for k in range(1, len(jumps)):
        ahead = jumps[k - 1].join(cyc, F.col("id") == F.col("_c"), "left_semi")
        other = label.select(F.col("id").alias("_j"), F.col("m").alias("_jm"))
        label = _freeze(ahead.join(label, "id").join(other, F.col("ptr") == F.col("_j"))
                        .select("id", F.least("m", "_jm").alias("m")))
    lengths = label.groupBy("m").agg(F.count(F.lit(1)).alias("cycle_len"))
    # Tail length: the longest jumps that stay off the cycle, largest first.
    cur = stuck.select("id", F.col("id").alias("cur"), F.lit(0).cast("long").alias("tail"))
    for k in range(len(jumps) - 1, -1, -1):
        step = jumps[k].select(F.col("id").alias("_from"), F.col("ptr").alias("_to"))
        nxt = cur.join(step, F.col("cur") == F.col("_from"), "left").join(
            cyc, F.col("_to") == F.col("_c"), "left")
        cur = _freeze(nxt.select(
            "id",
            F.when(F.col("_to").isNotNull() & F.col("_c").isNull(), F.col("_to"))
             .otherwise(F.col("cur")).alias("cur"),
            F.when(F.col("_to").isNotNull() & F.col("_c").isNull(),
                   F.col("tail") + F.lit(1 << k)).otherwise(F.col("tail")).alias("tail")))
    in_cycle = cur.join(cyc, F.col("cur") == F.col("_c"), "left").select(
        "id", (F.col("tail") + F.when(F.col("_c").isNull(), F.lit(1)).otherwise(F.lit(0)))
        .alias("tail"))
    reach = stuck.select("id", "ptr").join(label.select(F.col("id").alias("ptr"), "m"), "ptr")
    return (in_cycle.join(reach, "id").join(lengths, "m")
            .select("id", F.lit(None).cast(stuck.schema["ptr"].dataType).alias("final"),
                    (F.col("tail") + F.col("cycle_len")).cast("long").alias("hops"),
                    F.lit("cycle").alias("status")))
