"""Removal of benchmark passages from training text, in built-in functions only.

Benchmark items are cut into windows of ten consecutive words. Every window is
filed under the longest two neighbours in it, which are seldom common words, and
this table is broadcast. Each document is scanned once: a bit map of fixed size
passes over nearly all of its words, and only where two neighbours are found in
the table are the words around them compared with whole windows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
# Windows broadcast at once (some 30 MB); a larger benchmark is scanned for in parts.
WINDOWS_PER_PASS = 50_000
# The bit map of filed neighbours: 64 bits in each of so many numbers.
BIT_MAP_NUMBERS = 4096


def words(text: Column) -> Column:
    """Runs of a-z, digits and non-ASCII letters, A-Z lower-cased; null has none."""
    found = F.array_remove(F.split(F.translate(text, UPPER, LOWER), NO_WORD), "")
    return F.coalesce(found, F.array().cast("array<string>"))


def neighbours(held: str, word: Column, at: Column) -> Column:
    """Hash of the word at a place and the one after it."""
    return F.xxhash64(word, F.get(held, at + 1))


def benchmark_windows(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """(item_id, window, anchor, offset): every window and where it is filed.

    An item of fewer words than a window, but not none, is one window; a single
    word is filed under itself.
    """
    held = items.select(F.col(item_id).cast("string").alias("item_id"), words(F.col(text)).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - (WINDOW_WORDS - 1)))
    windows = (held.where(F.size("w") > 0).withColumn("start", F.explode(starts))
               .select("item_id", F.slice("w", F.col("start"), WINDOW_WORDS).alias("window"))
               .distinct())
    filed = F.array_max(F.transform("window", lambda word, i: F.struct(
        F.coalesce(F.length(word) + F.length(F.get("window", i + 1)), F.lit(0)).alias("length"),
        neighbours("window", word, i).alias("hash"), i.alias("at"))))
    return windows.select("item_id", "window", filed["hash"].alias("anchor"),
                          filed["at"].alias("offset"))


def bit_place(value: Column) -> tuple[Column, Column]:
    """(number, bit) of a hash in the bit map; numbers count from 1."""
    return (F.pmod(value, F.lit(BIT_MAP_NUMBERS)).cast("int") + 1,
            F.pmod(F.shiftright(value, 32), F.lit(64)).cast("int"))


def bit_map(windows: DataFrame) -> Column:
    """Constant array in which the bits of all anchors are set."""
    number, bit = bit_place(F.col("anchor"))
    rows = (windows.select(number.alias("number"), bit.alias("bit")).distinct()
            .groupBy("number").agg(F.collect_list("bit").alias("bits")).collect())
    numbers = [0] * BIT_MAP_NUMBERS
    for row in rows:
        value = sum(1 << b for b in row.bits)
        numbers[row.number - 1] = value - (1 << 64) if value >> 63 else value
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")


def window_hits(docs: DataFrame, keys: list[str], text: str, windows: DataFrame) -> DataFrame:
    """(keys, n_words, start, size, item_id): every occurrence of a window.

    ``start`` counts words from 0. Each document has at least one row; where no
    window occurs the last three columns are null.
    """
    known = windows.agg(F.count("*").alias("n"), F.min(F.size("window")).alias("least")).first()
    parts = 1 + known.n // WINDOWS_PER_PASS
    scanned = docs.select(*keys, words(F.col(text)).alias("w"))

    def scan(part: int) -> DataFrame:
        chosen = windows.where(F.pmod(F.xxhash64("item_id", "window"), F.lit(parts)) == part)
        bits = bit_map(chosen)

        def places(value) -> Column:
            def place(word: Column, i: Column) -> Column:
                number, bit = bit_place(value(word, i))
                return F.when(F.getbit(F.get(bits, number - 1), bit) == 1, i)
            return F.array_compact(F.transform("w", place))

        def occurrences(value) -> DataFrame:
            found = scanned.select(*keys, "w", F.explode_outer(places(value)).alias("at"))
            start = F.col("at") - F.col("offset")
            return (found.withColumn("hash", value(F.get("w", F.col("at")), F.col("at")))
                    .join(F.broadcast(chosen), (F.col("hash") == F.col("anchor")) & (start >= 0)
                          & (F.slice("w", F.greatest(start, F.lit(0)) + 1, F.size("window"))
                             == F.col("window")), "left")
                    .select(*keys, F.size("w").cast("long").alias("n_words"),
                            F.when(F.col("item_id").isNotNull(), start).alias("start"),
                            F.size("window").alias("size"), "item_id"))

        hits = occurrences(lambda word, i: neighbours("w", word, i))
        if known.least == 1:
            single = occurrences(lambda word, i: F.xxhash64(word))
            hits = hits.where("size > 1 or size is null").union(single.where("size = 1"))
        return hits

    return reduce(DataFrame.union, map(scan, range(parts)))


def contamination(docs: DataFrame, keys: list[str], text: str, items: DataFrame) -> DataFrame:
    """(keys, n_words, hit_words, items) of every document; ``keys`` tell rows apart.

    ``hit_words`` are the places, from 0, of all words inside a window's
    occurrence and ``items`` the ids of the items found, both in order.
    """
    hits = window_hits(docs, keys, text, benchmark_windows(items, "item_id", "text"))
    spans = F.collect_set(F.when(F.col("item_id").isNotNull(), F.struct("start", "size")))
    covered = F.flatten(F.transform(spans, lambda s: F.sequence(
        s["start"], s["start"] + s["size"] - 1)))
    return hits.groupBy(*keys).agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(covered)).alias("hit_words"),
        F.array_sort(F.collect_set("item_id")).alias("items"))


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document, and those that stand in passages of the benchmark."""
    docs = (spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
            .withColumn("row_", F.monotonically_increasing_id()))
    found = contamination(docs, ["doc_id", "row_"], "text",
                          spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))
