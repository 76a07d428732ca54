"""Near-duplicate documents by a multi-index join of min-hash signatures.

A signature has 32 symbols, and two texts differ in about one symbol in four
where a quarter of their shingles differ. The symbols are split into 8 chunks of
4. By the pigeonhole principle two signatures with at most 15 different symbols
have a chunk with at most one difference, so each chunk is filed once for every
symbol that may be wrong, and every such pair shares an entry. Texts that share
one are candidates; their full shingle sets decide.

Candidates also carry 256 symbols of 2 bits. Pairs in which too few of these agree
are dropped before any text is moved; a pair that is similar enough falls below
that threshold less than once in a million times.

Groups of equal texts are one entry. In an entry of many texts not all pairs are
tried: texts are first compared with one hub, and what is linked already needs no
second link. Pairs of texts that stay apart in spite of a shared entry are all
compared in the end, so no link between different texts is lost. In large entries
that happens block by block inside tasks, which return what hangs together instead
of every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.batches import few_tasks, rows_of, short_batches
from quayside.llm.components import connected_components
from quayside.llm.shingles import Hasher, chunks, shingle_sets
from quayside.session import ensure_checkpoint_dir, new_run_dir

SIMILAR_PERCENT = 75
CHUNKS, CHUNK_SYMBOLS = 8, 4
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
# Agreement is counted on so many small symbols. In texts that are just similar
# enough 208 agree on average (standard deviation 6.2), at 50 % similarity 160.
SMALL_SYMBOLS, LEAST_AGREEING = 256, 177
# Entries with more texts are compared inside tasks, in blocks of so many.
TEXTS_IN_PAIRS, TEXTS_PER_BLOCK = 32, 256
# A task remembers the links of about so many texts; beyond that it starts anew.
TEXTS_IN_FOREST = 500_000
# Full shingle sets are compared in blocks of about so many texts and shingles at most.
SETS_PER_BLOCK, SHINGLES_PER_BLOCK = 1024, 500_000
# Texts of up to so many bytes in all are sent to the pairs, not the pairs to the texts.
BROADCAST_BYTES = 32_000_000
# Rounds with another hub each go on while they link more than this share of the texts.
WORTHWHILE_SHARE = 0.01


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SMALL_SYMBOLS smallest hashes, one per hash function, of each run of shingles."""
    draw = np.random.default_rng(77).integers(0, 2 ** 32, (2, SMALL_SYMBOLS), dtype=np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat((folded ^ a) * (b | np.uint32(1)), starts)
                     for a, b in draw.T], axis=1)


def index_keys(signature: np.ndarray) -> np.ndarray:
    """Entries of each signature: every chunk, with each of its symbols left out in turn."""
    keys = []
    for chunk in range(CHUNKS):
        symbols = signature[:, chunk * CHUNK_SYMBOLS:(chunk + 1) * CHUNK_SYMBOLS].astype(np.uint64)
        for wrong in range(CHUNK_SYMBOLS):
            key = np.full(len(symbols), chunk * CHUNK_SYMBOLS + wrong + 1, np.uint64)
            for i in range(CHUNK_SYMBOLS):
                if i != wrong:
                    key = (key ^ symbols[:, i]) * np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(29)
            keys.append(key.astype(np.int64))
    return np.stack(keys, axis=1)


def small_symbols(signature: np.ndarray) -> np.ndarray:
    """The signature's symbols cut to 2 bits each, 32 in a number."""
    cut = (signature * np.uint32(0x9E3779B1) >> np.uint32(30)).astype(np.uint64)
    shifts = np.arange(32, dtype=np.uint64) * np.uint64(2)
    return (cut.reshape(len(cut), -1, 32) << shifts).sum(axis=2, dtype=np.uint64).astype(np.int64)


def agreeing(left: str, right: str) -> Column:
    """Number of equal small symbols: the pairs of bits in which two arrays do not differ."""
    differing = F.lit(0)
    for i in range(SMALL_SYMBOLS // 32):
        bits = F.get(left, F.lit(i)).bitwiseXOR(F.get(right, F.lit(i)))
        bits = bits.bitwiseOR(F.shiftright(bits, 1))
        differing += F.bit_count(bits.bitwiseAND(F.lit(0x5555555555555555)))
    return F.lit(SMALL_SYMBOLS) - differing


def sketches(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, n_shingles, set_key, keys, small): size, digest and index of each shingle set.

    Texts without words have no digest and no entries.
    """
    def sketch(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for part in parts:
            texts, ids = part["text"].tolist(), part["doc_id"].to_numpy()
            for start, end in chunks(texts):
                shingles, at = hasher.shingles(texts[start:end])
                filled = np.flatnonzero(np.diff(at))
                sizes = np.zeros(end - start, np.int64)
                digests, keys, small = ([None] * (end - start) for _ in range(3))
                if len(filled):
                    signature = signatures(shingles, at[filled])
                    for i, own, cut in zip(filled, index_keys(signature), small_symbols(signature)):
                        held = np.unique(shingles[at[i]:at[i + 1]])
                        sizes[i], keys[i], small[i] = len(held), own, cut
                        again = held * (held >> np.uint64(31) | np.uint64(1))
                        digests[i] = (f"{len(held):x}-{held.sum(dtype=np.uint64):x}-"
                                      f"{again.sum(dtype=np.uint64):x}")
                yield pd.DataFrame({"doc_id": ids[start:end], "n_shingles": sizes,
                                    "set_key": digests, "keys": keys, "small": small})

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .where("doc_id is not null")
            .mapInPandas(sketch, "doc_id long, n_shingles long, set_key string, keys array<long>,"
                                 " small array<long>"))


def shared_shingles(left: Column, right: Column) -> Column:
    """Column: whether two texts share SIMILAR_PERCENT of their joint shingles."""
    @F.pandas_udf("boolean")
    def similar(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hasher = Hasher()
        for a, b in parts:
            found = []
            for x, y in zip(shingle_sets(hasher, a.tolist()), shingle_sets(hasher, b.tolist())):
                both = len(np.intersect1d(x, y, assume_unique=True))
                found.append(both > 0 and 100 * both >= SIMILAR_PERCENT * (len(x) + len(y) - both))
            yield pd.Series(found, dtype=bool)

    return similar(left, right)


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose full texts are similar enough.

    Only texts in a pair are moved, and where few texts make many pairs, only once.
    """
    texts = rows_of(texts, "doc_id", pairs.select("a").union(pairs.select("b"))).checkpoint()
    if (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) <= BROADCAST_BYTES:
        texts = F.broadcast(texts)
    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .where(shared_shingles(F.col("text_a"), F.col("text_b"))).select("a", "b"))


def hung_together(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.Table:
    """(a, b): each id with the smallest that it reaches, given which of ``a`` and ``b`` are linked.

    As many rows as ids at most, however many links there are.
    """
    none = np.iinfo(np.int64).max
    ids, low_a, low_b = np.concatenate([a, b]), a, b
    while True:
        to_b = np.minimum(low_b, np.where(linked, low_a[:, None], none).min(axis=0, initial=none))
        to_a = np.minimum(low_a, np.where(linked, to_b, none).min(axis=1, initial=none))
        if (to_a == low_a).all() and (to_b == low_b).all():
            break
        low_a, low_b = to_a, to_b
    low = np.concatenate([low_a, low_b])
    return pa.table({"a": low[low != ids], "b": ids[low != ids]})


class Forest:
    """Links that a task has returned, to tell those that connect nothing new."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def root(self, text: int) -> int:
        above = self.above
        while (up := above.setdefault(text, text)) != text:
            above[text] = above[up]
            text = up
        return text

    def new(self, links: pa.Table) -> pa.Table:
        """Those of the ``links`` (a, b) that connect what none before them did."""
        if len(self.above) > TEXTS_IN_FOREST:
            self.above.clear()
        fresh = []
        for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist()):
            a, b = self.root(a), self.root(b)
            fresh.append(a != b)
            self.above[max(a, b)] = min(a, b)
        return links.filter(pa.array(fresh, pa.bool_()))


def alike(large: DataFrame, n_entries: int) -> DataFrame:
    """(id, cluster, n): texts of entries with many texts that open pairs of like sketches connect.

    Blocks of an entry meet one another, two at a time. Like texts share many entries, so
    a task returns only links that connect something new: one row per text at most.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts(cell: pa.Scalar) -> list[np.ndarray]:
            held = cell.values
            return [*(held.field(i).to_numpy() for i in range(3)),
                    held.field(3).flatten().to_numpy().reshape(len(held), -1).view(np.uint64)]

        forest = Forest()
        for batch in batches:
            for row in range(batch.num_rows):
                a, b = (texts(batch.column(name)[row]) for name in ("texts", "others"))
                agreeing = np.full((len(a[0]), len(b[0])), SMALL_SYMBOLS, np.int16)
                for x, y in zip(a[3].T, b[3].T):
                    bits = x[:, None] ^ y
                    bits = (bits | bits >> np.uint64(1)) & np.uint64(0x5555555555555555)
                    agreeing -= np.bitwise_count(bits)
                n, m = a[2][:, None], b[2]
                near = ((agreeing >= LEAST_AGREEING) & (a[1][:, None] != b[1])
                        & (100 * np.minimum(n, m) >= SIMILAR_PERCENT * np.maximum(n, m)))
                yield from forest.new(hung_together(near, a[0], b[0])).to_batches()

    blocks = F.floor(F.col("n_texts") / TEXTS_PER_BLOCK) + 1
    packed = (large.groupBy("key", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"))
              .agg(F.collect_list(F.struct("id", "component", "n", "small")).alias("texts")))
    others = packed.select("key", F.col("block").alias("other"), F.col("texts").alias("others"))
    met = packed.withColumn("other", F.explode(F.sequence(F.lit(0), "block"))).join(others, ["key", "other"])
    near = few_tasks(met, n_entries).mapInArrow(compare, "a long, b long").distinct().checkpoint()
    return (connected_components(near).withColumnRenamed("component", "cluster")
            .join(large.groupBy("id").agg(F.max("n").alias("n")), "id"))


def shared_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``a`` shares with each set of ``b``."""
    sets, width = [*a, *b], 4096
    _, column, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = held_by > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[part], column[part] - start] = 1
        counts += holds[:len(a)] @ holds[len(a):].T
    return counts.astype(np.int64)


def links_within(clusters: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b): links that connect what full shingle sets connect within each cluster.

    All texts of a cluster are compared with one another, two blocks in a task.
    """
    def compare(rows: pa.Table) -> pa.Table:
        block, ids = rows["block"].to_numpy(), rows["doc_id"].to_numpy()
        sets = list(shingle_sets(Hasher(), rows["text"].to_pylist()))
        a, b = (np.flatnonzero(block == side) for side in (block.min(), block.max()))
        both = shared_counts([sets[i] for i in a], [sets[i] for i in b])
        sizes = np.array([len(s) for s in sets])
        joint = sizes[a][:, None] + sizes[b] - both
        return hung_together((both > 0) & (100 * both >= SIMILAR_PERCENT * joint), ids[a], ids[b])

    sizes = clusters.groupBy("cluster").agg(F.greatest(
        F.floor(F.count("*") / SETS_PER_BLOCK), F.floor(F.sum("n") / SHINGLES_PER_BLOCK)).alias("last"))
    placed = (clusters.join(sizes, "cluster")
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("last") + 1))
              .select("id", "cluster", "block",
                      F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("other")))
    return (rows_of(texts, "doc_id", clusters.select("id")).join(placed, F.col("doc_id") == F.col("id"))
            .select("cluster", F.least("block", "other").alias("low"),
                    F.greatest("block", "other").alias("high"), "block", "doc_id", "text")
            .groupBy("cluster", "low", "high").applyInArrow(compare, "a long, b long"))


def still_open(labelled: DataFrame, n_entries: int) -> DataFrame:
    """Entries whose texts are not all in one component, with their size and ``main`` component."""
    by_component = few_tasks(labelled.groupBy("key", "component").agg(F.count("*").alias("n_texts")),
                             n_entries)
    mixed = (by_component.groupBy("key")
             .agg(F.count("*").alias("n_components"), F.max_by("component", "n_texts").alias("main"),
                  F.sum("n_texts").alias("n_texts"))
             .where("n_components > 1").select("key", "main", "n_texts"))
    return few_tasks(labelled.join(mixed, "key"), n_entries).checkpoint()


def open_pairs(still: DataFrame, n_entries: int, hubs: bool) -> DataFrame:
    """(a, b): candidate pairs of texts that share an entry but no component yet.

    With ``hubs`` each entry's texts meet one of them only: the text that shares
    entries with the most others, as the source of many edited copies does.
    Without, all open pairs are returned; of an entry's largest component only the
    pairs with other texts are looked at.
    """
    if not hubs:
        other = still.where("component <> main")
        once = (F.col("component") == F.col("main")) | (F.col("id") < F.col("hub"))
    else:
        met = still.groupBy("id").agg(F.sum("n_texts").alias("met"))
        other = few_tasks(still.join(met, "id"), n_entries).groupBy("key").agg(F.max(F.struct(
            "met", "id", "component", "n", "small")).alias("hub")).select("key", "hub.*")
        once = F.lit(True)
    other = other.select("key", F.col("id").alias("hub"), F.col("component").alias("hub_component"),
                         F.col("n").alias("hub_n"), F.col("small").alias("hub_small"))
    near = (still.join(other, "key")
            .where((F.col("component") != F.col("hub_component")) & once
                   & (100 * F.least("n", "hub_n") >= SIMILAR_PERCENT * F.greatest("n", "hub_n"))
                   & (agreeing("small", "hub_small") >= LEAST_AGREEING))
            .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")))
    return few_tasks(near, n_entries).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document that has an id.

    Documents are linked where 75 % of their joint five-word shingles are shared;
    ``component_id`` is the smallest id reachable over links and ``kept`` marks the
    document of that id. Documents without words are linked with nothing. Rows that
    share an id count as linked.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    short_batches(spark)
    work = new_run_dir(spark, "near-duplicates")
    sketches(docs, doc_id, text).write.parquet(f"{work}/sketches")
    sketched = spark.read.parquet(f"{work}/sketches")
    # One entry per distinct set; its smallest id stands for it.
    (sketched.where("set_key is not null").groupBy("set_key")
     .agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys"), F.first("small").alias("small"),
          F.first("n_shingles").alias("n")).write.parquet(f"{work}/sets"))
    sets = spark.read.parquet(f"{work}/sets")
    # Most entries hold one text and go; the others then get what is compared.
    filed = sets.select("id", F.explode("keys").alias("key"))
    shared = filed.groupBy("key").agg(F.count("*").alias("n_texts")).where("n_texts > 1")
    n_texts = sketched.count()
    entries = few_tasks(few_tasks(filed.join(shared, "key").select("key", "id"), n_texts)
                        .join(sets.select("id", "n", "small"), "id")
                        .select("key", "id", "n", "small"), n_texts).checkpoint()
    n_entries = entries.count()
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    labelled = entries.withColumn("component", F.col("id"))
    links = tried = components = None
    every_pair = False
    while True:
        still = still_open(labelled, n_entries)
        if every_pair:
            many = F.col("n_texts") > TEXTS_IN_PAIRS
            within = links_within(alike(still.where(many), n_entries).checkpoint(), texts)
            still = still.where(~many)
        pairs = open_pairs(still, n_entries, not every_pair)
        pairs = few_tasks(pairs.join(tried, ["a", "b"], "left_anti") if tried else pairs,
                          n_entries).checkpoint()
        found = confirmed(pairs, texts)
        found = few_tasks((found.union(within) if every_pair else found).distinct(), n_entries).checkpoint()
        n_found = found.count()
        if n_found:
            links = links.union(found) if links else found
            components = connected_components(links)
        if every_pair:
            break
        tried = tried.union(pairs) if tried else pairs
        if components:
            labelled = (entries.join(components, "id", "left")
                        .withColumn("component", F.coalesce("component", "id")))
        every_pair = n_found <= WORTHWHILE_SHARE * n_texts

    component = F.coalesce("set_id", "doc_id")
    members = sketched.join(sets.select("set_key", F.col("id").alias("set_id")), "set_key", "left")
    if components:
        members = members.join(components, F.col("set_id") == F.col("id"), "left")
        component = F.coalesce("component", "set_id", "doc_id")
    return members.select("doc_id", "n_shingles", component.alias("component_id"),
                          (F.col("doc_id") == component).alias("kept"))


def duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document and which of each group is kept."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
