"""Exact duplicates by a persistent index of text digests.

The index is a table with one row per distinct text, bucketed and sorted by the
text's SHA-256 digest. New documents are reduced to one row per digest, matched
against the index by a sort-merge anti-join that leaves the index where it lies,
and what the index lacks is appended. A text that is in the index keeps its entry,
so adding documents again changes nothing.

Texts are equal when they are the same character for character; a null text
counts as empty. Only digests and ids are shuffled, never texts, and copies are
combined before the shuffle, so a text that a third of all rows hold costs one row
per task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import ensure_checkpoint_dir, new_run_dir

ENTRIES = "digest binary, keep_id bigint"


def text_digest(text: str) -> Column:
    """SHA-256 of a whole text in UTF-8."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))


class DigestIndex:
    """The index stored in folder ``location``; one that exists there is opened.

    ``buckets`` is fixed when the index is made: by default the session's number of
    shuffle partitions, so that joins meet it without moving it. Who opens an index
    has to state the number it was made with.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = f"text_digests_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} ({ENTRIES}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
                  f"LOCATION '{location}'")

    def entries(self) -> DataFrame:
        """(digest, keep_id) of every distinct text."""
        return self.spark.table(self.table)

    def missing(self, digests: DataFrame) -> DataFrame:
        """One row per digest that the index lacks, with the largest of its ids.

        ``digests`` holds (doc_id, digest). Ids of null count as the smallest. The rows
        per digest are a checkpoint, as the optimiser would else match every copy with
        the index before it combines them.
        """
        new = (digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
               .checkpoint().repartition(self.buckets, "digest"))
        return new.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, digests: DataFrame) -> None:
        """Append what the index lacks, as one more file in each bucket."""
        self.missing(digests).select("digest", "keep_id").write.insertInto(self.table)


def labelled_copies(digests: DataFrame, index: DigestIndex) -> DataFrame:
    """``digests`` with keep_id, group_size and kept of every row.

    Most texts come once and are their own group. Only the digests that come more
    than once are looked up in the index and joined with the rows. They are a checkpoint
    of their own, which lets Spark split the rows of a very frequent text over tasks.
    """
    groups = (digests.groupBy("digest").agg(F.count("*").alias("group_size"))
              .where("group_size > 1").join(index.entries(), "digest").checkpoint())
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (digests.join(groups, "digest", "left")
            .select("doc_id", keep.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    keep.eqNullSafe(F.col("doc_id")).alias("kept"), "digest"))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of ``docs``.

    Of equal texts the row with the largest id stays. Rows that share id and text
    are all marked kept, and so are rows without an id whose text no row with an id
    holds. No rows give no rows; other columns are ignored.

    Documents enter the index in two loads, the larger ids first, as the entry that
    comes first stays.
    """
    spark = docs.sparkSession
    work = new_run_dir(spark, "digests")
    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_digest(text).alias("digest"))
     .write.parquet(f"{work}/documents"))
    digests = spark.read.parquet(f"{work}/documents")
    middle = digests.agg(F.expr("(min(doc_id) div 2) + (max(doc_id) div 2)")).first()[0]
    later = F.coalesce(F.col("doc_id") > F.lit(middle).cast("long"), F.lit(False))
    index = DigestIndex(spark, f"{work}/index")
    index.add(digests.where(later))
    index.add(digests.where(~later))
    return (labelled_copies(digests, index)
            .withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest"))


def duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
