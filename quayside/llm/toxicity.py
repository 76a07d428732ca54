"""Toxicity scores from two class-conditional Kneser-Ney models of words.

One model is of toxic texts, the other of ordinary ones. As Kneser-Ney smoothing
does, they count in how many contexts a word stands, not how often; a context is
a whole text here, so that one text repeating a word proves nothing. Counts are
discounted by twice their sampling error and both models give the freed mass to
one shared estimate from all texts. A word seen in fewer than five labelled texts
of either class thus has equal likelihoods on both sides and favours neither.

A text is judged by its log-likelihood ratio per known word, by the likelihood
ratio of its average word and by the ratio of its most toxic one, so that a long
ordinary text doesn't drown one toxic expression. The number of known words counts
too, as long texts hold some odd word by chance. A logistic curve, fitted on
labelled texts that the word counts leave out, turns these into a score.

All counts and likelihoods are tables of words, which grow with the corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import ensure_checkpoint_dir

# Words are runs of letters and digits; beyond ASCII every character counts as one.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Share of each model's mass that the shared estimate gets.
SHARED_MASS = 0.1
UNLABELLED, ORDINARY, TOXIC = 0, 1, 2
# Rows of words, labels or texts sent whole to every executor (some 50 MB); more are
# joined by shuffling.
BROADCAST_WORDS, BROADCAST_LABELS = 500_000, 2_000_000
# What the curve weighs, and the aggregates of a text's word weights that give it.
EVIDENCE = {"mean": "avg(weight)", "strongest": "max(weight)",
            "average_word": "ln(avg(exp(weight)))", "known_words": "ln(1 + count(*))"}
# Steps of the logistic curve's fit, and cells per unit of evidence that it is fitted on.
FIT_STEPS, CELLS_PER_UNIT = 50, 4


class ToxicityModel(NamedTuple):
    """Words with their log-likelihood ratios, and the curve over a text's evidence.

    Without both toxic and ordinary labels there is no model and ``words`` is None.
    """

    words: DataFrame | None
    slopes: list[float]
    offset: float
    toxic_share: float


def small_side(rows: DataFrame, most: int) -> DataFrame:
    """``rows``, marked for broadcasting if there are at most ``most``."""
    return F.broadcast(rows) if rows.count() <= most else rows


def text_key(text: str) -> Column:
    """96 bits that stand for a text, so that scores are joined without moving texts."""
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"))


def text_words(docs: DataFrame, text: str, beside: Column) -> DataFrame:
    """(beside, word): each different word of each text; no row for null and empty texts.

    ``beside`` is computed once for a text, before its words become rows.
    """
    words = F.array_remove(F.array_distinct(F.split(F.lower(text), BETWEEN_WORDS)), "")
    return (docs.select(beside.alias("beside"), words.alias("words"))
            .select("beside", F.explode("words").alias("word")))


def word_evidence(docs: DataFrame, text: str, label: Column) -> DataFrame | None:
    """(word, weight): log-likelihood ratio, toxic over ordinary, of words that have one."""
    counts = (text_words(docs, text, label).withColumnRenamed("beside", "label")
              .groupBy("word").agg(F.count("*").alias("texts"),
                                   F.count_if(F.col("label") == TOXIC).alias("toxic"),
                                   F.count_if(F.col("label") == ORDINARY).alias("ordinary"))
              .checkpoint())

    def discounted(n: str) -> Column:
        return F.greatest(F.col(n) - 2 * F.sqrt(n), F.lit(0.0))

    total = counts.agg(F.sum("texts").alias("texts"), F.sum(discounted("toxic")).alias("toxic"),
                       F.sum(discounted("ordinary")).alias("ordinary")).first()
    if not total.toxic or not total.ordinary:
        return None
    shared = SHARED_MASS * F.col("texts") / total.texts

    def likelihood(n: str) -> Column:
        return (1 - SHARED_MASS) * discounted(n) / total[n] + shared

    return (counts.where((discounted("toxic") > 0) | (discounted("ordinary") > 0))
            .select("word", F.log(likelihood("toxic") / likelihood("ordinary")).alias("weight"))
            .checkpoint())


def text_evidence(docs: DataFrame, text: str, words: DataFrame) -> DataFrame:
    """(key, *EVIDENCE) of every different text that holds a known word.

    Copies of a text fall into one row and leave its figures as they are.
    """
    return (text_words(docs, text, text_key(text)).withColumnRenamed("beside", "key")
            .join(small_side(words, BROADCAST_WORDS), "word")
            .groupBy("key").agg(*(F.expr(value).alias(name) for name, value in EVIDENCE.items())))


def fit_curve(values: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Logistic weights of the columns of ``values`` and the offset, by Newton's method.

    ``toxic`` and ``ordinary`` count the texts of each row. Every text weighs the same,
    as equal classes would flag clean texts. A slight ridge keeps separable data finite.
    """
    weight = (toxic + ordinary) / (toxic + ordinary).sum()
    share = toxic / (toxic + ordinary)
    centre = weight @ values
    scale = np.sqrt(weight @ (values - centre) ** 2)
    scale[scale == 0] = 1.0
    design = np.column_stack([(values - centre) / scale, np.ones(len(values))]).T
    beta = np.zeros(len(design))
    for _ in range(FIT_STEPS):
        p = 1 / (1 + np.exp(-np.clip(beta @ design, -30, 30)))
        slope = design @ (weight * (share - p)) - 1e-3 * beta
        curve = (design * (weight * p * (1 - p))) @ design.T + 1e-3 * np.eye(len(design))
        beta += np.clip(np.linalg.solve(curve, slope), -2, 2)
    slopes = beta[:-1] / scale
    return np.append(slopes, beta[-1] - slopes @ centre)


def evidence_cells(docs: DataFrame, text: str, label: Column, words: DataFrame) -> pd.DataFrame:
    """Toxic and ordinary texts, counted by cells of like evidence, with each cell's averages.

    All evidence is a logarithm of counts, so cells stay few however many texts there
    are. Texts without known words are left out.
    """
    cells = [F.round(F.col(c) * CELLS_PER_UNIT).alias(f"{c}_cell") for c in EVIDENCE]
    return (docs.select(text_key(text).alias("key"), label.alias("label"))
            .join(text_evidence(docs, text, words), "key").groupBy(*cells)
            .agg(*(F.avg(c).alias(c) for c in EVIDENCE),
                 F.count_if(F.col("label") == TOXIC).alias("toxic"),
                 F.count_if(F.col("label") == ORDINARY).alias("ordinary")).toPandas())


def fit_toxicity(docs: DataFrame, text: str, label: Column) -> ToxicityModel:
    """Fit the two models on the texts whose ``label`` is ORDINARY or TOXIC.

    Texts of any other label only feed the shared counts. One labelled text in four
    is not counted for its class but serves to fit the curve, since a model thinks
    too well of texts it has seen; if these lack a class, all labelled texts serve.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    label = F.coalesce(label.cast("int"), F.lit(UNLABELLED))
    for_curve = F.coalesce(F.pmod(F.xxhash64(text), F.lit(4)) == 0, F.lit(False))
    words = word_evidence(docs, text, F.when(for_curve, UNLABELLED).otherwise(label))
    if words is None:
        return ToxicityModel(None, [], 0.0, 0.0)
    labelled = docs.where(label != UNLABELLED)
    scored = evidence_cells(labelled.where(for_curve), text, label, words)
    if not (scored["toxic"].sum() and scored["ordinary"].sum()):
        scored = evidence_cells(labelled, text, label, words)
    toxic, ordinary = (scored[c].to_numpy(float) for c in ("toxic", "ordinary"))
    values = scored[list(EVIDENCE)].to_numpy(float)
    *slopes, offset = map(float, fit_curve(values, toxic, ordinary))
    if slopes[-1] > 0:
        # Many known words may excuse an odd one but are no sign of toxicity themselves.
        *slopes, offset = map(float, fit_curve(values[:, :-1], toxic, ordinary))
        slopes.append(0.0)
    return ToxicityModel(words, slopes, offset, float(toxic.sum() / (toxic + ordinary).sum()))


def score_toxicity(docs: DataFrame, text: str, model: ToxicityModel) -> DataFrame:
    """(key, score) of the different texts with a known word; higher means likelier toxic.

    ``key`` is their ``text_key``. Texts without a row have ``blank_score``.
    """
    if model.words is None:
        return docs.select(text_key(text).alias("key"), F.lit(0.0).alias("score")).limit(0)
    evidence = sum((F.col(c) * slope for c, slope in zip(EVIDENCE, model.slopes)), F.lit(model.offset))
    return text_evidence(docs, text, model.words).select(
        "key", (1 / (1 + F.exp(-evidence))).alias("score"))


def blank_score(model: ToxicityModel) -> float:
    """Score of null and empty texts and of those without known words.

    Nothing speaks for either class, so it is the share of toxic texts; 0 without a model.
    """
    return model.toxic_share


def without_toxic(docs: DataFrame, text: str, model: ToxicityModel) -> DataFrame:
    """Rows of ``docs`` that are likelier ordinary; those without known words stay."""
    rejected = (score_toxicity(docs, text, model).where("score >= 0.5")
                .select(F.col("key").alias("rejected_")).checkpoint())
    return docs.join(small_side(rejected, BROADCAST_LABELS),
                     text_key(text) == F.col("rejected_"), "left_anti")


def with_labels(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``docs`` with ``toxic_label_``: the class of labelled rows that are not held out."""
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy(F.col("doc_id").alias("labelled_id_")).agg(F.max("toxic").alias("toxic_")))
    return (docs.join(small_side(known, BROADCAST_LABELS), F.col("doc_id") == F.col("labelled_id_"), "left")
            .withColumn("toxic_label_", F.when(~held_out & F.col("toxic_").isNotNull(),
                                               F.when(F.col("toxic_") == 1, TOXIC)
                                               .otherwise(ORDINARY)).otherwise(UNLABELLED))
            .drop("labelled_id_", "toxic_"))


def held_out_fold() -> Column:
    """Rows no label is learned from: one in five, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score and decision of every document, with its fold."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity(with_labels(docs, labels, held_out_fold()), "text",
                         F.col("toxic_label_"))
    scores = score_toxicity(docs, "text", model)
    return (docs.select("doc_id", held_out_fold().alias("held_out"), text_key("text").alias("key"))
            .join(scores, "key", "left")
            .select("doc_id", "held_out",
                    F.coalesce("score", F.lit(blank_score(model))).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
