"""Document quality from a sparse ensemble of readable rules.

Shallow trees over text statistics propose rules: every path from a root is a
conjunction of comparisons. A logistic regression with a lasso penalty keeps the
few that matter and weighs them. The result is compiled into one Spark column
expression, so scoring needs no model on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.batches import short_batches
from quayside.session import ensure_checkpoint_dir

STATISTICS = ("log_words", "word_length", "distinct_words", "repeated_words", "repeated_lines",
              "capitals", "digits", "spaces", "sentence_marks", "other_marks", "bars",
              "exclamations")
# Labelled texts the rules are learned from, at most; those with the smallest hash.
LEARNED_TEXTS = 20_000
TREES, TREE_DEPTH, LASSO = 20, 3, 0.002

Condition = tuple[str, str, float]


class RuleModel(NamedTuple):
    """Weighted conjunctions; their sum is the log-odds of good quality."""

    rules: list[tuple[tuple[Condition, ...], float]]
    offset: float


def text_statistics(text: str | None) -> tuple[float, ...]:
    """STATISTICS of a whole text; shares of its words, lines or characters."""
    if not text:
        return (0.0,) * len(STATISTICS)
    words, lines = text.split(), [line for line in text.split("\n") if line]
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size, n_words = counts.sum(), max(1, len(words))
    capitals, small = counts[65:91].sum(), counts[97:123].sum()
    ends = counts[[33, 44, 46, 58, 59, 63]].sum()
    marks = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    return (float(np.log1p(len(words))), len(text) / n_words, len(set(words)) / n_words,
            sum(map(str.__eq__, words, words[1:])) / n_words,
            1 - len(set(lines)) / max(1, len(lines)), capitals / max(1, capitals + small),
            counts[48:58].sum() / size, (counts[32] + counts[9:14].sum()) / size, ends / size,
            (marks - ends) / size, counts[124] / size, counts[33] / size)


def with_statistics(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with a struct column ``statistics_`` of double STATISTICS."""
    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measure(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame([text_statistics(t) for t in part], columns=list(STATISTICS))

    return docs.withColumn("statistics_", measure(F.col(text)))


def tree_rules(description: str) -> set[tuple[Condition, ...]]:
    """Every path from a root in the text form of a tree ensemble, as sorted conditions."""
    rules, path = set(), []
    step = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)")
    for line in description.split("\n"):
        if (found := step.match(line)):
            indent, feature, sign, limit = found.groups()
            path = [(depth, c) for depth, c in path if depth < len(indent)]
            path.append((len(indent), (STATISTICS[int(feature)], sign, float(limit))))
            rules.add(tuple(sorted({c for _, c in path})))
        elif line.lstrip().startswith("Tree"):
            path = []
    return rules


def holds(rule: tuple[Condition, ...], statistics: str) -> Column:
    """Column: 1.0 where all conditions of a rule hold, else 0.0."""
    met = F.lit(True)
    for name, sign, limit in rule:
        value = F.col(f"{statistics}.{name}")
        met &= value <= limit if sign == "<=" else value > limit
    return F.when(met, 1.0).otherwise(0.0)


def fit_quality(docs: DataFrame, text: str, label: Column) -> RuleModel:
    """Learn rules from the texts whose ``label`` is 0 or 1.

    At most LEARNED_TEXTS of them, with the smallest hash of their text, take
    part. With one class among them, or none, the model has no rules.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    short_batches(docs.sparkSession)
    learned = (docs.select(F.col(text).alias("text_"), label.cast("double").alias("label"))
               .where(F.col("label").isin(0.0, 1.0))
               .orderBy(F.xxhash64("text_"), "label").limit(LEARNED_TEXTS))
    known = (with_statistics(learned, "text_").select("label", "statistics_.*")
             .transform(VectorAssembler(inputCols=list(STATISTICS), outputCol="measured").transform)
             .checkpoint())
    if known.select("label").distinct().count() < 2:
        return RuleModel([], 0.0)
    forest = RandomForestClassifier(featuresCol="measured", numTrees=TREES, maxDepth=TREE_DEPTH,
                                    seed=1).fit(known)
    rules = sorted(tree_rules(forest.toDebugString))
    columns = [f"rule_{i}" for i in range(len(rules))]
    matched = (known.select("label", F.struct(*STATISTICS).alias("s"))
               .select("label", *(holds(rule, "s").alias(c) for rule, c in zip(rules, columns))))
    fitted = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=LASSO).fit(
        VectorAssembler(inputCols=columns, outputCol="rules").transform(matched)
        .select("label", "rules").checkpoint())
    weights = fitted.coefficients.toArray()
    return RuleModel([(rule, float(w)) for rule, w in zip(rules, weights) if w], fitted.intercept)


def quality_score(statistics: str, model: RuleModel) -> Column:
    """The model as a column expression over a ``statistics_`` struct: 0 bad to 1 good."""
    odds = F.lit(model.offset)
    for rule, weight in model.rules:
        odds += holds(rule, statistics) * weight
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))


def held_out_fold() -> Column:
    """Rows no label is learned from: one in three, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score and decision of every document, with its fold."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = (spark.read.parquet(f"{tables}/labels.parquet")
              .where(~held_out_fold() & F.col("quality").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id")).limit(LEARNED_TEXTS))
    model = fit_quality(docs.join(F.broadcast(labels), "doc_id"), "text", F.col("quality"))
    return (with_statistics(docs, "text")
            .select("doc_id", held_out_fold().alias("held_out"),
                    quality_score("statistics_", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
