"""Data quality checks, the publication gate and constraint audits.

A check names a column, a type, a level (``error`` blocks publication,
``warning`` only reports) and, for metric checks, an assertion written as a
Spark SQL predicate over ``value`` such as ``value <= 40000.00``.

All scalar checks of a suite run as one fused aggregate over the input, so the
table is scanned once whatever the number of checks; each uniqueness check adds
one grouped count on its column. The report has one row per check:
``check, check_type, column_name, level, metric double, passed boolean``.

Row-share checks (complete, unique, contained_in, non_negative, name, email,
url) report the passing fraction but decide on integer counts; on empty input
they pass with a NULL metric. Metric checks (size, min, max, sum, mean,
standard_deviation, min_length, max_length) fail when the metric is NULL.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.patterns import EMAIL_PATTERN, NAME_PATTERN, URL_PATTERN

REPORT_COLUMNS = ("check", "check_type", "column_name", "level", "metric", "passed")
REPORT_SCHEMA = ("check string, check_type string, column_name string, level string, "
                 "metric double, passed boolean")

SHARE_TYPES = {"complete", "unique", "contained_in", "non_negative", "name", "email", "url"}
METRIC_TYPES = {"size", "min", "max", "sum", "mean", "standard_deviation", "min_length",
                "max_length"}
LEVELS = {"error", "warning"}


@dataclass(frozen=True)
class Check:
    """One data quality check."""

    type: str
    column: str | None = None
    assertion: str | None = None
    level: str = "error"
    values: tuple = ()

    def __post_init__(self):
        if self.type not in SHARE_TYPES | METRIC_TYPES:
            raise ValueError(f"unknown check type {self.type!r}")
        if self.level not in LEVELS:
            raise ValueError(f"unknown check level {self.level!r}")
        if self.type == "size":
            if self.column is not None:
                raise ValueError("a size check takes no column")
        elif self.column is None:
            raise ValueError(f"a {self.type} check needs a column")
        if self.type in METRIC_TYPES and not self.assertion:
            raise ValueError(f"a {self.type} check needs an assertion over value")

    @property
    def name(self) -> str:
        return "size_size" if self.type == "size" else f"{self.column}_{self.type}"


def assertion_holds(assertion: str, metric: str) -> Column:
    """An assertion over ``value`` evaluated on the column ``metric``."""
    return F.expr(re.sub(r"\bvalue\b", metric, assertion))


def row_passes(check: Check) -> Column:
    """Whether one row passes a row-share check (never NULL)."""
    c = F.col(check.column)
    if check.type == "complete":
        cond = c.isNotNull()
    elif check.type == "contained_in":
        cond = c.isNull() | c.isin(*check.values)
    elif check.type == "non_negative":
        cond = c.isNull() | (c >= 0)
    else:
        pattern = {"name": NAME_PATTERN, "email": EMAIL_PATTERN, "url": URL_PATTERN}[check.type]
        cond = c.cast("string").rlike(pattern)
    return F.coalesce(cond, F.lit(False))


def _share_counts(check: Check) -> Column:
    """Count of passing rows for the row-share checks computed in the fused pass."""
    return F.count_if(row_passes(check))


def _metric(check: Check) -> Column:
    c = F.col(check.column) if check.column else None
    return {
        "size": lambda: F.count(F.lit(1)),
        "min": lambda: F.min(c),
        "max": lambda: F.max(c),
        "sum": lambda: F.sum(c),
        "mean": lambda: F.avg(c),
        "standard_deviation": lambda: F.stddev_pop(c),
        "min_length": lambda: F.min(F.length(c)),
        "max_length": lambda: F.max(F.length(c)),
    }[check.type]().cast("double")


def _report_row(i: int, check: Check, metric: Column, passed: Column) -> Column:
    return F.struct(F.lit(i).alias("_idx"), F.lit(check.name).alias("check"),
                    F.lit(check.type).alias("check_type"),
                    F.lit(check.column).cast("string").alias("column_name"),
                    F.lit(check.level).alias("level"), metric.cast("double").alias("metric"),
                    passed.alias("passed"))


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """The quality report of ``checks`` over ``df``, in the order given."""
    spark = df.sparkSession
    scalar = [(i, c) for i, c in enumerate(checks) if c.type != "unique"]
    unique = [(i, c) for i, c in enumerate(checks) if c.type == "unique"]
    parts: list[DataFrame] = []
    if scalar:
        aggs = [F.count(F.lit(1)).alias("_n")]
        for i, c in scalar:
            if c.type in SHARE_TYPES:
                aggs.append(_share_counts(c).alias(f"_g{i}"))
            else:
                aggs.append(_metric(c).alias(f"_m{i}"))
        fused = df.agg(*aggs)
        rows = []
        for i, c in scalar:
            if c.type in SHARE_TYPES:
                metric = F.try_divide(F.col(f"_g{i}").cast("double"), F.col("_n").cast("double"))
                passed = F.col(f"_g{i}") == F.col("_n")
            else:
                metric = F.col(f"_m{i}")
                passed = F.coalesce(F.col(f"_m{i}").isNotNull() & assertion_holds(c.assertion, f"_m{i}"),
                                    F.lit(False))
            rows.append(_report_row(i, c, metric, passed))
        parts.append(fused.select(F.inline(F.array(*rows))))
    for i, c in unique:
        counts = df.where(F.col(c.column).isNotNull()).groupBy(c.column).count()
        agg = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("_nn"),
                         F.coalesce(F.sum(F.when(F.col("count") == 1, F.col("count"))),
                                    F.lit(0)).alias("_once"))
        metric = F.try_divide(F.col("_once").cast("double"), F.col("_nn").cast("double"))
        parts.append(agg.select(F.inline(F.array(
            _report_row(i, c, metric, F.col("_once") == F.col("_nn"))))))
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.orderBy("_idx").select(*REPORT_COLUMNS)


def gate_passes(report: DataFrame) -> bool:
    """True when no error-level check failed."""
    row = report.agg(F.count_if((F.col("level") == "error") & ~F.col("passed")).alias("bad")).first()
    return row is None or int(row["bad"]) == 0


def audit(df: DataFrame, checks: Sequence[Check]) -> tuple[DataFrame, bool]:
    """Run the checks once and return the report (one row per check, held as
    a small local frame so writing it and gating on it do not run the checks
    again) and whether the gate passes."""
    rows = run_checks(df, checks).collect()
    report = df.sparkSession.createDataFrame(rows, REPORT_SCHEMA)
    passed = not any(r["level"] == "error" and not r["passed"] for r in rows)
    return report, passed


def gate_row(report: DataFrame) -> DataFrame:
    """The report's gate as one more report row: passed when no error failed."""
    return report.agg(
        F.lit("gate").alias("check"), F.lit("gate").alias("check_type"),
        F.lit(None).cast("string").alias("column_name"), F.lit("error").alias("level"),
        F.lit(None).cast("double").alias("metric"),
        (F.count_if((F.col("level") == "error") & ~F.col("passed")) == 0).alias("passed"))


def key_constraint_audit(df: DataFrame, name: str, columns: Sequence[str],
                         primary: bool) -> DataFrame:
    """Duplicated and missing key values of one primary or unique key.

    Unique keys skip rows with any NULL part; a primary key counts them in
    ``null_rows``. duplicate_keys = values held by more than one row,
    duplicate_rows = rows holding them."""
    any_null = reduce_or([F.col(c).isNull() for c in columns])
    counted = (df.select(*columns, any_null.alias("_null"))
               .groupBy(*columns, "_null").agg(F.count(F.lit(1)).alias("_rows")))
    return counted.agg(
        F.lit(name).alias("constraint_name"),
        F.count_if(~F.col("_null") & (F.col("_rows") > 1)).cast("long").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(~F.col("_null") & (F.col("_rows") > 1), F.col("_rows"))),
                   F.lit(0)).cast("long").alias("duplicate_rows"),
        (F.coalesce(F.sum(F.when(F.col("_null"), F.col("_rows"))), F.lit(0)) if primary
         else F.lit(0)).cast("long").alias("null_rows"))


def reduce_or(conds: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def foreign_key_orphans(child: DataFrame, child_col: str, parent: DataFrame,
                        parent_col: str, name: str) -> DataFrame:
    """Child values with no parent row and how many child records hold each.

    A NULL child value passes. The child side is counted per value before the
    anti-join, so a value held by a large share of the rows shuffles as one
    partial count per task."""
    counts = (child.where(F.col(child_col).isNotNull())
              .groupBy(F.col(child_col).alias("orphan_value"))
              .agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(parent_col).alias("orphan_value")).distinct()
    return (counts.join(parents, "orphan_value", "left_anti")
            .select(F.lit(name).alias("foreign_key"), F.col("orphan_value").cast("long"),
                    F.col("child_rows").cast("long")))


def row_rule_violations(df: DataFrame, key: str, rules: dict[str, Column]) -> DataFrame:
    """One row per record and violated rule; a rule holds where it is true.

    A rule that evaluates to NULL counts as violated."""
    flagged = df.select(F.col(key), F.explode(F.array(*[
        F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()
    ])).alias("rule"))
    return flagged.where(F.col("rule").isNotNull())
