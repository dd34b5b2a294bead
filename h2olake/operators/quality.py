"""Declarative data-quality rules evaluated on Spark.

A suite is a list of ``Rule`` specs. All counts of a suite come from one
aggregation over the table (one scan, partial aggregation per task), then the
per-rule results are unpacked into one row per rule. Example values of
failing rules are collected with a bounded per-rule limit that Spark applies
on the map side before the shuffle, so a rule failing on billions of rows
still moves at most ``limit`` values per task.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NOT_NULL = "expect_column_values_to_not_be_null"
BETWEEN = "expect_column_values_to_be_between"
MATCH_REGEX = "expect_column_values_to_match_regex"
NOT_MATCH_REGEX = "expect_column_values_to_not_match_regex"

CRITICAL = "critical"
WARNING = "warning"

# How many offending values to report per failing rule.
EXAMPLE_LIMIT = 20


@dataclass(frozen=True)
class Rule:
    """One expectation on one column."""

    rule_no: int
    expectation: str
    column: str
    min_value: float | None = None
    max_value: float | None = None
    regex: str | None = None
    severity: str = CRITICAL


def expect_not_null(rule_no: int, column: str, severity: str = CRITICAL) -> Rule:
    """NULL values are unexpected."""
    return Rule(rule_no, NOT_NULL, column, severity=severity)


def expect_between(rule_no: int, column: str, min_value: float, max_value: float, severity: str = CRITICAL) -> Rule:
    """Non-NULL values outside the inclusive bounds are unexpected; NULLs are skipped."""
    return Rule(rule_no, BETWEEN, column, min_value=min_value, max_value=max_value, severity=severity)


def expect_match_regex(rule_no: int, column: str, regex: str, severity: str = CRITICAL) -> Rule:
    """Non-NULL values not matching ``regex`` are unexpected; NULLs are skipped."""
    return Rule(rule_no, MATCH_REGEX, column, regex=regex, severity=severity)


def expect_not_match_regex(rule_no: int, column: str, regex: str, severity: str = CRITICAL) -> Rule:
    """Non-NULL values matching ``regex`` are unexpected; NULLs are skipped."""
    return Rule(rule_no, NOT_MATCH_REGEX, column, regex=regex, severity=severity)


# The suite declared for the sample summary report, in order.
SAMPLE_SUMMARY_SUITE = (
    expect_between(1, "year", 2016, 2025, severity=WARNING),
    expect_not_null(2, "inseecommuneprinc"),
    expect_match_regex(3, "inseecommuneprinc", r"^(?:\d{2}|2A|2B)\d{3}$"),
    expect_not_null(4, "nomcommuneprinc"),
    expect_not_match_regex(5, "nomcommuneprinc", r"^\s*$"),
    expect_between(6, "year", 2016, 2025),
    expect_not_null(7, "total_samples"),
    expect_between(8, "compliance_rate", 0.0, 1.0),
)


def whole_value_pattern(regex: str) -> str:
    """Java's ``$`` also matches before a final newline; anchor at the true end instead."""
    return re.sub(r"(?<!\\)\$$", r"\\z", regex)


def unexpected(rule: Rule) -> Column:
    """True on rows the rule does not accept (never NULL)."""
    c = F.col(rule.column)
    if rule.expectation == NOT_NULL:
        return c.isNull()
    if rule.expectation == BETWEEN:
        outside = (c < F.lit(rule.min_value)) | (c > F.lit(rule.max_value))
        return c.isNotNull() & outside
    text = c.cast("string")
    if rule.expectation == MATCH_REGEX:
        return c.isNotNull() & ~text.rlike(whole_value_pattern(rule.regex))
    if rule.expectation == NOT_MATCH_REGEX:
        return c.isNotNull() & text.rlike(whole_value_pattern(rule.regex))
    raise ValueError(f"unknown expectation {rule.expectation}")


def _missing(rule: Rule) -> Column:
    if rule.expectation == NOT_NULL:
        return F.lit(0).cast("long")
    return F.count_if(F.col(rule.column).isNull())


def validate(df: DataFrame, suite=SAMPLE_SUMMARY_SUITE) -> DataFrame:
    """One result row per rule, all counts from a single aggregation over ``df``.

    Columns: rule_no, column_name, element_count, missing_count,
    unexpected_count, unexpected_percent, success, expectation, severity,
    min_value, max_value. ``unexpected_percent`` is taken over all rows for
    not-NULL rules and over non-NULL rows otherwise, and is 0 with no
    denominator. A rule succeeds when nothing is unexpected.
    """
    aggs = [F.count(F.lit(1)).alias("_elements")]
    for r in suite:
        aggs.append(_missing(r).alias(f"_missing_{r.rule_no}"))
        aggs.append(F.count_if(unexpected(r)).alias(f"_unexpected_{r.rule_no}"))
    counts = df.agg(*aggs)

    structs = []
    for r in suite:
        elements = F.col("_elements")
        missing = F.col(f"_missing_{r.rule_no}")
        bad = F.col(f"_unexpected_{r.rule_no}")
        denominator = elements if r.expectation == NOT_NULL else elements - missing
        percent = F.when(denominator == 0, F.lit(0.0)).otherwise(F.lit(100.0) * bad / denominator)
        structs.append(
            F.struct(
                F.lit(r.rule_no).alias("rule_no"),
                F.lit(r.column).alias("column_name"),
                elements.alias("element_count"),
                missing.cast("long").alias("missing_count"),
                bad.cast("long").alias("unexpected_count"),
                percent.alias("unexpected_percent"),
                (bad == 0).alias("success"),
                F.lit(r.expectation).alias("expectation"),
                F.lit(r.severity).alias("severity"),
                F.lit(r.min_value).cast("double").alias("min_value"),
                F.lit(r.max_value).cast("double").alias("max_value"),
            )
        )
    return counts.select(F.inline(F.array(*structs)))


def unexpected_examples(df: DataFrame, suite=SAMPLE_SUMMARY_SUITE, limit: int = EXAMPLE_LIMIT) -> DataFrame:
    """Up to ``limit`` unexpected non-NULL values per failing rule, as sorted text.

    Rules whose only failures are NULLs have no row.
    """
    tagged = F.array(
        *[
            F.when(unexpected(r) & F.col(r.column).isNotNull(), F.struct(
                F.lit(r.rule_no).alias("rule_no"), F.col(r.column).cast("string").alias("value")
            ))
            for r in suite
        ]
    )
    failures = df.select(F.explode(tagged).alias("_f")).where(F.col("_f").isNotNull()).select("_f.*")
    w = Window.partitionBy("rule_no").orderBy("value")
    bounded = failures.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= limit)
    grouped = bounded.groupBy("rule_no").agg(F.array_sort(F.collect_list("value")).alias("examples"))
    return grouped.select("rule_no", F.size("examples").alias("example_count"), "examples")


def broken_rules(suite=SAMPLE_SUMMARY_SUITE) -> Column:
    """The numbers of the rules that do not accept a row, in order; empty for a sound row."""
    broken = [F.when(unexpected(r), F.lit(r.rule_no)) for r in sorted(suite, key=lambda r: r.rule_no)]
    return F.array_compact(F.array(*broken))


def with_details(results: DataFrame, df: DataFrame, suite=SAMPLE_SUMMARY_SUITE) -> DataFrame:
    """One row per rule of ``results``, with the rule's bounds or pattern and examples of offending values in ``df``.

    ``examples`` is NULL for rules that hold, or that only NULLs break.
    """
    number = lambda value: None if value is None else float(value)
    rules = [(r.rule_no, number(r.min_value), number(r.max_value), r.regex) for r in suite]
    bounds = df.sparkSession.createDataFrame(rules, "rule_no int, min_value double, max_value double, regex string")
    examples = unexpected_examples(df, suite).select("rule_no", "examples")
    return results.drop("min_value", "max_value").join(F.broadcast(bounds), "rule_no").join(examples, "rule_no", "left")


def summarize(results: DataFrame) -> DataFrame:
    """One row: overall success and counts of rules evaluated, passed and failed."""
    agg = results.agg(
        F.bool_and("success").alias("success"),
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if("success").alias("successful"),
        F.count_if(~F.col("success")).alias("unsuccessful"),
    )
    return agg.withColumn("success_percent", F.lit(100.0) * F.col("successful") / F.col("evaluated"))


def report(results: DataFrame) -> DataFrame:
    """Printable per-rule report with the suite's overall status on every row."""
    # ``results`` holds one row per rule of the suite, so one window over all
    # of it is a handful of rows in one task.
    suite = Window.partitionBy()
    passed = F.count_if("success").over(suite)
    total = F.count(F.lit(1)).over(suite)
    return results.select(
        "rule_no",
        "expectation",
        "column_name",
        "severity",
        F.when(F.col("success"), "SUCCESS").otherwise("FAILED").alias("status"),
        "element_count",
        "unexpected_count",
        "missing_count",
        F.format_string("%.2f", F.col("unexpected_percent")).alias("unexpected_percent_text"),
        F.when(passed == total, "SUCCESS").otherwise("FAILED").alias("suite_status"),
        F.format_string("%.1f", F.lit(100.0) * passed / total).alias("suite_percent_text"),
    )
