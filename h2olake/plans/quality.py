"""Jobs that check the sample summary report against the declared data-quality suite.

The summary is built from the feeds exactly as the gold report is; checking
never raises on failure, it reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from h2olake.operators import gold, quality
from h2olake.plans.layers import WaterLayers
from h2olake.session import ensure_checkpoint_dir
from h2olake.sources.catalog import save_version

RULE_COLUMNS = [
    "rule_no",
    "column_name",
    "element_count",
    "missing_count",
    "unexpected_count",
    "unexpected_percent",
    "success",
]

VALIDATION_TABLE = "validation_results"
VALIDATION_NAMESPACE = "gold"


def sample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample summary report built from the feeds, the table the rules check."""
    return gold.sample_summary(WaterLayers(spark, data_dir).enriched_samples)


def _rules(numbers: set[int]) -> tuple:
    return tuple(r for r in quality.SAMPLE_SUMMARY_SUITE if r.rule_no in numbers)


def expect_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules 2, 4 and 7: commune code, commune name and sample total are never NULL."""
    return quality.validate(sample_summary(spark, data_dir), _rules({2, 4, 7})).select(*RULE_COLUMNS)


def expect_between_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules 1, 6 and 8: years within 2016-2025, compliance rate within 0-1."""
    return quality.validate(sample_summary(spark, data_dir), _rules({1, 6, 8})).select(*RULE_COLUMNS)


def expect_match_regex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 3: commune codes are two digits or 2A/2B, then three digits."""
    return quality.validate(sample_summary(spark, data_dir), _rules({3})).select(*RULE_COLUMNS)


def expect_not_match_regex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 5: commune names are not blank."""
    return quality.validate(sample_summary(spark, data_dir), _rules({5})).select(*RULE_COLUMNS)


def validate_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight rules, one result row each, from one pass over the summary."""
    return quality.validate(sample_summary(spark, data_dir))


def unexpected_examples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 offending values per failing rule of the suite."""
    return quality.unexpected_examples(sample_summary(spark, data_dir))


def validation_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the suite: overall success and rules passed and failed."""
    return quality.summarize(quality.validate(sample_summary(spark, data_dir)))


def validate_summary_table(summary: DataFrame, properties: dict[str, str] | None = None) -> DataFrame:
    """Validates a stored summary and stores the per-rule report; returns it without bounds and examples."""
    report = quality.report(quality.validate(summary))
    comment = "Data-quality results of the sample summary report"
    detailed = quality.with_details(report, summary)
    return save_version(detailed, VALIDATION_TABLE, VALIDATION_NAMESPACE, comment=comment, properties=properties)[1].select(report.columns)


def computed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample summary, computed once and kept: a row per commune and year."""
    ensure_checkpoint_dir(spark)
    return sample_summary(spark, data_dir).checkpoint()


def validate_sample_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-rule report with the suite status; failures are reported, not raised.

    The stored table also has the bounds of each rule and examples of offending values.
    """
    return validate_summary_table(computed_summary(spark, data_dir))


def publish_validated_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the summary rows that pass all rules; returns the others with the rules they break.

    Stores ``published_sample_summary``, ``quarantined_sample_summary`` and, per rule, its
    bounds, counts and examples in ``published_summary_rules``.
    """
    summary = computed_summary(spark, data_dir)
    checked = summary.withColumn("broken_rules", quality.broken_rules())
    sound = F.size("broken_rules") == 0
    for name, rows, comment in (
        ("published_sample_summary", checked.where(sound).drop("broken_rules"), "Sample summary rows that pass the data-quality rules"),
        ("published_summary_rules", quality.with_details(quality.validate(summary), summary), "Data-quality rules of the published sample summary"),
    ):
        save_version(rows, name, VALIDATION_NAMESPACE, comment=comment)
    comment = "Sample summary rows held back, with the rules they break"
    held_back = save_version(checked.where(~sound), "quarantined_sample_summary", VALIDATION_NAMESPACE, comment=comment)[1]
    return held_back.select(*gold.COMMUNE, "year", "broken_rules")


def validation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation report of the sample summary, stored as a table (same as validating it)."""
    return validate_sample_summary_job(spark, data_dir)
