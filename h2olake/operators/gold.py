"""The six gold compliance reports, as DataFrame-to-DataFrame operators.

Reports group on the sample's own commune (``inseecommuneprinc``,
``nomcommuneprinc``), never on the commune of the joined link. Every
aggregate here is a plain grouped aggregation that Spark splits into a
map-side partial step and a final step, so a commune or network holding a
large share of the rows costs one partial row per task, not one hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from h2olake.functions.text import sample_year
from h2olake.operators.compliance import (
    is_non_compliance_event,
    measurement_is_compliant,
    sample_is_compliant,
)
from h2olake.operators.skew import lookup_join

COMMUNE = ["inseecommuneprinc", "nomcommuneprinc"]

# Watched parameters of the trend report: nitrate, E. coli and
# sulphite-reducing spores.
TREND_PARAMETERS = ("NO3", "ECOLI", "BSIR")

# A commune-year is flagged when it has more events than this.
ALERT_THRESHOLD = 2

EVENT_COLUMNS = [
    "referenceprel",
    "inseecommuneprinc",
    "nomcommuneprinc",
    "dateprel",
    "cdparametre",
    "libmajparametre",
    "valtraduite",
    "limitequal",
    "qualitparam",
]

TREND_COLUMNS = ["inseecommuneprinc", "nomcommuneprinc", "cdparametre", "libmajparametre", "dateprel", "valtraduite"]

LATEST_KEY = ["inseecommuneprinc", "cdreseau"]
LATEST_PAYLOAD = ["nomcommuneprinc", "nomreseau", "qualitparam", "libmajparametre", "valtraduite", "limitequal"]
LATEST_COLUMNS = [
    "inseecommuneprinc",
    "nomcommuneprinc",
    "cdreseau",
    "nomreseau",
    "dateprel",
    "qualitparam",
    "libmajparametre",
    "valtraduite",
    "limitequal",
]


def compliance_summary(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample counts and compliance rate per group.

    ``compliant_samples`` sums the three-valued compliance flag, so it is NULL
    only when the flag is unknown on every row of the group; otherwise unknown
    rows count as non-compliant. Rate and non-compliant count follow it.
    """
    agg = samples.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_samples"),
        F.sum(sample_is_compliant().cast("long")).alias("compliant_samples"),
    )
    return agg.select(
        *keys,
        "total_samples",
        "compliant_samples",
        (F.col("total_samples") - F.col("compliant_samples")).alias("non_compliant_samples"),
        (F.col("compliant_samples") / F.col("total_samples")).alias("compliance_rate"),
    )


def sample_summary(samples: DataFrame) -> DataFrame:
    """Per commune and calendar year of sampling: samples taken and share compliant.

    Given enriched samples, a sample counts once per link of its network; given
    cleaned samples, once.
    """
    with_year = samples.withColumn("year", sample_year("dateprel"))
    return compliance_summary(with_year, [*COMMUNE, "year"])


def param_stats(results: DataFrame) -> DataFrame:
    """Per commune, year and parameter: value range, mean and compliance counts."""
    grouped = results.withColumn("year", sample_year("dateprel")).groupBy(
        *COMMUNE, "year", "cdparametre", "libmajparametre"
    )
    agg = grouped.agg(
        F.min("valtraduite").alias("min_value"),
        F.max("valtraduite").alias("max_value"),
        F.avg("valtraduite").alias("avg_value"),
        F.sum(measurement_is_compliant().cast("long")).alias("compliant_count"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        *COMMUNE,
        "year",
        "cdparametre",
        "libmajparametre",
        "min_value",
        "max_value",
        "avg_value",
        "compliant_count",
        (F.col("_rows") - F.col("compliant_count")).alias("non_compliant_count"),
    )


def non_compliance_events(results: DataFrame) -> DataFrame:
    """Every enriched measurement with verdict 'N' or a value above its limit."""
    return results.where(is_non_compliance_event()).select(*EVENT_COLUMNS)


def trend_series(
    results: DataFrame, codes: Sequence[str] = TREND_PARAMETERS, code_column: str = "cdparametre"
) -> DataFrame:
    """Rows of the watched parameters, unaggregated, for time-series charts."""
    return results.where(F.col(code_column).isin(*codes)).select(*TREND_COLUMNS)


def latest_rows(results: DataFrame) -> DataFrame:
    """The most recent measurement row per commune and network, with the time that decides between rows of one date.

    The latest date of each pair is found first, in a hash table, and only rows of that
    date are compared in full. Comparing all rows would sort them all: Spark aggregates
    texts by sorting. Structs order NULL fields first, so a dated row always beats an
    undated one. Among rows of the latest date the pick is the one with the latest
    time, then the largest remaining fields.
    """
    payload = ["heureprel", *LATEST_PAYLOAD]
    # NULL communes and networks are groups of their own, so keys are compared as a whole.
    dated = results.select(F.struct(*LATEST_KEY).alias("pair"), "dateprel", *payload)
    newest = results.groupBy(*LATEST_KEY).agg(F.max("dateprel").alias("newest")).select(F.struct(*LATEST_KEY).alias("pair"), "newest")
    last = lookup_join(dated, newest, ["pair"]).where(F.col("dateprel").eqNullSafe(F.col("newest")))
    latest = last.groupBy("pair").agg(F.max(F.struct("dateprel", *payload)).alias("latest"))
    return latest.select("pair.*", "latest.*")


def latest_status(results: DataFrame) -> DataFrame:
    """The most recent measurement row per commune and network."""
    return latest_rows(results).select(*LATEST_COLUMNS)


def alerts(events: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Per commune and year with events: event count, flagged above ``threshold``."""
    counted = (
        events.withColumn("year", sample_year("dateprel"))
        .groupBy(*COMMUNE, "year")
        .agg(F.count(F.lit(1)).alias("alerts_count"))
    )
    return counted.withColumn("alert_flag", F.col("alerts_count") > F.lit(threshold))
