"""What the communes that a network serves get from it.

A sample names one main commune, but its network may serve many. A commune is served
from the start date of its first link to the network, or always if a link has no date.
Samples and measurements are therefore reduced to networks and days before they are
joined to communes, so a network that serves a large city or fills a third of the feed
costs a few rows per day, and several districts never count twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from h2olake.functions.text import pad_code, sample_year
from h2olake.operators.compliance import is_non_compliance_event, sample_is_compliant
from h2olake.operators.feeds import NETWORK_KEY, SAMPLE_KEY


def served_communes(links: DataFrame) -> DataFrame:
    """One row per network and commune it serves, with the date it began (``since``, NULL: always)."""
    undated = F.max(F.col("debutalim").isNull())
    since = F.when(~undated, F.min("debutalim"))
    named = links.where("inseecommune IS NOT NULL AND cdreseau IS NOT NULL")
    return named.groupBy("cdreseau", "inseecommune").agg(since.alias("since"))


def _served_on(day: str) -> Column:
    return F.col("since").isNull() | (F.col("since") <= F.col(day))


def served_compliance(samples: DataFrame, links: DataFrame) -> DataFrame:
    """Sample compliance per served commune and year, each sample once per commune.

    Unlike the sample summary, an unknown conformity flag counts as non-compliant.
    """
    days = (
        samples.where("cdreseau IS NOT NULL AND dateprel IS NOT NULL")
        .groupBy("cdreseau", "dateprel")
        .agg(F.count(F.lit(1)).alias("samples"), F.count_if(sample_is_compliant()).alias("compliant"))
    )
    served = days.join(served_communes(links), NETWORK_KEY).where(_served_on("dateprel"))
    sums = [F.sum(c).alias(c) for c in ("samples", "compliant")]
    per_network = served.groupBy("inseecommune", sample_year("dateprel").alias("year"), "cdreseau").agg(*sums)
    yearly = per_network.groupBy("inseecommune", "year").agg(F.count(F.lit(1)).alias("networks"), *sums)
    return yearly.withColumn("rate", F.col("compliant") / F.col("samples"))


def sampled_networks(samples: DataFrame) -> DataFrame:
    """The networks and dates of each sample reference, where both are known."""
    return samples.where("cdreseau IS NOT NULL AND dateprel IS NOT NULL").select(*SAMPLE_KEY, "cdreseau", "dateprel").distinct()


def is_number(column: str) -> Column:
    """Whether a value is set and finite."""
    c = F.col(column)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def latest_values(results: DataFrame, samples: DataFrame, links: DataFrame) -> DataFrame:
    """The most recent value of each parameter in every served commune.

    ``results`` are cleaned measurements with ``unified_code``. Of the latest date all
    measurements count, from all networks: ``highest_value`` is the largest, and
    ``above_limit`` tells whether one lies above its own limit (NULL: none has a limit).
    """
    over = F.max(F.col("valtraduite") > F.col("limitequal"))
    values = [F.max("valtraduite").alias("highest_value"), over.alias("above_limit")]
    measured = results.where(is_number("valtraduite")).where("unified_code IS NOT NULL")
    # One row per sample and parameter before the shuffle to its network.
    per_sample = measured.groupBy(*SAMPLE_KEY, F.col("unified_code").alias("parameter")).agg(*values)
    found = per_sample.join(sampled_networks(samples), SAMPLE_KEY)
    # A commune that a network served on any of its days was also served on the last one.
    daily = found.groupBy("cdreseau", "parameter", "dateprel").agg(F.max("highest_value").alias("highest_value"), F.max("above_limit").alias("above_limit"))
    newest = F.max(F.struct("dateprel", "highest_value", "above_limit")).alias("newest")
    last = daily.groupBy("cdreseau", "parameter").agg(newest).select("cdreseau", "parameter", "newest.*")
    served = last.join(served_communes(links), NETWORK_KEY).where(_served_on("dateprel"))
    per_day = served.groupBy("inseecommune", "parameter", "dateprel").agg(F.max("highest_value").alias("highest_value"), F.max("above_limit").alias("above_limit"))
    return per_day.groupBy("inseecommune", "parameter").agg(newest).select(
        "inseecommune", "parameter", F.col("newest.dateprel").alias("last_date"), "newest.highest_value", "newest.above_limit"
    )


def network_people(population: DataFrame) -> DataFrame:
    """People that each network supplies; a commune given several figures counts once, with the largest."""
    coded = population.select(pad_code("inseecommune", 5).alias("commune"), pad_code("cdreseau", 9).alias("cdreseau"), "population")
    known = coded.where("commune IS NOT NULL AND cdreseau IS NOT NULL AND population > 0")
    return known.groupBy("cdreseau", "commune").agg(F.max("population").alias("people")).groupBy("cdreseau").agg(F.sum("people").alias("people"))


def people_exposed(results: DataFrame, samples: DataFrame, population: DataFrame) -> DataFrame:
    """How many people were supplied by networks that were tested for a parameter, and by those that failed it.

    ``results`` are cleaned measurements with ``unified_code``. A network fails a year
    with its first non-compliance event.
    """
    per_sample = (
        results.where("unified_code IS NOT NULL")
        .groupBy(*SAMPLE_KEY, F.col("unified_code").alias("parameter"))
        .agg(F.max(is_non_compliance_event()).alias("fails"))
    )
    found = per_sample.join(sampled_networks(samples), SAMPLE_KEY)
    yearly = found.groupBy("parameter", sample_year("dateprel").alias("year"), "cdreseau").agg(F.max("fails").alias("fails"))
    totals = yearly.join(network_people(population), NETWORK_KEY).groupBy("parameter", "year").agg(
        F.count(F.lit(1)).alias("networks"),
        F.sum("people").alias("people_tested"),
        F.sum(F.when(F.col("fails"), F.col("people")).otherwise(F.lit(0).cast("long"))).alias("people_exposed"),
    )
    return totals.withColumn("share", F.col("people_exposed") / F.col("people_tested"))
