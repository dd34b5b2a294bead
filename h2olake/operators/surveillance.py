"""How contamination and measured values develop over time in a network."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from h2olake.functions.text import decimal_comma, sample_year
from h2olake.operators.compliance import NOT_CONFORM, is_non_compliance_event, sample_is_compliant
from h2olake.operators.feeds import SAMPLE_KEY
from h2olake.operators.supply import is_number, sampled_networks
from h2olake.session import ensure_checkpoint_dir

DAYS_PER_YEAR = 365.25
# A series needs this many dates for a trend.
LEAST_DATES = 3
# Slower rises than this share of the limit per year give no forecast.
LEAST_RISE = 0.001
ROUNDED_DIGITS = 9

# A result below the detection limit: the sign, the limit, and perhaps a unit.
BELOW_DETECTION = r"(?s)^< *([0-9]+(?:[.,][0-9]+)?)(?: .*)?\z"
FLAGS = ["plvconformitebacterio", "plvconformitechimique"]


def contamination_incidents(results: DataFrame, samples: DataFrame) -> DataFrame:
    """Every run of failing sampling dates per network and parameter, with its recovery.

    ``results`` are cleaned measurements with ``unified_code``. A date fails when one of
    its measurements is a non-compliance event. An incident ends with the next clean
    date; ``recovery_date`` and ``days_to_recovery`` are NULL while there is none.
    """
    per_sample = (
        results.where("unified_code IS NOT NULL")
        .groupBy(*SAMPLE_KEY, F.col("unified_code").alias("parameter"))
        .agg(F.max(is_non_compliance_event()).alias("fails"))
    )
    series = ["cdreseau", "parameter"]
    dates = per_sample.join(sampled_networks(samples), SAMPLE_KEY).groupBy(*series, "dateprel").agg(F.max("fails").alias("fails"))
    # A window holds one row per sampling date of a network and parameter.
    in_order = Window.partitionBy(*series).orderBy("dateprel")
    clean_date = F.when(~F.col("fails"), F.col("dateprel"))
    ahead = in_order.rowsBetween(1, Window.unboundedFollowing)
    followed = dates.withColumns(
        {"recovery_date": F.first(clean_date, ignorenulls=True).over(ahead), "clean_before": F.count(clean_date).over(in_order)}
    )
    incidents = followed.where("fails").groupBy(*series, "clean_before").agg(
        F.min("dateprel").alias("first_date"),
        F.max("dateprel").alias("last_date"),
        F.count(F.lit(1)).alias("failing_dates"),
        F.min("recovery_date").alias("recovery_date"),
    )
    days = F.datediff("recovery_date", "first_date").alias("days_to_recovery")
    return incidents.select(*series, "first_date", "last_date", "failing_dates", "recovery_date", days)


def limit_forecast(results: DataFrame, samples: DataFrame) -> DataFrame:
    """Trend of each parameter in each network, and the years until it crosses the limit.

    ``results`` are distinct cleaned measurements with ``unified_code``. The least-squares
    line is computed from partial sums, so no series is gathered. ``years_left`` is set
    where the trend rises noticeably and is still within the lowest limit in use.
    """
    measured = results.where(is_number("valtraduite")).where("unified_code IS NOT NULL")
    points = measured.select(*SAMPLE_KEY, F.col("unified_code").alias("parameter"), "valtraduite", "limitequal").join(
        sampled_networks(samples), SAMPLE_KEY
    )
    limit = F.when(is_number("limitequal") & (F.col("limitequal") > 0), F.col("limitequal"))
    # Days from a recent date keep the sums small.
    timed = points.withColumn("time", F.datediff("dateprel", F.lit("2020-01-01").cast("date")) / DAYS_PER_YEAR)
    series = timed.groupBy("cdreseau", "parameter").agg(
        F.min(limit).alias("limit_value"),
        F.count(F.lit(1)).alias("n"),
        F.max("dateprel").alias("last_date"),
        F.max("time").alias("last_time"),
        F.avg("time").alias("mean_time"),
        F.avg("valtraduite").alias("mean_value"),
        F.regr_slope("valtraduite", "time").alias("rise"),
        F.count_distinct("dateprel").alias("dates"),
    )
    fitted = series.where(F.col("limit_value").isNotNull() & (F.col("dates") >= LEAST_DATES)).withColumn(
        "level", F.col("mean_value") + F.col("rise") * (F.col("last_time") - F.col("mean_time"))
    )
    nears = (F.col("rise") > LEAST_RISE * F.col("limit_value")) & (F.col("level") <= F.col("limit_value"))
    return fitted.select(
        "cdreseau",
        "parameter",
        "limit_value",
        "n",
        "last_date",
        F.round("rise", ROUNDED_DIGITS).alias("slope"),
        F.round("level", ROUNDED_DIGITS).alias("expected"),
        F.when(nears, (F.col("limit_value") - F.col("level")) / F.col("rise")).alias("years_left"),
    )


def incident_sources(incidents: DataFrame, ancestors: DataFrame) -> DataFrame:
    """For each contamination incident, the upstream network where it may have entered the water.

    ``ancestors`` are the upstream networks of every network with their ``hops``. Those
    with an open incident of the same parameter can explain it; the one that began first
    is named, the most distant one among ties. The source is NULL where there is none.
    """
    ensure_checkpoint_dir(incidents.sparkSession)
    key = ["cdreseau", "parameter", "first_date"]
    incidents = incidents.select(*key, "recovery_date").checkpoint()
    above = incidents.select(
        F.col("cdreseau").alias("ancestor"), "parameter", F.col("first_date").alias("began"), F.col("recovery_date").alias("recovered")
    )
    upstream = ancestors.where("ancestor != cdreseau").select("cdreseau", "ancestor", "hops")
    still_open = F.col("recovered").isNull() | (F.col("recovered") > F.col("first_date"))
    explained = incidents.select(*key).join(upstream, "cdreseau").join(above, ["ancestor", "parameter"])
    explained = explained.where((F.col("began") <= F.col("first_date")) & still_open)
    sources = explained.groupBy(*key).agg(
        F.count(F.lit(1)).alias("upstream_open"), F.min(F.struct("began", (-F.col("hops")).alias("near"), "ancestor")).alias("source")
    )
    return incidents.select(*key).join(sources, key, "left").select(
        *key,
        F.coalesce("upstream_open", F.lit(0).cast("long")).alias("upstream_open"),
        F.col("source.ancestor").alias("source_network"),
        F.col("source.began").alias("source_first_date"),
        F.datediff("first_date", "source.began").alias("days_behind"),
    )


def detection_limit_means(results: DataFrame, samples: DataFrame) -> DataFrame:
    """Yearly means per network and parameter, with results below detection as zero and as the detection limit.

    ``results`` are distinct cleaned measurements with ``unified_code``. A result written
    as ``<`` and a number is below detection, whatever its numeric value says; other
    results that start with ``<``, and results without a finite value, are left out.
    """
    limit = decimal_comma(F.nullif(F.regexp_extract("rqana", BELOW_DETECTION, 1), F.lit("")))
    read = results.where("unified_code IS NOT NULL").withColumn("detection_limit", limit)
    below = F.col("detection_limit").isNotNull()
    usable = below | (is_number("valtraduite") & ~F.coalesce(F.col("rqana").startswith("<"), F.lit(False)))
    points = read.where(usable).select(*SAMPLE_KEY, F.col("unified_code").alias("parameter"), "valtraduite", "detection_limit")
    found = points.join(sampled_networks(samples), SAMPLE_KEY)
    return found.groupBy("cdreseau", "parameter", sample_year("dateprel").alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("detection_limit").alias("undetected"),
        F.avg(F.when(below, 0.0).otherwise(F.col("valtraduite"))).alias("lower_mean"),
        F.avg(F.coalesce("detection_limit", "valtraduite")).alias("upper_mean"),
    )


def contradicted_verdicts(results: DataFrame, samples: DataFrame) -> DataFrame:
    """Samples whose official verdict contradicts their measurements.

    ``results`` are cleaned measurements with ``unified_code``. A sample judged conform
    on both counts has a missed failure if one of its measurements is a non-compliance
    event; one judged not conform has an unexplained failure if none is.
    """
    fails = is_non_compliance_event()
    per_sample = results.groupBy(*SAMPLE_KEY).agg(
        F.max(fails).alias("fails"), F.sort_array(F.collect_set(F.when(fails, F.col("unified_code")))).alias("failing_parameters")
    )
    refused = [F.coalesce(F.col(flag) == NOT_CONFORM, F.lit(False)) for flag in FLAGS]
    contradiction = F.when(sample_is_compliant() & F.col("fails"), "missed failure").when(
        (refused[0] | refused[1]) & ~F.col("fails"), "unexplained failure"
    )
    judged = samples.select(*SAMPLE_KEY, "cdreseau", "dateprel", *FLAGS).join(per_sample, SAMPLE_KEY)
    return judged.withColumn("contradiction", contradiction).where("contradiction IS NOT NULL").select(
        *SAMPLE_KEY, "cdreseau", "dateprel", *FLAGS, "contradiction", "failing_parameters"
    )
