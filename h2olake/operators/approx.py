"""Reports that trade exactness for bounded memory, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from h2olake.functions.text import sample_year

# percentile_approx accuracy: the rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_value_percentiles(dated: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of values per parameter and year.

    ``percentile_approx`` keeps a bounded summary per group and returns a value
    of the group whose rank is within ``n / accuracy`` of the exact rank.
    """
    values = dated.where(F.col("valtraduite").isNotNull() & ~F.isnan("valtraduite")).withColumn(
        "year", sample_year("dateprel")
    )
    agg = values.groupBy("cdparametre", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("valtraduite", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "cdparametre",
        "year",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def distinct_communes(samples: DataFrame) -> DataFrame:
    """Samples and distinct sampled communes per department and year.

    Distinct communes are counted by grouping (department, year, commune)
    first and counting those groups: the partial aggregation keeps one entry
    per commune and year in each task (bounded by the commune list, and
    spilled to disk by Spark if needed), and the count is exact, which a
    HyperLogLog sketch cannot promise for small groups.
    """
    dated = samples.withColumn("year", sample_year("dateprel")).where(F.col("year").isNotNull())
    totals = dated.groupBy("cddept", "year").agg(F.count(F.lit(1)).alias("samples"))
    communes = (
        dated.where(F.col("inseecommuneprinc").isNotNull())
        .groupBy("cddept", "year", "inseecommuneprinc")
        .agg(F.lit(1).alias("_one"))
        .groupBy("cddept", "year")
        .agg(F.count(F.lit(1)).alias("communes"))
    )
    cond = totals["cddept"].eqNullSafe(communes["cddept"]) & (totals["year"] == communes["year"])
    return totals.join(communes, cond, "left").select(
        totals["cddept"],
        totals["year"],
        "samples",
        F.coalesce(F.col("communes"), F.lit(0)).cast("long").alias("communes"),
    )


def frequent_pairs(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """(commune, parameter) pairs holding at least ``min_share`` of all events.

    Counts come from a grouped count (pre-aggregated per task), so they are
    exact; the total is one scalar action. Pairs are compared with integer
    arithmetic to avoid rounding at the threshold.
    """
    total = events.count()
    per_mille = round(1 / min_share)
    counts = events.groupBy("inseecommuneprinc", "cdparametre").agg(F.count(F.lit(1)).alias("est_events"))
    return counts.where(F.col("est_events") * F.lit(per_mille) >= F.lit(total))
