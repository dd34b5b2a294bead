"""Operational reports built on the cleaned and enriched feeds.

Wherever a report needs rows in order (lags, streaks, rolling means, ranks),
it first aggregates to a grain bounded by the calendar or the parameter list
(one row per network-day, commune-month, commune-year or year-parameter), so
each window partition stays small however many samples a network or commune
has. Counting is done with grouped aggregates, which Spark pre-aggregates on
the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from h2olake.functions.text import PLACEHOLDERS, decimal_comma, pad_code, parse_date, sample_year, trim_text
from h2olake.operators.compliance import exceeds_limit, is_non_compliance_event, sample_is_compliant
from h2olake.operators.feeds import LINK_ENRICHMENT, SAMPLE_KEY, feed_rows
from h2olake.operators.gold import ALERT_THRESHOLD, COMMUNE, compliance_summary
from h2olake.operators.skew import spread_join

NITRATE = "NO3"


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _any_null(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else cond | c
    return cond


def is_finite(c: Column) -> Column:
    """True for numbers that are neither NaN nor infinite."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def month_start(date_col: str = "dateprel") -> Column:
    """First day of the month of a date column."""
    return F.trunc(F.col(date_col), "month")


# Data completeness.


def orphan_measurements(results: DataFrame, samples: DataFrame) -> DataFrame:
    """Measurements whose (department, sample reference) has no sample, counted per key.

    Measurements are aggregated per key before the anti-join, so the join sees
    one row per sample reference instead of one per measurement. NULL keys
    never match and are reported as values.
    """
    per_key = results.groupBy(*SAMPLE_KEY).agg(
        F.count(F.lit(1)).alias("measurements"),
        F.count_distinct("cdparametre").alias("parameters"),
    )
    sample_keys = samples.select(*SAMPLE_KEY).where(~_any_null(SAMPLE_KEY)).distinct()
    return per_key.join(sample_keys, list(SAMPLE_KEY), "left_anti").select(
        *SAMPLE_KEY, "measurements", "parameters"
    )


def unlinked_samples(samples: DataFrame, links: DataFrame) -> DataFrame:
    """Samples whose network is NULL or has no commune link.

    NULL networks are split off before the anti-join so they do not all meet
    in the one task that NULL keys hash to.
    """
    networks = links.select("cdreseau").where(F.col("cdreseau").isNotNull()).distinct()
    cols = ["cddept", "referenceprel", "cdreseau", "inseecommuneprinc", "dateprel"]
    no_network = samples.where(F.col("cdreseau").isNull()).select(*cols)
    unmatched = samples.where(F.col("cdreseau").isNotNull()).join(networks, "cdreseau", "left_anti").select(*cols)
    return no_network.unionByName(unmatched)


def parameter_catalog(results: DataFrame) -> DataFrame:
    """Parameters with their labels and unit: measurement counts, limits seen, first code alias."""
    return results.groupBy("cdparametre", "libmajparametre", "cdunitereference").agg(
        F.count(F.lit(1)).alias("measurements"),
        F.count_distinct("limitequal").alias("distinct_limits"),
        F.min("cdparametresiseeaux").alias("first_code_alias"),
        F.count_if(F.col("valtraduite").isNull()).alias("null_values"),
    )


def network_link_fanout(links: DataFrame, samples: DataFrame) -> DataFrame:
    """Per network: links, communes, and samples before and after the network join.

    ``samples_after`` is the number of enriched rows the network's samples
    become: one per link, or one when there is no link. A NULL network never
    matches a link, so its samples stay single. Computed from counts alone,
    without performing the fan-out join.
    """
    link_stats = links.groupBy("cdreseau").agg(
        F.count(F.lit(1)).alias("link_count"),
        F.count_distinct("inseecommune").alias("commune_count"),
    )
    sample_stats = samples.groupBy("cdreseau").agg(F.count(F.lit(1)).alias("samples_before"))
    joined = link_stats.join(sample_stats, _null_safe_on(link_stats, sample_stats, ["cdreseau"]), "full")
    key = F.coalesce(link_stats["cdreseau"], sample_stats["cdreseau"])
    link_count = F.coalesce(F.col("link_count"), F.lit(0))
    before = F.coalesce(F.col("samples_before"), F.lit(0))
    multiplier = F.when(key.isNull() | (link_count == 0), F.lit(1)).otherwise(link_count)
    return joined.select(
        key.alias("cdreseau"),
        link_count.cast("long").alias("link_count"),
        F.coalesce(F.col("commune_count"), F.lit(0)).cast("long").alias("commune_count"),
        before.cast("long").alias("samples_before"),
        (before * multiplier).cast("long").alias("samples_after"),
    )


# Compliance over time.


def sample_summary_no_fanout(samples: DataFrame) -> DataFrame:
    """Per commune and year, each cleaned sample counted once."""
    with_year = samples.withColumn("year", sample_year("dateprel"))
    return compliance_summary(with_year, [*COMMUNE, "year"])


def compliance_year_over_year(summary: DataFrame) -> DataFrame:
    """Change of compliance rate from a commune's previous year present.

    The window runs over one row per commune-year, so its partitions hold at
    most one row per year.
    """
    rows = summary.where(F.col("year").isNotNull() & F.col("inseecommuneprinc").isNotNull())
    w = Window.partitionBy(*COMMUNE).orderBy("year")
    return rows.select(
        *COMMUNE,
        "year",
        "compliance_rate",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("compliance_rate").over(w).alias("prev_rate"),
    ).withColumn("delta", F.col("compliance_rate") - F.col("prev_rate"))


def dept_year_rollup(samples: DataFrame) -> DataFrame:
    """Sample compliance per department and year, per department, and overall."""
    compliant = F.coalesce(sample_is_compliant(), F.lit(False))
    rolled = (
        samples.withColumn("year", sample_year("dateprel"))
        .rollup("cddept", "year")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count_if(compliant).alias("compliant"),
            F.grouping_id().alias("_level"),
        )
    )
    level = F.when(F.col("_level") == 0, "dept_year").when(F.col("_level") == 1, "dept").otherwise("all")
    return rolled.select(
        level.alias("level"),
        "cddept",
        "year",
        "samples",
        "compliant",
        (F.col("compliant") / F.col("samples")).alias("rate"),
    )


def noncompliance_streaks(samples: DataFrame) -> DataFrame:
    """Per network, the longest run of consecutive sampled dates that were not all compliant.

    Samples are first reduced to one row per network and date; runs are then
    found with the difference of two row numbers (gaps and islands).
    """
    days = (
        samples.where(F.col("cdreseau").isNotNull() & F.col("dateprel").isNotNull())
        .groupBy("cdreseau", "dateprel")
        .agg(F.bool_or(~F.coalesce(sample_is_compliant(), F.lit(False))).alias("bad"))
    )
    by_date = Window.partitionBy("cdreseau").orderBy("dateprel")
    by_kind = Window.partitionBy("cdreseau", "bad").orderBy("dateprel")
    islands = days.withColumn("_island", F.row_number().over(by_date) - F.row_number().over(by_kind))
    streaks = (
        islands.where("bad")
        .groupBy("cdreseau", "_island")
        .agg(F.count(F.lit(1)).alias("length"), F.max("dateprel").alias("end"))
    )
    longest = streaks.groupBy("cdreseau").agg(F.max(F.struct("length", "end")).alias("_best"))
    per_network = days.groupBy("cdreseau").agg(
        F.count(F.lit(1)).alias("sampled_days"),
        F.count_if("bad").alias("bad_days"),
    )
    return per_network.join(longest, "cdreseau", "left").select(
        "cdreseau",
        "sampled_days",
        "bad_days",
        F.coalesce(F.col("_best.length"), F.lit(0)).cast("long").alias("longest_streak"),
        F.col("_best.end").alias("streak_end"),
    )


def late_arrivals(landed_samples: DataFrame) -> DataFrame:
    """Samples shipped in a later year's file than their sampling date.

    The file year is read from the ``plv_<year>`` part of the file name. Should
    one sample reference carry two dates in one file, the earlier sample year
    is reported.
    """
    file_year = F.regexp_extract(F.col("source_file"), r"plv_([0-9]{4})", 1).try_cast("int")
    rows = landed_samples.select(
        pad_code("cddept", 3).alias("cddept"),
        trim_text("referenceprel").alias("referenceprel"),
        sample_year(parse_date("dateprel")).alias("sample_year"),
        file_year.alias("file_year"),
    ).where(F.col("file_year") > F.col("sample_year"))
    late = rows.groupBy("cddept", "referenceprel", "file_year").agg(F.min("sample_year").alias("sample_year"))
    return late.select(
        "cddept",
        "referenceprel",
        "sample_year",
        "file_year",
        (F.col("file_year") - F.col("sample_year")).alias("years_late"),
    )


# Measurements over time.


def dated_results(results: DataFrame, samples: DataFrame) -> DataFrame:
    """Measurements joined once to each distinct date of their sample (inner join)."""
    dates = samples.where(F.col("dateprel").isNotNull()).select(*SAMPLE_KEY, "dateprel").distinct()
    return spread_join(results, dates, list(SAMPLE_KEY), "inner")


def monthly_parameter_means(dated: DataFrame) -> DataFrame:
    """Monthly count, mean and maximum of measured values per department and parameter."""
    value = F.when(F.col("valtraduite").isNotNull() & ~F.isnan("valtraduite"), F.col("valtraduite"))
    return (
        dated.where(F.col("cdparametre").isNotNull())
        .withColumn("month", month_start())
        .groupBy("cddept", "cdparametre", "month")
        .agg(F.count(value).alias("n"), F.avg(value).alias("mean_value"), F.max(value).alias("max_value"))
    )


def rolling_nitrate_trend(trend: DataFrame, code: str = NITRATE, months: int = 12) -> DataFrame:
    """Monthly nitrate mean per commune and its trailing ``months``-month mean, weighted by rows."""
    rows = trend.where(
        (F.col("cdparametre") == F.lit(code))
        & F.col("inseecommuneprinc").isNotNull()
        & F.col("dateprel").isNotNull()
        & F.col("valtraduite").isNotNull()
        & ~F.isnan("valtraduite")
    )
    monthly = (
        rows.withColumn("month", month_start())
        .groupBy("inseecommuneprinc", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("valtraduite").alias("_sum"))
        .withColumn("_index", F.year("month") * 12 + F.month("month"))
    )
    trailing = Window.partitionBy("inseecommuneprinc").orderBy("_index").rangeBetween(-(months - 1), 0)
    return monthly.select(
        "inseecommuneprinc",
        "month",
        "n",
        (F.col("_sum") / F.col("n")).alias("monthly_mean"),
        (F.sum("_sum").over(trailing) / F.sum("n").over(trailing)).alias("rolling_mean"),
    )


def first_exceedance(events: DataFrame) -> DataFrame:
    """First date each commune saw a value above the limit, per parameter."""
    rows = events.where(exceeds_limit() & F.col("dateprel").isNotNull())
    ratio = F.when(
        (F.col("limitequal") > 0) & is_finite(F.col("limitequal")) & is_finite(F.col("valtraduite")),
        F.col("valtraduite") / F.col("limitequal"),
    )
    return rows.groupBy("inseecommuneprinc", "cdparametre").agg(
        F.min("dateprel").alias("first_date"),
        F.count(F.lit(1)).alias("exceedances"),
        F.max(ratio).alias("max_ratio"),
    )


def top_failing_parameters(events: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` parameters with the most non-compliance events."""
    counts = (
        events.where(F.col("dateprel").isNotNull() & F.col("cdparametre").isNotNull())
        .withColumn("year", sample_year("dateprel"))
        .groupBy("year", "cdparametre")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    w = Window.partitionBy("year").orderBy(F.col("events").desc(), F.col("cdparametre").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", "rank", "cdparametre", "events")
    )


def sample_events(results: DataFrame, samples: DataFrame) -> DataFrame:
    """Non-compliance events of measurements joined to their samples, without link fan-out.

    Equal to the enriched events deduplicated on every column except the link
    columns: cleaned measurements and samples are both distinct, so joining
    them directly yields each (measurement, sample) pair once.
    """
    sample_cols = [c for c in samples.columns if c not in SAMPLE_KEY and c not in LINK_ENRICHMENT]
    joined = spread_join(results, samples.select(*SAMPLE_KEY, *sample_cols), list(SAMPLE_KEY), "left")
    return joined.where(is_non_compliance_event())


def network_events(events_by_sample: DataFrame) -> DataFrame:
    """Events per network and year, with distinct failing parameters."""
    return (
        events_by_sample.withColumn("year", sample_year("dateprel"))
        .groupBy("cdreseau", "year")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("cdparametre").alias("parameters"))
    )


def alerts_by_network(events_by_sample: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Per network and year: events, distinct failing parameters, flag above ``threshold``."""
    return network_events(events_by_sample).withColumn("alert_flag", F.col("events") > F.lit(threshold)).select(
        "cdreseau", "year", "events", "parameters", "alert_flag"
    )


def commune_year_scorecard(summary: DataFrame, events: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """One row per commune-year with samples, compliance, events, alert flag and failing parameters."""
    keys = [*COMMUNE, "year"]
    event_stats = (
        events.withColumn("year", sample_year("dateprel"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("alerts_count"), F.count_distinct("cdparametre").alias("failing_parameters"))
    )
    left = summary.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "total_samples", "compliance_rate")
    right = event_stats.select(*[F.col(k).alias(f"_e_{k}") for k in keys], "alerts_count", "failing_parameters")
    cond = None
    for k in keys:
        c = F.col(f"_s_{k}").eqNullSafe(F.col(f"_e_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, "full")
    alerts_count = F.coalesce(F.col("alerts_count"), F.lit(0)).cast("long")
    return joined.select(
        *[F.coalesce(F.col(f"_s_{k}"), F.col(f"_e_{k}")).alias(k) for k in keys],
        "total_samples",
        "compliance_rate",
        alerts_count.alias("alerts_count"),
        (alerts_count > F.lit(threshold)).alias("alert_flag"),
        F.coalesce(F.col("failing_parameters"), F.lit(0)).cast("long").alias("failing_parameters"),
    )


# Feed hygiene.


def duplicate_rows_report(landed: DataFrame, feed: str) -> DataFrame:
    """Per landed file: rows, distinct rows, and rows that also occur in another file.

    Rows are compared by a digest of 128 bits, so that only digests are shuffled.
    They are first counted per (row, file), which collapses copies within a
    file on the map side; the number of files holding each row is then found
    with a window over that reduced table.
    """
    cols = [c for c in landed.columns if c != "source_file"]
    # Hashes pass over NULL, so a list of the empty columns goes in first.
    empty = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols))
    digest = {"_low": F.xxhash64(empty, *cols), "_high": F.xxhash64(F.lit("high"), empty, *cols)}
    per_file = landed.select("source_file", *(d.alias(name) for name, d in digest.items())).groupBy(*digest, "source_file").agg(F.count(F.lit(1)).alias("_copies"))
    files_holding = per_file.withColumn("_files", F.count(F.lit(1)).over(Window.partitionBy(*digest)))
    return files_holding.groupBy("source_file").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("_files") > 1, F.col("_copies")).otherwise(F.lit(0))).alias("cross_file_rows"),
    ).select(F.lit(feed).alias("feed"), "source_file", "rows", "distinct_rows", "cross_file_rows")


def unparsed_reason(value: str = "valtraduite", limit: str = "limitequal") -> Column:
    """Which of value and limit hold text that cannot be read as a number, or NULL."""

    def bad(name: str) -> Column:
        text = F.trim(F.col(name))
        return text.isNotNull() & ~text.isin("", "-", "null") & decimal_comma(text).isNull()

    return (
        F.when(bad(value) & bad(limit), "both")
        .when(bad(value), value)
        .when(bad(limit), limit)
    )


def split_unparsed(landed_results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that read fine, quarantined rows with a reason) of a landed measurement feed."""
    tagged = landed_results.withColumn("_reason", unparsed_reason())
    passed = tagged.where(F.col("_reason").isNull()).drop("_reason")
    quarantined = tagged.where(F.col("_reason").isNotNull()).select(
        "source_file", "cddept", "referenceprel", "referenceanl", "valtraduite", "limitequal",
        F.col("_reason").alias("reason"),
    )
    return passed, quarantined


def feed_columns(landed: DataFrame) -> list[str]:
    """The feed columns of a landed table, without the file name."""
    return feed_rows(landed).columns


# Years with exceedances before a commune-parameter pair counts as chronic.
CHRONIC_YEARS = 3


def chronic_exceedances(events: DataFrame, chronic_years: int = CHRONIC_YEARS) -> DataFrame:
    """Per commune and parameter: exceedances, distinct years with one, first and last such year.

    Only values above their limit count (verdict-only events do not), and only
    dated rows. A pair is chronic when it exceeded in ``chronic_years`` or more
    distinct years, which separates lasting pollution from one-off events.
    """
    rows = events.where(exceeds_limit() & F.col("dateprel").isNotNull()).withColumn("year", sample_year("dateprel"))
    agg = rows.groupBy("inseecommuneprinc", "cdparametre").agg(
        F.count(F.lit(1)).alias("exceedances"),
        F.count_distinct("year").alias("years_exceeded"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return agg.withColumn("chronic", F.col("years_exceeded") >= F.lit(chronic_years))


def sampling_coverage_gaps(links: DataFrame, samples: DataFrame) -> DataFrame:
    """Commune links whose network had no sample in the latest year any sample was taken.

    The latest year is one scalar aggregate over the samples. Samples are
    reduced to one row per network (its last sample date) before the join, so
    the join sees one row per network.
    """
    latest = samples.agg(F.max(sample_year("dateprel")).alias("y")).first()["y"]
    last_sampled = (
        samples.where(F.col("cdreseau").isNotNull())
        .groupBy("cdreseau")
        .agg(F.max("dateprel").alias("last_sample_date"))
    )
    served = links.where(F.col("cdreseau").isNotNull()).select("inseecommune", "nomcommune", "cdreseau").distinct()
    joined = served.join(last_sampled, "cdreseau", "left")
    last_year = sample_year("last_sample_date")
    gap = F.col("last_sample_date").isNull() | (last_year < F.lit(latest))
    return joined.where(gap).select(
        "inseecommune",
        "nomcommune",
        "cdreseau",
        "last_sample_date",
        (F.lit(latest) - last_year).cast("int").alias("years_since_last"),
    )


def parameter_exceedance_rates(dated: DataFrame) -> DataFrame:
    """Per parameter and year of sampling: measurements, and shares above the limit and with verdict N.

    Measurements are counted once per date of their sample (no link fan-out).
    Shares are over all dated measurements of the group; a measurement with
    no value or no limit counts as not above it.
    """
    rows = dated.where(F.col("cdparametre").isNotNull()).withColumn("year", sample_year("dateprel"))
    agg = rows.groupBy("cdparametre", "year").agg(
        F.count(F.lit(1)).alias("measurements"),
        F.count_if(exceeds_limit()).alias("above_limit"),
        F.count_if(F.col("qualitparam") == F.lit("N")).alias("verdict_n"),
    )
    return agg.select(
        "cdparametre",
        "year",
        "measurements",
        "above_limit",
        "verdict_n",
        (F.col("above_limit") / F.col("measurements")).alias("above_limit_rate"),
        (F.col("verdict_n") / F.col("measurements")).alias("verdict_n_rate"),
    )


def upstream_fed_compliance(samples: DataFrame) -> DataFrame:
    """Per year of sampling, sample compliance of networks fed by an upstream network and of the others.

    A sample counts as upstream-fed when it names an upstream network. Empty
    codes and placeholders, which cleaning pads with zeros, name none. Only
    dated samples count; a sample is compliant when both flags are 'C'.
    """
    code = F.ltrim(F.col("cdreseauamont"), F.lit("0"))
    rows = samples.where(F.col("dateprel").isNotNull()).select(
        sample_year("dateprel").alias("year"),
        F.coalesce(~code.isin(*PLACEHOLDERS), F.lit(False)).alias("upstream_fed"),
        F.coalesce(sample_is_compliant(), F.lit(False)).alias("_ok"),
    )
    agg = rows.groupBy("year", "upstream_fed").agg(
        F.count(F.lit(1)).alias("samples"), F.count_if("_ok").alias("compliant")
    )
    return agg.withColumn("compliance_rate", F.col("compliant") / F.col("samples"))


def late_results_impact(enriched_shipped: DataFrame) -> DataFrame:
    """Per sample year: alert groups overall, with on-time results only, and how many change.

    ``enriched_shipped`` is the enriched measurements with ``first_shipped``,
    the earliest year a file carried the measurement. A measurement is late
    when that year is after its sample's year. Events are counted per commune
    and year with and without late measurements; a group changes when the two
    counts differ, which is what publishing before late files arrive costs.
    """
    events = enriched_shipped.where(is_non_compliance_event()).withColumn("year", sample_year("dateprel"))
    late = F.coalesce(F.col("first_shipped") > F.col("year"), F.lit(False))
    per_group = events.groupBy(*COMMUNE, "year").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(~late).alias("_on_time")
    )
    return per_group.groupBy("year").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("_on_time") > 0).alias("groups_on_time"),
        F.count_if(F.col("_all") != F.col("_on_time")).alias("changed_groups"),
        F.sum(F.col("_all") - F.col("_on_time")).alias("late_events"),
    )
