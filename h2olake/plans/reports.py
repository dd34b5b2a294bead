"""Jobs for the operational reports, column functions and compliance flags.

Each job takes the Spark session and the folder of input tables and returns
the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from h2olake.functions import text
from h2olake.operators import approx, gold, reports
from h2olake.operators.compliance import measurement_is_compliant, sample_is_compliant
from h2olake.operators.feeds import RESULT_COLUMNS, RESULT_RULES, cleaned_columns, enrich_results, feed_rows
from h2olake.operators.tables import apply_rules, distinct_rows, nullify_placeholders
from h2olake.operators.topk import distinct_top_k
from h2olake.plans.layers import WaterLayers
from h2olake.plans.merge import file_year
from h2olake.sources.catalog import save_table

# Column functions applied to one feed column: one row per distinct raw value.


def _raw_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col(column).alias("raw")).distinct()


def _apply(df: DataFrame, column: str, fn, out: str) -> DataFrame:
    return _raw_values(df, column).select("raw", fn(F.col("raw")).alias(out))


def trim_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample references of the measurement feed with outer spaces removed."""
    return _apply(WaterLayers(spark, data_dir).landed_results, "referenceprel", text.trim_text, "cleaned")


def upper_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main commune names of the sample feed, trimmed and upper-cased."""
    return _apply(WaterLayers(spark, data_dir).landed_samples, "nomcommuneprinc", text.upper_label, "cleaned")


# Codes normalised to a fixed width, with their widths.
PADDED_SAMPLE_CODES = (("cddept", 3), ("inseecommuneprinc", 5), ("cdreseau", 9))


def pad_code_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department, commune and network codes of the sample feed, padded to their widths."""
    samples = WaterLayers(spark, data_dir).landed_samples
    parts = [
        _raw_values(samples, column).select(
            F.lit(column).alias("column_name"),
            F.lit(width).alias("width"),
            "raw",
            text.pad_code(F.col("raw"), width).alias("cleaned"),
        )
        for column, width in PADDED_SAMPLE_CODES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def null_if_placeholder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """District names of the link feed, trimmed, with placeholders as NULL."""
    return _apply(WaterLayers(spark, data_dir).landed_links, "quartier", text.null_if_placeholder, "cleaned")


def parse_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample dates parsed strictly as yyyy-MM-dd."""
    return _apply(WaterLayers(spark, data_dir).landed_samples, "dateprel", text.parse_date, "parsed")


def digits_to_int_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upstream flow shares read from their digits."""
    return _apply(WaterLayers(spark, data_dir).landed_samples, "pourcentdebit", text.digits_to_int, "parsed")


def clock_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling times rewritten from HHhMM to HH:MM."""
    return _apply(WaterLayers(spark, data_dir).landed_samples, "heureprel", text.clock_time, "cleaned")


def decimal_comma_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured values read from decimal-comma text."""
    return _apply(WaterLayers(spark, data_dir).landed_results, "valtraduite", text.decimal_comma, "parsed")


def sample_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year of each sample date text."""
    return _apply(WaterLayers(spark, data_dir).landed_samples, "dateprel", _year_of_text, "year")


def _year_of_text(c: Column) -> Column:
    return text.sample_year(text.parse_date(c))


# Table operators on a feed.


def nullify_placeholders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measurement feed with placeholder texts as NULL, every row kept."""
    return nullify_placeholders(feed_rows(WaterLayers(spark, data_dir).landed_results))


def distinct_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample feed without whole-row duplicates."""
    return distinct_rows(feed_rows(WaterLayers(spark, data_dir).landed_samples))


# Compliance flags.


def sample_compliance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned sample with its three-valued compliance flag."""
    samples = WaterLayers(spark, data_dir).samples
    return samples.select(
        "cddept", "referenceprel", "plvconformitebacterio", "plvconformitechimique",
        sample_is_compliant().alias("is_compliant"),
    )


def measurement_compliance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned measurement with its three-valued compliance flag."""
    results = WaterLayers(spark, data_dir).results
    return results.select(
        "cddept", "referenceprel", "referenceanl", "cdparametre", "valtraduite", "limitequal", "qualitparam",
        measurement_is_compliant().alias("is_compliant"),
    )


# Reports.


def orphan_measurements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements whose sample is missing, counted per department and sample reference."""
    layers = WaterLayers(spark, data_dir)
    return reports.orphan_measurements(layers.results, layers.samples)


def unlinked_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples whose network has no commune link, so enrichment leaves their commune empty."""
    layers = WaterLayers(spark, data_dir)
    return reports.unlinked_samples(layers.samples, layers.links)


def parameter_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured parameters with labels, unit, limits seen and measurement counts."""
    return reports.parameter_catalog(WaterLayers(spark, data_dir).results)


def sample_summary_no_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample compliance per commune and year, each cleaned sample counted once."""
    return reports.sample_summary_no_fanout(WaterLayers(spark, data_dir).samples)


def commune_year_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples, compliance, events, alert flag and failing parameters per commune and year."""
    layers = WaterLayers(spark, data_dir)
    summary = gold.sample_summary(layers.enriched_samples)
    events = gold.non_compliance_events(layers.enriched_results)
    return reports.commune_year_scorecard(summary, events)


def compliance_year_over_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each commune's compliance rate from its previous year present."""
    summary = reports.sample_summary_no_fanout(WaterLayers(spark, data_dir).samples)
    return reports.compliance_year_over_year(summary)


def monthly_parameter_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count, mean and maximum of values per department and parameter."""
    layers = WaterLayers(spark, data_dir)
    return reports.monthly_parameter_means(reports.dated_results(layers.results, layers.samples))


def rolling_nitrate_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly nitrate mean per commune and its trailing twelve-month mean."""
    layers = WaterLayers(spark, data_dir)
    return reports.rolling_nitrate_trend(gold.trend_series(layers.enriched_results))


def first_exceedance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First date a value exceeded its limit, per commune and parameter."""
    layers = WaterLayers(spark, data_dir)
    return reports.first_exceedance(gold.non_compliance_events(layers.enriched_results))


# Number of measurements the worst-ratio report lists.
WORST_RATIO_COUNT = 100


def worst_exceedance_ratios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred distinct measurements with the largest value-to-limit ratio.

    Repeated rows drop out at the end, so only the columns listed are read and compared.
    """
    columns = ["cddept", "referenceprel", "referenceanl", "cdparametre", "valtraduite", "limitequal"]
    results = cleaned_columns(WaterLayers(spark, data_dir).bronze_results, RESULT_RULES, columns)
    usable = (F.col("limitequal") > 0) & reports.is_finite(F.col("limitequal")) & reports.is_finite(
        F.col("valtraduite")
    )
    ratios = results.where(usable).select(
        "cddept", "referenceprel", "referenceanl", "cdparametre",
        (F.col("valtraduite") / F.col("limitequal")).alias("ratio"),
    )
    order = [("ratio", False), ("cddept", True), ("referenceprel", True), ("referenceanl", True), ("cdparametre", True)]
    return distinct_top_k(ratios, order, WORST_RATIO_COUNT)


def noncompliance_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive sampled dates that were not all compliant, per network."""
    return reports.noncompliance_streaks(WaterLayers(spark, data_dir).samples)


def top_failing_parameters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten parameters with the most non-compliance events, per year."""
    layers = WaterLayers(spark, data_dir)
    return reports.top_failing_parameters(gold.non_compliance_events(layers.enriched_results))


def alerts_by_network_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per network and year without link fan-out, flagged above two."""
    layers = WaterLayers(spark, data_dir)
    return reports.alerts_by_network(reports.sample_events(layers.results, layers.samples))


def network_link_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and communes per network, and how many rows its samples become when enriched."""
    layers = WaterLayers(spark, data_dir)
    return reports.network_link_fanout(layers.links, layers.samples)


def dept_year_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample compliance per department and year, per department, and overall."""
    return reports.dept_year_rollup(WaterLayers(spark, data_dir).samples)


def late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples shipped in a later year's file than their sampling date."""
    return reports.late_arrivals(WaterLayers(spark, data_dir).landed_samples)


def duplicate_rows_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and rows repeated in other files, per landed file of each feed."""
    layers = WaterLayers(spark, data_dir)
    com = reports.duplicate_rows_report(layers.landed_links, "COM")
    plv = reports.duplicate_rows_report(layers.landed_samples, "PLV")
    result = reports.duplicate_rows_report(layers.landed_results, "RESULT")
    return com.unionByName(plv).unionByName(result)


QUARANTINE_TABLE = "quarantine_measurements"
READABLE_TABLE = "readable_measurements"


def quarantine_unparsed_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores measurement rows whose value or limit is unreadable in a side table, and returns them.

    All other rows are stored unchanged in a table of their own, for cleaning to read.
    """
    passed, quarantined = reports.split_unparsed(WaterLayers(spark, data_dir).landed_results)
    save_table(passed, READABLE_TABLE, "bronze", comment="Measurement rows with readable value and limit", properties={"quality": "bronze"})
    full = save_table(
        quarantined, QUARANTINE_TABLE, "bronze", comment="Measurement rows with unreadable value or limit",
        properties={"quality": "quarantine"},
    )
    return spark.table(full)


# Approximate reports.


def approx_value_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of values per parameter and year."""
    layers = WaterLayers(spark, data_dir)
    return approx.approx_value_percentiles(reports.dated_results(layers.results, layers.samples))


def approx_distinct_communes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples and distinct sampled communes per department and year."""
    return approx.distinct_communes(WaterLayers(spark, data_dir).samples)


def approx_frequent_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commune-parameter pairs holding at least 0.1 % of all non-compliance events."""
    layers = WaterLayers(spark, data_dir)
    return approx.frequent_pairs(gold.non_compliance_events(layers.enriched_results))


def chronic_exceedances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commune-parameter pairs by number of years with values above the limit."""
    layers = WaterLayers(spark, data_dir)
    return reports.chronic_exceedances(reports.sample_events(layers.results, layers.samples))


def sampling_coverage_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commune links whose network went unsampled in the latest sampled year."""
    layers = WaterLayers(spark, data_dir)
    return reports.sampling_coverage_gaps(layers.links, layers.samples)


def parameter_exceedance_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each parameter exceeds its limit or is judged non-conforming, per year."""
    layers = WaterLayers(spark, data_dir)
    return reports.parameter_exceedance_rates(reports.dated_results(layers.results, layers.samples))


def upstream_fed_compliance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sample compliance of upstream-fed networks against the others."""
    return reports.upstream_fed_compliance(WaterLayers(spark, data_dir).samples)


def late_results_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many alert groups change per year once results shipped after their sample's year arrive."""
    layers = WaterLayers(spark, data_dir)
    landed = layers.landed_results.withColumn("_file_year", file_year())
    cleaned = nullify_placeholders(apply_rules(feed_rows(landed), RESULT_RULES))
    shipped = cleaned.groupBy(*RESULT_COLUMNS).agg(F.min("_file_year").alias("first_shipped"))
    return reports.late_results_impact(enrich_results(shipped, layers.enriched_samples))
