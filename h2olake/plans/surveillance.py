"""Jobs that follow water quality per served commune, network and parameter.

Each job takes the Spark session and the folder of input tables. Reports that repeated
rows can't change read only the columns they need and skip the whole-row deduplication.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from h2olake.operators import network, parameters, repairs, risk, supply, surveillance, text_limits
from h2olake.operators.drift import shape_drift
from h2olake.operators.feeds import RESULT_RULES, SAMPLE_KEY, SAMPLE_RULES, SOURCE_FILE, cleaned_columns
from h2olake.plans.layers import WaterLayers
from h2olake.sources.catalog import save_version
from h2olake.sources.tables import FEED_TABLES, SERVED_POPULATION, read_table

SILVER = "silver"
UNIFIED_TABLE = "unified_results"
REPAIRED_TABLE = "repaired_samples"

SAMPLING = [*SAMPLE_KEY, "cdreseau", "dateprel"]
MEASURED = [*SAMPLE_KEY, *parameters.CODE_COLUMNS, "valtraduite", "limitequal", "qualitparam"]


def _code_pairs(layers: WaterLayers) -> DataFrame:
    return cleaned_columns(layers.landed_results, RESULT_RULES, parameters.CODE_COLUMNS)


def _measured(layers: WaterLayers) -> DataFrame:
    """Measurements with ``unified_code``, repeats included."""
    return parameters.unify_codes(cleaned_columns(layers.bronze_results, RESULT_RULES, MEASURED), _code_pairs(layers))


def _sampling(layers: WaterLayers) -> DataFrame:
    return cleaned_columns(layers.bronze_samples, SAMPLE_RULES, SAMPLING)


def unify_parameter_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores all cleaned measurements with one code per parameter; returns how often each pair of codes occurs."""
    layers = WaterLayers(spark, data_dir)
    unified = parameters.unify_codes(layers.results, _code_pairs(layers))
    comment = "Distinct cleaned measurements with one code per parameter"
    stored = save_version(unified, UNIFIED_TABLE, SILVER, comment=comment, properties={"quality": "silver"})[1]
    return parameters.code_usage(stored)


def served_commune_compliance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sample compliance of every commune that the sampled networks serve."""
    layers = WaterLayers(spark, data_dir)
    return supply.served_compliance(layers.samples, layers.links)


def contamination_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contamination incident per network and parameter, and how long it took to recover."""
    layers = WaterLayers(spark, data_dir)
    return surveillance.contamination_incidents(_measured(layers), _sampling(layers))


def limit_crossing_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend of every parameter per network, and the years left until it crosses its limit."""
    layers = WaterLayers(spark, data_dir)
    unified = parameters.unify_codes(layers.results, _code_pairs(layers))
    return surveillance.limit_forecast(unified, _sampling(layers))


def judge_text_limits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements judged by limits that are written as text, which the compliance reports pass over."""
    return text_limits.judge(text_limits.clean_with_limit_text(WaterLayers(spark, data_dir).landed_results))


def repair_commune_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores all cleaned samples with commune codes repaired; returns the samples that had no valid code."""
    repaired = repairs.repair_communes(WaterLayers(spark, data_dir).samples)
    comment = "Distinct cleaned samples, commune codes filled in from their network"
    stored = save_version(repaired, REPAIRED_TABLE, SILVER, comment=comment, properties={"quality": "silver"})[1]
    return stored.where(F.col("candidates").isNotNull()).select(*SAMPLING, "old_code", "new_code", "candidates")


def commune_fact_sheet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent value of each parameter in the water of every served commune."""
    layers = WaterLayers(spark, data_dir)
    return supply.latest_values(_measured(layers), _sampling(layers), layers.links)


def people_exposed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """People supplied by networks that failed each parameter in each year."""
    layers = WaterLayers(spark, data_dir)
    return supply.people_exposed(_measured(layers), _sampling(layers), read_table(spark, data_dir, SERVED_POPULATION))


def detection_limit_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean concentrations, with results below detection as zero and as the detection limit."""
    layers = WaterLayers(spark, data_dir)
    unified = parameters.unify_codes(layers.results, _code_pairs(layers))
    return surveillance.detection_limit_means(unified, _sampling(layers))


def sample_verdict_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples whose official verdict contradicts their own measurements."""
    layers = WaterLayers(spark, data_dir)
    return surveillance.contradicted_verdicts(_measured(layers), layers.samples)


def contamination_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every contamination incident, the upstream network where it may have entered the water."""
    layers = WaterLayers(spark, data_dir)
    incidents = surveillance.contamination_incidents(_measured(layers), _sampling(layers))
    edges = network.upstream_edges(cleaned_columns(layers.bronze_samples, SAMPLE_RULES, ["cdreseau", "cdreseauamont"]))
    return surveillance.incident_sources(incidents, network.upstream_closure(edges))


def shipment_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """New value formats that each yearly shipment brought, per feed and column."""
    year = F.regexp_extract(SOURCE_FILE, "[0-9]{4}", 0).try_cast("int")

    def drift(feed: str) -> DataFrame:
        rows = read_table(spark, data_dir, FEED_TABLES[feed]).withColumn(SOURCE_FILE, year)
        return shape_drift(rows, SOURCE_FILE).select(F.lit(feed).alias("feed"), "*")

    return reduce(DataFrame.unionByName, map(drift, FEED_TABLES))


def inspection_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each network's samples are to fail next year."""
    samples = WaterLayers(spark, data_dir).samples
    return risk.inspection_risk(samples, network.upstream_edges(samples))
