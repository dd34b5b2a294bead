"""Jobs that publish the silver and gold tables of an input folder.

Each job takes the Spark session and the folder holding the landed feed
tables, and returns a DataFrame. Jobs that publish a table write it to the
catalog (namespace ``silver`` or ``gold``) and return the stored table, so
what a caller sees is what later jobs read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from h2olake.operators import gold
from h2olake.operators.feeds import RESULT_COLUMNS, RESULT_RULES, SAMPLE_KEY, cleaned_columns, enrich_results
from h2olake.plans.layers import WaterLayers
from h2olake.sources.catalog import save_table

SILVER = "silver"
GOLD = "gold"

SILVER_COMMENTS = {
    "silver_com": "Cleaned distinct commune-network links",
    "silver_plv": "Cleaned samples enriched with every link of their network",
    "silver_result": "Cleaned measurements enriched with every enriched row of their sample",
}

GOLD_COMMENTS = {
    "gold_sample_summary": "Samples taken and compliance rate per commune and year",
    "gold_param_stats": "Value range, mean and compliance counts per commune, year and parameter",
    "gold_non_compliance_events": "Measurements with verdict N or a value above the limit",
    "gold_trend_parametre": "Time series of nitrate, E. coli and sulphite-reducing spores",
    "gold_latest_status": "Latest measurement per commune and network",
    "gold_alerts": "Non-compliance event counts and alert flag per commune and year",
}


def publish_gold(df: DataFrame, name: str) -> DataFrame:
    """Stores a gold report in the ``gold`` namespace with its comment; returns the stored table."""
    full = save_table(df, name, GOLD, comment=GOLD_COMMENTS[name])
    return df.sparkSession.table(full)


def publish_silver(df: DataFrame, name: str) -> DataFrame:
    """Stores a silver table with its comment and ``quality=silver``; returns the stored table."""
    full = save_table(df, name, SILVER, comment=SILVER_COMMENTS[name], properties={"quality": "silver"})
    return df.sparkSession.table(full)


# Cleaned feeds (not published on their own).


def clean_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, distinct sampling events."""
    return WaterLayers(spark, data_dir).samples


def clean_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, distinct measurements."""
    return WaterLayers(spark, data_dir).results


def silver_com_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, distinct commune-network links."""
    return WaterLayers(spark, data_dir).links


def silver_plv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned samples, each repeated once per link of its network."""
    return WaterLayers(spark, data_dir).enriched_samples


def silver_result_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned measurements, each repeated once per enriched row of its sample."""
    return WaterLayers(spark, data_dir).enriched_results


# Gold reports, published.


def gold_sample_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples taken and compliance rate per commune and year (counted once per network link), published."""
    layers = WaterLayers(spark, data_dir)
    return publish_gold(gold.sample_summary(layers.enriched_samples), "gold_sample_summary")


def gold_param_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value range, mean and compliance counts per commune, year and parameter, published."""
    layers = WaterLayers(spark, data_dir)
    return publish_gold(gold.param_stats(layers.enriched_results), "gold_param_stats")


def gold_non_compliance_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched measurement with verdict N or a value above its limit, published."""
    layers = WaterLayers(spark, data_dir)
    return publish_gold(gold.non_compliance_events(layers.enriched_results), "gold_non_compliance_events")


def gold_trend_parametre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of nitrate, E. coli and sulphite-reducing spores per commune, published."""
    layers = WaterLayers(spark, data_dir)
    return publish_gold(gold.trend_series(layers.enriched_results), "gold_trend_parametre")


def gold_latest_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest measurement row per commune and network, published.

    Repeated measurements can't change it, so only the columns it needs are read.
    """
    layers = WaterLayers(spark, data_dir)
    columns = [*SAMPLE_KEY, *(c for c in RESULT_COLUMNS if c in gold.LATEST_PAYLOAD)]
    measured = cleaned_columns(layers.bronze_results, RESULT_RULES, columns)
    return publish_gold(gold.latest_status(enrich_results(measured, layers.enriched_samples)), "gold_latest_status")


def gold_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the events table first, then counts alerts from the stored events."""
    events = gold_non_compliance_events_job(spark, data_dir)
    return publish_gold(gold.alerts(events), "gold_alerts")
