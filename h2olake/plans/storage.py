"""Jobs that persist a feed as a catalog table and read it back by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from h2olake.plans.layers import WaterLayers
from h2olake.plans.refresh import BRONZE, BRONZE_COMMENTS, BRONZE_TABLES, check_feed_columns
from h2olake.sources.catalog import read_stored, save_table, table_comment, table_property


def store_bronze_samples(spark: SparkSession, data_dir: str) -> str:
    """Writes the landed sample rows as ``bronze.bronze_plv``, replacing any earlier copy."""
    rows = check_feed_columns("PLV", WaterLayers(spark, data_dir).landed_samples)
    return save_table(
        rows, BRONZE_TABLES["PLV"], BRONZE, comment=BRONZE_COMMENTS["PLV"], properties={"quality": "bronze"}
    )


def table_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the sample feed as a bronze table; returns its name, row count, comment and quality."""
    full = store_bronze_samples(spark, data_dir)
    comment = table_comment(spark, full)
    quality = table_property(spark, full, "quality")
    return spark.table(full).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(full).alias("table_name"),
        "row_count",
        F.lit(comment).cast("string").alias("comment"),
        F.lit(quality).cast("string").alias("quality"),
    )


def table_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the sample feed, then reads it back by bare name with ``bronze`` as current namespace."""
    full = store_bronze_samples(spark, data_dir)
    qualified = read_stored(spark, full)
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(BRONZE)
    try:
        bare = read_stored(spark, BRONZE_TABLES["PLV"])
    finally:
        spark.catalog.setCurrentDatabase(previous)
    if bare.columns != qualified.columns:
        raise ValueError("bare and qualified names resolved to different tables")
    return bare
