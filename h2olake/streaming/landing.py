"""Continuous landing of archive members.

Members arrive as a stream. Each micro-batch keeps, per target, the member of
the earliest year in the batch and lands the targets not landed before, by an
earlier run (the starting zone) or an earlier batch. A batch writes its own
partition of the zone, replacing it if the batch is replayed after a failure,
so a restart neither repeats nor skips a target.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from h2olake.sources import archives
from h2olake.sources.tables import ARCHIVE_MEMBERS, LANDED_FILES, read_table, stream_table
from h2olake.streaming.common import run_available, stream_home


def _landed_before(spark: SparkSession, zone_path: str, batch_id: int, start: DataFrame) -> DataFrame:
    try:
        streamed = spark.read.parquet(zone_path).where(F.col("batch_id") < F.lit(batch_id)).select("target")
    except AnalysisException:
        return start.select("target")
    return start.select("target").unionByName(streamed)


def land_members_stream(spark: SparkSession, members: DataFrame, start: DataFrame, home: str) -> DataFrame:
    """Runs the landing stream over what has arrived; returns the targets it landed."""
    zone_path = f"{home}/zone"

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = archives.new_targets(batch, _landed_before(spark, zone_path, batch_id, start))
        (
            fresh.select("target", "landed_year", "member_path", F.lit(batch_id).alias("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(zone_path)
        )

    query = (
        archives.year_files(members)
        .writeStream.foreachBatch(land_batch)
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    try:
        return spark.read.parquet(zone_path).select("target", "landed_year")
    except AnalysisException:
        return start.select("target", "landed_year").limit(0)


def stream_land_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands archive members as they arrive; returns the targets landed by the stream."""
    members = stream_table(spark, data_dir, ARCHIVE_MEMBERS)
    home = stream_home(spark, data_dir, "land-members", archives.year_files(members).schema.json())
    return land_members_stream(
        spark, members, read_table(spark, data_dir, LANDED_FILES), home
    )
