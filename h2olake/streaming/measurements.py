"""One stream over arriving measurement rows, which keeps cleaned rows and reports up to date.

Each micro-batch is cleaned and compared with the rows stored before, so a copy shipped
years later is still recognised while the stream itself keeps no state. Only rows that
are new are joined to the samples and counted. Each report is then merged by key with
its last version: event counts add up, and of two latest measurements the later one
stays, so late rows always count right.

Everything a micro-batch writes lies under its number. A batch that is replayed after a
stop starts from what earlier batches left and replaces its own output, so nothing is
lost or counted twice, and a report's table moves on only to versions that are complete.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from h2olake.operators import gold
from h2olake.operators.feeds import RESULT_COLUMNS, clean_results, enrich_results
from h2olake.operators.reports import month_start
from h2olake.plans.layers import WaterLayers
from h2olake.plans.merge import ROW_HASH, same_row, with_row_hash
from h2olake.session import ensure_checkpoint_dir
from h2olake.sources.catalog import ensure_namespace
from h2olake.sources.tables import MEASUREMENTS, stream_table
from h2olake.streaming.common import run_available, stream_home

STREAM_NAMESPACE = "gold"
BATCH = "batch"


def event_counts(results: DataFrame) -> DataFrame:
    """Events per commune and year."""
    return gold.alerts(gold.non_compliance_events(results)).drop("alert_flag")


def monthly_events(results: DataFrame) -> DataFrame:
    """Events per month of sampling and parameter."""
    events = gold.non_compliance_events(results).where("dateprel IS NOT NULL")
    return events.withColumn("month", month_start()).groupBy("month", "cdparametre").agg(F.count(F.lit(1)).alias("events"))


def added(keys: list[str], count: str) -> Callable[[DataFrame], DataFrame]:
    """Merges report rows with equal keys by adding their counts."""
    return lambda rows: rows.groupBy(*keys).agg(F.sum(count).alias(count))


# Per report: what new measurements contribute, and how contributions with equal keys become one row.
REPORTS = {
    "stream_alerts": (event_counts, added([*gold.COMMUNE, "year"], "alerts_count")),
    "stream_monthly_event_counts": (monthly_events, added(["month", "cdparametre"], "events")),
    "stream_latest_status": (gold.latest_rows, gold.latest_rows),
}


class MeasurementStream:
    """The stored rows and reports of one input folder's measurement stream."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self.home = stream_home(spark, data_dir, "measurements", ",".join([*RESULT_COLUMNS, *REPORTS]))

    @cached_property
    def samples(self) -> DataFrame:
        """Enriched samples, built once per run and only if measurements arrive."""
        ensure_checkpoint_dir(self.spark)
        return WaterLayers(self.spark, self.data_dir).enriched_samples.checkpoint()

    def before(self, batch_id: int) -> DataFrame | None:
        """The cleaned rows that earlier micro-batches stored; None for the first."""
        try:
            return self.spark.read.parquet(f"{self.home}/rows").where(F.col(BATCH) < batch_id)
        except AnalysisException:
            return None

    def version(self, name: str, batch_id: int) -> str:
        """Folder of a report as it is after a micro-batch."""
        return f"{self.home}/{name}/{batch_id}"

    def process(self, arriving: DataFrame, batch_id: int) -> None:
        """Stores the new rows of a micro-batch and brings the reports up to date."""
        incoming = with_row_hash(clean_results(arriving.select(*RESULT_COLUMNS)))
        stored = self.before(batch_id)
        if stored is not None:
            # The stored rows stay where they are if the batch's hashes are few enough to be sent to them.
            known = stored.join(incoming.select(ROW_HASH).distinct(), ROW_HASH, "left_semi")
            incoming = incoming.join(known, same_row(incoming, known), "left_anti")
        own = f"{self.home}/rows/{BATCH}={batch_id}"
        incoming.write.mode("overwrite").parquet(own)
        fresh = enrich_results(self.spark.read.parquet(own).select(*RESULT_COLUMNS), self.samples)
        for name, (contribution, merged) in REPORTS.items():
            rows = contribution(fresh)
            if batch_id > 0:
                rows = merged(rows.unionByName(self.spark.read.parquet(self.version(name, batch_id - 1))))
            rows.write.mode("overwrite").parquet(self.version(name, batch_id))

    def run(self) -> int:
        """Processes all measurements that have arrived; returns the last micro-batch's number, -1 if there was none."""
        query = (
            stream_table(self.spark, self.data_dir, MEASUREMENTS)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.home}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        run_available(query)
        return self.last_version()

    def last_version(self) -> int:
        """The newest complete version of the reports."""
        try:
            files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{self.home}/{list(REPORTS)[-1]}")
        except AnalysisException:
            return -1
        return files.select(F.max(F.substring_index(F.substring_index("path", "/", -2), "/", 1).try_cast("int"))).first()[0]

    def report(self, name: str, comment: str) -> DataFrame:
        """Brings a report up to date, points table ``gold.<name>`` at its last version and returns it."""
        last = self.run()
        path = self.version(name, last)
        if last < 0:  # nothing has arrived: the report's columns without rows
            layers = WaterLayers(self.spark, self.data_dir)
            REPORTS[name][0](layers.enriched_results.limit(0)).write.mode("overwrite").parquet(path)
        full = f"{STREAM_NAMESPACE}.{name}"
        ensure_namespace(self.spark, STREAM_NAMESPACE)
        if self.spark.catalog.tableExists(full):
            self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        else:
            self.spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}' COMMENT '{comment}'")
        self.spark.catalog.refreshTable(full)
        return self.spark.table(full)


def stream_clean_measurements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends each distinct cleaned measurement once to the stored rows; returns them."""
    stream = MeasurementStream(spark, data_dir)
    stream.run()
    stored = stream.before(2**62)
    return WaterLayers(spark, data_dir).results.limit(0) if stored is None else stored.select(*RESULT_COLUMNS)


def stream_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts and alert flags per commune and year, kept current as measurements arrive."""
    counts = MeasurementStream(spark, data_dir).report("stream_alerts", "Events per commune and year, maintained by a stream")
    return counts.withColumn("alert_flag", F.col("alerts_count") > F.lit(gold.ALERT_THRESHOLD))


def stream_latest_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest measurement per commune and network, kept current as measurements arrive."""
    status = MeasurementStream(spark, data_dir).report("stream_latest_status", "Latest status, maintained by a stream")
    return status.select(*gold.LATEST_COLUMNS)


def stream_monthly_event_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per month of sampling and parameter, kept current as measurements arrive."""
    return MeasurementStream(spark, data_dir).report("stream_monthly_event_counts", "Monthly events per parameter, maintained by a stream")
