"""Jobs that rebuild whole layers: bronze, silver, gold, validation, and all of them in order.

Each layer job writes its tables to the catalog (namespaces ``bronze``,
``silver``, ``gold``) and returns one row per table with its row count.
Silver reads the stored bronze tables, gold the stored silver tables, so each
stage starts from what the previous one stored and later stages never redo
earlier work.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from h2olake.operators import gold
from h2olake.operators.feeds import (
    LINK_COLUMNS,
    RESULT_COLUMNS,
    SAMPLE_COLUMNS,
    SOURCE_FILE,
    clean_links,
    clean_results,
    clean_samples,
    enrich_results,
    enrich_samples,
    feed_rows,
)
from h2olake.plans import ingest
from h2olake.plans.medallion import GOLD, GOLD_COMMENTS, SILVER, SILVER_COMMENTS
from h2olake.plans.quality import VALIDATION_NAMESPACE, VALIDATION_TABLE, validate_summary_table
from h2olake.sources.catalog import save_version, table_exists, table_property
from h2olake.sources.csv_files import read_feed_files
from h2olake.sources.tables import ARCHIVE_MANIFEST, FEED_TABLES, read_same_columns, read_table, table_path

BRONZE = "bronze"

# Bronze table per feed code, with its comment.
BRONZE_TABLES = {"COM": "bronze_com", "PLV": "bronze_plv", "RESULT": "bronze_result"}
BRONZE_COMMENTS = {"COM": "Données COM", "PLV": "Données PLV", "RESULT": "Données RESULT"}
FEED_COLUMNS = {"COM": LINK_COLUMNS, "PLV": SAMPLE_COLUMNS, "RESULT": RESULT_COLUMNS}

# Stored tables of one run by bare name: the rows that this run wrote, even if another job replaces the table.
Tables = dict[str, DataFrame]

# Table property that names the input files a table was built from.
INPUT_MARK = "input"

SILVER_TABLES = ["silver_com", "silver_plv", "silver_result"]
GOLD_TABLES = [
    "gold_sample_summary",
    "gold_param_stats",
    "gold_non_compliance_events",
    "gold_trend_parametre",
    "gold_latest_status",
    "gold_alerts",
]


def row_counts(tables: Tables) -> DataFrame:
    """One row per table: its bare name and row count."""
    parts = [rows.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, rows in tables.items()]
    return reduce(DataFrame.unionByName, parts)


# Bronze.


def check_feed_columns(feed: str, df: DataFrame) -> DataFrame:
    """The feed's rows; fails when its columns differ from the feed's header."""
    rows = feed_rows(df)
    expected = FEED_COLUMNS[feed]
    if rows.columns != expected:
        raise ValueError(f"{feed} feed header {rows.columns} differs from {expected}")
    return rows


def store(df: DataFrame, name: str, namespace: str, comment: str, mark: str | None, quality: str | None = None) -> DataFrame:
    """Stores a table with its quality level and input mark; returns the rows written."""
    properties = {k: v for k, v in (("quality", quality), (INPUT_MARK, mark)) if v is not None}
    return save_version(df, name, namespace, comment=comment, properties=properties)[1]


def write_bronze(feeds: dict[str, DataFrame], mark: str | None = None) -> Tables:
    """Stores each feed's rows, as read, as its bronze table."""
    return {
        BRONZE_TABLES[feed]: store(check_feed_columns(feed, df), BRONZE_TABLES[feed], BRONZE, BRONZE_COMMENTS[feed], mark, "bronze")
        for feed, df in feeds.items()
    }


def landed_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """The landed table of one feed. A file that lacks a column, or has another one, is rejected by name."""
    return read_same_columns(spark, data_dir, FEED_TABLES[feed], FEED_COLUMNS[feed], optional=SOURCE_FILE)


def landed_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The landed COM, PLV and RESULT tables of an input folder, by feed code."""
    return {feed: landed_feed(spark, data_dir, feed) for feed in FEED_TABLES}


def load_bronze_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the landed COM, PLV and RESULT rows as bronze tables; returns their row counts."""
    return row_counts(write_bronze(landed_feeds(spark, data_dir)))


# Silver.


def write_silver(links: DataFrame, samples: DataFrame, results: DataFrame, mark: str | None = None) -> Tables:
    """Cleans the three feeds and stores the silver tables."""
    return store_silver(
        clean_links(links).select(*LINK_COLUMNS), clean_samples(samples).select(*SAMPLE_COLUMNS), clean_results(results).select(*RESULT_COLUMNS), mark
    )


def store_silver(links: DataFrame, samples: DataFrame, results: DataFrame | None, mark: str | None = None) -> Tables:
    """Stores silver_com, then silver_plv from the stored links, then silver_result from the stored samples.

    The feeds are distinct cleaned rows. Without ``results``, only the first two are stored.
    """

    def publish(df: DataFrame, name: str) -> DataFrame:
        return store(df, name, SILVER, SILVER_COMMENTS[name], mark, "silver")

    com = publish(links, "silver_com")
    plv = publish(enrich_samples(samples, com), "silver_plv")
    tables = {"silver_com": com, "silver_plv": plv}
    return tables if results is None else tables | {"silver_result": publish(enrich_results(results, plv), "silver_result")}


def refresh_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the three silver tables from the landed feeds; returns their row counts."""
    feeds = landed_feeds(spark, data_dir)
    return row_counts(write_silver(feeds["COM"], feeds["PLV"], feeds["RESULT"]))


# Gold.


def write_gold(silver: Tables, mark: str | None = None) -> Tables:
    """Stores the six gold reports from stored silver tables; alerts read the stored events."""
    samples, results = silver["silver_plv"], silver["silver_result"]

    def publish(df: DataFrame, name: str) -> DataFrame:
        return store(df, name, GOLD, GOLD_COMMENTS[name], mark)

    written = {
        "gold_sample_summary": publish(gold.sample_summary(samples), "gold_sample_summary"),
        "gold_param_stats": publish(gold.param_stats(results), "gold_param_stats"),
        "gold_non_compliance_events": publish(gold.non_compliance_events(results), "gold_non_compliance_events"),
        "gold_trend_parametre": publish(gold.trend_series(results), "gold_trend_parametre"),
        "gold_latest_status": publish(gold.latest_status(results), "gold_latest_status"),
    }
    written["gold_alerts"] = publish(gold.alerts(written["gold_non_compliance_events"]), "gold_alerts")
    return written


def refresh_gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds silver from the landed feeds, then the six gold reports; returns gold row counts."""
    feeds = landed_feeds(spark, data_dir)
    return row_counts(write_gold(write_silver(feeds["COM"], feeds["PLV"], feeds["RESULT"])))


# The whole chain.


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the input files' paths, sizes and modification times.

    Computed by Spark from the file listing (file contents are not read), so
    it stays one small aggregate however many files there are.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths).select("path", "length", "modificationTime")
    row = listing.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"),
    ).first()
    return hashlib.sha1(f"{row['n']}:{row['h']}".encode()).hexdigest()


def current_tables(spark: SparkSession, namespace: str, names: list[str], mark: str) -> Tables | None:
    """The stored tables if every one exists and was built from the marked input, else None."""
    full = {name: f"{namespace}.{name}" for name in names}
    if all(table_exists(spark, t) and table_property(spark, t, INPUT_MARK) == mark for t in full.values()):
        return {name: spark.table(t) for name, t in full.items()}
    return None


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing, bronze, silver, gold and validation in order; returns a row count per table written.

    Each table is marked with a fingerprint of the input files it was built
    from. A rerun, or a restart after a stop, keeps the stages whose tables all
    carry the current mark, so it yields the same tables and changes nothing when
    no file is new. Tables that another job replaced meanwhile are rebuilt. A
    failed validation is stored in the results table and does not fail the run.
    """
    mark = input_fingerprint(
        spark, [table_path(data_dir, t) for t in ("archive_manifest", "archive_members", "landed_files",
                                                   *FEED_TABLES.values())]
    )
    bronze = current_tables(spark, BRONZE, list(BRONZE_TABLES.values()), mark)
    if bronze is None:
        ingest.ingest_archives_job(spark, data_dir).count()
        bronze = write_bronze(landed_feeds(spark, data_dir), mark)
    silver = current_tables(spark, SILVER, SILVER_TABLES, mark)
    if silver is None:
        silver = write_silver(*[bronze[BRONZE_TABLES[f]] for f in ("COM", "PLV", "RESULT")], mark)
    golden = current_tables(spark, GOLD, GOLD_TABLES, mark) or write_gold(silver, mark)
    checks = current_tables(spark, VALIDATION_NAMESPACE, [VALIDATION_TABLE], mark) or {
        VALIDATION_TABLE: validate_summary_table(golden["gold_sample_summary"], {INPUT_MARK: mark})
    }
    return row_counts(bronze | silver | golden | checks)


def _store_bronze(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return write_bronze({feed: landed_feed(spark, data_dir, feed)})[BRONZE_TABLES[feed]]


def bronze_com_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the landed COM rows, as read, as ``bronze.bronze_com``; returns the stored table."""
    return _store_bronze(spark, data_dir, "COM")


def bronze_plv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the landed PLV rows, as read, as ``bronze.bronze_plv``; returns the stored table."""
    return _store_bronze(spark, data_dir, "PLV")


def bronze_result_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the landed RESULT rows, as read, as ``bronze.bronze_result``; returns the stored table."""
    return _store_bronze(spark, data_dir, "RESULT")


# From archives to bronze.


def landed_file_feeds(spark: SparkSession, zone_path: str) -> dict[str, DataFrame]:
    """The rows of a landing zone's CSV files by feed code, with ``source_file``; feeds without files are left out."""
    found = {row.feed for row in ingest.landed_targets(spark, zone_path).select(F.substring_index("target", "/", 1).alias("feed")).distinct().collect()}
    return {
        feed: read_feed_files(spark, f"{zone_path}/{feed}", columns).withColumn(SOURCE_FILE, F.col("_metadata.file_name"))
        for feed, columns in FEED_COLUMNS.items()
        if feed in found
    }


def file_statistics(tables: Tables) -> DataFrame:
    """Rows, filled fields and characters that each table got from each source file."""

    def statistics(name: str, rows: DataFrame) -> DataFrame:
        fields = [c for c in rows.columns if c != SOURCE_FILE]
        lengths = [F.coalesce(F.char_length(c), F.lit(0)) for c in fields]
        total = lambda parts: F.sum(reduce(Column.__add__, parts).cast("long"))
        return rows.groupBy(F.lit(name).alias("table_name"), SOURCE_FILE).agg(
            F.count(F.lit(1)).alias("row_count"),
            total([(n > 0).cast("int") for n in lengths]).alias("filled_fields"),
            total(lengths).alias("characters"),
        )

    return reduce(DataFrame.unionByName, (statistics(name, rows) for name, rows in tables.items()))


def load_archives(spark: SparkSession, manifest: DataFrame, zone_path: str) -> Tables:
    """Lands the text files of the listed archives and stores the three feeds as bronze tables.

    Bronze rows keep ``source_file``, the file they came from. A file whose header differs
    from its feed's fails the load with its name. If no file is new and the tables
    were built from this landing zone, they stay as they are.
    """
    ingest.land_archive_files(spark, manifest, zone_path)
    mark = input_fingerprint(spark, [zone_path])
    feeds = landed_file_feeds(spark, zone_path)
    names = [BRONZE_TABLES[feed] for feed in feeds]
    current = current_tables(spark, BRONZE, names, mark)
    return current or {
        name: store(rows, name, BRONZE, BRONZE_COMMENTS[feed], mark, "bronze") for name, (feed, rows) in zip(names, feeds.items())
    }


def archives_to_bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turns the yearly ZIP archives of the manifest into the bronze tables; returns what each file brought.

    ``archive_manifest`` must name archives on shared storage. The landing zone is kept
    for this input folder, so a rerun lands only new files.
    """
    zone_path = ingest.landing_zone_path(spark, data_dir, "files")
    return file_statistics(load_archives(spark, read_table(spark, data_dir, ARCHIVE_MANIFEST), zone_path))
