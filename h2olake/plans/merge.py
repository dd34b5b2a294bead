"""Merging a newly shipped year of measurement files into the stored cleaned results.

The store holds each distinct cleaned measurement once and is bucketed on a hash
of its sample. A merge cleans the new files, keeps only rows not already stored
and appends them, so rerunning a merge changes nothing. New rows are compared with
the stored rows of their samples, and measurements get the columns of their samples
bucket by bucket, so the store itself is never shuffled. The tables built on measurements
are then recomputed for what the new rows can change, and keep their other rows.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from h2olake.functions.text import sample_year
from h2olake.operators import gold
from h2olake.operators.feeds import RESULT_COLUMNS, RESULT_RULES, SAMPLE_KEY, clean_results, cleaned_columns, enrich_results
from h2olake.plans.layers import WaterLayers
from h2olake.plans.medallion import GOLD, GOLD_COMMENTS, SILVER, SILVER_COMMENTS, publish_gold
from h2olake.plans.refresh import store_silver
from h2olake.session import ensure_checkpoint_dir
from h2olake.sources.catalog import save_table, table_exists, table_property

STORE_NAMESPACE = "silver"
STORE_TABLE = "clean_results"
# Table property that names the state of the store a table was built from.
STORE_MARK = "store"

# The file year is written after this prefix in measurement file names.
RESULT_FILE_PREFIX = "resultats_"


def file_year(source_file: str = "source_file") -> Column:
    """Shipping year of a measurement file, read from its name."""
    return F.regexp_extract(F.col(source_file), RESULT_FILE_PREFIX + r"([0-9]{4})", 1).try_cast("int")


ROW_HASH = "row_hash"
SAMPLE_HASH = "sample_hash"
DOUBLE_COLUMNS = ("limitequal", "refqual", "valtraduite")


def row_hash() -> Column:
    """A 64-bit hash of the cleaned columns; -0.0 hashes as 0.0, as they compare equal."""
    return F.xxhash64(
        *(F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) if c in DOUBLE_COLUMNS else F.col(c) for c in RESULT_COLUMNS)
    )


def with_row_hash(rows: DataFrame) -> DataFrame:
    """The cleaned columns and their hash."""
    return rows.select(*RESULT_COLUMNS, row_hash().alias(ROW_HASH))


def with_sample_hash(rows: DataFrame) -> DataFrame:
    """The cleaned columns and a hash of the row's sample; rows that name no sample get a hash of their own."""
    unnamed = reduce(Column.__or__, (F.col(k).isNull() for k in SAMPLE_KEY))
    return rows.select(*RESULT_COLUMNS, F.when(unnamed, row_hash()).otherwise(F.xxhash64(*SAMPLE_KEY)).alias(SAMPLE_HASH))


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Whether two rows with hashes are equal in every cleaned column, NULLs equal."""
    # Hash equality is the join key; the column comparison is written so that
    # it stays a residual condition instead of becoming 17 more join keys.
    cond = left[ROW_HASH] == right[ROW_HASH]
    for c in RESULT_COLUMNS:
        cond = cond & F.coalesce(left[c] == right[c], left[c].isNull() & right[c].isNull())
    return cond


def store_results(rows: DataFrame, buckets: int | None = None) -> str:
    """Stores cleaned measurements, each distinct row once, as the bucketed store; returns its name.

    Equal rows have the same sample, so one shuffle brings them together and fills the buckets.
    """
    spark = rows.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return save_table(
        with_sample_hash(rows).repartition(buckets, SAMPLE_HASH).distinct(), STORE_TABLE, STORE_NAMESPACE,
        comment="Distinct cleaned measurements", properties={"quality": "silver"}, bucket_by=(buckets, SAMPLE_HASH),
    )


def stored_results(spark: SparkSession, store: str) -> DataFrame:
    """The cleaned measurement columns of the store, without the hash of the sample."""
    return spark.table(store).select(*RESULT_COLUMNS)


def enriched_store(spark: SparkSession, store: str, samples: DataFrame) -> DataFrame:
    """The store's rows with the columns of their samples, as ``enrich_results`` gives them; only samples are shuffled."""
    results = spark.table(store)
    keys = {k: f"{k}_of_sample" for k in SAMPLE_KEY}
    named = samples.dropna(subset=SAMPLE_KEY).withColumn(SAMPLE_HASH, F.xxhash64(*SAMPLE_KEY)).withColumnsRenamed(keys)
    # Only the hash is a join key, as in the buckets; the sample's own key is confirmed after it.
    same = results[SAMPLE_HASH] == named[SAMPLE_HASH]
    for k, renamed in keys.items():
        same = same & F.coalesce(results[k] == named[renamed], F.lit(False))
    added = [c for c in samples.columns if c not in SAMPLE_KEY]
    return results.join(named.hint("shuffle_hash"), same, "left").select(*RESULT_COLUMNS, *added)


def merge_results(spark: SparkSession, store: str, landed_rows: DataFrame) -> DataFrame:
    """Inserts the cleaned ``landed_rows`` absent from table ``store``; returns the inserted rows."""
    ensure_checkpoint_dir(spark)
    incoming = clean_results(landed_rows).select(*RESULT_COLUMNS).checkpoint()
    known = spark.table(store).join(with_sample_hash(incoming).select(SAMPLE_HASH).distinct(), SAMPLE_HASH, "left_semi")
    arriving, known = with_row_hash(incoming), with_row_hash(known)
    fresh = with_sample_hash(arriving.join(known, same_row(arriving, known), "left_anti")).checkpoint()
    fresh.write.mode("append").insertInto(store)
    return fresh.select(*RESULT_COLUMNS)


# Reports and tables built on measurements, with the columns that tell which of their rows a new measurement can change.
YEAR = ["year"]
MEASURED_TABLES = {
    "silver_result": (lambda results: results, YEAR),
    "gold_param_stats": (gold.param_stats, YEAR),
    "gold_non_compliance_events": (gold.non_compliance_events, YEAR),
    "gold_trend_parametre": (gold.trend_series, YEAR),
    "gold_latest_status": (gold.latest_status, gold.LATEST_KEY),
}


def _with_year(rows: DataFrame) -> DataFrame:
    return rows if "year" in rows.columns else rows.withColumn("year", sample_year("dateprel"))


def _same_group(rows: DataFrame, groups: DataFrame, keys: list[str]) -> Column:
    return reduce(Column.__and__, (rows[k].eqNullSafe(groups[k]) for k in keys))


def affected_results(results: DataFrame, samples: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """The enriched measurements that fall in ``groups``.

    Samples are narrowed down first, so measurements meet only samples of these groups.
    Those without a sample belong to the group of NULLs and are looked up only for it.
    """
    dated = _with_year(samples)
    chosen = dated.join(groups, _same_group(dated, groups, keys), "left_semi").select(*samples.columns)
    enriched = [*results.columns, *[c for c in samples.columns if c not in SAMPLE_KEY]]
    found = results.join(chosen, SAMPLE_KEY).select(*enriched)
    if groups.where(" AND ".join(f"{k} IS NULL" for k in keys)).isEmpty():
        return found
    alone = results.join(samples.select(*SAMPLE_KEY).distinct(), SAMPLE_KEY, "left_anti")
    return found.unionByName(alone, allowMissingColumns=True)


def update_measured_tables(spark: SparkSession, store: str, samples: DataFrame, fresh: DataFrame, mark_before: str) -> None:
    """Brings silver_result and the gold reports on measurements up to the state of table ``store``.

    ``fresh`` are the measurements just inserted and ``samples`` the stored enriched
    samples. A table that was built from the store as it was before (``mark_before``)
    keeps its other rows; only the years, or for the latest status the communes and
    networks, of the new rows are recomputed. Any other table is built anew, also after a
    stop halfway: silver_result from the store, reports from silver_result.
    """
    mark = store_mark(spark, store)
    results = stored_results(spark, store)
    tables = {name: f"{SILVER if name in SILVER_COMMENTS else GOLD}.{name}" for name in MEASURED_TABLES}
    marks = {name: table_property(spark, full, STORE_MARK) if table_exists(spark, full) else None for name, full in tables.items()}
    if mark_before in marks.values():
        changed = _with_year(enrich_results(fresh, samples)).select(*YEAR, *gold.LATEST_KEY).distinct().checkpoint()
    for name, (report, keys) in MEASURED_TABLES.items():
        namespace, comments, quality = (SILVER, SILVER_COMMENTS, "silver") if name in SILVER_COMMENTS else (GOLD, GOLD_COMMENTS, None)
        full = tables[name]
        if marks[name] == mark:
            continue
        if marks[name] == mark_before:
            groups = changed.select(*keys).distinct()
            stored = spark.table(full)
            kept = _with_year(stored) if keys == YEAR else stored
            kept = kept.join(groups, _same_group(kept, groups, keys), "left_anti").select(*stored.columns)
            rows = kept.unionByName(report(affected_results(results, samples, groups, keys)))
        else:
            # silver_result comes first, so reports find it up to date.
            rows = report(enriched_store(spark, store, samples) if name == "silver_result" else spark.table(tables["silver_result"]))
        properties = {STORE_MARK: mark} | ({"quality": quality} if quality else {})
        save_table(rows, name, namespace, comment=comments[name], properties=properties)
    publish_gold(gold.alerts(spark.table("gold.gold_non_compliance_events")), "gold_alerts")


def store_mark(spark: SparkSession, store: str) -> str:
    """A digest of the store's files: it changes with every insert."""
    files = sorted(spark.table(store).inputFiles())
    return hashlib.sha1("\n".join(files).encode()).hexdigest()


def merge_year(spark: SparkSession, store: str, samples: DataFrame, landed_rows: DataFrame) -> None:
    """Inserts newly shipped measurements into the store and updates the tables built on it."""
    before = store_mark(spark, store)
    fresh = merge_results(spark, store, landed_rows)
    spark.catalog.refreshTable(store)
    update_measured_tables(spark, store, samples, fresh, before)


def merge_new_year_results_job(spark: SparkSession, data_dir: str, new_year: int = 2025) -> DataFrame:
    """Stores the results shipped before ``new_year``, merges that year's files, and returns the store.

    Afterwards the silver and gold tables are those of all measurements in the store.
    """
    layers = WaterLayers(spark, data_dir)
    is_new = F.coalesce(file_year() == F.lit(new_year), F.lit(False))
    samples = store_silver(layers.links, layers.samples, None)["silver_plv"]
    publish_gold(gold.sample_summary(samples), "gold_sample_summary")
    store = store_results(cleaned_columns(layers.landed_results.where(~is_new), RESULT_RULES, RESULT_COLUMNS))
    merge_year(spark, store, samples, layers.landed_results.where(is_new))
    return stored_results(spark, store)
