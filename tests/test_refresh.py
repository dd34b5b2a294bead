"""Refresh jobs share table names; each run must count its own rows."""

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest

from h2olake.operators.feeds import SAMPLE_COLUMNS
from h2olake.plans import refresh, reports


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_refreshes_of_two_folders_at_once_and_in_turn(spark, small_dir, odd_dir):
    silver, golden = counts(refresh.refresh_silver_job(spark, small_dir)), counts(refresh.refresh_gold_job(spark, odd_dir))
    with ThreadPoolExecutor(2) as pool:
        one = pool.submit(lambda: counts(refresh.refresh_silver_job(spark, small_dir)))
        two = pool.submit(lambda: counts(refresh.refresh_gold_job(spark, odd_dir)))
        assert one.result() == silver and two.result() == golden
    first = counts(refresh.full_refresh_job(spark, small_dir))
    refresh.refresh_gold_job(spark, odd_dir)
    assert counts(refresh.full_refresh_job(spark, small_dir)) == first
    assert first["silver_result"] == silver["silver_result"]


def test_file_with_a_renamed_column_is_rejected(spark, scratch, small_dir):
    folder = tempfile.mkdtemp(dir=scratch)
    for feed in ("network_links", "sampling_records", "measurements"):
        rows = spark.read.parquet(os.path.join(small_dir, f"{feed}.parquet")).limit(20).coalesce(1)
        rows.write.parquet(f"{folder}/{feed}.parquet")
    assert set(counts(refresh.load_bronze_feeds_job(spark, folder)).values()) == {20}
    rows.withColumnRenamed("cddept", "dept").write.mode("append").parquet(f"{folder}/measurements.parquet")
    with pytest.raises(ValueError, match="dept"):
        refresh.load_bronze_feeds_job(spark, folder)


def test_file_that_lacks_a_column_is_rejected_by_name(spark, tmp_path):
    spark.createDataFrame([("33",) * 16], SAMPLE_COLUMNS).coalesce(1).write.parquet(f"{tmp_path}/sampling_records.parquet")
    first = set(os.listdir(f"{tmp_path}/sampling_records.parquet"))
    assert refresh.bronze_plv_job(spark, str(tmp_path)).count() == 1
    spark.createDataFrame([("34",) * 15], SAMPLE_COLUMNS[1:]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/sampling_records.parquet")
    (added,) = (f for f in set(os.listdir(f"{tmp_path}/sampling_records.parquet")) - first if f.startswith("part-"))
    with pytest.raises(ValueError, match=added):
        refresh.bronze_plv_job(spark, str(tmp_path))


def test_readable_measurements_are_passed_on(spark, small_dir):
    given = spark.read.parquet(os.path.join(small_dir, "measurements.parquet"))
    quarantined = reports.quarantine_unparsed_rows_job(spark, small_dir).count()
    passed = spark.table(f"bronze.{reports.READABLE_TABLE}")
    assert passed.columns == given.columns
    assert quarantined > 0 and passed.count() + quarantined == given.count()
