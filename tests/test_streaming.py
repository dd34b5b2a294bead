"""Streaming jobs survive a stop: a second run after new files arrive neither loses nor repeats rows."""

import datetime
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from h2olake.operators import gold
from h2olake.operators.feeds import LINK_COLUMNS, RESULT_COLUMNS, SAMPLE_COLUMNS, clean_results
from h2olake.plans.layers import WaterLayers
from h2olake.streaming import measurements


def write_part(folder, table, part, columns, rows):
    os.makedirs(os.path.join(folder, f"{table}.parquet"), exist_ok=True)
    data = {c: [r.get(c) for r in rows] for c in columns}
    pq.write_table(pa.table(data, schema=pa.schema([(c, pa.string()) for c in columns])),
                   os.path.join(folder, f"{table}.parquet", f"part-{part}.parquet"))


def result_row(ref, param, value, verdict, source):
    return {"cddept": "33", "referenceprel": ref, "cdparametre": param, "valtraduite": value, "limitequal": "5,0",
            "qualitparam": verdict, "source_file": source}


def counts(df):
    return Counter(tuple(r) for r in df.collect())


def test_measurement_streams_restart(spark, scratch):
    folder = os.path.join(scratch, "stream-input")
    write_part(folder, "network_links", 0, LINK_COLUMNS + ["source_file"],
               [{"inseecommune": "33001", "cdreseau": "033000001", "source_file": "com_udi_2016.txt"},
                {"inseecommune": "33002", "cdreseau": "033000001", "source_file": "com_udi_2016.txt"}])
    write_part(folder, "sampling_records", 0, SAMPLE_COLUMNS + ["source_file"],
               [{"cddept": "33", "cdreseau": "33000001", "inseecommuneprinc": "33001", "nomcommuneprinc": "A",
                 "referenceprel": f"P{i}", "dateprel": f"2020-0{i + 1}-01", "source_file": "plv_2020_00000.txt"}
                for i in range(3)])
    first = [result_row("P0", "NO3", "6,0", "C", "resultats_2020_00000.txt"),
             result_row("P1", "NO3", "1,0", "N", "resultats_2020_00000.txt"),
             result_row("P1", "NO3", "1,0", "N", "resultats_2020_00000.txt")]
    write_part(folder, "measurements", 0, RESULT_COLUMNS + ["source_file"], first)

    cleaned = measurements.stream_clean_measurements_job(spark, folder)
    alerts = measurements.stream_alerts_job(spark, folder)
    assert cleaned.count() == 2
    assert sum(r["alerts_count"] for r in alerts.collect()) == 4

    # A later file repeats a row and brings a late row for an early sample.
    second = [result_row("P1", "NO3", "1,0", "N", "resultats_2021_00000.txt"),
              result_row("P0", "PB", "9,0", "C", "resultats_2021_00000.txt"),
              result_row("P9", "PB", "9,0", "C", "resultats_2021_00000.txt")]
    write_part(folder, "measurements", 1, RESULT_COLUMNS + ["source_file"], second)

    cleaned = measurements.stream_clean_measurements_job(spark, folder)
    layers = WaterLayers(spark, folder)
    assert counts(cleaned) == counts(clean_results(layers.landed_results))
    alerts = measurements.stream_alerts_job(spark, folder)
    assert counts(alerts) == counts(gold.alerts(gold.non_compliance_events(layers.enriched_results)))
    latest = measurements.stream_latest_status_job(spark, folder)
    assert counts(latest) == counts(gold.latest_status(layers.enriched_results))
    monthly = measurements.stream_monthly_event_counts_job(spark, folder)
    assert {(r["month"], r["cdparametre"]): r["events"] for r in monthly.collect()} == {
        (datetime.date(2020, 1, 1), "NO3"): 2, (datetime.date(2020, 1, 1), "PB"): 2,
        (datetime.date(2020, 2, 1), "NO3"): 2}


def test_replayed_batch_changes_nothing(spark, scratch):
    folder = os.path.join(scratch, "stream-replay")
    write_part(folder, "network_links", 0, LINK_COLUMNS, [{"inseecommune": "33001", "cdreseau": "033000001"}])
    write_part(folder, "sampling_records", 0, SAMPLE_COLUMNS,
               [{"cddept": "33", "cdreseau": "33000001", "inseecommuneprinc": "33001", "referenceprel": "P0", "dateprel": "2020-01-01"}])
    rows = [result_row("P0", p, "6,0", "N", "resultats_2020.txt") for p in ("NO3", "PB", "PH")]
    for part in range(2):
        write_part(folder, "measurements", part, RESULT_COLUMNS + ["source_file"], rows[part : part + 2])
        stream = measurements.MeasurementStream(spark, folder)
        assert stream.run() == part
    before = [counts(f(spark, folder)) for f in (measurements.stream_alerts_job, measurements.stream_clean_measurements_job)]
    assert [r["alerts_count"] for r in measurements.stream_alerts_job(spark, folder).collect()] == [3]
    # As after a stop between writing a batch and noting it as done.
    stream.process(spark.read.parquet(f"{folder}/measurements.parquet/part-1.parquet"), 1)
    spark.catalog.refreshTable("gold.stream_alerts")
    assert [counts(f(spark, folder)) for f in (measurements.stream_alerts_job, measurements.stream_clean_measurements_job)] == before
