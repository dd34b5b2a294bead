"""Gold reports on small rows built here, with the three-valued cases spelled out."""

import datetime

import pytest

from h2olake.operators import gold, skew
from h2olake.operators.compliance import is_non_compliance_event, measurement_is_compliant


def samples_frame(spark, rows):
    cols = ["inseecommuneprinc", "nomcommuneprinc", "dateprel", "plvconformitebacterio", "plvconformitechimique"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'date' if c == 'dateprel' else 'string'}" for c in cols))


def test_sample_summary_three_valued(spark):
    d = datetime.date(2020, 5, 1)
    rows = [("1", "A", d, "C", "C"), ("1", "A", d, "C", None), ("1", "A", d, "N", None),
            ("2", "B", d, "C", None), (None, None, None, "c", "C")]
    out = {(r[0], r[2]): r for r in gold.sample_summary(samples_frame(spark, rows)).collect()}
    a = out[("1", 2020)]
    assert (a["total_samples"], a["compliant_samples"], a["non_compliant_samples"]) == (3, 1, 2)
    assert abs(a["compliance_rate"] - 1 / 3) < 1e-12
    b = out[("2", 2020)]
    assert (b["total_samples"], b["compliant_samples"], b["non_compliant_samples"], b["compliance_rate"]) == (
        1, None, None, None)
    lower_case = out[(None, None)]
    assert lower_case["compliant_samples"] == 0


def test_compliance_against_events(spark):
    # (verdict, value, limit, compliant, event)
    table = [
        ("C", 5.0, 5.0, True, False),
        ("C", 6.0, 5.0, False, True),
        ("N", 1.0, 5.0, False, True),
        ("N", 1.0, None, False, True),
        ("C", 1.0, None, None, False),
        ("X", 1.0, 5.0, False, False),
        (None, 1.0, 5.0, None, False),
        (None, 6.0, 5.0, False, True),
        ("C", float("nan"), 5.0, False, True),
    ]
    df = spark.createDataFrame([t[:3] for t in table], "qualitparam string, valtraduite double, limitequal double")
    got = df.select(measurement_is_compliant().alias("c"), is_non_compliance_event().alias("e")).collect()
    assert [(r["c"], r["e"]) for r in got] == [(t[3], t[4]) for t in table]


def results_frame(spark, rows):
    schema = ("inseecommuneprinc string, nomcommuneprinc string, cdreseau string, nomreseau string, "
              "dateprel date, heureprel string, qualitparam string, libmajparametre string, "
              "valtraduite double, limitequal double, cdparametre string, cdparametresiseeaux string, "
              "referenceprel string")
    return spark.createDataFrame(rows, schema)


def test_latest_status_picks_latest_dated_row(spark):
    d1, d2 = datetime.date(2021, 1, 1), datetime.date(2021, 6, 1)
    rows = [
        ("1", "A", "9", "N9", d2, "08:00", "C", "NITRATES", 1.0, 50.0, "NO3", "NO3", "P1"),
        ("1", "A", "9", "N9", d2, "09:00", "C", "PH", 7.0, 9.0, "PH", "PH", "P2"),
        ("1", "A", "9", "N9", None, "23:00", "N", "PH", 9.5, 9.0, "PH", "PH", "P3"),
        ("1", "A", "9", "N9", d1, "10:00", "N", "PH", 9.5, 9.0, "PH", "PH", "P4"),
        (None, None, None, None, None, None, "C", "PH", 7.0, 9.0, "PH", "PH", "P5"),
    ]
    out = {(r["inseecommuneprinc"], r["cdreseau"]): r for r in gold.latest_status(results_frame(spark, rows)).collect()}
    assert out[("1", "9")]["dateprel"] == d2
    assert out[("1", "9")]["libmajparametre"] == "PH"
    assert out[(None, None)]["dateprel"] is None
    assert len(out) == 2


def test_latest_status_ignores_partitioning(spark):
    d = datetime.date(2022, 3, 3)
    rows = [("1", "A", "9", "N", d, f"{h:02d}:00", "C", f"P{h}", float(h), 9.0, "PH", "PH", "R") for h in range(24)]
    df = results_frame(spark, rows)
    one = gold.latest_status(df.repartition(1)).collect()
    many = gold.latest_status(df.repartition(7)).collect()
    assert one == many


@pytest.mark.parametrize("lookup_rows", [1000, 0])
def test_latest_status_compares_only_rows_of_the_latest_date(spark, monkeypatch, lookup_rows):
    monkeypatch.setattr(skew.lookup_join, "__defaults__", (lookup_rows,))
    day = datetime.date(2022, 3, 1)
    pairs = [("1", "9"), ("1", None), (None, "9"), (None, None)]
    rows = [(c, "A", n, "N", day + datetime.timedelta(d), "08:00", "C", "PH", float(d), 9.0, "PH", "PH", "R") for c, n in pairs for d in range(20)]
    latest = gold.latest_status(results_frame(spark, rows))
    assert {(r.inseecommuneprinc, r.cdreseau, r.valtraduite) for r in latest.collect()} == {(*pair, 19.0) for pair in pairs}
    plan = latest._jdf.queryExecution().executedPlan().toString()
    # Rows are joined to the latest dates by hash and sorted only after that.
    assert ("BroadcastHashJoin" if lookup_rows else "ShuffledHashJoin") in plan and "SortMergeJoin" not in plan


def test_alert_thresholds_and_trend_filter(spark):
    d = datetime.date(2020, 1, 1)
    rows = []
    for commune, n in (("A", 2), ("B", 3)):
        rows += [(commune, commune, "9", "N", d, "08:00", "N", "X", 1.0, 5.0, "NO3", "NO3", f"{commune}{i}")
                 for i in range(n)]
    rows.append(("C", "C", "9", "N", d, "08:00", "C", "X", 1.0, 5.0, "PH", "NO3", "C1"))
    df = results_frame(spark, rows)
    events = gold.non_compliance_events(df)
    out = {r["inseecommuneprinc"]: r for r in gold.alerts(events).collect()}
    assert out["A"]["alerts_count"] == 2 and out["A"]["alert_flag"] is False
    assert out["B"]["alerts_count"] == 3 and out["B"]["alert_flag"] is True
    assert "C" not in out
    trend = gold.trend_series(df)
    assert trend.where("inseecommuneprinc = 'C'").count() == 0
    assert sum(r["alerts_count"] for r in out.values()) == events.count()


def test_gold_plans_stay_in_the_jvm(spark, small_dir):
    from h2olake.plans.layers import WaterLayers

    layers = WaterLayers(spark, small_dir)
    for df in (
        gold.sample_summary(layers.enriched_samples),
        gold.param_stats(layers.enriched_results),
        gold.alerts(gold.non_compliance_events(layers.enriched_results)),
        gold.latest_status(layers.enriched_results),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in plan


def test_totals_add_up(spark, odd_dir):
    from pyspark.sql import functions as F

    from h2olake.operators import reports
    from h2olake.plans.layers import WaterLayers

    layers = WaterLayers(spark, odd_dir)
    summary = gold.sample_summary(layers.enriched_samples)
    assert summary.agg(F.sum("total_samples")).first()[0] == layers.enriched_samples.count()
    events = gold.non_compliance_events(layers.enriched_results)
    assert gold.alerts(events).agg(F.sum("alerts_count")).first()[0] == events.count()
    no_fanout = reports.sample_summary_no_fanout(layers.samples)
    assert no_fanout.agg(F.sum("total_samples")).first()[0] == layers.samples.count()
