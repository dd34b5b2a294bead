"""Surveillance reports on a few hand-made rows, with expected values worked out by hand."""

import datetime

import pytest

from h2olake.operators import drift, parameters, repairs, skew, supply, surveillance, text_limits
from h2olake.operators.feeds import RESULT_COLUMNS

RESULTS = "cddept string, referenceprel string, cdparametre string, cdparametresiseeaux string, valtraduite double, limitequal double, qualitparam string"
SAMPLES = "cddept string, referenceprel string, cdreseau string, dateprel date, plvconformitebacterio string, plvconformitechimique string"
LINKS = "cdreseau string, inseecommune string, quartier string, debutalim date"


def day(text):
    return datetime.date.fromisoformat(text)


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("lookup_rows", [skew.LOOKUP_ROWS, 0])
def test_codes_are_learnt_only_where_rows_agree(spark, monkeypatch, lookup_rows):
    monkeypatch.setattr(skew.lookup_join, "__defaults__", (lookup_rows,))
    pairs = [("1340", "NO3"), ("1340", None), ("NO3", "NO3"), ("77", "A"), ("77", "B"), ("77", None), ("55", None), (None, "PH"), (None, None), (None, None)]
    df = spark.createDataFrame(pairs, "cdparametre string, cdparametresiseeaux string")
    assert rows(parameters.code_usage(parameters.unify_codes(df))) == {
        ("1340", "NO3", "NO3", 1), ("1340", None, "NO3", 1), ("NO3", "NO3", "NO3", 1), ("77", "A", "A", 1), ("77", "B", "B", 1),
        ("77", None, "77", 1), ("55", None, "55", 1), (None, "PH", "PH", 1), (None, None, None, 2),
    }


def links(spark):
    return spark.createDataFrame(
        [("n1", "c1", "north", day("2020-06-01")), ("n1", "c1", "south", day("2019-06-01")), ("n1", "c2", None, None),
         ("n1", "c2", "x", day("2024-01-01")), ("n2", "c1", None, None), ("n2", None, None, None), (None, "c3", None, None)], LINKS)


def test_samples_count_once_for_every_served_commune(spark):
    samples = spark.createDataFrame(
        [("33", "a", "n1", day("2019-01-05"), "C", "C"), ("33", "b", "n1", day("2019-07-05"), "C", None), ("33", "c", "n1", day("2020-07-05"), "C", "C"),
         ("33", "d", "n2", day("2020-08-05"), "N", "C"), ("33", "e", None, day("2020-08-05"), "C", "C"), ("33", "f", "n2", None, "C", "C")], SAMPLES)
    assert rows(supply.served_compliance(samples, links(spark))) == {
        ("c1", 2019, 1, 1, 0, 0.0), ("c2", 2019, 1, 2, 1, 0.5), ("c1", 2020, 2, 2, 1, 0.5), ("c2", 2020, 1, 1, 1, 1.0)}


def measured(spark, values):
    return spark.createDataFrame(values, RESULTS).withColumnRenamed("cdparametresiseeaux", "unified_code")


def test_fact_sheet_takes_all_rows_of_the_latest_date(spark):
    samples = spark.createDataFrame(
        [("33", "old", "n1", day("2019-01-05"), None, None), ("33", "new", "n1", day("2021-01-05"), None, None), ("33", "two", "n2", day("2021-01-05"), None, None)], SAMPLES)
    results = measured(spark, [
        ("33", "old", None, "NO3", 90.0, 50.0, None), ("33", "new", None, "NO3", 10.0, 5.0, None), ("33", "new", None, "NO3", 20.0, 50.0, None),
        ("33", "two", None, "NO3", 30.0, None, None), ("33", "old", None, "PH", 7.0, None, None), ("33", "new", None, "PH", float("nan"), None, None),
        ("34", "new", None, "NO3", 99.0, 50.0, None)])
    assert rows(supply.latest_values(results, samples, links(spark))) == {
        ("c1", "NO3", day("2021-01-05"), 30.0, True), ("c2", "NO3", day("2021-01-05"), 20.0, True), ("c2", "PH", day("2019-01-05"), 7.0, None)}


def test_incidents_end_with_the_next_clean_date(spark):
    verdicts = {"2020-01-01": "C", "2020-01-05": "N", "2020-01-09": "N", "2020-01-20": "C", "2020-02-01": "N"}
    samples = spark.createDataFrame([("33", d, "n1", day(d), None, None) for d in verdicts], SAMPLES)
    results = measured(spark, [("33", d, None, "ECOLI", 0.0, None, v) for d, v in verdicts.items()] * 2 + [("33", "2020-01-20", None, "NO3", 51.0, 50.0, "C")])
    assert rows(surveillance.contamination_incidents(results, samples)) == {
        ("n1", "ECOLI", day("2020-01-05"), day("2020-01-09"), 2, day("2020-01-20"), 15),
        ("n1", "ECOLI", day("2020-02-01"), day("2020-02-01"), 1, None, None),
        ("n1", "NO3", day("2020-01-20"), day("2020-01-20"), 1, None, None)}


def test_forecast_of_a_straight_line(spark):
    start = day("2020-01-01")
    dates = [start + datetime.timedelta(days=1461 * k) for k in range(3)]  # four years of 365.25 days apart
    samples = spark.createDataFrame([("33", str(k), "n1", d, None, None) for k, d in enumerate(dates)], SAMPLES)
    rising = [("33", str(k), None, "NO3", 10.0 + 8 * k, 50.0 + k, None) for k in range(3)]
    falling = [("33", str(k), None, "PH", 9.0 - k, 9.0, None) for k in range(3)]
    short = [("33", str(k), None, "CU", 1.0 + k, 9.0, None) for k in range(2)]
    got = {r.parameter: r for r in surveillance.limit_forecast(measured(spark, rising + falling + short), samples).collect()}
    assert got.keys() == {"NO3", "PH"}
    no3 = got["NO3"]
    assert (no3.limit_value, no3.n, no3.last_date, no3.slope, no3.expected) == (50.0, 3, dates[2], 2.0, 26.0)
    assert no3.years_left == pytest.approx(12.0)
    assert (got["PH"].slope, got["PH"].years_left) == (-0.25, None)


@pytest.mark.parametrize("text,unit,value,verdict,want", [
    ("<=50 mg/L", "MG/L", "50,1", "C", (None, 50.0, True, True)),
    ("<=50 mg/L", "mg/L", "50", None, (None, 50.0, False, False)),
    ("<= 0,5", "mg/L", "NaN", "N", (None, 0.5, True, False)),
    (">=6,5 et <=9 unité pH", "unité pH", "6", "C", (6.5, 9.0, True, True)),
    ("<=9 unité pH et >=6.5 unité pH", None, "7", "C", (6.5, 9.0, False, False)),
    ("<= °C", "°C", "30", "C", (None, None, None, False)),
    ("<=5 et <=9", None, "30", "C", (None, None, None, False)),
    ("<=50 µg/L", "mg/L", "70", "C", (None, None, None, False)),
    (">=200", "mg/L", None, "C", (200.0, None, None, False)),
])
def test_limits_are_read_from_text(spark, text, unit, value, verdict, want):
    row = {"cddept": "33", "referenceprel": "a", "limitequal": f" {text} ", "cdunitereference": unit, "valtraduite": value, "qualitparam": verdict}
    plain = {**row, "limitequal": "50"}
    schema = ", ".join(f"{c} string" for c in RESULT_COLUMNS)
    df = spark.createDataFrame([tuple(r.get(c) for c in RESULT_COLUMNS) for r in (row, row, plain)], schema)
    (got,) = text_limits.judge(text_limits.clean_with_limit_text(df)).collect()
    assert (got.cddept, got.limit_text) == ("033", text)
    assert (got.min_limit, got.max_limit, got.outside, got.new_event) == want


def test_commune_codes_are_filled_in_where_samples_agree(spark):
    values = [("n1", "33063"), ("n1", None), ("n2", "33063"), ("n2", "2A004"), ("n2", "0000X"), ("000000000", "33063"), ("000000000", None), (None, "X"), ("n3", None)]
    df = spark.createDataFrame(values, "cdreseau string, inseecommuneprinc string")
    got = repairs.repair_communes(df).select("cdreseau", "inseecommuneprinc", "old_code", "new_code", "candidates")
    assert rows(got) == {
        ("n1", "33063", None, None, None), ("n1", "33063", None, "33063", 1), ("n2", "33063", None, None, None), ("n2", "2A004", None, None, None),
        ("n2", "0000X", "0000X", None, 2), ("000000000", "33063", None, None, None), ("000000000", None, None, None, 0), (None, "X", "X", None, 0), ("n3", None, None, None, 0)}


def test_people_count_once_per_commune_and_network(spark):
    people = spark.createDataFrame([("1", "1", 100), ("00001", "000000001", 90), ("2", "1", 50), ("3", "2", 7), ("4", "2", 0), (None, "2", 9), ("5", "3", None)],
                                   "inseecommune string, cdreseau string, population long")
    samples = spark.createDataFrame(
        [("33", str(n), f"00000000{n}", day(f"2020-0{n}-01"), None, None) for n in (1, 2, 3)] + [("33", "4", "000000001", day("2021-01-01"), None, None)], SAMPLES)
    results = measured(spark, [("33", "1", None, "NO3", 60.0, 50.0, "C"), ("33", "1", None, "NO3", 1.0, 50.0, "C"), ("33", "2", None, "NO3", 1.0, 50.0, "C"),
                               ("33", "3", None, "NO3", 60.0, 50.0, "C"), ("33", "4", None, "NO3", 60.0, None, "C")])
    assert rows(supply.people_exposed(results, samples, people)) == {("NO3", 2020, 2, 157, 150, 150 / 157), ("NO3", 2021, 1, 150, 0, 0.0)}


def test_results_below_detection_count_twice(spark):
    samples = spark.createDataFrame([("33", "a", "n1", day("2020-01-01"), None, None)], SAMPLES)
    texts = [("<0,5", 9.0), ("< 1.5 mg/L", None), ("4", 4.0), ("<seuil", 7.0), (None, 2.0), ("x", None), ("5", float("inf"))]
    df = spark.createDataFrame([("33", "a", "PB", t, v) for t, v in texts], "cddept string, referenceprel string, unified_code string, rqana string, valtraduite double")
    assert rows(surveillance.detection_limit_means(df, samples)) == {("n1", "PB", 2020, 4, 2, 1.5, 2.0)}


def test_verdicts_are_held_against_measurements(spark):
    flags = {"a": ("C", "C"), "b": ("C", "C"), "c": ("N", "C"), "d": ("N", "C"), "e": ("c", "C"), "f": ("C", "C")}
    samples = spark.createDataFrame([("33", ref, "n1", None, *f) for ref, f in flags.items()], SAMPLES)
    verdicts = [("a", "NO3", "N"), ("a", "CU", "N"), ("a", "PH", "C"), ("b", "PH", "C"), ("c", "PH", "C"), ("d", "PH", "N"), ("e", "PH", "N"), ("a", None, "N")]
    results = measured(spark, [("33", ref, None, code, None, None, v) for ref, code, v in verdicts] * 2)
    got = {(r.referenceprel, r.contradiction, tuple(r.failing_parameters)) for r in surveillance.contradicted_verdicts(results, samples).collect()}
    assert got == {("a", "missed failure", ("CU", "NO3")), ("c", "unexplained failure", ())}


def test_incidents_are_traced_to_the_first_open_one_upstream(spark):
    incidents = [("low", "2020-03-01", None), ("mid", "2020-02-01", "2020-04-01"), ("top", "2020-02-01", None), ("top", "2019-01-01", "2019-02-01"), ("far", "2020-01-01", "2020-03-01")]
    df = spark.createDataFrame([(n, "NO3", day(a), b and day(b)) for n, a, b in incidents], "cdreseau string, parameter string, first_date date, recovery_date date")
    above = [("low", "mid", 1), ("low", "top", 2), ("low", "far", 3), ("mid", "top", 1), ("top", "top", 2)]
    got = rows(surveillance.incident_sources(df, spark.createDataFrame(above, "cdreseau string, ancestor string, hops int")))
    assert {r[0:1] + r[3:] for r in got if r[3]} == {("low", 2, "top", day("2020-02-01"), 29), ("mid", 1, "top", day("2020-02-01"), 0)}
    assert len(got) == 5


def test_new_shapes_are_those_of_no_earlier_year(spark):
    values = [(2020, "2020-01-02"), (2020, "2020-03-04"), (2020, " - "), (2021, "2021-01-02"), (2021, "3/4/2021"), (2021, " 8h34"), (2021, " 9H12"), (2021, None), (None, "x")]
    got = rows(drift.shape_drift(spark.createDataFrame(values, "year int, dateprel string"), "year"))
    assert got == {("dateprel", 2020, 3, 1, 1, 1, 2), ("dateprel", 2021, 5, 1, 3, 2, 3)}


def test_shapes_are_counted_per_batch(spark):
    """The copies of a value within a batch count as one row with their number."""
    values = spark.createDataFrame([(2024, "ab-12")] * 5 + [(2024, " - "), (2024, None), (None, "x")], "year int, `a.b` string").coalesce(1)
    got = {(r.column_name, r.shape, r.year, r.n) for r in drift.shape_counts(values, "year").collect()}
    assert got == {("a.b", "A-99", 2024, 5), ("a.b", None, 2024, 2)}
