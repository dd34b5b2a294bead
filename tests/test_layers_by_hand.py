"""All layers of a tiny made-up water district, with every expected value worked out by hand."""

import datetime

import pytest

from h2olake.operators.feeds import LINK_COLUMNS, RESULT_COLUMNS, SAMPLE_COLUMNS
from h2olake.plans import medallion, refresh, reports, storage

MAY, JUNE = datetime.date(2020, 5, 1), datetime.date(2020, 6, 1)

LINKS = [
    {"inseecommune": "1001", "nomcommune": " Ville a", "quartier": " - ", "cdreseau": "1", "nomreseau": "Net", "debutalim": "2020-01-01"},
    {"inseecommune": "01001", "nomcommune": "VILLE A", "quartier": "Nord", "cdreseau": "1", "nomreseau": "Net"},
    {"inseecommune": "01001", "nomcommune": "Ville A", "quartier": "Nord ", "cdreseau": "000000001", "nomreseau": "NET"},
]
A = {"cddept": "1", "cdreseau": "1", "inseecommuneprinc": "1001", "nomcommuneprinc": "Ville a", "plvconformitechimique": "C"}
SAMPLES = [
    {**A, "referenceprel": "P1", "dateprel": "2020-05-01", "plvconformitebacterio": "C"},
    {**A, "referenceprel": " P1", "dateprel": "2020-05-01", "plvconformitebacterio": "C"},
    {**A, "referenceprel": "P2", "dateprel": "2020-06-01", "plvconformitebacterio": "N"},
    {**A, "referenceprel": "P3", "dateprel": "2021-01-01", "plvconformitebacterio": "C", "cdreseau": "9", "inseecommuneprinc": "1002", "nomcommuneprinc": "Ville b"},
]
NO3 = {"cddept": "001", "cdparametre": "NO3", "libmajparametre": "NITRATES", "limitequal": "50", "qualitparam": "c"}
RESULTS = [
    {**NO3, "referenceprel": "P1", "valtraduite": "10"},
    {**NO3, "referenceprel": "P1", "valtraduite": "30,0"},
    {**NO3, "referenceprel": "P1", "valtraduite": "30.0"},
    {**NO3, "referenceprel": "P2", "valtraduite": "1", "cdparametre": "ECOLI", "libmajparametre": "E. COLI", "limitequal": "0", "qualitparam": "N"},
    {**NO3, "referenceprel": "P9", "valtraduite": "99"},
]
TOWN = ("01001", "VILLE A")


@pytest.fixture(scope="module")
def district(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("district"))

    def write(name, columns, rows):
        schema = ", ".join(f"{c} string" for c in columns)
        spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")

    for name, columns, rows in (("network_links", LINK_COLUMNS, LINKS), ("sampling_records", SAMPLE_COLUMNS, SAMPLES), ("measurements", RESULT_COLUMNS, RESULTS)):
        write(name, [*columns, "source_file"], [{**r, "source_file": f"{name}_2020.txt"} for r in rows])
    write("archive_manifest", ["year", "url"], [{"year": "2020", "url": "u"}] * 2 + [{"year": "2021"}, {"year": "2022", "url": "v"}])
    write("archive_members", ["archive_year", "member_path"], [{"archive_year": "2020", "member_path": p} for p in ("a/plv_2020.txt", "com.txt", "x.pdf")])
    write("landed_files", ["target", "landed_year", "landed_at"], [{"target": "COM/com.txt", "landed_year": "2019"}])
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_silver_tables(spark, district):
    assert counts(refresh.refresh_silver_job(spark, district)) == {"silver_com": 2, "silver_plv": 5, "silver_result": 7}
    links = spark.table("silver.silver_com").select("inseecommune", "nomcommune", "quartier", "cdreseau", "debutalim")
    assert rows(links) == [(*TOWN, "Nord", "000000001", None), (*TOWN, None, "000000001", datetime.date(2020, 1, 1))]
    assert sorted(r[0] for r in spark.table("silver.silver_plv").select("referenceprel").collect()) == ["P1", "P1", "P2", "P2", "P3"]


def test_gold_tables(spark, district):
    assert counts(refresh.refresh_gold_job(spark, district)) == {
        "gold_sample_summary": 2, "gold_param_stats": 3, "gold_non_compliance_events": 3, "gold_trend_parametre": 7, "gold_latest_status": 2, "gold_alerts": 2}
    assert rows(spark.table("gold.gold_sample_summary")) == [(*TOWN, 2020, 4, 2, 2, 0.5), ("01002", "VILLE B", 2021, 1, 1, 0, 1.0)]
    assert rows(spark.table("gold.gold_alerts")) == [(*TOWN, 2020, 2, False), (None, None, None, 1, False)]
    latest = spark.table("gold.gold_latest_status").select("inseecommuneprinc", "cdreseau", "dateprel", "valtraduite")
    assert rows(latest) == [("01001", "000000001", JUNE, 1.0), (None, None, None, 99.0)]


def test_parameter_statistics(spark, district):
    assert rows(medallion.gold_param_stats_job(spark, district)) == [
        (*TOWN, 2020, "ECOLI", "E. COLI", 1.0, 1.0, 1.0, 0, 2), (*TOWN, 2020, "NO3", "NITRATES", 10.0, 30.0, 20.0, 4, 0),
        (None, None, None, "NO3", "NITRATES", 99.0, 99.0, 99.0, 0, 1)]


def test_full_refresh_stores_every_table(spark, district):
    got = counts(refresh.full_refresh_job(spark, district))
    assert len(got) == 13 and got["bronze_com"] == 3 and got["bronze_plv"] == 4 and got["bronze_result"] == 5
    assert got["silver_result"] == 7 and got["gold_param_stats"] == 3 and got["validation_results"] == 8


def test_stored_table_is_read_back(spark, district):
    storage.table_sink_job(spark, district).collect()
    assert spark.table("bronze.bronze_plv").count() == 4
    assert rows(storage.table_scan_job(spark, district).select("referenceprel")) == [(" P1",), ("P1",), ("P2",), ("P3",)]


def test_reports_on_missing_partners(spark, district):
    assert rows(reports.orphan_measurements_job(spark, district)) == [("001", "P9", 1, 1)]
    assert rows(reports.unlinked_samples_job(spark, district)) == [("001", "P3", "000000009", "01002", datetime.date(2021, 1, 1))]


def test_reports_on_values_and_limits(spark, district):
    first = {tuple(r) for r in reports.first_exceedance_job(spark, district).collect()}
    assert any(r[0] == "01001" and "ECOLI" in r and JUNE in r for r in first)
    months = {tuple(r) for r in reports.monthly_parameter_means_job(spark, district).collect()}
    assert any("NO3" in r and 20.0 in r and 30.0 in r and MAY in r for r in months)
    catalog = {(r.cdparametre, r.measurements, r.distinct_limits) for r in reports.parameter_catalog_job(spark, district).collect()}
    assert catalog == {("NO3", 3, 1), ("ECOLI", 1, 1)}


def test_reports_on_compliance(spark, district):
    assert rows(reports.dept_year_rollup_job(spark, district)) == [
        ("all", None, None, 3, 2, 2 / 3), ("dept", "001", None, 3, 2, 2 / 3), ("dept_year", "001", 2020, 2, 1, 0.5), ("dept_year", "001", 2021, 1, 1, 1.0)]
    assert rows(reports.compliance_year_over_year_job(spark, district)) == [
        (*TOWN, 2020, 0.5, None, None, None), ("01002", "VILLE B", 2021, 1.0, None, None, None)]
    assert rows(reports.commune_year_scorecard_job(spark, district)) == [
        (*TOWN, 2020, 4, 0.5, 2, False, 1), ("01002", "VILLE B", 2021, 1, 1.0, 0, False, 0), (None, None, None, None, None, 1, False, 1)]


def test_reports_on_networks_and_failures(spark, district):
    # Each of the two samples on the first network meets both of its links; the other network has none.
    assert rows(reports.network_link_fanout_job(spark, district)) == [("000000001", 2, 1, 2, 4), ("000000009", 0, 0, 1, 1)]
    assert rows(reports.top_failing_parameters_job(spark, district)) == [(2020, 1, "ECOLI", 2)]
    assert ("000000001", 2020, 1, 1, False) in rows(reports.alerts_by_network_job(spark, district))
