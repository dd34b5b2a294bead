"""Feed cleaning and enrichment on small rows built here, odd ones included."""

import datetime

from h2olake.operators.feeds import (
    LINK_COLUMNS,
    RESULT_COLUMNS,
    SAMPLE_COLUMNS,
    clean_links,
    clean_results,
    clean_samples,
    enrich_results,
    enrich_samples,
)
from h2olake.operators.tables import distinct_rows, nullify_placeholders


def frame(spark, columns, rows):
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)


def test_sample_codes_are_padded_and_unreadable_values_dropped(spark):
    raw = frame(spark, SAMPLE_COLUMNS[:14], [
        {"cddept": "2A", "cdreseau": " 4100 ", "inseecommuneprinc": "2A041", "nomcommuneprinc": "bonifacio\t",
         "cdreseauamont": "-", "pourcentdebit": "%", "heureprel": "99h99"},
    ])
    row = clean_samples(raw).collect()[0]
    assert (row["cddept"], row["cdreseau"], row["inseecommuneprinc"]) == ("02A", "000004100", "2A041")
    assert row["pourcentdebit"] is None
    # A dash is padded like any code before placeholders are nulled, so it survives.
    assert row["cdreseauamont"] == "00000000-"


def test_links_that_differ_only_in_spelling_become_one(spark):
    raw = frame(spark, LINK_COLUMNS, [
        {"inseecommune": "1053", "nomcommune": "Bourg", "quartier": "Gare ", "cdreseau": "1000412", "debutalim": "2011-06-30"},
        {"inseecommune": "01053", "nomcommune": "BOURG ", "quartier": "Gare", "cdreseau": "001000412", "debutalim": "2011-06-30"},
        {"inseecommune": "01053", "nomcommune": "Bourg", "quartier": "Gare", "cdreseau": "001000412", "debutalim": "30/06/2011"},
    ])
    dates = [r["debutalim"] for r in clean_links(raw).collect()]
    assert len(dates) == 2 and set(dates) == {datetime.date(2011, 6, 30), None}


def test_result_numbers_use_a_decimal_comma(spark):
    raw = frame(spark, RESULT_COLUMNS, [
        {"cddept": "974", "referenceprel": "A-77", "qualitparam": "n", "limitequal": "50", "valtraduite": "61,25"},
    ])
    row = clean_results(raw).collect()[0]
    assert (row["cddept"], row["qualitparam"], row["limitequal"], row["valtraduite"]) == ("974", "N", 50.0, 61.25)


def test_placeholders_after_rules_and_dedup(spark):
    rows = [
        {"cddept": "33", "referenceprel": "P1", "nomcommuneprinc": "null", "ugelib": "null"},
        {"cddept": " 33", "referenceprel": " P1 ", "nomcommuneprinc": "null ", "ugelib": " null"},
        {"cddept": "33", "referenceprel": "P1", "nomcommuneprinc": "null", "ugelib": "x", "plvconformitebacterio": "-"},
    ]
    out = clean_samples(frame(spark, SAMPLE_COLUMNS, rows)).collect()
    # The first two clean to the same row and merge.
    assert len(out) == 2
    merged = [r for r in out if r["ugelib"] is None][0]
    assert merged["nomcommuneprinc"] == "NULL"
    assert merged["cddept"] == "033"
    other = [r for r in out if r["ugelib"] == "x"][0]
    assert other["plvconformitebacterio"] is None


def test_nullify_is_exact_and_keeps_repeats(spark):
    df = spark.createDataFrame([("-", " - "), ("null", "NULL"), ("", "Null"), ("-", " - ")], "a string, b string")
    out = nullify_placeholders(df).collect()
    assert len(out) == 4
    assert [tuple(r) for r in out] == [(None, " - "), (None, "NULL"), (None, "Null"), (None, " - ")]
    assert distinct_rows(df).count() == 3


def test_network_fanout_and_orphans(spark):
    links = clean_links(frame(spark, LINK_COLUMNS, [
        {"inseecommune": "1", "cdreseau": "9", "quartier": f"q{i}"} for i in range(3)
    ]))
    samples = clean_samples(frame(spark, SAMPLE_COLUMNS, [
        {"cddept": "1", "referenceprel": "A", "cdreseau": "9", "plvconformitebacterio": "C",
         "plvconformitechimique": "C"},
        {"cddept": "1", "referenceprel": "B", "cdreseau": "8"},
        {"cddept": "1", "referenceprel": "C"},
    ]))
    plv = enrich_samples(samples, links)
    assert plv.where("referenceprel = 'A'").count() == 3
    assert plv.where("referenceprel = 'B' AND inseecommune IS NULL").count() == 1
    assert plv.where("referenceprel = 'C' AND inseecommune IS NULL").count() == 1
    results = clean_results(frame(spark, RESULT_COLUMNS, [
        {"cddept": "1", "referenceprel": "A", "cdparametre": "NO3"},
        {"cddept": "1", "referenceprel": "Z", "cdparametre": "NO3"},
        {"cddept": None, "referenceprel": "A", "cdparametre": "NO3"},
    ]))
    enriched = enrich_results(results, plv)
    assert enriched.where("referenceprel = 'A' AND cddept = '001'").count() == 3
    orphan = enriched.where("referenceprel = 'Z'").collect()
    assert len(orphan) == 1 and orphan[0]["inseecommuneprinc"] is None and orphan[0]["dateprel"] is None
    assert enriched.where("cddept IS NULL").count() == 1
    assert enriched.columns == RESULT_COLUMNS + [c for c in plv.columns if c not in ("cddept", "referenceprel")]


def test_left_joins_lose_no_rows(spark, small_dir):
    from h2olake.plans.layers import WaterLayers

    layers = WaterLayers(spark, small_dir)
    assert layers.enriched_samples.count() >= layers.samples.count()
    assert layers.enriched_results.count() >= layers.results.count()
    no_match = layers.enriched_samples.where("inseecommune IS NULL").select(*SAMPLE_COLUMNS)
    assert no_match.subtract(layers.samples).count() == 0


def test_distinct_rows_are_dealt_out_before_they_are_compared(spark):
    """Compared while it is read, a part of a file would be held in memory with nearly all its rows."""
    rows = distinct_rows(spark.createDataFrame([("a", 1), ("a", 1), (None, 2)], "`a.b` string, n int"))
    steps = rows._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)
    assert "Aggregate" in steps[0] and "Aggregate" not in steps[1] and rows.count() == 2
