"""Merging a new year of measurements inserts only absent rows, and a rerun changes nothing."""

from collections import Counter

from h2olake.operators.feeds import RESULT_COLUMNS, clean_results, enrich_results
from h2olake.plans import merge
from h2olake.plans.layers import WaterLayers
from h2olake.plans.shipments_sql import TABLE_QUERIES
from tests.compare import canon_rows, duck_rows
from tests.conftest import WATER_TABLES


def landed(spark, rows):
    schema = ", ".join(f"{c} string" for c in RESULT_COLUMNS + ["source_file"])
    return spark.createDataFrame([tuple(r.get(c) for c in RESULT_COLUMNS + ["source_file"]) for r in rows], schema)


def row(ref, value, source):
    return {"cddept": "33", "referenceprel": ref, "cdparametre": "NO3", "valtraduite": value, "source_file": source}


def test_merge_inserts_only_absent_rows(spark):
    old = landed(spark, [row("P1", "1,0", "resultats_2024_00000.txt"), row("P2", None, "resultats_2024_00000.txt"),
                         row("P3", "-0,0", "resultats_2023_00000.txt")])
    new = landed(spark, [row("P1", "1,0", "resultats_2025_00000.txt"), row("P2", "-", "resultats_2025_00000.txt"),
                         row("P3", "0,0", "resultats_2025_00000.txt"), row("P4", "2,0", "resultats_2025_00000.txt"),
                         row("P4", "2,0", "resultats_2025_00000.txt")])
    store = merge.store_results(clean_results(old).select(*RESULT_COLUMNS), buckets=4)
    inserted = merge.merge_results(spark, store, new)
    assert [r["referenceprel"] for r in inserted.collect()] == ["P4"]
    assert merge.merge_results(spark, store, new).count() == 0
    final = Counter(tuple(r) for r in merge.stored_results(spark, store).collect())
    whole = Counter(tuple(r) for r in clean_results(old.unionByName(new)).collect())
    assert len(final) == sum(final.values()) == 4
    assert set(k[1] for k in final) == set(k[1] for k in whole)


def test_stored_measurements_meet_their_samples_without_moving(spark):
    unnamed = [row(None, value, "resultats_2024_00000.txt") for value in ("1,0", "2,0", "2,0")]
    rows = [row(ref, "1,0", "resultats_2024_00000.txt") for ref in ("P1", "P1", "P2", "P3")] + unnamed
    results = clean_results(landed(spark, rows)).select(*RESULT_COLUMNS)
    samples = [("033", "P1", "A"), ("033", "P1", "B"), ("033", "P2", None), ("034", "P3", "C"), ("033", None, "D"), (None, None, "E")]
    samples = spark.createDataFrame(samples, "cddept string, referenceprel string, commune string")
    store = merge.store_results(results.unionByName(results), buckets=4)
    found = merge.enriched_store(spark, store, samples)
    want = Counter(tuple(r) for r in enrich_results(results, samples).collect())
    assert Counter(tuple(r) for r in found.collect()) == want
    assert sum(want.values()) == 6
    # Only the samples are shuffled.
    plan = found._jdf.queryExecution().executedPlan().toString().split("Final Plan")[-1].split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1


def comparable(rows):
    """Rows whose means are moved off exact halves, which the order of a sum could round either way."""
    return canon_rows([tuple(v * (1 + 2.7182818e-10) if isinstance(v, float) else v for v in row) for row in rows])


def stored_tables(spark):
    """The rows of all tables built on the feeds."""
    return {name: comparable(spark.table(f"{name.split('_')[0]}.{name}").collect()) for name in TABLE_QUERIES}


def expected_tables(folder, change=lambda query: query):
    return {name: comparable(duck_rows(folder, change(query), WATER_TABLES)[1]) for name, query in TABLE_QUERIES.items()}


def test_tables_after_each_merge_equal_a_full_rebuild(spark, small_dir, monkeypatch):
    layers = WaterLayers(spark, small_dir)
    year = merge.file_year()
    merge.merge_new_year_results_job(spark, small_dir)
    assert stored_tables(spark) == expected_tables(small_dir)

    samples = spark.table("silver.silver_plv")
    store = merge.store_results(clean_results(layers.landed_results.where(year < 2024)).select(*RESULT_COLUMNS), buckets=4)
    merge.merge_year(spark, store, samples, layers.landed_results.where(year == 2024))
    # From here on only what new rows can change may be computed again.
    seen = []
    affected = merge.affected_results
    monkeypatch.setattr(merge, "affected_results", lambda *a: seen.append(a) or affected(*a))
    merge.merge_year(spark, store, samples, layers.landed_results.where(year == 2025))
    assert len(seen) == len(merge.MEASURED_TABLES)
    assert stored_tables(spark) == expected_tables(small_dir)
    merge.merge_year(spark, store, samples, layers.landed_results.where(year == 2025))
    assert len(seen) == len(merge.MEASURED_TABLES)
