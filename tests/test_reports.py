"""Reports without a reference query, checked against brute-force Python on rows built here."""

import datetime
import math
import random
from collections import defaultdict

import pandas as pd

from h2olake.operators import approx, network, reports, topk
from h2olake.operators.topk import distinct_top_k


def test_noncompliance_streaks_brute_force(spark):
    rng = random.Random(3)
    start = datetime.date(2020, 1, 1)
    rows = []
    for net in ("000000001", "000000002", "000000003"):
        for _ in range(60):
            day = start + datetime.timedelta(days=rng.randrange(40))
            rows.append((net, day, rng.choice(["C", "N", None, "c"]), rng.choice(["C", "C", "C", None])))
    rows.append((None, start, "N", "N"))
    rows.append(("000000004", None, "N", "N"))
    rows.append(("000000005", start, "C", "C"))
    df = spark.createDataFrame(rows, "cdreseau string, dateprel date, plvconformitebacterio string, "
                                     "plvconformitechimique string")
    got = {r["cdreseau"]: tuple(r)[1:] for r in reports.noncompliance_streaks(df).collect()}

    days = defaultdict(dict)
    for net, day, b, c in rows:
        if net is None or day is None:
            continue
        bad = not (b == "C" and c == "C")
        days[net][day] = days[net].get(day, False) or bad
    want = {}
    for net, per_day in days.items():
        best, best_end, run = 0, None, 0
        for day in sorted(per_day):
            run = run + 1 if per_day[day] else 0
            if run and run >= best:
                best, best_end = run, day
        want[net] = (len(per_day), sum(per_day.values()), best, best_end)
    assert got == want


def test_rolling_nitrate_trend_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(300):
        day = datetime.date(2018, 1, 1) + datetime.timedelta(days=rng.randrange(900))
        rows.append((rng.choice(["11111", "22222"]), "NO3", day, float(rng.randrange(100)) / 2))
    rows += [("11111", "PH", datetime.date(2018, 2, 1), 7.0), ("11111", "NO3", datetime.date(2018, 2, 1), None),
             ("11111", "NO3", datetime.date(2018, 2, 1), float("nan")), (None, "NO3", datetime.date(2018, 2, 1), 3.0)]
    df = spark.createDataFrame(rows, "inseecommuneprinc string, cdparametre string, dateprel date, valtraduite double")
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in reports.rolling_nitrate_trend(df).collect()}

    kept = [(c, d, v) for c, p, d, v in rows if p == "NO3" and c and d and v is not None and not math.isnan(v)]
    months = defaultdict(list)
    for c, d, v in kept:
        months[(c, d.replace(day=1))].append(v)
    for (c, m), vals in months.items():
        idx = m.year * 12 + m.month
        window = [v for (c2, m2), vs in months.items() for v in vs
                  if c2 == c and idx - 11 <= m2.year * 12 + m2.month <= idx]
        n, mean, rolling = got[(c, m)]
        assert n == len(vals)
        assert math.isclose(mean, sum(vals) / len(vals))
        assert math.isclose(rolling, sum(window) / len(window))
    assert len(got) == len(months)


def test_distinct_top_k_brute_force(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["a", "b", None]), rng.choice(["x", "y"]), float(rng.randrange(30))) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, h string, ratio double").repartition(6)
    order = [("ratio", False), ("g", True), ("h", True)]
    got = [tuple(r) for r in distinct_top_k(df, order, 10).collect()]
    want = sorted(set(rows), key=lambda t: (-t[2], t[0] is not None, t[0] or "", t[1]))[:10]
    assert got == [(i + 1, *t) for i, t in enumerate(want)]


def test_upstream_closure_brute_force(spark):
    # A chain 1 <- 2 <- 3, a loop 4 <- 5 <- 4, and 6 fed by both 3 and 5.
    edges = [("2", "1"), ("3", "2"), ("4", "5"), ("5", "4"), ("6", "3"), ("6", "5"), ("7", None), ("8", "8")]
    df = spark.createDataFrame(edges, "cdreseau string, cdreseauamont string")
    got = {(r[0], r[1]): (r[2], r[3]) for r in network.upstream_closure(network.upstream_edges(df)).collect()}

    graph = defaultdict(set)
    for child, parent in edges:
        if parent is not None and child != parent:
            graph[child].add(parent)
    fed = set(graph)
    want = {}
    for start in fed:
        frontier, hops = {start}, 0
        seen = {}
        while frontier:
            hops += 1
            frontier = {p for n in frontier for p in graph.get(n, ())} - set(seen)
            for p in frontier:
                seen[p] = hops
        for ancestor, h in seen.items():
            want[(start, ancestor)] = (h, ancestor not in fed)
    assert got == want
    assert got[("4", "4")] == (2, False)
    assert got[("6", "1")] == (3, True)


def test_upstream_exposure(spark):
    closure = spark.createDataFrame(
        [("6", "3", 1, False), ("6", "1", 2, True), ("6", "6", 2, False), ("3", "1", 1, True)],
        "cdreseau string, ancestor string, hops int, is_source boolean")
    events = spark.createDataFrame([("1", 2020, 4), ("3", 2020, 1), ("6", 2020, 2), ("1", None, 1)],
                                   "cdreseau string, year int, events long")
    got = {(r[0], r[1]): tuple(r)[2:] for r in network.upstream_exposure(closure, events).collect()}
    assert got == {("6", 2020): (2, 5, 2), ("3", 2020): (1, 4, 1), ("6", None): (1, 1, 0), ("3", None): (1, 1, 0)}


def test_approx_percentiles_within_rank_tolerance(spark):
    rng = random.Random(7)
    values = [rng.gauss(10, 3) for _ in range(5000)] + [float("nan"), None]
    df = spark.createDataFrame([("NO3", datetime.date(2020, 1, 1), v) for v in values],
                               "cdparametre string, dateprel date, valtraduite double")
    row = approx.approx_value_percentiles(df).collect()[0]
    clean = sorted(v for v in values if v is not None and not math.isnan(v))
    n = len(clean)
    assert row["n"] == n
    for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        exact_rank = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(clean) if v == got]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_frequent_pairs_thresholds(spark):
    rows = [("A", "NO3")] * 10 + [("B", "PH")] * 5 + [(None, "PH")] * 1 + [("C", f"X{i}") for i in range(9984)]
    df = spark.createDataFrame(rows, "inseecommuneprinc string, cdparametre string")
    got = {(r[0], r[1]): r[2] for r in approx.frequent_pairs(df).collect()}
    assert got == {("A", "NO3"): 10}


def test_distinct_communes_exact_when_small(spark):
    d = datetime.date(2021, 1, 1)
    rows = [("033", d, f"3300{i % 7}") for i in range(50)] + [(None, d, "1"), ("033", d, None), ("034", None, "2")]
    df = spark.createDataFrame(rows, "cddept string, dateprel date, inseecommuneprinc string")
    got = {(r[0], r[1]): (r[2], r[3]) for r in approx.distinct_communes(df).collect()}
    assert got == {("033", 2021): (51, 7), (None, 2021): (1, 1)}


def test_top_k_holds_one_batch_at_a_time(monkeypatch):
    held, concat = [], pd.concat
    monkeypatch.setattr(topk.pd, "concat", lambda parts, **how: held.append(sum(map(len, parts))) or concat(parts, **how))
    batches = (pd.DataFrame({"v": range(i, i + 10)}) for i in range(0, 100, 5))
    best = pd.concat(list(topk._partition_top(["v"], [False], 3)(batches)))
    assert list(best["v"]) == [104, 103, 102] and max(held) == 13


def test_duplicate_rows_report(spark):
    rows = [("a", "f1"), ("a", "f1"), ("b", "f1"), ("a", "f2"), ("c", "f2"), (None, "f2"), (None, "f3")]
    df = spark.createDataFrame(rows, "v string, source_file string")
    got = {r["source_file"]: tuple(r)[2:] for r in reports.duplicate_rows_report(df, "COM").collect()}
    assert got == {"f1": (3, 2, 2), "f2": (3, 3, 2), "f3": (1, 1, 1)}


def test_duplicate_rows_are_shuffled_as_digests(spark):
    rows = [("a", None, "f1"), (None, "a", "f2"), ("a", "", "f3"), ("", "a", "f4"), ("a", None, "f5")]
    report = reports.duplicate_rows_report(spark.createDataFrame(rows, "v string, w string, source_file string"), "COM")
    assert {r.source_file: r.cross_file_rows for r in report.collect()} == {"f1": 1, "f2": 0, "f3": 0, "f4": 0, "f5": 1}
    shuffles = [line for line in report._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("(v#" in line or " w#" in line for line in shuffles)


def test_late_arrivals(spark):
    rows = [("33", " P1 ", "2019-05-01", "plv_2020_00000.txt"), ("033", "P1", "2019-05-01", "plv_2021_00000.txt"),
            ("33", "P2", "2020-01-01", "plv_2020_00000.txt"), ("33", "P3", "2020-02-30", "plv_2022_00000.txt")]
    df = spark.createDataFrame(rows, "cddept string, referenceprel string, dateprel string, source_file string")
    got = sorted(tuple(r) for r in reports.late_arrivals(df).collect())
    assert got == [("033", "P1", 2019, 2020, 1), ("033", "P1", 2019, 2021, 2)]


def test_quarantine_reasons(spark):
    rows = [("f", "1", "P", "A", "2,5", "3,0"), ("f", "1", "P", "A", "<0,1", "3,0"), ("f", "1", "P", "A", "NaN", "<=5"),
            ("f", "1", "P", "A", "x", "y"), ("f", "1", "P", "A", " - ", ""), ("f", "1", "P", "A", None, "null")]
    df = spark.createDataFrame(rows, "source_file string, cddept string, referenceprel string, referenceanl string, "
                                     "valtraduite string, limitequal string")
    passed, quarantined = reports.split_unparsed(df)
    assert sorted(r["reason"] for r in quarantined.collect()) == ["both", "limitequal", "valtraduite"]
    assert passed.count() == 3
    assert passed.columns == df.columns


def test_padded_placeholders_name_no_upstream_network(spark):
    rows = [("000000000",), ("00000000-",), (None,), ("000001200",)]
    samples = spark.createDataFrame(rows, "cdreseauamont string").selectExpr(
        "*", "date'2020-05-01' AS dateprel", "'C' AS plvconformitebacterio", "'C' AS plvconformitechimique"
    )
    found = {r.upstream_fed: r.samples for r in reports.upstream_fed_compliance(samples).collect()}
    assert found == {False: 3, True: 1}
