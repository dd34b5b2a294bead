"""The inspection risk against a plain gradient search over single samples. All samples are made up for the test."""

import datetime
import random

import numpy as np
import pytest

from h2olake.operators import risk

SCHEMA = "cdreseau string, dateprel date, plvconformitebacterio string, plvconformitechimique string"
EDGES = [("n1", "n0"), ("n1", "n2"), ("n2", "n0"), ("n3", "unsampled")]


def made_up_samples():
    rng = random.Random(8)
    rows = []
    for n in range(6):
        for year in (2019, 2020, 2021):
            for _ in range(rng.randrange(3, 30) if (n, year) not in ((4, 2021), (5, 2020)) else 0):
                rows.append((f"n{n}", datetime.date(year, rng.randrange(1, 13), 5), rng.choice("CCCN" if n % 2 else "CN"), rng.choice(["C", "C", "C", None])))
    return rows


def test_risk_minimises_the_penalised_loss(spark):
    rows = made_up_samples()
    edges = spark.createDataFrame(EDGES, "cdreseau string, cdreseauamont string")
    odd = [(None, datetime.date(2021, 1, 1), "N", "N"), ("n0", None, "N", "N")]
    got = {r.cdreseau: r for r in risk.inspection_risk(spark.createDataFrame(rows + odd, SCHEMA), edges).collect()}

    fails = {}
    for network, day, b, c in rows:
        fails.setdefault((network, day.year), []).append(not (b == "C" and c == "C"))
    mean = lambda values: sum(values) / len(values) if values else 0.0

    def features(network, year):
        above = [f for n, up in EDGES if n == network for f in fails.get((up, year - 1), [])]
        return [1.0, mean(fails[network, year - 1]), mean(above)]

    x, y = zip(*[(features(n, year), f) for (n, year), each in fails.items() if (n, year - 1) in fails for f in each])
    x, y, weights = np.array(x), np.array(y, float), np.zeros(3)
    for _ in range(40000):
        weights -= 0.01 * (x.T @ (1 / (1 + np.exp(-x @ weights)) - y) + weights)
    assert got.keys() == {n for n, year in fails if year == 2021}
    for network, row in got.items():
        assert (row.samples, row.failing) == (len(fails[network, 2021]), sum(fails[network, 2021]))
        assert row.risk == pytest.approx(1 / (1 + np.exp(-np.dot(features(network, 2022), weights))), abs=1e-8)


def test_without_samples_there_is_no_risk(spark):
    edges = spark.createDataFrame([], "cdreseau string, cdreseauamont string")
    assert risk.inspection_risk(spark.createDataFrame([], SCHEMA), edges).collect() == []
