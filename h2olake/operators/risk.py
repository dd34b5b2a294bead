"""How likely a network's samples are to fail next year.

The risk follows from the failing share of the network's own samples in the year before
and from that of the networks which feed it directly. Samples are counted per network and
year first; the fit then needs a few passes over these counts, each returning ten sums.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from h2olake.functions.text import sample_year
from h2olake.operators.compliance import sample_is_compliant
from h2olake.session import ensure_checkpoint_dir

FEATURES = ["one", "own", "upstream"]
# The fit ends when no weight moves further than this.
PRECISION = 1e-11
MOST_STEPS = 100


def yearly_failures(samples: DataFrame) -> DataFrame:
    """Samples per network and year, and how many did not comply on both counts."""
    dated = samples.where("cdreseau IS NOT NULL AND dateprel IS NOT NULL")
    fails = ~F.coalesce(sample_is_compliant(), F.lit(False))
    return dated.groupBy("cdreseau", sample_year("dateprel").alias("year")).agg(F.count(F.lit(1)).alias("samples"), F.count_if(fails).alias("failing"))


def histories(yearly: DataFrame, edges: DataFrame) -> DataFrame:
    """Per network and year, the failing shares of the year before: its own, and that of its direct suppliers."""
    share = F.sum("failing") / F.sum("samples")
    own = yearly.select("cdreseau", (F.col("year") + 1).alias("year"), (F.col("failing") / F.col("samples")).alias("own"))
    suppliers = edges.select(F.col("cdreseau").alias("fed"), F.col("cdreseauamont").alias("cdreseau")).join(yearly, "cdreseau")
    upstream = suppliers.groupBy(F.col("fed").alias("cdreseau"), (F.col("year") + 1).alias("year")).agg(share.alias("upstream"))
    known = own.join(upstream, ["cdreseau", "year"], "left")
    return known.select("cdreseau", "year", F.lit(1.0).alias("one"), "own", F.coalesce("upstream", F.lit(0.0)).alias("upstream"))


def _score(weights: np.ndarray) -> Column:
    return sum((F.col(name) * float(w) for name, w in zip(FEATURES, weights)), F.lit(0.0))


def fit_risk(training: DataFrame) -> np.ndarray:
    """Weights of ``FEATURES`` that minimise the log loss of all samples plus half the squared weights."""

    def sums(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        score = _score(weights)
        risk = 1 / (1 + F.exp(-score))
        # log(1 + exp(score)), written so that large scores don't overflow.
        loss = F.col("samples") * (F.greatest(score, F.lit(0.0)) + F.log1p(F.exp(-F.abs(score)))) - F.col("failing") * score
        slope = [F.sum((F.col("samples") * risk - F.col("failing")) * F.col(x)) for x in FEATURES]
        bend = [F.sum(F.col("samples") * risk * (1 - risk) * F.col(x) * F.col(y)) for x in FEATURES for y in FEATURES]
        values = np.array([v or 0.0 for v in training.agg(F.sum(loss), *slope, *bend).first()])
        size = len(FEATURES)
        return values[0] + weights @ weights / 2, values[1 : size + 1] + weights, values[size + 1 :].reshape(size, size) + np.eye(size)

    weights = np.zeros(len(FEATURES))
    loss, slope, bend = sums(weights)
    for _ in range(MOST_STEPS):
        step = np.linalg.solve(bend, slope)
        if np.abs(step).max() < PRECISION:
            break
        found = sums(weights - step)
        while found[0] > loss + 1e-9 * abs(loss):  # too far: go half as far
            step /= 2
            found = sums(weights - step)
        weights, (loss, slope, bend) = weights - step, found
    return weights


def inspection_risk(samples: DataFrame, edges: DataFrame) -> DataFrame:
    """Networks sampled in the latest year, with that year's failures and the risk for the year after."""
    ensure_checkpoint_dir(samples.sparkSession)
    yearly = yearly_failures(samples).checkpoint()
    known = histories(yearly, edges).checkpoint()
    weights = fit_risk(yearly.join(known, ["cdreseau", "year"]).checkpoint())
    latest = yearly.agg(F.max("year")).first()[0]
    current = yearly.where(F.col("year") == F.lit(latest)).withColumn("year", F.col("year") + 1)
    return current.join(known, ["cdreseau", "year"]).select("cdreseau", "samples", "failing", (1 / (1 + F.exp(-_score(weights)))).alias("risk"))
