"""The network supply graph: which networks feed which, transitively.

A sample records the upstream network feeding its network (``cdreseauamont``),
giving an edge upstream -> network. The closure is computed breadth-first:
each round extends the paths found in the previous round by one edge and
keeps only (network, ancestor) pairs not seen before, so every pair is found
first on a shortest path. Each round's new pairs are checkpointed, which cuts
the lineage and keeps the plan of round k from repeating rounds 1..k-1. The
loop runs once per level of the graph, never once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from h2olake.operators.skew import spread_join
from h2olake.session import ensure_checkpoint_dir


def upstream_edges(samples: DataFrame) -> DataFrame:
    """Distinct (cdreseau, cdreseauamont) pairs, both set and different: upstream feeds network."""
    return (
        samples.where(
            F.col("cdreseau").isNotNull()
            & F.col("cdreseauamont").isNotNull()
            & (F.col("cdreseau") != F.col("cdreseauamont"))
        )
        .select("cdreseau", "cdreseauamont")
        .distinct()
    )


def upstream_closure(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Every (cdreseau, ancestor) reachable by one or more edges, with the fewest hops.

    Loops terminate because a pair is only extended the round it is first
    found; a network on a loop is its own ancestor. ``is_source`` tells
    whether the ancestor has no upstream edge itself.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    steps = edges.select(F.col("cdreseau").alias("_via"), F.col("cdreseauamont").alias("_next")).checkpoint()
    level = edges.select("cdreseau", F.col("cdreseauamont").alias("ancestor"), F.lit(1).alias("hops")).checkpoint()
    known = level
    rounds = 1
    while max_rounds is None or rounds < max_rounds:
        frontier = level.select("cdreseau", F.col("ancestor").alias("_via"), "hops")
        extended = spread_join(frontier, steps, ["_via"], "inner").select(
            "cdreseau", F.col("_next").alias("ancestor"), (F.col("hops") + 1).alias("hops")
        )
        fresh = (
            extended.groupBy("cdreseau", "ancestor")
            .agg(F.min("hops").alias("hops"))
            .join(known.select("cdreseau", "ancestor"), ["cdreseau", "ancestor"], "left_anti")
            .checkpoint()
        )
        if fresh.isEmpty():
            break
        known = known.unionByName(fresh)
        level = fresh
        rounds += 1
    fed = edges.select(F.col("cdreseau").alias("ancestor")).distinct().withColumn("_fed", F.lit(True))
    return known.join(fed, "ancestor", "left").select(
        "cdreseau",
        "ancestor",
        F.col("hops").cast("int").alias("hops"),
        F.col("_fed").isNull().alias("is_source"),
    )


def upstream_exposure(closure: DataFrame, network_events: DataFrame) -> DataFrame:
    """Per network and year: upstream networks (other than itself) with events, their events, and its own.

    ``network_events`` has one row per (cdreseau, year) with an ``events`` count.
    """
    upstream = closure.where(F.col("ancestor") != F.col("cdreseau")).select("cdreseau", "ancestor")
    ancestor_events = network_events.select(
        F.col("cdreseau").alias("ancestor"), "year", F.col("events").alias("_events")
    )
    exposed = (
        spread_join(upstream, ancestor_events, ["ancestor"], "inner")
        .groupBy("cdreseau", "year")
        .agg(F.count(F.lit(1)).alias("exposed_from"), F.sum("_events").alias("upstream_events"))
    )
    own = network_events.select(F.col("cdreseau").alias("_own_net"), F.col("year").alias("_own_year"), "events")
    cond = (exposed["cdreseau"] == own["_own_net"]) & exposed["year"].eqNullSafe(own["_own_year"])
    return exposed.join(own, cond, "left").select(
        "cdreseau",
        "year",
        "exposed_from",
        "upstream_events",
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("own_events"),
    )
