"""Jobs over the network supply graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from h2olake.operators import network, reports
from h2olake.plans.layers import WaterLayers


def network_upstream_roots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upstream network of every network, with the fewest hops."""
    return network.upstream_closure(network.upstream_edges(WaterLayers(spark, data_dir).samples))


def upstream_contamination_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per network and year, upstream networks that had non-compliance events that year."""
    layers = WaterLayers(spark, data_dir)
    closure = network.upstream_closure(network.upstream_edges(layers.samples))
    events = reports.network_events(reports.sample_events(layers.results, layers.samples))
    return network.upstream_exposure(closure, events)
