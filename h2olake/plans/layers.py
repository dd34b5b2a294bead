"""Lazy access to the bronze, cleaned and enriched layers built from an input folder.

``WaterLayers`` builds each layer's DataFrame once and hands out the same
object, so reports that share a layer share one logical plan. Nothing is
computed until a report is written or collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from h2olake.operators.feeds import (
    LINK_COLUMNS,
    RESULT_COLUMNS,
    SAMPLE_COLUMNS,
    clean_links,
    clean_results,
    clean_samples,
    enrich_results,
    enrich_samples,
    feed_rows,
)
from h2olake.operators.skew import spread
from h2olake.sources.tables import LINKS, MEASUREMENTS, SAMPLES, read_table


class WaterLayers:
    """The feed layers of one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    # Landed feeds, with their file name.
    @cached_property
    def landed_links(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, LINKS)

    @cached_property
    def landed_samples(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, SAMPLES)

    @cached_property
    def landed_results(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, MEASUREMENTS)

    # Bronze: feed columns only, as read, spread over the cluster when the
    # input is a few large files.
    @cached_property
    def bronze_links(self) -> DataFrame:
        return spread(feed_rows(self.landed_links))

    @cached_property
    def bronze_samples(self) -> DataFrame:
        return spread(feed_rows(self.landed_samples))

    @cached_property
    def bronze_results(self) -> DataFrame:
        return spread(feed_rows(self.landed_results))

    # Cleaned, distinct feeds.
    @cached_property
    def links(self) -> DataFrame:
        return clean_links(self.bronze_links).select(*LINK_COLUMNS)

    @cached_property
    def samples(self) -> DataFrame:
        return clean_samples(self.bronze_samples).select(*SAMPLE_COLUMNS)

    @cached_property
    def results(self) -> DataFrame:
        return clean_results(self.bronze_results).select(*RESULT_COLUMNS)

    # Enriched layers.
    @cached_property
    def enriched_samples(self) -> DataFrame:
        return enrich_samples(self.samples, self.links)

    @cached_property
    def enriched_results(self) -> DataFrame:
        return enrich_results(self.results, self.enriched_samples)
