"""Reading the landed feed tables and the archive metadata tables.

Inputs live in one folder as Parquet, one file or folder per table named
``<table>.parquet``. Column selection and filters written downstream reach the
Parquet scan, so a report that needs three columns reads three columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from h2olake.sources.files import open_file

# Landed feed tables, by feed code.
FEED_TABLES = {"COM": "network_links", "PLV": "sampling_records", "RESULT": "measurements"}

LINKS = FEED_TABLES["COM"]
SAMPLES = FEED_TABLES["PLV"]
MEASUREMENTS = FEED_TABLES["RESULT"]
ARCHIVE_MANIFEST = "archive_manifest"
ARCHIVE_MEMBERS = "archive_members"
LANDED_FILES = "landed_files"
# People that each network supplies in each commune.
SERVED_POPULATION = "served_population"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in input folder ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the input folder as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def read_same_columns(spark: SparkSession, data_dir: str, name: str, columns: list[str], optional: str | None = None) -> DataFrame:
    """A table of the input folder; fails if one of its files has other columns, and names that file.

    Spark would fill a missing column with NULL and pass over an additional one.
    Column ``optional`` may be there or not. Only the files' footers are read for
    this, on the executors.
    """
    table = read_table(spark, data_dir, name)
    files = table.inputFiles()
    if len(files) > 1:

        def other_columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [(path, [c for c in _columns(path) if c != optional]) for path in batch["path"]]
                yield pd.DataFrame([(path, ", ".join(has)) for path, has in found if has != columns], columns=["path", "columns"])

        paths = spark.createDataFrame([(path,) for path in files], "path string")
        other = paths.repartition("path").mapInPandas(other_columns, "path string, columns string").orderBy("path").first()
        if other:
            raise ValueError(f"{other.path} has columns {other['columns']} instead of {', '.join(columns)}")
    return table


def _columns(path: str) -> list[str]:
    with open_file(unquote(path)) as file:
        return pq.read_schema(file).names


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the input folder read as a stream of its files.

    The stream source watches the folder and picks only this table's files, so
    files added later (a new year's shipment) arrive as new micro-batches.
    """
    batch = read_table(spark, data_dir, name)
    files = batch.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(batch.schema)
    if single_file:
        # A stream source needs a folder: watch the input folder for this file name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(table_path(data_dir, name))
