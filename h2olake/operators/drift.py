"""New value formats in a yearly shipment, found by comparing the shapes of its values with earlier years."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from h2olake.functions.text import PLACEHOLDERS


def value_shapes(values: pa.Array) -> pa.Array:
    """Texts with every digit as 9 and every run of letters as A; NULL for missing values and placeholders."""
    shapes = pc.replace_substring_regex(pc.replace_substring_regex(values, "[0-9]", "9"), r"\p{L}+", "A")
    missing = pc.is_in(pc.utf8_trim(values, " "), value_set=pa.array(PLACEHOLDERS, values.type))
    return pc.if_else(missing, pa.scalar(None, values.type), shapes)


def shape_counts(rows: DataFrame, year: str) -> DataFrame:
    """How often each column has a shape in a year, counted for one batch of rows at a time.

    Values repeat a lot, so the shape of each different value of a batch is found once.
    """
    columns = [c for c in rows.columns if c != year]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, values in zip(columns, batch.columns[1:]):
                coded = values.dictionary_encode()
                shapes = value_shapes(coded.dictionary).take(coded.indices)
                found = pa.table({"shape": shapes, "year": batch.column(0)}).group_by(["shape", "year"]).aggregate([([], "count_all")])
                names = pa.array([name] * len(found), pa.string())
                counted = pa.table({"column_name": names, "shape": found["shape"], "year": found["year"], "n": found["count_all"]})
                yield from counted.to_batches()

    texts = [F.col(f"`{c}`").cast("string").alias(f"c{i}") for i, c in enumerate(columns)]
    dated = rows.where(F.col(year).isNotNull()).select(F.col(year).cast("int").alias("year"), *texts)
    return dated.mapInArrow(count, "column_name string, shape string, year int, n long")


def shape_drift(rows: DataFrame, year: str) -> DataFrame:
    """Per column and ``year``: rows, missing values, distinct shapes, and shapes that no earlier year had.

    Values are counted by shape first, so what is compared between years grows with the
    number of formats and not with the rows.
    """
    counted = shape_counts(rows, year).groupBy("column_name", "shape", "year")
    # One row per year that had the shape.
    first = F.min("year").over(Window.partitionBy("column_name", "shape"))
    seen = counted.agg(F.sum("n").alias("n")).withColumn("new", F.col("shape").isNotNull() & (F.col("year") == first))
    none = F.lit(0).cast("long")
    return seen.groupBy("column_name", "year").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("shape").isNull(), F.col("n")).otherwise(none)).alias("missing"),
        F.count("shape").alias("shapes"),
        F.count_if("new").alias("new_shapes"),
        F.sum(F.when(F.col("new"), F.col("n")).otherwise(none)).alias("new_rows"),
    )
