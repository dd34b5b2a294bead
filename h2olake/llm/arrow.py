"""Small helpers for operators that work on Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Rows handled together, so that a batch of long texts stays small in memory.
ROWS_PER_SLICE = 512


def map_texts(docs: DataFrame, rows: Callable[[list], dict[str, pa.Array]], schema: str | StructType, carry: tuple[str, ...]) -> DataFrame:
    """Apply ``rows`` to slices of a (carried columns..., value) DataFrame.

    The last column of ``docs`` holds the value to work on, the others are
    ``carry``. ``rows`` gets the values and must return one array per new column.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_SLICE):
                part = batch.slice(start, ROWS_PER_SLICE)
                new = rows(part.column(part.num_columns - 1).to_pylist())
                columns = [part.column(i) for i in range(len(carry))]
                yield pa.RecordBatch.from_arrays(
                    columns + list(new.values()),
                    names=[*carry, *new],
                )

    return docs.mapInArrow(run, schema)
