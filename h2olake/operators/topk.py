"""Global top-k over distinct rows without shuffling every row.

``df.distinct().orderBy(...).limit(k)`` shuffles the whole distinct set before
keeping k rows. Here each partition first keeps only its own k best distinct
rows (in pandas, on the executors), so at most k rows per partition cross the
network; the global answer is the k best of those. This is exact: a row among
the k best distinct rows overall is among the k best of its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _partition_top(columns: list[str], ascending: list[bool], k: int):
    def reduce(batches):
        best = None
        for batch in filter(len, batches):  # no more than one batch and k rows are held at a time
            pdf = batch if best is None else pd.concat([best, batch], ignore_index=True)
            best = pdf.drop_duplicates().sort_values(columns, ascending=ascending, na_position="first", kind="mergesort").head(k)
        if best is not None:
            yield best

    return reduce


def distinct_top_k(df: DataFrame, order: Sequence[tuple[str, bool]], k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` first distinct rows of ``df`` by ``order``, numbered from 1 in ``rank_col``.

    ``order`` lists (column, ascending) pairs; NULLs sort first in every
    column. Together the columns should order distinct rows totally, so the
    answer does not depend on partitioning.
    """
    columns = [c for c, _ in order]
    ascending = [a for _, a in order]
    reduced = df.mapInPandas(_partition_top(columns, ascending, k), schema=df.schema)
    spark_order = [F.col(c).asc_nulls_first() if a else F.col(c).desc_nulls_first() for c, a in order]
    best = reduced.distinct().orderBy(*spark_order).limit(k)
    # At most k rows remain, so one ordered window over them is cheap.
    return best.select(F.row_number().over(Window.orderBy(*spark_order)).alias(rank_col), *df.columns)
