"""Equi-joins that stay balanced.

A shuffle sends all rows of one key to one task. Adaptive execution splits such
a task at run time when the join's input shows it to be too large. It can't help
with rows whose key is NULL as cheaply as leaving them out of the comparison:
they match nothing, so ``spread_join`` deals them out evenly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from h2olake.session import ensure_checkpoint_dir

_DEAL = "__deal"

# A lookup table of up to this many rows of a few short columns is sent to every task.
LOOKUP_ROWS = 200_000


def spread_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """``left`` JOIN ``right`` USING ``keys`` (``how`` is "left" or "inner"), NULL keys spread over all tasks.

    NULL keys never match. The result has the left columns followed by the
    right's other columns, exactly as ``left.join(right, keys, how)``.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"unsupported join type: {how}")
    keys = list(keys)
    columns = [*left.columns, *[c for c in right.columns if c not in keys]]
    if how == "inner":  # Spark drops NULL keys before the shuffle
        return left.join(right, keys, how).select(*columns)
    has_null = reduce(Column.__or__, (F.col(k).isNull() for k in keys))
    # One more key column: 0 where the key is complete on either side. Rows with
    # a NULL get a hash of the whole row, which sends them to different tasks.
    dealt = left.withColumn(_DEAL, F.when(has_null, F.xxhash64(*left.columns)).otherwise(F.lit(0).cast("long")))
    matched = right.withColumn(_DEAL, F.when(has_null, F.lit(1)).otherwise(F.lit(0)).cast("long"))
    return dealt.join(matched, [*keys, _DEAL], how).select(*columns)


def lookup_join(left: DataFrame, lookup: DataFrame, keys: Sequence[str], max_rows: int = LOOKUP_ROWS) -> DataFrame:
    """``left`` with the other columns of ``lookup``, which has one row per key; NULL where there is none.

    The lookup table is stored and counted first. If it is small, ``left`` stays where
    it is; otherwise both sides are shuffled on the keys, and ``left`` is still never sorted.
    """
    ensure_checkpoint_dir(left.sparkSession)
    lookup = lookup.checkpoint()
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return left.join(F.broadcast(lookup), list(keys), "left").select(*left.columns, *[c for c in lookup.columns if c not in keys])
    return spread_join(left, lookup.hint("shuffle_hash"), keys)


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the cluster's parallelism when its scan yields fewer partitions.

    A feed shipped as one large unsplittable file is read by one task; a
    round-robin repartition then lets every core clean it. Inputs made of many
    files already have enough partitions and pass through unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)
