"""Measured parameters that are filed under two code systems.

``cdparametresiseeaux`` holds the letter code of a parameter, ``cdparametre`` mostly the
same but sometimes a number. Reports that follow a parameter need one code for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from h2olake.operators.skew import lookup_join

UNIFIED = "unified_code"
CODE_COLUMNS = ["cdparametre", "cdparametresiseeaux"]


def known_letter_codes(results: DataFrame) -> DataFrame:
    """``cdparametre`` and its ``letter_code``, where all rows that have a letter code agree on it."""
    codes = results.where("cdparametre IS NOT NULL").groupBy("cdparametre")
    agreed = codes.agg(F.min("cdparametresiseeaux").alias("letter_code"), F.max("cdparametresiseeaux").alias("highest"))
    return agreed.where(F.col("letter_code") == F.col("highest")).select("cdparametre", "letter_code")


def unify_codes(results: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Cleaned measurements with ``unified_code``: the letter code, given or learnt.

    A row without a letter code takes the one that rows with the same ``cdparametre``
    have. Where there is none, or several, ``cdparametre`` itself stays. ``seen`` are the
    cleaned rows to learn from, if not ``results``.
    """
    letters = known_letter_codes(results if seen is None else seen)
    unified = F.coalesce("cdparametresiseeaux", "letter_code", "cdparametre")
    return lookup_join(results, letters, ["cdparametre"]).withColumn(UNIFIED, unified).drop("letter_code")


def code_usage(unified: DataFrame) -> DataFrame:
    """How many measurements carry each pair of codes, and the code that stands for them."""
    return unified.groupBy(*CODE_COLUMNS, UNIFIED).agg(F.count(F.lit(1)).alias("measurements")).select(*CODE_COLUMNS, UNIFIED, "measurements")
