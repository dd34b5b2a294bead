"""Whole-table operators: column rules, placeholder nulling, whole-row distinct."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from h2olake.functions.text import PLACEHOLDERS

ColumnRule = Callable[[Column], Column]


def apply_rules(df: DataFrame, rules: Mapping[str, ColumnRule]) -> DataFrame:
    """Rewrite the named columns with their rules in a single projection.

    Columns without a rule pass through unchanged and keep their position, and
    columns named in ``rules`` but absent from ``df`` are ignored, so one rule
    set serves feeds that ship fewer columns.
    """
    present = {name: rule(F.col(name)) for name, rule in rules.items() if name in df.columns}
    return df.withColumns(present) if present else df


def nullify_placeholders(df: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS) -> DataFrame:
    """In every string column, values exactly equal to a placeholder become NULL.

    No trimming and case-sensitive: ``' - '`` and ``'NULL'`` are kept.
    """
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not strings:
        return df
    return df.withColumns(
        {name: F.when(F.col(name).isin(*placeholders), F.lit(None)).otherwise(F.col(name)) for name in strings}
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all column values, NULLs equal.

    Rows are dealt out by their hash before they are compared. Compared while a file is
    read, nearly all rows of a part of it would be held at once, and a part of a
    well-compressed file holds millions of rows.
    """
    return df.repartition(*(F.col(f"`{c}`") for c in df.columns)).distinct()
