"""Quality limits that are written as text, such as ``<=50 mg/L`` or ``>=6,5 et <=9 unité pH``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from h2olake.functions.text import decimal_comma, trim_text
from h2olake.operators.compliance import NOT_CONFORM
from h2olake.operators.feeds import RESULT_COLUMNS, RESULT_RULES, feed_rows
from h2olake.operators.tables import apply_rules, distinct_rows, nullify_placeholders

# A sign, a number with at most one comma or point, and a unit that holds no further sign.
_BOUND = r"([<>]=) *([0-9]+(?:[.,][0-9]+)?)(?: ([^ <>=][^<>=]*?))?"
READABLE = rf"^{_BOUND}(?: et {_BOUND})?\z"

JUDGED_COLUMNS = ["cddept", "referenceprel", "referenceanl", "cdparametre", "qualitparam", "valtraduite", "limit_text"]


def clean_with_limit_text(results: DataFrame) -> DataFrame:
    """Distinct cleaned measurements whose limit is a text with a sign, kept in ``limit_text``."""
    rules = {**RESULT_RULES, "limitequal": trim_text}
    signed = F.col("limitequal").contains("<=") | F.col("limitequal").contains(">=")
    cleaned = nullify_placeholders(apply_rules(feed_rows(results).where(signed), rules))
    return distinct_rows(cleaned.select(*RESULT_COLUMNS)).withColumnRenamed("limitequal", "limit_text")


def _part(group: int) -> Column:
    """A part of the limit text; NULL where it is missing or the text is not readable."""
    return F.nullif(F.regexp_extract("limit_text", READABLE, group), F.lit(""))


def judge(results: DataFrame) -> DataFrame:
    """Judge measurements by their ``limit_text``.

    Both limits are NULL if the text is not readable: no number, two bounds of one kind,
    or a unit other than that of the measurement. ``outside`` is NULL where the value or
    both limits are. ``new_event`` marks values outside that the official verdict lets pass.
    """
    first, second = _part(1), _part(4)
    unit = F.lower("cdunitereference")
    fits = [F.coalesce(F.lower(_part(group)) == unit, F.lit(True)) for group in (3, 6)]
    readable = first.isNotNull() & F.coalesce(first != second, F.lit(True)) & fits[0] & fits[1]

    def bound(sign: str) -> Column:
        return F.when(readable & (first == sign), decimal_comma(_part(2))).when(readable & (second == sign), decimal_comma(_part(5)))

    value = F.col("valtraduite")
    beyond = F.coalesce(value < F.col("min_limit"), F.lit(False)) | F.coalesce(value > F.col("max_limit"), F.lit(False))
    decided = value.isNotNull() & F.coalesce("min_limit", "max_limit").isNotNull()
    limited = results.withColumns({"min_limit": bound(">="), "max_limit": bound("<=")})
    judged = limited.withColumn("outside", F.when(decided, beyond))
    missed = F.coalesce(F.col("outside"), F.lit(False)) & ~F.col("qualitparam").eqNullSafe(F.lit(NOT_CONFORM))
    return judged.select(*JUDGED_COLUMNS, "min_limit", "max_limit", "outside", missed.alias("new_event"))
