"""Missing commune codes of samples, filled in from other samples of the same network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from h2olake.operators.skew import lookup_join

COMMUNE_CODE = r"^([0-9]{2}|2A|2B)[0-9]{3}\z"
# What cleaning makes of an empty, '-' or 'null' network code: no known network.
UNKNOWN_NETWORKS = ("000000000", "00000000-", "00000null")


def is_commune_code(code: str) -> Column:
    """Whether a commune code is well-formed (false for NULL)."""
    return F.coalesce(F.col(code).rlike(COMMUNE_CODE), F.lit(False))


def repair_communes(samples: DataFrame) -> DataFrame:
    """Cleaned samples, with a missing or malformed ``inseecommuneprinc`` replaced where its network settles it.

    Adds ``old_code``, ``new_code`` and ``candidates``, the number of valid codes on
    samples of the network. Only a single candidate is taken. The three columns are NULL
    on samples whose code was valid.
    """
    known = F.col("cdreseau").isNotNull() & ~F.col("cdreseau").isin(*UNKNOWN_NETWORKS)
    codes = samples.where(known & is_commune_code("inseecommuneprinc")).groupBy("cdreseau")
    found = codes.agg(F.count_distinct("inseecommuneprinc").alias("found"), F.min("inseecommuneprinc").alias("only"))
    broken = ~is_commune_code("inseecommuneprinc")
    joined = lookup_join(samples, found, ["cdreseau"])
    marked = joined.withColumns(
        {
            "old_code": F.when(broken, F.col("inseecommuneprinc")),
            "new_code": F.when(broken & (F.col("found") == 1), F.col("only")),
            "candidates": F.when(broken, F.coalesce("found", F.lit(0).cast("long"))),
        }
    )
    return marked.withColumn("inseecommuneprinc", F.coalesce("new_code", "inseecommuneprinc")).drop("found", "only")
