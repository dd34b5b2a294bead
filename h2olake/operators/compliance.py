"""Compliance predicates on cleaned samples and measurements.

All predicates use SQL three-valued logic on purpose: an unknown flag or a
missing limit makes the verdict unknown (NULL) rather than false, and the
reports decide how unknown verdicts count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code of a conforming sample flag or measurement verdict.
CONFORM = "C"
# Code of a non-conforming measurement verdict.
NOT_CONFORM = "N"


def sample_is_compliant(
    bacterio: str = "plvconformitebacterio", chemical: str = "plvconformitechimique"
) -> Column:
    """Both conformity flags equal 'C' exactly; NULL when that cannot be decided."""
    return (F.col(bacterio) == F.lit(CONFORM)) & (F.col(chemical) == F.lit(CONFORM))


def measurement_is_compliant(
    value: str = "valtraduite", limit: str = "limitequal", verdict: str = "qualitparam"
) -> Column:
    """Value at or below the limit and verdict 'C'. NaN counts as the largest number."""
    return (F.col(value) <= F.col(limit)) & (F.col(verdict) == F.lit(CONFORM))


def is_non_compliance_event(
    value: str = "valtraduite", limit: str = "limitequal", verdict: str = "qualitparam"
) -> Column:
    """Verdict 'N', or a value above its limit. A NULL comparison does not qualify.

    This is not the negation of ``measurement_is_compliant``: a 'C' verdict
    with no limit, or a third verdict within the limit, is neither.
    """
    return F.coalesce(F.col(verdict) == F.lit(NOT_CONFORM), F.lit(False)) | F.coalesce(
        F.col(value) > F.col(limit), F.lit(False)
    )


def exceeds_limit(value: str = "valtraduite", limit: str = "limitequal") -> Column:
    """Value strictly above its limit (false when either is NULL)."""
    return F.coalesce(F.col(value) > F.col(limit), F.lit(False))
