"""Column-level cleaning functions for the inspection feeds.

Every function maps a ``Column`` to a ``Column``, maps NULL to NULL and is
built only from Spark's built-in expressions, so it runs inside whole-stage
code generation and never raises on malformed text: parse failures give NULL
whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that the feeds use for "no value".
PLACEHOLDERS = ("-", "", "null")

# Strict calendar date: four-digit year, two-digit month and day. ``\z`` anchors
# at the very end of the text, so a trailing newline does not slip through.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Sampling time written as two digits, 'h', two digits.
CLOCK_PATTERN = r"^([0-9]{2})h([0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def upper_label(c: Column | str) -> Column:
    """Trim spaces, then upper-case with full Unicode mapping (ß becomes SS)."""
    return F.upper(F.trim(_col(c)))


def pad_code(c: Column | str, width: int) -> Column:
    """Trim spaces and left-pad with '0' to ``width``; longer codes are cut.

    Letters are kept, so Corsican departments such as ``2A`` survive.
    """
    return F.lpad(F.trim(_col(c)), width, "0")


def null_if_placeholder(c: Column | str, placeholders=PLACEHOLDERS) -> Column:
    """Trim spaces; the placeholder texts become NULL (case-sensitive)."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.isin(*placeholders), F.lit(None)).otherwise(trimmed)


def parse_date(c: Column | str) -> Column:
    """Parse an exact ``yyyy-MM-dd`` text into a date; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def digits_to_int(c: Column | str) -> Column:
    """Delete every non-digit and read the rest as a 32-bit integer.

    NULL when no digit remains or the number does not fit.
    """
    return F.regexp_replace(_col(c), "[^0-9]", "").try_cast("int")


def clock_time(c: Column | str) -> Column:
    """Rewrite exactly ``HHhMM`` to ``HH:MM``; any other text is unchanged."""
    return F.regexp_replace(_col(c), CLOCK_PATTERN, "$1:$2")


def decimal_comma(c: Column | str) -> Column:
    """Turn every comma into a point and read a double; NULL if not a number."""
    return F.translate(_col(c), ",", ".").try_cast("double")


def sample_year(date_col: Column | str) -> Column:
    """Calendar year of a sample date."""
    return F.year(_col(date_col))
