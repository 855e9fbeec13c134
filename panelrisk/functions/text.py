"""Text normalization for manually entered labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelrisk.names import UNKNOWN

# Every character with the Unicode White_Space property. Spark's trim() only removes ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def full_match_pattern(pattern: str) -> str:
    """Build a full-string regex that captures ``pattern`` as group 1 and allows surrounding whitespace."""
    return rf"\A\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z"


def fold(text: Column | str) -> Column:
    """Trim and lowercase text for comparisons that ignore case and surrounding whitespace."""
    return F.lower(strip(text))


def clean_label(text: Column | str) -> Column:
    """Trim a label, preserving its case. Null or blank labels become ``Unknown``."""
    return F.coalesce(F.nullif(strip(text), F.lit("")), F.lit(UNKNOWN))
