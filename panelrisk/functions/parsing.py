"""Strict parsers for numeric and timestamp strings. Unparseable values become null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelrisk.functions.calendar import EPOCH, timestamp_ntz_literal
from panelrisk.functions.numbers import finite_or_null
from panelrisk.functions.text import full_match_pattern, strip

# Spark's casts are too lenient on their own: they parse "98.6F" as a number and ignore time zone offsets.
# Possessive quantifiers prevent backtracking on long free-text values.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
TIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)?"


def parse_number(text: Column | str) -> Column:
    """Parse a finite ASCII decimal with optional sign and exponent, ignoring surrounding whitespace."""
    return finite_or_null(_cast_if_matching(text, DECIMAL_PATTERN, "double"))


def parse_time(text: Column | str, other_formats: Sequence[str] = ()) -> Column:
    """Parse ``YYYY-MM-DD[ HH:MM[:SS[.ffffff]]]`` as a ``timestamp_ntz``; ``T`` may replace the space.

    ``other_formats`` are fallback Spark datetime patterns, such as ``MM/dd/yyyy``.
    """
    fallbacks = [_parse_timestamp(text, pattern) for pattern in other_formats]
    return F.coalesce(
        _cast_if_matching(text, TIME_PATTERN, "timestamp_ntz"), *fallbacks
    )


def _cast_if_matching(text: Column | str, pattern: str, data_type: str) -> Column:
    return F.regexp_extract(text, full_match_pattern(pattern), 1).try_cast(data_type)


def _parse_timestamp(text: Column | str, pattern: str) -> Column:
    # Parse as UTC, because the local time may fall in a DST gap in the session time zone.
    instant = F.try_to_timestamp(
        F.concat(strip(text), F.lit(" Z")), F.lit(f"{pattern} X")
    )
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_ntz_literal(EPOCH)
    )
