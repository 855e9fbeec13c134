"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and ``extra_cols``, dropping other columns to avoid name collisions."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, discarding empty tokens."""
    return F.array_remove(F.split(text, WHITESPACE), "")


def digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def row_key() -> Column:
    """Hash ID and text into a join key. Using both limits skew from duplicate texts or unreliable IDs."""
    return digest(
        F.concat(
            F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
            F.lit(":"),
            sanitize_text(),
        )
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def collect_sorted(*order_by: Column | str, value: Column | str) -> Column:
    """Aggregate a group's values into an array sorted by ``order_by``, breaking ties by value."""
    entry = F.struct(
        *order_by, (F.col(value) if isinstance(value, str) else value).alias("value")
    )
    return F.sort_array(F.collect_list(entry))["value"]
