"""Pivot tables from long to wide format, with labels discovered from the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from panelrisk.names import OTHER_LABELS

# Limit the table width. Beyond this many labels, the least frequent go into the ``OTHER_LABELS`` map column.
LABELS_WITH_COLUMNS = 2_500


def collect_pivot_values(
    df: DataFrame, label: Sequence[str], *agg_exprs: Column
) -> list[Row]:
    """Collect the ``LABELS_WITH_COLUMNS`` most frequent labels, sorted by label, with ``agg_exprs`` for each."""
    label_counts = df.groupBy(*label).agg(*agg_exprs, F.count("*").alias("_rows"))
    return sorted(
        label_counts.orderBy(F.desc("_rows"), *label)
        .limit(LABELS_WITH_COLUMNS)
        .collect()
    )


def spread(
    long: DataFrame,
    keys: Sequence[str],
    label: Column,
    value_cols: Sequence[str],
    columns: Mapping[str, tuple[str, str]],
    shared: Sequence[str] = (),
) -> DataFrame:
    """Pivot ``long`` from one row per ``keys`` and label to one row per ``keys``.

    ``columns`` maps each output column to its label and value column. ``shared`` columns are the same for all labels.
    Only existing values are shuffled and collected into a map per row, so a sparse label adds no cost until its
    nulls are written.
    """
    values = F.struct(*[F.col(name).cast("double").alias(name) for name in value_cols])
    aggregated = long.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(label, values))).alias("_found"),
        *[F.max(name).alias(name) for name in shared],
    )
    values_by_label = F.col("_found")
    pivot_labels = {pivot_label for pivot_label, _ in columns.values()}
    pivoted_cols = [
        values_by_label[pivot_label][value_col].alias(name)
        for name, (pivot_label, value_col) in columns.items()
    ]
    if len(pivot_labels) >= LABELS_WITH_COLUMNS:
        pivoted_cols.append(
            F.map_filter(values_by_label, lambda key, _: ~key.isin(pivot_labels)).alias(
                OTHER_LABELS
            )
        )
    return aggregated.select(*keys, *pivoted_cols, *shared)
