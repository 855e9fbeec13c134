"""Exact running totals and ranks within groups of any size.

A plain window sorts each group in one task. Tables that are too large for that are range-partitioned on the
sort key into blocks of about equal size, with bounds estimated from a sample. The window runs within each
block, and each group's offset from preceding blocks is applied afterwards. The sample only affects load
balancing; any bounds give the same result. The bounds are literals in the query plan, so a retried task
assigns its rows to the same blocks.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from panelrisk.operators.selection import join_skewed_lookup

ROWS_PER_BLOCK = 250_000
MAX_BLOCKS = 8_192
_SAMPLES_PER_BLOCK = 16


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column | str],
    minima: Mapping[str, Column | str] | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add named running ``sums`` and ``minima`` per group, ascending by ``order_by`` and including the current row.

    Summed values must not be null. ``sample_from`` is a table that is cheaper to read than ``df`` and contains
    its ``keys`` and ``order_by`` values, such as the input that ``df`` aggregates.
    """
    blocked_df = _with_block_ids(df, [*keys, *order_by], sample_from)
    agg_specs = {name: (F.sum, values) for name, values in sums.items()}
    agg_specs |= {name: (F.min, values) for name, values in (minima or {}).items()}

    def build_running_aggs(partition_keys: Sequence[str]) -> dict[str, Column]:
        cumulative_window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {
            name: agg_fn(values).over(cumulative_window)
            for name, (agg_fn, values) in agg_specs.items()
        }

    if blocked_df is None:
        return df.withColumns(build_running_aggs(keys))

    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = F.struct(
        *[
            agg_fn(name).over(preceding_blocks).alias(name)
            for name, (agg_fn, _) in agg_specs.items()
        ]
    )
    block_offsets = (
        blocked_df.groupBy(*keys, "_block")
        .agg(
            *[
                agg_fn(values).alias(name)
                for name, (agg_fn, values) in agg_specs.items()
            ]
        )
        .select(
            *keys,
            "_block",
            F.when(F.count("*").over(preceding_blocks) > 0, offsets).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    return (
        _join_multi_block_groups(
            blocked_df.withColumns(build_running_aggs([*keys, "_block"])),
            block_offsets,
            keys,
        )
        .withColumns(
            {
                name: F.col(name) + F.coalesce(F.col("_carried")[name], F.lit(0))
                for name in sums
            }
        )
        .withColumns(
            {name: F.least(name, F.col("_carried")[name]) for name in minima or {}}
        )
        .drop("_block", "_carried")
    )


def rank_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rank: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Number each group's rows from 1, ascending by ``order_by``, in a ``bigint`` column named by ``rank``."""
    return with_running_totals(
        df, keys, order_by, {rank: F.lit(1)}, sample_from=sample_from
    )


def top_fraction_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fraction: float,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return the first ``fraction`` of each group, rounded up, with ``rank`` and ``group_size`` columns.

    Blocks entirely beyond the cutoff are pruned before sorting.
    """
    exact_fraction = Fraction(fraction).limit_denominator(1_000_000)

    def is_within_cutoff(rows_before: Column) -> Column:
        return (
            rows_before * exact_fraction.denominator
            < F.col("group_size") * exact_fraction.numerator
        )

    blocked_df = _with_block_ids(df, [*keys, *order_by], sample_from)
    if blocked_df is None:
        candidates = df.withColumns(
            {"_block": F.lit(0), "_before": F.lit(None), "group_size": F.lit(None)}
        )
    else:
        group_window = Window.partitionBy(*keys)
        block_offsets = (
            blocked_df.groupBy(*keys, "_block")
            .count()
            .withColumn(
                "_before",
                F.sum("count").over(group_window.orderBy("_block")) - F.col("count"),
            )
            .withColumn("group_size", F.sum("count").over(group_window))
            .filter(F.col("count") < F.col("group_size"))
            .drop("count")
        )
        candidates = _join_multi_block_groups(blocked_df, block_offsets, keys).filter(
            F.col("_before").isNull() | is_within_cutoff(F.col("_before"))
        )

    block_window = Window.partitionBy(*keys, "_block")
    rank_in_block = F.row_number().over(block_window.orderBy(*order_by)).cast("bigint")
    return (
        candidates.withColumn("rank", F.coalesce("_before", F.lit(0)) + rank_in_block)
        .withColumn(
            "group_size", F.coalesce("group_size", F.count("*").over(block_window))
        )
        .filter(is_within_cutoff(F.col("rank") - 1))
        .drop("_block", "_before")
    )


def _with_block_ids(
    df: DataFrame, sort_columns: Sequence[str], sample_from: DataFrame | None
) -> DataFrame | None:
    """Add a ``_block`` id that is non-decreasing in the sort key. Return None if one block is enough."""
    sort_key = F.struct(*sort_columns)
    population = (df if sample_from is None else sample_from).select(
        sort_key.alias("key")
    )
    row_count = population.count()
    num_blocks = min(-(-row_count // ROWS_PER_BLOCK), MAX_BLOCKS)
    if num_blocks <= 1:
        return None

    sample_size = num_blocks * _SAMPLES_PER_BLOCK
    sample = population.sample(min(1.0, sample_size / row_count), seed=0).limit(
        2 * sample_size
    )
    # Serialize as JSON so keys of any type can round-trip through the driver and into the plan as a single literal.
    sorted_keys = json.loads(
        sample.agg(F.to_json(F.sort_array(F.collect_list("key")))).first()[0]
    )
    split_points = [
        sorted_keys[len(sorted_keys) * block // num_blocks]
        for block in range(1, num_blocks)
        if sorted_keys
    ]
    bounds = F.from_json(
        F.lit(json.dumps(split_points)), ArrayType(population.schema["key"].dataType)
    )

    def advance_search(block: Column, step: Column) -> Column:
        return F.when(
            sort_key >= F.get(bounds, block + step - 1), block + step
        ).otherwise(block)

    # Binary search for the number of bounds at or below the key. Use a single expression because the optimiser
    # would inline a chain of projections, tripling the plan size with every step.
    steps = [1 << bit for bit in reversed(range(num_blocks.bit_length()))]
    return df.withColumn("_block", F.aggregate(F.lit(steps), F.lit(0), advance_search))


def _join_multi_block_groups(
    rows: DataFrame, block_offsets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast join the per-block offsets of groups that span multiple blocks.

    Each bound splits at most one group, so there are fewer than ``2 * MAX_BLOCKS`` rows to broadcast.
    """
    return join_skewed_lookup(rows, F.broadcast(block_offsets), [*keys, "_block"])
