"""Chronological train/validation/test split by week."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.names import TEST, TRAIN, VAL
from panelrisk.operators.screening import compute_claim_rates
from panelrisk.operators.selection import collect_distinct_weeks

MIN_WEEKS = 10


@dataclass(frozen=True)
class TimeSplit:
    """Split boundaries: the first validation week and the first test week. A week never spans two splits."""

    val_start: date
    test_start: date

    @classmethod
    def fit(
        cls,
        dataset: DataFrame,
        train_end_fraction: float = 0.70,
        val_end_fraction: float = 0.85,
        min_weeks: int = MIN_WEEKS,
    ) -> TimeSplit:
        """Cut the dataset's sorted distinct weeks at two fractions, each rounded down."""
        weeks = collect_distinct_weeks(dataset)
        if len(weeks) < min_weeks:
            raise ValueError(
                f"A split needs at least {min_weeks} distinct weeks, but there are {len(weeks)}"
            )
        if not weeks:
            return cls(date.max, date.max)
        return cls(
            weeks[int(len(weeks) * train_end_fraction)],
            weeks[int(len(weeks) * val_end_fraction)],
        )

    def tag(self, dataset: DataFrame) -> DataFrame:
        """Add a ``split`` column with each row's split name."""
        week = F.col("week_start")
        split_name = (
            F.when(week < self.val_start, TRAIN)
            .when(week < self.test_start, VAL)
            .otherwise(TEST)
        )
        return dataset.withColumn("split", split_name)

    def train(self, dataset: DataFrame) -> DataFrame:
        """Return the training rows, using a filter that supports predicate pushdown."""
        return dataset.filter(F.col("week_start") < self.val_start)

    def held_out(self, dataset: DataFrame) -> DataFrame:
        """Return the validation and test rows with a ``split`` column."""
        return self.tag(dataset.filter(F.col("week_start") >= self.val_start))

    def summary(self, dataset: DataFrame) -> DataFrame:
        """Summarize the weeks, row counts and positive-class prevalence of each split."""
        return (
            self.tag(compute_claim_rates(dataset, "week_start"))
            .groupBy("split")
            .agg(
                F.count("*").alias("weeks"),
                F.min("week_start").alias("first_week"),
                F.max("week_start").alias("last_week"),
                F.sum("row_count").alias("row_count"),
                F.sum("positive_rows").alias("positive_rows"),
            )
            .withColumn("prevalence", F.col("positive_rows") / F.col("row_count"))
        )
