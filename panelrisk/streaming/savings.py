"""Streaming aggregation of costs and savings for intervention strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrisk.operators import pricing
from panelrisk.operators.pricing import STANDARD_COSTS, CostModel
from panelrisk.operators.selection import drop_incomplete
from panelrisk.sources.ledger import KeyedTable
from panelrisk.streaming.job import StreamJob, drain_batch

DECISIONS_SCHEMA = "strategy string, week_start date, y_claim_true int, y_claim_pred int, y_type_true string, y_type_pred string"

_KEYS = ["strategy", "week_start"]


class StrategySavings(StreamJob):
    """Cost and savings per strategy and week. Keeps a few counters per key in state and upserts changed rows."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, job_dir: str, costs: CostModel = STANDARD_COSTS
    ) -> None:
        super().__init__(spark, job_dir)
        self._costs = costs
        self._savings = KeyedTable(spark, self.path("savings"), _KEYS)

    def transform(self, decisions_df: DataFrame) -> DataFrame:
        costs = self._costs
        totals_df = pricing.aggregate_decisions(
            pricing.classify_decisions(
                drop_incomplete(decisions_df, *_KEYS), costs.tariff
            ),
            _KEYS,
            costs.tariff,
        )
        savings_df = pricing.with_savings(
            totals_df, costs.mitigation, costs.intervention_cost
        )
        return savings_df.drop("claim_rows", "mitigated_price")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self._savings.version:
            drain_batch(batch_df)
        else:
            self._savings.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._savings.read()
