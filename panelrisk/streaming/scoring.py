"""Score resident-weeks as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from panelrisk.ml.two_stage import BUNDLE_FILE, TwoStageModel
from panelrisk.names import RESIDENT_WEEK_KEYS, UNKNOWN
from panelrisk.sources import storage
from panelrisk.sources.ledger import Ledger
from panelrisk.streaming.job import StreamJob

_KEYS_SCHEMA = "resident_id string, week_start date, facility_id string"


class LiveScoring(StreamJob):
    """Scores incoming rows with a saved model, storing the predictions and expected claims per week and facility."""

    def __init__(self, spark: SparkSession, job_dir: str, model_dir: str) -> None:
        super().__init__(spark, job_dir)
        self._insist_on_one_model(model_dir)
        self._model = TwoStageModel.load(spark, model_dir)
        self._predictions = Ledger(spark, self.path("predictions"))
        self._totals = Ledger(
            spark, self.path("expected_claims"), fold=_aggregate_totals
        )

    @property
    def schema(self) -> str:
        """The input stream's DDL schema: the key columns and model features, excluding targets."""
        key_schema = StructType.fromDDL(_KEYS_SCHEMA)
        layout = self._model.layout
        feature_types = {
            **dict.fromkeys(layout.medians, DoubleType()),
            **dict.fromkeys(layout.levels, StringType()),
        }
        feature_fields = [
            StructField(name, dtype)
            for name, dtype in feature_types.items()
            if name not in key_schema.fieldNames()
        ]
        return StructType([*key_schema, *feature_fields]).toDDL()

    def transform(self, resident_weeks_df: DataFrame) -> DataFrame:
        return self._model.score(resident_weeks_df).select(
            *RESIDENT_WEEK_KEYS,
            "facility_id",
            "p_claim_pred",
            "y_claim_pred",
            "y_type_pred",
            "threshold_used",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = self._predictions.append(batch_df, batch_id).select(
            "week_start",
            F.coalesce("facility_id", F.lit(UNKNOWN)).alias("facility_id"),
            F.lit(1).alias("scored_rows"),
            F.col("p_claim_pred").alias("expected_claims"),
            F.col("y_claim_pred").alias("flagged_rows"),
            "threshold_used",
        )
        self._totals.append(increments_df, batch_id)

    def predictions(self) -> DataFrame:
        """Return all predictions so far, one per scored row."""
        return self._predictions.read()

    def result(self) -> DataFrame:
        return self._totals.read()

    def _insist_on_one_model(self, model_dir: str) -> None:
        """Raise if the job resumes with a different model, to avoid mixing scores and thresholds across models."""
        bundle = storage.read_json(self.spark, storage.join(model_dir, BUNDLE_FILE))
        pinned_bundle_path = self.path("model.json")
        if not storage.exists(self.spark, self.path("checkpoint")):
            storage.write_json(self.spark, pinned_bundle_path, bundle)
        elif storage.read_json(self.spark, pinned_bundle_path) != bundle:
            raise ValueError(
                f"The job in {self.folder} began with another model; give the new one a new folder"
            )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("week_start", "facility_id").agg(
        *[
            F.sum(name).alias(name)
            for name in ("scored_rows", "expected_claims", "flagged_rows")
        ],
        F.max("threshold_used").alias("threshold_used"),
    )
