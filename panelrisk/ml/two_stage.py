"""Scoring and persistence for the trained two-stage model."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.ml.binned_boosting import BinnedBoosting
from panelrisk.ml.binned_forest import BinnedForest
from panelrisk.ml.classifiers import Classifier, Convergence
from panelrisk.ml.features import FeatureLayout
from panelrisk.ml.labels import DEFAULT_THRESHOLD
from panelrisk.names import NO_CLAIM
from panelrisk.session import run_concurrently
from panelrisk.sources import storage

BUNDLE_FILE = "bundle.json"

_STAGES = ("occurrence", "claim_type")
_MODEL_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (
        LogisticRegressionModel,
        GBTClassificationModel,
        RandomForestClassificationModel,
        BinnedBoosting,
        BinnedForest,
    )
}


def with_claim_probability(df: DataFrame, classifier: Classifier) -> DataFrame:
    """Add the predicted claim probability ``p_claim_pred``. Requires a ``features`` column."""
    if "1" not in classifier.classes:
        return df.withColumn("p_claim_pred", F.lit(0.0))
    probabilities_df = classifier.with_probabilities(df, "p_claim_pred")
    return probabilities_df.withColumn(
        "p_claim_pred", F.col("p_claim_pred")[classifier.classes.index("1")]
    )


def with_claim_prediction(df: DataFrame, threshold: float) -> DataFrame:
    """Add ``y_claim_pred`` (1 if the probability is at or above the threshold) and ``threshold_used``."""
    meets_threshold = F.col("p_claim_pred") >= threshold
    return df.withColumns(
        {
            "y_claim_pred": meets_threshold.cast("int"),
            "threshold_used": F.lit(float(threshold)),
        }
    )


def with_type_probabilities(df: DataFrame, classifier: Classifier) -> DataFrame:
    """Add the array ``p_type``, its maximum ``p_type_max`` and the argmax class ``likeliest_type`` (first on ties)."""
    max_position = F.array_position("p_type", F.col("p_type_max")).cast("int")
    return (
        classifier.with_probabilities(df, "p_type")
        .withColumn("p_type_max", F.array_max("p_type"))
        .withColumn(
            "likeliest_type", F.get(F.lit(classifier.classes), max_position - 1)
        )
    )


@dataclass(frozen=True)
class TwoStageModel:
    """The feature layout, both classifiers and the decision threshold used for scoring."""

    layout: FeatureLayout
    occurrence: Classifier
    claim_type: Classifier
    threshold: float = DEFAULT_THRESHOLD

    def score(self, df: DataFrame) -> DataFrame:
        """Add predictions from both stages to a batch or streaming DataFrame without a shuffle."""
        return self.predict(self.layout.vectorize(df)).drop("features")

    def predict(self, df: DataFrame) -> DataFrame:
        """Like :meth:`score`, but requires ``features``. ``y_type_pred`` is ``NoClaim`` unless a claim is predicted."""
        predictions_df = with_claim_prediction(
            with_claim_probability(df, self.occurrence), self.threshold
        )
        predicted_type = F.when(
            F.col("y_claim_pred") == 1, F.col("likeliest_type")
        ).otherwise(NO_CLAIM)
        return with_type_probabilities(predictions_df, self.claim_type).withColumn(
            "y_type_pred", predicted_type
        )

    def save(
        self,
        spark: SparkSession,
        bundle_dir: str,
        provenance: Mapping[str, str] | None = None,
    ) -> None:
        """Save the model as a bundle with provenance metadata, replacing any existing bundle.

        The MLlib models are written to new subdirectories and the manifest is written last, so an interrupted
        save never mixes two bundles.
        """
        version = uuid.uuid4().hex[:12]
        manifest = {
            "provenance": provenance,
            "threshold": self.threshold,
            "features": asdict(self.layout),
        }
        save_tasks = []
        for stage, classifier in zip(_STAGES, (self.occurrence, self.claim_type)):
            models_by_path = {
                f"{version}/{stage}_{i}": model
                for i, model in enumerate(classifier.models)
            }
            save_tasks += [
                partial(model.save, storage.join(bundle_dir, path))
                for path, model in models_by_path.items()
            ]
            manifest[stage] = {
                "classes": classifier.classes,
                "priors": classifier.priors,
                "convergence": classifier.convergence
                and asdict(classifier.convergence),
                "models": [
                    {"type": type(model).__name__, "path": path}
                    for path, model in models_by_path.items()
                ],
            }
        run_concurrently(spark, save_tasks)
        storage.write_json(spark, storage.join(bundle_dir, BUNDLE_FILE), manifest)

    @classmethod
    def load(cls, spark: SparkSession, bundle_dir: str) -> TwoStageModel:
        """Load a saved bundle. The threshold defaults to 0.5 if the manifest does not specify one."""
        manifest = storage.read_json(spark, storage.join(bundle_dir, BUNDLE_FILE))

        def load_stage(stage: dict[str, Any]) -> Classifier:
            models = [
                _MODEL_TYPES[m["type"]].load(storage.join(bundle_dir, m["path"]))
                for m in stage["models"]
            ]
            convergence = stage.get("convergence") and Convergence(
                **stage["convergence"]
            )
            return Classifier(stage["classes"], stage["priors"], models, convergence)

        stages = run_concurrently(
            spark, [partial(load_stage, manifest[name]) for name in _STAGES]
        )
        threshold = manifest.get("threshold")
        return cls(
            FeatureLayout(**manifest["features"]),
            *stages,
            DEFAULT_THRESHOLD if threshold is None else threshold,
        )


def promote_bundle(spark: SparkSession, bundle_dir: str, subdir: str) -> None:
    """Make the bundle in ``subdir`` the active bundle for ``bundle_dir`` without copying its MLlib models."""
    manifest = storage.read_json(spark, storage.join(bundle_dir, subdir, BUNDLE_FILE))
    for stage in _STAGES:
        for model_entry in manifest[stage]["models"]:
            model_entry["path"] = storage.join(subdir, model_entry["path"])
    storage.write_json(spark, storage.join(bundle_dir, BUNDLE_FILE), manifest)
