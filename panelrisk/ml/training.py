"""Fit models on the training weeks, tune on the validation weeks and predict on all held-out weeks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.ml import two_stage
from panelrisk.ml.classifiers import MAX_CLASSES, Classifier, Family, Learner, prepared
from panelrisk.ml.features import FeatureLayout
from panelrisk.ml.labels import DEFAULT_THRESHOLD, claim_label, type_label
from panelrisk.ml.splits import MIN_WEEKS, TimeSplit
from panelrisk.ml.two_stage import TwoStageModel
from panelrisk.names import CLAIM_TARGET, RESIDENT_WEEK_KEYS, TYPE_TARGET, VAL
from panelrisk.operators.occurrence_metrics import search_thresholds
from panelrisk.operators.screening import is_positive
from panelrisk.operators.selection import filter_by_values
from panelrisk.session import run_concurrently


def with_ground_truth(dataset: DataFrame) -> DataFrame:
    """Add the target columns under the names expected by evaluation and cost estimation."""
    return dataset.withColumns(
        {
            "y_claim_true": F.col(CLAIM_TARGET).cast("int"),
            "y_type_true": F.col(TYPE_TARGET),
        }
    )


def find_best_threshold(scored_df: DataFrame) -> float:
    """Return the candidate threshold with the highest F1 on the validation split."""
    best_row = (
        search_thresholds(filter_by_values(scored_df, split=VAL), ["split"])
        .filter("is_best")
        .first()
    )
    return DEFAULT_THRESHOLD if best_row is None else best_row.threshold


@dataclass(frozen=True)
class TrainingData:
    """A weekly dataset with its time split and feature vectors. All models fitted on it share one feature layout."""

    rows: DataFrame
    split: TimeSplit
    layout: FeatureLayout
    claim_sizes: dict[str, int]
    type_sizes: dict[str, int]

    @classmethod
    def prepare(
        cls, dataset: DataFrame, min_weeks: int = MIN_WEEKS, mark_missing: bool = False
    ) -> TrainingData:
        return cls.for_split(
            dataset, TimeSplit.fit(dataset, min_weeks=min_weeks), mark_missing
        )

    @classmethod
    def for_split(
        cls, dataset: DataFrame, split: TimeSplit, mark_missing: bool = False
    ) -> TrainingData:
        layout, class_sizes = FeatureLayout.fit_and_count(
            split.train(dataset), [claim_label(), type_label()], mark_missing
        )
        return cls(layout.vectorize(dataset), split, layout, *class_sizes)

    @property
    def held_out(self) -> DataFrame:
        return with_ground_truth(self.split.held_out(self.rows))

    def fit_occurrence(self, *learners: Learner) -> list[Classifier]:
        """Fit one claim occurrence classifier per learner on all training rows."""
        if not self.claim_sizes:
            raise ValueError("There are no training rows")
        return self._fit(learners, claim_label(), self.claim_sizes)

    def fit_type(self, *learners: Learner, min_types: int = 1) -> list[Classifier]:
        """Fit one claim type classifier per learner on the positive training rows."""
        if not min_types <= len(self.type_sizes) <= MAX_CLASSES:
            raise ValueError(
                f"The positive training rows must hold at least {min_types} and up to {MAX_CLASSES} types"
            )
        return self._fit(learners, type_label(), self.type_sizes)

    def fit(
        self, main_family: Family, baselines: Sequence[Family] = ()
    ) -> dict[str, TwoStageModel]:
        """Fit both stages of each model family concurrently, tuning the threshold for the main family only."""
        models = self.fit_untuned(main_family, *baselines)
        models[0] = replace(
            models[0], threshold=self.tuned_threshold(models[0].occurrence)
        )
        return {
            family.name: model
            for family, model in zip([main_family, *baselines], models)
        }

    def fit_untuned(self, *families: Family) -> list[TwoStageModel]:
        """Fit both stages of each model family concurrently, keeping the default decision threshold."""
        occurrence_classifiers, type_classifiers = run_concurrently(
            self.rows.sparkSession,
            [
                partial(
                    self.fit_occurrence, *[family.occurrence for family in families]
                ),
                partial(self.fit_type, *[family.claim_type for family in families]),
            ],
        )
        return [
            TwoStageModel(self.layout, *stages)
            for stages in zip(occurrence_classifiers, type_classifiers)
        ]

    def tuned_threshold(self, classifier: Classifier) -> float:
        return find_best_threshold(
            two_stage.with_claim_probability(self.held_out, classifier)
        )

    def occurrence_predictions(self, learner: Learner, tune: bool = True) -> DataFrame:
        """Fit only the first stage and score the held-out rows. If ``tune`` is set, also apply a tuned threshold."""
        [classifier] = self.fit_occurrence(learner)
        scored_df = two_stage.with_claim_probability(self.held_out, classifier)
        scored_df = scored_df.select(
            *RESIDENT_WEEK_KEYS, "split", "y_claim_true", "p_claim_pred"
        )
        return (
            two_stage.with_claim_prediction(scored_df, self.tuned_threshold(classifier))
            if tune
            else scored_df
        )

    def type_predictions(self, learner: Learner, min_types: int = 1) -> DataFrame:
        """Fit only the second stage and score the held-out claims, including types not seen in training."""
        [classifier] = self.fit_type(learner, min_types=min_types)
        return two_stage.with_type_probabilities(
            self.held_out.filter(is_positive()), classifier
        ).select(
            *RESIDENT_WEEK_KEYS,
            "split",
            "y_type_true",
            F.col("likeliest_type").alias("y_type_pred"),
            "p_type_max",
            "p_type",
        )

    def _fit(
        self, learners: Sequence[Learner], label: Column, class_sizes: dict[str, int]
    ) -> list[Classifier]:
        train_df = self.split.train(self.rows)
        with prepared(train_df, label, class_sizes, learners) as examples:
            fit_tasks = [
                partial(Classifier.fit, learner, examples) for learner in learners
            ]
            return run_concurrently(train_df.sparkSession, fit_tasks)
