"""Resumable end-to-end pipeline from raw clinical tables to savings."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from panelrisk.functions.calendar import Period
from panelrisk.jobs.features import build_dataset
from panelrisk.jobs.training import METRICS_FILE, train_model
from panelrisk.ml import evaluation
from panelrisk.ml.classifiers import Family
from panelrisk.ml.splits import TimeSplit
from panelrisk.ml.training import with_ground_truth
from panelrisk.ml.two_stage import BUNDLE_FILE, TwoStageModel
from panelrisk.operators import strategies
from panelrisk.operators.panel import MODELLING_PERIOD
from panelrisk.operators.pricing import STANDARD_COSTS, CostModel, classify_decisions
from panelrisk.sources import storage
from panelrisk.sources.schemas import read_weekly_dataset
from panelrisk.sources.tables import read_parquet, table_path, write_table

PROGRESS_FILE = "progress.json"


class _Stage(NamedTuple):
    """A pipeline stage. ``description`` includes its settings; ``evidence`` lists its completion marker files."""

    description: str
    run: Callable[[], object]
    evidence: Sequence[str]


def raw_to_savings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    period: Period = MODELLING_PERIOD,
    vital_types: Sequence[str] | None = None,
    family: Family | None = None,
    costs: CostModel = STANDARD_COSTS,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Build the ``dataset``, train the ``model``, write held-out ``predictions`` and return their ``savings``.

    Stages pass data only through their outputs in ``output_dir``. A rerun resumes from the first stage that is
    incomplete or whose settings have changed. To pick up newer raw data, use a new output directory.
    """
    family = family or Family.logit()
    model_dir = storage.join(output_dir, "model")
    dataset_path, predictions_path, savings_path = (
        table_path(output_dir, name) for name in ("dataset", "predictions", "savings")
    )

    def build() -> None:
        build_dataset(
            spark,
            data_dir,
            dataset_path,
            period,
            vital_types,
            time_formats=time_formats,
        )

    def train() -> None:
        train_model(spark, dataset_path, model_dir, family=family)

    def predict() -> None:
        model = TwoStageModel.load(spark, model_dir)
        df = read_weekly_dataset(spark, dataset_path)
        held_out = with_ground_truth(
            model.layout.vectorize(TimeSplit.fit(df).held_out(df))
        )
        write_table(
            evaluation.build_strategy_export(
                evaluation.predict_all(held_out, {family.name: model})
            ),
            predictions_path,
        )

    def compute_savings() -> None:
        decisions = classify_decisions(
            read_parquet(spark, predictions_path), costs.tariff
        )
        write_table(strategies.compare_to_no_action(decisions, costs), savings_path)

    def get_success_markers(path: str) -> list[str]:
        return [storage.join(path, storage.SUCCESS_MARKER)]

    model_files = [
        storage.join(model_dir, name) for name in (BUNDLE_FILE, METRICS_FILE)
    ]
    dataset_settings = f"{data_dir}, {period}, {vital_types and list(vital_types)}, {list(time_formats)}"
    stages = [
        _Stage(
            f"dataset of {dataset_settings}", build, get_success_markers(dataset_path)
        ),
        _Stage(f"model of {family}", train, model_files),
        _Stage("predictions", predict, get_success_markers(predictions_path)),
        _Stage(
            f"savings under {costs}", compute_savings, get_success_markers(savings_path)
        ),
    ]
    _resume_stages(spark, storage.join(output_dir, PROGRESS_FILE), stages)
    return read_parquet(spark, savings_path)


def _resume_stages(
    spark: SparkSession, progress_file: str, stages: Sequence[_Stage]
) -> None:
    """Run the stages, starting at the first that is not recorded as complete or is missing a completion marker."""
    try:
        saved_progress = storage.read_json(spark, progress_file)
    except (FileNotFoundError, json.JSONDecodeError):
        saved_progress = []

    def is_complete(stage: _Stage) -> bool:
        return stage.description in saved_progress and all(
            storage.exists(spark, path) for path in stage.evidence
        )

    completed = [stage.description for stage in takewhile(is_complete, stages)]
    # Invalidate downstream stages before their input changes.
    storage.write_json(spark, progress_file, completed)
    for stage in stages[len(completed) :]:
        stage.run()
        completed.append(stage.description)
        storage.write_json(spark, progress_file, completed)
