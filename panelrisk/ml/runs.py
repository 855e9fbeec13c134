"""Training run tracking within a model directory.

Each run has a numbered subdirectory with its model bundle, loadable like any model directory, and a JSON file of its
parameters, metrics and convergence status. A run appears in the history once marked complete, and is then immutable.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelrisk.sources import storage
from panelrisk.sources.tables import literal_table

RUNS_FOLDER = "runs"
RUN_FILE = "run.json"

CLAIM_METRICS = ("roc_auc", "pr_auc")
TYPE_METRICS = ("accuracy", "f1_macro", "balanced_accuracy", "log_loss")
_METRIC_NAMES = [
    *[f"claim_{split}_{name}" for split in ("val", "test") for name in CLAIM_METRICS],
    "claim_threshold",
    *[f"type_{split}_{name}" for split in ("val", "test") for name in TYPE_METRICS],
]
_RECORD_SCHEMA = (
    "run_number int, dataset string, model_family string, feature_count int, num_cols int, cat_cols int, "
    "train_rows bigint, val_rows bigint, test_rows bigint, claim_objective double, type_objective double, "
    "claim_iterations int, type_iterations int, converged boolean, "
) + ", ".join(f"{name} double" for name in _METRIC_NAMES)


def run_subfolder(number: int) -> str:
    """Return a run's path relative to its model directory."""
    return f"{RUNS_FOLDER}/{number:06d}"


def next_run_number(spark: SparkSession, model_dir: str) -> int:
    """Return the next run number, starting at 1, that no completed or aborted run has used."""
    return max(_list_run_numbers(spark, model_dir), default=0) + 1


def finish(
    spark: SparkSession, model_dir: str, number: int, record: Mapping[str, object]
) -> None:
    """Write a run's metadata and success marker. Its model bundle must already be saved."""
    run_dir = storage.join(model_dir, run_subfolder(number))
    storage.write_json(
        spark, storage.join(run_dir, RUN_FILE), {"run_number": number, **record}
    )
    storage.write_json(spark, storage.join(run_dir, storage.SUCCESS_MARKER), {})


def load_run_history(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return one row per completed run. Objectives and iterations are null for models fitted without a solver."""
    run_dirs = [
        storage.join(model_dir, run_subfolder(number))
        for number in sorted(_list_run_numbers(spark, model_dir))
    ]
    record_paths = [
        storage.join(run_dir, RUN_FILE)
        for run_dir in run_dirs
        if storage.is_write_complete(spark, run_dir)
    ]
    return literal_table(
        spark, [storage.read_json(spark, path) for path in record_paths], _RECORD_SCHEMA
    )


def _list_run_numbers(spark: SparkSession, model_dir: str) -> list[int]:
    return [
        int(name)
        for name in storage.list_directory(spark, storage.join(model_dir, RUNS_FOLDER))
    ]
