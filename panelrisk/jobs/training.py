"""Jobs that train models on a stored weekly dataset."""

from __future__ import annotations

from dataclasses import asdict, replace
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.ml import evaluation, runs
from panelrisk.ml.classifiers import DEFAULT_SEED, Family
from panelrisk.ml.features import feature_columns
from panelrisk.ml.training import TrainingData, find_best_threshold
from panelrisk.ml.two_stage import TwoStageModel, promote_bundle
from panelrisk.operators.occurrence_metrics import compute_ranking_metrics
from panelrisk.session import cached, run_concurrently
from panelrisk.sources import storage
from panelrisk.sources.schemas import (
    CLAIM_PREDICTIONS_TABLE,
    STRATEGY_PREDICTIONS_TABLE,
    TYPE_PREDICTIONS_TABLE,
    read_weekly_dataset,
)
from panelrisk.sources.tables import union_tables, write_tables

METRICS_FILE = "metrics.json"


def train_model(
    spark: SparkSession,
    dataset: str,
    model_dir: str,
    seed: int = DEFAULT_SEED,
    family: Family | str = "logit",
    allow_unseen_types: bool = True,
) -> dict[str, float | None]:
    """Train both stages, tune the threshold, and save the model bundle and its held-out metrics to ``model_dir``.

    ``family`` is a :class:`Family`, or a family name to instantiate with ``seed``. Held-out claims with a type unseen
    in training are excluded from the type metrics, or raise ``ValueError`` if ``allow_unseen_types`` is false.
    Previous runs and their bundles are retained; use :func:`panelrisk.ml.runs.load_run_history` to list them.
    """
    family = Family.named(family, seed=seed) if isinstance(family, str) else family
    data = TrainingData.prepare(read_weekly_dataset(spark, dataset))
    [model] = data.fit_untuned(family)
    run_number = runs.next_run_number(spark, model_dir)
    provenance = {"dataset": str(dataset), "family": repr(family)}
    provenance |= {name: week.isoformat() for name, week in asdict(data.split).items()}

    required_cols = [
        "split",
        "model",
        "y_claim_true",
        "p_claim_pred",
        "y_type_true",
        "likeliest_type",
        "p_type_true",
    ]
    with cached(
        evaluation.predict_all(data.held_out, {family.name: model}).select(
            *required_cols
        )
    ) as predictions:
        if not allow_unseen_types:
            _reject_unseen_types(predictions)
        model = replace(model, threshold=find_best_threshold(predictions))
        claim_rows, type_rows, _ = run_concurrently(
            spark,
            [
                lambda: compute_ranking_metrics(predictions, ["split"]).collect(),
                lambda: evaluation.type_leaderboard(predictions).collect(),
                lambda: model.save(
                    spark,
                    storage.join(model_dir, runs.run_subfolder(run_number)),
                    provenance,
                ),
            ],
        )

    metrics = {
        f"claim_{row.split}_{name}": row[name]
        for row in claim_rows
        for name in runs.CLAIM_METRICS
    }
    metrics["claim_threshold"] = model.threshold
    for name in runs.TYPE_METRICS:
        metrics |= {f"type_{row.split}_{name}": row[name] for row in type_rows}
    metrics = dict(sorted(metrics.items()))

    run_params = {
        "dataset": PurePosixPath(dataset).stem,
        "model_family": family.occurrence.method,
    }
    split_sizes = {f"{row.split}_rows": row.row_count for row in claim_rows}
    runs.finish(
        spark,
        model_dir,
        run_number,
        run_params | split_sizes | _get_training_metadata(data, model) | metrics,
    )
    promote_bundle(spark, model_dir, runs.run_subfolder(run_number))
    storage.write_json(spark, storage.join(model_dir, METRICS_FILE), metrics)
    return metrics


def compare_models(
    spark: SparkSession,
    dataset: str,
    output_dir: str,
    main_family: Family | None = None,
    mark_missing: bool = False,
) -> DataFrame:
    """Compare the main model (boosted trees by default) with the logistic regression and no-skill baselines.

    Writes ``claim_predictions``, ``type_predictions`` and ``strategy_predictions`` for all three models as inputs
    to cost validation, along with ``claim_metrics`` and ``type_metrics``. Returns the metrics in long format.
    """
    main_family = main_family or Family.boosted()
    data = TrainingData.prepare(
        read_weekly_dataset(spark, dataset), mark_missing=mark_missing
    )
    models = data.fit(
        main_family,
        [
            family
            for family in (Family.logit(), Family.prior())
            if family.name != main_family.name
        ],
    )
    with cached(evaluation.predict_all(data.held_out, models)) as predictions:
        tables = {
            CLAIM_PREDICTIONS_TABLE: evaluation.claim_export(predictions),
            TYPE_PREDICTIONS_TABLE: evaluation.type_export(
                predictions, models[main_family.name].claim_type.classes
            ),
            STRATEGY_PREDICTIONS_TABLE: evaluation.build_strategy_export(predictions),
            "claim_metrics": evaluation.claim_leaderboard(predictions),
            "type_metrics": evaluation.type_leaderboard(predictions),
        }
        output_tables = write_tables(spark, tables, output_dir)
    metrics_by_stage = {
        stage: output_tables[f"{stage}_metrics"].unpivot(
            ["split", "model", "model_rank"], None, "metric", "value"
        )
        for stage in ("claim", "type")
    }
    return union_tables(metrics_by_stage, "stage").select(
        "stage", "split", "model", "metric", "value", "model_rank"
    )


def _get_training_metadata(
    data: TrainingData, model: TwoStageModel
) -> dict[str, object]:
    numeric, categorical = feature_columns(data.rows.drop("features"))
    metadata = {
        "num_cols": len(numeric),
        "cat_cols": len(categorical),
        "feature_count": len(numeric + categorical),
    }
    metadata |= {"train_rows": sum(data.claim_sizes.values()), "converged": True}
    for stage, convergence in (
        ("claim", model.occurrence.convergence),
        ("type", model.claim_type.convergence),
    ):
        if convergence is not None:
            metadata |= {
                f"{stage}_objective": convergence.objective,
                f"{stage}_iterations": convergence.iterations,
            }
            metadata["converged"] &= convergence.converged
    return metadata


def _reject_unseen_types(predictions: DataFrame) -> None:
    unseen_row = predictions.filter(
        (F.col("y_claim_true") == 1) & F.col("p_type_true").isNull()
    ).first()
    if unseen_row is not None:
        raise ValueError(
            f"The claim type {unseen_row.y_type_true!r} occurs in held-out weeks but not in training"
        )
