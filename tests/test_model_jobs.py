"""Tests for model training, persistence, scoring and comparison, validated against saved-model predictions."""

import json
import shutil
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrisk.jobs import scoring, training
from panelrisk.ml import runs
from panelrisk.ml.classifiers import (
    GradientBoostingLearner,
    Family,
    RandomForestLearner,
    LogisticLearner,
    PriorLearner,
)
from panelrisk.ml.training import TrainingData, with_ground_truth
from panelrisk.ml.two_stage import TwoStageModel
from panelrisk.operators.pricing import CostModel
from panelrisk.operators.vitals import STANDARD_VITAL_TYPES
from panelrisk.plans import evaluation, evaluation_sql, models, panel_sql
from panelrisk.sources.schemas import read_history
from panelrisk.sources.tables import read_table, table_path, write_table
from tests import history
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.failures import stopping
from tests.rows import on


def test_reported_metrics_match_saved_model(spark, data_dir, model_dir):
    model = TwoStageModel.load(spark, model_dir)
    dataset = read_history(spark, data_dir)
    split_by_week = dict(history.load(data_dir)[0][["week_start", "split"]].values)
    scored = history.to_pandas(model.score(with_ground_truth(dataset)))
    classes = model.claim_type.classes

    expected = {}
    for split in ("val", "test"):
        rows = scored[scored.week_start.map(split_by_week) == split]
        claims = rows[(rows.y_claim_true == 1) & rows.y_type_true.isin(classes)]
        y_true, y_pred = claims.y_type_true, claims.likeliest_type
        f1 = [
            2
            * sum((y_true == c) & (y_pred == c))
            / (sum(y_true == c) + sum(y_pred == c))
            for c in {*y_true, *y_pred}
        ]
        expected |= {
            f"claim_{split}_roc_auc": history.roc_auc(
                rows.y_claim_true, rows.p_claim_pred
            ),
            f"claim_{split}_pr_auc": history.average_precision(
                rows.y_claim_true, rows.p_claim_pred
            ),
            f"type_{split}_accuracy": np.mean(y_true == y_pred),
            f"type_{split}_balanced_accuracy": history.macro_recall(y_true, y_pred),
            f"type_{split}_f1_macro": np.mean(f1),
            f"type_{split}_log_loss": -np.mean(
                [np.log(p[classes.index(c)]) for p, c in zip(claims.p_type, y_true)]
            ),
        }
        if split == "val":
            expected["claim_threshold"] = history.best_f1_threshold(
                rows.y_claim_true, rows.p_claim_pred
            )

    metrics = json.loads((model_dir / "metrics.json").read_text())
    assert metrics == pytest.approx(expected)
    assert min(metrics["claim_val_roc_auc"], metrics["claim_test_roc_auc"]) > 0.7
    flagged = scored.p_claim_pred >= model.threshold
    assert list(scored.y_type_pred) == list(
        scored.likeliest_type.where(flagged, "NoClaim")
    )


def test_save_and_load_preserves_predictions(spark, awkward_dir, tmp_path):
    dataset = read_history(spark, awkward_dir)
    model = TrainingData.prepare(dataset).fit(
        Family(
            "mixed",
            RandomForestLearner(2, depth=2),
            GradientBoostingLearner(1, depth=2),
        )
    )["mixed"]
    replace(model, threshold=0.9).save(spark, tmp_path)
    model.save(spark, tmp_path)
    loaded = TwoStageModel.load(spark, tmp_path)
    assert loaded == model
    output_cols = ["p_claim_pred", "y_claim_pred", "y_type_pred", "p_type"]
    assert (
        loaded.score(dataset).select(output_cols).collect()
        == model.score(dataset).select(output_cols).collect()
    )


def test_missing_bundle_threshold_defaults_to_one_half(spark, model_dir, tmp_path):
    copy_dir = shutil.copytree(
        model_dir, tmp_path / "model", ignore=shutil.ignore_patterns(".bundle.json.crc")
    )
    bundle = json.loads((copy_dir / "bundle.json").read_text())
    del bundle["threshold"]
    (copy_dir / "bundle.json").write_text(json.dumps(bundle))
    assert TwoStageModel.load(spark, copy_dir).threshold == 0.5


def test_missing_feature_columns_are_scored_as_missing_values(
    spark, tiny_dir, model_dir, tmp_path
):
    dataset = read_history(spark, tiny_dir).drop(
        "resident_id", "target_claim_next_week", "target_claim_type_next_week"
    )
    nulled_df = dataset.withColumns(
        {"pulse_mean": F.lit(float("nan")), "facility_id": F.lit(None).cast("string")}
    )
    write_table(nulled_df, tmp_path / "blanked")
    write_table(dataset.drop("pulse_mean", "facility_id"), tmp_path / "narrow")
    expected = scoring.score_table(
        spark, model_dir, tmp_path / "blanked", tmp_path / "scores"
    ).collect()
    actual = scoring.score_table(
        spark, model_dir, tmp_path / "narrow", tmp_path / "scores"
    )
    assert actual.columns == [
        "week_start",
        "p_claim_pred",
        "y_claim_pred",
        "y_type_pred",
        "threshold_used",
    ]
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize(
    ("spoil", "complaint"),
    [
        (lambda df: df.drop("target_claim_type_next_week"), "required columns"),
        (lambda df: df.where("week_start < '2022-06-01'"), "distinct weeks"),
        (
            lambda df: df.withColumn("target_claim_next_week", F.lit(0)),
            "positive training rows",
        ),
    ],
)
def test_training_rejects_invalid_dataset(spark, tiny_dir, tmp_path, spoil, complaint):
    write_table(spoil(read_history(spark, tiny_dir)), tmp_path / "dataset")
    with pytest.raises(ValueError, match=complaint):
        training.train_model(spark, tmp_path / "dataset", tmp_path / "model")
    assert not (tmp_path / "model").exists()


def test_unseen_claim_type_raises_when_disallowed(spark, data_dir, tmp_path):
    dataset_path = table_path(data_dir, "weekly_history")
    with pytest.raises(ValueError, match="not in training"):
        training.train_model(
            spark,
            dataset_path,
            tmp_path,
            family=Family.prior(),
            allow_unseen_types=False,
        )


def test_rescoring_one_week_preserves_other_weeks(spark, tiny_dir, model_dir, tmp_path):
    def score_and_count(day):
        return scoring.score_week(
            spark, model_dir, tiny_dir, on(day), tmp_path, STANDARD_VITAL_TYPES
        ).count()

    expected = [
        (on("06-03"), score_and_count("06-05")),
        (on("06-10"), score_and_count("06-10")),
    ]
    score_and_count("06-16")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).groupBy("week_start").count(), expected
    )


def test_current_residents_are_ranked_within_their_facility(
    spark, data_dir, small_blocks
):
    ranked_df = models.score_current_residents(spark, data_dir)
    columns = ["resident_id", "facility_id", "week_start", "resident_age", "pulse_mean"]
    from_clause = f"FROM ({panel_sql.ASSEMBLE_PANEL_SQL}) WHERE week_start = '2024-12-30' AND resident_id IS NOT NULL"
    assert_matches_sql(
        ranked_df.select(columns),
        f"SELECT {', '.join(columns)} {from_clause}",
        data_dir,
    )
    for _, facility in history.to_pandas(ranked_df).groupby(
        "facility_id", dropna=False
    ):
        ordered = facility.sort_values(
            ["p_claim_pred", "resident_id", "risk_rank"], ascending=[False, True, True]
        )
        assert list(ordered.risk_rank) == list(range(1, len(ordered) + 1))
        assert ordered.p_claim_pred.between(0, 1).all()


def test_model_comparison_exports_evaluation_and_costing_inputs(
    spark, data_dir, tmp_path
):
    metrics = training.compare_models(
        spark, table_path(data_dir, "weekly_history"), tmp_path, Family.boosted(3, 2)
    )
    assert metrics.count() == 2 * 3 * (10 + 5)
    roc_aucs = {
        (row.model, row.split): row.value
        for row in metrics.where("metric = 'roc_auc'").collect()
    }
    assert all(
        auc == 0.5 if model == "dummy_prior" else auc > 0.6
        for (model, _), auc in roc_aucs.items()
    )

    claim_metrics, type_metrics = (
        read_table(spark, tmp_path, f"{stage}_metrics") for stage in ("claim", "type")
    )
    assert_rows_equal(
        claim_metrics.where("model <> 'boosted_main'").select("threshold").distinct(),
        [(0.5,)],
    )
    for columns, sql in (
        (
            "split, model, roc_auc, pr_auc, model_rank",
            evaluation_sql.OCCURRENCE_LEADERBOARD_SQL,
        ),
        (
            "split, model, prevalence, f1, recall, balanced_accuracy, mcc",
            evaluation_sql.BINARY_METRICS_SQL,
        ),
    ):
        assert_matches_sql(
            claim_metrics.select(columns.split(", ")),
            f"SELECT {columns} FROM ({sql})",
            tmp_path,
        )

    known_types_df = read_table(spark, tmp_path, "type_predictions").where(
        "y_type_true <> 'Burn'"
    )
    write_table(known_types_df, table_path(tmp_path / "known", "type_predictions"))
    assert_rows_equal(
        type_metrics,
        evaluation.type_leaderboard(spark, tmp_path / "known")
        .drop("row_count")
        .collect(),
    )


def test_best_model_by_savings_depends_on_intervention_cost(spark, data_dir):
    def compute_savings(cost):
        savings_df = models.compare_model_savings(
            spark, data_dir, trees=1, costs=CostModel(intervention_cost=cost)
        )
        return {(row.split, row.role): row for row in savings_df.collect()}

    summary = compute_savings(0)
    rows, _ = history.load(data_dir)
    for split in ("val", "test"):
        best = summary[split, "best"]
        y_true = rows.claim[rows.split == split]
        assert (best.rows, best.claim_rows) == (len(y_true), y_true.sum())
        assert 0 < best.savings_pct_vs_do_nothing <= 0.5
    assert (
        summary["val", "best"].strategy_cost <= summary["val", "baseline"].strategy_cost
    )
    assert (
        summary["val", "best"].strategy
        != compute_savings(5_000)["val", "best"].strategy
        == "dummy_prior"
    )


def test_train_score_and_compare_queries_are_consistent(spark, tiny_dir):
    metrics = dict(models.train_two_stage(spark, tiny_dir).collect())
    scores = models.score_two_stage(spark, tiny_dir)
    assert (
        len(metrics) == 13 and scores.count() == read_history(spark, tiny_dir).count()
    )
    assert_rows_equal(
        scores.select("threshold_used").distinct(), [(metrics["claim_threshold"],)]
    )
    comparison_df = models.compare_and_export_models(spark, tiny_dir, trees=1)
    roc_aucs = (
        comparison_df.where("model = 'logit_balanced' AND metric = 'roc_auc'")
        .select("split", "value")
        .collect()
    )
    assert dict(roc_aucs) == pytest.approx(
        {split: metrics[f"claim_{split}_roc_auc"] for split in ("val", "test")}
    )


def test_training_retains_completed_runs_and_reports_non_convergence(
    spark, tiny_dir, model_dir, tmp_path
):
    copy_dir = shutil.copytree(model_dir, tmp_path / "model")
    dataset_path = table_path(tiny_dir, "weekly_history")
    [first_run], first_model = runs.load_run_history(
        spark, copy_dir
    ).collect(), TwoStageModel.load(spark, copy_dir)
    with stopping(runs, "finish"):
        training.train_model(spark, dataset_path, copy_dir, family=Family.prior())
    assert TwoStageModel.load(spark, copy_dir) == first_model

    with pytest.warns(RuntimeWarning, match="did not converge"):
        metrics = training.train_model(
            spark,
            dataset_path,
            copy_dir,
            family=Family("hasty", LogisticLearner("binomial", 2, 0), PriorLearner()),
        )
    earlier_run, latest_run = runs.load_run_history(spark, copy_dir).collect()
    assert (
        earlier_run == first_run
        and first_run.converged
        and (first_run.num_cols, first_run.cat_cols) == (16, 1)
    )
    assert (
        latest_run.run_number,
        latest_run.claim_iterations,
        latest_run.converged,
    ) == (3, 2, False)
    assert {name: latest_run[name] for name in metrics} == metrics
    assert not TwoStageModel.load(spark, copy_dir).occurrence.convergence.converged
    assert TwoStageModel.load(spark, copy_dir / runs.run_subfolder(1)) == first_model


def test_recorded_objective_matches_saved_model(spark, data_dir, model_dir):
    rows, x = history.load(data_dir)
    x = x[rows.split == "train"].astype(float)
    y = rows.claim[rows.split == "train"].to_numpy()
    [model], [run] = (
        TwoStageModel.load(spark, model_dir).occurrence.models,
        runs.load_run_history(spark, model_dir).collect(),
    )
    coefficients = model.coefficients.toArray()
    losses = np.logaddexp(0, (1 - 2 * y) * (x @ coefficients + model.intercept))
    weights = (len(y) / (2 * np.bincount(y)))[y]
    assert run.claim_objective == pytest.approx(
        coefficients @ coefficients / 2 + weights @ losses
    )
    assert {split: run[f"{split}_rows"] for split in ("train", "val", "test")} == dict(
        rows.split.value_counts()
    )
