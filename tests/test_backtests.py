"""Check the walk-forward backtest and the cost policy against exact reference fits of both models."""

import numpy as np
import pytest

from panelrisk.jobs import backtest
from panelrisk.plans import models
from panelrisk.plans.shared_sql import claim_group, price
from panelrisk.sources.tables import table_path
from tests import history
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.optimum import fit_balanced_logit

FOLD_TOTALS_SQL = f"""
SELECT fold, count(*) AS test_rows, count(*) FILTER (p_claim_pred >= 0.5) AS flagged_rows, sum(cost) AS baseline_cost,
       sum(if(p_claim_pred >= 0.5 AND {claim_group("y_type_pred")} = truth, cost / 2, 0)) AS savings
FROM (SELECT *, {claim_group("if(y_claim_true = 1, y_type_true, NULL)")} AS truth, {price("truth")} AS cost FROM tested)
GROUP BY fold
"""


def get_claim_groups_and_prices(labels, data_dir):
    with connect_duckdb(data_dir) as connection:
        sql = f"SELECT {claim_group('label')} AS name, {price('name')} FROM (SELECT unnest(?) AS label)"
        return map(np.array, zip(*connection.execute(sql, [list(labels)]).fetchall()))


def test_each_fold_is_scored_by_model_trained_on_prior_weeks(spark, tiny_dir, tmp_path):
    pdf, x = history.load(tiny_dir)
    history_path = table_path(tiny_dir, "weekly_history")
    is_train = pdf.split == "train"
    is_val = pdf.split == "val"
    week_counts = [pdf.week_start[mask].nunique() for mask in (is_train, is_val)]
    folds = backtest.run_walk_forward_backtest(
        spark, history_path, table_path(tmp_path, "tested"), *week_counts
    )
    totals = folds.select(
        "fold", "test_rows", "flagged_rows", "baseline_cost", "savings"
    )
    assert_matches_sql(totals, FOLD_TOTALS_SQL, tmp_path)

    first_fold, second_fold = folds.orderBy("fold").collect()
    reference_scores = fit_balanced_logit(
        x[is_train], pdf.claim[is_train], binomial=True
    )[1](x[is_val])[:, 1]
    assert (first_fold.train_rows, second_fold.train_rows) == (
        is_train.sum(),
        is_train.sum() + is_val.sum(),
    )
    assert (first_fold.first_week, first_fold.last_week) == (
        pdf.week_start[is_val].min(),
        pdf.week_start[is_val].max(),
    )
    expected = reference_scores.mean(), history.roc_auc(
        pdf.claim[is_val], reference_scores
    )
    assert (first_fold.mean_score, first_fold.roc_auc) == pytest.approx(
        expected, rel=0.01
    )

    with pytest.raises(ValueError, match="No week is left"):
        models.backtest_retraining(
            spark, tiny_dir, first_weeks=pdf.week_start.nunique()
        )


def test_cost_policy_matches_reference_and_reduces_cost(spark, data_dir):
    pdf, x = history.load(data_dir)
    is_train = pdf.split == "train"
    has_claim = pdf.claim == 1

    def predict_with_prior_correction(labels, fit_mask, **options):
        classes, predict_proba = fit_balanced_logit(
            x[fit_mask], labels[fit_mask], **options
        )
        weighted = (
            predict_proba(x[~is_train])
            * labels[fit_mask].value_counts()[classes].to_numpy()
        )
        return classes, weighted / weighted.sum(axis=1, keepdims=True)

    claim_probs = predict_with_prior_correction(pdf.claim, is_train, binomial=True)[1][
        :, 1
    ]
    classes, type_probs = predict_with_prior_correction(pdf.kind, is_train & has_claim)
    groups, prices = get_claim_groups_and_prices(classes, data_dir)
    losses = np.array(
        [
            claim_probs * (type_probs * prices)[:, groups == group].sum(axis=1)
            for group in set(groups)
        ]
    )

    result = history.to_pandas(models.expected_cost_policy(spark, data_dir))
    np.testing.assert_allclose(np.sort(result.p_claim), np.sort(claim_probs), rtol=0.02)
    np.testing.assert_allclose(
        np.sort(result.expected_cost), np.sort(losses.sum(axis=0)), rtol=0.02
    )
    np.testing.assert_allclose(
        np.sort(result.expected_saving) + 150,
        np.sort(losses.max(axis=0)) / 2,
        rtol=0.02,
    )
    assert list(result.intervention.notna()) == list(result.expected_saving > 0)
    _, true_prices = get_claim_groups_and_prices(
        pdf.kind[~is_train & has_claim], data_dir
    )
    assert (
        result.strategy_cost.sum()
        < result.actual_cost.sum()
        == pytest.approx(true_prices.sum())
    )
