"""Reference pandas preprocessing of the labelled history, independent of the library, for validating fitted models."""

import numpy as np
import pandas as pd

from panelrisk.plans.shared_sql import FEATURES


def load(data_dir):
    """Return the weekly history with ``split``, ``claim`` and ``kind`` columns, and its feature matrix."""
    history = pd.read_parquet(f"{data_dir}/weekly_history.parquet")
    history = history.rename(
        columns={
            "target_claim_next_week": "claim",
            "target_claim_type_next_week": "kind",
        }
    )
    weeks = sorted(set(history.week_start))
    split_masks = [
        history.week_start < weeks[int(len(weeks) * fraction)]
        for fraction in (0.70, 0.85)
    ]
    history["split"] = np.select(split_masks, ["train", "val"], "test")

    features = history[FEATURES].where(np.isfinite)
    features = features.fillna(features[history.split == "train"].median()).dropna(
        axis="columns"
    )
    train_facilities = history.facility_id[history.split == "train"].dropna()
    facility = history.facility_id.fillna(train_facilities.mode().min())
    return history, np.column_stack(
        [features, *[facility == level for level in sorted(set(train_facilities))]]
    )


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def roc_auc(y_true, scores):
    y_true = np.asarray(y_true) == 1
    ranks = pd.Series(np.asarray(scores)).rank()
    return (ranks[y_true].mean() - (y_true.sum() + 1) / 2) / (~y_true).sum()


def average_precision(y_true, scores):
    y_true, scores = np.asarray(y_true), np.asarray(scores)
    return np.mean([y_true[scores >= score].mean() for score in scores[y_true == 1]])


def best_f1_threshold(y_true, scores):
    def f1(threshold):
        y_pred = np.asarray(scores) >= threshold
        return 2 * np.asarray(y_true)[y_pred].sum() / (y_pred.sum() + np.sum(y_true))

    return max((step / 40 for step in range(2, 39)), key=f1)


def macro_recall(y_true, y_pred):
    return (
        pd.Series(np.asarray(y_true) == np.asarray(y_pred))
        .groupby(np.asarray(y_true))
        .mean()
        .mean()
    )
