"""Labels for both model stages, class distribution summaries and the no-skill baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.ml.classifiers import balanced_class_weight
from panelrisk.ml.splits import TimeSplit
from panelrisk.names import CLAIM_TARGET, RESIDENT_WEEK_KEYS, TRAIN, TYPE_TARGET
from panelrisk.operators.screening import (
    compute_claim_rates,
    is_positive,
    top_claim_types,
)

DEFAULT_THRESHOLD = 0.5


def claim_label() -> Column:
    """Return the first-stage label: ``0`` or ``1`` as a string."""
    return F.col(CLAIM_TARGET).cast("int").cast("string")


def type_label() -> Column:
    """Return the second-stage label. It is null for rows with no subsequent claim, which this stage excludes."""
    return F.when(is_positive(), F.col(TYPE_TARGET))


def summarize_classes(dataset: DataFrame, split: TimeSplit) -> DataFrame:
    """Count rows per stage and label, adding the class index and weight for labels present in the training split."""
    in_train = F.col("split") == TRAIN
    train_rows = F.col("train_rows")
    counts_df = (
        split.tag(dataset)
        .unpivot(
            "split",
            [claim_label().alias("claim"), type_label().alias("type")],
            "stage",
            "label",
        )
        .filter(F.col("label").isNotNull())
        .groupBy("stage", "label")
        .agg(
            F.count_if(in_train).alias("train_rows"),
            F.count_if(~in_train).alias("held_out_rows"),
        )
    )
    has_train_rows = train_rows > 0
    stage_window = Window.partitionBy("stage", has_train_rows)
    weight = balanced_class_weight(
        F.sum(train_rows).over(stage_window),
        F.count("*").over(stage_window),
        train_rows,
    )
    return counts_df.select(
        "stage",
        "label",
        F.when(
            has_train_rows, F.row_number().over(stage_window.orderBy("label")) - 1
        ).alias("class_index"),
        "train_rows",
        "held_out_rows",
        F.when(has_train_rows, weight).alias("class_weight"),
    )


def prior_predictions(dataset: DataFrame, split: TimeSplit) -> DataFrame:
    """Score held-out rows with the training priors: the claim rate and the frequency of the most common claim type."""
    train_df = split.train(dataset)
    totals = compute_claim_rates(train_df).first()
    top_type = top_claim_types(train_df, k=1).first()
    predicted_type, type_prior = (
        (top_type.claim_type, top_type.row_count / totals.positive_rows)
        if top_type
        else (None, None)
    )
    claim_rate = F.lit(totals.claim_rate).cast("double")
    return split.held_out(dataset).select(
        *RESIDENT_WEEK_KEYS,
        "split",
        F.col(CLAIM_TARGET).cast("int").alias("y_claim_true"),
        claim_rate.alias("p_claim_pred"),
        (claim_rate >= DEFAULT_THRESHOLD).cast("int").alias("y_claim_pred"),
        F.lit(predicted_type).cast("string").alias("likeliest_type"),
        F.lit(type_prior).cast("double").alias("p_type_max"),
    )
