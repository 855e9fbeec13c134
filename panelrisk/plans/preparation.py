"""Preprocessing queries, one for each step from the labelled history to the model input."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.ml import drift, features, labels
from panelrisk.ml.splits import TimeSplit
from panelrisk.names import RESIDENT_WEEK_KEYS
from panelrisk.plans import panel
from panelrisk.sources import storage
from panelrisk.sources.schemas import read_history


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week count, row count and prevalence of the training, validation and test splits."""
    history = read_history(spark, data_dir)
    return TimeSplit.fit(history).summary(history)


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in all splits with the exact training medians."""
    full_df, train_df = _load_full_and_train(spark, data_dir)
    numeric_cols, _ = features.feature_columns(train_df)
    imputed_cols = features.impute_numeric_columns(
        full_df, numeric_cols, features.medians(train_df, numeric_cols)
    )
    return full_df.select(*RESIDENT_WEEK_KEYS, "split", *imputed_cols)


def approx_train_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate training medians in one pass, with exact counts of present and missing values."""
    _, train_df = _load_full_and_train(spark, data_dir)
    numeric_cols, _ = features.feature_columns(train_df)
    return features.approximate_medians(train_df, numeric_cols)


def impute_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing facility IDs in all splits in two ways: with the training mode and with a sentinel value."""
    full_df, train_df = _load_full_and_train(spark, data_dir)
    facility = F.col("facility_id")
    return full_df.select(
        *RESIDENT_WEEK_KEYS,
        "split",
        F.coalesce(
            facility, F.lit(features.most_frequent_level(train_df, facility))
        ).alias("facility_by_mode"),
        features.normalize_missing(facility).alias("facility_marked"),
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's feature vector as an array, and save the layout fitted on the training split as JSON."""
    full_df, train_df = _load_full_and_train(spark, data_dir)
    layout = features.FeatureLayout.fit(train_df)
    storage.write_json(
        spark,
        storage.join(storage.new_work_dir(spark, "features"), "layout.json"),
        asdict(layout),
    )
    return layout.vectorize(full_df).select(
        *RESIDENT_WEEK_KEYS,
        "split",
        vector_to_array(F.col("features")).alias("features"),
    )


def class_indexes_and_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class indexes and balanced class weights of both model stages, fitted on the training split."""
    return labels.summarize_classes(*_load_history_and_split(spark, data_dir))


def prior_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out rows using only the class priors of the training split."""
    return labels.prior_predictions(*_load_history_and_split(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly drift for each feature of the newly built dataset against the history's training split."""
    _, train_df = _load_full_and_train(spark, data_dir)
    return drift.monthly_drift(train_df, panel.build_weekly_dataset(spark, data_dir))


def _load_history_and_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TimeSplit]:
    history = read_history(spark, data_dir)
    return history, TimeSplit.fit(history, min_weeks=0)


def _load_full_and_train(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    history, split = _load_history_and_split(spark, data_dir)
    return split.tag(history), split.train(history)
