"""Check binned gradient boosting, used for large training sets, for MLlib parity and accuracy on held-out weeks."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import SparkContext, cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from panelrisk.ml import binned_boosting, classifiers
from panelrisk.ml.binned_boosting import BinnedBoosting, BoostingTrainer
from panelrisk.ml.classifiers import (
    GradientBoostingLearner,
    Classifier,
    TrainingExamples,
    Family,
)
from panelrisk.ml.training import TrainingData
from panelrisk.ml.two_stage import TwoStageModel
from panelrisk.session import cached
from panelrisk.sources.schemas import read_history
from tests import history
from tests.activity import watching
from tests.rows import table

NUM_ROWS = 1_500


@pytest.fixture(params=[2, 3])
def examples(request, spark, monkeypatch):
    """Yield examples whose noisy labels depend on two numeric features and a rare indicator.

    The data spans several partitions, each with several blocks.
    """
    monkeypatch.setattr(binned_boosting, "ROWS_PER_BLOCK", 128)
    rng = np.random.default_rng(1)
    x = np.column_stack(
        [rng.integers(8, size=(NUM_ROWS, 3)), rng.random(NUM_ROWS) < 0.15]
    ).astype(float)
    labels = np.digitize(
        x[:, 0] - x[:, 1] + 5 * x[:, 3] + rng.normal(0, 3, NUM_ROWS),
        [0, 4][: request.param - 1],
    )
    df = table(
        spark,
        "features array<double>, label double",
        *zip(x.tolist(), labels.astype(float).tolist()),
    )
    with cached(
        df.repartition(3).withColumn("features", array_to_vector(F.col("features")))
    ) as train_df:
        yield TrainingExamples(train_df, dict(zip("abc", np.bincount(labels).tolist())))


def test_probabilities_match_mllib_without_subsampling(examples, monkeypatch):
    learner = GradientBoostingLearner(trees=4, depth=3, sampling=1.0, min_leaf_rows=120)
    mllib_model = Classifier.fit(learner, examples)
    monkeypatch.setattr(classifiers, "MAX_BOOSTED_COPIES", 1)
    binned_model = Classifier.fit(learner, examples)
    assert isinstance(binned_model.models[0], BinnedBoosting) and not isinstance(
        mllib_model.models[0], BinnedBoosting
    )
    scored = binned_model.with_probabilities(
        mllib_model.with_probabilities(examples.rows, "expected"), "found"
    ).collect()
    np.testing.assert_allclose(
        [row.found for row in scored], [row.expected for row in scored], atol=1e-8
    )


def test_fits_all_classes_in_one_pass_per_level_without_leaking_cached_rdds(
    spark, examples, monkeypatch
):
    monkeypatch.setattr(classifiers, "MAX_BOOSTED_COPIES", 1)
    learner = GradientBoostingLearner(trees=3, depth=3)
    sc = spark.sparkContext
    persisted_before = set(sc._jsc.getPersistentRDDs())
    with watching(spark) as activity:
        learner.fit(examples)
    assert activity.rows_shuffled == 0
    assert (
        len(sc.statusTracker().getJobIdsForGroup(activity.name))
        <= learner.trees * learner.depth + 2
    )
    assert set(sc._jsc.getPersistentRDDs()) <= persisted_before


def test_trees_depend_on_seed_but_not_execution_settings(examples, monkeypatch):
    def fit_model(seed):
        [model] = GradientBoostingLearner(
            trees=3, depth=2, sampling=0.7, seed=seed
        ).fit(examples)
        return model

    monkeypatch.setattr(classifiers, "MAX_BOOSTED_COPIES", 1)
    baseline = fit_model(1)
    assert not np.array_equal(fit_model(2).leaves, baseline.leaves)
    monkeypatch.setattr(binned_boosting, "MAX_PARTS_PER_SUM", 2)
    monkeypatch.setattr(binned_boosting, "ROUNDS_PER_CHECKPOINT", 1)
    np.testing.assert_equal(vars(fit_model(1)), vars(baseline))
    monkeypatch.setattr(binned_boosting, "MAX_CLASSES_PER_PASS", 2)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    np.testing.assert_equal(vars(fit_model(1)), vars(baseline))


def test_both_stages_beat_random_baseline_after_save_and_load(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(classifiers, "MAX_BOOSTED_COPIES", 1)
    data = TrainingData.prepare(read_history(spark, data_dir))
    [model] = data.fit_untuned(Family.named("boosted", 10))
    assert model.claim_type.models[0].leaves.shape == (len(data.type_sizes), 10, 2**6)

    model.save(spark, tmp_path)
    predictions = history.to_pandas(
        TwoStageModel.load(spark, tmp_path).predict(data.held_out).drop("features")
    )
    claims = predictions[predictions.y_claim_true == 1]
    np.testing.assert_allclose(np.sum(predictions.p_type.tolist(), axis=1), 1)
    assert history.roc_auc(predictions.y_claim_true, predictions.p_claim_pred) > 0.65
    assert history.macro_recall(claims.y_type_true, claims.likeliest_type) > 1.3 / len(
        data.type_sizes
    )


def test_boosting_trainer_unpickles_without_package_on_executors(tmp_path):
    pickled_trainer = cloudpickle.dumps(
        BoostingTrainer(
            NUM_ROWS,
            4,
            depth=2,
            learning_rate=0.05,
            sampling=0.9,
            min_leaf_rows=20,
            seed=42,
        )
    )
    script = "import pickle, sys; sys.modules['panelrisk'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_trainer, cwd=tmp_path, check=True
    )
