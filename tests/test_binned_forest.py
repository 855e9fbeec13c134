"""Check the binned random forest, used for large training sets, for MLlib parity and accuracy on held-out weeks."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from panelrisk.ml import binned_forest, classifiers
from panelrisk.ml.binned_forest import BinnedForest, ForestTrainer
from panelrisk.ml.binned_rows import BINS, TreeTraverser
from panelrisk.ml.classifiers import RandomForestLearner
from panelrisk.ml.training import TrainingData
from panelrisk.ml.two_stage import TwoStageModel, with_claim_probability
from panelrisk.session import configured
from panelrisk.sources.schemas import read_history
from tests import history
from tests.activity import watching
from tests.rows import table

ROWS = 900
WIDTH = 4
CLASS_WEIGHTS = [0.7, 1.1, 2.3]


@pytest.fixture
def examples(spark, monkeypatch):
    """Return noisy three-class training data spanning several partitions, each with several blocks."""
    monkeypatch.setattr(binned_forest, "ROWS_PER_BLOCK", 128)
    rng = np.random.default_rng(1)
    x = rng.integers(8, size=(ROWS, WIDTH)).astype(float)
    labels = np.digitize(x[:, 0] - x[:, 1] + rng.normal(0, 2, ROWS), [0, 4]).tolist()
    rows = [
        (features, float(label), CLASS_WEIGHTS[label])
        for features, label in zip(x.tolist(), labels)
    ]
    df = table(spark, "features array<double>, label double, weight double", *rows)
    return df.repartition(3).withColumn("features", array_to_vector(F.col("features")))


def test_tree_matches_mllib_without_random_sampling(examples, monkeypatch):
    monkeypatch.setattr(binned_forest, "_poisson_table", np.ones(2**16, np.uint8).copy)

    class TwoFeatureTrainer(ForestTrainer):
        def _candidates(self, tree, level):
            return np.repeat([[0], [1]], 2**level, axis=1)

    forest = TwoFeatureTrainer(
        ROWS, WIDTH, CLASS_WEIGHTS, depth=4, min_leaf_rows=40, seed=1
    ).grow(examples, 2)
    two_feature_df = examples.withColumn(
        "two", array_to_vector(F.slice(vector_to_array(F.col("features")), 1, 2))
    )
    tree = DecisionTreeClassifier(
        featuresCol="two", weightCol="weight", maxDepth=4, minInstancesPerNode=40
    ).fit(two_feature_df)
    scored = (
        tree.transform(two_feature_df)
        .withColumn("p", forest.probabilities(F.col("features")))
        .collect()
    )
    assert [np.argmax(row.p) for row in scored] == [row.prediction for row in scored]
    # MLlib merges sibling leaves that predict the same class, so its probabilities are weighted means of ours.
    for mllib_probs in {tuple(row.probability) for row in scored}:
        forest_probs, weights = zip(
            *[
                (row.p, row.weight)
                for row in scored
                if tuple(row.probability) == mllib_probs
            ]
        )
        np.testing.assert_allclose(
            np.average(forest_probs, axis=0, weights=weights), mllib_probs, atol=1e-12
        )


def test_trees_are_independent_of_pass_count_and_batch_size(
    spark, examples, monkeypatch
):
    trainer = ForestTrainer(
        ROWS, WIDTH, CLASS_WEIGHTS, depth=2, min_leaf_rows=10, seed=42
    )
    baseline = trainer.grow(examples, 3)
    monkeypatch.setattr(binned_forest, "MAX_COUNTS_PER_PASS", 400)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        np.testing.assert_equal(vars(trainer.grow(examples, 3)), vars(baseline))
    assert len(np.unique(baseline.leaves, axis=0)) == 3


def test_shuffles_histogram_counts_only_for_used_bins(spark, examples):
    histogram_cells = spark.sparkContext.accumulator(0)

    class CellCountingTrainer(ForestTrainer):
        def _best_splits(self, *args):
            _, counts = args[-1]
            histogram_cells.add(counts.size)
            return ForestTrainer._best_splits(self, *args)

    CellCountingTrainer(
        ROWS, WIDTH, CLASS_WEIGHTS, depth=2, min_leaf_rows=10, seed=42
    ).grow(examples, 1)
    n_nodes, n_candidates, n_bins = 3, 2, 8
    assert histogram_cells.value == n_nodes * n_candidates * n_bins * len(CLASS_WEIGHTS)


@pytest.mark.parametrize("size", [0, 301])
@pytest.mark.parametrize("depth", [0, 1, 8, 10])
def test_tree_traversal_matches_python_reference(depth, size):
    rng = np.random.default_rng(depth)
    bins = rng.integers(BINS, size=(WIDTH, size), dtype=np.uint8)
    features = rng.integers(WIDTH, size=2**depth)
    thresholds = rng.integers(BINS, size=2**depth, dtype=np.uint8)
    nodes = [1] * size
    for _ in range(depth):
        nodes = [
            2 * node + int(row[features[node]] > thresholds[node])
            for node, row in zip(nodes, bins.T)
        ]
    assert TreeTraverser(bins).nodes(features, thresholds).tolist() == [
        node - 2**depth for node in nodes
    ]


def test_forest_trainer_unpickles_without_package_on_executors(tmp_path):
    pickled_trainer = cloudpickle.dumps(
        ForestTrainer(ROWS, WIDTH, CLASS_WEIGHTS, depth=2, min_leaf_rows=10, seed=42)
    )
    script = "import pickle, sys; sys.modules['panelrisk'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_trainer, cwd=tmp_path, check=True
    )


def test_large_forest_is_binned_class_balanced_and_can_be_saved(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(classifiers, "MAX_BOOTSTRAP_COUNTS", 1)
    data = TrainingData.prepare(read_history(spark, data_dir))
    [forest] = data.fit_occurrence(RandomForestLearner(trees=30))
    assert isinstance(forest.models[0], BinnedForest) and forest.models[
        0
    ].leaves.shape == (30, 2**8, 2)

    TwoStageModel(data.layout, forest, forest).save(spark, tmp_path)
    scored = with_claim_probability(
        data.held_out, TwoStageModel.load(spark, tmp_path).occurrence
    )
    result = history.to_pandas(scored.select("y_claim_true", "p_claim_pred"))
    assert result.p_claim_pred.between(0, 1).all() and result.p_claim_pred.mean() > 0.35
    assert history.roc_auc(result.y_claim_true, result.p_claim_pred) > 0.65


def test_large_claim_type_forest_shuffles_counts_by_tree_and_beats_random_baseline(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(classifiers, "MAX_BOOTSTRAP_COUNTS", 1)
    data = TrainingData.prepare(read_history(spark, data_dir))
    learner = RandomForestLearner(trees=100)
    with watching(spark) as activity:
        predictions = data.type_predictions(learner)
    assert (
        activity.rows_shuffled
        < sum(data.type_sizes.values()) + learner.trees * learner.depth
    )

    result = history.to_pandas(predictions)
    np.testing.assert_allclose(np.sum(result.p_type.tolist(), axis=1), 1)
    assert history.macro_recall(result.y_type_true, result.y_type_pred) > 1.3 / len(
        data.type_sizes
    )
