"""Check fitted models against the exact optimum or by their accuracy on held-out weeks."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from panelrisk.ml import classifiers
from panelrisk.ml.classifiers import (
    GradientBoostingLearner,
    Family,
    RandomForestLearner,
)
from panelrisk.ml.labels import type_label
from panelrisk.ml.training import TrainingData
from panelrisk.plans import models
from panelrisk.sources.schemas import read_history
from tests import history
from tests.comparison import assert_rows_equal
from tests.failures import stopping
from tests.optimum import fit_balanced_logit

KEYS = ["resident_id", "week_start"]


@pytest.fixture(params=["data_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "tables", ["tiny_dir", "data_dir", "awkward_dir"], indirect=True
)
def test_occurrence_logit_converges_to_optimum(spark, tables):
    pdf, x = history.load(tables)
    is_train = pdf.split == "train"
    _, predict_proba = fit_balanced_logit(
        x[is_train], pdf.claim[is_train], binomial=True
    )
    expected = pdf.assign(p=predict_proba(x)[:, 1])[~is_train].sort_values(
        [*KEYS, "claim", "p"]
    )

    actual = history.to_pandas(
        models.fit_occurrence_logit(spark, tables).orderBy(
            *KEYS, "y_claim_true", "p_claim_pred"
        )
    )
    np.testing.assert_array_equal(
        actual[[*KEYS, "split", "y_claim_true"]], expected[[*KEYS, "split", "claim"]]
    )
    np.testing.assert_allclose(actual.p_claim_pred, expected.p, rtol=0.01)


def test_type_logit_converges_to_optimum(spark, tables):
    pdf, x = history.load(tables)
    is_train = pdf.split == "train"
    has_claim = pdf.claim == 1
    classes, predict_proba = fit_balanced_logit(
        x[is_train & has_claim], pdf.kind[is_train & has_claim]
    )
    reference = pdf.assign(
        p=predict_proba(x).max(axis=1),
        likeliest=np.take(classes, predict_proba(x).argmax(axis=1)),
    )
    expected = reference[~is_train & has_claim].sort_values([*KEYS, "kind", "p"])

    actual = history.to_pandas(models.fit_type_logit(spark, tables)).sort_values(
        [*KEYS, "y_type_true", "p_type_max"]
    )
    assert list(actual.y_type_true) == list(expected.kind)
    np.testing.assert_allclose(actual.p_type_max, expected.p, rtol=0.02)
    assert np.mean(actual.y_type_pred.values == expected.likeliest.values) > 0.97


@pytest.mark.parametrize(
    ("query", "trees"),
    [(models.fit_occurrence_boosted, 10), (models.fit_occurrence_forest, 30)],
)
def test_occurrence_ensembles_beat_chance_and_use_best_f1_threshold(
    spark, data_dir, query, trees
):
    pdf, _ = history.load(data_dir)
    actual = history.to_pandas(query(spark, data_dir, trees))
    validation = actual[actual.split == "val"]
    assert len(actual) == (pdf.split != "train").sum()
    assert actual.p_claim_pred.between(0, 1).all()
    assert history.roc_auc(actual.y_claim_true, actual.p_claim_pred) > 0.65
    assert set(actual.threshold_used) == {
        history.best_f1_threshold(validation.y_claim_true, validation.p_claim_pred)
    }
    assert (actual.y_claim_pred == (actual.p_claim_pred >= actual.threshold_used)).all()


@pytest.mark.parametrize(
    ("query", "trees"), [(models.fit_type_boosted, 10), (models.fit_type_forest, 30)]
)
def test_type_ensembles_beat_chance(spark, data_dir, query, trees):
    pdf, _ = history.load(data_dir)
    claims = pdf[pdf.claim == 1]
    classes = sorted(set(claims.kind[claims.split == "train"]))
    actual = history.to_pandas(query(spark, data_dir, trees))
    probabilities = np.array(actual.p_type.tolist())
    assert probabilities.shape == ((claims.split != "train").sum(), len(classes))
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert list(actual.p_type_max) == list(probabilities.max(axis=1))
    assert list(actual.y_type_pred) == list(
        np.take(classes, probabilities.argmax(axis=1))
    )
    assert history.macro_recall(actual.y_type_true, actual.y_type_pred) > 1.3 / len(
        classes
    )


def test_held_out_rows_do_not_leak_into_training(spark, tiny_dir):
    dataset = read_history(spark, tiny_dir)
    original = TrainingData.prepare(dataset)
    corrupted_holdout = dataset.where(
        F.col("week_start") >= original.split.val_start
    ).withColumns(
        {
            "pulse_mean": F.lit(1e6),
            "facility_id": F.lit("new"),
            "target_claim_next_week": F.lit(1).cast("tinyint"),
        }
    )
    modified = TrainingData.prepare(
        corrupted_holdout.union(original.split.train(dataset).repartition(3))
    )
    assert modified.layout == original.layout

    def fit_and_dump_trees(data):
        [forest] = data.fit_occurrence(RandomForestLearner(trees=3, depth=3))
        return forest.models[0].toDebugString.split("\n", 1)[1]

    assert fit_and_dump_trees(modified) == fit_and_dump_trees(original)


def test_single_claim_type_gives_constant_prediction_or_fails_min_types(
    spark, tiny_dir
):
    data = TrainingData.prepare(
        read_history(spark, tiny_dir).withColumn(
            "target_claim_type_next_week", F.lit("Fall")
        )
    )
    predictions = (
        data.type_predictions(Family.logit().claim_type)
        .select("y_type_pred", "p_type")
        .distinct()
    )
    assert predictions.collect() == [("Fall", [1.0])]
    with pytest.raises(ValueError, match="at least 2"):
        data.type_predictions(GradientBoostingLearner(trees=1), min_types=2)


@pytest.mark.parametrize(
    ("query", "learner"),
    [
        (models.fit_occurrence_boosted, GradientBoostingLearner(400)),
        (models.fit_type_boosted, GradientBoostingLearner(500)),
        (models.fit_occurrence_forest, RandomForestLearner(500)),
        (models.fit_type_forest, RandomForestLearner(600)),
    ],
)
def test_ensembles_use_full_tree_count_by_default(spark, tiny_dir, query, learner):
    captured_learners = []
    with stopping(
        type(learner),
        "fit",
        when=lambda instance, examples: captured_learners.append(instance) is None,
    ):
        query(spark, tiny_dir)
    assert captured_learners == [learner]


@pytest.mark.parametrize(
    ("rows", "partitions"), [(650, 1), (65_000, 8), (650_000, 8), (3_900_000, 15)]
)
def test_multiclass_boosting_does_not_inflate_partition_count(rows, partitions):
    assert (
        classifiers.partition_count(rows, 10, [Family.boosted().claim_type])
        == partitions
    )


def test_compared_learners_share_capped_partition_count(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(classifiers, "MIN_WORK_PER_PARTITION", 1)
    data = TrainingData.prepare(read_history(spark, tiny_dir))
    learners = [
        family.claim_type
        for family in (Family.boosted(), Family.logit(), Family.prior())
    ]
    with classifiers.prepared(
        data.split.train(data.rows), type_label(), data.type_sizes, learners
    ) as examples:
        assert (examples.rows.rdd.getNumPartitions(), examples.rows.count()) == (
            8,
            examples.size,
        )


def test_forest_predictions_are_independent_of_parallelism(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(classifiers, "MIN_WORK_PER_PARTITION", 200)

    def fit_and_predict(num_cores):
        with patch.object(SparkContext, "defaultParallelism", num_cores):
            data = TrainingData.prepare(
                read_history(spark, tiny_dir).repartition(num_cores)
            )
            return data.occurrence_predictions(RandomForestLearner(trees=5, depth=4))

    assert_rows_equal(fit_and_predict(2), fit_and_predict(7).collect())
