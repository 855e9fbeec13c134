"""Learners for both model stages, and a common wrapper for fitted classifiers."""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import ClassVar, Protocol

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.ml.binned_boosting import BinnedBoosting, BoostingTrainer
from panelrisk.ml.binned_forest import BinnedForest, ForestTrainer
from panelrisk.ml.binned_rows import BinnedTrees
from panelrisk.names import RESIDENT_WEEK_KEYS
from panelrisk.session import cached, run_concurrently
from panelrisk.sources.storage import enable_checkpoints

DEFAULT_SEED = 42
MAX_CLASSES = 10_000

# Training makes hundreds of passes, so a partition must justify its scheduling overhead yet fit in task memory. Work
# per pass is estimated as rows times classes, scaled up for MLlib's random forest, which trains all its trees at once.
# Cluster size is deliberately ignored, as the fitted trees would otherwise depend on it.
TREES_PER_UNIT_OF_WORK = 25
MIN_WORK_PER_PARTITION = 25_000
SMALL_PARTITIONS_PER_UNIT = 8
MAX_SMALL_PARTITIONS = 64
MAX_ROWS_PER_PARTITION = 250_000

# MLlib's random forest stores a bootstrap count per row and tree. Above this limit, use the binned implementation.
MAX_BOOTSTRAP_COUNTS = 32_000_000
# MLlib's GBT caches a copy of each row per boosted class. Above this limit, use the binned implementation.
MAX_BOOSTED_COPIES = 250_000


@dataclass(frozen=True)
class TrainingExamples:
    """Training rows with ``features``, a ``label`` index and a class ``weight``, plus the row count per class."""

    rows: DataFrame
    class_sizes: dict[str, int]

    @property
    def size(self) -> int:
        return sum(self.class_sizes.values())


def balanced_class_weight(
    rows: Column | int, classes: Column | int, class_size: Column | int
) -> Column | float:
    """Return the sample weight that gives every class equal total weight, with all weights summing to the row count."""
    return rows / (classes * class_size)


def partition_count(rows: int, classes: int, learners: Sequence[Learner]) -> int:
    """Choose the number of training partitions. Each adds task overhead and a set of statistics to every pass."""
    mllib_forests = [
        learner
        for learner in learners
        if isinstance(learner, RandomForestLearner) and not learner.is_large(rows)
    ]
    work_units = (
        1
        + max((forest.trees for forest in mllib_forests), default=0)
        // TREES_PER_UNIT_OF_WORK
    )
    partitions_by_work = rows * classes * work_units // MIN_WORK_PER_PARTITION
    capped_partitions = min(
        partitions_by_work, work_units * SMALL_PARTITIONS_PER_UNIT, MAX_SMALL_PARTITIONS
    )
    return max(1, capped_partitions, rows // MAX_ROWS_PER_PARTITION)


@contextmanager
def prepared(
    train: DataFrame,
    label: Column,
    class_sizes: dict[str, int],
    learners: Sequence[Learner],
) -> Iterator[TrainingExamples]:
    """Yield rows with ``features`` as :class:`TrainingExamples`, evenly partitioned and cached within the context."""
    num_rows = sum(class_sizes.values())
    label_index = F.array_position(F.lit(list(class_sizes)), label).cast("int") - 1
    weights = [
        balanced_class_weight(num_rows, len(class_sizes), class_size)
        for class_size in class_sizes.values()
    ]
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(class_sizes)}}
    prepared_df = (
        train.filter(label.isNotNull())
        .repartition(
            partition_count(num_rows, len(class_sizes), learners),
            F.xxhash64(*RESIDENT_WEEK_KEYS, "features"),
        )
        .select(
            "features",
            label_index.cast("double").alias("label", metadata=label_metadata),
            F.get(F.lit(weights), label_index).alias("weight"),
        )
        # Trees sample rows by position. Sorting by content hash keeps samples deterministic across clusters and retries.
        .sortWithinPartitions(F.xxhash64("features", "label"))
    )
    with cached(prepared_df):
        yield TrainingExamples(prepared_df, class_sizes)


@dataclass(frozen=True)
class Convergence:
    """Final solver status. ``converged`` is false if it hit the iteration limit or its line search failed."""

    iterations: int
    objective: float
    converged: bool


class Learner(Protocol):
    method: ClassVar[str]

    def fit(self, examples: TrainingExamples) -> list[Model | BinnedTrees]:
        """Fit the models for a :class:`Classifier`. Requires examples of at least two classes."""


@dataclass(frozen=True)
class PriorLearner:
    """Baseline that fits no model, so the classifier predicts the training class priors."""

    method: ClassVar[str] = "class_prior"

    def fit(self, examples: TrainingExamples) -> list[Model]:
        return []


@dataclass(frozen=True)
class LogisticLearner:
    """Class-balanced logistic regression on unscaled features.

    It minimises half the sum of squared coefficients plus ``c`` times the weighted sum of losses. ``family`` is
    ``binomial`` for one coefficient vector, or ``multinomial`` for one per class.
    """

    method: ClassVar[str] = "logistic_regression"
    family: str
    max_iterations: int
    tolerance: float
    c: float = 1.0

    def fit(self, examples: TrainingExamples) -> list[Model]:
        estimator = LogisticRegression(
            family=self.family,
            weightCol="weight",
            # MLlib averages the losses, and the weights sum to the row count.
            regParam=1 / (self.c * examples.size),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        return [estimator.fit(examples.rows)]

    def convergence(
        self, model: LogisticRegressionModel, examples: TrainingExamples
    ) -> Convergence:
        summary = model.summary
        iterations = summary.totalIterations
        history = summary.objectiveHistory
        # A successful step lowers the objective, while a failed line search repeats the previous value.
        line_search_failed = len(history) > 1 and history[-1] == history[-2]
        converged = iterations < self.max_iterations and not line_search_failed
        return Convergence(iterations, history[-1] * self.c * examples.size, converged)


@dataclass(frozen=True)
class RandomForestLearner:
    """Class-balanced random forest. Uses MLlib, or a :class:`BinnedForest` (same algorithm) for large datasets."""

    method: ClassVar[str] = "random_forest"
    trees: int
    depth: int = 8
    min_leaf_rows: int = 10
    seed: int = DEFAULT_SEED

    def is_large(self, rows: int) -> bool:
        return rows * self.trees > MAX_BOOTSTRAP_COUNTS

    def fit(self, examples: TrainingExamples) -> list[Model | BinnedForest]:
        if self.depth > 0 and self.is_large(examples.size):
            class_sizes = examples.class_sizes.values()
            num_features = examples.rows.first().features.size
            weights = [
                balanced_class_weight(examples.size, len(class_sizes), class_size)
                for class_size in class_sizes
            ]
            trainer = ForestTrainer(
                examples.size,
                num_features,
                weights,
                self.depth,
                self.min_leaf_rows,
                self.seed,
            )
            if trainer.trees_per_pass(self.depth - 1) > 0:
                return [trainer.grow(examples.rows, self.trees)]
        estimator = RandomForestClassifier(
            weightCol="weight",
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            seed=self.seed,
        )
        return [estimator.fit(examples.rows)]


@dataclass(frozen=True)
class GradientBoostingLearner:
    """Gradient-boosted trees with logistic loss and no class weights.

    Multiclass problems are trained one-vs-rest. MLlib produces one model per class; for large datasets, a single
    :class:`BinnedBoosting` covers all classes using the same algorithm.
    """

    method: ClassVar[str] = "gradient_boosting"
    trees: int
    depth: int = 6
    learning_rate: float = 0.05
    sampling: float = 0.9
    min_leaf_rows: int = 20
    seed: int = DEFAULT_SEED

    def fit(self, examples: TrainingExamples) -> list[Model | BinnedBoosting]:
        spark = examples.rows.sparkSession
        # Each tree depends on the residuals of all earlier ones; truncating that lineage needs a checkpoint directory.
        enable_checkpoints(spark)
        num_classes = len(examples.class_sizes)
        targets = [1] if num_classes == 2 else range(num_classes)
        if self.depth > 0 and examples.size * len(targets) > MAX_BOOSTED_COPIES:
            shape = examples.size, examples.rows.first().features.size
            trainer = BoostingTrainer(
                *shape,
                self.depth,
                self.learning_rate,
                self.sampling,
                self.min_leaf_rows,
                self.seed,
            )
            if trainer.classes_per_pass > 0:
                return [trainer.grow(examples.rows, targets, self.trees)]
        return run_concurrently(
            spark, [partial(self._fit_one, examples.rows, target) for target in targets]
        )

    def _fit_one(self, rows: DataFrame, target: int) -> Model:
        estimator = GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.sampling,
            featureSubsetStrategy=str(float(self.sampling)),
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )
        return estimator.fit(
            rows.select(
                "features", (F.col("label") == target).cast("double").alias("label")
            )
        )


@dataclass(frozen=True)
class Classifier:
    """Fitted classifier: class labels, training priors, and either no model, a single model or one model per class."""

    classes: list[str]
    priors: list[float]
    models: Sequence[Model | BinnedTrees] = field(default=(), compare=False)
    convergence: Convergence | None = None

    @classmethod
    def fit(cls, learner: Learner, examples: TrainingExamples) -> Classifier:
        """Fit a classifier, warning if it does not converge. A single class skips training and gets probability 1."""
        models = learner.fit(examples) if len(examples.class_sizes) > 1 else []
        priors = [
            class_size / examples.size for class_size in examples.class_sizes.values()
        ]
        convergence = (
            learner.convergence(models[0], examples)
            if models and isinstance(learner, LogisticLearner)
            else None
        )
        if convergence and not convergence.converged:
            warnings.warn(
                f"{learner} did not converge: {convergence}",
                RuntimeWarning,
                stacklevel=2,
            )
        return cls(list(examples.class_sizes), priors, models, convergence)

    def with_probabilities(self, df: DataFrame, name: str) -> DataFrame:
        """Add an array column with one probability per class. Requires a ``features`` column."""
        if not self.models:
            return df.withColumn(name, F.lit(self.priors))
        if len(self.models) == 1:
            return _with_class_probabilities(self.models[0], df, name)
        output_cols = [f"_against_rest_{index}" for index in range(len(self.models))]
        for model, output_col in zip(self.models, output_cols):
            df = _with_class_probabilities(model, df, output_col)
        return (
            df.withColumn(
                name, F.array(*[F.col(output_col)[1] for output_col in output_cols])
            )
            .withColumn(
                "_total", F.aggregate(name, F.lit(0.0), lambda acc, prob: acc + prob)
            )
            .withColumn(name, F.transform(name, lambda prob: prob / F.col("_total")))
            .drop("_total", *output_cols)
        )


def _with_class_probabilities(
    model: Model | BinnedTrees, df: DataFrame, name: str
) -> DataFrame:
    """Add a model's class probabilities as an array column, omitting its other output columns."""
    if isinstance(model, BinnedTrees):
        return df.drop(name).withColumn(name, model.probabilities(F.col("features")))
    # Binomial models compute the positive class as 1 - p, which rounds tiny probabilities to 0. Raw margins avoid this.
    use_margins = (
        isinstance(model, LogisticRegressionModel) and model.getFamily() == "binomial"
    )
    output_params = {
        model.predictionCol: "",
        model.rawPredictionCol: "",
        model.probabilityCol: "",
    }
    output_params[model.rawPredictionCol if use_margins else model.probabilityCol] = (
        name
    )
    scored_df = model.transform(df.drop(name), output_params).withColumn(
        name, vector_to_array(F.col(name))
    )
    if use_margins:
        return scored_df.withColumn(
            name,
            F.array(
                *[1 / (1 + F.exp(-F.col(name)[class_index])) for class_index in (0, 1)]
            ),
        )
    return scored_df


@dataclass(frozen=True)
class Family:
    """A named pair of learners: one for claim occurrence and one for claim type."""

    name: str
    occurrence: Learner
    claim_type: Learner

    @classmethod
    def logit(cls) -> Family:
        return cls(
            "logit_balanced",
            LogisticLearner("binomial", 2000, 1e-8),
            LogisticLearner("multinomial", 3000, 1e-7),
        )

    @classmethod
    def boosted(
        cls,
        occurrence_trees: int = 400,
        type_trees: int = 500,
        seed: int = DEFAULT_SEED,
    ) -> Family:
        return cls(
            "boosted_main",
            GradientBoostingLearner(occurrence_trees, seed=seed),
            GradientBoostingLearner(type_trees, seed=seed),
        )

    @classmethod
    def forest(
        cls,
        occurrence_trees: int = 500,
        type_trees: int = 600,
        seed: int = DEFAULT_SEED,
    ) -> Family:
        return cls(
            "forest_main",
            RandomForestLearner(occurrence_trees, seed=seed),
            RandomForestLearner(type_trees, seed=seed),
        )

    @classmethod
    def prior(cls) -> Family:
        return cls("dummy_prior", PriorLearner(), PriorLearner())

    @classmethod
    def named(
        cls, kind: str, trees: int | None = None, seed: int = DEFAULT_SEED
    ) -> Family:
        """Return the ``logit``, ``boosted`` or ``forest`` family. ``trees`` overrides the tree count of both stages."""
        if kind == "logit":
            return cls.logit()
        if kind not in ("boosted", "forest"):
            raise ValueError(f"Unknown model family {kind!r}")
        tree_counts = () if trees is None else (trees, trees)
        return (
            cls.boosted(*tree_counts, seed=seed)
            if kind == "boosted"
            else cls.forest(*tree_counts, seed=seed)
        )
