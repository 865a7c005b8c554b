"""Four learners with a common interface over ``pyspark.ml``.

Learners train on *examples*: rows with the label ``is_churn``, an array of finite doubles named
``features`` and, optionally, a ``weight``.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.sql import literal
from stayline.models import boosting, forests
from stayline.operators.frames import aggregate
from stayline.runtime import concurrent_map, materialize
from stayline.schemas import LABEL

PREDICTED_CLASS_EXPR = "int(prob_churn > 0.5)"

MIN_PARTITIONS = 3
EXAMPLES_PER_PARTITION = 100_000

_COLUMN_PARAMS = {
    "featuresCol": "_vector",
    "labelCol": LABEL,
    "predictionCol": "_class",
}

# Declare both classes, so that a model trained on a single class still outputs two probabilities.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def checkpoint_examples(
    examples: DataFrame, key: str, num_partitions: int | None = None
) -> DataFrame:
    """Checkpoint examples for iterative training, partitioned and sorted by key.

    Spark's tree trainers sample per partition, so ``num_partitions`` affects the fitted model, just as the
    seed does. By default it is derived from the row count. The partitioning is independent of both the
    cluster and the input row order.
    """
    row_count = examples.count()
    if not row_count:
        raise ValueError("there are no examples to train on")
    num_partitions = num_partitions or max(
        MIN_PARTITIONS, math.ceil(row_count / EXAMPLES_PER_PARTITION)
    )
    return materialize(
        examples.repartition(num_partitions, key).sortWithinPartitions(key)
    )


def _select_estimator_inputs(examples: DataFrame, input_expr: str) -> DataFrame:
    columns = [
        array_to_vector(F.expr(input_expr)).alias("_vector"),
        F.expr(LABEL).alias(LABEL, metadata=_BINARY_LABEL_METADATA),
    ]
    return (
        examples.select(*columns, "weight")
        if "weight" in examples.columns
        else examples.select(columns)
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted model and the SQL expression over ``features`` that produces its inputs."""

    model: Model
    inputs: str = "features"

    def score(self, df: DataFrame, into: str = "prob_churn") -> DataFrame:
        """Add the churn probability. This is a projection in the JVM, so it also works on streaming DataFrames."""
        scored_df = self.model.transform(
            df.withColumn("_vector", array_to_vector(F.expr(self.inputs)))
        )
        probability = F.get(vector_to_array(F.expr("probability")), 1)
        return scored_df.withColumn(into, probability).drop(
            "_vector", "_class", "rawPrediction", "probability"
        )

    def score_in_bulk(self, df: DataFrame, into: str = "prob_churn") -> DataFrame:
        """Add the same probabilities as ``score`` using the fastest path for large inputs, which may run in Python."""
        return self.score(df, into)

    def first_trees(self, num_trees: int) -> "Classifier":
        """Return the boosted model truncated to ``num_trees`` trees, equivalent to training with that many."""
        java_model = self.model._java_obj
        if num_trees >= java_model.getNumTrees():
            return self
        # The constructor from trees and weights is public in Spark, but has no Python wrapper.
        truncated = self.model._new_java_obj(
            java_model.getClass().getName(),
            self.model.uid,
            java_model.trees()[:num_trees],
            java_model.treeWeights()[:num_trees],
        )
        model = (
            GBTClassificationModel(truncated)
            .setFeaturesCol("_vector")
            .setPredictionCol("_class")
        )
        return Classifier(model, self.inputs)


class LazyBoostedModel(Classifier):
    """Boosted trees trained in shared passes. The Spark model is built lazily, since tuning does not need it."""

    def __init__(self, fit: boosting.Fit):
        self.fit = fit

    @cached_property
    def model(self) -> Model:
        return self.fit.model()


class LazyForestModel(Classifier):
    """A forest trained on cached bins. The Spark model is built lazily, since model comparison does not need it."""

    def __init__(self, fit: forests.Fit):
        self.fit = fit

    @cached_property
    def model(self) -> Model:
        return self.fit.model()

    def score_in_bulk(self, df: DataFrame, into: str = "prob_churn") -> DataFrame:
        return df.withColumn(into, forests.mean_probability([self.fit]))


@dataclass(frozen=True)
class Ensemble:
    """A soft-voting ensemble that averages its members' probabilities with equal weights."""

    members: Sequence[Classifier]

    def score(self, df: DataFrame, into: str = "prob_churn") -> DataFrame:
        vote_columns = [f"_vote{index}" for index in range(len(self.members))]
        for member, vote_column in zip(self.members, vote_columns):
            df = member.score(df, vote_column)
        return df.withColumn(
            into, F.expr(f"({' + '.join(vote_columns)}) / {len(vote_columns)}")
        ).drop(*vote_columns)

    def score_in_bulk(self, df: DataFrame, into: str = "prob_churn") -> DataFrame:
        if all(isinstance(member, LazyForestModel) for member in self.members):
            return df.withColumn(
                into, forests.mean_probability([member.fit for member in self.members])
            )
        return self.score(df, into)


class Learner(ABC):
    """Base class for a learning algorithm and its hyperparameters."""

    def fit(self, examples: DataFrame) -> Classifier | Ensemble:
        return self._fit(examples, "features")

    def fit_each(self, datasets: Sequence[DataFrame]) -> list[Classifier | Ensemble]:
        """Fit one model per dataset. All datasets must have the same columns."""
        return concurrent_map(datasets[0].sparkSession, self.fit, datasets)

    def _fit(self, examples: DataFrame, input_expr: str) -> Classifier:
        model = self._estimator_for(examples).fit(
            _select_estimator_inputs(examples, input_expr)
        )
        if getattr(model, "hasSummary", False):
            # The summary references the session, which Spark 4.1 cannot serialise for a task after an observation.
            model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
        return Classifier(model, input_expr)

    def _estimator_for(self, examples: DataFrame) -> Estimator:
        return (
            self._estimator().setWeightCol("weight")
            if "weight" in examples.columns
            else self._estimator()
        )

    @abstractmethod
    def _estimator(self) -> Estimator: ...


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient-boosted trees. A depth of 5 allows up to 32 leaves."""

    learning_rate: float = 0.1
    n_estimators: int = 100
    max_depth: int = 5
    max_bin: int = 63
    colsample: float = 1.0
    subsample: float = 1.0
    min_leaf_rows: int = 20
    random_state: int = 42

    def fit(self, examples: DataFrame) -> Classifier:
        return self.fit_each([examples])[0]

    def fit_each(self, datasets: Sequence[DataFrame]) -> list[Classifier]:
        return self.fit_together([self], datasets)[0]

    @staticmethod
    def fit_together(
        learners: Sequence["BoostedTrees"], datasets: Sequence[DataFrame]
    ) -> list[list[Classifier]]:
        """Fit every learner on every dataset and return the models grouped by learner.

        Models on large datasets share all training passes; small datasets fall back to Spark's trainer.
        """
        spark = datasets[0].sparkSession
        estimators = {
            learner: learner._estimator_for(datasets[0]) for learner in learners
        }
        eligible = {
            learner: estimator
            for learner, estimator in estimators.items()
            if all(concurrent_map(spark, partial(boosting.suits, estimator), datasets))
        }
        fallbacks = [learner for learner in estimators if learner not in eligible]
        fallback_models = concurrent_map(
            spark,
            lambda learner: concurrent_map(
                spark, partial(Learner.fit, learner), datasets
            ),
            fallbacks,
        )
        models = dict(zip(fallbacks, fallback_models))
        if eligible:
            input_dfs = [
                _select_estimator_inputs(examples, "features") for examples in datasets
            ]
            for learner, fits in zip(
                eligible,
                boosting.fit_each(list(eligible.values()), datasets, input_dfs),
            ):
                models[learner] = list(map(LazyBoostedModel, fits))
        return [models[learner] for learner in learners]

    def grows_like(self, other: Learner, num_features: int) -> bool:
        """Return whether both learners produce the same trees, up to the smaller ``n_estimators``.

        ``colsample`` values are compared after rounding up to a whole number of features.
        """
        return (
            isinstance(other, BoostedTrees)
            and replace(other, n_estimators=self.n_estimators, colsample=self.colsample)
            == self
            and math.ceil(other.colsample * num_features)
            == math.ceil(self.colsample * num_features)
        )

    def _estimator(self) -> Estimator:
        return GBTClassifier(
            stepSize=self.learning_rate,
            maxIter=self.n_estimators,
            maxDepth=self.max_depth,
            maxBins=self.max_bin,
            featureSubsetStrategy="all" if self.colsample == 1 else str(self.colsample),
            subsamplingRate=self.subsample,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.random_state,
            **_COLUMN_PARAMS,
        )


@dataclass(frozen=True)
class RandomForest(Learner):
    """Trees trained on bootstrap samples, with each split chosen from a random subset of features."""

    n_estimators: int = 100
    max_depth: int = 8
    random_state: int = 42

    def fit(self, examples: DataFrame) -> Classifier | Ensemble:
        return self.fit_each([examples])[0]

    def fit_each(self, datasets: Sequence[DataFrame]) -> list[Classifier | Ensemble]:
        """Fit large datasets from cached bins with shared bootstrap draws; otherwise fall back to Spark's trainer."""
        spark = datasets[0].sparkSession
        estimator = self._estimator_for(datasets[0])
        if not all(concurrent_map(spark, partial(forests.suits, estimator), datasets)):
            return concurrent_map(spark, partial(Learner.fit, self), datasets)
        input_dfs = [
            _select_estimator_inputs(examples, "features") for examples in datasets
        ]
        return list(
            map(LazyForestModel, forests.fit_bagged(estimator, datasets, input_dfs))
        )

    def _estimator(self) -> Estimator:
        return RandomForestClassifier(
            numTrees=self.n_estimators,
            maxDepth=self.max_depth,
            seed=self.random_state,
            **_COLUMN_PARAMS,
        )


@dataclass(frozen=True)
class ExtraTrees(RandomForest):
    """Extremely randomised trees (Geurts, Ernst and Wehenkel, 2006), which Spark does not provide.

    Each feature is binarised against thresholds drawn uniformly from its range. A forest without bootstrapping
    then picks, at each node, the best split from a random subset of these binary features. The thresholds are
    resampled every ``trees_per_draw`` trees, whereas the paper resamples them at every node.
    """

    thresholds_per_feature: int = 6
    trees_per_draw: int = 10

    def fit_each(self, datasets: Sequence[DataFrame]) -> list[Ensemble]:
        """Fit one ensemble per dataset.

        On large datasets all tree groups share their training passes; otherwise Spark's trainer fits them sequentially.
        """
        return concurrent_map(datasets[0].sparkSession, self._fit_groups, datasets)

    def _fit_groups(self, examples: DataFrame) -> Ensemble:
        values_df = examples.selectExpr("posexplode(features) AS (place, value)")
        ranges = sorted(
            aggregate(
                values_df, ["place"], {"low": "min(value)", "high": "max(value)"}
            ).collect()
        )
        num_draws = math.ceil(self.n_estimators / self.trees_per_draw)
        groups = []
        thresholds = []
        for draw in range(num_draws):
            rng = np.random.default_rng([self.random_state, draw])
            thresholds.append(
                [
                    rng.uniform(low, high, self.thresholds_per_feature).tolist()
                    for _, low, high in ranges
                ]
            )
            num_trees = (self.n_estimators + draw) // num_draws
            groups.append(
                replace(
                    self, n_estimators=num_trees, random_state=self.random_state + draw
                )
            )

        estimators = [group._estimator_for(examples) for group in groups]
        if all(
            forests.suits(estimator, examples, self.thresholds_per_feature, num_draws)
            for estimator in estimators
        ):
            return Ensemble(
                list(
                    map(
                        LazyForestModel,
                        forests.fit_on_binary_features(
                            estimators, np.array(thresholds), examples
                        ),
                    )
                )
            )
        binarise_expr = "(value, cuts) -> transform(cuts, cut -> double(value > cut))"
        input_exprs = (
            f"flatten(zip_with(features, {literal(group_thresholds)}, {binarise_expr}))"
            for group_thresholds in thresholds
        )
        return Ensemble(
            [
                group._fit(examples, input_expr)
                for group, input_expr in zip(groups, input_exprs)
            ]
        )

    def _estimator(self) -> Estimator:
        return super()._estimator().setBootstrap(False).setMaxBins(2)


@dataclass(frozen=True)
class Logistic(Learner):
    """Logistic regression with an L2 ``penalty``."""

    max_iterations: int = 100
    penalty: float = 0.01

    def _estimator(self) -> Estimator:
        return LogisticRegression(
            maxIter=self.max_iterations,
            regParam=self.penalty,
            family="binomial",
            **_COLUMN_PARAMS,
        )


LEARNERS = {
    "boosted_trees": BoostedTrees(),
    "random_forest": RandomForest(),
    "extra_trees": ExtraTrees(),
    "logistic": Logistic(),
}
