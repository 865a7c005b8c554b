"""Cross-validation and holdout evaluation of learners.

Every fit is a distributed Spark job. Independent fits run concurrently, so that the cluster is not
left idle while one of them waits between passes.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame

from stayline.functions.chance import uniform
from stayline.functions.sql import literal, alias_expressions, quote
from stayline.models.learners import (
    MIN_PARTITIONS,
    PREDICTED_CLASS_EXPR,
    BoostedTrees,
    Classifier,
    Learner,
    checkpoint_examples,
)
from stayline.models.rebalancing import Resampler, unchanged
from stayline.operators import metrics
from stayline.operators.curves import compute_roc_auc
from stayline.operators.frames import aggregate, union_all
from stayline.operators.sampling import with_stratified_folds
from stayline.runtime import concurrent_map, materialize
from stayline.schemas import LABEL
from stayline.sources.tables import create_inline_table


@dataclass(frozen=True)
class Folds:
    """Examples split into stratified folds, with a rebalanced training set for each fold.

    With ``judge_training``, a search also evaluates each model on its training folds to reveal overfitting.
    """

    examples: DataFrame
    training: Sequence[DataFrame]
    judge_training: bool = True
    _fitted: dict[tuple[int, Learner], Classifier] = field(
        default_factory=dict, repr=False
    )

    @classmethod
    def deal(
        cls,
        examples: DataFrame,
        key: str,
        count: int = 5,
        rebalance: Resampler = unchanged,
        seed: int = 42,
    ) -> "Folds":
        """Split checkpointed examples into stratified folds, preserving the partition count."""
        with_folds = with_stratified_folds(examples, key, LABEL, {"fold": count}, seed)
        checkpointed = checkpoint_examples(
            with_folds, key, examples.rdd.getNumPartitions()
        )
        training_sets = (
            checkpointed.filter(f"fold != {fold}") for fold in range(count)
        )
        return cls(
            checkpointed,
            concurrent_map(examples.sparkSession, rebalance, training_sets),
        )

    @property
    def numbers(self) -> range:
        return range(len(self.training))

    @cached_property
    def feature_count(self) -> int:
        return len(self.examples.first().features)

    def fit_without(self, fold: int, learner: Learner) -> Classifier:
        """Return a model fitted on the other folds. Models are cached, so comparisons and searches share them."""
        if (fold, learner) not in self._fitted:
            self._fitted[fold, learner] = learner.fit(self.training[fold])
        return self._fitted[fold, learner]

    def fit_all(self, learner: Learner) -> None:
        """Fit the learner for every fold without a cached model. Folds fitted together can share data passes."""
        if unfitted_folds := [
            fold for fold in self.numbers if (fold, learner) not in self._fitted
        ]:
            models = learner.fit_each([self.training[fold] for fold in unfitted_folds])
            self._fitted.update(
                {(fold, learner): model for fold, model in zip(unfitted_folds, models)}
            )

    def fit_together(self, learners: Iterable[BoostedTrees]) -> None:
        """Like ``fit_all``, but for several boosted-tree configurations, which also share data passes."""
        unfitted_learners = [
            candidate
            for candidate in learners
            if any((fold, candidate) not in self._fitted for fold in self.numbers)
        ]
        for learner, models in zip(
            unfitted_learners,
            BoostedTrees.fit_together(unfitted_learners, self.training),
        ):
            self._fitted.update(
                {(fold, learner): model for fold, model in enumerate(models)}
            )

    def fitted(self, fold: int) -> list[Learner]:
        """Return the learners that have a cached model for the fold."""
        return [
            learner
            for cached_fold, learner in list(self._fitted)
            if cached_fold == fold
        ]

    def score_held_out(self, fold: int, learner: Learner) -> DataFrame:
        """Return the fold's rows with ``prob_churn`` from a model fitted on the other folds."""
        # Every task loads the model, so coalesce the fold's small partitions into full-sized ones.
        num_partitions = max(
            MIN_PARTITIONS,
            math.ceil(self.examples.rdd.getNumPartitions() / len(self.training)),
        )
        held_out = self.examples.filter(f"fold = {fold}").coalesce(num_partitions)
        return materialize(
            self.fit_without(fold, learner).score_in_bulk(held_out).drop("features")
        )


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``tn``, ``fp``, ``fn`` and ``tp`` for scored examples."""
    return aggregate(
        scored, by, metrics.build_confusion_count_exprs(LABEL, PREDICTED_CLASS_EXPR)
    )


def holdout_metrics(scored: DataFrame) -> dict[str, float]:
    """Compute the test-set metrics that a run logs: confusion counts, accuracy and macro averages."""
    metric_exprs = {
        "test_accuracy": f"coalesce({metrics.ACCURACY}, 0D)",
        **metrics.build_macro_metric_exprs(only_occurring=False),
    }
    [metrics_row] = (
        confusion_counts(scored)
        .selectExpr("*", *alias_expressions(metric_exprs))
        .collect()
    )
    return metrics_row.asDict()


def compute_metrics_by_group(scored: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute confusion counts and six metrics per row of ``groups``, including groups with no scored examples.

    A ratio with a zero denominator is 0, and ``auc`` is null where a class is absent.
    """
    group_keys = groups.columns
    metric_exprs = {
        "accuracy": metrics.ACCURACY,
        **metrics.build_class_metric_exprs(1),
        "kappa": metrics.KAPPA,
    }
    return (
        groups.join(confusion_counts(scored, group_keys), group_keys, "left")
        .fillna(0)
        .join(
            compute_roc_auc(scored, LABEL, "prob_churn", group_keys), group_keys, "left"
        )
        .selectExpr(
            "*",
            *(f"coalesce({expr}, 0D) AS {name}" for name, expr in metric_exprs.items()),
        )
        .select(
            *group_keys,
            *metrics.CONFUSION_CELLS,
            "accuracy",
            "auc",
            "recall",
            "precision",
            "f1",
            "kappa",
        )
    )


def out_of_fold(folds: Folds, learner: Learner) -> DataFrame:
    """Return every example with its out-of-fold ``prob_churn`` prediction."""
    spark = folds.examples.sparkSession
    folds.fit_all(learner)
    return union_all(
        concurrent_map(
            spark, lambda fold: folds.score_held_out(fold, learner), folds.numbers
        )
    )


def compare_learners(folds: Folds, learners: Mapping[str, Learner]) -> DataFrame:
    """Compute confusion counts and six metrics per learner and fold. ``learner_rank`` ranks by mean accuracy."""
    spark = folds.examples.sparkSession
    predictions = concurrent_map(spark, partial(out_of_fold, folds), learners.values())
    scored = union_all(
        [
            df.selectExpr("*", f"{literal(name)} AS learner")
            for name, df in zip(learners, predictions)
        ]
    )
    learner_folds = [(name, fold) for name in learners for fold in folds.numbers]
    metrics_df = compute_metrics_by_group(
        scored,
        create_inline_table(spark, learner_folds, {"learner": "string", "fold": "int"}),
    )
    mean_expr = "avg(cast(accuracy AS decimal(16, 14))) OVER (PARTITION BY learner) AS mean_accuracy"
    rank_expr = "dense_rank() OVER (PARTITION BY fold ORDER BY bround(mean_accuracy, 12) DESC, learner) AS learner_rank"
    return (
        metrics_df.selectExpr("*", mean_expr)
        .selectExpr(*metrics_df.columns, rank_expr)
        .orderBy("learner_rank", "fold")
    )


def learning_curve(
    examples: DataFrame,
    key: str,
    learner: Learner,
    percents: Sequence[int] = (20, 40, 60, 80, 100),
    seed: int = 42,
) -> DataFrame:
    """Compute training and test metrics for models fitted on growing, nested samples of the training ``split``."""
    spark = examples.sparkSession
    random_percent_expr = f"100 * {uniform(seed, 'learning curve', quote(key))}"

    def fit_and_score(percent: int) -> DataFrame:
        subset = examples.filter(
            f"split = 'test' OR (split = 'train' AND {random_percent_expr} < {percent})"
        )
        scored = learner.fit(subset.filter("split = 'train'")).score(subset)
        return materialize(
            scored.selectExpr(
                f"{percent} AS train_percent", "split", LABEL, "prob_churn"
            )
        )

    scored = union_all(concurrent_map(spark, fit_and_score, percents))
    splits = ("train", "test")
    is_correct = f"double({PREDICTED_CLASS_EXPR} = {LABEL})"
    metrics_df = aggregate(
        scored,
        ["train_percent"],
        {
            **{f"{split}_rows": f"count_if(split = '{split}')" for split in splits},
            **{
                f"{split}_accuracy": f"avg({is_correct}) FILTER (WHERE split = '{split}')"
                for split in splits
            },
        },
    )
    auc_df = compute_roc_auc(
        scored.filter("split = 'test'"), LABEL, "prob_churn", ["train_percent"]
    )
    return metrics_df.join(
        auc_df.withColumnRenamed("auc", "test_auc"), "train_percent", "left"
    )
