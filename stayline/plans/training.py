"""Training stages and the weekly model job."""

import logging
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from stayline.models.learners import (
    PREDICTED_CLASS_EXPR,
    BoostedTrees,
    checkpoint_examples,
)
from stayline.models.preparation import SUMMARY_SPEC, Preparation, FeatureSpec
from stayline.models.registry import ChurnModel, ModelRegistry, Run
from stayline.models.search import Search, select_best_trial, build_trials_table
from stayline.models.validation import (
    Folds,
    confusion_counts,
    holdout_metrics,
    out_of_fold,
)
from stayline.operators import metrics
from stayline.operators.sampling import with_split
from stayline.plans.control import FLAGS, Warehouse
from stayline.plans.data_job import build_matrix, build_merged_table
from stayline.plans.feature_tables import read_labelled_matrix
from stayline.plans.settings import Settings, Sources
from stayline.runtime import concurrent_map
from stayline.schemas import LABEL, MEMBER_KEY
from stayline.sources.store import Store

log = logging.getLogger(__name__)

TEST_FRACTION = 0.3
SPLIT_SEED = 0
TRIALS_TABLE = "trials"


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed examples (key, label, ``split`` and ``features``) and their fitted preprocessing."""

    key: str
    preparation: Preparation
    examples: DataFrame

    @classmethod
    def from_store(
        cls, store: Store, key: str = MEMBER_KEY, partitions: int | None = None
    ) -> "TrainingSet":
        """Build a training set from the feature matrix and labels written by the data job."""
        preparation = Preparation.load(store)
        return cls._split(
            preparation,
            preparation.assemble(read_labelled_matrix(store, key), [key, LABEL]),
            key,
            partitions,
        )

    @classmethod
    def from_summaries(
        cls,
        summaries_df: DataFrame,
        feature_spec: FeatureSpec,
        key: str = MEMBER_KEY,
        partitions: int | None = None,
    ) -> "TrainingSet":
        """Build a training set from raw, labelled member summaries. The input is scanned several times."""
        preparation = feature_spec.fit(summaries_df)
        return cls._split(
            preparation, preparation.with_features(summaries_df), key, partitions
        )

    @classmethod
    def _split(
        cls,
        preparation: Preparation,
        examples_df: DataFrame,
        key: str,
        partitions: int | None,
    ) -> "TrainingSet":
        split_df = with_split(
            examples_df, key, unseen=0, test=TEST_FRACTION, seed=SPLIT_SEED
        )
        return cls(
            key,
            preparation,
            checkpoint_examples(
                split_df.select(key, LABEL, "split", "features"), key, partitions
            ),
        )

    @property
    def partitions(self) -> int:
        return self.examples.rdd.getNumPartitions()

    def part(self, split: str) -> DataFrame:
        return self.examples.filter(f"split = '{split}'")


@dataclass(frozen=True)
class TrainingResult:
    """A completed run and its training set."""

    data: TrainingSet
    run: Run

    @property
    def model(self) -> ChurnModel:
        return self.run.model

    def scores(self) -> DataFrame:
        """Return every example with its split, ``prob_churn`` and the predicted class ``churn``."""
        scored_df = self.model.classifier.score(self.data.examples).drop("features")
        return scored_df.selectExpr("*", f"{PREDICTED_CLASS_EXPR} AS churn")


def train_plain(
    training_set: TrainingSet,
    registry: ModelRegistry,
    learner: BoostedTrees = BoostedTrees(),
    run_name: str = "plain model",
) -> TrainingResult:
    """Fit on the training split, log the test metrics, and register the model as a new version."""
    with registry.run(run_name) as run:
        _fit_and_test(run, training_set, learner)
    return TrainingResult(training_set, run)


def train_tuned(
    training_set: TrainingSet,
    registry: ModelRegistry,
    search: Search = Search(),
    run_name: str = "tuned model",
) -> TrainingResult:
    """Tune hyperparameters by five-fold cross-validation on the training split, then train as in ``train_plain``."""
    with registry.run(run_name) as run:
        trials = search.run(
            replace(
                Folds.deal(training_set.part("train"), training_set.key),
                judge_training=False,
            )
        )
        run.tables.write(TRIALS_TABLE, build_trials_table(registry.spark, trials))
        best_trial = select_best_trial(trials)
        run.metrics["validation_f1"] = best_trial.mean_f1
        _fit_and_test(run, training_set, best_trial.learner)
    return TrainingResult(training_set, run)


def run_model_job(
    spark: SparkSession,
    sources: Sources,
    location: str,
    settings: Settings = Settings(),
    tune: bool = True,
) -> TrainingResult | None:
    """Run the weekly model job: run the data job's stages, then train, evaluate and register a tuned or default model."""
    warehouse = Warehouse(spark, location, rebuild=settings.rebuild)
    with warehouse.reporting("model job"):
        warehouse.set_flags(FLAGS)
        build_merged_table(warehouse, sources, settings)
        build_matrix(warehouse, settings)
        return (tune_if_flagged if tune else train_if_flagged)(warehouse, settings)


def train_if_flagged(warehouse: Warehouse, settings: Settings) -> TrainingResult | None:
    """Train the default model on the stored feature matrix if the ``model_training_plain`` flag is 1."""
    if not warehouse.is_raised("model_training_plain"):
        return None
    training_set = TrainingSet.from_store(
        warehouse.features, partitions=settings.training_partitions
    )
    return train_plain(training_set, warehouse.models, settings.learner)


def tune_if_flagged(warehouse: Warehouse, settings: Settings) -> TrainingResult | None:
    """Tune a model on the stored feature matrix if the ``model_training_tuned`` flag is 1."""
    if not warehouse.is_raised("model_training_tuned"):
        return None
    training_set = TrainingSet.from_store(
        warehouse.features, partitions=settings.training_partitions
    )
    return train_tuned(training_set, warehouse.models, settings.search)


def labelled(summaries_df: DataFrame) -> DataFrame:
    """Return the summaries with a label of 0 or 1."""
    return summaries_df.filter(f"{LABEL} IN (0, 1)")


def train_from_summaries(
    summaries_df: DataFrame,
    key: str,
    registry: ModelRegistry,
    learner: BoostedTrees = BoostedTrees(),
) -> TrainingResult:
    """Train directly on member summaries and store the test reports with the run."""
    training_set = TrainingSet.from_summaries(labelled(summaries_df), SUMMARY_SPEC, key)
    log.info(
        "dropped as correlated: %s",
        ", ".join(training_set.preparation.dropped) or "nothing",
    )
    result = train_plain(training_set, registry, learner, "summary trainer")
    result.run.tables.write_document(
        "dropped_columns", {"correlated": training_set.preparation.dropped}
    )
    store_class_reports(
        result.run.tables, confusion_counts(result.scores().filter("split = 'test'"))
    )
    return result


def cross_validate(
    training_set: TrainingSet,
    report_store: Store,
    folds: int = 20,
    learner: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Compute an out-of-fold score for every example and store per-fold reports."""
    scored_df = out_of_fold(
        Folds.deal(training_set.examples.drop("split"), training_set.key, folds),
        learner,
    )
    store_class_reports(report_store, confusion_counts(scored_df, ["fold"]))
    return scored_df.selectExpr("*", f"{PREDICTED_CLASS_EXPR} AS churn")


def store_class_reports(store: Store, counts_df: DataFrame) -> None:
    """Store accuracy and macro averages, the per-class report and the confusion matrix."""
    counts_df = store.write(
        "summary_metrics", metrics.summary_metrics(counts_df)
    ).select(counts_df.columns)
    reports = {
        "class_report": metrics.class_report(counts_df),
        "confusion_matrix": metrics.confusion_matrix(counts_df),
    }
    concurrent_map(store.spark, lambda name: store.write(name, reports[name]), reports)


def _fit_and_test(run: Run, training_set: TrainingSet, learner: BoostedTrees) -> None:
    run.params.update(asdict(learner), partitions=training_set.partitions)
    classifier = learner.fit(training_set.part("train"))
    run.metrics.update(holdout_metrics(classifier.score(training_set.part("test"))))
    log.info("%s: test accuracy %.4f", run.name, run.metrics["test_accuracy"])
    run.fitted = training_set.preparation, classifier
