"""Queries that train, tune, compare and explain churn models.

``location`` is the warehouse whose registry stores the run, its model and its reports. If omitted, each call
creates a new warehouse in the shared scratch folder.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.features import wide
from stayline.models import importance, shapley, validation
from stayline.models.learners import (
    LEARNERS,
    PREDICTED_CLASS_EXPR,
    BoostedTrees,
    Learner,
)
from stayline.models.preparation import SUMMARY_SPEC, STANDARD_SPEC
from stayline.models.rebalancing import by_weights
from stayline.models.registry import Run
from stayline.models.search import CHALLENGE, Search
from stayline.operators.frames import aggregate
from stayline.plans import experiments, explanations, training
from stayline.plans.control import Warehouse
from stayline.plans.experiments import ADAPTIVE, BASELINE, ENGINEERED, Experiment
from stayline.plans.training import TrainingResult, TrainingSet
from stayline.queries.deliveries import export
from stayline.queries.features import wide_features
from stayline.runtime import materialize, new_scratch_path
from stayline.schemas import LABEL, MEMBER_KEY
from stayline.sources.tables import read_history, read_new_period, read_table

HEADLINE_PARAMETERS = ("learning_rate", "n_estimators", "random_state")
DEFAULT = BoostedTrees()


def history_training_set(spark: SparkSession, folder: str) -> TrainingSet:
    """Build the standard features from historical data and split members into training and test sets."""
    return TrainingSet.from_summaries(
        materialize(wide_features(spark, folder)), STANDARD_SPEC
    )


def train_plain_model(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    learner: BoostedTrees = DEFAULT,
) -> DataFrame:
    """Train, evaluate and register the default boosted-tree model, and return each member's score."""
    registry = _get_warehouse(spark, location).models
    return training.train_plain(
        history_training_set(spark, folder), registry, learner
    ).scores()


def trainer_job(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    learner: BoostedTrees = DEFAULT,
) -> DataFrame:
    """Train a model directly on the uploads and return both class probabilities for each labelled row."""
    uploads = read_table(spark, folder, "unseen_uploads")
    result = training.train_from_summaries(
        uploads, "row_id", _get_warehouse(spark, location).models, learner
    )
    return result.scores().selectExpr(
        "row_id", LABEL, "split", "1 - prob_churn AS prob_not_churn", "prob_churn"
    )


def cross_validation(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    learner: BoostedTrees = DEFAULT,
    folds: int = 20,
) -> DataFrame:
    """Run stratified cross-validation and return an out-of-fold score for each labelled upload row."""
    summaries = training.labelled(read_table(spark, folder, "unseen_uploads"))
    dataset = TrainingSet.from_summaries(summaries, SUMMARY_SPEC, "row_id")
    with _get_warehouse(spark, location).models.run("cross-validation") as run:
        return training.cross_validate(dataset, run.tables, folds, learner)


def hyperparameter_search(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    search: Search = Search(),
) -> DataFrame:
    """Score 32 random boosted-tree configurations by five-fold F1, then refit and register the best."""
    result = training.train_tuned(
        history_training_set(spark, folder),
        _get_warehouse(spark, location).models,
        search,
    )
    return result.run.tables.read(training.TRIALS_TABLE)


def bayesian_search(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    search: Search = Search(),
) -> DataFrame:
    """Run 32 boosted-tree trials, each guided by earlier F1 scores, then refit and register the best model."""
    return hyperparameter_search(
        spark, folder, location, replace(search, adaptive=True)
    )


def compare_models(
    spark: SparkSession, folder: str, learners: Mapping[str, Learner] = LEARNERS
) -> DataFrame:
    """Compare learners (four by default) on the same five folds, rebalanced with class weights."""
    folds = validation.Folds.deal(
        history_training_set(spark, folder).examples, MEMBER_KEY, rebalance=by_weights
    )
    return validation.compare_learners(folds, learners)


def tune_and_keep_better(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    learner: BoostedTrees = DEFAULT,
    search: Search = CHALLENGE,
) -> DataFrame:
    """Compare the default model with ten random-search candidates, then refit and register the best."""
    registry = _get_warehouse(spark, location).models
    run = experiments.tune_and_register_best(
        history_training_set(spark, folder), registry, learner, search
    )
    return run.tables.read(experiments.CANDIDATES_TABLE).drop("chosen_by", "fold_f1")


def learning_curve(
    spark: SparkSession, folder: str, learner: Learner = DEFAULT
) -> DataFrame:
    """Compute training and test metrics for increasing training set sizes."""
    return validation.learning_curve(
        history_training_set(spark, folder).examples, MEMBER_KEY, learner
    )


def feature_importance_top10(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    learner: BoostedTrees = DEFAULT,
) -> DataFrame:
    """Return the top ten features by split count. All importances are saved with the model."""
    result = training.train_plain(
        history_training_set(spark, folder),
        _get_warehouse(spark, location).models,
        learner,
    )
    ranking = result.run.tables.write(
        "feature_importance", importance.split_importance(spark, result.model)
    )
    return ranking.filter("position <= 10")


def permutation_importance(
    spark: SparkSession, folder: str, learner: Learner = DEFAULT
) -> DataFrame:
    """Measure the drop in test performance when each feature is permuted in turn."""
    dataset = history_training_set(spark, folder)
    classifier = learner.fit(dataset.part("train"))
    return importance.permutation_importance(
        classifier, dataset.part("test"), MEMBER_KEY, dataset.preparation.features
    )


def morris_sensitivity(
    spark: SparkSession, folder: str, learner: Learner = DEFAULT
) -> DataFrame:
    """Compute the mean and dispersion of member score changes when each feature is perturbed in turn."""
    dataset = history_training_set(spark, folder)
    classifier = learner.fit(dataset.part("train"))
    return importance.morris_sensitivity(
        classifier, dataset.examples, MEMBER_KEY, dataset.preparation.features
    )


def shapley_contributions(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    learner: BoostedTrees = DEFAULT,
) -> DataFrame:
    """Decompose each test member's log-odds of churn into additive per-feature Shapley values."""
    result, test_df = _train_with_test_set(
        _get_warehouse(spark, location), folder, learner
    )
    model = result.model
    features_df = result.model.preparation.transform(test_df, [MEMBER_KEY])
    contributions = result.run.tables.write(
        "contributions", shapley.shapley_contributions(model, features_df, MEMBER_KEY)
    )
    mean_contributions = aggregate(
        contributions, ["feature"], {"mean_abs_contribution": "avg(abs(contribution))"}
    )
    result.run.tables.write("mean_contributions", mean_contributions)
    return contributions


def shapley_dependence(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    learner: BoostedTrees = DEFAULT,
) -> DataFrame:
    """Summarise each feature's Shapley values on the test set across 20 bins of the feature value."""
    result, test_df = _train_with_test_set(
        _get_warehouse(spark, location), folder, learner
    )
    return explanations.store_dependence(result.model, test_df)


def member_reasons(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    version: int | None = None,
    learner: BoostedTrees = DEFAULT,
) -> DataFrame:
    """Return ranked explanations of each new-period member's score from a registered model.

    If the warehouse has no registered model, one is first trained on historical data.
    """
    warehouse = _get_warehouse(spark, location)
    if not warehouse.models.versions():
        training.train_plain(
            history_training_set(spark, folder), warehouse.models, learner
        )
    summaries = materialize(wide.wide_features(read_new_period(spark, folder)))
    return explanations.store_reasons(warehouse, summaries, version).drop(
        "model_version"
    )


def model_run_log(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    learner: BoostedTrees = DEFAULT,
) -> DataFrame:
    """Run training twice and return the logged model versions, test metrics and main hyperparameters."""
    dataset = history_training_set(spark, folder)
    registry = _get_warehouse(spark, location).models
    for run_name in ("first", "second"):
        training.train_plain(dataset, registry, learner, run_name)
    run_log = registry.runs().filter(
        f"kind = 'metric' OR name IN {HEADLINE_PARAMETERS}"
    )
    return run_log.select("run_name", "model_version", "kind", "name", "value")


def baseline_experiment_job(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    experiment: Experiment = BASELINE,
) -> DataFrame:
    """Run the experiment on the baseline table and return each member's score."""
    run = _run_experiment(
        wide.build_baseline_features(read_history(spark, folder)), location, experiment
    )
    scores = run.tables.read(experiments.SCORES_TABLE).selectExpr(
        MEMBER_KEY, LABEL, "split", "prob_default AS prob_churn"
    )
    return scores.selectExpr("*", f"{PREDICTED_CLASS_EXPR} AS churn")


def engineered_experiment_job(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    experiment: Experiment = ENGINEERED,
) -> DataFrame:
    """Run the experiment on the engineered table and return each member's default and tuned model scores."""
    return _run_experiment(
        wide_features(spark, folder), location, experiment
    ).tables.read(experiments.SCORES_TABLE)


def adaptive_tuning_job(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    experiment: Experiment = ADAPTIVE,
) -> DataFrame:
    """Compare the default model with ten adaptive-search candidates and add the selected model's test ROC AUC."""
    tables = _run_experiment(wide_features(spark, folder), location, experiment).tables
    test_auc = (
        tables.read(experiments.QUALITY_TABLE)
        .filter("model = 'tuned' AND split = 'test'")
        .select("auc")
        .scalar()
    )
    candidates = tables.read(experiments.CANDIDATES_TABLE).drop("train_f1")
    return candidates.withColumn("test_auc", F.when(F.col("kept"), test_auc))


def unseen_set_metrics(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    baseline: Experiment = BASELINE,
    engineered: Experiment = ENGINEERED,
) -> DataFrame:
    """Evaluate the baseline, default and tuned models of the two experiments on their test and unseen splits."""

    def compute_metrics(features_df: DataFrame, experiment: Experiment) -> DataFrame:
        return _run_experiment(
            features_df, location, replace(experiment, compare=False)
        ).tables.read(experiments.QUALITY_TABLE)

    baseline_metrics = compute_metrics(
        wide.build_baseline_features(read_history(spark, folder)), baseline
    ).filter("model = 'default'")
    return baseline_metrics.withColumn("model", F.lit("baseline")).unionByName(
        compute_metrics(wide_features(spark, folder), engineered)
    )


def _get_warehouse(spark: SparkSession, location: str | None) -> Warehouse:
    return Warehouse(spark, location or new_scratch_path(spark, "warehouse"))


def _train_with_test_set(
    warehouse: Warehouse, folder: str, learner: BoostedTrees
) -> tuple[TrainingResult, DataFrame]:
    """Train and register a model, and return the training result and the test members' summaries."""
    summaries = materialize(wide_features(warehouse.spark, folder))
    dataset = TrainingSet.from_summaries(summaries, STANDARD_SPEC)
    return training.train_plain(dataset, warehouse.models, learner), summaries.join(
        dataset.part("test"), MEMBER_KEY, "left_semi"
    )


def _run_experiment(
    features_df: DataFrame, location: str | None, experiment: Experiment
) -> Run:
    """Run the experiment on an export of the training table, so it can be reproduced from the same file."""
    exported_df = materialize(export(features_df, "training_table"))
    return experiments.run_experiment(
        exported_df,
        _get_warehouse(features_df.sparkSession, location).models,
        experiment,
    )
