"""Experiments on an exported training table: split, rebalance, compare learners, tune, and report."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame

from stayline.functions.sql import literal
from stayline.models.importance import split_importance
from stayline.models.learners import (
    LEARNERS,
    PREDICTED_CLASS_EXPR,
    BoostedTrees,
    Learner,
    checkpoint_examples,
)
from stayline.models.preparation import LENIENT_CORRELATION_LIMIT, FeatureSpec
from stayline.models.rebalancing import Resampler, by_weights
from stayline.models.registry import ModelRegistry, Run
from stayline.models.search import (
    CHALLENGE,
    Search,
    select_best_trial,
    build_challenger_table,
)
from stayline.models.validation import (
    Folds,
    compare_learners,
    confusion_counts,
    holdout_metrics,
    compute_metrics_by_group,
)
from stayline.operators.curves import precision_recall_curve, roc_curve
from stayline.operators.frames import NUMERIC_TYPES, get_columns_of_type, unpivot
from stayline.operators.sampling import with_split
from stayline.plans.training import TrainingSet, store_class_reports
from stayline.runtime import run_concurrently
from stayline.schemas import LABEL, MEMBER_KEY
from stayline.sources.tables import create_inline_table

CANDIDATES_TABLE = "candidates"
SCORES_TABLE = "scores"
EVALUATED_MEMBERS_TABLE = "judged_members"
QUALITY_TABLE = "quality"

_MODELS = ("default", "tuned")
_EVALUATION_SPLITS = ("test", "unseen")


@dataclass(frozen=True)
class Experiment:
    """Configuration for an experiment.

    ``learners`` must include 'boosted_trees', the default model; the others are used only when
    ``compare`` is enabled. Set ``sample`` for a quick run on that fraction of the members.
    """

    name: str
    scale_derived: bool = False
    correlation_limit: float | None = None
    search: Search | None = None
    learners: Mapping[str, Learner] = field(default_factory=LEARNERS.copy)
    compare: bool = True
    rebalance: Resampler = by_weights
    folds: int = 5
    unseen_share: float = 0.05
    test_share: float = 0.3
    sample: float | None = None

    def recipe(self, df: DataFrame) -> FeatureSpec:
        """Build a feature spec without the key and label, treating strings as categories and dates as calendar parts."""
        numeric_columns, date_columns, string_columns = (
            get_columns_of_type(df, types, exclude=[MEMBER_KEY, LABEL])
            for types in (NUMERIC_TYPES, ["date"], ["string"])
        )
        return FeatureSpec(
            numeric_columns,
            date_columns,
            string_columns,
            self.scale_derived,
            self.correlation_limit,
            filter_derived=True,
        )


BASELINE = Experiment("baseline experiment")
ENGINEERED = Experiment(
    "engineered experiment",
    scale_derived=True,
    correlation_limit=LENIENT_CORRELATION_LIMIT,
    search=CHALLENGE,
)
ADAPTIVE = replace(
    ENGINEERED,
    name="adaptive experiment",
    search=replace(CHALLENGE, adaptive=True),
    compare=False,
)


def run_experiment(
    df: DataFrame, registry: ModelRegistry, experiment: Experiment
) -> Run:
    """Run an experiment on a table with one row per member, fitting on the training split only.

    The run's tables contain the comparison, the test reports and ``scores``: each member's split,
    ``prob_default`` and ``prob_tuned``. The probabilities are equal unless a search found a better model.
    ``quality`` contains the metrics for both models on the test and unseen splits.
    """
    with registry.run(experiment.name) as run:
        split_df = with_split(
            df,
            MEMBER_KEY,
            experiment.unseen_share,
            experiment.test_share,
            sample=experiment.sample,
        )
        preparation = experiment.recipe(df).fit(split_df.filter("split = 'train'"))
        examples_df = preparation.with_features(split_df).select(
            MEMBER_KEY, LABEL, "split", "features"
        )
        dataset = TrainingSet(
            MEMBER_KEY, preparation, checkpoint_examples(examples_df, MEMBER_KEY)
        )
        train_df = experiment.rebalance(dataset.part("train"))
        default_learner = experiment.learners["boosted_trees"]

        default_model, best_learner = run_concurrently(
            registry.spark,
            lambda: default_learner.fit(train_df),
            lambda: _compare_and_tune(run, dataset, experiment),
        )
        best_model = (
            default_model
            if best_learner == default_learner
            else best_learner.fit(train_df)
        )
        scored_df = default_model.score(dataset.examples, into="prob_default")
        if best_model is default_model:
            scored_df = scored_df.selectExpr("*", "prob_default AS prob_tuned")
        else:
            scored_df = best_model.score(scored_df, into="prob_tuned")
        stored_scores_df = run.tables.write(SCORES_TABLE, scored_df.drop("features"))

        _write_reports(run, stored_scores_df)
        param_names = (
            "scale_derived",
            "correlation_limit",
            "folds",
            "unseen_share",
            "test_share",
            "sample",
        )
        run.params.update(asdict(best_learner), partitions=dataset.partitions)
        run.params.update({name: getattr(experiment, name) for name in param_names})
        run.fitted = preparation, best_model
    run.tables.write("feature_importance", split_importance(registry.spark, run.model))
    return run


def tune_and_register_best(
    dataset: TrainingSet,
    registry: ModelRegistry,
    default_learner: BoostedTrees = BoostedTrees(),
    search: Search = CHALLENGE,
) -> Run:
    """Compare the default model with challengers by five-fold cross-validation on all examples, and register the best."""
    with registry.run("challenge") as run:
        best_learner = _run_champion_challenger(
            run, Folds.deal(dataset.examples, dataset.key), default_learner, search
        )
        run.params.update(asdict(best_learner), partitions=dataset.partitions)
        run.fitted = dataset.preparation, best_learner.fit(dataset.examples)
    return run


def _compare_and_tune(
    run: Run, dataset: TrainingSet, experiment: Experiment
) -> BoostedTrees:
    default_learner = experiment.learners["boosted_trees"]
    if not (experiment.compare or experiment.search):
        return default_learner
    folds = Folds.deal(
        dataset.part("train"), dataset.key, experiment.folds, experiment.rebalance
    )
    if experiment.compare:
        run.tables.write("comparison", compare_learners(folds, experiment.learners))
    return (
        _run_champion_challenger(run, folds, default_learner, experiment.search)
        if experiment.search
        else default_learner
    )


def _run_champion_challenger(
    run: Run, folds: Folds, default_learner: BoostedTrees, search: Search
) -> BoostedTrees:
    trials = search.run(folds, incumbents=[default_learner])
    run.tables.write(CANDIDATES_TABLE, build_challenger_table(run.tables.spark, trials))
    for index, trial in enumerate(trials):
        run.params.update(
            {
                f"candidate_{index}_{name}": value
                for name, value in asdict(trial.learner).items()
            }
        )
        run.metrics[f"candidate_{index}_f1"] = trial.mean_f1
    best_trial = select_best_trial(trials)
    run.metrics["validation_f1"] = best_trial.mean_f1
    return best_trial.learner


def _write_reports(run: Run, scores_df: DataFrame) -> None:
    test_df = scores_df.filter("split = 'test'").withColumnRenamed(
        "prob_tuned", "prob_churn"
    )
    run_concurrently(
        test_df.sparkSession,
        lambda: _evaluate_holdouts(run, scores_df),
        lambda: run.metrics.update(holdout_metrics(test_df)),
        lambda: run.tables.write("roc_curve", roc_curve(test_df, LABEL, "prob_churn")),
        lambda: run.tables.write(
            "precision_recall_curve",
            precision_recall_curve(test_df, LABEL, "prob_churn"),
        ),
        lambda: store_class_reports(run.tables, confusion_counts(test_df)),
    )


def _evaluate_holdouts(run: Run, scores_df: DataFrame) -> None:
    """Write and log the metrics for each model on each holdout split."""
    model_exprs = (
        {"model": literal(name), "prob_churn": f"prob_{name}"} for name in _MODELS
    )
    predictions_df = unpivot(
        scores_df.filter(f"split IN {_EVALUATION_SPLITS}"),
        model_exprs,
        keep=[MEMBER_KEY, LABEL, "split"],
    )
    predictions_df = run.tables.write(
        EVALUATED_MEMBERS_TABLE,
        predictions_df.selectExpr("*", f"{PREDICTED_CLASS_EXPR} AS churn"),
    )
    model_split_pairs = [
        (name, split) for name in _MODELS for split in _EVALUATION_SPLITS
    ]
    groups_df = create_inline_table(
        scores_df.sparkSession,
        model_split_pairs,
        {"model": "string", "split": "string"},
    )
    metrics_df = compute_metrics_by_group(predictions_df, groups_df)
    summary_df = metrics_df.selectExpr(
        *groups_df.columns, "tn + fp + fn + tp AS member_count", *metrics_df.columns[2:]
    )
    quality_df = run.tables.write(QUALITY_TABLE, summary_df)
    for name, split, *metric_values in quality_df.collect():
        run.metrics.update(
            {
                f"{name}_{split}_{metric}": value
                for metric, value in zip(quality_df.columns[2:], metric_values)
            }
        )
