"""Hyperparameter search for boosted trees, scored by the cross-validated F1 of the churn class.

A boosted model can be truncated to fewer trees, so candidates that differ only in ``n_estimators`` form a
family that shares one fit per fold. Random search can sample whole families: 32 trials over four tree
counts then take 8 fits per fold.
"""

import itertools
import json
import random
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from statistics import NormalDist, fmean

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from stayline.functions.numeric import ratio_or_zero
from stayline.models.histograms import TALLIES, tallied
from stayline.models.learners import (
    PREDICTED_CLASS_EXPR,
    BoostedTrees,
    LazyBoostedModel,
)
from stayline.models.validation import Folds
from stayline.operators.frames import aggregate, compute_column_statistics
from stayline.runtime import concurrent_map
from stayline.schemas import LABEL, to_ddl
from stayline.sources.tables import create_inline_table

SearchSpace = Mapping[str, Sequence[float]]

# Search space for the weekly model job.
WEEKLY_SPACE = {
    "learning_rate": (0.005, 0.01, 0.1),
    "n_estimators": (8, 16, 24, 50),
    "max_depth": (1, 3, 5),
    "max_bin": (255, 510),
    "colsample": (0.64, 0.65, 0.66),
    "subsample": (0.7, 0.75),
}

# Challengers are smaller and more regularised than the default model, which tends to overfit.
CHALLENGER_SPACE = {
    "learning_rate": (0.1, 0.2, 0.3, 0.4),
    "n_estimators": (15, 20, 30, 40),
    "max_depth": (2, 3, 4),
    "colsample": (0.6, 0.8, 1.0),
    "subsample": (0.7, 0.85, 1.0),
    "min_leaf_rows": (10, 20, 40),
}

# Adaptive search priors: each parameter has low or high relevance, and a fixed fraction of variance is noise.
_RELEVANCES = (0.02, 1.0)
_NOISE = 0.02

_RANDOM_START = 4
_PASSES_BESIDES_TREES = 10

# Prediction plus label is 2 for a true positive and 1 for a false positive or false negative.
_F1_OF_SUMS = ratio_or_zero("2 * count_if({0} = 2)", "sum({0})")


@dataclass(frozen=True)
class Trial:
    """A candidate's validation F1 per fold, plus its training F1 if the training rows were scored."""

    learner: BoostedTrees
    fold_f1: list[float]
    training_f1: list[float]
    chosen_by: str = "random"

    @property
    def mean_f1(self) -> float:
        return fmean(self.fold_f1)


@dataclass(frozen=True)
class Search:
    """Search a hyperparameter space with a fixed number of trials.

    Candidates are sampled at random, either in ``families`` that share fits or independently. An ``adaptive``
    search starts from a small, diverse sample, then uses the results so far to select each subsequent
    candidate, maximising expected improvement per pass over the training data.
    """

    space: SearchSpace = field(default_factory=WEEKLY_SPACE.copy)
    trials: int = 32
    adaptive: bool = False
    families: bool = True
    seed: int = 0

    def run(self, folds: Folds, incumbents: Sequence[BoostedTrees] = ()) -> list[Trial]:
        """Run the search and return trials in selection order. ``incumbents`` come first, so they win ties."""
        candidates = list(itertools.chain(*_group_candidates(self.space)))
        if self.trials > len(candidates):
            raise ValueError(f"the space holds fewer than {self.trials} settings")
        if self.adaptive:
            sampled = _sample_diverse_candidates(
                [[learner] for learner in candidates],
                self.space,
                min(self.trials, _RANDOM_START),
                self.seed,
            )
        elif self.families:
            sampled = sample_candidates(self.space, self.trials, self.seed)
        else:
            sampled = random.Random(self.seed).sample(candidates, self.trials)
        initial_trials = evaluate(folds, [*incumbents, *sampled])
        incumbent_trials = initial_trials[: len(incumbents)]
        completed_trials = initial_trials[len(incumbents) :]
        while len(completed_trials) < self.trials:
            tried = {trial.learner for trial in completed_trials}
            untried = [learner for learner in candidates if learner not in tried]
            passes = [
                _PASSES_BESIDES_TREES + learner.max_depth * learner.n_estimators
                for learner in untried
            ]
            [trial] = evaluate(
                folds,
                [
                    untried[
                        (
                            expected_improvement(completed_trials, untried, self.space)
                            / passes
                        ).argmax()
                    ]
                ],
            )
            completed_trials.append(replace(trial, chosen_by="adaptive"))
        return [
            replace(trial, chosen_by="default") for trial in incumbent_trials
        ] + completed_trials


CHALLENGE = Search(CHALLENGER_SPACE, trials=10, families=False)


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean F1, or the earliest one on a tie."""
    return max(trials, key=lambda trial: trial.mean_f1)


def evaluate(folds: Folds, candidates: Sequence[BoostedTrees]) -> list[Trial]:
    """Cross-validate the candidates, processing all families and folds concurrently."""
    families: dict[BoostedTrees, set[int]] = {}
    for candidate in candidates:
        families.setdefault(replace(candidate, n_estimators=0), set()).add(
            candidate.n_estimators
        )

    def get_largest_learner(family: BoostedTrees) -> BoostedTrees:
        reusable = [
            cached
            for cached in folds.fitted(0)
            if family.grows_like(cached, folds.feature_count)
        ]
        required = replace(family, n_estimators=max(families[family]))
        return max([*reusable, required], key=lambda learner: learner.n_estimators)

    largest_learners = {family: get_largest_learner(family) for family in families}
    folds.fit_together(largest_learners.values())
    models = {
        (family, fold): folds.fit_without(fold, largest_learners[family])
        for fold in folds.numbers
        for family in families
    }

    def score_fold(
        task: tuple[BoostedTrees, int],
    ) -> dict[tuple[BoostedTrees, int, bool], float]:
        family, fold = task
        full_model = models[task]
        scored_df = folds.examples.selectExpr(
            LABEL, "features", f"fold = {fold} AS held_out"
        )
        if not folds.judge_training:
            scored_df = scored_df.filter("held_out")
        for n_trees in families[family]:
            scored_df = (
                full_model.first_trees(n_trees)
                .score(scored_df)
                .selectExpr("*", f"{PREDICTED_CLASS_EXPR} AS after_{n_trees}")
            )
        sum_exprs = {
            str(n_trees): f"after_{n_trees} + {LABEL}" for n_trees in families[family]
        }
        results = compute_column_statistics(
            scored_df, sum_exprs, {"f1": _F1_OF_SUMS}, by=["held_out"]
        ).collect()
        return {
            (replace(family, n_estimators=int(n_trees)), fold, held_out): f1
            for held_out, n_trees, f1 in results
        }

    lazy_models = {
        task: model
        for task, model in models.items()
        if isinstance(model, LazyBoostedModel)
    }
    scores = _evaluate_in_one_scan(folds, lazy_models, families) if lazy_models else {}
    for result in concurrent_map(
        folds.examples.sparkSession,
        score_fold,
        [task for task in models if task not in lazy_models],
    ):
        scores.update(result)

    def get_fold_scores(candidate: BoostedTrees, held_out: bool) -> list[float]:
        scored_folds = folds.numbers if held_out or folds.judge_training else ()
        return [scores.get((candidate, fold, held_out), 0.0) for fold in scored_folds]

    return [
        Trial(
            candidate,
            get_fold_scores(candidate, True),
            get_fold_scores(candidate, False),
        )
        for candidate in candidates
    ]


def sample_candidates(
    space: SearchSpace, count: int, seed: int = 0
) -> list[BoostedTrees]:
    """Sample distinct candidates by family so that each parameter's values appear about equally often."""
    return _sample_diverse_candidates(_group_candidates(space), space, count, seed)


def expected_improvement(
    completed_trials: Sequence[Trial],
    candidates: Sequence[BoostedTrees],
    space: SearchSpace,
) -> np.ndarray:
    """Compute each candidate's expected improvement over the best trial using a Gaussian process.

    A few trials are not enough to estimate parameter relevance, so the result is averaged over all
    relevance combinations, weighted by marginal likelihood (Snoek, Larochelle and Adams, 2012).
    """

    def encode_params(learners: Sequence[BoostedTrees]) -> np.ndarray:
        indices = [
            [values.index(getattr(learner, name)) for name, values in space.items()]
            for learner in learners
        ]
        return np.array(indices) / [
            max(len(values) - 1, 1) for values in space.values()
        ]

    observed = encode_params([trial.learner for trial in completed_trials])
    observed_sq_diffs, candidate_sq_diffs = (
        (observed[:, None] - other[None]) ** 2
        for other in (observed, encode_params(candidates))
    )
    scores = np.array([trial.mean_f1 for trial in completed_trials])
    scores = (scores - scores.mean()) / (scores.std() or 1.0)
    normal = NormalDist()
    log_likelihoods = []
    improvements = []
    for relevance in itertools.product(_RELEVANCES, repeat=len(space)):
        # Avoid ``solve``: in some OpenBLAS builds it deadlocks once the process has forked, as it does for Spark.
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.exp(-observed_sq_diffs @ relevance)
            + _NOISE * np.eye(len(completed_trials))
        )
        whitening = (eigenvectors / np.sqrt(eigenvalues)).T
        whitened_scores = whitening @ scores
        whitened_cross_cov = whitening @ np.exp(-candidate_sq_diffs @ relevance)
        posterior_std = np.sqrt(
            np.maximum(1 - (whitened_cross_cov**2).sum(axis=0), 1e-12)
        )
        z_scores = (whitened_scores @ whitened_cross_cov - scores.max()) / posterior_std
        improvements.append(
            posterior_std
            * [z * normal.cdf(z) + normal.pdf(z) for z in z_scores.tolist()]
        )
        log_likelihoods.append(
            -(whitened_scores @ whitened_scores + np.log(eigenvalues).sum()) / 2
        )
    return np.average(
        improvements, axis=0, weights=np.exp(log_likelihoods - np.max(log_likelihoods))
    )


def build_trials_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Build a table with one row per trial, numbered from 1, with the best trial flagged."""
    param_types = {
        "learning_rate": "double",
        "n_estimators": "int",
        "max_depth": "int",
        "max_bin": "int",
        "colsample": "double",
        "subsample": "double",
    }
    best_trial = select_best_trial(trials)
    rows = (
        (
            number,
            *(getattr(trial.learner, name) for name in param_types),
            trial.fold_f1,
            trial.mean_f1,
            trial is best_trial,
        )
        for number, trial in enumerate(trials, start=1)
    )
    schema = {
        "trial": "int",
        **param_types,
        "fold_f1": "array<double>",
        "mean_f1": "double",
        "is_best": "boolean",
    }
    return create_inline_table(spark, rows, schema)


def build_challenger_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Build a table of training and validation F1 for the default model (candidate 0) and its challengers."""
    best_trial = select_best_trial(trials)

    def build_row(number: int, trial: Trial) -> tuple:
        scores = trial.fold_f1, fmean(trial.training_f1), trial.mean_f1
        return (
            number,
            trial.chosen_by,
            json.dumps(asdict(trial.learner)),
            *scores,
            trial is best_trial,
        )

    score_types = {
        "fold_f1": "array<double>",
        "train_f1": "double",
        "valid_f1": "double",
    }
    schema = {
        "candidate": "int",
        "chosen_by": "string",
        "settings": "string",
        **score_types,
        "kept": "boolean",
    }
    return create_inline_table(
        spark, itertools.starmap(build_row, enumerate(trials)), schema
    )


def _evaluate_in_one_scan(
    folds: Folds,
    lazy_models: Mapping[tuple[BoostedTrees, int], LazyBoostedModel],
    tree_counts: Mapping[BoostedTrees, set[int]],
) -> dict[tuple[BoostedTrees, int, bool], float]:
    """Return F1 keyed by (candidate, fold, held_out). Each tree is applied once across all tree counts."""
    models = [
        (fold, model.fit.steps_by_value(), tree_counts[family])
        for (family, fold), model in lazy_models.items()
    ]
    examples_df = folds.examples.selectExpr(
        "cast(features AS array<double>) AS features", "fold", f"{LABEL} = 1 AS churned"
    )
    counts_df = examples_df.mapInArrow(
        partial(tallied, models=models, everywhere=folds.judge_training),
        to_ddl(TALLIES),
    )
    metrics = {"f1": ratio_or_zero("2 * sum(hits)", "sum(flagged + churners)")}
    tasks, scores = list(lazy_models), {}
    for model_index, n_trees, held_out, f1 in aggregate(
        counts_df, ["model", "length", "held_out"], metrics
    ).collect():
        family, fold = tasks[model_index]
        scores[replace(family, n_estimators=n_trees), fold, held_out] = f1
    return scores


def _group_candidates(space: SearchSpace) -> list[list[BoostedTrees]]:
    family_space = {
        name: values for name, values in space.items() if name != "n_estimators"
    }
    return [
        [
            BoostedTrees(n_estimators=n_trees, **dict(zip(family_space, values)))
            for n_trees in space["n_estimators"]
        ]
        for values in itertools.product(*family_space.values())
    ]


def _sample_diverse_candidates(
    groups: list[list[BoostedTrees]], space: SearchSpace, count: int, seed: int
) -> list[BoostedTrees]:
    """Greedily select the groups whose parameters overlap least with earlier selections, breaking ties randomly."""
    random.Random(seed).shuffle(groups)
    selected: list[BoostedTrees] = []
    while len(selected) < count:
        least_similar = min(
            groups,
            key=lambda group: sum(
                _count_shared_params(group[0], other, space) ** 2 for other in selected
            ),
        )
        groups.remove(least_similar)
        selected.extend(least_similar)
    return selected[:count]


def _count_shared_params(
    candidate: BoostedTrees, other: BoostedTrees, space: SearchSpace
) -> int:
    return sum(getattr(candidate, name) == getattr(other, name) for name in space)
