"""Feature preprocessing that turns member summaries into model inputs and can be saved and reapplied."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame

from stayline.functions.dates import calendar_parts
from stayline.functions.sql import literal, alias_expressions, quote
from stayline.operators.calendar import parse_dates
from stayline.operators.correlation import find_redundant_columns
from stayline.operators.encoding import fit_categories, build_indicator_exprs
from stayline.operators.frames import require_columns
from stayline.operators.scaling import ScalerStats, fit_scaler_stats
from stayline.runtime import run_concurrently
from stayline.schemas import (
    MODEL_FEATURES,
    SUMMARY_DATE_COLUMNS,
    SUMMARY_NUMERIC_COLUMNS,
)
from stayline.sources.store import Store

DOCUMENT_NAME = "preparation"

# A feature is redundant when its absolute correlation with an earlier feature exceeds the limit.
DEFAULT_CORRELATION_LIMIT = 0.90
LENIENT_CORRELATION_LIMIT = 0.95


@dataclass(frozen=True)
class FeatureSpec:
    """Configuration of the input columns and how they are transformed into features.

    ``numbers`` are standardised. Each of ``dates`` expands into four calendar parts and each of ``categories``
    into indicator columns; these derived features are standardised only if ``scale_derived`` is set. Setting
    ``correlation_limit`` drops numeric features highly correlated with an earlier one, and ``filter_derived``
    extends this to derived features. Every category adds a model column, so more than ``max_categories``
    are rejected.
    """

    numbers: Sequence[str]
    dates: Sequence[str] = ()
    categories: Sequence[str] = ()
    scale_derived: bool = False
    correlation_limit: float | None = None
    filter_derived: bool = False
    scaling: str = "standard"
    max_categories: int = 100_000

    def __post_init__(self):
        if self.scaling != "standard":
            raise ValueError(
                f"unknown scaling method {self.scaling!r}; only 'standard' is offered"
            )

    def fit(self, df: DataFrame) -> "Preparation":
        """Learn categories, scaler statistics and redundant features. ``df`` is scanned up to three times."""
        categories = fit_categories(df, self.categories, self.max_categories)
        preparation = Preparation(list(self.numbers), list(self.dates), categories)
        features_df = preparation.transform(df)
        scaler_stats, dropped_columns = run_concurrently(
            df.sparkSession,
            lambda: fit_scaler_stats(features_df, features_df.columns),
            lambda: self._redundant(features_df),
        )
        scaled_columns = (
            features_df.columns if self.scale_derived else preparation.numbers
        )
        return replace(
            preparation,
            scales=scaler_stats,
            scaled=scaled_columns,
            dropped=dropped_columns,
        )

    def _redundant(self, features_df: DataFrame) -> list[str]:
        if self.correlation_limit is None:
            return []
        candidates = features_df.columns if self.filter_derived else self.numbers
        return find_redundant_columns(features_df, candidates, self.correlation_limit)


@dataclass(frozen=True)
class Preparation:
    """A fitted preprocessor. Applying it is a pure projection, so it supports batch and streaming DataFrames."""

    numbers: list[str]
    dates: list[str]
    categories: dict[str, list[str]]
    scales: dict[str, ScalerStats] = field(default_factory=dict)
    scaled: list[str] = field(default_factory=list)
    dropped: list[str] = field(default_factory=list)

    @property
    def inputs(self) -> list[str]:
        """The required input columns."""
        return [
            name
            for name in (*self.numbers, *self.dates, *self.categories)
            if name not in self.dropped
        ]

    @property
    def features(self) -> list[str]:
        return list(self._expressions())

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select the ``keep`` columns followed by one column per feature. Missing values stay null."""
        return self._checked(df).selectExpr(
            *map(quote, keep), *alias_expressions(self._expressions())
        )

    def assemble(self, transformed_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the ``keep`` columns and assemble the transformed feature columns into a ``features`` array."""
        array_expr = self._packed({name: quote(name) for name in self.features})
        return transformed_df.selectExpr(*map(quote, keep), f"{array_expr} AS features")

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` array to an untransformed DataFrame, leaving its existing columns unchanged."""
        validated_df = self._checked(df.selectExpr("*", "struct(*) AS _row"))
        return validated_df.selectExpr(
            "_row.*", f"{self._packed(self._expressions())} AS features"
        )

    def describe(self) -> list[tuple[str, float | None, float | None]]:
        """Return the name, mean and standard deviation of each feature."""
        return [(name, *self.scales[name]) for name in self.features]

    def save(self, store: Store) -> None:
        store.write_document(DOCUMENT_NAME, asdict(self))

    @classmethod
    def load(cls, store: Store) -> "Preparation":
        document = store.read_document(DOCUMENT_NAME)
        return cls(
            **{
                **document,
                "scales": {
                    name: ScalerStats(*stats)
                    for name, stats in document["scales"].items()
                },
            }
        )

    def _checked(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.inputs)
        return parse_dates(df, self.dates) if self.dates else df

    def _expressions(self) -> dict[str, str]:
        exprs = {name: quote(name) for name in self.numbers}
        for name in self.dates:
            exprs.update(calendar_parts(quote(name), name))
        for name, categories in self.categories.items():
            exprs.update(build_indicator_exprs(name, categories))
        return {
            name: self.scales[name].standardise(expr) if name in self.scaled else expr
            for name, expr in exprs.items()
            if name not in self.dropped
        }

    def _packed(self, feature_exprs: dict[str, str]) -> str:
        """Build the feature array expression, imputing nulls with training means because Spark ML rejects them."""
        means = {
            name: 0.0 if name in self.scaled else self.scales[name].mean or 0.0
            for name in feature_exprs
        }
        imputed_exprs = (
            f"coalesce(double({expr}), {literal(means[name])})"
            for name, expr in feature_exprs.items()
        )
        return f"array({', '.join(imputed_exprs)})"


# Feature specs for the weekly training jobs, without and with calendar features.
STANDARD_SPEC = FeatureSpec(MODEL_FEATURES)
CALENDAR_SPEC = FeatureSpec(MODEL_FEATURES, SUMMARY_DATE_COLUMNS)

# For training directly on member summaries: uses all non-redundant numeric columns and scales every feature.
SUMMARY_SPEC = FeatureSpec(
    SUMMARY_NUMERIC_COLUMNS,
    SUMMARY_DATE_COLUMNS,
    scale_derived=True,
    correlation_limit=DEFAULT_CORRELATION_LIMIT,
)
