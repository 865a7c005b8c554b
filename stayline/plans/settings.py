"""Source locations and job configuration."""

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from stayline import schemas
from stayline.features.new_period import DEFAULT_EXPIRY_LIMIT, DEFAULT_WINDOW
from stayline.models.learners import BoostedTrees
from stayline.models.preparation import STANDARD_SPEC, FeatureSpec
from stayline.models.search import Search
from stayline.operators.calendar import DateWindow
from stayline.sources.csv_files import list_source_files, find_source, read_csv
from stayline.sources.files import fingerprint

LOAD_MODES = ("history", "append", "new")

# Older extracts use a different name for this source.
_SOURCE_ALIASES = {"user_logs": ("userlogs",)}


@dataclass(frozen=True)
class Sources:
    """Input folders for the four historical CSV sources and their four new-period (``_new``) counterparts."""

    history: str | None = None
    new_period: str | None = None
    multiline: bool = False

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_csv(
            spark,
            self._path(spark, name),
            schemas.TABLES[name],
            multiline=self.multiline,
        )

    def fingerprint(self, spark: SparkSession, names: Iterable[str]) -> str:
        """Return a fingerprint of the named sources based on each file's path, size and modification time."""
        return fingerprint(
            file
            for name in names
            for file in list_source_files(spark, self._path(spark, name))
        )

    def _path(self, spark: SparkSession, name: str) -> str:
        folder = self.new_period if name in schemas.NEW_PERIOD_TABLES else self.history
        if folder is None:
            raise ValueError(f"no folder was given for the source {name}")
        return find_source(spark, folder, name, *_SOURCE_ALIASES.get(name, ()))


@dataclass(frozen=True)
class Settings:
    """Configuration shared by the weekly jobs.

    ``mode`` selects what to load: history only, history plus the accepted new-period rows, or the new
    period only. ``narrow`` downcasts raw integers to the smallest types that fit, at the cost of a second
    scan. ``rebuild`` overwrites tables even if they are already complete. ``strict_dates`` fails on invalid
    dates instead of parsing them as null. ``training_partitions`` sets the training data's partition count,
    derived from the row count by default. Like a seed, it affects the model, and is logged with the run.
    """

    mode: str = "history"
    window: DateWindow = DEFAULT_WINDOW
    expiry_limit: dt.date = DEFAULT_EXPIRY_LIMIT
    recipe: FeatureSpec = STANDARD_SPEC
    learner: BoostedTrees = BoostedTrees()
    search: Search = field(default_factory=Search)
    narrow: bool = False
    rebuild: bool = False
    strict_dates: bool = False
    training_partitions: int | None = None

    def __post_init__(self):
        if self.mode not in LOAD_MODES:
            raise ValueError(
                f"unknown load mode {self.mode!r}; use one of {', '.join(LOAD_MODES)}"
            )
