"""A versioned model registry with an append-only log of training runs."""

import datetime as dt
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from stayline.models.learners import Classifier
from stayline.models.preparation import Preparation
from stayline.sources.files import HadoopFileSystem
from stayline.sources.store import Store
from stayline.sources.tables import create_inline_table

log = logging.getLogger(__name__)

RUN_LOG = "model_runs"
RUN_LOG_SCHEMA = {
    "run_id": "string",
    "run_name": "string",
    "started_at": "timestamp_ntz",
    "status": "string",
    "model_version": "int",
    "model_location": "string",
    "kind": "string",
    "name": "string",
    "value": "double",
}


@dataclass(frozen=True)
class ChurnModel:
    """A registered boosted-tree model and the preprocessing it was trained with."""

    version: int
    location: str
    preparation: Preparation
    classifier: Classifier

    def score(self, summaries_df: DataFrame) -> DataFrame:
        """Add ``prob_churn`` to a batch or streaming DataFrame of untransformed member summaries."""
        return self.classifier.score(self.preparation.with_features(summaries_df)).drop(
            "features"
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Read the nodes of all trees from the saved model. ``feature`` is -1 for leaf nodes."""
        return spark.read.parquet(f"{self.location}/trees/data").selectExpr(
            "treeID AS tree",
            "nodeData.id AS node",
            "nodeData.split.featureIndex AS feature",
            "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
            "nodeData.leftChild AS lower",
            "nodeData.rightChild AS upper",
            "nodeData.rawCount AS training_rows",
            "nodeData.prediction AS output",
        )


@dataclass
class Run:
    """An active training run. The caller populates its results and can write related reports to ``tables``."""

    run_id: str
    name: str
    started_at: dt.datetime
    tables: Store
    params: dict[str, float] = field(default_factory=dict)
    metrics: dict[str, float] = field(default_factory=dict)
    fitted: tuple[Preparation, Classifier] | None = None
    model: ChurnModel | None = None


class ModelRegistry:
    """A registry of the model versions and training runs stored under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._store = Store(spark, location)
        self._files = HadoopFileSystem(spark, location)
        self._versions = f"{self._store.location}/versions"

    @contextmanager
    def run(self, name: str) -> Iterator[Run]:
        """Start a run and log it as finished or failed when the context exits.

        The ``fitted`` model is registered only if the context exits without error, and is then set as ``run.model``.
        """
        run_id = uuid.uuid4().hex
        run = Run(run_id, name, dt.datetime.now(dt.UTC), self._run_store(run_id))
        try:
            yield run
            if run.fitted:
                run.model = self._register(run)
        except BaseException:
            self._log(run, "failed")
            raise
        self._log(run, "finished")

    def runs(self) -> DataFrame:
        """Return the run log, with one row per parameter or metric of each run."""
        if not self._store.exists(RUN_LOG):
            return create_inline_table(self.spark, [], RUN_LOG_SCHEMA)
        return self._store.read(RUN_LOG)

    def versions(self) -> list[int]:
        return sorted(
            int(path.rpartition("/")[2])
            for path in self._files.glob(f"{self._versions}/[0-9]*")
        )

    def load(self, version: int | None = None) -> ChurnModel:
        """Load a registered model, defaulting to the latest version."""
        versions = self.versions()
        if version is None:
            version = max(versions, default=1)
        if version not in versions:
            raise LookupError(f"no model version {version} in {self._store.location}")
        run_store = self._run_store(
            self._files.read_text(f"{self._versions}/{version}")
        )
        classifier = Classifier(
            GBTClassificationModel.load(f"{run_store.location}/trees")
        )
        return ChurnModel(
            version, run_store.location, Preparation.load(run_store), classifier
        )

    def _run_store(self, run_id: str) -> Store:
        return Store(self.spark, f"{self._store.location}/runs/{run_id}")

    def _register(self, run: Run) -> ChurnModel:
        """Save the model first, then reserve a version by creating a version file that must not already exist."""
        preparation, classifier = run.fitted
        preparation.save(run.tables)
        classifier.model.save(f"{run.tables.location}/trees")
        version = max(self.versions(), default=0) + 1
        self._files.create_text(f"{self._versions}/{version}", run.run_id)
        log.info("run %s registered model version %d", run.name, version)
        return ChurnModel(version, run.tables.location, preparation, classifier)

    def _log(self, run: Run, status: str) -> None:
        model_info = (
            (run.model.version, run.model.location) if run.model else (None, None)
        )
        entries = [
            (kind, name, None if value is None else float(value))
            for kind, values in (("param", run.params), ("metric", run.metrics))
            for name, value in values.items()
        ] or [(None, None, None)]
        rows = [
            (run.run_id, run.name, run.started_at, status, *model_info, *entry)
            for entry in entries
        ]
        self._store.append(
            RUN_LOG, create_inline_table(self.spark, rows, RUN_LOG_SCHEMA), run.run_id
        )
