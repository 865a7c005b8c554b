"""Shared job infrastructure: stores, process flags that enable each stage, and notifications."""

import datetime as dt
import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from stayline.models.registry import ModelRegistry
from stayline.sources.store import Store
from stayline.sources.tables import create_inline_table

log = logging.getLogger(__name__)

DATA_FLAGS = (
    "load_data",
    "process_transactions",
    "process_members",
    "process_userlogs",
    "merge_data",
    "data_preparation",
)
FLAGS = (*DATA_FLAGS, "model_training_plain", "model_training_tuned", "prediction")

FLAGS_TABLE = "process_flags"
NOTICES_TABLE = "notices"
_NOTICE_SCHEMA = {
    "time": "timestamp_ntz",
    "job": "string",
    "severity": "string",
    "message": "string",
}


class Warehouse:
    """The feature store, the control store and the model registry under ``location``, created if absent.

    ``actions`` records each table's outcome in this run: built, kept or skipped.
    """

    def __init__(self, spark: SparkSession, location: str, rebuild: bool = False):
        self.spark = spark
        self.location = location
        self.features = Store(spark, f"{location}/features")
        self.control = Store(spark, f"{location}/control")
        self.models = ModelRegistry(spark, f"{location}/models")
        self.actions: dict[str, str] = {}
        self._rebuild = rebuild
        self._raised: frozenset[str] | None = None

    def enter_period(self, period: str) -> None:
        """Switch to the feature store for ``period``, which is separate from the historical tables."""
        self.features = Store(self.spark, f"{self.location}/periods/{period}")
        log.info("the period's tables are in %s", self.features.location)

    def set_flags(self, enabled_flags: Iterable[str]) -> None:
        """Overwrite the flags table, setting ``enabled_flags`` to 1 and all others to 0."""
        enabled_flags = frozenset(enabled_flags)
        if unknown_flags := enabled_flags.difference(FLAGS):
            raise ValueError(f"unknown process flags {sorted(unknown_flags)}")
        row = [int(flag in enabled_flags) for flag in FLAGS]
        self.control.write(
            FLAGS_TABLE,
            create_inline_table(self.spark, [row], dict.fromkeys(FLAGS, "int")),
        )
        self._raised = enabled_flags

    def is_raised(self, flag: str) -> bool:
        if self._raised is None:
            [row] = self.control.read(FLAGS_TABLE).collect()
            self._raised = frozenset(name for name in FLAGS if row[name] == 1)
        return flag in self._raised

    def stage(self, flag: str, table: str, build: Callable[[], object]) -> None:
        """Call ``build`` to write a table if its flag is enabled. A completed table is reused unless rebuilding."""
        if not self.is_raised(flag):
            action = "skipped"
        elif self.features.exists(table) and not self._rebuild:
            action = "kept"
        else:
            build()
            action = "built"
        self.actions[table] = action
        log.info("%s: %s", table, action)

    def notify(self, job: str, message: str, severity: str = "info") -> None:
        """Log a notification and append it to the notices table for downstream delivery."""
        log.info("%s: %s", job, message)
        notice = (dt.datetime.now(dt.UTC), job, severity, message)
        self.control.append(
            NOTICES_TABLE, create_inline_table(self.spark, [notice], _NOTICE_SCHEMA)
        )

    @contextmanager
    def reporting(self, job: str) -> Iterator[None]:
        """Record a notification on exit, reporting job completion or the failure reason."""
        try:
            yield
        except Exception as error:
            first_line, _, _ = str(error).partition("\n")
            self.notify(job, f"failed: {first_line}", "error")
            raise
        built_tables = [
            table for table, action in self.actions.items() if action == "built"
        ]
        self.notify(
            job, f"completed; built {', '.join(sorted(built_tables)) or 'no table'}"
        )
