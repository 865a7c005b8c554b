"""Spark session setup, the shared working directory, and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 10


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        # The JVM does not JIT-compile methods above this size, so whole-stage codegen would be slower.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("stayline").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only local sessions may omit the setting; they fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="stayline-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def concurrent_map(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``action`` to each item in a thread pool so that the Spark jobs run concurrently.

    All calls finish before the first failure is raised, so no write is left running.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run independent actions concurrently and return their results in order."""
    return concurrent_map(spark, lambda action: action(), actions)
