"""Spark session setup, scratch space on shared storage, and concurrent job execution."""

import atexit
import gc
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from qavault.errors import VaultError
from qavault.sources.files import HadoopFiles, escape_glob

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Applied to sessions this library creates, and recommended for others. Results are unaffected.
SESSION_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With over 2,000 shuffle partitions Spark records only average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Hash keys are slow to sort, so prefer a shuffled hash join when partitions are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Each sort, window and aggregate in a task allocates a full page, up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
    # The JVM does not JIT-compile methods above this bytecode size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load or a report run generates several hundred classes, and iterative jobs reuse theirs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording each expression's call site takes several JVM round trips.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PARALLEL_JOBS = 8


def build_session(app_name: str = "qavault") -> SparkSession:
    """Return the active session or create one. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss.

    This is the session's ``spark.checkpoint.dir``. It may be unset only in local mode, which
    falls back to a temporary directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise VaultError(f"set {CHECKPOINT_SETTING} to a folder on shared storage")
        temp_dir = tempfile.TemporaryDirectory(
            prefix="qavault-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new path in the shared directory, for data that backs a returned DataFrame."""
    return HadoopFiles(spark).new_folder(get_shared_folder(spark), f"{purpose}-").path


@contextmanager
def temporary_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new path in the shared directory and delete it on exit."""
    temp_dir = HadoopFiles(spark).new_folder(get_shared_folder(spark), f"{purpose}-")
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint in the shared directory, preserving order."""
    shared_dir = get_shared_folder(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def materialize(df: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back, truncating its lineage.

    Like a checkpoint, the copy survives executor loss. It also supports column pruning and gives
    the optimizer accurate size statistics. It is written to a new directory under ``parent_dir``
    (a :func:`temporary_path`), or under the shared directory by default.
    """
    spark = df.sparkSession
    path = f"{parent_dir or get_shared_folder(spark)}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of unused shuffle files before the next large shuffle.

    Spark deletes them only after a garbage collection, which it otherwise runs every 30 minutes.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(size_bytes) <= sql_conf.autoBroadcastJoinThreshold()


class JobPool(ThreadPoolExecutor):
    """Thread pool for independent Spark jobs, so that straggler tasks do not leave cores idle.

    Jobs inherit the caller's job group and tags, so they can be cancelled with the caller's jobs.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(_PARALLEL_JOBS, "qavault")
        self._spark = spark

    def submit(
        self, job: Callable[..., Result], /, *args: Any, **kwargs: Any
    ) -> Future[Result]:
        return super().submit(
            inheritable_thread_target(self._spark)(job), *args, **kwargs
        )

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        """Wait for running jobs, cancelling pending ones if the block raised an exception."""
        self.shutdown(cancel_futures=exc_value is not None)


def parallel_map(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` to each item concurrently. Errors propagate after running jobs finish."""
    with JobPool(spark) as pool:
        return list(pool.map(job, items))


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run ``jobs`` concurrently using :func:`parallel_map`."""
    return parallel_map(spark, lambda job: job(), jobs)
