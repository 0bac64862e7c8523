"""Materialize intermediate results so that they survive executor loss.

All data is written under the shared directory configured by ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 6
OBSERVATION_WAIT_SECONDS = 5

# Cleanup callbacks to run when this thread's innermost `store_with_cleanup` call exits.
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(
            spark.conf.get(CHECKPOINT_DIR, None)
            or create_local_temp_folder(context.master)
        )
    return context.getCheckpointDir()


def create_local_temp_folder(master: str) -> str:
    """Create a temporary directory for a local-mode session; it is deleted when Python exits."""
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
        )
    folder = tempfile.mkdtemp(prefix="quayside-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint a small result to compute it once and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def store_with_metrics(
    df: DataFrame,
    *aggregates: Column,
    store: Callable[[DataFrame], DataFrame] = checkpointed,
) -> tuple[DataFrame, list]:
    """Return `store(df)` and the values of `aggregates`, collected as observed metrics in the same pass."""
    observation = Observation()
    names = [f"value{index}" for index in range(len(aggregates))]
    stored = store(
        df.observe(
            observation,
            *[aggregate.alias(name) for aggregate, name in zip(aggregates, names)],
        )
    )
    # Metrics arrive in a listener event, which a busy cluster may drop. `get` would then block forever.
    deadline = time.monotonic() + OBSERVATION_WAIT_SECONDS
    while not observation._jo.future().isCompleted():
        if time.monotonic() > deadline:
            return stored, list(stored.agg(*aggregates).first())
        time.sleep(0.001)
    metrics = observation.get
    return stored, [metrics[name] for name in names]


def store_with_count(
    df: DataFrame, store: Callable[[DataFrame], DataFrame] = checkpointed
) -> tuple[DataFrame, int]:
    """Return `store(df)` and its row count."""
    stored, [n_rows] = store_with_metrics(df, F.count("*"), store=store)
    return stored, n_rows


def staged(df: DataFrame) -> DataFrame:
    """Materialize a large result as Parquet so that later reads benefit from column pruning."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, "staged")
    df.write.parquet(folder)
    if (cleanup := _cleanup_stack.get()) is not None:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        cleanup.callback(
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete,
            hadoop_path,
            True,
        )
    return spark.read.schema(df.schema).parquet(folder)


def store_with_cleanup(
    build: Callable[[], DataFrame], store: Callable[[DataFrame], DataFrame] = staged
) -> DataFrame:
    """Return `store(build())` and delete the tables that `build` created with `staged`, even if either call fails.

    The result of `store` must not depend on those tables. Tables staged earlier or by other threads are retained.
    """
    with ExitStack() as cleanup:
        token = _cleanup_stack.set(cleanup)
        try:
            result = build()
        finally:
            _cleanup_stack.reset(token)
        return store(result)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the actions inside the block. Lost partitions are recomputed from their lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
