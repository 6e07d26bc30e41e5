"""Spark session helpers: default configuration, the shared checkpoint directory and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_STEPS = 4

Result = TypeVar("Result")


def session_builder(app_name: str = "tieout") -> SparkSession.Builder:
    """Return a session builder tuned for tieout jobs. Master and resources are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
        # Comparisons generate expressions for every column; recording a call site for each triples planning time.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Iterative plans reuse the same generated code in every pass, and it exceeds the default codegen cache size.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors and survive executor loss.

    On a cluster, set it with `spark.checkpoint.dir`. Only local mode falls back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tieout-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent `steps` concurrently so small Spark jobs don't leave executors idle. Return results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
