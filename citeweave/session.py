"""Spark session setup and concurrent execution of independent steps."""

import io
import zipfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from citeweave.sources.storage import write_scratch_file

MAX_CONCURRENT_STEPS = 4

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs run the same few stages many times. Cache their generated code, and minimize
    # the overhead of plan descriptions and debug information.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The streams accept arbitrarily late rows, so their state must not be limited by the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def build_session(
    app_name: str = "citeweave", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Results do not depend on these settings, so any session works."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF | dict(extra_conf or {}))
        .getOrCreate()
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so Python tasks can import it without installation."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(write_scratch_file(spark, buffer.getvalue(), ".zip"))
    _contexts_with_package.add(spark.sparkContext)


def run_concurrently(
    spark: SparkSession,
    *steps: Callable[[], object],
    at_once: int = MAX_CONCURRENT_STEPS
) -> list:
    """Run independent steps in a thread pool and return their results in submission order.

    A single step leaves most executors idle between its stages and during model fitting.
    """
    with ThreadPoolExecutor(at_once) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [pool.submit(copy_context().run, wrap_target(step)) for step in steps]
        return [future.result() for future in futures]
