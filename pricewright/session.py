"""Spark session setup and runtime helpers."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from pricewright.sources import files
from pricewright.sources.scratch import scratch_folder

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
DEFAULT_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries and tasks; these options reduce the overhead of each.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Unix domain sockets to Python workers are faster than TCP, but cluster paths can exceed the socket path limit.
LOCAL_OPTIONS = {"spark.python.unix.domain.socket.enabled": "true"}

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_package_lock = Lock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("pricewright")
    if master:
        builder = builder.master(master).config(
            map=LOCAL_OPTIONS if master.startswith("local") else {}
        )
    return builder.config(map={**DEFAULT_OPTIONS, **(options or {})}).getOrCreate()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark SQL options, restoring the previous values on exit."""
    previous_options = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot coalesce, capped at the core count in local mode."""
    n_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    sc = spark.sparkContext
    return (
        min(n_partitions, sc.defaultParallelism)
        if sc.master.startswith("local")
        else n_partitions
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, whether or not it is installed there."""
    with _ship_package_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, module in _modules(resources.files(__package__), __package__):
                archive.writestr(name, module.read_bytes())
        path = f"{scratch_folder(spark, 'package')}/{__package__}-modules.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _contexts_with_package.add(spark.sparkContext)


def _modules(folder: Traversable, prefix: str) -> Iterator[tuple[str, Traversable]]:
    for item in folder.iterdir():
        if item.is_dir():
            yield from _modules(item, f"{prefix}/{item.name}")
        elif item.name.endswith(".py"):
            yield f"{prefix}/{item.name}", item
