"""Intermediate data, kept in the shared folder that ``spark.checkpoint.dir`` names.

Data in that folder outlives any executor, so a lost machine does not take it along. An application
keeps its tables in a subfolder that it makes for itself, and removes only that when it exits.
"""

import atexit
import functools
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from pricewright.sources.files import create_temporary_folder

CHECKPOINT_OPTION = "spark.checkpoint.dir"

_app_subfolders: dict[str, str] = {}


@functools.cache
def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="pricewright-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_OPTION, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_OPTION} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or _get_local_temp_folder())
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder that is cleaned up when the application exits."""
    checkpoint_dir = checkpoint_folder(spark)
    if checkpoint_dir not in _app_subfolders:
        _app_subfolders[checkpoint_dir] = create_temporary_folder(spark, checkpoint_dir)
    return f"{_app_subfolders[checkpoint_dir]}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Use for aggregates reused by several branches."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialized(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to Parquet. Use for large tables when later passes read only a subset."""
    path = scratch_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
