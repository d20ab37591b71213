"""Intermediate tables for multi-step jobs, cleaned up together when the job ends."""

import itertools
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from pricewright.session import session_options
from pricewright.sources.scratch import scratch_folder

# A step's shuffle files are not needed once its table is written, so Spark can delete them immediately.
SHUFFLE_CLEANUP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace:
    """Context manager for a dedicated temporary folder under the shared checkpoint folder.

    Materialized tables have no upstream lineage and survive executor loss.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._purpose = purpose
        self._folder = scratch_folder(spark, purpose)
        self._numbers = itertools.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a table that is deleted when the context exits."""
        return self._write(df, f"{self._folder}/{next(self._numbers)}")

    def store_partitioned(self, df: DataFrame, partition_column: str) -> DataFrame:
        """Materialize ``df`` partitioned by ``partition_column`` to enable partition pruning."""
        path = f"{self._folder}/{next(self._numbers)}"
        df.write.partitionBy(partition_column).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a table that remains available after the context exits."""
        return self._write(df, scratch_folder(self._spark, f"{self._purpose}-result"))

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        with session_options(self._spark, SHUFFLE_CLEANUP_OPTIONS):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
