"""Read Parquet input tables from a data folder and write job reports as Parquet."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pricewright.session import run_concurrently


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.parquet(table_path(data_dir, name))


def file_stream_options(files_per_batch: int) -> dict[str, int | str]:
    """Return file source options. Spark's default would skip files a week older than the newest."""
    return {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or names. Arrow embeds it in the plan, avoiding Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, overwriting existing output, and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write independent tables concurrently, each to ``<folder>/<name>``."""
    run_concurrently(
        spark,
        *(partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()),
    )


def write_partitioned(df: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Write ``df`` partitioned by ``partition_column`` and return the written table.

    The rebalance hint writes a small partition to one file and splits a skewed one across tasks.
    """
    writer = df.hint("rebalance", partition_column).write.partitionBy(partition_column)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def n_partitions(df: DataFrame) -> int:
    """Return the partition count of a scan or checkpoint without triggering a Spark job."""
    return df.rdd.getNumPartitions()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive work. A large scan is unchanged.

    Rows are hash-partitioned by the first column, which should be the table's key.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * n_partitions(df) > parallelism:
        return df
    return df.repartition(parallelism, df.columns[0])
