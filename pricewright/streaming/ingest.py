"""Streaming ingestion of CSV deliveries from a landing folder."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from pricewright.plans.ingest import restore_deliveries
from pricewright.plans.offers import OFFER_CSV
from pricewright.sources import files
from pricewright.sources.deliveries import parse_lines, scan_lines, stream_lines
from pricewright.sources.scratch import scratch_folder
from pricewright.sources.tables import create_small_table, write_tables
from pricewright.streaming.runner import REPLAY_BATCHES, read_appended, start_stream

FILES_PER_BATCH = 1000
_REPORT_SCHEMA = (
    "file_id long, n_accepted long, n_rejected long, n_priced long, price_sum double"
)


def start_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest each new file exactly once into the ``records``, ``quarantine`` and ``headers`` tables.

    ``headers`` lists files that are missing a required column. Files must be complete on arrival.
    """
    work_dir = scratch_folder(spark, "batch")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries = parse_lines(batch_df, OFFER_CSV, work_dir)
        outputs = {
            f"records/batch_id={batch_id}": deliveries.records,
            f"quarantine/batch_id={batch_id}": deliveries.rejects,
            f"headers/batch_id={batch_id}": deliveries.faulty_headers,
        }
        write_tables(batch_df.sparkSession, output_dir, outputs)

    lines_df = stream_lines(spark, input_dir, OFFER_CSV, files_per_batch)
    return start_stream(lines_df, write_batch, output_dir, interval=interval)


def ingest_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Summarize ``start_ingest`` output per file: accepted, rejected and priced counts, and total price."""
    if not files.exists(spark, f"{output_dir}/records"):
        return create_small_table(spark, [], _REPORT_SCHEMA)
    records_df = read_appended(spark, f"{output_dir}/records")
    rejected_df = read_appended(spark, f"{output_dir}/quarantine")
    lines_df = records_df.unionByName(rejected_df, allowMissingColumns=True)
    return lines_df.groupBy("file_id").agg(
        count_if(isnull("reason")).alias("n_accepted"),
        count("reason").alias("n_rejected"),
        count("price_euros").alias("n_priced"),
        F.sum("price_euros").alias("price_sum"),
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived deliveries as a file stream and return the per-file report."""
    input_dir = restore_deliveries(spark, data_dir)
    output_dir = scratch_folder(spark, "ingest")
    n_files = len(scan_lines(spark, input_dir, OFFER_CSV).inputFiles())
    files_per_batch = max(1, math.ceil(n_files / REPLAY_BATCHES))
    start_ingest(spark, input_dir, output_dir, files_per_batch).awaitTermination()
    return ingest_report(spark, output_dir)
