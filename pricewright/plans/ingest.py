"""CSV ingestion and export for offers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count_if,
    decode,
    isnotnull,
    length,
    lit,
    size,
)

from pricewright.functions.csv_fields import parse_header
from pricewright.plans.offers import OFFER_CSV
from pricewright.sources.archive import restore_files
from pricewright.sources.csv import to_spark_charset, read_csv, write_csv
from pricewright.sources.deliveries import infer_types, read_deliveries, scan_lines
from pricewright.sources.scratch import scratch_folder
from pricewright.sources.tables import read_table, repartition_small_scan, write_table

# Archive tables for deliveries in the standard schema and in partner-specific schemas, respectively.
OWN_ARCHIVE = "laptop_csv_lines"
PARTNER_ARCHIVE = "partner_csv_lines"


def restore_deliveries(
    spark: SparkSession, data_dir: str, archive: str = OWN_ARCHIVE
) -> str:
    """Restore the original files from the archive into a scratch folder, and return its path."""
    folder = scratch_folder(spark, "deliveries")
    restore_files(read_table(spark, data_dir, archive), folder)
    return folder


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records of all delivered files, and report files with invalid headers."""
    deliveries = read_deliveries(spark, restore_deliveries(spark, data_dir), OFFER_CSV)
    deliveries.report_faulty_headers(scratch_folder(spark, "faulty-headers"))
    return deliveries.records.drop("line_no")


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV lines so that the sender can correct them."""
    deliveries = read_deliveries(spark, restore_deliveries(spark, data_dir), OFFER_CSV)
    return write_table(deliveries.rejects, scratch_folder(spark, "quarantine")).drop(
        "path"
    )


def faulty_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived files whose header is missing a required column or would be misread by position.

    Each row includes the raw header, if present, and the file's count of non-empty data lines.
    """

    def summarize_files(archive: str) -> DataFrame:
        lines = read_table(spark, data_dir, archive)
        is_header = col("line_no") == 1
        decoded_line = decode("line_bytes", to_spark_charset(OFFER_CSV.encoding))
        line_counts = lines.groupBy("file_id").agg(
            count_if(~is_header & (length("line_bytes") > 0)).alias("n_lines")
        )
        headers = lines.filter(is_header).select(
            "file_id", decoded_line.alias("header_text")
        )
        return line_counts.join(headers, "file_id", "left").withColumn(
            "table_name", lit(archive)
        )

    column_names = parse_header(col("header_text"))
    header_checks = reduce(
        DataFrame.union, map(summarize_files, (OWN_ARCHIVE, PARTNER_ARCHIVE))
    ).select(
        "table_name",
        "file_id",
        OFFER_CSV.header_fault(column_names).alias("fault"),
        array_join(OFFER_CSV.missing_names(column_names), ",").alias("missing_names"),
        size(column_names).alias("n_names"),
        "header_text",
        "n_lines",
    )
    return header_checks.filter(isnotnull("fault"))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types to detect numeric columns that would be read as strings."""
    lines = scan_lines(spark, restore_deliveries(spark, data_dir), OFFER_CSV)
    return infer_types(lines, OFFER_CSV)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalogue as CSV and read it back."""
    laptops = read_table(spark, data_dir, "laptops")
    export_dir = scratch_folder(spark, "export")
    write_csv(repartition_small_scan(laptops), export_dir)
    return read_csv(spark, export_dir, laptops.schema)
