"""Raw data profiling: column types, value distributions, completeness and cardinality."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricewright.operators import profiling, sketches
from pricewright.operators.encoding import MAX_INDICATORS, TooManyIndicatorsError
from pricewright.plans.features import LINE_KEY
from pricewright.plans.ingest import restore_deliveries
from pricewright.plans.offers import (
    KEY,
    NUMBERS,
    OFFER_CSV,
    build_clean_table,
    read_valid_offers,
    valid_offers,
)
from pricewright.session import run_concurrently
from pricewright.sources.csv import write_csv
from pricewright.sources.deliveries import read_deliveries
from pricewright.sources.scratch import checkpoint_dataframe, scratch_folder
from pricewright.sources.tables import read_table, repartition_small_scan, write_tables

log = logging.getLogger(__name__)

# Minimum share of offers for a product to count as frequent, and the error tolerance on that share.
DOMINANT_SHARE = 0.004
DOMINANT_SHARE_ERROR = 0.001


def run_profile_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    max_indicators: int = MAX_INDICATORS,
) -> DataFrame:
    """Profile raw CSV files, then write and return the ``columns`` table.

    Also writes ``first_records``, ``distinct_values``, ``company_counts``, ``faulty_headers`` and a
    ``clean`` CSV table with record ids. If encoding needs more than ``max_indicators`` indicators,
    categorical columns are left as strings and a warning is logged; the reports show the cause.
    """
    deliveries = read_deliveries(spark, input_dir, OFFER_CSV)
    records = deliveries.records_in_order.toDF(
        "line_order", *LINE_KEY, *OFFER_CSV.header
    )
    frequencies = checkpoint_dataframe(
        profiling.value_frequencies(records, OFFER_CSV.header, ["line_order"])
    )
    distinct_values_df, company_counts_df, _ = run_concurrently(
        spark,
        partial(profiling.in_first_seen_order, frequencies),
        partial(profiling.value_counts, records, ["Company"]),
        partial(deliveries.report_faulty_headers, f"{output_dir}/faulty_headers"),
    )
    reports = {
        "columns": profiling.column_profile(
            frequencies, records.select(*OFFER_CSV.header).schema
        ),
        "first_records": profiling.head(records.drop("line_order"), LINE_KEY),
        "distinct_values": distinct_values_df,
        "company_counts": company_counts_df,
    }
    write_tables(spark, output_dir, reports)

    clean_df = valid_offers(deliveries.records.drop(*LINE_KEY)).withColumnRenamed(
        KEY, "laptop_ID"
    )
    try:
        clean_df = build_clean_table(clean_df, max_indicators)
    except TooManyIndicatorsError as error:
        log.warning(
            "The categories in %s/clean are left as text. %s", output_dir, error
        )
    write_csv(clean_df, f"{output_dir}/clean")
    return spark.read.parquet(f"{output_dir}/columns")


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, completeness and cardinality of each column in the archived deliveries."""
    input_dir = restore_deliveries(spark, data_dir)
    output_dir = scratch_folder(spark, "profile")
    return run_profile_job(spark, input_dir, output_dir)


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five catalogue offers in source order."""
    return profiling.head(read_table(spark, data_dir, "laptops"), [KEY])


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape of each raw table and each column's position, type and non-null count."""
    reports = [
        profiling.column_info(read_table(spark, data_dir, table_name)).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name in ("laptops", "laptop_feed", "laptop_measures")
    ]
    return reduce(DataFrame.union, reports)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values per column to distinguish categorical columns from free text."""
    return profiling.distinct_counts(
        repartition_small_scan(read_table(spark, data_dir, "laptops"))
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's distinct values, including missing values, in first-seen order."""
    laptops = repartition_small_scan(read_table(spark, data_dir, "laptops"))
    frequencies = profiling.value_frequencies(laptops, laptops.drop(KEY).columns, [KEY])
    first_id = col("first_seen").alias("first_id")
    distinct_values_df = profiling.in_first_seen_order(frequencies)
    return distinct_values_df.select(
        "column_name", "position", "text_value", "number_value", first_id
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for every string column, by descending frequency."""
    laptops = repartition_small_scan(read_table(spark, data_dir, "laptops"))
    return profiling.value_counts(
        laptops, [name for name, dtype in laptops.dtypes if dtype == "string"]
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality without shuffling its values."""
    return sketches.approx_distinct_counts(read_table(spark, data_dir, "laptops"))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent product names (heavy hitters) without counting the long tail."""
    laptops = read_table(spark, data_dir, "laptops")
    return sketches.frequent_values(
        laptops, "product", DOMINANT_SHARE, DOMINANT_SHARE_ERROR
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the price and each numeric feature."""
    percentiles = sketches.approx_percentiles(
        read_valid_offers(spark, data_dir), list(NUMBERS)
    )
    return percentiles.withColumnRenamed("column_name", "feature")
