"""Feature engineering jobs that build the vocabulary, the clean table and the model table."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    map_entries,
    min_by,
    size,
    transform,
)

from pricewright.functions.numbers import log_if_positive
from pricewright.operators.columns import (
    assemble_features,
    alias_by_position,
    drop_columns,
    filter_equals,
    disambiguate_names,
)
from pricewright.operators.encoding import (
    MAX_INDICATORS,
    IndicatorEncoderModel,
    build_vocabulary,
    encode_as_digits,
)
from pricewright.operators.joins import attach_columns
from pricewright.operators.ranking import with_position
from pricewright.plans.ingest import PARTNER_ARCHIVE, restore_deliveries
from pricewright.plans.offers import (
    CATEGORIES,
    FROZEN_FEATURES,
    KEY,
    NUMBERS,
    OFFER_CSV,
    PRICE,
    checked_offers,
    build_clean_table,
    fit_encoder,
    grouped_company,
    select_invalid_rows,
    select_frozen_features,
    build_model_table,
    read_valid_offers,
    valid_offers,
    select_valid_rows,
    with_snake_case_names,
)
from pricewright.plans.validation import store_quarantine
from pricewright.session import run_concurrently
from pricewright.sources.csv import read_csv, write_csv
from pricewright.sources.deliveries import EXTRAS, Deliveries, read_deliveries
from pricewright.sources.scratch import materialized, scratch_folder
from pricewright.sources.tables import read_table, write_partitioned, write_table

LINE_KEY = ["file_id", "line_no"]


def accept_deliveries(
    spark: SparkSession, input_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Ingest raw CSV files, then write and return the valid ``offers``, keyed by ``file_id`` and ``line_no``.

    ``files`` maps each file id to its path. Invalid data is written under ``quarantine``: malformed
    ``lines``, ``records`` with unparseable specifications, and ``headers`` with missing columns.
    """
    return _validate_deliveries(
        read_deliveries(spark, input_dir, OFFER_CSV, checked_offers), output_dir, strict
    )


def _validate_deliveries(
    deliveries: Deliveries, output_dir: str, strict: bool
) -> DataFrame:
    """Write the offer, file and quarantine tables, and return the valid offers.

    The parsed lines are already materialized, so each output needs only a projection and a filter.
    """
    quarantine_dir = f"{output_dir}/quarantine"
    valid_df, *_ = run_concurrently(
        deliveries.lines.sparkSession,
        partial(
            write_table,
            select_valid_rows(deliveries.records).drop(KEY),
            f"{output_dir}/offers",
        ),
        partial(write_table, deliveries.files, f"{output_dir}/files"),
        partial(write_table, deliveries.rejects, f"{quarantine_dir}/lines"),
        partial(
            store_quarantine,
            select_invalid_rows(deliveries.records),
            f"{quarantine_dir}/records",
            strict,
        ),
        partial(deliveries.report_faulty_headers, f"{quarantine_dir}/headers"),
    )
    return valid_df


def _write_feature_tables(
    clean_df: DataFrame, model: DataFrame, output_dir: str
) -> None:
    run_concurrently(
        clean_df.sparkSession,
        partial(write_csv, clean_df, f"{output_dir}/clean"),
        partial(write_csv, model, f"{output_dir}/model"),
    )


def run_feature_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    strict: bool = False,
    max_indicators: int = MAX_INDICATORS,
) -> DataFrame:
    """Build the ``clean`` and ``model`` CSV tables from raw CSV files, and return the model table.

    Invalid data is written to ``quarantine``. Reruns overwrite the output.
    """
    valid_df = accept_deliveries(spark, input_dir, output_dir, strict)
    clean_df = build_clean_table(valid_df.drop(*LINE_KEY), max_indicators)
    model_df = select_frozen_features(clean_df)
    _write_feature_tables(clean_df, model_df, output_dir)
    return read_csv(spark, f"{output_dir}/model", model_df.schema, multi_line=False)


def run_mixed_layout_feature_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    strict: bool = False,
    max_indicators: int = MAX_INDICATORS,
) -> DataFrame:
    """Build the feature tables from files with differing schemas, resolving columns by header name.

    Extra columns are appended to the ``clean`` table as strings, with an underscore added on a name
    collision; ``max_indicators`` also caps their number. Files missing a required column have all
    their lines written to ``quarantine``. The result contains each valid line's numeric columns, its
    indicators as a digit string, and its extra values as ``name=value`` pairs.
    """
    deliveries = read_deliveries(
        spark, input_dir, replace(OFFER_CSV, by_name=True), checked_offers
    )
    valid_df = _validate_deliveries(deliveries, output_dir, strict)
    encoder, extra_cols = run_concurrently(
        spark,
        partial(fit_encoder, valid_df, max_indicators),
        partial(_collect_extra_column_names, deliveries, max_indicators),
    )
    encoded_df = encoder.transform(valid_df.drop(*LINE_KEY))
    aliased_df, columns = alias_by_position(encoded_df)
    extras = columns.pop(EXTRAS)
    clean_df = aliased_df.select(
        *columns.values(), *(extras[name] for name in extra_cols)
    )
    output_names = disambiguate_names([*columns, *extra_cols])
    _write_feature_tables(
        clean_df.toDF(*output_names), select_frozen_features(encoded_df), output_dir
    )

    extra_pairs = transform(
        map_entries(EXTRAS), lambda entry: concat_ws("=", entry["key"], entry["value"])
    )
    return valid_df.select(
        *LINE_KEY,
        *NUMBERS,
        encoder.digits().alias("indicators"),
        extra_pairs.alias(EXTRAS),
    )


def _collect_extra_column_names(deliveries: Deliveries, limit: int) -> list[str]:
    valid_headers = deliveries.headers.filter(size("missing_columns") == 0)
    names = valid_headers.select(explode("further_columns")).distinct().take(limit + 1)
    if len(names) > limit:
        raise ValueError(
            f"The files have more than {limit} further columns; raise max_indicators."
        )
    return sorted(name for (name,) in names)


def save_vocabulary(valid_df: DataFrame, path: str) -> DataFrame:
    """Save the category vocabulary of valid offers so that later batches are encoded consistently."""
    return write_table(build_vocabulary(valid_df, CATEGORIES), path)


def load_encoder(
    spark: SparkSession, vocabulary_path: str, max_indicators: int = MAX_INDICATORS
) -> IndicatorEncoderModel:
    return IndicatorEncoderModel.from_vocabulary(
        spark.read.parquet(vocabulary_path), CATEGORIES, max_indicators
    )


def feature_job(
    spark: SparkSession, data_dir: str, max_indicators: int = MAX_INDICATORS
) -> DataFrame:
    """Run the feature job on the archived deliveries and return the model table."""
    input_dir = restore_deliveries(spark, data_dir)
    output_dir = scratch_folder(spark, "features")
    return with_snake_case_names(
        run_feature_job(spark, input_dir, output_dir, max_indicators=max_indicators)
    )


def mixed_layout_feature_job(
    spark: SparkSession, data_dir: str, max_indicators: int = MAX_INDICATORS
) -> DataFrame:
    """Return the cleaned rows of the partner deliveries, resolving columns from each file's header."""
    input_dir = restore_deliveries(spark, data_dir, PARTNER_ARCHIVE)
    output_dir = scratch_folder(spark, "features")
    return with_snake_case_names(
        run_mixed_layout_feature_job(
            spark, input_dir, output_dir, False, max_indicators
        )
    )


def collapse_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers per company, before and after grouping small manufacturers into ``Other``."""
    laptops = read_table(spark, data_dir, "laptops").filter(isnotnull("company"))
    counts = laptops.groupBy("company").agg(count("*").alias("n"))
    grouped = counts.select("company", grouped_company().alias("grouped"), "n")
    return grouped.withColumn(
        "grouped_n", F.sum("n").over(Window.partitionBy("grouped"))
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the catalogue's vocabulary, which maps each category value to its indicator column."""
    return save_vocabulary(
        read_valid_offers(spark, data_dir), scratch_folder(spark, "vocabulary")
    )


def clean_features(
    spark: SparkSession, data_dir: str, max_indicators: int = MAX_INDICATORS
) -> DataFrame:
    """Write the catalogue's clean table and return its rows with the indicators as a digit string."""
    valid_df = materialized(read_valid_offers(spark, data_dir))
    encoder = fit_encoder(valid_df, max_indicators)
    write_csv(encoder.transform(valid_df), scratch_folder(spark, "clean"))
    return with_snake_case_names(
        valid_df.select(KEY, *NUMBERS, encoder.digits().alias("indicators"))
    )


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's model table, containing the 20 frozen features and the price."""
    return with_snake_case_names(
        build_model_table(valid_offers(read_table(spark, data_dir, "laptops")))
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the model table into feature vectors with raw and log-transformed labels."""
    model_df = build_model_table(valid_offers(read_table(spark, data_dir, "laptops")))
    vectors = assemble_features(model_df, FROZEN_FEATURES, laptop_id=KEY, label=PRICE)
    log_label = log_if_positive(col("label")).alias("log_label")
    return vectors.select(KEY, "features", "label", log_label)


def encode_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the feed's events with the catalogue's saved vocabulary, counting unseen values."""
    vocabulary = category_vocabulary(spark, data_dir)
    events = valid_offers(read_table(spark, data_dir, "laptop_feed"))
    deduplicated_events = events.select(
        "event_id", KEY, *CATEGORIES.values()
    ).distinct()
    return encode_as_digits(deduplicated_events, vocabulary, CATEGORIES)


def attach_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the product name from the catalogue and join each offer's additional measures."""
    laptops = drop_columns(read_table(spark, data_dir, "laptops"), ["product"])
    return attach_columns(
        laptops, read_table(spark, data_dir, "laptop_measures"), KEY, stored=True
    )


def rows_with_ram(
    spark: SparkSession, data_dir: str, ram: int | None = None
) -> DataFrame:
    """Filter the model table by RAM size, defaulting to that of the offer with the lowest id."""
    model_df = model_features(spark, data_dir)
    if ram is None:
        ram = model_df.agg(min_by("ram", KEY)).first()[0]
    return filter_equals(model_df, "ram", ram)


def price_by_ram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model table partitioned by RAM size, and return price statistics per partition."""
    partitioned_df = write_partitioned(
        model_features(spark, data_dir), scratch_folder(spark, "model"), "ram"
    )
    price_stats = partitioned_df.groupBy("ram").agg(
        F.min(KEY).alias("first_id"),
        count("*").alias("n"),
        count("price_euros").alias("n_priced"),
        F.min("price_euros").alias("min_price"),
        avg("price_euros").alias("mean_price"),
        F.max("price_euros").alias("max_price"),
    )
    return with_position(price_stats, ["first_id"]).select(
        "ram", col("position").cast("int"), *price_stats.drop("ram", "first_id").columns
    )
