"""Streaming metrics over the feed and the scoring log, updated when late data arrives."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from pricewright.operators import correlation, evaluation
from pricewright.operators.encoding import unpivot_categories
from pricewright.plans.features import category_vocabulary
from pricewright.plans.offers import (
    CATEGORIES,
    FROZEN_FEATURES,
    PRICE,
    build_model_table,
    valid_offers,
)
from pricewright.sources.keyed_table import KeyedTable
from pricewright.sources.scratch import scratch_folder
from pricewright.streaming.runner import deduplicate_events, replay_table, start_stream


def category_count_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return _metrics_table(spark, f"{output_dir}/counts", ["day", "prefix", "value"])


def correlation_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return _metrics_table(spark, f"{output_dir}/correlations", ["feature"])


def daily_error_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return _metrics_table(spark, f"{output_dir}/errors", ["run_id", "day"])


def start_category_counts(
    feed: DataFrame,
    vocabulary_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count valid events by change date and category value, flagging out-of-vocabulary values as ``unseen``."""
    table = category_count_table(feed.sparkSession, output_dir)
    events_df = valid_offers(feed.filter(isnotnull("changed_at"))).select(
        "event_id", col("changed_at").cast("date").alias("day"), *CATEGORIES.values()
    )
    values_df = unpivot_categories(
        deduplicate_events(events_df), CATEGORIES, keep=["day"]
    )
    counts_df = values_df.groupBy(*table.key).agg(count("*").alias("n"))
    known_values_df = vocabulary_df.select(
        "prefix", "value", lit(False).alias("unseen")
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        flagged_df = updates_df.join(
            known_values_df, ["prefix", "value"], "left"
        ).fillna({"unseen": True})
        table.upsert(
            flagged_df.select(*updates_df.columns, "unseen", _batch_id_column(batch_id))
        )

    return start_stream(counts_df, write_batch, output_dir, "update", interval)


def start_price_correlations(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Publish each frozen feature's correlation with price after every micro-batch.

    The aggregation state holds one row of moments per feature, so past events are never reprocessed.
    """
    table = correlation_table(feed.sparkSession, output_dir)
    features_df = deduplicate_events(
        build_model_table(valid_offers(feed), ["event_id"])
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        correlations_df = correlation.overall_correlations(batch_df, FROZEN_FEATURES)
        table.replace(
            correlations_df.filter(col("feature") != PRICE).select(
                "*", _batch_id_column(batch_id)
            )
        )

    moments_df = correlation.target_moments(features_df, PRICE, FROZEN_FEATURES)
    return start_stream(moments_df, write_batch, output_dir, "complete", interval)


def start_daily_errors(
    scorings: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain error metrics by run and scoring date."""
    table = daily_error_table(scorings.sparkSession, output_dir)
    day = col("scored_at").cast("date").alias("day")
    metrics_df = evaluation.evaluate(scorings, ["run_id", day], ["mae", "mse", "mape"])

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(updates_df.select("*", _batch_id_column(batch_id)))

    return start_stream(metrics_df, write_batch, output_dir, "update", interval)


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return daily category counts, checked against the catalogue's vocabulary."""
    feed = replay_table(spark, data_dir, "laptop_feed")
    output_dir = scratch_folder(spark, "categories")
    start_category_counts(
        feed, category_vocabulary(spark, data_dir), output_dir
    ).awaitTermination()
    return category_count_table(spark, output_dir).read().drop("batch_id")


def stream_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return each frozen feature's correlation with price."""
    feed = replay_table(spark, data_dir, "laptop_feed")
    output_dir = scratch_folder(spark, "correlations")
    start_price_correlations(feed, output_dir).awaitTermination()
    return correlation_table(spark, output_dir).read().drop("batch_id")


def stream_daily_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scoring log and return the daily error metrics for each run."""
    scorings = replay_table(spark, data_dir, "price_estimates")
    output_dir = scratch_folder(spark, "daily-errors")
    start_daily_errors(scorings, output_dir).awaitTermination()
    return daily_error_table(spark, output_dir).read().drop("batch_id")


def _metrics_table(
    spark: SparkSession, path: str, key_columns: Sequence[str]
) -> KeyedTable:
    """Return a keyed table versioned by ``batch_id``, so later batches overwrite earlier values."""
    return KeyedTable(spark, path, key_columns, ["batch_id"])


def _batch_id_column(batch_id: int) -> Column:
    return lit(batch_id).cast("long").alias("batch_id")
