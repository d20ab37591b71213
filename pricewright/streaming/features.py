"""Streaming feature engineering and price prediction for the offer feed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricewright.boosting.estimator import BoostedTreesModel
from pricewright.operators.columns import select_columns
from pricewright.plans.catalogue import (
    EVENT_ORDER,
    build_initial_offer_rows,
    event_quarantine_table,
    offer_table,
    split_valid_and_invalid_events,
)
from pricewright.plans.offers import (
    KEY,
    MODEL_COLUMNS,
    checked_offers,
    get_invalid_offers,
    select_invalid_rows,
    build_model_table,
    read_valid_offers,
    valid_offers,
    select_valid_rows,
    with_snake_case_names,
)
from pricewright.plans.scoring import price_valid_offers, save_baseline_model
from pricewright.plans.training import empty_if_untrainable
from pricewright.session import run_concurrently
from pricewright.sources.scratch import scratch_folder
from pricewright.streaming.runner import (
    append_to_tables,
    deduplicate_events,
    read_appended,
    replay_table,
    start_stream,
)

_EVENT_KEY = ["event_id", KEY]


def start_features(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each event exactly once: to ``features`` as a feature row, or to ``quarantine`` if invalid."""

    def build_features(valid_df: DataFrame) -> DataFrame:
        return with_snake_case_names(build_model_table(valid_df, _EVENT_KEY))

    return _start_append_stream(feed, "features", build_features, output_dir, interval)


def start_scoring(
    feed: DataFrame, model_dir: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each event exactly once: to ``predictions`` with its price, or to ``quarantine`` if invalid."""
    predict_prices = partial(
        price_valid_offers, model=BoostedTreesModel.load(model_dir), keep=_EVENT_KEY
    )
    return _start_append_stream(
        feed, "predictions", predict_prices, output_dir, interval
    )


def _start_append_stream(
    feed: DataFrame,
    table_name: str,
    transform_valid: Callable[[DataFrame], DataFrame],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that appends transformed valid events to ``table_name`` and quarantines the rest.

    Events are parsed before deduplication, so valid rows are shuffled without their raw text.
    """

    def build_outputs(checked_df: DataFrame) -> dict[str, DataFrame]:
        quarantine_df = select_columns(
            select_invalid_rows(checked_df), [*feed.columns, "reason"]
        )
        return {
            table_name: transform_valid(select_valid_rows(checked_df)),
            "quarantine": quarantine_df,
        }

    sink = append_to_tables(output_dir, build_outputs)
    return start_stream(
        deduplicate_events(checked_offers(feed)), sink, output_dir, interval=interval
    )


def start_model_table(
    feed: DataFrame,
    valid_offers_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert events into the ``model`` table, initializing it from ``valid_offers_df`` on the first run.

    Invalid events are deduplicated into the ``quarantine`` table. The stream is stateless: rows are
    versioned by event time and ID, so late or duplicate events cannot overwrite newer data.
    """
    spark = feed.sparkSession
    model_table = offer_table(spark, f"{output_dir}/model")
    quarantine_table = event_quarantine_table(spark, output_dir)
    if not model_table.exists():
        model_table.replace(
            build_initial_offer_rows(build_model_table(valid_offers_df))
        )

    def write_batch(events_df: DataFrame, _batch_id: int) -> None:
        valid_events_df, invalid_events_df = split_valid_and_invalid_events(events_df)
        run_concurrently(
            events_df.sparkSession,
            partial(
                model_table.upsert,
                build_model_table(valid_offers(valid_events_df), [KEY, *EVENT_ORDER]),
            ),
            partial(
                quarantine_table.upsert,
                invalid_events_df.unionByName(get_invalid_offers(valid_events_df)),
            ),
        )

    return start_stream(feed, write_batch, output_dir, interval=interval)


def stream_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the feature rows for all valid events."""
    output_dir = scratch_folder(spark, "feature-stream")
    start_features(
        replay_table(spark, data_dir, "laptop_feed"), output_dir
    ).awaitTermination()
    return read_appended(spark, f"{output_dir}/features")


@empty_if_untrainable("event_id long, laptop_id long, actual double, predicted double")
def stream_price_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and score all valid events with the catalogue's baseline model."""
    model_dir = save_baseline_model(spark, data_dir)
    output_dir = scratch_folder(spark, "price-stream")
    start_scoring(
        replay_table(spark, data_dir, "laptop_feed"), model_dir, output_dir
    ).awaitTermination()
    return read_appended(spark, f"{output_dir}/predictions")


def stream_model_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the catalogue's model table with each row's source ``event_id``."""
    feed = replay_table(spark, data_dir, "laptop_feed")
    output_dir = scratch_folder(spark, "model-stream")
    start_model_table(
        feed, read_valid_offers(spark, data_dir), output_dir
    ).awaitTermination()
    model_df = offer_table(spark, f"{output_dir}/model").read()
    return with_snake_case_names(
        select_columns(model_df, [KEY, "event_id", *MODEL_COLUMNS])
    )
