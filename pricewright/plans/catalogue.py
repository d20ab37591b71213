"""Incremental upserts from the offer change feed into the raw catalogue table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from pricewright.plans.offers import KEY, OFFER_SCHEMA
from pricewright.session import run_concurrently
from pricewright.sources.keyed_table import KeyedTable
from pricewright.sources.scratch import scratch_folder
from pricewright.sources.tables import read_table

# The latest change to an offer takes precedence; ties are broken by the highest event id.
EVENT_ORDER = {"changed_at": "timestamp_ntz", "event_id": "long"}


def offer_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a keyed table that holds the latest record for each offer."""
    return KeyedTable(spark, path, [KEY], list(EVENT_ORDER))


def event_quarantine_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the quarantine table for invalid events, deduplicated by ``event_id``."""
    return KeyedTable(spark, f"{output_dir}/quarantine", ["event_id"], ["event_id"])


def build_initial_offer_rows(offers: DataFrame) -> DataFrame:
    """Build the initial load for an ``offer_table``, with null event columns so any event supersedes it."""
    return offers.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in EVENT_ORDER.items()}
    )


def split_valid_and_invalid_events(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into events with an offer key and timestamp, and invalid events with a ``reason``."""
    reason = when(isnull(KEY), f"missing {KEY}").when(
        isnull("changed_at"), "missing changed_at"
    )
    cast_exprs = {name: col(name).cast(dtype) for name, dtype in EVENT_ORDER.items()}
    valid_events = feed.filter(reason.isNull()).withColumns(cast_exprs)
    return valid_events, feed.withColumn("reason", reason).filter(isnotnull("reason"))


def run_upsert_job(
    spark: SparkSession, offers: DataFrame, feed: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert events into the ``catalogue`` table, initialized from ``offers`` if missing, and return it.

    Invalid events are deduplicated into the ``quarantine`` table. The job is idempotent, and the
    feed may be applied in batches in any order.
    """
    catalogue = offer_table(spark, f"{output_dir}/catalogue")
    if not catalogue.exists():
        catalogue.replace(build_initial_offer_rows(offers.select(*OFFER_SCHEMA.names)))
    valid_events, invalid_events = split_valid_and_invalid_events(feed)
    run_concurrently(
        spark,
        partial(
            catalogue.upsert, valid_events.select(*OFFER_SCHEMA.names, *EVENT_ORDER)
        ),
        partial(event_quarantine_table(spark, output_dir).upsert, invalid_events),
    )
    return catalogue.read()


def catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full feed and return the catalogue with each row's source ``event_id``."""
    offers, feed = (
        read_table(spark, data_dir, name) for name in ("laptops", "laptop_feed")
    )
    return run_upsert_job(spark, offers, feed, scratch_folder(spark, "upsert")).drop(
        "changed_at"
    )
