"""Test that streaming results match batch results after a crash between write and commit."""

from pathlib import Path

import pytest

from pricewright.boosting.settings import Settings
from pricewright.equivalent_sql import load_sql
from pricewright.plans.catalogue import event_quarantine_table, offer_table
from pricewright.plans.features import category_vocabulary
from pricewright.plans.offers import (
    get_invalid_offers,
    read_valid_offers,
    valid_offers,
    with_snake_case_names,
)
from pricewright.plans.scoring import predict_offer_prices
from pricewright.plans.splits import split_model_table
from pricewright.plans.training import fit_price_model
from pricewright.sources.tables import read_table
from pricewright.streaming import features, ingest, monitors
from pricewright.streaming.runner import read_appended
from tests.helpers import (
    HEADER,
    assert_same_rows,
    csv_line,
    write_delivery_file,
    rows,
    run_sql,
)


def remove_first_commit(output_dir: Path) -> None:
    """Delete the first commit from the checkpoint to simulate a crash just before it was written."""
    for name in ("0", ".0.crc"):
        (output_dir / "progress" / "commits" / name).unlink()


def run_stream_with_restart(df, start_query, tmp_path: Path) -> str:
    """Stream half the rows, simulate a crash, restart with the rest, and return the output directory."""
    source_dir = str(tmp_path / "in")
    output_dir = tmp_path / "out"
    splits = df.randomSplit([1.0, 1.0], seed=1)
    for split_df in splits:
        split_df.write.mode("append").parquet(source_dir)
        stream = df.sparkSession.readStream.schema(df.schema).parquet(source_dir)
        start_query(stream, str(output_dir)).awaitTermination()
        if split_df is splits[0]:
            remove_first_commit(output_dir)
    return str(output_dir)


def assert_matches_sql(result_df, data_dir: str, query_name: str) -> None:
    expected = run_sql(data_dir, load_sql(query_name))
    columns = [column[0] for column in expected.description]
    assert_same_rows(result_df.select(columns).collect(), expected.fetchall())


@pytest.fixture(scope="module")
def feed(spark, small_data):
    """Return every event twice, so that many events arrive both before and after the crash."""
    events = read_table(spark, small_data, "laptop_feed")
    return events.union(events)


def test_events_are_featurized_or_quarantined_exactly_once(
    spark, small_data, feed, tmp_path
):
    output_dir = run_stream_with_restart(feed, features.start_features, tmp_path)
    assert_matches_sql(
        read_appended(spark, f"{output_dir}/features"), small_data, "stream_feature_job"
    )
    quarantine = read_appended(spark, f"{output_dir}/quarantine")
    assert_same_rows(
        quarantine.collect(), get_invalid_offers(feed.distinct()).collect()
    )


def test_streaming_predictions_match_batch(spark, small_data, feed, tmp_path):
    model = fit_price_model(
        split_model_table(spark, small_data), Settings(n_estimators=2)
    )
    model.save(str(tmp_path / "model"))
    output_dir = run_stream_with_restart(
        feed,
        lambda events, out: features.start_scoring(
            events, str(tmp_path / "model"), out
        ),
        tmp_path,
    )
    expected = predict_offer_prices(feed.distinct(), model, ["event_id", "laptop_id"])
    assert rows(read_appended(spark, f"{output_dir}/predictions")) == rows(expected)


def test_model_table_keeps_latest_event_per_laptop(spark, small_data, feed, tmp_path):
    initial_offers = read_valid_offers(spark, small_data)
    output_dir = run_stream_with_restart(
        feed,
        lambda events, out: features.start_model_table(events, initial_offers, out),
        tmp_path,
    )
    result_df = with_snake_case_names(offer_table(spark, f"{output_dir}/model").read())
    assert_matches_sql(result_df, small_data, "stream_model_table_upsert")
    valid_events = valid_offers(feed).filter(
        "laptop_id IS NOT NULL AND changed_at IS NOT NULL"
    )
    invalid_event_ids = feed.select("event_id").subtract(
        valid_events.select("event_id")
    )
    assert rows(
        event_quarantine_table(spark, output_dir).read().select("event_id")
    ) == rows(invalid_event_ids)


def test_category_counts_deduplicate_events(spark, small_data, feed, tmp_path):
    vocabulary = category_vocabulary(spark, small_data)
    output_dir = run_stream_with_restart(
        feed,
        lambda events, out: monitors.start_category_counts(events, vocabulary, out),
        tmp_path,
    )
    result_df = monitors.category_count_table(spark, output_dir).read()
    assert_matches_sql(result_df, small_data, "stream_category_counts")


def test_streaming_correlations_match_batch(spark, small_data, feed, tmp_path):
    output_dir = run_stream_with_restart(
        feed, monitors.start_price_correlations, tmp_path
    )
    result_df = monitors.correlation_table(spark, output_dir).read()
    assert_matches_sql(result_df, small_data, "stream_target_correlation")


def test_late_predictions_update_daily_errors(spark, small_data, tmp_path):
    predictions = read_table(spark, small_data, "price_estimates")
    output_dir = run_stream_with_restart(
        predictions, monitors.start_daily_errors, tmp_path
    )
    result_df = monitors.daily_error_table(spark, output_dir).read()
    assert_matches_sql(result_df, small_data, "stream_daily_errors")


def test_delivery_files_are_ingested_exactly_once(spark, tmp_path):
    source_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_delivery_file(source_dir, 2, [HEADER, csv_line(), csv_line(), "too,short"])
    ingest.start_ingest(spark, str(source_dir), str(output_dir)).awaitTermination()
    remove_first_commit(output_dir)
    write_delivery_file(source_dir, 1, [HEADER, csv_line(price_euros="NA")])
    ingest.start_ingest(spark, str(source_dir), str(output_dir)).awaitTermination()
    assert rows(ingest.ingest_report(spark, str(output_dir))) == [
        (1, 1, 0, 0, None),
        (2, 2, 1, 2, 1400.0),
    ]
