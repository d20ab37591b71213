"""Tests for physical plan properties that affect performance on large tables."""

import pytest

from pricewright.operators.merging import get_latest_per_key
from pricewright.operators.splitting import split_train_validation_test
from pricewright.plans import errors, features, profile, scoring
from pricewright.plans.offers import (
    OFFER_CSV,
    checked_offers,
    select_invalid_rows,
    build_model_table,
    valid_offers,
    select_valid_rows,
)
from pricewright.plans.selection import price_correlations
from pricewright.session import session_options
from pricewright.sources.deliveries import read_deliveries
from pricewright.sources.tables import n_partitions, read_table, repartition_small_scan
from tests.helpers import HEADER, csv_line, write_delivery_file, offers, physical_plan


@pytest.fixture(scope="module")
def laptops(spark, small_data):
    return read_table(spark, small_data, "laptops")


def test_features_use_single_pruned_scan_without_python(laptops):
    plan = physical_plan(build_model_table(valid_offers(laptops)))
    assert not any(token in plan for token in ("Exchange", "Join", "Python", "product"))


def test_validity_filter_does_not_repeat_parsing(laptops):
    filters = [
        line
        for line in physical_plan(valid_offers(laptops)).splitlines()
        if "Filter " in line
    ]
    assert filters and not any("substring" in line for line in filters)


def test_price_correlations_scan_once_without_python(laptops):
    plan = physical_plan(price_correlations(valid_offers(laptops)))
    assert plan.count("FileScan") == 1 and "Python" not in plan and "Arrow" not in plan


def test_delivered_offers_are_not_reparsed_after_materialization(spark, tmp_path):
    write_delivery_file(tmp_path, 1, [HEADER, csv_line(), csv_line(ram="?")])
    records_df = read_deliveries(
        spark, str(tmp_path), OFFER_CSV, checked_offers
    ).records
    for subset_df in (select_valid_rows(records_df), select_invalid_rows(records_df)):
        assert "substring" not in physical_plan(subset_df) and subset_df.count() == 1


def test_model_csv_is_splittable(spark, tmp_path):
    write_delivery_file(tmp_path / "in", 1, [HEADER, *[csv_line()] * 300])
    model_df = features.run_feature_job(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert (
            n_partitions(model_df) > len(model_df.inputFiles())
            and model_df.count() == 300
        )


def test_only_invalid_events_retain_raw_text_for_shuffle(spark):
    valid, invalid = (
        checked_offers(offers(spark, {}, {"ram": "?"})).orderBy("laptop_id").collect()
    )
    assert all(
        text in repr(invalid) and text not in repr(valid)
        for text in ("Plain 15", "2.5GHz")
    )


def test_quantile_sketches_preserve_scan_parallelism(spark, small_data):
    plan = physical_plan(profile.approx_feature_quantiles(spark, small_data))
    assert "Coalesce" not in plan and plan.count("FileScan") == 1


def test_split_does_not_shuffle_table(laptops):
    assert "Exchange" not in physical_plan(
        split_train_validation_test(laptops, ["laptop_id"])
    )


def test_offers_without_measures_bypass_shuffle(spark, small_data, laptops):
    def count_shuffled_offers(node) -> int:
        if node.nodeName() == "Exchange" and "company" in list(
            node.schema().fieldNames()
        ):
            return node.metrics().apply("shuffleRecordsWritten").value()
        return sum(
            count_shuffled_offers(node.children().apply(i))
            for i in range(node.children().size())
        )

    with session_options(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = features.attach_measures(spark, small_data)
        assert len(joined_df.collect()) == laptops.count()
    n_matched = laptops.join(
        read_table(spark, small_data, "laptop_measures"), "laptop_id"
    ).count()
    assert (
        n_matched
        <= count_shuffled_offers(joined_df._jdf.queryExecution().executedPlan())
        < 1.2 * n_matched
    )


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(0, 100, numPartitions=50)
    assert repartition_small_scan(df) is df


def test_latest_per_key_applies_window_group_limit_before_shuffle(laptops):
    plan = physical_plan(get_latest_per_key(laptops, ["product"], ["laptop_id"]))
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


def test_preview_avoids_full_sort(spark, small_data):
    assert "TakeOrderedAndProject" in physical_plan(
        profile.first_rows(spark, small_data)
    )


def test_split_filter_is_pushed_down_to_scan(spark, small_data):
    assert (
        "(split_name"
        in physical_plan(errors.metrics_report(spark, small_data)).split("FileScan")[1]
    )


def test_saved_models_are_evaluated_once_per_row(spark, small_data):
    plan = physical_plan(scoring.apply_saved_models(spark, small_data))
    assert plan.count("ArrowEvalPython") == 1 and "Join" not in plan
