"""Tests for the batch jobs, run through their entry points on the small dataset."""

import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from pricewright import cli
from pricewright.boosting.estimator import BoostedTreesModel
from pricewright.boosting.settings import Settings
from pricewright.operators.splitting import split_train_validation_test
from pricewright.plans import end_to_end, ingest, tuning
from pricewright.plans.catalogue import event_quarantine_table, run_upsert_job
from pricewright.plans.features import (
    encode_new_listings,
    run_feature_job,
    run_mixed_layout_feature_job,
)
from pricewright.plans.offers import (
    MODEL_COLUMNS,
    NUMBERS,
    build_clean_table,
    build_model_table,
    valid_offers,
)
from pricewright.plans.profile import run_profile_job
from pricewright.plans.refresh import run_model_refresh_job
from pricewright.plans.scoring import apply_saved_models, run_scoring_job
from pricewright.plans.selection import run_selection_job
from pricewright.plans.training import run_training_job
from pricewright.plans.training_table import read_training_table
from pricewright.plans.validation import InvalidOffersError, quarantine_invalid
from pricewright.session import session_options
from pricewright.sources.csv import read_csv, read_header, read_numeric_csv
from pricewright.sources.tables import read_table
from tests import brute_force
from tests.helpers import (
    HEADER,
    assert_same_rows,
    csv_line,
    write_delivery_file,
    offers,
    rows,
    run_sql,
)

FAST_SETTINGS = Settings(n_estimators=6, max_depth=3, learning_rate=0.5)


@pytest.fixture(scope="module")
def raw_files(spark, small_data) -> str:
    return ingest.restore_deliveries(spark, small_data)


@pytest.fixture(scope="module")
def features_dir(spark, raw_files, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("features")
    run_feature_job(spark, raw_files, str(output_dir))
    return output_dir


def read_parquet(spark, path: Path):
    return spark.read.parquet(str(path))


def test_every_line_is_in_feature_tables_or_quarantine(spark, small_data, features_dir):
    data_line_count_sql = (
        "SELECT count(*) FROM laptop_csv_lines WHERE line_no > 1 AND line_bytes <> ''"
    )
    clean_df, model_df = (
        read_numeric_csv(spark, str(features_dir / name)) for name in ("clean", "model")
    )
    quarantine_dfs = [
        read_parquet(spark, features_dir / "quarantine" / name)
        for name in ("lines", "records")
    ]
    assert model_df.columns == MODEL_COLUMNS and clean_df.columns[:8] == list(NUMBERS)
    assert clean_df.count() == model_df.count()
    n_quarantined = sum(df.where("reason <> ''").count() for df in quarantine_dfs)
    assert (
        clean_df.count() + n_quarantined
        == run_sql(small_data, data_line_count_sql).fetchone()[0]
    )


def test_feature_job_rerun_overwrites_output(spark, tmp_path):
    for company in ("Acer", "Razer"):
        write_delivery_file(tmp_path / "in", 1, [HEADER, csv_line(company=company)])
        cli.main(["features", str(tmp_path / "in"), str(tmp_path / "out")])
    clean_df = read_numeric_csv(spark, str(tmp_path / "out" / "clean"))
    assert clean_df.count() == 1 and clean_df.columns[8:10] == [
        "company_Other",
        "typeName_Notebook",
    ]


def test_extra_columns_pass_through_to_clean_table(spark):
    raw_df = offers(spark, {}, {"ram": "?"}).selectExpr(
        "*", "'x' AS `shop.name`", "false AS valid"
    )
    clean_df = build_clean_table(valid_offers(raw_df))
    assert rows(clean_df.select("laptop_id", "`shop.name`", "valid")) == [
        (1, "x", False)
    ]


def test_mixed_layout_job_resolves_reordered_and_extra_columns_by_name(spark, tmp_path):
    names = [*HEADER.split(","), "shop.Name", "shop.name", "ScreenWidth"]
    values = [*csv_line().split(","), *"abc"]
    write_delivery_file(
        tmp_path / "in", 1, [",".join(reversed(names)), ",".join(reversed(values))]
    )
    write_delivery_file(
        tmp_path / "in", 2, [HEADER, csv_line(), csv_line(ram="?"), "1,2"]
    )
    result_df = run_mixed_layout_feature_job(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    first, second = result_df.orderBy("file_id").collect()
    assert first[2:-1] == second[2:-1] and second.extras == []
    assert first.extras == ["ScreenWidth=c", "shop.Name=a", "shop.name=b"]
    clean_df = read_csv(spark, str(tmp_path / "out" / "clean"))
    assert clean_df.columns[:8] == list(NUMBERS) and clean_df.columns[-3:] == [
        "ScreenWidth_",
        "shop.Name",
        "shop.name",
    ]
    assert {row[-3:] for row in clean_df.collect()} == {
        ("c", "a", "b"),
        (None, None, None),
    }
    assert read_header(spark, str(tmp_path / "out" / "model")) == MODEL_COLUMNS
    reasons = [
        read_parquet(spark, tmp_path / "out" / "quarantine" / name).first().reason
        for name in ("lines", "records")
    ]
    assert reasons == ["fields", "malformed ram"]


def test_profiling_and_digit_encoding_support_high_cardinality(spark, tmp_path, caplog):
    companies = [f"maker {number:05}" for number in range(10_050)]
    write_delivery_file(
        tmp_path / "in", 1, [HEADER, *(csv_line(company=name) for name in companies)]
    )
    profile_df = run_profile_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert profile_df.where("column_name = 'Company'").first().n_distinct == 10_050
    assert (
        read_parquet(spark, tmp_path / "out" / "company_counts").count() == 10_050
        and "left as text" in caplog.text
    )

    offers(spark, *({"company": name} for name in companies)).write.parquet(
        str(tmp_path / "laptops.parquet")
    )
    feed_df = offers(spark, {"company": companies[-1]}, {"company": "new"}).selectExpr(
        "*", "laptop_id AS event_id"
    )
    feed_df.write.parquet(str(tmp_path / "laptop_feed.parquet"))
    encoded_rows = rows(encode_new_listings(spark, str(tmp_path)))
    assert encoded_rows == [
        (1, 1, "0" * 10_049 + "1" * 6, 0),
        (2, 2, "0" * 10_050 + "1" * 5, 1),
    ]


def test_strict_validation_raises_and_records_reasons(spark, tmp_path):
    quarantine_invalid(offers(spark, {}), str(tmp_path), strict=True)
    with pytest.raises(InvalidOffersError):
        quarantine_invalid(
            offers(spark, {}, {"ram": "?", "gpu": None}), str(tmp_path), strict=True
        )
    reasons_df = read_parquet(spark, tmp_path).select("laptop_id", "product", "reason")
    assert rows(reasons_df) == [(2, "Plain 15", "malformed ram, missing gpu")]


def test_catalogue_csv_round_trip_preserves_data(spark, odd_data):
    expected = [
        tuple(None if value == "" or value != value else value for value in row)
        for row in run_sql(odd_data, "FROM laptops ORDER BY laptop_id").fetchall()
    ]
    assert (
        ingest.csv_round_trip(spark, odd_data).orderBy("laptop_id").collect()
        == expected
    )


def test_profile_job_writes_preview_distinct_values_and_counts(spark, tmp_path):
    companies = ["MSI", "Acer", "NA", "Acer"]
    for file_id in (2, 1):
        lines = [
            csv_line(laptop_id=10 * file_id + i, company=c)
            for i, c in enumerate(companies)
        ]
        write_delivery_file(tmp_path / "in", file_id, [HEADER, *lines])
    run_profile_job(spark, str(tmp_path / "in"), str(tmp_path))
    preview_df = read_parquet(spark, tmp_path / "first_records").select(
        "position", "laptop_ID"
    )
    distinct_df = read_parquet(spark, tmp_path / "distinct_values").where(
        "column_name = 'Company'"
    )
    counts_df = read_parquet(spark, tmp_path / "company_counts")
    assert rows(preview_df) == [(1, 10), (2, 11), (3, 12), (4, 13), (5, 20)]
    assert rows(distinct_df.select("position", "text_value")) == [
        (1, "MSI"),
        (2, "Acer"),
        (3, None),
    ]
    assert rows(counts_df.select("position", "value", "n")) == [
        (1, "Acer", 4),
        (2, "MSI", 2),
    ]
    assert read_header(spark, str(tmp_path / "clean"))[:2] == ["laptop_ID", "Inches"]


def test_selection_job_writes_both_correlation_matrices(spark, features_dir, tmp_path):
    selected_df = run_selection_job(
        spark, str(features_dir / "clean"), str(tmp_path), k=3
    )
    n_columns = len(read_header(spark, str(features_dir / "clean")))
    assert rows(selected_df)[-1] == (4, "Price_euros", 1.0)
    tables = ("ranking", "correlations", "chosen_correlations")
    assert [read_parquet(spark, tmp_path / name).count() for name in tables] == [
        n_columns,
        n_columns**2,
        16,
    ]


def test_selected_features_support_training_and_scoring(
    spark, raw_files, features_dir, tmp_path
):
    cli.main(
        ["select", str(features_dir / "clean"), str(tmp_path / "selection"), "-k", "5"]
    )
    cli.main(
        [
            "train",
            str(tmp_path / "selection" / "table"),
            str(tmp_path),
            "--settings",
            '{"n_estimators": 6}',
        ]
    )
    selected = [
        row.feature
        for row in read_parquet(spark, tmp_path / "selection" / "chosen")
        .orderBy("position")
        .collect()
    ]
    assert (
        BoostedTreesModel.load(str(tmp_path / "model")).getInputCols() == selected[:-1]
    )
    assert read_parquet(spark, tmp_path / "metrics").first().r2 > 0.2
    predictions_df = run_scoring_job(
        spark, raw_files, str(tmp_path / "model"), str(tmp_path / "scored")
    )
    assert (
        predictions_df.where("valid AND predicted > 0").count()
        == predictions_df.where("valid").count()
        > 0
    )


def test_training_accepts_arbitrary_label_key_and_feature_names(spark, tmp_path):
    records = [
        f"item{i},{i % 2},{['', 'NaN', '-Infinity', 1][i % 4]},7,{10 + 10 * (i % 2)}"
        for i in range(100)
    ]
    (tmp_path / "table.csv").write_text(
        "\n".join(["code,predicted,size,Size,cost", *records])
    )
    job_kwargs = {
        "settings": Settings(n_estimators=2, learning_rate=1.0),
        "label": "cost",
        "key": "code",
        "max_bins": 2,
    }
    scored = run_training_job(
        spark, str(tmp_path / "table.csv"), str(tmp_path / "out"), **job_kwargs
    ).collect()
    assert len(scored) == 10 and all(
        row[0].startswith("item") and abs(row.residual) < 0.1 for row in scored
    )
    assert BoostedTreesModel.load(str(tmp_path / "out" / "model")).getInputCols() == [
        "predicted",
        "size",
        "Size",
    ]


def test_split_without_ids_is_independent_of_input_partitioning(
    spark, features_dir, tmp_path
):
    def collect_test_rows(max_partition_bytes: int) -> list[tuple]:
        with session_options(
            spark, {"spark.sql.files.maxPartitionBytes": str(max_partition_bytes)}
        ):
            table = read_training_table(
                spark, str(features_dir / "model"), str(tmp_path)
            )
        return rows(
            split_train_validation_test(table.rows, ["laptop_id"]).where(
                "split_name = 'test'"
            )
        )

    assert collect_test_rows(5000) == collect_test_rows(2**27) != []


def test_refresh_publishes_best_model_that_scores_every_row(
    spark, small_data, tmp_path
):
    saved_trees_df = read_table(spark, small_data, "saved_trees")
    duplicated_df = saved_trees_df.union(
        saved_trees_df.withColumn("model_id", saved_trees_df.model_id + 1000)
    )
    duplicated_df.write.parquet(str(tmp_path / "trees"))
    inputs = [
        f"{small_data}/laptops.parquet",
        f"{small_data}/laptop_feed.parquet",
        str(tmp_path / "trees"),
    ]
    metrics = run_model_refresh_job(
        spark, *inputs, str(tmp_path), Settings(n_estimators=1)
    ).toPandas()
    eligible = metrics[
        (metrics.split_name == "validation") & (metrics.n == metrics.n_scored)
    ]
    (best_model_id,) = set(metrics[metrics.chosen].candidate)
    assert best_model_id == str(
        min(map(int, eligible[np.isclose(eligible.mae, eligible.mae.min())].candidate))
    )
    assert metrics.chosen.sum() == 2 and len(metrics) == 2 * (
        1 + duplicated_df.select("model_id").distinct().count()
    )

    model_df = build_model_table(valid_offers(read_table(spark, small_data, "laptops")))
    actual_df = (
        BoostedTreesModel.load(str(tmp_path / "model"))
        .transform(model_df)
        .select("laptop_id", "predicted")
    )
    expected_df = (
        apply_saved_models(spark, small_data)
        .where(f"model_id = {best_model_id}")
        .drop("model_id")
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("log_price", [False, True], ids=["price", "log price"])
def test_training_writes_reports_and_model_predicts_in_euros(
    spark, raw_files, features_dir, tmp_path, log_price
):
    model_csv = str(features_dir / "model")
    scored = run_training_job(
        spark, model_csv, str(tmp_path), FAST_SETTINGS, log_price
    ).toPandas()
    metrics, counts = (
        read_parquet(spark, tmp_path / name).first()
        for name in ("metrics", "row_counts")
    )
    assert metrics.n == len(scored) == math.ceil(counts.n_usable / 5) // 2
    assert metrics.mae == pytest.approx((scored.actual - scored.predicted).abs().mean())
    assert metrics.mape == pytest.approx((scored.residual.abs() / scored.actual).mean())
    assert metrics.r2 == pytest.approx(
        1 - (scored.residual**2).mean() / np.var(scored.actual)
    )
    assert sum(counts) == read_numeric_csv(spark, model_csv).count()
    expected_counts = {
        "set_aside": counts.n_set_aside,
        "learning_curve": 2 * FAST_SETTINGS.n_estimators,
        "residual_histogram": 10,
        "residual_density": 200,
    }
    assert {
        name: read_parquet(spark, tmp_path / name).count() for name in expected_counts
    } == expected_counts
    residuals = scored.residual.to_numpy()
    assert_same_rows(
        read_parquet(spark, tmp_path / "residual_histogram").collect(),
        brute_force.histogram(residuals),
    )
    assert_same_rows(
        read_parquet(spark, tmp_path / "residual_density").collect(),
        brute_force.density(residuals),
    )

    predictions = run_scoring_job(
        spark, raw_files, str(tmp_path / "model"), str(tmp_path / "scored")
    )
    predictions = predictions.toPandas()
    assert (predictions.valid == predictions.predicted.notna()).all()
    assert set(scored.predicted) <= set(predictions.predicted)


def test_interrupted_grid_search_resumes_unfinished_batches(
    spark, features_dir, tmp_path, monkeypatch
):
    grid = {"n_estimators": [2], "learning_rate": [0.01, None], "subsample": [0.8]}
    cross_validate = tuning.search.cross_validate
    batches = []

    def interrupt_second_call(rows, n_features, candidates, *args):
        batches.append(list(candidates))
        if len(batches) == 2:
            raise InterruptedError
        return cross_validate(rows, n_features, candidates, *args)

    def run_search():
        model_csv = str(features_dir / "model")
        return tuning.run_grid_search_job(
            spark, model_csv, str(tmp_path), grid, fits_per_batch=4
        )

    monkeypatch.setattr(tuning.search, "cross_validate", interrupt_second_call)
    with pytest.raises(InterruptedError):
        run_search()
    assert rows(run_search().select("candidate", "learning_rate", "rank")) == [
        (1, 0.01, 2),
        (2, 0.3, 1),
    ]
    assert batches == [[1], [2], [2]]
    best_settings = BoostedTreesModel.load(str(tmp_path / "model")).settings()
    assert best_settings == Settings(n_estimators=2, subsample=0.8)
    assert read_parquet(spark, tmp_path / "best_settings").first().candidate == 2


def test_resumed_pipeline_matches_uninterrupted_run(
    spark, raw_files, tmp_path, monkeypatch
):
    def run_pipeline(name: str, settings: Settings = FAST_SETTINGS):
        return end_to_end.run_end_to_end_job(
            spark, raw_files, str(tmp_path / name), settings
        ).collect()

    def interrupt(*_):
        raise InterruptedError

    uninterrupted_rows = run_pipeline("unbroken")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "fit_price_model", interrupt)
        run_pipeline("resumed")
    monkeypatch.setattr(end_to_end, "accept_deliveries", interrupt)
    assert_same_rows(run_pipeline("resumed"), uninterrupted_rows)
    assert sorted(
        run_pipeline("resumed", replace(FAST_SETTINGS, n_estimators=1))
    ) != sorted(uninterrupted_rows)


def test_feed_upsert_is_incremental_and_idempotent(spark, small_data, tmp_path):
    laptops_df, feed_df = (
        read_table(spark, small_data, name) for name in ("laptops", "laptop_feed")
    )
    single_batch_rows = run_upsert_job(
        spark, laptops_df, feed_df, str(tmp_path / "once")
    ).collect()
    for batch_filter in ("event_id % 2 = 1", "event_id % 2 = 0", "event_id % 3 = 0"):
        merged_df = run_upsert_job(
            spark, laptops_df, feed_df.where(batch_filter), str(tmp_path / "pieces")
        )
    assert_same_rows(merged_df.collect(), single_batch_rows)
    quarantine = event_quarantine_table(spark, str(tmp_path / "pieces"))
    invalid_events_df = (
        feed_df.where("laptop_id IS NULL OR changed_at IS NULL")
        .select("event_id")
        .distinct()
    )
    assert rows(quarantine.read().select("event_id")) == rows(invalid_events_df)


def test_cli_writes_report(spark, small_data, tmp_path):
    cli.main(["report", "first_rows", small_data, "--output", str(tmp_path)])
    assert read_parquet(spark, tmp_path / "first_rows").count() == 5
