"""Tests on small inputs with hand-computed expected results."""

import math

import pytest
from pyspark.sql.functions import col, lit

from pricewright.operators import correlation, evaluation
from pricewright.operators.distributions import count_points_per_cell
from pricewright.operators.sparse_correlation import (
    encoded_correlation_matrix,
    sparse_correlation_matrix,
)
from pricewright.operators.splitting import with_content_key
from pricewright.plans import errors, selection, tuning
from pricewright.plans.offers import OFFER_CSV
from pricewright.plans.validation import audit_units
from pricewright.sources import files
from pricewright.sources.deliveries import infer_types, scan_lines
from pricewright.sources.tables import create_small_table
from pricewright.sources.workspace import Workspace
from tests.helpers import (
    HEADER,
    assert_same_rows,
    csv_line,
    write_delivery_file,
    offers,
    rows,
)

RUNS_SCHEMA = "run_id long, label_kind string"


def store(data_dir, **tables) -> str:
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_log_price_predictions_are_converted_to_euros(spark):
    runs = create_small_table(
        spark, [(1, "price"), (2, "log_price"), (3, "flag")], RUNS_SCHEMA
    )
    predictions = [
        (1, 500.0, 520.0),
        (2, math.log(800), math.log(640)),
        (2, 6.0, 1e4),
        (3, 1.0, 0.5),
        (4, 1.0, 1.0),
    ]
    result_df = errors.convert_predictions_to_euros(
        create_small_table(
            spark, predictions, "run_id long, actual double, predicted double"
        ),
        runs,
    )
    assert_same_rows(result_df.collect(), [(1, 500.0, 520.0, -1), (2, 800.0, 640.0, 1)])


def test_learning_curves_skip_missing_rounds(spark):
    staged_predictions = [(1.0, [0.5, 0.8]), (0.0, [0.5, None]), (None, [0.1])]
    df = create_small_table(
        spark, staged_predictions, "actual double, staged array<double>"
    )
    expected = [(1, 2, 0.5, math.log(2)), (2, 1, 0.2, -math.log(0.8))]
    assert_same_rows(evaluation.compute_learning_curves(df, []).collect(), expected)


def test_best_round_is_earliest_with_lowest_validation_mae(spark):
    maes_by_split = {"train": [9.0, 6.0, 4.0, 3.0], "validation": [9.5, 7.0, 7.0, 8.0]}
    points = [
        (1, split, n, mae)
        for split, maes in maes_by_split.items()
        for n, mae in enumerate(maes, 1)
    ]
    curves = create_small_table(
        spark, points, "run_id long, split_name string, round int, mae double"
    )
    assert rows(evaluation.select_best_rounds(curves, ["run_id"])) == [
        (1, 2, 7.0, 6.0, 4, 8.0)
    ]


def test_types_are_inferred_per_file_and_merged(spark, tmp_path):
    write_delivery_file(
        tmp_path,
        1,
        [
            HEADER,
            csv_line(inches=15, price_euros=1),
            csv_line(inches="NA", price_euros=2),
        ],
    )
    write_delivery_file(
        tmp_path, 2, [HEADER, csv_line(inches=15.6, price_euros="free")]
    )
    types = infer_types(scan_lines(spark, str(tmp_path), OFFER_CSV), OFFER_CSV).filter(
        "position IN (5, 13)"
    )
    assert set(
        rows(
            types.select("file_id", "position", "n_present", "data_type", "merged_type")
        )
    ) == {
        (1, 5, 1, "bigint", "double"),
        (2, 5, 1, "double", "double"),
        (1, 13, 2, "bigint", "string"),
        (2, 13, 1, "string", "string"),
    }


def test_audit_units_distinguishes_pounds_from_kilograms(spark):
    offers_df = offers(
        spark,
        *(
            {"weight": weight}
            for weight in ("2kg", "1.5kg", "2kg", "4.4lb", "heavy", None)
        ),
    )
    result_df = audit_units(offers_df).filter("feature = 'weight'").drop("feature")
    assert rows(result_df) == [("kg", 3, 1.5, 2.0, True), ("lb", 1, 4.4, 4.4, False)]


def test_scatter_cells_are_keyed_by_lower_bin_edges(spark):
    points = create_small_table(
        spark, [(0.0, 99.9), (49.9, 50.0), (50.0, -0.1)], "x double, y double"
    )
    cells = count_points_per_cell(points, [], 50, x=col("x"), y=col("y"))
    assert_same_rows(cells.collect(), [(0.0, 50.0, 2), (50.0, -50.0, 1)])


def test_fold_correlations_exclude_held_out_fold(spark):
    points = [(0, 0.0, 0.0), (1, 1.0, 2.0), (2, 2.0, 1.0)]
    moments = correlation.target_moments(
        create_small_table(spark, points, "fold int, x double, y double"),
        "y",
        by=["fold"],
    )
    result_df = correlation.correlations_from_moments(
        correlation.leave_each_fold_out(moments, "fold", 3), ["fold"]
    )
    assert rows(result_df.filter("feature = 'x'")) == [
        (0, "x", 2, -1.0),
        (1, "x", 2, 1.0),
        (2, "x", 2, 1.0),
    ]


def test_errors_are_aggregated_by_company_and_type(spark, tmp_path):
    predictions = [
        (1, 1, "test", 100.0, 90.0),
        (1, 1, "test", 100.0, 130.0),
        (1, 2, "test", 200.0, 150.0),
    ]
    data_dir = store(
        tmp_path,
        laptops=offers(spark, {"company": "Acer"}, {"company": "LG"}),
        model_runs=create_small_table(spark, [(1, "price")], RUNS_SCHEMA),
        price_estimates=create_small_table(
            spark,
            [*predictions, (1, 2, "train", 1.0, 9.0)],
            "run_id long, laptop_id long, split_name string, actual double, predicted double",
        ),
    )
    expected = [
        ("Acer", 2, 20.0, 0.2, -10.0),
        ("Other", 1, 50.0, 0.25, 50.0),
        ("Notebook", 3, 30.0, 0.65 / 3, 10.0),
    ]
    assert_same_rows(
        [row[2:] for row in errors.error_by_segment(spark, data_dir).collect()],
        expected,
    )


def test_frozen_features_are_compared_with_current_selection(spark, tmp_path):
    laptops = offers(
        spark,
        *(
            {"ram": f"{n}GB", "inches": float(n % 3), "price_euros": 100.0 * n}
            for n in (1, 2, 3)
        ),
    )
    result_df = selection.check_frozen_features(spark, store(tmp_path, laptops=laptops))
    assert rows(result_df.filter("status <> 'stale'")) == [
        ("Inches", "new", 0.5, 2),
        ("Ram", "kept", 1.0, 1),
    ]
    assert result_df.filter("status = 'stale' AND abs_r IS NULL").count() == 19


def test_best_parameters_selects_first_best_complete_run_and_fills_defaults(
    spark, tmp_path
):
    runs = create_small_table(
        spark, [(1, 9), (2, None), (3, 4), (4, 5)], "run_id long, max_depth int"
    )
    null_params = {
        name: lit(None) for name in tuning.SETTING_NAMES if name != "max_depth"
    }
    maes_by_run = {1: [3, 3, 3, 3], 2: [1, 1, 1, 3], 3: [3, 1, 1, 1], 4: [0, 0, 0]}
    predictions = [
        (run, fold, 0.0, float(mae))
        for run, maes in maes_by_run.items()
        for fold, mae in enumerate(maes)
    ]
    data_dir = store(
        tmp_path,
        model_runs=runs.withColumns(
            {
                "search_id": lit(7),
                **{name: x.cast("int") for name, x in null_params.items()},
            }
        ),
        fold_estimates=create_small_table(
            spark,
            predictions,
            "run_id long, fold_no int, actual double, predicted double",
        ),
    )
    assert rows(tuning.best_parameters(spark, data_dir)) == [
        (7, 2, -3.0, 2, 100, 6, 0.3, 1, 0.0, 1.0, 1.0)
    ]


def test_sparse_correlation_matrix_matches_dense(spark):
    numeric_exprs = [
        "1e9 + id % 7 AS big",
        "if(id % 3 = 0, id / 2, NULL) AS patchy",
        "double(NULL) AS void",
    ]
    flag_exprs = [
        "id % 2 AS a",
        "int(id % 3 = 0) AS A",
        "0 AS never",
        "1 AS always",
        "nullif(id % 2, 0) AS one",
    ]
    df = spark.range(30).selectExpr(*numeric_exprs, *flag_exprs)
    assert_same_rows(
        sparse_correlation_matrix(df).collect(),
        correlation.correlation_matrix(df).collect(),
    )


def test_encoded_correlation_matrix_handles_high_cardinality(spark):
    df = spark.range(4000).selectExpr(
        "string(id % 2000) AS kind", "double(id % 2000 = 7) AS price"
    )
    matrix = encoded_correlation_matrix(df, ["price"], {"kind": "kind"})
    counts = {
        row.r: row["count"]
        for row in matrix.filter("n = 4000").groupBy("r").count().collect()
    }
    assert counts == {1.0: 2003, round(-1 / 1999, 9): 2001**2 - 2003}


def test_duplicate_rows_get_unique_keys_regardless_of_partitioning(spark):
    df = create_small_table(
        spark, [(1, None)] * 7 + [(None, 1), (2, 2)], "a int, b int"
    )
    keyed_rows = rows(with_content_key(df, "key"))
    assert len({row[-1] for row in keyed_rows}) == 9 and [
        row[:2] for row in keyed_rows
    ] == rows(df)
    assert (
        rows(with_content_key(df.repartition(3), "key", copies_per_run=2)) == keyed_rows
    )


def test_workspace_cleans_up_only_temporary_tables(spark, tmp_path):
    with Workspace(spark, "example") as workspace:
        temp_df = workspace.store(spark.range(3))
        retained_df = workspace.keep(temp_df)
        temp_files = temp_df.inputFiles()
    assert retained_df.count() == 3 and not any(
        files.exists(spark, path) for path in temp_files
    )
    files.publish_bytes(spark, f"{tmp_path}/record", b"first")
    with pytest.raises(FileExistsError):
        files.publish_bytes(spark, f"{tmp_path}/record", b"second")
    assert (tmp_path / "record").read_bytes() == b"first"
