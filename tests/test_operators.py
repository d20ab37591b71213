import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit

from pricewright.operators import correlation, evaluation, profiling, splitting
from pricewright.operators.columns import drop_columns, select_columns
from pricewright.operators.distributions import histogram, kernel_density
from pricewright.operators.encoding import (
    IndicatorEncoder,
    IndicatorEncoderModel,
    build_vocabulary,
)
from pricewright.operators.joins import attach_columns, lookup_join
from pricewright.operators.ranking import with_position, with_running_totals
from pricewright.operators.scaling import ColumnScaler
from pricewright.operators.selection import build_selection_ranking
from pricewright.session import session_options
from tests.helpers import assert_same_rows, physical_plan, rows

NO_COALESCE_OPTIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_columns_are_resolved_by_exact_name(spark):
    df = spark.createDataFrame([(1, 2, 3)]).toDF("k_a", "k_A", "k.`b")
    assert rows(select_columns(df, ["k.`b", "k_A"])) == [(3, 2)]
    assert drop_columns(df, ["k_a"]).columns == ["k_A", "k.`b"]
    with pytest.raises(ValueError, match="K_A"):
        drop_columns(df, ["K_A"])


def test_attach_columns_rejects_name_collision(spark):
    df = spark.range(1).withColumn("size", lit(1))
    with pytest.raises(ValueError, match="size"):
        attach_columns(df, df, "id")


@pytest.mark.parametrize("key_type", ["long", "int", "string"])
def test_stored_table_join_matches_left_join_on_edge_cases(spark, key_type):
    records = [(i / 2, i, f" {i} ") for i in range(40)] + [
        (None, None, ""),
        (0.5, 1, None),
        (0.5, 9, None),
    ]
    df = spark.createDataFrame(records, "cell double, id long, `a.b` string")
    other_records = [
        (1, math.nan, "x"),
        (2, math.inf, ""),
        (2, None, None),
        (None, 1.0, "y"),
        (99, 2.0, "z"),
    ]
    other_df = spark.createDataFrame(
        other_records, "id long, bits double, `c.d` string"
    )
    other_df = other_df.withColumn("id", col("id").cast(key_type))
    for left, right in (
        (df, other_df),
        (df, other_df.limit(0)),
        (df.limit(0), other_df.limit(0)),
    ):
        actual_df = attach_columns(left, right, "id", stored=True)
        expected_df = attach_columns(left, right, "id")
        assert actual_df.schema == expected_df.schema
        assert_same_rows(rows(actual_df), rows(expected_df))


def test_stored_table_join_skips_unselective_prefilter(spark, monkeypatch):
    def uses_prefilter(n_left_rows: int, n_right_rows: int) -> bool:
        right_df = spark.range(n_right_rows).withColumn("size", lit(1))
        return "Union" in physical_plan(
            attach_columns(spark.range(n_left_rows), right_df, "id", stored=True)
        )

    monkeypatch.setattr("pricewright.operators.joins._MOST_FILTERED_KEYS", 100)
    assert (
        uses_prefilter(100, 25)
        and not uses_prefilter(100, 90)
        and not uses_prefilter(1000, 250)
    )


def test_lookup_join_is_salted_above_broadcast_threshold(spark):
    facts_df = spark.range(300).selectExpr("if(id < 100, 0, id) AS key", "id")
    lookup_df = spark.range(0, 300, 2).selectExpr("id AS key", "string(id) AS text")
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted_df = lookup_join(
            facts_df, lookup_df, ["key"], "left", broadcast_bytes=100
        )
        assert "Broadcast" not in physical_plan(salted_df)
        assert "Broadcast" in physical_plan(lookup_join(facts_df, lookup_df, ["key"]))
        assert rows(salted_df) == rows(facts_df.join(lookup_df, "key", "left"))


def test_positions_and_running_totals_continue_across_partitions(spark):
    df = spark.range(200).selectExpr("id", "if(id % 10 = 0, NULL, 'hot') AS kind")
    with session_options(spark, NO_COALESCE_OPTIONS):
        numbered_df = with_position(df, [desc("id")], by=["kind"])
        totals_df = with_running_totals(
            numbered_df, {"sum": col("id")}, [desc("id")], by=["kind"]
        )
    expected = []
    for kind in (None, "hot"):
        ids = [i for i in reversed(range(200)) if (i % 10 == 0) == (kind is None)]
        totals = enumerate(zip(ids, accumulate(ids)), 1)
        expected += [
            (i, kind, position, total, sum(ids)) for position, (i, total) in totals
        ]
    assert_same_rows(totals_df.collect(), expected)


def test_null_and_unseen_categories_encode_as_zeros(spark):
    train_df = spark.createDataFrame([("b",), ("a",), (None,)], "kind string")
    encoder = IndicatorEncoder(inputCols=["kind"], prefixes=["p"]).fit(train_df)
    test_df = spark.createDataFrame(
        enumerate(["b", "a", None, "c"]), "id int, kind string"
    )
    assert encoder.transform(test_df).columns == ["id", "p_a", "p_b"]
    assert rows(encoder.transform(test_df)) == [
        (0, 0, 1),
        (1, 1, 0),
        (2, 0, 0),
        (3, 0, 0),
    ]
    summary_df = test_df.select("id", encoder.digits(), encoder.n_unseen())
    assert rows(summary_df) == [(0, "01", 0), (1, "10", 0), (2, "00", 0), (3, "00", 1)]


def test_encoder_rejects_vocabulary_above_max_indicators(spark):
    vocabulary = build_vocabulary(
        spark.range(5).selectExpr("string(id) AS kind"), {"p": "kind"}
    )
    with pytest.raises(ValueError, match="More than 4"):
        IndicatorEncoderModel.from_vocabulary(
            vocabulary, {"p": "kind"}, max_indicators=4
        )


def test_profiles_compare_numbers_by_value_and_text_exactly(spark):
    values = [
        (2**62, 0.0, "a"),
        (2**62 + 1, -0.0, "A"),
        (None, math.nan, ""),
        (None, None, None),
    ]
    df = spark.createDataFrame(values, "id long, size double, `the.name` string")
    assert rows(profiling.table_shape(df)) == [(4, 3)]
    assert rows(profiling.distinct_counts(df)) == [
        ("id", 2),
        ("size", 1),
        ("the.name", 3),
    ]


def test_scaler_uses_population_stddev_and_maps_constants_to_zero(spark):
    df = spark.createDataFrame(
        [(x, 229.9, None) for x in range(3)], "x int, c double, e double"
    )
    scaled_df = ColumnScaler(inputCols=df.columns).fit(df).transform(df)
    assert_same_rows(
        scaled_df.collect(), [(z * math.sqrt(1.5), 0.0, None) for z in (-1, 0, 1)]
    )


@pytest.mark.parametrize(
    ("n", "sizes"),
    [(1, (0, 1, 0)), (2, (1, 1, 0)), (11, (8, 2, 1)), (2000, (1600, 200, 200))],
)
def test_splits_have_exact_sizes(spark, n, sizes):
    counts = Counter(
        name
        for _, name in splitting.split_train_validation_test(
            spark.range(n), ["id"]
        ).collect()
    )
    assert (counts["train"], counts["validation"], counts["test"]) == sizes


def test_split_depends_on_seed_not_partitioning(spark):
    df = spark.range(3000).selectExpr("id div 100 AS a", "id % 100 AS b")
    split_rows = rows(splitting.split_holdout(df, ["a", "b"]))
    assert split_rows == rows(splitting.split_holdout(df.repartition(7), ["a", "b"]))
    assert split_rows != rows(splitting.split_holdout(df, ["a", "b"], seed=1))
    holdout_counts = Counter(a for a, _, name in split_rows if name == "holdout")
    assert holdout_counts.total() == 600 and all(
        abs(holdout_counts[a] - 20) <= 15 for a in range(30)
    )


def test_bucket_refinement_finds_block_boundaries(spark):
    sizes = {"a": 1, "b": 7000, "c": 0, "d": 22_998, "e": 1}
    order = splitting.ShuffledOrder(spark.range(30_000), ["id"], rows_per_bucket=2)
    expected_label = splitting.block_label_at(col("position"), sizes)
    assert (
        order.with_position().where(order.block_label(sizes) == expected_label).count()
        == 30_000
    )


def test_rejects_duplicate_keys_exceeding_bucket_size(spark):
    order = splitting.ShuffledOrder(
        spark.range(9).selectExpr("1 AS id"), ["id"], rows_per_bucket=2
    )
    with pytest.raises(ValueError, match="unique"):
        order.block_label({"a": 4})


def test_remainder_rows_are_assigned_to_first_folds(spark):
    folds_df = splitting.assign_train_folds(spark.range(13), ["id"], 4)
    assert rows(folds_df.groupBy("fold_no").count()) == [(0, 3), (1, 3), (2, 2), (3, 2)]


def test_correlations_are_pairwise_and_stable_under_large_offset(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.integers(0, 50, (400, 3)) * 1.0, columns=["a", "b", "c"])
    pdf = pdf.assign(b=pdf.a + pdf.b, constant=229.9).mask(rng.random((400, 4)) < 0.3)
    pdf["never_with_a"] = pdf.c.where(pdf.a.isna())
    n = pdf.notna().T @ pdf.notna().astype(int)
    r = pdf.drop(columns="constant").corr()
    expected = [
        (
            a,
            b,
            int(n[a][b]),
            float(round(r[a][b], 9)) if n[a][b] and a in r and b in r else None,
        )
        for a in pdf
        for b in pdf
    ]
    df = spark.createDataFrame(pdf.assign(b=pdf.b + 1e14)).repartition(5)
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(correlation.correlation_matrix(df).collect(), expected)


def test_categorical_correlations_match_one_hot_encoding(spark):
    values = [
        ("a", "x", 1.0),
        ("A", "x", 5.0),
        ("a", "x", 2.0),
        (None, "x", 9.0),
        ("b", "x", None),
    ]
    df = spark.createDataFrame(values, "kind string, same string, y double")
    encoded_df = IndicatorEncoder(inputCols=["kind", "same"]).fit(df).transform(df)
    actual_df = correlation.target_correlations(
        df, "y", categories={"kind": "kind", "same": "same"}
    )
    assert_same_rows(
        actual_df.collect(), correlation.target_correlations(encoded_df, "y").collect()
    )


def test_selection_ranks_target_highest_and_breaks_ties_alphabetically(spark):
    values = [
        ("y", 9, 1.0),
        ("a", 9, -1.0),
        ("c", 9, 0.5),
        ("b", 9, -0.5),
        ("constant", 9, None),
    ]
    ranking_df = build_selection_ranking(
        spark.createDataFrame(values, "feature string, n int, r double"), "y", 2
    )
    assert rows(ranking_df.select("feature", "position", "selected")) == [
        ("a", 3, True),
        ("b", 2, True),
        ("c", 1, False),
        ("constant", None, False),
        ("y", 4, True),
    ]


def test_metrics_match_hand_computed_values(spark):
    values = [
        (100.0, 110.0),
        (200.0, 190.0),
        (300.0, 330.0),
        (400.0, 360.0),
        (1.0, math.nan),
    ]
    predictions_df = spark.createDataFrame(values, "actual double, predicted double")
    expected = (4, 22.5, 675, 0.0875, 0.946, 25.860201)
    assert tuple(evaluation.evaluate(predictions_df).first()) == pytest.approx(expected)
    assert rows(evaluation.compute_rounded_metrics(predictions_df)) == [
        (4, 22.5, 8.75, 0.95)
    ]


def test_histogram_includes_max_in_last_bin_and_pads_constant_range(spark):
    bins = histogram(spark.range(11), col("id")).orderBy("bin").collect()
    assert [row.n for row in bins] == [1] * 9 + [2]
    assert sum(row.density * (row.hi - row.lo) for row in bins) == pytest.approx(1)
    constant_bins_df = histogram(spark.range(3), lit(7), bins=2).drop("density")
    assert rows(constant_bins_df) == [(1, 6.5, 7.0, 0), (2, 7.0, 7.5, 3)]


@pytest.mark.parametrize(("approximate", "tolerance"), [(False, 1e-9), (True, 0.01)])
def test_kernel_density_matches_brute_force_sum(spark, approximate, tolerance):
    rng = np.random.default_rng(5)
    groups = {
        "pair": np.array([1.0, 2.0]),
        "skewed": rng.lognormal(0, 1, 2000),
        "outliers": np.append(rng.normal(0, 1, 5000), [-3e6, 1e7]),
    }
    values = [(name, float(value)) for name, group in groups.items() for value in group]
    df = spark.createDataFrame(values, "name string, e double")
    curves = kernel_density(df, col("e"), ["name"], approximate=approximate).toPandas()
    for name, samples in groups.items():
        curve = curves[curves.name == name].sort_values("i")
        bandwidth = samples.std(ddof=1) * len(samples) ** -0.2
        x = np.linspace(
            samples.min() - 3 * bandwidth, samples.max() + 3 * bandwidth, 200
        )
        exact = np.exp(-(((x[:, None] - samples) / bandwidth) ** 2) / 2).mean(
            axis=1
        ) / (bandwidth * math.sqrt(2 * math.pi))
        np.testing.assert_allclose(curve.x, x, rtol=1e-9)
        np.testing.assert_allclose(
            curve.density, exact, atol=max(tolerance * exact.max(), 1e-15)
        )
