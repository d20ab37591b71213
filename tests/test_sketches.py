"""Tests that approximate profiles match the exact results within their documented error bounds."""

import numpy as np
import pytest

from pricewright.equivalent_sql import load_sql
from pricewright.operators import sketches
from pricewright.plans import errors, profile
from pricewright.plans.offers import NUMBERS
from tests.helpers import run_sql

parametrize_odd_and_empty_tables = pytest.mark.parametrize(
    "tables", ["odd_data", "empty_data"]
)


@parametrize_odd_and_empty_tables
def test_distinct_counts_are_within_five_percent(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    exact = dict(run_sql(data_dir, load_sql("distinct_counts")).fetchall())
    column_info = run_sql(data_dir, load_sql("column_info")).fetchall()
    estimates = profile.approx_distinct_counts(spark, data_dir).collect()
    assert {row[:2] for row in estimates} == {
        (row[2], row[6]) for row in column_info if row[0] == "laptops"
    }
    for name, n_non_null, estimate in estimates:
        assert abs(estimate - exact[name]) <= (
            max(2, 0.05 * exact[name]) if n_non_null else 0
        )


@parametrize_odd_and_empty_tables
def test_finds_frequent_products(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    counts = run_sql(data_dir, load_sql("value_counts")).fetchall()
    exact = {value: n for column, value, n, _ in counts if column == "product"}
    total = sum(exact.values())
    estimates = profile.approx_frequent_products(spark, data_dir).collect()
    assert {row.product for row in estimates} >= {
        p for p, n in exact.items() if n > 0.005 * total
    }
    for product, estimate, n_total in estimates:
        assert exact[product] >= 0.003 * total and n_total == total
        assert abs(estimate - exact[product]) <= 0.002 * total


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id < 2400 THEN 'early' ELSE string(id) END AS name"
    df = spark.range(0, 300_000, numPartitions=6).selectExpr(name_expr)
    estimates = dict(
        sketches.frequent_values(df, "name", 0.004, 0.001).drop("n_total").collect()
    )
    assert estimates == pytest.approx({"": 100_000, "early": 1600}, abs=300)


@parametrize_odd_and_empty_tables
def test_percentiles_are_within_rank_error_bound(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    clean_features = run_sql(data_dir, load_sql("clean_features")).df()
    percentiles = (
        profile.approx_feature_quantiles(spark, data_dir).orderBy("pct").collect()
    )
    assert len(percentiles) == (101 * len(NUMBERS) if len(clean_features) else 0)
    previous = {}
    for feature, pct, n, value in percentiles:
        values = np.sort(clean_features[NUMBERS[feature]].dropna().astype(float))
        ranks = np.flatnonzero(values == value) + 1
        assert n == len(values) and np.abs(ranks - pct * n / 100).min() <= 0.002 * n + 1
        assert value == {0: values[0], 100: values[-1]}.get(pct, value)
        assert value >= previous.get(feature, value)
        previous[feature] = value


@parametrize_odd_and_empty_tables
def test_residual_density_error_is_within_one_percent_of_peak(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    group_cols = errors.RUN_AND_SPLIT
    exact = (
        run_sql(data_dir, load_sql("residual_density"))
        .df()
        .sort_values([*group_cols, "i"])
    )
    curves = (
        errors.approx_residual_density(spark, data_dir)
        .orderBy(*group_cols, "i")
        .toPandas()
    )
    np.testing.assert_allclose(curves.x, exact.x, rtol=1e-9, atol=1e-9)
    tolerance = 0.01 * exact.groupby(group_cols).density.transform("max")
    assert ((exact.density - curves.density.to_numpy()).abs() <= tolerance).all()
