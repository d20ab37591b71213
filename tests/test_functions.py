import csv
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, transform

from pricewright.functions import numbers, specs
from pricewright.functions.csv_fields import get_field_value, split_fields
from pricewright.functions.text import collapse_categories
from pricewright.sources.tables import create_small_table

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = create_small_table(spark, zip(values), f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            specs.screen_width,
            {"IPS 1920x1080": 1920, "1366": 1366, "1920x1080 IPS": None},
        ),
        (
            specs.screen_height,
            {"1366x768": 768, "1x2x3": 2, "1366": None, "1366X768": None},
        ),
        (specs.brand, {"Intel C5 2.5GHz": "Intel", " Intel": "", "": ""}),
        (
            specs.cpu_frequency,
            {"AMD A9 3GHz": 3.0, "Atom 900MHz": 900.0, "C5 2,5GHz": None},
        ),
        (
            specs.ram_gb,
            {"16GB": 16, "8 GB": 8, "08GB": 8, "1.5GB": None, "GB": None, "8": None},
        ),
        (
            specs.storage_gb,
            {"1.0TB Hybrid": 1024.0, "128GB SSD +  1TB HDD": 128.0, "1tb HDD": 1.0},
        ),
        (
            specs.storage_type,
            {"64GB Flash Storage": "Flash", "256GB  SSD": "", "256GB": None},
        ),
        (specs.weight_kg, {"1.37kg": 1.37, "2kg": 2.0, "4.4lb": 4.4, "?": None}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_specification_parsers(spark, function, cases):
    assert apply_column_function(spark, function, [*cases, None]) == [
        *cases.values(),
        None,
    ]


@few_examples
@given(st.lists(st.text("0019.+- \teEdfx", max_size=5), min_size=150, max_size=300))
def test_numeric_parsers_match_reference_regexes(spark, texts):
    texts = [
        *texts,
        "",
        " ",
        ".",
        "+",
        "- 1",
        "1 1",
        "1.",
        "-.5",
        "Infinity",
        "NaN",
        "٣",
    ]
    expected_integers = [
        int(t) if re.fullmatch(" *[+-]?[0-9]+ *", t) else None for t in texts
    ]
    expected_decimals = [
        float(t) if re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", t) else None
        for t in texts
    ]
    assert (
        apply_column_function(spark, numbers.parse_integer, texts) == expected_integers
    )
    assert (
        apply_column_function(spark, numbers.parse_decimal, texts) == expected_decimals
    )


def test_numeric_parsers_return_null_on_overflow(spark):
    boundary_values = [str(2**63 - 1), str(2**63), str(-(2**63))]
    assert apply_column_function(spark, numbers.parse_integer, boundary_values) == [
        2**63 - 1,
        None,
        -(2**63),
    ]
    assert apply_column_function(spark, numbers.parse_decimal, ["9" * 400]) == [None]


def test_log_is_null_unless_input_is_positive_and_finite(spark):
    values = [1.0, 0.0, -1.0, math.nan, math.inf, None]
    assert apply_column_function(spark, numbers.log_if_positive, values, "double") == [
        0.0,
        *[None] * 5,
    ]


def test_floor_to_multiple_handles_values_beyond_int64(spark):
    values = [-5.0, 100.0, 199.9, 1e30]
    floored = apply_column_function(
        spark, lambda x: numbers.floor_to_multiple(x, 100), values, "double"
    )
    assert floored == pytest.approx([-100, 100, 100, 1e30])


def test_categories_collapse_by_exact_value(spark):
    values = ["LG", "lg", " LG", None]
    collapsed = apply_column_function(
        spark, lambda x: collapse_categories(x, ["LG"], "Other"), values
    )
    assert collapsed == ["Other", "lg", " LG", None]


@few_examples
@given(
    st.lists(st.text('a,,"" \\', min_size=1, max_size=8), min_size=150, max_size=300)
)
def test_split_fields_matches_strict_csv_parser(spark, lines):
    def parse_strict_csv(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    def split_and_unquote(line):
        return transform(
            split_fields(line), lambda field: get_field_value(array(field), 0, [])
        )

    assert apply_column_function(spark, split_and_unquote, lines) == [
        parse_strict_csv(line) for line in lines
    ]
