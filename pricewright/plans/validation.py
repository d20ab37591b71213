"""Validate the catalogue's specification strings before feature extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, isnotnull, lit, stack, struct, when

from pricewright.functions.text import first_token, last_token, extract_unit
from pricewright.operators.columns import with_column_no_pushdown
from pricewright.plans.offers import (
    ALL_PARSED,
    KEY,
    SPEC_COLUMNS,
    SPECS,
    get_invalid_offers,
    get_parsed_spec,
    spec_error_reason,
    with_specs,
)
from pricewright.sources.scratch import scratch_folder
from pricewright.sources.tables import read_table, write_table

# Expected units for each numeric specification.
EXPECTED_UNITS = {
    "cpu_frequency": ["GHz"],
    "ram": ["GB"],
    "memory_size": ["GB", "TB"],
    "weight": ["kg"],
}


class InvalidOffersError(ValueError):
    """Raised when strict validation finds offers with unparseable specifications."""


def quarantine_invalid(offers: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Quarantine and return invalid raw offers, keeping all columns and adding a rejection reason."""
    return store_quarantine(get_invalid_offers(offers), path, strict)


def store_quarantine(invalid: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write and return the quarantine table. In strict mode, raise after writing if it is not empty."""
    quarantine = write_table(invalid, path)
    if strict and (n_invalid := quarantine.count()):
        raise InvalidOffersError(
            f"{n_invalid} offers have unreadable specifications; see {path}"
        )
    return quarantine


def list_spec_errors(offers: DataFrame) -> DataFrame:
    """Return one row per offer and specification column that fails to parse."""
    stack_args = [
        expr
        for name in SPEC_COLUMNS
        for expr in (lit(name), col(name), spec_error_reason(name))
    ]
    checks = stack(lit(len(SPEC_COLUMNS)), *stack_args).alias(
        "column_name", "raw_value", "reason"
    )
    return with_specs(offers).select(KEY, checks).filter(isnotnull("reason"))


def audit_units(offers: DataFrame) -> DataFrame:
    """Return the units found in each numeric specification, with row counts and value ranges.

    Raw strings are grouped and counted first, so each distinct value is parsed only once.
    """
    raw_specs = offers.select(
        *(col(SPECS[name].source).alias(name) for name in EXPECTED_UNITS)
    )
    counts = (
        raw_specs.unpivot([], raw_specs.columns, "feature", "text")
        .groupBy("feature", "text")
        .count()
    )
    text = col("text")
    parse_expr = when(lit(False), None)
    quantity_tokens = {
        "cpu_frequency": last_token(text),
        "memory_size": first_token(text),
    }
    for name, units in EXPECTED_UNITS.items():
        unit = extract_unit(quantity_tokens.get(name, text), len(units[0]))
        number = SPECS[name].parse(text)
        fields = {
            "unit": unit,
            "expected": unit.isin(units),
            "value": number.cast("double"),
        }
        parsed_struct = struct(*(value.alias(field) for field, value in fields.items()))
        parse_expr = parse_expr.when(col("feature") == name, parsed_struct)
    parsed_df = with_column_no_pushdown(counts, "reading", parse_expr).select(
        "feature", "count", "reading.*"
    )
    return (
        parsed_df.filter(isnotnull("value"))
        .groupBy("feature", "unit")
        .agg(
            F.sum("count").alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            every("expected").alias("expected"),
        )
    )


def parse_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each offer's specifications into numeric and categorical columns, with a ``valid`` flag."""
    offers = with_specs(read_table(spark, data_dir, "laptops"))
    return offers.select(
        KEY,
        *(get_parsed_spec(name).alias(name) for name in SPECS),
        col(ALL_PARSED).alias("valid"),
    )


def spec_rejects(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Quarantine the catalogue's invalid offers and return their parse errors."""
    laptops = read_table(spark, data_dir, "laptops")
    invalid_offers = quarantine_invalid(
        laptops, scratch_folder(spark, "quarantine"), strict
    )
    return list_spec_errors(invalid_offers.drop("reason"))


def spec_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the catalogue's units to catch unexpected ones, such as pounds or megahertz, before training."""
    return audit_units(read_table(spark, data_dir, "laptops"))
