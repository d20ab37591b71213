"""Laptop offer schema and the transformations that turn offers into features.

Offers are transformed in three stages:

* *valid offers* have parsed numeric columns and six categorical columns;
* the *clean table* has the numeric columns and one indicator column per category value;
* the *model table* has the 20 frozen features and the price.

Columns outside the offer schema, such as keys, are passed through as the leading columns.
"""

from collections.abc import Callable, Sequence
from functools import lru_cache, reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from pricewright.functions import specs
from pricewright.functions.numbers import finite_or_null
from pricewright.functions.text import collapse_categories
from pricewright.operators.columns import (
    alias_by_position,
    named,
    require_columns,
    with_column_no_pushdown,
)
from pricewright.operators.encoding import (
    MAX_INDICATORS,
    IndicatorEncoder,
    IndicatorEncoderModel,
    indicator,
)
from pricewright.sources.deliveries import DeliveryFormat
from pricewright.sources.tables import read_table, repartition_small_scan

KEY = "laptop_id"
PRICE = "Price_euros"
ALL_PARSED = "all_parsed"
UNPARSED = "unparsed_offer"

# Offer fields as (table column name, CSV header name, data type).
_OFFER_FIELDS = [
    ("laptop_id", "laptop_ID", LongType()),
    ("company", "Company", StringType()),
    ("product", "Product", StringType()),
    ("type_name", "TypeName", StringType()),
    ("inches", "Inches", DoubleType()),
    ("screen_resolution", "ScreenResolution", StringType()),
    ("cpu", "Cpu", StringType()),
    ("ram", "Ram", StringType()),
    ("memory", "Memory", StringType()),
    ("gpu", "Gpu", StringType()),
    ("op_sys", "OpSys", StringType()),
    ("weight", "Weight", StringType()),
    ("price_euros", "Price_euros", DoubleType()),
]
OFFER_SCHEMA = StructType(
    [StructField(name, data_type) for name, _, data_type in _OFFER_FIELDS]
)
OFFER_CSV = DeliveryFormat(
    OFFER_SCHEMA, tuple(header for _, header, _ in _OFFER_FIELDS), ("Inches",)
)

# Manufacturers grouped into the "Other" category.
SMALL_MAKERS = [
    "Razer",
    "Mediacom",
    "Microsoft",
    "Xiaomi",
    "Vero",
    "Chuwi",
    "Google",
    "Fujitsu",
    "LG",
    "Huawei",
]

# Clean table columns used as features to train the price models.
FROZEN_FEATURES = [
    "OpSys_No OS",
    "company_MSI",
    "CPU_BRAND_AMD",
    "CPU_BRAND_Intel",
    "GPU_BRAND_Intel",
    "GPU_BRAND_AMD",
    "company_Acer",
    "Weight",
    "Memory_Type_Flash",
    "typeName_Workstation",
    "typeName_Ultrabook",
    "GPU_BRAND_Nvidia",
    "typeName_Gaming",
    "Memory_Type_HDD",
    "CPU_FREQUENCY",
    "Memory_Type_SSD",
    "typeName_Notebook",
    "ScreenHeight",
    "ScreenWidth",
    "Ram",
]
MODEL_COLUMNS = [*FROZEN_FEATURES, PRICE]


class SpecParser(NamedTuple):
    """The source column and parsing function for a spec."""

    source: str
    parse: Callable[[Column], Column]


SPECS = {
    "screen_width": SpecParser("screen_resolution", specs.screen_width),
    "screen_height": SpecParser("screen_resolution", specs.screen_height),
    "cpu_brand": SpecParser("cpu", specs.brand),
    "cpu_frequency": SpecParser("cpu", specs.cpu_frequency),
    "ram": SpecParser("ram", specs.ram_gb),
    "memory_size": SpecParser("memory", specs.storage_gb),
    "memory_type": SpecParser("memory", specs.storage_type),
    "weight": SpecParser("weight", specs.weight_kg),
    "gpu_brand": SpecParser("gpu", specs.brand),
}
SPEC_COLUMNS = list(dict.fromkeys(source for source, _ in SPECS.values()))

# Numeric columns of the clean table, in order, mapped to their source offer field or parsed spec.
NUMBERS = {
    "Inches": "inches",
    "Ram": "ram",
    "Weight": "weight",
    PRICE: "price_euros",
    "ScreenWidth": "screen_width",
    "ScreenHeight": "screen_height",
    "CPU_FREQUENCY": "cpu_frequency",
    "Memory_Size": "memory_size",
}
# Indicator column prefixes of the clean table, in order, mapped to their categorical column.
CATEGORIES = {
    "company": "company",
    "typeName": "type_name",
    "CPU_BRAND": "cpu_brand",
    "GPU_BRAND": "gpu_brand",
    "OpSys": "op_sys",
    "Memory_Type": "memory_type",
}


def grouped_company() -> Column:
    return collapse_categories(col("company"), SMALL_MAKERS, "Other")


def get_parsed_spec(name: str) -> Column:
    """Return the column that ``with_specs`` adds for the given ``SPECS`` key."""
    return col(f"parsed_{name}")


def with_specs(offers: DataFrame) -> DataFrame:
    """Add the parsed spec columns and an ``ALL_PARSED`` flag that is true if every spec parsed."""
    require_columns(offers, SPEC_COLUMNS)
    exprs = _get_parser_expressions(offers.sparkSession.sparkContext)
    return with_column_no_pushdown(
        offers.withColumns(exprs), ALL_PARSED, reduce(and_, map(isnotnull, exprs))
    )


def spec_error_reason(source_col: str) -> Column:
    """Return ``missing`` or ``malformed`` for an invalid spec column, else null. Use after ``with_specs``."""
    null_checks = [
        get_parsed_spec(name).isNull()
        for name, (column, _) in SPECS.items()
        if column == source_col
    ]
    return when(isnull(source_col), "missing").when(
        reduce(or_, null_checks), "malformed"
    )


def get_invalid_offers(offers: DataFrame) -> DataFrame:
    """Return offers with any unparseable spec, keeping all input columns and adding a ``reason``."""
    return (
        with_specs(offers)
        .filter(~col(ALL_PARSED))
        .select(*map(named, offers.columns), _rejection_reason())
    )


def valid_offers(offers: DataFrame) -> DataFrame:
    """Return fully parsed offers with their ``NUMBERS`` and ``CATEGORIES`` columns, without a shuffle."""
    return with_specs(offers).filter(ALL_PARSED).select(*_valid_columns(offers))


def checked_offers(offers: DataFrame) -> DataFrame:
    """Parse all offers once, to be split by ``select_valid_rows`` and ``select_invalid_rows``.

    Only invalid offers retain their raw text, in the ``UNPARSED`` struct.
    """
    raw_struct = struct(
        *(name for name in offers.columns if name in OFFER_SCHEMA.names),
        _rejection_reason(),
    )
    return with_specs(offers).select(
        *_valid_columns(offers), when(~col(ALL_PARSED), raw_struct).alias(UNPARSED)
    )


def select_valid_rows(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(isnull(f"{UNPARSED}.reason")).drop(UNPARSED)


def select_invalid_rows(checked_df: DataFrame) -> DataFrame:
    passthrough_cols = checked_df.drop(
        KEY, UNPARSED, *NUMBERS, *CATEGORIES.values()
    ).columns
    return checked_df.filter(isnotnull(f"{UNPARSED}.reason")).select(
        *map(named, passthrough_cols), f"{UNPARSED}.*"
    )


def _rejection_reason() -> Column:
    errors = [
        concat(spec_error_reason(source), lit(f" {source}")) for source in SPEC_COLUMNS
    ]
    return concat_ws(", ", *errors).alias("reason")


def _valid_columns(offers: DataFrame) -> list[Column]:
    exprs = {
        "company": grouped_company(),
        "type_name": col("type_name"),
        "op_sys": col("op_sys"),
        "inches": finite_or_null(col("inches")),
        "price_euros": finite_or_null(col("price_euros")),
        **{name: get_parsed_spec(name) for name in SPECS},
    }
    return [
        *(
            named(name)
            for name in offers.columns
            if name == KEY or name not in OFFER_SCHEMA.names
        ),
        *(exprs[source].alias(name) for name, source in NUMBERS.items()),
        *(exprs[name].alias(name) for name in CATEGORIES.values()),
    ]


def read_valid_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue and return its valid offers."""
    return valid_offers(repartition_small_scan(read_table(spark, data_dir, "laptops")))


def fit_encoder(
    valid: DataFrame, max_indicators: int = MAX_INDICATORS
) -> IndicatorEncoderModel:
    """Fit the one-hot encoder that transforms valid offers into the clean table."""
    columns = list(CATEGORIES.values())
    prefixes = list(CATEGORIES)
    return IndicatorEncoder(
        inputCols=columns, prefixes=prefixes, max_indicators=max_indicators
    ).fit(valid)


def build_clean_table(
    valid: DataFrame, max_indicators: int = MAX_INDICATORS
) -> DataFrame:
    """One-hot encode valid offers, fitting a vocabulary of at most ``max_indicators`` values on them."""
    return fit_encoder(valid, max_indicators).transform(valid)


def build_feature_table(
    valid: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Build only the given clean table columns. No vocabulary is needed, so this works on any batch."""
    return valid.select(*keep, *map(_clean_column, columns)).toDF(*keep, *columns)


def build_model_table(valid: DataFrame, keep: Sequence[str] = (KEY,)) -> DataFrame:
    """Build the model table from valid offers."""
    return build_feature_table(valid, MODEL_COLUMNS, keep)


def select_frozen_features(clean_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the model table columns from a clean table, filling missing indicator columns with zeros."""
    require_columns(
        clean_df, [*keep, *(name for name in MODEL_COLUMNS if name in NUMBERS)]
    )
    aliased_df, columns_by_name = alias_by_position(clean_df)
    output_cols = [*keep, *MODEL_COLUMNS]
    zero = lit(0).cast("long")
    return aliased_df.select(
        *(columns_by_name.get(name, zero) for name in output_cols)
    ).toDF(*output_cols)


def with_snake_case_names(df: DataFrame) -> DataFrame:
    """Rename model table columns and the clean table's numeric columns to snake case."""
    return df.toDF(
        *(NUMBERS.get(name, name.lower().replace(" ", "_")) for name in df.columns)
    )


@lru_cache(maxsize=1)
def _get_parser_expressions(_context: SparkContext) -> dict[str, Column]:
    """Return the parser expressions, cached per context as they are large and every micro-batch needs them."""
    return {
        f"parsed_{name}": parse(col(source)) for name, (source, parse) in SPECS.items()
    }


def _clean_column(name: str) -> Column:
    if name in NUMBERS:
        return col(name)
    prefix = next(prefix for prefix in CATEGORIES if name.startswith(f"{prefix}_"))
    return indicator(col(CATEGORIES[prefix]), name.removeprefix(f"{prefix}_"))
