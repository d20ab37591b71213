"""Exact data profiling: shape, completeness, cardinality and value frequencies.

NaN is treated as missing throughout. Results are returned as DataFrames, since a column may have
as many distinct values as the table has rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    stack,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    StructType,
)

from pricewright.functions.numbers import nan_to_null
from pricewright.operators.columns import named
from pricewright.operators.ranking import with_position

# Use one value column per type, so numbers compare numerically and long IDs keep their precision.
_VALUE_COLUMN_TYPES = {
    "text_value": "string",
    "number_value": "double",
    "integer_value": "long",
}
_METADATA_COLUMNS = ["position", "column_name", "data_type"]


def value_or_null(field: StructField) -> Column:
    return nan_to_null(named(field.name), field.dataType)


def aggregate_column_stats(
    df: DataFrame, stats_by_column: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute ``{column: {statistic: aggregate}}`` in a single pass, returning one row per column."""
    structs = [
        struct(
            lit(column).alias("column_name"),
            *(expr.alias(name) for name, expr in stats.items())
        )
        for column, stats in stats_by_column.items()
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def head(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows with their ``position``. Each task keeps only its local top ``n``."""
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(n).select(position, "*")


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"))


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's position, type and non-null count, along with the table's shape."""
    shape = {"n_rows": count("*"), "n_columns": lit(len(df.columns))}
    stats_by_column = {
        field.name: {
            **_build_column_metadata(position, field),
            **shape,
            "non_null": count(value_or_null(field)),
        }
        for position, field in enumerate(df.schema, 1)
    }
    return aggregate_column_stats(df, stats_by_column).select(
        *_METADATA_COLUMNS, *shape, "non_null"
    )


def value_frequencies(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` of each distinct value per column, including missing values.

    With ``order_by``, ``first_seen`` is the minimum sort key among the value's rows. Counts are
    partially aggregated before the shuffle, so frequent values do not cause skew.
    """
    stack_args = []
    for field in (df.schema[name] for name in columns):
        stack_args.append(lit(field.name))
        for value_col, data_type in _VALUE_COLUMN_TYPES.items():
            value = (
                value_or_null(field)
                if value_col == _get_value_column_name(field.dataType)
                else lit(None)
            )
            stack_args.append(value.cast(data_type))
    select_exprs = [
        stack(lit(len(columns)), *stack_args).alias("column_name", *_VALUE_COLUMN_TYPES)
    ]
    agg_exprs = [count("*").alias("n")]
    if order_by:
        select_exprs.append(
            (struct(*order_by) if len(order_by) > 1 else col(*order_by)).alias("key")
        )
        agg_exprs.append(F.min("key").alias("first_seen"))
    return (
        df.select(*select_exprs)
        .groupBy("column_name", *_VALUE_COLUMN_TYPES)
        .agg(*agg_exprs)
    )


def column_profile(frequencies: DataFrame, schema: StructType) -> DataFrame:
    """Profile each column's type, completeness and cardinality from its ``value_frequencies``."""
    has_value = coalesce(
        *(col(name).cast("string") for name in _VALUE_COLUMN_TYPES)
    ).isNotNull()
    totals = frequencies.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(has_value, col("n"))).alias("non_null"),
        count_if(has_value).alias("n_distinct"),
    )
    metadata = aggregate_column_stats(
        frequencies.sparkSession.range(1),
        {
            field.name: _build_column_metadata(position, field)
            for position, field in enumerate(schema, 1)
        },
    )
    profile = metadata.join(totals, "column_name", "left").fillna(0)
    return profile.select(*_METADATA_COLUMNS, "n_rows", "non_null", "n_distinct")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact distinct count of each column, excluding missing values."""
    profile = column_profile(value_frequencies(df, df.columns), df.schema)
    return profile.select("column_name", "n_distinct")


def in_first_seen_order(frequencies: DataFrame) -> DataFrame:
    """Add a per-column ``position`` to ``value_frequencies`` output, ordered by first occurrence."""
    return with_position(frequencies, ["first_seen"], by=["column_name"])


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value of the given string columns, ranked by descending frequency."""
    unpivoted = df.unpivot(
        [], [named(name) for name in columns], "column_name", "value"
    ).dropna()
    counts = unpivoted.groupBy("column_name", "value").agg(count("*").alias("n"))
    return with_position(counts, [desc("n"), "value"], by=["column_name"])


def _get_value_column_name(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "integer_value"
    return (
        "number_value"
        if isinstance(data_type, (DoubleType, FloatType))
        else "text_value"
    )


def _build_column_metadata(position: int, field: StructField) -> dict[str, Column]:
    data_type = field.dataType.simpleString().removesuffix("_ntz")
    return {"position": lit(position), "data_type": lit(data_type)}
