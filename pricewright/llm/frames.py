"""Helpers for transforming an input DataFrame without column name collisions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampType,
)

from pricewright.operators.columns import (
    positional_names,
    require_columns,
    select_columns,
)

_HASHABLE = (StringType, BinaryType, NumericType, BooleanType, DateType, TimestampType)


def select_aliased(df: DataFrame, **columns: str) -> DataFrame:
    """Select and rename the columns given as ``new_name="name"``."""
    return select_columns(df, list(columns.values())).toDF(*columns)


class AliasedFrame:
    """A DataFrame with positional column aliases, so operators can add columns without name collisions."""

    def __init__(self, df: DataFrame):
        self._original = df
        self._neutral = positional_names(len(df.columns))
        self.table = df.toDF(*self._neutral)

    def __getitem__(self, name: str) -> Column:
        """Look up a column of ``table`` by its original name."""
        require_columns(self._original, [name])
        return col(self._neutral[self._original.columns.index(name)])

    def content_hash(self) -> Column:
        """Hash the row's primitive columns, for use as a tiebreaker between rows with the same id."""
        hashable_cols = [
            field.name
            for field in self.table.schema
            if isinstance(field.dataType, _HASHABLE)
        ]
        return xxhash64(lit(0), *hashable_cols)

    def restore(
        self, df: DataFrame, outputs: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Select the aliased columns of ``df`` under their original names.

        Each entry in ``outputs`` replaces the column of the same name or is appended.
        """
        remaining_outputs = dict(outputs or {})
        output_names = {name.lower() for name in remaining_outputs}
        columns = []
        for name, alias in zip(self._original.columns, self._neutral):
            if name in remaining_outputs:
                columns.append(remaining_outputs.pop(name).alias(name))
            elif name.lower() not in output_names:
                columns.append(col(alias).alias(name))
        return df.select(
            *columns, *(value.alias(name) for name, value in remaining_outputs.items())
        )
