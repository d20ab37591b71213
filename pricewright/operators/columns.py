"""Helpers for selecting and dropping columns by exact name.

Indicator column names come from data values, so they may contain dots, quotes and spaces, or differ
only in case. Spark resolves names case-insensitively; these helpers are case-sensitive.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit


def named(name: str) -> Column:
    """Return a quoted column reference, treating dots and backticks in the name literally."""
    return col("`" + name.replace("`", "``") + "`")


def positional_names(n_columns: int) -> list[str]:
    return [f"_c{position}" for position in range(n_columns)]


def alias_by_position(df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``df`` with positional aliases, and a mapping from original names to aliased columns."""
    aliases = positional_names(len(df.columns))
    return df.toDF(*aliases), dict(zip(df.columns, map(col, aliases)))


def has_case_collision(names: Sequence[str]) -> bool:
    return len({name.lower() for name in names}) < len(names)


@contextmanager
def exact_names(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a version of ``df`` that can be written even if column names differ only in case.

    On a case collision, an isolated case-sensitive session is used so other queries are unaffected.
    """
    if not has_case_collision(df.columns):
        yield df
        return
    spark = df.sparkSession
    view_name = f"exact_names_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for option, value in {
        **spark.conf.getAll,
        "spark.sql.caseSensitive": "true",
    }.items():
        if isolated_session.conf.isModifiable(option):
            isolated_session.conf.set(option, value)
    alias_by_position(df)[0].createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).toDF(*df.columns)
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def disambiguate_names(names: Sequence[str], ignore_case: bool = False) -> list[str]:
    """Make names unique by appending underscores to any that duplicate an earlier name."""
    seen, result = set(), []
    for name in names:
        while (normalized_name := name.lower() if ignore_case else name) in seen:
            name += "_"
        seen.add(normalized_name)
        result.append(name)
    return result


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    existing_cols = set(df.columns)
    if missing_cols := [name for name in names if name not in existing_cols]:
        raise ValueError(f"No such columns: {missing_cols}")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by exact name, in the given order."""
    require_columns(df, names)
    aliased_df, columns = alias_by_position(df)
    return aliased_df.select(*(columns[name] for name in names)).toDF(*names)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise an error if a column does not exist."""
    require_columns(df, names)
    return select_columns(df, [name for name in df.columns if name not in names])


def filter_equals(df: DataFrame, name: str, value: Any) -> DataFrame:
    """Filter to rows where the column equals ``value``. ``None`` matches no rows."""
    return df.filter(named(name) == lit(value))


def assemble_features(
    df: DataFrame, features: Sequence[str], **passthrough: str
) -> DataFrame:
    """Select the columns passed as ``new_name="name"``, followed by a ``features`` array of doubles."""
    require_columns(df, [*features, *passthrough.values()])
    aliased_df, columns = alias_by_position(df)
    feature_vector = array(*(columns[name] for name in features)).cast("array<double>")
    passthrough_cols = [
        columns[name].alias(new_name) for new_name, name in passthrough.items()
    ]
    return aliased_df.select(*passthrough_cols, feature_vector.alias("features"))


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column and block predicate pushdown so downstream filters do not recompute it.

    Catalyst pushes a filter below a projection by inlining the projection's expressions into the
    predicate, which repeats expensive parsing. Wrapping the expression in a generator prevents this.
    """
    return df.select("*", explode(array(expr)).alias(name))
