"""One-hot encoding into named 0/1 columns, with a vocabulary that can be saved and reused.

Spark ML's encoder outputs a single vector, orders values by frequency and drops a level. Here every
value gets a column ``<prefix>_<value>``, in code point order, so features can be selected by name.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    lpad,
    rpad,
    stack,
)

from pricewright.operators.columns import named
from pricewright.operators.joins import lookup_join
from pricewright.operators.params import KeywordParams, param
from pricewright.operators.ranking import with_position

# The default limit on indicator columns, which guards against encoding free text by mistake.
MAX_INDICATORS = 10_000


class TooManyIndicatorsError(ValueError):
    """Raised when encoding would exceed the maximum number of indicator columns."""


def indicator(category: Column, value: str) -> Column:
    """Return 1 where ``category`` equals ``value`` and 0 otherwise, including for null."""
    return category.eqNullSafe(value).cast("long")


def unpivot_categories(
    df: DataFrame, groups: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot non-null categories to ``prefix`` and ``value`` rows. ``groups`` maps prefix to column."""
    stack_args = [
        arg for prefix, name in groups.items() for arg in (lit(prefix), named(name))
    ]
    unpivoted = df.select(
        *keep, stack(lit(len(groups)), *stack_args).alias("prefix", "value")
    )
    return unpivoted.filter(col("value").isNotNull())


def build_vocabulary(df: DataFrame, groups: Mapping[str, str]) -> DataFrame:
    """Return each distinct category with its row count and its indicator's name and position."""
    counts = (
        unpivot_categories(df, groups)
        .groupBy("prefix", "value")
        .agg(count("*").alias("n"))
    )
    group_position = array_position(lit(list(groups)), col("prefix"))
    return with_position(counts, [group_position, "value"]).select(
        col("position").cast("int"),
        "prefix",
        "value",
        concat_ws("_", "prefix", "value").alias("feature"),
        "n",
    )


def encode_as_digits(
    df: DataFrame, vocabulary: DataFrame, groups: Mapping[str, str]
) -> DataFrame:
    """Replace the categorical columns with an ``indicators`` bit string and an ``n_unseen`` count.

    ``vocabulary`` is the materialised output of ``build_vocabulary``. It is joined rather than
    collected, so it can be of any size.
    """
    sizes = dict(vocabulary.groupBy("prefix").count().collect())
    passthrough_cols = [
        named(name) for name in df.columns if name not in groups.values()
    ]
    digits, unseen_flags, offset = [], [], 0
    for i, (prefix, column) in enumerate(groups.items()):
        index_col = f"_place_{i}"
        entries = vocabulary.filter(col("prefix") == prefix)
        entries = entries.select(
            col("value").alias(column), (col("position") - offset).alias(index_col)
        )
        df = lookup_join(df, entries, [column], "left")
        digits.append(_one_hot_string(col(index_col), sizes.get(prefix, 0)))
        unseen_flags.append((named(column).isNotNull() & isnull(index_col)).cast("int"))
        offset += sizes.get(prefix, 0)
    return df.select(
        *passthrough_cols,
        concat(*digits).alias("indicators"),
        sum(unseen_flags).alias("n_unseen"),
    )


def _one_hot_string(index: Column, length: int) -> Column:
    """Build a bit string with a 1 at the 1-based ``index``, or all zeros if it is 0 or null."""
    return rpad(lpad(lit("1"), coalesce(index, lit(0)), "0"), length, "0")


class _EncoderParams(
    KeywordParams, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    prefixes = param(
        "prefixes",
        "one prefix per input column; by default its name",
        TypeConverters.toListString,
    )

    def groups(self) -> dict[str, str]:
        """Return a mapping from prefix to input column."""
        columns = self.getInputCols()
        prefixes = (
            self.getOrDefault(self.prefixes) if self.isSet(self.prefixes) else columns
        )
        return dict(zip(prefixes, columns, strict=True))


class IndicatorEncoder(_EncoderParams, Estimator):
    """One-hot encoder that learns the vocabulary of string columns in a single aggregation."""

    max_indicators = param(
        "max_indicators", "the most columns to build", TypeConverters.toInt
    )

    def _defaults(self) -> dict[str, Any]:
        return {"max_indicators": MAX_INDICATORS}

    def _fit(self, dataset: DataFrame) -> "IndicatorEncoderModel":
        vocabulary = unpivot_categories(dataset, self.groups()).distinct()
        limit = self.getOrDefault(self.max_indicators)
        return IndicatorEncoderModel.from_vocabulary(vocabulary, self.groups(), limit)


class IndicatorEncoderModel(_EncoderParams, Model):
    """Replaces the input columns with indicator columns. Null and unseen values encode as all zeros."""

    categories = param(
        "categories", "the sorted values of each input column", TypeConverters.toList
    )

    @classmethod
    def from_vocabulary(
        cls,
        vocabulary: DataFrame,
        groups: Mapping[str, str],
        max_indicators: int = MAX_INDICATORS,
    ) -> "IndicatorEncoderModel":
        """Build a model from at most ``max_indicators`` rows of ``prefix`` and ``value``."""
        entries = (
            vocabulary.select("prefix", "value").limit(max_indicators + 1).toArrow()
        )
        if len(entries) > max_indicators:
            raise TooManyIndicatorsError(
                f"More than {max_indicators} category values would each get a column. "
                "Raise max_indicators, or drop or collapse the high-cardinality input."
            )
        categories = {prefix: [] for prefix in groups}
        for entry in entries.to_pylist():
            categories[entry["prefix"]].append(entry["value"])
        return cls(
            inputCols=list(groups.values()),
            prefixes=list(groups),
            categories=[sorted(values) for values in categories.values()],
        )

    def digits(self) -> Column:
        """Concatenate a row's indicators, in order, into a single bit string."""
        groups = self._vocabulary()
        return concat(
            *(
                _one_hot_string(self._place(column, values), len(values))
                for _, column, values in groups
            )
        )

    def n_unseen(self) -> Column:
        """Count the non-null, out-of-vocabulary values in a row."""
        return sum(
            self._place(category, values).eqNullSafe(0).cast("int")
            for _, category, values in self._vocabulary()
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = [name for name in dataset.columns if name not in self.getInputCols()]
        columns = [named(name) for name in names]
        for prefix, category, values in self._vocabulary():
            names += [f"{prefix}_{value}" for value in values]
            columns += [indicator(category, value) for value in values]
        if len(set(names)) < len(names):
            raise ValueError("An indicator would get the name of another column.")
        return dataset.select(*columns).toDF(*names)

    def _vocabulary(self) -> list[tuple[str, Column, list[str]]]:
        groups = self.groups()
        return list(
            zip(groups, map(named, groups.values()), self.getOrDefault(self.categories))
        )

    @staticmethod
    def _place(category: Column, values: list[str]) -> Column:
        """Return the 1-based index of ``category`` in ``values``: 0 if unseen, null if null."""
        return array_position(lit(values).cast("array<string>"), category).cast("int")
