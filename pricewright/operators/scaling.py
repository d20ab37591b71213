"""Standardisation of named columns using the training data's mean and population standard deviation."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from pricewright.functions.metrics import is_constant
from pricewright.functions.numbers import is_finite
from pricewright.operators.columns import (
    assemble_features,
    alias_by_position,
    require_columns,
)
from pricewright.operators.params import KeywordParams, param


class _ScalerParams(
    KeywordParams, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Params shared by ``ColumnScaler`` and ``ColumnScalerModel``."""


class ColumnScaler(_ScalerParams, Estimator):
    """Fits each column's mean and standard deviation on its finite values. Constant columns use a scale of 1."""

    def _fit(self, dataset: DataFrame) -> "ColumnScalerModel":
        input_cols = self.getInputCols()
        values = assemble_features(dataset, input_cols).select(posexplode("features"))
        value = col("col")
        constant = is_constant(value)
        stats = (
            values.filter(is_finite(value))
            .groupBy("pos")
            .agg(
                when(constant, F.min(value)).otherwise(avg(value)),
                when(constant, 1.0).otherwise(stddev_pop(value)),
            )
        )
        means = [None] * len(input_cols)
        stddevs = [None] * len(input_cols)
        for position, mean, stddev in stats.collect():
            means[position], stddevs[position] = mean, stddev
        return ColumnScalerModel(inputCols=input_cols, means=means, deviations=stddevs)


class ColumnScalerModel(_ScalerParams, Model):
    """Standardises the input columns in place. A column with no finite values at fit time becomes null."""

    means = param("means", "the mean of each input column", TypeConverters.toList)
    deviations = param(
        "deviations", "the deviation of each input column", TypeConverters.toList
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.getInputCols())
        aliased_df, columns = alias_by_position(dataset)
        for name, mean, stddev in zip(
            self.getInputCols(),
            self.getOrDefault(self.means),
            self.getOrDefault(self.deviations),
        ):
            columns[name] = try_divide(columns[name].cast("double") - mean, lit(stddev))
        return aliased_df.select(*columns.values()).toDF(*columns)
