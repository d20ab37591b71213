"""Load a numeric CSV table as training data with a label, a row key and feature columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from pricewright.boosting.estimator import BoostedTreesModel
from pricewright.functions.numbers import finite_or_null
from pricewright.operators.columns import (
    positional_names,
    require_columns,
    select_columns,
    disambiguate_names,
)
from pricewright.operators.splitting import with_content_key
from pricewright.plans.offers import KEY, PRICE
from pricewright.plans.splits import has_usable_price, filter_usable_prices
from pricewright.sources.csv import read_numeric_csv
from pricewright.sources.scratch import materialized
from pricewright.sources.tables import write_tables


@dataclass(frozen=True)
class TrainingTable:
    """Usable training ``rows``, with the source columns renamed to ``inputs``, ``PRICE`` and ``KEY``."""

    rows: DataFrame
    features: list[str]
    label: str

    @property
    def inputs(self) -> list[str]:
        return positional_names(len(self.features))

    def save_model(self, model: BoostedTreesModel, path: str) -> None:
        """Save a model trained on ``inputs`` with the original column names, overwriting any existing model."""
        model.copy(
            {model.inputCols: self.features, model.labelCol: self.label}
        ).write().overwrite().save(path)


def read_training_table(
    spark: SparkSession,
    table_csv: str,
    output_dir: str,
    label: str = PRICE,
    key: str | None = None,
) -> TrainingTable:
    """Read a CSV table, treating all columns except ``label`` and the row ``key`` as features.

    Non-numeric features raise an error; null, NaN and infinite feature values are treated as missing.
    Rows without a positive label are written to ``set_aside`` and counted in ``row_counts``. The key
    defaults to the integer ``laptop_id``; if that column is absent, a key is derived from row content.
    """
    table = read_numeric_csv(spark, table_csv, text_columns=[key or KEY])
    require_columns(table, [label, key] if key else [label])
    key_columns = [name for name in table.columns if name == (key or KEY)]
    features = [name for name in table.columns if name not in (label, *key_columns)]
    input_columns = positional_names(len(features))
    df = select_columns(table, [*features, label, *key_columns]).toDF(
        *input_columns, PRICE, *(KEY for _ in key_columns)
    )
    if not key_columns:
        df = materialized(with_content_key(df, KEY))
    elif key_columns == [KEY]:
        df = df.withColumn(KEY, col(KEY).cast("long"))

    is_usable = has_usable_price()
    counts = df.agg(
        count_if(is_usable).alias("n_usable"), count_if(~is_usable).alias("n_set_aside")
    )
    rejected_df = df.filter(~is_usable).toDF(
        *disambiguate_names([*features, label, key or KEY], ignore_case=True)
    )
    write_tables(spark, output_dir, {"set_aside": rejected_df, "row_counts": counts})
    return TrainingTable(
        filter_usable_prices(df).withColumns(
            {name: finite_or_null(col(name)) for name in input_columns}
        ),
        features,
        label,
    )
