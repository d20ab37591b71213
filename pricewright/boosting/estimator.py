"""Spark ML estimator and model for boosted trees, compatible with ``Pipeline`` and ``CrossValidator``."""

from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasRawPredictionCol,
    HasSeed,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, get, isnotnull

from pricewright.boosting import scoring
from pricewright.boosting.binning import DEFAULT_MAX_BINS
from pricewright.boosting.node_tables import to_ensemble, to_node_table
from pricewright.boosting.settings import SETTING_NAMES, Settings
from pricewright.boosting.training import FitSpec, train
from pricewright.boosting.trees import Ensemble
from pricewright.functions.numbers import is_finite, log_if_positive
from pricewright.operators.columns import (
    assemble_features,
    alias_by_position,
    require_columns,
)
from pricewright.operators.params import KeywordParams, param


class _BoostingParams(
    KeywordParams,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasRawPredictionCol,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    n_estimators = param("n_estimators", "the number of trees", TypeConverters.toInt)
    max_depth = param("max_depth", "the most levels below a root", TypeConverters.toInt)
    learning_rate = param(
        "learning_rate", "the factor on every leaf", TypeConverters.toFloat
    )
    min_child_weight = param(
        "min_child_weight", "the fewest rows in a child", TypeConverters.toInt
    )
    gamma = param("gamma", "the gain that a split must exceed", TypeConverters.toFloat)
    subsample = param(
        "subsample", "the share of rows drawn per tree", TypeConverters.toFloat
    )
    colsample_bytree = param(
        "colsample_bytree",
        "the share of features drawn per tree",
        TypeConverters.toFloat,
    )
    max_bins = param("max_bins", "the most bins per feature", TypeConverters.toInt)
    log_label = param(
        "log_label", "whether to fit the label's logarithm", TypeConverters.toBoolean
    )

    def _defaults(self) -> dict[str, Any]:
        return {
            **asdict(Settings()),
            "max_bins": DEFAULT_MAX_BINS,
            "log_label": False,
            "seed": 0,
        }

    def settings(self) -> Settings:
        return Settings(**{name: self.getOrDefault(name) for name in SETTING_NAMES})

    def _labelled(
        self, dataset: DataFrame, feature_cols: Sequence[str], **extra_cols: str
    ) -> DataFrame:
        """Assemble ``features`` and ``label``, apply ``log_label``, and keep rows with a finite label."""
        df = assemble_features(
            dataset, feature_cols, label=self.getLabelCol(), **extra_cols
        )
        label = col("label").cast("double")
        if self.getOrDefault(self.log_label):
            label = log_if_positive(label)
        return df.withColumn("label", label).filter(is_finite(col("label")))


class BoostedTrees(_BoostingParams, Estimator):
    """Squared-error gradient boosting on numeric input columns, by default all except the label.

    Rows with a missing feature value go to the right child at every split on that feature. With
    ``log_label``, the trees are fitted on the log of positive labels and predictions are converted
    back to the original scale. Set ``rawPredictionCol`` to also output the untransformed prediction.
    """

    def _fit(self, dataset: DataFrame) -> "BoostedTreesModel":
        feature_cols = [name for name in dataset.columns if name != self.getLabelCol()]
        if self.isSet(self.inputCols):
            feature_cols = self.getInputCols()
        (ensemble,) = train(
            self._labelled(dataset, feature_cols),
            len(feature_cols),
            [FitSpec(self.settings())],
            self.getOrDefault(self.max_bins),
            self.getSeed(),
        )
        return self._copyValues(BoostedTreesModel(ensemble, inputCols=feature_cols))


class BoostedTreesModel(_BoostingParams, Model):
    """A fitted ensemble and its feature names, persisted as parameters plus a node table."""

    def __init__(self, ensemble: Ensemble | None = None, **values: Any):
        super().__init__(**values)
        self.ensemble = ensemble

    def node_table(self, spark: SparkSession) -> DataFrame:
        return to_node_table(spark, self.ensemble, self.getInputCols())

    def learning_curve(
        self, dataset: DataFrame, group_col: str, metrics: Sequence[str] = ("mae",)
    ) -> DataFrame:
        """Return ``n`` and the metrics after each ``round``, grouped by the string column ``group_col``.

        Round 0 uses only the base score. Supported metrics are ``mae``, ``mse`` and ``logloss``,
        computed on the raw prediction scale.
        """
        labelled_df = self._labelled(
            dataset, self.getInputCols(), part=group_col
        ).filter(isnotnull("part"))
        errors_df = scoring.compute_stage_errors(
            labelled_df, scoring.iter_stages([self.ensemble]), 1, metrics
        )
        return errors_df.select(
            col("part").alias(group_col), col("stage").alias("round"), "n", *metrics
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.getInputCols())
        aliased_df, columns = alias_by_position(dataset)
        features = array(*(columns[name] for name in self.getInputCols())).cast(
            "array<double>"
        )
        scored_df = scoring.with_predictions(
            aliased_df.withColumn("features", features),
            scoring.iter_stages([self.ensemble]),
            1,
        )
        raw = get("predictions", 0)
        outputs = (
            {self.getRawPredictionCol(): raw}
            if self.isSet(self.rawPredictionCol)
            else {}
        )
        outputs[self.getPredictionCol()] = (
            exp(raw) if self.getOrDefault(self.log_label) else raw
        )
        return scored_df.select(*aliased_df.columns, *outputs.values()).toDF(
            *dataset.columns, *outputs
        )

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.node_table(self.sparkSession).write.parquet(f"{path}/nodes")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> BoostedTreesModel:
        model = super().load(path)
        nodes_df = self.sparkSession.read.parquet(f"{path}/nodes")
        model.ensemble = to_ensemble(nodes_df, model.getInputCols())
        return model
