"""Feature selection by absolute correlation with a target.

Inputs have the columns ``feature`` and ``r``, with one row per column of a feature table. Features
are ranked by descending absolute r, with ties broken by name. A feature with a null r is never selected.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnotnull, lit, row_number, when

from pricewright.operators.columns import select_columns
from pricewright.operators.correlation import target_correlations
from pricewright.operators.params import KeywordParams, param
from pricewright.operators.ranking import with_position, with_running_totals

N_SELECTED = 20


def _filter_candidate_features(correlations: DataFrame, target: str) -> DataFrame:
    return correlations.filter((col("feature") != target) & isnotnull("r")).withColumn(
        "abs_r", F.abs("r")
    )


def rank_features_by_correlation(
    correlations: DataFrame, target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``abs_r`` and a 1-based ``rank`` by descending ``abs_r``, excluding the target and null r."""
    ranked = with_position(
        _filter_candidate_features(correlations, target),
        [desc("abs_r"), "feature"],
        by,
        "rank",
    )
    return ranked.withColumn("rank", col("rank").cast("int"))


def select_top_features(
    correlations: DataFrame, target: str, k: int = N_SELECTED, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's top ``k`` features, ranked as in ``rank_features_by_correlation``.

    Each task shuffles only its local top ``k`` per group.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(desc("abs_r"), "feature"))
    return (
        _filter_candidate_features(correlations, target)
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
    )


def build_selection_ranking(
    correlations: DataFrame, target: str, k: int = N_SELECTED
) -> DataFrame:
    """Assign ``position`` by ascending absolute r, target last; flag the target and top ``k`` as ``selected``."""
    has_r = isnotnull("r")
    order_by = [col("feature") != target, F.abs("r").desc(), "feature"]
    ranked = with_running_totals(
        correlations.select("feature", "n", "r"),
        {"ranked": has_r.cast("long")},
        order_by,
    )
    rank = when(has_r, col("ranked_so_far"))
    return ranked.select(
        "feature",
        "n",
        F.abs("r").alias("abs_r"),
        (col("ranked_in_group") + 1 - rank).cast("int").alias("position"),
        coalesce(rank <= k + 1, lit(False)).alias("selected"),
    )


def collect_selected_names(ranking: DataFrame) -> list[str]:
    """Collect the names selected by ``build_selection_ranking`` in order: k features, then the target."""
    selected_rows = ranking.filter("selected").select("position", "feature").collect()
    return [feature for _, feature in sorted(selected_rows)]


class _SelectorParams(
    KeywordParams,
    HasInputCols,
    HasLabelCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Params shared by ``CorrelationSelector`` and ``CorrelationSelectorModel``."""


class CorrelationSelector(_SelectorParams, Estimator):
    """Selects the input columns most correlated with the label. All columns are candidates by default."""

    numFeatures = param(
        "numFeatures", "how many features to keep", TypeConverters.toInt
    )

    def _defaults(self) -> dict[str, Any]:
        return {"numFeatures": N_SELECTED}

    def _fit(self, dataset: DataFrame) -> "CorrelationSelectorModel":
        label_col = self.getLabelCol()
        candidates = (
            self.getInputCols() if self.isSet(self.inputCols) else dataset.columns
        )
        correlations = target_correlations(dataset, label_col, candidates)
        ranking = build_selection_ranking(
            correlations, label_col, self.getOrDefault(self.numFeatures)
        )
        return CorrelationSelectorModel(
            inputCols=candidates,
            labelCol=label_col,
            selected=collect_selected_names(ranking)[:-1],
        )


class CorrelationSelectorModel(_SelectorParams, Model):
    """Outputs non-candidate columns, then the selected features by ascending absolute r, then the label."""

    selected = param(
        "selected", "the chosen features, weakest first", TypeConverters.toListString
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        label_cols = [name for name in dataset.columns if name == self.getLabelCol()]
        passthrough_cols = [
            name
            for name in dataset.columns
            if name not in [*self.getInputCols(), *label_cols]
        ]
        return select_columns(
            dataset, [*passthrough_cols, *self.getOrDefault(self.selected), *label_cols]
        )
