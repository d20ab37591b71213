"""Score ensembles on a DataFrame with a ``features`` array column, without shuffling its rows.

Trees are packed, since every Python worker holds a copy, and broadcast in pages of at most
``NODES_PER_PAGE`` nodes. One page is usually enough; larger models are scored in several passes,
with the partial predictions checkpointed in between.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, arrow_udf, lit, try_divide

from pricewright.boosting.trees import ROOT, Ensemble, PackedTree, Tree, make_leaves
from pricewright.functions.metrics import LOGLOSS_FLOOR
from pricewright.operators.arrays import as_matrix, as_vectors
from pricewright.session import ship_package
from pricewright.sources.scratch import checkpoint_dataframe

NODES_PER_PAGE = 4_000_000
_LOSSES = {
    "mae": lambda y, p: np.abs(y - p),
    "mse": lambda y, p: np.square(y - p),
    "logloss": lambda y, p: (
        -y * np.log(np.maximum(p, LOGLOSS_FLOOR))
        - (1 - y) * np.log(np.maximum(1 - p, LOGLOSS_FLOOR))
    ),
}


class Stage(NamedTuple):
    """One tree of one model. Models are indexed from 0, and their stages come in boosting order."""

    model: int
    number: int
    tree: Tree | PackedTree


def iter_stages(ensembles: Sequence[Ensemble]) -> Iterator[Stage]:
    """Yield the stages of each model. Stage 0 is a single leaf holding the base prediction."""
    for model_idx, ensemble in enumerate(ensembles):
        trees = [Tree(make_leaves([ROOT], values=ensemble.start)), *ensemble.trees]
        yield from (
            Stage(model_idx, stage_idx, tree) for stage_idx, tree in enumerate(trees)
        )


def with_predictions(
    df: DataFrame,
    stages: Iterable[Stage],
    n_models: int,
    nodes_per_page: int = NODES_PER_PAGE,
) -> DataFrame:
    """Add a ``predictions`` array column, with null for a model whose traversal hits a missing or invalid node."""
    *_, (df, last_page) = _iter_scoring_passes(df, stages, n_models, nodes_per_page)
    return _add_page_predictions(df, last_page)


def compute_stage_errors(
    df: DataFrame,
    stages: Iterable[Stage],
    n_models: int,
    metrics: Sequence[str],
    nodes_per_page: int = NODES_PER_PAGE,
) -> DataFrame:
    """Compute ``n`` and the metrics against ``label`` per ``model``, ``stage`` and string column ``part``.

    A row is excluded once its prediction becomes null. Tasks emit partial sums, not predictions.
    """
    passes = _iter_scoring_passes(
        df.select("part", "label", "features"), stages, n_models, nodes_per_page
    )
    loss_sums_df = reduce(
        DataFrame.union,
        (_sum_losses(pass_df, page, metrics) for pass_df, page in passes),
    )
    mean_cols = [try_divide(F.sum(name), F.sum("n")).alias(name) for name in metrics]
    return loss_sums_df.groupBy("model", "stage", "part").agg(
        F.sum("n").alias("n"), *mean_cols
    )


def _paginate_stages(
    stages: Iterable[Stage], nodes_per_page: int
) -> Iterator[list[Stage]]:
    page, n_nodes = [], 0
    for stage in stages:
        if page and n_nodes + len(stage.tree.nodes) > nodes_per_page:
            yield page
            page, n_nodes = [], 0
        page.append(stage._replace(tree=stage.tree.packed()))
        n_nodes += len(stage.tree.nodes)
    yield page


def _iter_scoring_passes(
    df: DataFrame, stages: Iterable[Stage], n_models: int, nodes_per_page: int
) -> Iterator[tuple[DataFrame, Broadcast]]:
    """Yield ``(df, page)`` per broadcast page, with ``predictions`` accumulated over earlier pages."""
    ship_package(df.sparkSession)
    df = df.withColumn("predictions", array_repeat(lit(0.0), n_models))
    page = None
    for page_stages in _paginate_stages(stages, nodes_per_page):
        if page is not None:
            df = checkpoint_dataframe(_add_page_predictions(df, page))
        page = df.sparkSession.sparkContext.broadcast(page_stages)
        yield df, page


def _add_page_predictions(df: DataFrame, page: Broadcast) -> DataFrame:
    @arrow_udf("array<double>")
    def score_page(features: pa.Array, predictions: pa.Array) -> pa.Array:
        x = as_matrix(features)
        pred_sums = as_matrix(predictions).T.copy()
        for stage in page.value:
            pred_sums[stage.model] += stage.tree.predict(x)
        return as_vectors(pred_sums.T)

    # Mark the UDF nondeterministic so Catalyst does not duplicate the call in filters on its result.
    return df.withColumn(
        "predictions", score_page.asNondeterministic()("features", "predictions")
    )


def _sum_losses(df: DataFrame, page: Broadcast, metrics: Sequence[str]) -> DataFrame:
    def sum_partition_losses(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stages, totals_by_part = page.value, {}
        for batch in batches:
            for part in batch["part"].unique():
                part_batch = batch.filter(pc.equal(batch["part"], part))
                x = as_matrix(part_batch["features"])
                pred_sums = as_matrix(part_batch["predictions"]).T.copy()
                labels = part_batch["label"].to_numpy()
                totals = totals_by_part.setdefault(
                    part.as_py(), np.zeros((1 + len(metrics), len(stages)))
                )
                for i, stage in enumerate(stages):
                    pred_sums[stage.model] += stage.tree.predict(x)
                    is_valid = ~np.isnan(pred_sums[stage.model])
                    y, p = labels[is_valid], pred_sums[stage.model][is_valid]
                    totals[:, i] += [
                        len(y),
                        *(_LOSSES[name](y, p).sum() for name in metrics),
                    ]
        keys = np.array([stage[:2] for stage in stages], np.int32).reshape(-1, 2).T
        for part, (n, *losses) in totals_by_part.items():
            columns = [*keys, pa.repeat(part, len(stages)), n.astype(np.int64), *losses]
            yield pa.record_batch(
                columns, names=["model", "stage", "part", "n", *metrics]
            )

    loss_schema = ", ".join(f"{name} double" for name in metrics)
    return df.mapInArrow(
        sum_partition_losses,
        f"model int, stage int, part string, n long, {loss_schema}",
    )
