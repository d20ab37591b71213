"""Represent boosted models as tables with one row per node, for auditing, import and export.

The columns are ``tree``, ``node``, ``feature``, ``threshold`` and ``leaf_value``. Tree 0 holds the
base score. A node with a null feature is a leaf; node k routes values at or below its threshold to
node 2k and all others to 2k + 1. Exported tables also include each node's ``n`` and ``gain``.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from pricewright.boosting import scoring
from pricewright.boosting.scoring import NODES_PER_PAGE, Stage
from pricewright.boosting.trees import LEAF, NODE, Ensemble, Tree
from pricewright.functions.numbers import finite_or_null, is_finite

MAX_TREES = 1_000_000


def to_node_table(
    spark: SparkSession, ensemble: Ensemble, features: Sequence[str]
) -> DataFrame:
    stages = list(scoring.iter_stages([ensemble]))
    nodes = np.concatenate([stage.tree.nodes for stage in stages])
    nodes["n"][0] = nodes["n"].max()
    columns = {
        name: pa.array(nodes[name].copy(), from_pandas=True) for name in NODE.names
    }
    columns["feature"] = pa.array([None, *features], pa.string()).take(
        nodes["feature"] - LEAF
    )
    tree_ids = np.arange(len(stages), dtype=np.int32).repeat(
        [len(s.tree.nodes) for s in stages]
    )
    return spark.createDataFrame(pa.table({"tree": tree_ids, **columns}))


def to_ensemble(nodes_df: DataFrame, features: Sequence[str]) -> Ensemble:
    """Rebuild an ensemble from a node table. This is the inverse of ``to_node_table``."""
    models = ExternalModels(nodes_df.withColumn("model_id", lit(0)), features)
    base_tree, *trees = (stage.tree for stage in models.stages())
    return Ensemble(float(base_tree.nodes["leaf_value"][0]), trees)


class ExternalModels:
    """Externally trained models, read from a possibly malformed node table with a ``model_id`` column.

    A missing node, an unknown feature, or a non-finite threshold or leaf value produces a null
    prediction for rows whose decision path reaches it. Nodes are fetched one page at a time.
    """

    def __init__(
        self,
        nodes_df: DataFrame,
        features: Sequence[str],
        nodes_per_page: int = NODES_PER_PAGE,
        max_trees: int = MAX_TREES,
    ):
        self._nodes = nodes_df
        self._features = list(features)
        self._nodes_per_page = nodes_per_page
        tree_sizes_df = nodes_df.groupBy("model_id", "tree").count()
        self._tree_sizes = sorted(tree_sizes_df.limit(max_trees + 1).collect())
        if len(self._tree_sizes) > max_trees:
            raise ValueError(
                f"More than {max_trees} trees; raise max_trees or apply fewer models at once."
            )
        self._model_ids = sorted({row.model_id for row in self._tree_sizes})
        if any(n_nodes > nodes_per_page for _, _, n_nodes in self._tree_sizes):
            raise ValueError(
                f"A single tree has more than {nodes_per_page} nodes; raise nodes_per_page."
            )

    def predict(self, df: DataFrame) -> DataFrame:
        """Return each row once per model, replacing ``features`` with ``model_id`` and ``predicted``."""
        scored_df = scoring.with_predictions(
            df, self.stages(), len(self._model_ids), self._nodes_per_page
        )
        passthrough_cols = [name for name in df.columns if name != "features"]
        exploded_df = scored_df.select(
            *passthrough_cols, posexplode("predictions").alias("model", "predicted")
        )
        return exploded_df.select(self._model_id(), *passthrough_cols, "predicted")

    def errors_by_tree(self, df: DataFrame) -> DataFrame:
        """Return ``n``, ``mae`` and ``mse`` against ``label`` for each model truncated after each ``tree``."""
        errors_df = scoring.compute_stage_errors(
            df.withColumn("part", lit("")),
            self.stages(),
            len(self._model_ids),
            ["mae", "mse"],
            self._nodes_per_page,
        ).select(self._model_id(), col("stage").alias("tree"), "n", "mae", "mse")
        trees_df = self._nodes.select("model_id", "tree").distinct()
        return trees_df.join(errors_df, ["model_id", "tree"], "left").fillna({"n": 0})

    def as_ensemble(self, model_id: int) -> Ensemble:
        """Return one model, including invalid nodes. Tree 0 stays a tree, as it might not be a single leaf."""
        model = ExternalModels(
            self._nodes.where(col("model_id") == model_id), self._features
        )
        return Ensemble(0.0, [stage.tree for stage in model.stages()])

    def stages(self) -> Iterator[Stage]:
        """Yield a stage for every tree, ordered by model id and tree id."""
        index_by_model_id = {
            model_id: index for index, model_id in enumerate(self._model_ids)
        }
        ends = np.cumsum([n_nodes for _, _, n_nodes in self._tree_sizes])
        pages = groupby(
            zip(ends // self._nodes_per_page, self._tree_sizes), lambda pair: pair[0]
        )
        for _, page in pages:
            tree_sizes = [row for _, row in page]
            nodes = self._fetch(tree_sizes[0], tree_sizes[-1])
            trees = np.split(
                nodes, np.cumsum([n_nodes for _, _, n_nodes in tree_sizes])
            )
            for (model_id, tree_id, _), tree in zip(tree_sizes, trees):
                yield Stage(
                    index_by_model_id[model_id], tree_id, Tree(tree[tree["node"] > 0])
                )

    def _model_id(self) -> Column:
        return get(lit(self._model_ids).cast("array<long>"), col("model")).alias(
            "model_id"
        )

    def _fetch(self, first: tuple, last: tuple) -> np.ndarray:
        """Collect the nodes for an inclusive range of trees, in tree order. Invalid nodes become NaN leaves."""
        key_cols = ["model_id", "tree"]
        lower_bound, upper_bound = (
            struct(*(lit(value).alias(name) for name, value in zip(key_cols, bound)))
            for bound in (first, last)
        )
        feature_idx = array_position(lit(self._features), col("feature")) - 1
        defaults = {"n": lit(0), "gain": lit(None).cast("double")}
        page_df = self._nodes.where(
            struct(*key_cols).between(lower_bound, upper_bound)
        ).withColumns(
            {
                "feature": coalesce(
                    when(is_finite(col("threshold")), feature_idx), lit(LEAF)
                ),
                "leaf_value": when(
                    isnull("feature"), finite_or_null(col("leaf_value"))
                ),
                **{
                    name: v
                    for name, v in defaults.items()
                    if name not in self._nodes.columns
                },
            }
        )
        table = (
            page_df.select(*key_cols, *NODE.names)
            .toArrow()
            .sort_by([(c, "ascending") for c in key_cols])
        )
        nodes = np.empty(len(table), NODE)
        for name in NODE.names:
            nodes[name] = table[name].to_numpy()
        return nodes
