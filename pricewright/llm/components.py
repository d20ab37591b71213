"""Connected components of an edge list, using hooking and pointer jumping in Spark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from pricewright.llm.skew import with_group_totals, salted_join
from pricewright.sources.workspace import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Rewrite edges from a ``high`` id to a smaller ``low`` id until each component is a star.

    In the result, every vertex except its component's minimum appears once as ``high``, with that
    minimum as ``low``. A vertex's parent is its smallest neighbour. Each iteration hooks its other
    smaller neighbours to that parent and redirects edges to the grandparent, so paths shrink
    geometrically and the edge count never grows. No task has to hold an entire component.
    """
    edges = workspace.store(edges.select("high", "low").distinct())
    while True:
        parents = edges.groupBy(col("high").alias("low")).agg(
            F.min("low").alias("above_low")
        )
        with_high_parent = with_group_totals(
            edges, "high", "low", {"parent": (F.min, col("low"))}
        )
        with_both_parents = salted_join(with_high_parent, parents, "low", "high")
        src = when(col("low") == col("parent"), col("high")).otherwise(col("parent"))
        dst = coalesce("above_low", "low")
        next_edges = with_both_parents.filter(src != dst).select(
            greatest(src, dst).alias("high"), least(src, dst).alias("low")
        )
        edges = workspace.store(next_edges.distinct())
        if _is_star_forest(edges):
            return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every vertex with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("is_high", "vertex")
    )
    vertices = endpoints.groupBy("vertex").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return vertices.filter((col("is_high") == 1) & (col("n") > 1)).count() == 0
