"""Similarity join candidates from chosen-path trees (Christiani, Pagh and Sivertsen 2018).

All sets start at the root of each tree. A node samples on average 1 / threshold positions of the
MinHash signature and, for each, routes a set to the child keyed by its token at that position. A pair
at the threshold is thus expected to share one child at every level, while less similar pairs get
separated. A node becomes a leaf once it is small, or once its members are so similar that branching
would replicate it instead of partitioning it. The members of a leaf are candidates for comparison.
"""

import functools
import math
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    avg,
    col,
    lit,
    pmod,
    posexplode,
    signum,
    substring,
    xxhash64,
)

from pricewright.llm.shingles import SIGNATURE_TOKENS, TOKEN_BYTES
from pricewright.llm.skew import with_group_totals, salted_join
from pricewright.sources.workspace import Workspace

# Tree levels to descend between node size counts; each count requires a shuffle.
LEVELS_PER_PASS = 4
# Independent subtrees per node that needs further splitting, so that depth barely reduces recall.
SUBTREES = 3
# Nodes that are still oversized after this many passes are treated as leaves.
_MAX_PASSES = 8
_MAX_TREES = 1000
_DENSITY_TOKENS = 48
_HASH_RANGE = 2**30


def expected_recall(threshold: float, n_trees: int) -> float:
    """Return a lower bound on the probability that a pair at the threshold shares a leaf, at any depth."""
    min_branches, extra_branch_prob = divmod(1 / threshold, 1)
    miss_prob = 0.0
    for n_matches in range(SIGNATURE_TOKENS + 1):
        match_rate = n_matches / SIGNATURE_TOKENS
        survival_prob = 1.0
        for _ in range(_MAX_PASSES):
            survival_prob = 1 - (1 - survival_prob) ** SUBTREES
            for _ in range(LEVELS_PER_PASS):
                survival_prob = 1 - (1 - match_rate * survival_prob) ** min_branches * (
                    1 - extra_branch_prob * match_rate * survival_prob
                )
        n_combinations = math.comb(SIGNATURE_TOKENS, n_matches)
        binomial_prob = (
            n_combinations
            * threshold**n_matches
            * (1 - threshold) ** (SIGNATURE_TOKENS - n_matches)
        )
        miss_prob += binomial_prob * (1 - survival_prob) ** n_trees
    return 1 - miss_prob


@functools.cache
def trees_for(threshold: float, recall: float) -> int:
    """Return the minimum number of independent trees needed to reach ``recall``."""
    for n_trees in range(1, _MAX_TREES + 1):
        if expected_recall(threshold, n_trees) >= recall:
            return n_trees
    raise ValueError(
        f"A recall of {recall} is out of reach at a threshold of {threshold}."
    )


def find_candidate_groups(
    signatures: DataFrame,
    threshold: float,
    recall: float,
    max_node_size: int,
    seed: int,
    workspace: Workspace,
) -> DataFrame:
    """Return leaf members as distinct (``leader``, ``doc``) rows, given ``doc`` and ``signature``.

    A node's leader is its minimum document id. Nodes with the same leader form one group, so documents
    that share a leaf in many trees are compared once. Only ids are shuffled to compute node sizes.
    """
    n_trees = trees_for(threshold, recall)
    frontier = _explode_branches(
        signatures.withColumn("node", lit(seed).cast("long")), lit(n_trees)
    )
    leaf_dfs = []
    for passes_left in reversed(range(_MAX_PASSES)):
        paths = _extend_paths(frontier, threshold).select("node", "doc")
        aggregations = {"size": (F.sum, lit(1)), "leader": (F.min, col("doc"))}
        shared_nodes = workspace.store(
            with_group_totals(paths, "node", "doc", aggregations).filter(
                col("size") > 1
            )
        )
        oversized_nodes = shared_nodes.filter(col("size") > max_node_size)
        if not passes_left or oversized_nodes.isEmpty():
            leaf_dfs.append(shared_nodes.select("leader", "doc"))
            break
        members = workspace.store(oversized_nodes.join(signatures, "doc"))
        density_flags = members.groupBy("node").agg(
            (_estimate_mean_similarity() >= _density_limit(threshold)).alias("dense")
        )
        flagged_members = workspace.store(
            salted_join(members, density_flags, "node", "doc")
        )
        leaf_dfs.append(
            shared_nodes.filter(col("size") <= max_node_size).select("leader", "doc")
        )
        leaf_dfs.append(flagged_members.filter("dense").select("leader", "doc"))
        frontier = _explode_branches(
            flagged_members.filter(~col("dense")).select("node", "doc", "signature"),
            lit(SUBTREES),
        )
    return workspace.store(functools.reduce(DataFrame.unionByName, leaf_dfs).distinct())


def _get_signature_token(position: Column) -> Column:
    return substring("signature", position.cast("int") * TOKEN_BYTES + 1, TOKEN_BYTES)


def _explode_branches(paths: DataFrame, n_branches: Column) -> DataFrame:
    """Explode each row into one row per branch, with a new node hash for each branch."""
    branches = paths.select(
        "*", posexplode(array_repeat(lit(True), n_branches)).alias("branch", "_")
    )
    return branches.select(xxhash64("node", "branch").alias("node"), "doc", "signature")


def _extend_paths(paths: DataFrame, threshold: float) -> DataFrame:
    """Extend every path by one pass. A node's hash determines the sampling for all its members."""
    for _ in range(LEVELS_PER_PASS):
        uniform_draw = pmod(col("node"), _HASH_RANGE) / _HASH_RANGE
        branches = _explode_branches(paths, (uniform_draw + 1 / threshold).cast("int"))
        sampled_token = _get_signature_token(pmod(col("node"), SIGNATURE_TOKENS))
        paths = branches.withColumn("node", xxhash64("node", sampled_token))
    return paths


def _estimate_mean_similarity() -> Column:
    """Estimate the mean Jaccard similarity within a node without enumerating its pairs.

    Each token is hashed to a random sign. At a given position, the mean pairwise product of signs
    estimates the fraction of matching pairs, and equals the square of the mean sign.
    """
    signs = [
        signum(xxhash64("node", _get_signature_token(lit(position))))
        for position in range(_DENSITY_TOKENS)
    ]
    squared_means = array(*(F.pow(avg(sign), 2) for sign in signs))
    return aggregate(squared_means, lit(0.0), operator.add) / _DENSITY_TOKENS


def _density_limit(threshold: float) -> float:
    """Return a cutoff safely below the similarity at which a pass stops reducing the pair count."""
    return 0.85 * threshold / SUBTREES ** (1 / LEVELS_PER_PASS)
