"""Toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise interactions as well as per-term weights, so it can detect that an insult
combined with a group's name is toxic even when neither term is toxic alone.

Each text is represented as a set of hashed words and word stems. Terms associated with a label in the
training data, individually or in a pair (see ``term_pairs``), are salient: they get dedicated parameters
and are not normalized by text length. All other terms are hashed into a smaller table and share a small
fixed weight. Training uses all labelled texts with iterative parameter mixing (McDonald, Hall and
Mann 2010): tasks run SGD on shards of bounded size, and Spark averages their parameter updates.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    log,
    pmod,
    size,
    when,
    xxhash64,
)

from pricewright.llm import factorization
from pricewright.llm.frames import AliasedFrame, select_aliased
from pricewright.llm.term_pairs import compute_pair_salience
from pricewright.llm.tokens import Tokens, token_stream
from pricewright.llm.words import pieces, sorted_distinct
from pricewright.operators.arrays import as_matrix, as_vectors
from pricewright.session import ship_package
from pricewright.sources.workspace import Workspace

# Prefixes approximate stemming in any language, letting a word's inflected forms share features.
_STEM_LETTERS = (4, 6)
# Salience ramps up between these G statistics (p from 1e-3 to 1e-5) and saturates at this log odds ratio.
_SALIENT_FROM = 10.8
_SALIENT_AT = 20.0
_STRONG_ODDS = 4.0
# Combined L2 norm of a text's non-salient features.
_BACKGROUND = 0.25
# Broadcast join threshold in labels (16 bytes each); above it, the texts are shuffled.
_MAX_BROADCAST_LABELS = 4_000_000
# Once every core has a shard, each task handles up to this many and pre-aggregates updates before the shuffle.
_SHARDS_PER_TASK = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Terms are hashed to ``hash_bits`` bits; non-salient ones share ``shared_rows`` rows.

    Each shard holds about ``shard_terms`` terms. Every epoch visits all examples in the shard,
    repeating them as needed to reach ``least_steps`` SGD steps.
    """

    hash_bits: int = 20
    shared_rows: int = 2**15
    n_factors: int = 4
    passes: int = 3
    least_steps: int = 4000
    rate: float = 0.2
    penalty: float = 0.002
    shard_terms: int = 2**21
    seed: int = 0


def _iter_term_sets(texts: pa.Array, n_terms: int) -> Iterator[np.ndarray]:
    def encode_terms(tokens: Tokens) -> np.ndarray:
        hashes = np.column_stack(
            [tokens.hashes(max_length) for max_length in (*_STEM_LETTERS, None)]
        )
        return ((hashes >> 32) * n_terms >> 32).astype(np.int32)

    for chunk in pieces(texts):
        for terms in token_stream(texts[chunk], encode_terms).per_text():
            yield sorted_distinct(terms.ravel())


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine. ``table`` holds the bias, the shared rows, then one row per salient term."""

    n_terms: int
    salient_terms: np.ndarray
    salience: np.ndarray
    table: np.ndarray

    def featuriser(self) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Return a function mapping a text's terms to distinct ``table`` row indices and their feature values."""
        salient_offset = len(self.table) - len(self.salient_terms)
        term_to_row = np.arange(self.n_terms, dtype=np.int32) % (salient_offset - 1) + 1
        term_to_row[self.salient_terms] = np.arange(salient_offset, len(self.table))
        salience = np.pad(self.salience, (salient_offset, 0))

        def featurise(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            row_indices = sorted_distinct(term_to_row.take(terms))
            return row_indices, np.maximum(
                salience.take(row_indices),
                _BACKGROUND / max(len(row_indices), 1) ** 0.5,
            )

        return featurise

    def score(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add ``score`` in [0, 1] and ``predicted`` (1 if ``score`` >= 0.5, else 0) without a shuffle.

        Texts are not truncated. Null texts and texts without tokens are scored using only the bias.
        """
        ship_package(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("double")
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = broadcast_model.value
            featurise = broadcast_model.value.featuriser()
            for texts in batches:
                term_sets = _iter_term_sets(texts, model.n_terms)
                scores = [
                    factorization.predict_probability(model.table, *featurise(terms))
                    for terms in term_sets
                ]
                yield pa.array(scores, pa.float64())

        aliased = AliasedFrame(docs)
        scored_df = aliased.table.withColumn(
            "score", score_texts(aliased[text_col].cast("string"))
        )
        return aliased.restore(
            scored_df,
            {"score": col("score"), "predicted": (col("score") >= 0.5).cast("int")},
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on all documents labelled 0 or 1 in ``labels``, ignoring other labels and null IDs.

    IDs are used only as join and sharding keys. Labels are deduplicated, but documents are not.
    With no training examples, every text scores 0.5. The model is independent of how the inputs
    are partitioned.
    """
    ship_package(docs.sparkSession)
    n_terms = 2**training.hash_bits

    def hash_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(batch["text"]):
                term_sets = pa.array(
                    list(_iter_term_sets(batch["text"][chunk], n_terms)),
                    pa.list_(pa.int32()),
                )
                yield batch[chunk].drop_columns("text").append_column(
                    "terms", term_sets
                )

    join_key = when(col("id").isNotNull(), xxhash64(col("id").cast("string"))).alias(
        "id"
    )
    texts_df = select_aliased(docs, id=id_col, text=text_col).select(
        join_key, col("text").cast("string")
    )
    labels_df = select_aliased(labels, id=id_col, label=label_col).select(
        join_key, col("label").try_cast("double")
    )
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        labels_df = workspace.store(
            labels_df.filter(col("label").isin(0, 1)).distinct()
        )
        labelled_df = texts_df.join(
            (
                broadcast(labels_df)
                if labels_df.count() <= _MAX_BROADCAST_LABELS
                else labels_df
            ),
            "id",
        )
        examples = workspace.store(
            labelled_df.mapInArrow(
                hash_terms, "id long, label double, terms array<int>"
            )
        )
        n, n_toxic, total_size = examples.agg(
            F.count("*"), F.sum("label"), F.sum(size("terms") + 1)
        ).first()
        salient_terms, salience = _select_salient_terms(
            examples, n, n_toxic or 0.0, n_terms
        )
        n_rows = 1 + training.shared_rows + len(salient_terms)
        params = factorization.init_parameters(
            n_rows, training.n_factors if n else 0, training.seed
        )
        model = ToxicityModel(n_terms, salient_terms, salience, params)
        if not n:
            return model
        with _in_shards(examples, total_size // training.shard_terms + 1) as shards:
            for epoch in range(training.passes):
                updates = workspace.store(
                    _mean_changes(shards, n, model, training, epoch)
                ).toArrow()
                params[updates["row"].to_numpy()] += as_matrix(
                    updates["change"].combine_chunks()
                )
    return model


@contextmanager
def _in_shards(examples: DataFrame, n_shards: int) -> Iterator[DataFrame]:
    """Partition the examples by ``shard`` once and persist them to executor disk until the context exits."""
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(min(n_shards, n_cores), math.ceil(n_shards / _SHARDS_PER_TASK))
    shards = examples.withColumn("shard", pmod(xxhash64("id"), n_shards).cast("int"))
    shards = shards.repartitionById(n_partitions, "shard").sortWithinPartitions("shard")
    try:
        yield shards.persist(StorageLevel.DISK_ONLY)
    finally:
        shards.unpersist()


def _compute_salience(statistic: np.ndarray, odds_ratio: np.ndarray) -> np.ndarray:
    """Score label association in [0, 1] from G-test significance and effect size (log odds ratio)."""
    significance = np.clip(
        (statistic - _SALIENT_FROM) / (_SALIENT_AT - _SALIENT_FROM), 0, 1
    )
    return significance * np.minimum(np.abs(odds_ratio) / _STRONG_ODDS, 1)


def _select_salient_terms(
    examples: DataFrame, n: int, n_toxic: float, n_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return label-associated terms and their salience, the greater of the individual and best pairwise scores."""

    def entropy(toxic: Column, total: Column) -> Column:
        parts = [
            when(count > 0, count * log(count / total)).otherwise(0.0)
            for count in (toxic, total - toxic)
        ]
        return -parts[0] - parts[1]

    def log_odds(toxic: Column, total: Column) -> Column:
        return log((toxic + 0.5) / (total - toxic + 0.5))

    toxic, total = F.sum("label"), F.count("*")
    conditional_entropy = entropy(toxic, total) + entropy(n_toxic - toxic, n - total)
    statistic = 2 * (entropy(lit(n_toxic), lit(n)) - conditional_entropy)
    odds_ratio = log_odds(toxic, total) - log_odds(n_toxic - toxic, n - total)
    grouped_terms = examples.select(explode("terms").alias("term"), "label").groupBy(
        "term"
    )
    agg_exprs = {
        "toxic": toxic,
        "total": total,
        "statistic": statistic,
        "odds_ratio": odds_ratio,
    }
    stats = grouped_terms.agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    ).toArrow()
    dense_stats = {
        name: np.bincount(stats["term"].to_numpy(), stats[name].to_numpy(), n_terms)
        for name in agg_exprs
    }
    term_salience = _compute_salience(
        dense_stats["statistic"], dense_stats["odds_ratio"]
    )
    pair_salience = compute_pair_salience(
        examples,
        dense_stats["toxic"],
        dense_stats["total"],
        _SALIENT_FROM,
        _compute_salience,
    )
    salience = np.maximum(term_salience, pair_salience)
    return np.flatnonzero(salience), salience[salience > 0].astype(np.float32)


def _mean_changes(
    shards: DataFrame,
    n: int,
    model: ToxicityModel,
    training: TrainingConfig,
    number: int,
) -> DataFrame:
    """Run epoch ``number`` and return the mean parameter update per ``row``, weighted by shard size."""
    broadcast_model = shards.sparkSession.sparkContext.broadcast(model)

    def train_shard(shard: pa.Table) -> pa.Table:
        initial_model, shard = broadcast_model.value, shard.sort_by(
            [("id", "ascending"), ("label", "ascending")]
        )
        featurise = initial_model.featuriser()
        labels = shard["label"].to_pylist()
        examples = [
            (*featurise(terms.values.to_numpy()), y)
            for terms, y in zip(shard["terms"], labels)
        ]
        rng = np.random.default_rng([training.seed, number, shard["shard"][0].as_py()])
        permutations = [
            rng.permutation(len(shard))
            for _ in range(training.least_steps // len(shard) + 1)
        ]
        order = np.concatenate(permutations)[: max(len(shard), training.least_steps)]
        params = initial_model.table.copy()
        factorization.run_sgd(params, examples, order, training.rate, training.penalty)
        params -= initial_model.table
        updated_rows = np.flatnonzero(params.any(axis=1))
        return pa.table(
            {
                "row": updated_rows,
                "change": as_vectors(
                    params[updated_rows].astype(float) * len(shard) / n
                ),
            }
        )

    updates_df = shards.groupBy("shard").applyInArrow(
        train_shard, "row long, change array<double>"
    )
    sums = [F.sum(col("change")[i]) for i in range(1 + training.n_factors)]
    return updates_df.groupBy("row").agg(array(*sums).alias("change"))
