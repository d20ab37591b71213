import itertools
import random
from contextlib import nullcontext

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct, pmod, spark_partition_id, xxhash64

from pricewright.llm import factorization, reports, toxicity
from pricewright.llm.toxicity import TrainingConfig, fit_toxicity_model
from pricewright.sources.tables import read_table, create_small_table
from tests.helpers import physical_plan
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults and groups. Each insult is toxic with only one group (XOR), which a linear model cannot fit.
WORD_PAIR_LABELS = {
    ("rotten", "zorbs"): 1,
    ("rotten", "quilks"): 0,
    ("slimy", "zorbs"): 0,
    ("slimy", "quilks"): 1,
}


def test_linear_time_margin_matches_pairwise_sum():
    weights = np.random.default_rng(9).normal(size=(6, 4)).astype(np.float32)
    terms = np.array([1, 3, 4])
    values = np.array([0.5, 1.0, 0.25], np.float32)
    entries = list(zip(weights[terms], values))
    margin = weights[0, 0] + sum(row[0] * x for row, x in entries)
    margin += sum(
        a[1:] @ b[1:] * x * y for (a, x), (b, y) in itertools.combinations(entries, 2)
    )
    assert factorization.predict_probability(weights, terms, values) == pytest.approx(
        1 / (1 + np.exp(-margin)), abs=1e-6
    )


def test_latent_factors_learn_interactions_that_linear_model_misses(spark):
    rng = random.Random(10)
    filler_words = corpus.generate_text(10, 40).split()
    pairs = rng.choices(list(WORD_PAIR_LABELS), k=800)
    docs = corpus.texts_table(
        spark, [" ".join([*rng.sample(filler_words, 5), *pair]) for pair in pairs]
    )
    labels = create_small_table(
        spark,
        [(i, WORD_PAIR_LABELS[pair]) for i, pair in enumerate(pairs[:600])],
        LABELS_SCHEMA,
    )

    def compute_held_out_accuracy(n_factors: int) -> float:
        model = fit_toxicity_model(
            docs,
            labels,
            TrainingConfig(hash_bits=14, n_factors=n_factors, shard_terms=2000),
        )
        scored = model.score(docs.filter("doc_id >= 600")).collect()
        return np.mean(
            [row.predicted == WORD_PAIR_LABELS[pairs[row.doc_id]] for row in scored]
        )

    assert compute_held_out_accuracy(4) >= 0.97 and compute_held_out_accuracy(0) <= 0.8


def test_learns_word_interactions_without_main_effects_in_long_texts(spark):
    pairs = list(WORD_PAIR_LABELS) * 200
    texts = [
        f"{insult} {corpus.generate_text(i, 250)} {group}"
        for i, (insult, group) in enumerate(pairs)
    ]
    docs = corpus.texts_table(spark, texts)
    labels = create_small_table(
        spark,
        [(i, WORD_PAIR_LABELS[pair]) for i, pair in enumerate(pairs[:600])],
        LABELS_SCHEMA,
    )
    scored = (
        fit_toxicity_model(docs, labels).score(docs.filter("doc_id >= 600")).collect()
    )
    assert (
        np.mean(
            [row.predicted == WORD_PAIR_LABELS[pairs[row.doc_id]] for row in scored]
        )
        >= 0.97
    )


def test_scores_edge_case_rows_and_detects_insult_at_end_of_long_text(spark):
    # "Blockhead" is a placeholder for an insult.
    texts = [
        corpus.generate_text(i, 30) + " Blockhead!" * (i % 4 == 0) for i in range(200)
    ] + [None, "", "123"]
    label_rows = [(i, int(i % 4 == 0 and i < 200)) for i in range(203)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    docs = corpus.texts_table(spark, texts)
    labels = create_small_table(spark, label_rows, LABELS_SCHEMA)
    config = TrainingConfig(passes=1)
    model = fit_toxicity_model(docs, labels, config)
    repartitioned_model = fit_toxicity_model(
        corpus.with_clashing_columns(docs).repartition(3), labels, config
    )
    assert np.array_equal(model.table, repartitioned_model.table)

    long_text = corpus.generate_text(999, 100_000)
    new_docs = corpus.with_clashing_columns(
        corpus.texts_table(spark, [long_text + " BLOCKHEAD", long_text, None, ""])
    )
    scored = model.score(new_docs).orderBy("doc_id")
    assert [(row.predicted, 0 <= row.score <= 1) for row in scored.collect()] == [
        (1, True),
        *[(0, True)] * 3,
    ]
    corpus.assert_clashing_columns_preserved(scored)


def test_training_pass_shuffles_only_updates_and_shards_are_unpersisted(
    spark, monkeypatch
):
    docs = corpus.texts_table(spark, [corpus.generate_text(i, 20) for i in range(100)])
    labels = create_small_table(spark, [(i, i % 2) for i in range(100)], LABELS_SCHEMA)
    passes = []
    original_mean_changes = toxicity._mean_changes

    def record_pass(shards, *args):
        updates = original_mean_changes(shards, *args)
        updates.collect()
        passes.append((shards, physical_plan(updates).split("InMemoryRelation")[0]))
        return updates

    monkeypatch.setattr(toxicity, "_mean_changes", record_pass)
    fit_toxicity_model(
        docs,
        labels,
        TrainingConfig(hash_bits=12, passes=2, least_steps=20, shard_terms=1000),
    )
    assert len(passes) == 2
    for shards, plan in passes:
        assert plan.count("Exchange") == 1 and "Sort" not in plan
        assert not shards.storageLevel.useDisk


def test_partitions_scale_with_shard_count_and_hold_whole_shards_evenly(spark):
    for n_shards, expected_counts in ((2, [1] * 2), (8, [2] * 4), (30, [3] * 10)):
        with toxicity._in_shards(spark.range(1000), n_shards) as shards:
            shards_per_partition = shards.groupBy(spark_partition_id()).agg(
                count_distinct("shard").alias("n")
            )
            assert [row.n for row in shards_per_partition.collect()] == expected_counts


def test_persisted_shards_train_same_model_as_resharding_every_pass(spark, monkeypatch):
    doc_rows = [(i, corpus.generate_text(i, 20)) for i in range(100)]
    edge_case_rows = [
        *doc_rows[:10],
        (None, "no id"),
        (100, None),
        (101, ""),
        (102, "123"),
    ]
    docs = create_small_table(
        spark, doc_rows + edge_case_rows, "doc_id long, text string"
    )
    labels = create_small_table(
        spark,
        [*((i, i % 2) for i in range(103)), (0, 0), (0, 1), (1, None), (None, 1)],
        LABELS_SCHEMA,
    )
    config = TrainingConfig(hash_bits=12, passes=2, least_steps=20, shard_terms=200)
    model = fit_toxicity_model(docs, labels, config)

    def shard_without_persisting(examples, n_shards):
        return nullcontext(examples.withColumn("shard", pmod(xxhash64("id"), n_shards)))

    monkeypatch.setattr(toxicity, "_in_shards", shard_without_persisting)
    assert np.array_equal(model.table, fit_toxicity_model(docs, labels, config).table)


def test_model_trained_on_empty_input_scores_one_half(spark):
    model = fit_toxicity_model(
        corpus.texts_table(spark, []), create_small_table(spark, [], LABELS_SCHEMA)
    )
    assert model.score(corpus.texts_table(spark, ["words"])).first().score == 0.5


def test_held_out_f1_score_meets_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = reports.toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out = scored.filter("held_out").collect()
    true_positives = sum(row.predicted * row.toxic for row in held_out)
    assert (
        2 * true_positives
        >= 0.9 * sum(row.predicted + row.toxic for row in held_out)
        > 0
    )
