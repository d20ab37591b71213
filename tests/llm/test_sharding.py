import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from pricewright.llm import reports
from pricewright.llm.sharding import (
    assign_shards,
    jump_hash,
    shard_for_key,
    write_shards,
)
from pricewright.session import SHUFFLE_PARTITIONS, session_options
from pricewright.sources.tables import read_table, create_small_table
from tests.helpers import rows
from tests.llm import corpus


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    shard_counts = [1, 2, 40, 1000, 2**31 - 1]
    keys_df = create_small_table(spark, zip(keys), "key long")
    hashed_df = keys_df.select("key", *(jump_hash(col("key"), n) for n in shard_counts))
    assert rows(hashed_df) == sorted(
        (
            (key, *(reference_jump_hash(key % 2**64, n) for n in shard_counts))
            for key in keys
        ),
        key=lambda r: repr(r[0]),
    )


def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard(spark):
    assignments = (
        spark.range(20_000)
        .select(shard_for_key(col("id"), 10), shard_for_key(col("id"), 11))
        .collect()
    )
    assert all(after in (before, 10) for before, after in assignments)
    assert all(
        n == pytest.approx(20_000 / 11, rel=0.1)
        for n in Counter(after for _, after in assignments).values()
    )


def test_edge_case_rows_get_unique_slots_regardless_of_partitioning(spark):
    edge_cases = [
        (None, "a"),
        (None, None),
        (7, "x"),
        (7, "x"),
        (7, "y" * 10**6),
        (8, ""),
    ]
    docs_df = create_small_table(
        spark,
        [*edge_cases, *((i, "z") for i in range(100, 200))],
        "doc_id long, text string",
    )
    sharded_df = assign_shards(docs_df, 3)
    actual = sharded_df.collect()
    assert_contiguous_slots(actual)
    assert (
        len(actual) == 106
        and len({row.shard for row in actual if row.doc_id == 7}) == 1
    )
    corpus.assert_no_python_or_cross_joins(sharded_df)
    with session_options(spark, {SHUFFLE_PARTITIONS: "23"}):
        assert Counter(assign_shards(docs_df.repartition(3), 3).collect()) == Counter(
            actual
        )


def test_slot_assignment_for_hot_key_is_distributed_across_tasks(spark):
    docs_df = spark.range(600).select(
        col("id").alias("doc_id"), lit("one host").alias("host")
    )
    with session_options(
        spark, {"spark.sql.adaptive.enabled": "false", SHUFFLE_PARTITIONS: "16"}
    ):
        actual = (
            assign_shards(docs_df, 5, key_col="host")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert_contiguous_slots(actual)
    assert (
        len({row.shard for row in actual}) == 1
        and max(Counter(row.task for row in actual).values()) < 200
    )


def test_handles_clashing_columns_and_empty_input_and_rejects_zero_shards(
    spark, tmp_path
):
    docs_df = corpus.with_clashing_columns(corpus.texts_table(spark, ["a"])).withColumn(
        "SHARD", lit("old")
    )
    sharded_df = assign_shards(docs_df, 4)
    corpus.assert_clashing_columns_preserved(sharded_df)
    assert (
        sharded_df.columns[-2:] == ["shard", "slot"]
        and "SHARD" not in sharded_df.columns
    )
    assert (
        write_shards(
            assign_shards(corpus.texts_table(spark, []), 4), str(tmp_path / "none")
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        assign_shards(docs_df, 0)


def test_written_shards_contain_every_document(spark, small_data):
    actual = reports.document_shards(spark, small_data).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, small_data, "documents").collect()
    }
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in actual) == [
        (doc_id, len(text) + 16, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert all(
        0 <= row.shard < 40 and row.grown_shard in (row.shard, 40) for row in actual
    )
    assert_contiguous_slots(actual)
