from collections import Counter

import corpus_pipeline
from pricewright.sources.tables import create_small_table
from tests.llm import corpus

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def run_test_pipeline(
    spark, data_dir, documents: list[tuple], benchmark_items: list[tuple]
):
    docs_df = corpus.with_clashing_columns(
        create_small_table(spark, documents, DOCUMENTS_SCHEMA)
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    create_small_table(
        spark, benchmark_items, "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    result_df = corpus_pipeline.run(spark, str(data_dir))
    assert result_df.columns == [*docs_df.columns, "shard", "slot"]
    return result_df


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = corpus.generate_text(500, 30)
    clean_docs = [
        (
            i,
            corpus.generate_text(i, 20_000 if i == 0 else 100),
            "aa" if i % 9 else None,
            None,
        )
        for i in range(30)
    ]
    docs_to_drop = [
        (30, clean_docs[1][1] + " more", "aa", "web"),
        (31, f"{corpus.generate_text(31, 100)} {benchmark_text}", "aa", "web"),
        (32, "12345", "aa", "web"),
        (33, "", "aa", "web"),
        (34, None, None, None),
        clean_docs[2],
    ]
    result_df = run_test_pipeline(
        spark,
        tmp_path,
        [*clean_docs, *docs_to_drop, (None, corpus.generate_text(40, 100), "aa", None)],
        [(0, benchmark_text)],
    )
    actual = result_df.collect()
    copies = Counter(row.doc_id for row in actual)
    assert copies.keys() == {*range(30), None} and set(copies.values()) == {1, 2}
    assert len({(row.shard, row.slot) for row in actual}) == len(actual) in (46, 47)
    corpus.assert_clashing_columns_preserved(result_df)


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert run_test_pipeline(spark, tmp_path, [], []).count() == 0
