import pytest
from pyspark.errors import AnalysisException

from pricewright.llm.cli import main
from pricewright.llm.token_counts import TokenLedger
from pricewright.sources.tables import create_small_table, table_path
from tests.helpers import rows


def test_commands_run_end_to_end_from_documents_to_shards(spark, small_data, tmp_path):
    secret_file = tmp_path / "secret"
    secret_file.write_text("a key made up for the test")
    steps = {
        "language": [],
        "dedup": [],
        "lines": [],
        "decontaminate": ["--benchmark", table_path(small_data, "benchmark")],
        "pii": ["--secret-file", str(secret_file)],
        "toxicity": ["--labels", table_path(small_data, "labels")],
        "mix": ["--weights", "[1]", "--budget", "2", "--max-repeats", "2"],
        "shard": ["--shards", "3"],
    }
    path = table_path(small_data, "documents")
    counts = {}
    for command, options in steps.items():
        main([command, path, path := str(tmp_path / command), *options])
        counts[command] = spark.read.parquet(path).count()
    assert (
        counts["language"]
        > counts["dedup"]
        == counts["lines"]
        > counts["decontaminate"]
        == counts["toxicity"]
        > 0
    )
    assert counts["shard"] == 2 * counts["toxicity"]
    assert {"n_removed", "n_entities", "score", "shard", "slot"} <= set(
        spark.read.parquet(path).columns
    )

    ledger_path = str(tmp_path / "ledger")
    for _ in range(2):
        main(
            [
                "tokens",
                path,
                ledger_path,
                "--batch-id",
                "first",
                "--vocabularies",
                "byte_bpe_50k.tiktoken",
            ]
        )
    assert (
        sum(
            row.n_documents
            for row in TokenLedger(spark, ledger_path).totals().collect()
        )
        == counts["shard"]
    )


def test_search_writes_results_and_does_not_overwrite_existing_output(spark, tmp_path):
    vectors_path = str(tmp_path / "vectors")
    output_path = str(tmp_path / "hits")
    records = [(1, [0], [2]), (2, [0, 1], [3, 1]), (3, [1], [9])]
    create_small_table(
        spark, records, "id long, terms array<int>, weights array<int>"
    ).write.parquet(vectors_path)
    args = ["search", vectors_path, output_path, "--queries", vectors_path, "-k", "1"]
    main(args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)
    assert rows(spark.read.parquet(output_path)) == [
        (1, 1, 2, 6),
        (2, 1, 3, 9),
        (3, 1, 2, 9),
    ]
