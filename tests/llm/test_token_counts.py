import os
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from pricewright.llm.token_counts import Tokenizer, TokenLedger, count_tokens
from pricewright.llm.token_feed import start_token_feed
from pricewright.sources import files
from pricewright.sources.tables import create_small_table
from tests.helpers import assert_same_rows, rows
from tests.llm import corpus

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, text string"
COUNTS_SCHEMA = "doc_id long, source string, lang string, tokenizer string, n_tokens long, n_bytes long"


def test_token_counts_match_reference_tokenizers(spark):
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    texts = [
        "Hello,   wörld!\n\n",
        "",
        None,
        "<|endoftext|> 東京",
        corpus.generate_text(1, 30_000),
        "x" * 20_000,
    ]
    docs = corpus.with_clashing_columns(
        create_small_table(
            spark, [(i, None, "en", t) for i, t in enumerate(texts)], DOCUMENTS_SCHEMA
        )
    )
    byte_bpe = tokenizers.Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    byte_bpe.encode_special_tokens = True
    encoders = {
        "byte_bpe_50k.json": lambda text: byte_bpe.encode(
            text, add_special_tokens=False
        ),
        "byte_bpe_50k.tiktoken": lambda text: byte_bpe.encode(
            text, add_special_tokens=False
        ),
        "piece_bpe_32k.model": sentencepiece.SentencePieceProcessor(
            str(tokenizer_dir / "piece_bpe_32k.model")
        ).encode,
    }
    loaded_tokenizers = [Tokenizer.load(spark, name) for name in encoders]
    expected = [
        (
            i,
            None,
            "en",
            tokenizer.version,
            len(encoders[tokenizer.name](text or "")),
            len((text or "").encode()),
        )
        for i, text in enumerate(texts)
        for tokenizer in loaded_tokenizers
    ]
    assert_same_rows(count_tokens(docs, loaded_tokenizers).collect(), expected)
    assert (
        count_tokens(
            create_small_table(spark, [], DOCUMENTS_SCHEMA), loaded_tokenizers
        ).count()
        == 0
    )
    assert Tokenizer("a.json", b"1").version != Tokenizer("a.json", b"2").version


def test_long_whitespace_runs_encode_identically_across_formats(spark):
    tiktoken_encode, json_encode = (
        Tokenizer.load(spark, f"byte_bpe_50k.{extension}").encoder()
        for extension in ("tiktoken", "json")
    )
    text = "a" + "\n" * 1_100_000 + " b\x1c" + "\n \xa0" * 40_000 + "c" + "\n" * 100_001
    assert tiktoken_encode(text) == json_encode(text)


def test_totals_reflect_inserts_updates_and_deletes(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.totals().count() == 0
    initial_rows = [
        (1, "web", "en", "v1", 10, 40),
        (1, "web", "en", "v2", 8, 40),
        (2, "web", "en", "v1", 5, 20),
        (2, "web", "en", "v1", 5, 20),
        (3, "books", None, "v1", 7, 30),
        (3, "books", None, "v2", 6, 30),
        (None, None, "de", "v1", None, 0),
    ]
    assert ledger.commit(
        "first",
        corpus.with_clashing_columns(
            create_small_table(spark, initial_rows, COUNTS_SCHEMA)
        ),
    )
    assert ledger.totals().filter("source = 'web' AND tokenizer = 'v1'").first()[
        3:
    ] == (3, 20, 80)

    updates = create_small_table(
        spark,
        [(1, "web", "fr", "v1", 12, 44), (2, "web", "en", "v1", 4, 16)],
        COUNTS_SCHEMA,
    )
    assert ledger.commit(
        "second",
        updates,
        deleted=create_small_table(spark, zip([3, 3, 99, None]), "doc_id long"),
    )
    expected = [
        ("web", "fr", "v1", 1, 12, 44),
        ("web", "en", "v1", 1, 4, 16),
        ("web", "en", "v2", 1, 8, 40),
        (None, "de", "v1", 1, 0, 0),
    ]
    assert_same_rows(ledger.totals().collect(), expected)

    ledger.compact()
    assert ledger.commit(
        "third", deleted=create_small_table(spark, zip([1, 3]), "doc_id long")
    )
    assert_same_rows(ledger.totals().collect(), expected[1::2])
    assert_same_rows(ledger.counts().drop("doc_id").collect(), expected[1::2])


def test_commit_is_idempotent_across_crashes_and_replays(spark, tmp_path, monkeypatch):
    counts = create_small_table(
        spark, [(None, "web", "en", "v1", 10, 40)], COUNTS_SCHEMA
    )

    def simulate_crash(*_):
        raise OSError("stopped before the commit record")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "publish_bytes", simulate_crash)
        TokenLedger(spark, str(tmp_path)).commit(0, counts)
    reopened = TokenLedger(spark, str(tmp_path))
    assert reopened.totals().count() == 0
    assert [
        reopened.commit(0, counts),
        reopened.commit(1),
        reopened.commit("0", counts),
    ] == [True, True, False]
    assert rows(reopened.totals()) == [("web", "en", "v1", 1, 10, 40)]


def test_change_stream_is_applied_exactly_once_across_restarts(spark, tmp_path):
    schema = "doc_id long, revision int, deleted boolean, source string, lang string, text string"
    batches = [
        [
            (1, 2, None, "web", "en", "a b c"),
            (1, 1, False, "web", "en", "a"),
            (2, None, False, None, "de", None),
        ]
        * 2,
        [
            (1, 3, False, "web", "fr", "a b"),
            (2, 1, True, None, None, None),
            (2, 1, False, "web", "de", "a"),
        ],
    ]
    tokenizer = Tokenizer.load(spark, "byte_bpe_50k.tiktoken")
    input_dir = str(tmp_path / "inbox")
    ledger_dir = str(tmp_path / "ledger")
    ledger = TokenLedger(spark, ledger_dir)
    totals = []
    for changes in batches:
        create_small_table(
            spark, [*changes, (None, 1, False, "web", "en", "a")], schema
        ).write.parquet(input_dir, "append")
        stream = corpus.with_clashing_columns(
            spark.readStream.schema(schema).parquet(input_dir)
        )
        start_token_feed(
            stream, ledger_dir, [tokenizer], most_folders=2
        ).awaitTermination()
        totals += rows(ledger.totals().drop("tokenizer"))
    assert totals == [
        ("web", "en", 1, 3, 5),
        (None, "de", 1, 0, 0),
        ("web", "fr", 1, 2, 3),
    ]
    assert rows(ledger.counts().select("doc_id", "n_tokens")) == [(1, 2)]
    assert not any(ledger.commit(batch_id, feed="changes") for batch_id in (0, 1))
