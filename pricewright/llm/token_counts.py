"""Token counts with incremental aggregation using signed deltas (Gupta, Mumick and Subrahmanian 1993).

``count_tokens`` tokenizes documents. A ``TokenLedger`` ingests those counts in batches: an insert
adds a positive entry, a delete reverses the document's entries, and an update does both.
Each version's totals are the previous totals plus the batch's entries, so previously processed
text is never re-read or re-tokenized.
"""

import base64
import functools
import hashlib
import itertools
import json
import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Self

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
)
from pyspark.sql.types import StructType

from pricewright.llm.frames import select_aliased
from pricewright.llm.words import pieces
from pricewright.operators.columns import select_columns
from pricewright.operators.joins import split_by_bloom_filter
from pricewright.session import ship_package
from pricewright.sources import files
from pricewright.sources.tables import create_small_table
from pricewright.sources.workspace import Workspace

# Pre-tokenization pattern for byte-level BPE; rank files do not include it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Split out what SPLIT_PATTERN would match in a long whitespace run, since that match overflows tiktoken's stack.
_LONG_RUN = 100_000
_LONG_WHITESPACE = regex.compile(
    rf"(?<!\p{{White_Space}})(\p{{White_Space}}{{{_LONG_RUN},}})(?!\P{{White_Space}})"
)
ROLLUP_KEY = ["source", "lang", "tokenizer"]
MEASURE_COLUMNS = ["n_documents", "n_tokens", "n_bytes"]
_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_documents long, n_tokens long, n_bytes long"
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary file: BPE ranks (``.tiktoken``), SentencePiece (``.model``) or Hugging Face (``.json``)."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, spark: SparkSession, name: str, folder: str | None = None) -> Self:
        """Load a vocabulary file from any Spark-accessible folder, defaulting to the local TOKENIZER_DIR."""
        if not name.endswith((".tiktoken", ".model", ".json")):
            raise ValueError(f"Unknown kind of vocabulary file: {name}")
        folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
        return cls(name, files.read_bytes(spark, f"{folder}/{name}"))

    @property
    def version(self) -> str:
        """The file name and content hash, so different versions of a vocabulary never share totals."""
        return f"{self.name}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def encoder(self) -> Callable[[str], Sequence[int]]:
        """Return a function that encodes text without special tokens. Only this format's library is imported."""
        if self.name.endswith(".tiktoken"):
            return self._rank_encoder()
        if self.name.endswith(".model"):
            import sentencepiece

            return sentencepiece.SentencePieceProcessor(model_proto=self.content).encode
        import tokenizers

        hf_tokenizer = tokenizers.Tokenizer.from_str(self.content.decode())
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        hf_tokenizer.encode_special_tokens = True
        return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids

    def _rank_encoder(self) -> Callable[[str], Sequence[int]]:
        import tiktoken

        @functools.cache
        def get_encoder(pattern: str) -> Callable[[str], list[int]]:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, self.content.splitlines())
            }
            encoding = tiktoken.Encoding(
                self.name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            return encoding.encode_ordinary

        def encode(text: str) -> list[int]:
            if len(text) < _LONG_RUN:
                return get_encoder(SPLIT_PATTERN)(text)
            segments = zip(
                _LONG_WHITESPACE.split(text), itertools.cycle([SPLIT_PATTERN, r"\s+"])
            )
            return [
                token
                for segment, pattern in segments
                for token in get_encoder(pattern)(segment)
            ]

        return encode


def count_tokens(
    docs: DataFrame,
    tokenizers: Sequence[Tokenizer],
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer``, ``n_tokens`` and ``n_bytes`` per row and tokenizer.

    Texts are tokenized in full, without a shuffle. Null text counts as zero tokens and zero bytes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    broadcast_tokenizers = spark.sparkContext.broadcast(list(tokenizers))

    @arrow_udf("array<long>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoders = [tokenizer.encoder() for tokenizer in broadcast_tokenizers.value]
        for batch in batches:
            texts = (
                raw.decode(errors="replace")
                for chunk in pieces(batch)
                for raw in batch[chunk].to_pylist()
            )
            yield pa.array(
                [[len(encode(text)) for encode in encoders] for text in texts],
                pa.list_(pa.int64()),
            )

    input_df = select_aliased(
        docs, doc_id=id_col, source=source_col, lang=lang_col, text=text_col
    )
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    counts_df = input_df.withColumns(
        {"n_bytes": octet_length(content).cast("long"), "counts": tokenize(content)}
    )
    versions = array(*(lit(tokenizer.version) for tokenizer in tokenizers))
    exploded_counts = explode(map_from_arrays(versions, "counts")).alias(
        "tokenizer", "n_tokens"
    )
    return counts_df.select("doc_id", "source", "lang", exploded_counts, "n_bytes")


@dataclass(frozen=True)
class _CommitRecord:
    """Commit metadata: the batches applied so far and the folders holding the entries and totals."""

    number: int = 0
    batches: list[str] = field(default_factory=list)
    entries: list[str] = field(default_factory=list)
    totals: list[str] = field(default_factory=list)
    last_of_feed: dict[str, int] = field(default_factory=dict)

    def has(self, batch_id: str | int, feed: str | None) -> bool:
        if feed is None:
            return str(batch_id) in self.batches
        return feed in self.last_of_feed and int(batch_id) <= self.last_of_feed[feed]

    def with_batch(self, batch_id: str | int, feed: str | None) -> Self:
        if feed is None:
            return replace(self, batches=[*self.batches, str(batch_id)])
        return replace(self, last_of_feed={**self.last_of_feed, feed: int(batch_id)})


class TokenLedger:
    """File-backed totals by source, language and tokenizer version. Concurrent writers are not supported.

    Commits are atomic and idempotent: each batch writes to a new subfolder, then publishes a small
    commit record. Partial writes are never visible, and a committed batch ID is never reapplied.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def totals(self) -> DataFrame:
        """Return ``n_documents``, ``n_tokens`` and ``n_bytes`` per non-empty group, including null keys."""
        return self._read(self._latest().totals, _TOTALS_SCHEMA)

    def counts(self) -> DataFrame:
        """Return the same measures as ``totals`` for each current document."""
        return _sum_entries(
            self._read(self._latest().entries, _ENTRIES_SCHEMA), ["doc_id", *ROLLUP_KEY]
        )

    def commit(
        self,
        batch_id: str | int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
        *,
        feed: str | None = None,
    ) -> bool:
        """Apply a batch unless its ID is already committed, and return whether it was applied.

        ``deleted`` holds the ``doc_id`` values to delete; unknown IDs are ignored. ``counts`` is the
        output of ``count_tokens`` and is upserted by document and tokenizer after the deletes, even
        if the source or language changed. Rows with duplicate IDs are all counted and later replaced
        together. Rows with a null ID are also counted, but cannot be deleted.

        Batch IDs within a named ``feed`` must increase, so only the high-water mark is stored.
        """
        last_commit = self._latest()
        if last_commit.has(batch_id, feed):
            return False
        batch_dir = f"batches/{uuid.uuid4().hex}"
        entry_dirs = [f"{batch_dir}/added"]
        added_df = (
            self._read([], _ENTRIES_SCHEMA)
            if counts is None
            else _to_ledger_entries(counts)
        )
        added_df = self._write(added_df.sortWithinPartitions("doc_id"), entry_dirs[0])
        if last_commit.entries:
            entry_dirs.append(f"{batch_dir}/reversed")
            with Workspace(self._spark, "token-ledger") as workspace:
                self._write(
                    _build_reversal_entries(
                        self._read(last_commit.entries, _ENTRIES_SCHEMA),
                        added_df,
                        deleted,
                        workspace,
                    ),
                    entry_dirs[1],
                )

        delta_df = self._read(entry_dirs, _TOTALS_SCHEMA)
        self._write(
            _sum_entries(
                self._read(last_commit.totals, _TOTALS_SCHEMA).unionByName(delta_df),
                ROLLUP_KEY,
            ),
            f"{batch_dir}/totals",
        )
        new_commit = last_commit.with_batch(batch_id, feed)
        self._publish_next(
            replace(
                new_commit,
                entries=[*last_commit.entries, *entry_dirs],
                totals=[f"{batch_dir}/totals"],
            )
        )
        return True

    def compact(self, max_folders: int = 0) -> None:
        """Aggregate the entries into one table sorted by ID if they span more than ``max_folders`` folders."""
        last_commit = self._latest()
        compacted_dir = f"batches/{uuid.uuid4().hex}/netted"
        if len(last_commit.entries) > max_folders:
            self._write(self.counts().orderBy("doc_id"), compacted_dir)
            self._publish_next(replace(last_commit, entries=[compacted_dir]))

    def _latest(self) -> _CommitRecord:
        commits_dir = f"{self._folder}/commits"
        commit_files = [
            name
            for name in files.list_names(self._spark, commits_dir)
            if name.endswith(".json")
        ]
        if not commit_files:
            return _CommitRecord()
        return _CommitRecord(
            **json.loads(
                files.read_bytes(self._spark, f"{commits_dir}/{commit_files[-1]}")
            )
        )

    def _publish_next(self, record: _CommitRecord) -> None:
        new_commit = replace(record, number=record.number + 1)
        path = f"{self._folder}/commits/{new_commit.number:012}.json"
        files.publish_bytes(self._spark, path, json.dumps(asdict(new_commit)).encode())

    def _read(self, subfolders: Sequence[str], schema: str | StructType) -> DataFrame:
        if not subfolders:
            return create_small_table(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            *(f"{self._folder}/{name}" for name in subfolders)
        )

    def _write(self, df: DataFrame, subfolder: str) -> DataFrame:
        df.write.parquet(f"{self._folder}/{subfolder}")
        return self._read([subfolder], df.schema)


def _to_ledger_entries(counts: DataFrame) -> DataFrame:
    entries_df = select_columns(counts, ["doc_id", *ROLLUP_KEY, "n_tokens", "n_bytes"])
    entries_df = entries_df.withColumn("n_documents", lit(1)).fillna(0, MEASURE_COLUMNS)
    return entries_df.select(
        *(col(f.name).cast(f.dataType) for f in StructType.fromDDL(_ENTRIES_SCHEMA))
    )


def _build_reversal_entries(
    entries_df: DataFrame,
    added_df: DataFrame,
    deleted: DataFrame | None,
    workspace: Workspace,
) -> DataFrame:
    """Build negated entries that cancel those in ``entries_df`` for updated and deleted documents.

    Parquet min/max statistics skip entries outside the batch's ID range, and a Bloom filter drops
    nearly all remaining unaffected entries before the shuffle.
    """
    changed_keys_df = added_df.select("doc_id", col("tokenizer").alias("only"))
    if deleted is not None:
        deleted_ids_df = select_aliased(deleted, doc_id="doc_id").select(
            col("doc_id").cast("long")
        )
        changed_keys_df = changed_keys_df.unionByName(
            deleted_ids_df, allowMissingColumns=True
        )
    changed_keys_df = workspace.store(changed_keys_df.distinct())
    in_range = col("doc_id").between(
        *changed_keys_df.agg(F.min("doc_id"), F.max("doc_id")).first()
    )
    candidates_df, _ = split_by_bloom_filter(
        entries_df.filter(in_range), changed_keys_df, "doc_id"
    )
    id_matches = col("doc_id") == col("touched_id")
    tokenizer_matches = col("only").isNull() | (col("only") == col("tokenizer"))
    matched_df = candidates_df.join(
        changed_keys_df.withColumnRenamed("doc_id", "touched_id"),
        id_matches & tokenizer_matches,
        "left_semi",
    )
    return _sum_entries(matched_df, ["doc_id", *ROLLUP_KEY]).withColumns(
        {name: -col(name) for name in MEASURE_COLUMNS}
    )


def _sum_entries(entries_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum the measures by ``group_cols``, dropping groups whose net document count is zero."""
    totals_df = entries_df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in MEASURE_COLUMNS)
    )
    return totals_df.filter(col("n_documents") != 0)
