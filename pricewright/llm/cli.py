"""Command-line interface for the corpus operators. Each reads a Parquet table and writes a new directory."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pricewright.llm.decontamination import drop_contaminated, find_leaks
from pricewright.llm.language import MIN_MARGIN, fit_language_model
from pricewright.llm.line_dedup import remove_repeated_lines
from pricewright.llm.mixing import Weights, mix_sources
from pricewright.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from pricewright.llm.pii import replace_personal_data
from pricewright.llm.search import top_k_search
from pricewright.llm.sharding import assign_shards, write_shards
from pricewright.llm.token_counts import Tokenizer, TokenLedger, count_tokens
from pricewright.llm.toxicity import fit_toxicity_model
from pricewright.session import build_session
from pricewright.sources import files


def _language(
    docs: DataFrame, output: str, examples: str | None, min_margin: float
) -> None:
    """Drop documents that are clearly not in any known language."""
    model = fit_language_model(
        docs.sparkSession.read.parquet(examples) if examples else docs
    )
    model.drop_rejected(docs, min_margin=min_margin).write.parquet(output)


def _dedup(docs: DataFrame, output: str, shingle_words: int, threshold: float) -> None:
    """Keep one document from each cluster of near-duplicates."""
    drop_near_duplicates(
        docs, SimilarityConfig(shingle_words, threshold)
    ).write.parquet(output)


def _lines(docs: DataFrame, output: str, width: int) -> None:
    """Deduplicate runs of lines, keeping the first occurrence."""
    remove_repeated_lines(docs, width=width).write.parquet(output)


def _decontaminate(docs: DataFrame, output: str, benchmark: str) -> None:
    """Drop documents that contain a benchmark item."""
    drop_contaminated(
        docs, find_leaks(docs, docs.sparkSession.read.parquet(benchmark))
    ).write.parquet(output)


def _pii(docs: DataFrame, output: str, secret_file: str) -> None:
    """Replace PII with surrogates derived from a secret key."""
    if not (secret := files.read_bytes(docs.sparkSession, secret_file)):
        raise ValueError(f"{secret_file} is empty.")
    replace_personal_data(docs, secret).write.parquet(output)


def _toxicity(docs: DataFrame, output: str, labels: str) -> None:
    """Train a toxicity model on the labelled documents and score all documents."""
    fit_toxicity_model(docs, docs.sparkSession.read.parquet(labels)).score(
        docs
    ).write.parquet(output)


def _tokens(
    docs: DataFrame,
    output: str,
    batch_id: str,
    vocabularies: list[str],
    folder: str | None,
) -> None:
    """Upsert document token counts into the ledger in the output directory and show its totals."""
    tokenizers = [
        Tokenizer.load(docs.sparkSession, name, folder) for name in vocabularies
    ]
    ledger = TokenLedger(docs.sparkSession, output)
    ledger.commit(batch_id, count_tokens(docs, tokenizers))
    ledger.totals().orderBy("n_tokens", ascending=False).show()


def _mix(
    docs: DataFrame, output: str, weights: Weights, budget: float, max_repeats: float
) -> None:
    """Upsample and downsample documents to match the target source weights."""
    mix_sources(docs, weights, budget=budget, max_repeats=max_repeats).write.parquet(
        output
    )


def _shard(docs: DataFrame, output: str, shards: int) -> None:
    """Write the documents as shards, one subdirectory per shard."""
    write_shards(assign_shards(docs, shards), output)


def _search(candidates: DataFrame, output: str, queries: str, k: int) -> None:
    """Find the top k rows per query by inner product. Both tables need id, terms and weights columns."""
    top_k_search(
        candidates.sparkSession.read.parquet(queries), candidates, k
    ).write.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricewright.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input")
        subparser.add_argument("output")
        subparser.set_defaults(job=job)
        return subparser

    language = add_command("language", _language)
    language.add_argument(
        "--examples", help="a table of text and lang to learn from, if not the input"
    )
    language.add_argument(
        "--min-margin",
        type=float,
        default=MIN_MARGIN,
        help="the lead that a language needs",
    )
    dedup = add_command("dedup", _dedup)
    dedup.add_argument(
        "--shingle-words", type=int, default=SimilarityConfig.shingle_words
    )
    dedup.add_argument(
        "--threshold",
        type=float,
        default=SimilarityConfig.threshold,
        help="the least Jaccard similarity",
    )
    add_command("lines", _lines).add_argument(
        "--width", type=int, default=3, help="the lines in a run"
    )
    add_command("decontaminate", _decontaminate).add_argument(
        "--benchmark", required=True, help="item_id and text"
    )
    add_command("pii", _pii).add_argument(
        "--secret-file", required=True, help="a file whose bytes are the key"
    )
    add_command("toxicity", _toxicity).add_argument(
        "--labels", required=True, help="doc_id and toxic, 0 or 1"
    )
    tokens = add_command("tokens", _tokens)
    tokens.add_argument(
        "--batch-id", required=True, help="a batch that was committed before is skipped"
    )
    tokens.add_argument(
        "--vocabularies", nargs="+", required=True, help="names of vocabulary files"
    )
    tokens.add_argument(
        "--folder", help="where those files are, if not in TOKENIZER_DIR"
    )
    mix = add_command("mix", _mix)
    mix.add_argument(
        "--weights",
        type=json.loads,
        required=True,
        help="a JSON object of sources and weights",
    )
    mix.add_argument(
        "--budget",
        type=float,
        default=1.0,
        help="the mix's words, as a multiple of the input's",
    )
    mix.add_argument(
        "--max-repeats", type=float, default=4.0, help="how often a source may be used"
    )
    add_command("shard", _shard).add_argument("--shards", type=int, required=True)
    search = add_command("search", _search)
    search.add_argument("--queries", required=True)
    search.add_argument("-k", type=int, default=10, help="the rows for each query")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator. Fails if the output directory already exists, except for a token ledger."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    input_path = options.pop("input")
    spark = SparkSession.getActiveSession() or build_session(master)
    job(spark.read.parquet(input_path), **options)
