"""Incrementally update a token ledger from a document change stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, xxhash64
from pyspark.sql.streaming import StreamingQuery

from pricewright.llm.token_counts import Tokenizer, TokenLedger, count_tokens
from pricewright.operators.columns import select_columns
from pricewright.operators.merging import get_latest_per_key
from pricewright.session import ship_package
from pricewright.sources.workspace import Workspace
from pricewright.streaming.runner import start_stream

CHANGE_COLUMNS = ["doc_id", "revision", "deleted", "source", "lang", "text"]


def start_token_feed(
    changes_df: DataFrame,
    ledger_dir: str,
    tokenizers: Sequence[Tokenizer],
    *,
    name: str = "changes",
    interval: str | None = None,
    most_folders: int = 200,
) -> StreamingQuery:
    """Idempotently commit each micro-batch of a stream with ``CHANGE_COLUMNS`` to the ledger.

    Each row upserts a full document, or deletes it if ``deleted`` is true. Later batches override
    earlier ones. Each batch is deduplicated to the highest ``revision`` per ID, with null ranked lowest.
    Ties prefer deletes, then fall back to a content hash. Rows with a null ID are ignored.

    The ledger is compacted whenever its entries span more than ``most_folders`` folders. Without an
    ``interval``, the query stops after processing all available data.
    """
    ship_package(changes_df.sparkSession)
    tie_breakers = {
        "deleted": col("deleted").eqNullSafe(True),
        "content": xxhash64("source", "lang", "text"),
    }
    valid_df = (
        select_columns(changes_df, CHANGE_COLUMNS)
        .filter(isnotnull("doc_id"))
        .withColumns(tie_breakers)
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger = TokenLedger(batch_df.sparkSession, ledger_dir)
        with Workspace(batch_df.sparkSession, "token-feed") as workspace:
            latest_df = workspace.store(
                get_latest_per_key(batch_df, ["doc_id"], ["revision", *tie_breakers])
            )
            counts_df = count_tokens(latest_df.filter(~col("deleted")), tokenizers)
            ledger.commit(
                batch_id, counts_df, deleted=latest_df.filter("deleted"), feed=name
            )
        ledger.compact(most_folders)

    return start_stream(
        valid_df, commit_batch, f"{ledger_dir}/feeds/{name}", interval=interval
    )
