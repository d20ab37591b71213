"""Build training shards from raw documents: filter by language, deduplicate, decontaminate, mix, shard.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns, and all accept an empty DataFrame.
See each operator's docstring for edge case handling.
"""

from pyspark.sql import DataFrame, SparkSession

from pricewright.llm.decontamination import drop_contaminated, find_leaks
from pricewright.llm.language import fit_language_model
from pricewright.llm.mixing import mix_sources
from pricewright.llm.near_duplicates import drop_near_duplicates
from pricewright.llm.reports import MIX, N_SHARDS
from pricewright.llm.sharding import assign_shards
from pricewright.sources.tables import read_table
from pricewright.sources.workspace import Workspace


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the ``lang`` labels and drop documents that clearly match none.

    Null texts and texts without letters are dropped. Rows are classified by text, even if ``lang`` is null.
    """
    return fit_language_model(docs).drop_rejected(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table or a re-parameterised variant."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears at most twice and keeps its id."""
    return mix_sources(docs, **MIX)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Copies of a document get distinct slots in the same shard."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace(spark, "corpus") as workspace:
        for stage in intermediate_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return workspace.keep(final_stage(spark, docs, sf_dir))
