"""Reports that run the corpus operators on a directory of tables.

The input tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from pricewright.llm.decontamination import find_leaks, flag_leaks
from pricewright.llm.language import fit_language_model
from pricewright.llm.line_dedup import remove_repeated_lines
from pricewright.llm.mixing import plan_mix
from pricewright.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from pricewright.llm.pii import replace_personal_data
from pricewright.llm.search import quantise_vectors, top_k_search
from pricewright.llm.sharding import assign_shards, shard_for_key, write_shards
from pricewright.llm.toxicity import fit_toxicity_model
from pricewright.sources.scratch import scratch_folder
from pricewright.sources.tables import read_table

log = logging.getLogger(__name__)

N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
# Weights are assigned to sources round-robin. The budget is 150% of the word count, with each source capped at 2x.
MIX = {"weights": [5, 2, 1], "budget": 1.5, "max_repeats": 2}
SECRET_OPTION = "spark.pricewright.surrogates.secret"


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 40 shards and list the stored rows, with each row's shard if resharded to 41."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS)
    return write_shards(sharded, scratch_folder(spark, "shards")).select(
        "doc_id",
        (
            coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES
        ).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(col("doc_id"), N_SHARDS + 1).alias("grown_shard"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using four-word shingles and a 0.8 Jaccard threshold."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), **MIX)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in the texts with surrogates, using the secret configured under ``SECRET_OPTION``."""
    secret = spark.conf.get(SECRET_OPTION, "")
    if not secret:
        log.warning(
            "%s is not set, so anyone can reproduce these surrogates.", SECRET_OPTION
        )
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(texts, secret.encode())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with one fifth of the labels held out, then score all documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each id divisible by 100, return the top 10 other vectors by quantised inner product."""
    vectors = quantise_vectors(
        read_table(spark, data_dir, "embeddings"),
        1024,
        id_col="vec_id",
        vector_col="embedding",
    )
    return top_k_search(
        vectors.filter(col("id") % 100 == 0), vectors, 10
    ).withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dictionaries with one third of the documents held out, then identify every document's language."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    predictions = fit_language_model(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line passages and return the resulting texts with their removed spans."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items, and report the item with the highest coverage."""
    docs = read_table(spark, data_dir, "documents")
    return flag_leaks(
        docs.select("doc_id"),
        find_leaks(docs, read_table(spark, data_dir, "benchmark")),
    )
