"""Resumable jobs: skip stages that have already completed with the same inputs and settings."""

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from pricewright.sources import files

log = logging.getLogger(__name__)


def folder_fingerprint(spark: SparkSession, folder: str) -> str:
    """Return a fingerprint that changes when a file under ``folder`` is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    checksum = bit_xor(xxhash64("path", "length", "modificationTime"))
    return "{}:{}".format(*files_df.agg(count("*"), checksum).first())


def run_stage(
    spark: SparkSession, folder: str, depends_on: object, build: Callable[[str], object]
) -> str:
    """Call ``build(folder)`` unless the stage has already completed with the same ``depends_on``.

    ``build`` must overwrite any output left by a previous attempt. Returns ``folder``.
    """
    dependency_hash = hashlib.sha256(repr(depends_on).encode()).hexdigest()
    if files.is_done(spark, folder, dependency_hash):
        log.info("Reusing the finished stage %s", folder)
        return folder
    files.clear_done_marker(spark, folder)
    build(folder)
    files.mark_done(spark, folder, dependency_hash)
    return folder
