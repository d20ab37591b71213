"""Restore delivered files from an archive table that stores one row per line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, concat, lag, lit, pmod, repeat, when

from pricewright.session import get_fixed_partition_count

MIN_LINES_PER_CHUNK = 20_000
MAX_LINES_PER_CHUNK = 1_000_000
_LINE_END = "\r\n"


def restore_files(
    lines: DataFrame, folder: str, lines_per_piece: int | None = None
) -> None:
    """Write ``file_id``, ``line_no`` and ``line_bytes`` rows as files that ``deliveries`` can read.

    Each line's bytes are preserved. Large files are written in chunks so that no task holds a whole
    file. Lines missing from the archive are padded with empty lines to preserve line numbering.
    Each chunk after the first starts with an empty line, because readers strip a leading byte-order mark.
    """
    if lines_per_piece is None:
        target_chunk_size = lines.count() // (
            4 * lines.sparkSession.sparkContext.defaultParallelism
        )
        lines_per_piece = min(
            max(target_chunk_size, MIN_LINES_PER_CHUNK), MAX_LINES_PER_CHUNK
        )
    line_no = col("line_no")
    chunk_keys = ["file_id", "first_line"]
    chunk_offset = line_no - 1 - pmod(line_no - 1, lines_per_piece)
    chunked_df = lines.withColumn(
        "first_line", when(chunk_offset.isin(0, 1), 1).otherwise(chunk_offset)
    )
    previous_line_no = lag(line_no).over(
        Window.partitionBy(*chunk_keys).orderBy(line_no)
    )
    n_missing = line_no - coalesce(previous_line_no + 1, col("first_line"))
    padded_line = concat(
        repeat(lit(_LINE_END), n_missing.cast("int")), col("line_bytes").cast("string")
    )
    sorted_df = (
        chunked_df.repartition(
            get_fixed_partition_count(lines.sparkSession), *chunk_keys
        )
        .withColumn("value", padded_line)
        .sortWithinPartitions(*chunk_keys, line_no)
    )
    sorted_df.select(*chunk_keys, "value").write.partitionBy(*chunk_keys).text(
        folder, lineSep=_LINE_END
    )
