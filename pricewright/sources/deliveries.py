"""Read CSV files from external senders line by line, so a malformed line cannot affect other lines.

Spark's CSV reader handles malformed quoting heuristically and does not track line numbers. This
module reads the files as splittable text and parses each line into either a typed record or a
rejected record with its file, line number and rejection reason.

A file is identified by a ``file_id=<n>`` folder in its path, falling back to a hash of the path. A
very large file may be stored in chunks, each in a ``first_line=<n>`` folder.
"""

import codecs
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    decode,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from pricewright.functions.csv_fields import get_field_value, parse_header, split_fields
from pricewright.functions.numbers import parse_decimal, parse_integer
from pricewright.functions.text import strip_unit
from pricewright.operators.joins import lookup_join
from pricewright.sources.csv import to_spark_charset
from pricewright.sources.scratch import checkpoint_dataframe, scratch_folder
from pricewright.sources.tables import file_stream_options, write_table

log = logging.getLogger(__name__)

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_NUMBER_PARSERS = {LongType(): parse_integer, DoubleType(): parse_decimal}
_FILE_SPLIT_KEY = ["path", "split_start"]
_LINE_METADATA_COLUMNS = [*_FILE_SPLIT_KEY, "line_order", "line_text", "reason"]
EXTRAS = "extras"

Refiner = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class DeliveryFormat:
    """Expected CSV format of a delivery. ``header`` holds the header name of each ``schema`` column.

    By default, fields are matched by position regardless of the file's header. With ``by_name``,
    they are matched against each file's header: duplicate names resolve to the first occurrence,
    ``optional`` columns may be absent, and extra named columns are passed through as strings.
    """

    schema: StructType
    header: tuple[str, ...]
    optional: tuple[str, ...] = ()
    by_name: bool = False
    encoding: str = "latin1"
    null_markers: tuple[str, ...] = ("", "NA", "N/A", "NaN", "null", "NULL")

    def missing_names(self, header_names: Column) -> Column:
        """Return the required column names missing from ``header_names``, in the expected order."""
        return array_except(
            lit([name for name in self.header if name not in self.optional]),
            header_names,
        )

    def header_fault(self, header_names: Column) -> Column:
        """Return ``missing`` if a required column is absent, ``layout`` for any other mismatch, else null."""
        has_missing_columns = size(self.missing_names(header_names)) > 0
        return when(has_missing_columns, "missing").when(
            header_names != lit(list(self.header)), "layout"
        )

    def further_names(self, header_names: Column) -> Column:
        """Return the distinct, non-empty extra column names, sorted by code point."""
        return sort_array(array_except(header_names, lit([*self.header, ""])))


@dataclass(frozen=True)
class Deliveries:
    """Delivery lines parsed once and exposed as valid records, rejected records and headers."""

    lines: DataFrame
    layout: DeliveryFormat

    @property
    def records(self) -> DataFrame:
        """Valid records, with ``file_id``, ``line_no`` and the schema columns.

        When columns are matched by name, this includes ``EXTRAS``, a map of non-null extra values.
        """
        return self.records_in_order.drop("line_order")

    @property
    def records_in_order(self) -> DataFrame:
        """``records`` with a leading ``line_order`` column, a single sort key for file and line."""
        valid_df = self.lines.filter((col("line_no") != 1) & col("reason").isNull())
        return valid_df.select(
            "line_order", *valid_df.drop(*_LINE_METADATA_COLUMNS).columns
        )

    @property
    def rejects(self) -> DataFrame:
        """Rejected lines with their raw text, excluding headers and empty lines.

        ``reason`` is ``fields`` for malformed quoting or a wrong field count, and ``number`` for an
        unparseable number. When matching by name, it is ``header`` throughout a file that is
        missing a required column.
        """
        rejected_df = self.lines.filter(
            (col("line_no") != 1) & (col("reason") != "empty")
        )
        return rejected_df.select("file_id", "line_no", "reason", "line_text", "path")

    @property
    def files(self) -> DataFrame:
        """Distinct ``file_id`` and ``path`` pairs."""
        return self.lines.select("file_id", "path").distinct()

    @property
    def headers(self) -> DataFrame:
        """Header validation per file: ``fault`` (if any), ``missing_columns`` and ``further_columns``."""
        header_names = parse_header(col("line_text"))
        return self.lines.filter(col("line_no") == 1).select(
            "file_id",
            "path",
            self.layout.header_fault(header_names).alias("fault"),
            self.layout.missing_names(header_names).alias("missing_columns"),
            self.layout.further_names(header_names).alias("further_columns"),
        )

    @property
    def faulty_headers(self) -> DataFrame:
        """``headers`` with a missing required column or, when matching by position, a layout mismatch."""
        reported_faults = ["missing"] if self.layout.by_name else ["missing", "layout"]
        return self.headers.filter(col("fault").isin(reported_faults))

    def report_faulty_headers(self, path: str) -> None:
        """Write ``faulty_headers`` to ``path`` and log a warning if there are any."""
        if n_faulty := write_table(self.faulty_headers, path).count():
            log.warning(
                "%d delivered files do not have the expected header; see %s",
                n_faulty,
                path,
            )


def read_deliveries(
    spark: SparkSession,
    folder: str,
    layout: DeliveryFormat,
    refine: Refiner | None = None,
) -> Deliveries:
    """Read and parse all files under ``folder``."""
    return parse_lines(
        scan_lines(spark, folder, layout),
        layout,
        scratch_folder(spark, "lines"),
        refine,
    )


def scan_lines(spark: SparkSession, folder: str, layout: DeliveryFormat) -> DataFrame:
    """Read and decode the lines of all files under ``folder``. Supports LF and CRLF line endings."""
    return _decode_lines(spark.read.options(**_TEXT_OPTIONS).text(folder), layout)


def stream_lines(
    spark: SparkSession, folder: str, layout: DeliveryFormat, files_per_batch: int
) -> DataFrame:
    """Stream the lines of files arriving in ``folder``, decoded as in ``scan_lines``."""
    reader = spark.readStream.options(
        **_TEXT_OPTIONS, **file_stream_options(files_per_batch)
    )
    return _decode_lines(reader.text(folder), layout)


def parse_lines(
    lines_df: DataFrame,
    layout: DeliveryFormat,
    work_dir: str,
    refine: Refiner | None = None,
) -> Deliveries:
    """Parse the unfiltered output of ``scan_lines``, or one micro-batch of ``stream_lines``.

    The result is written under ``work_dir``, overwriting any previous result. ``refine`` can
    replace the schema columns in the same pass; it must preserve all rows and all other columns.
    """

    def parse_and_refine(df: DataFrame) -> DataFrame:
        return (
            refine(_parse_numeric_fields(df, layout))
            if refine
            else _parse_numeric_fields(df, layout)
        )

    if not layout.by_name:
        return Deliveries(
            _with_line_numbers(
                parse_and_refine(_parse_fields_by_position(lines_df, layout)),
                layout,
                work_dir,
            ),
            layout,
        )
    fields_df = _parse_fields_by_header(
        _with_line_numbers(lines_df, layout, work_dir), layout
    )
    return Deliveries(
        write_table(parse_and_refine(fields_df), f"{work_dir}/records"), layout
    )


def _parse_numeric_fields(fields_df: DataFrame, layout: DeliveryFormat) -> DataFrame:
    """Parse the numeric columns. ``line_text`` is retained only for rows with a rejection ``reason``."""
    numeric_columns = {
        field.name: _NUMBER_PARSERS[field.dataType](col(field.name))
        for field in layout.schema
        if field.dataType != StringType()
    }
    not_null_flags = {
        f"{name}_stated": col(name).isNotNull() for name in numeric_columns
    }
    reason = when(col("line_text") == "", "empty").when(
        isnotnull("reason"), col("reason")
    )
    for name, flag in zip(numeric_columns, not_null_flags):
        reason = reason.when(col(flag) & col(name).isNull(), "number")
    return (
        fields_df.withColumns({**numeric_columns, **not_null_flags})
        .withColumn("reason", reason)
        .withColumn("line_text", when(col("reason").isNotNull(), col("line_text")))
        .drop(*not_null_flags)
    )


def infer_types(lines_df: DataFrame, layout: DeliveryFormat) -> DataFrame:
    """Infer each field's data type from all of its values, per file and across all files."""
    fields_df = _parse_fields_by_position(lines_df, layout).withColumn(
        "line_text", lit("")
    )
    records_df = _with_line_numbers(
        fields_df, layout, scratch_folder(lines_df.sparkSession, "fields")
    )
    records_df = records_df.filter((col("line_no") != 1) & isnull("reason"))
    values_df = records_df.select("file_id", posexplode(array(*layout.schema.names)))
    file_counts_df = checkpoint_dataframe(
        values_df.groupBy("file_id", (col("pos") + 1).alias("position")).agg(
            count("col").alias("n_present"),
            count(parse_integer(col("col"))).alias("n_integer"),
            count(parse_decimal(col("col"))).alias("n_decimal"),
        )
    )
    count_columns = ["n_present", "n_integer", "n_decimal"]
    merged_types_df = file_counts_df.groupBy("position").agg(
        _infer_type_from_counts(*map(F.sum, count_columns)).alias("merged_type")
    )
    file_types_df = file_counts_df.withColumn(
        "data_type", _infer_type_from_counts(*map(col, count_columns))
    )
    return file_types_df.join(broadcast(merged_types_df), "position").select(
        *file_types_df.columns, "merged_type"
    )


def _infer_type_from_counts(
    n_present: Column, n_integer: Column, n_decimal: Column
) -> Column:
    return (
        when((n_present > 0) & (n_integer == n_present), "bigint")
        .when(n_decimal == n_present, "double")
        .otherwise("string")
    )


def _decode_lines(text_df: DataFrame, layout: DeliveryFormat) -> DataFrame:
    line = decode(col("value").cast("binary"), to_spark_charset(layout.encoding))
    line_without_cr = when(col("value").endswith("\r"), strip_unit(line, 1)).otherwise(
        line
    )
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        line_without_cr.alias("line_text"),
        col("_metadata.file_size").alias("file_bytes"),
        (octet_length("value") + 1).alias("line_bytes"),
    )


def _with_fields(
    lines_df: DataFrame,
    layout: DeliveryFormat,
    get_index: Callable[[str], Column | int],
    n_fields: Column | int,
) -> DataFrame:
    """Add the ``fields`` array, the schema columns as strings, and a ``reason`` if the field count is wrong."""
    fields = col("fields")
    string_columns = {
        column: get_field_value(fields, get_index(header_name), layout.null_markers)
        for column, header_name in zip(layout.schema.names, layout.header)
    }
    reason = when(~array_size(fields).eqNullSafe(n_fields), "fields")
    return lines_df.withColumn("fields", split_fields(col("line_text"))).withColumns(
        {**string_columns, "reason": reason}
    )


def _parse_fields_by_position(lines_df: DataFrame, layout: DeliveryFormat) -> DataFrame:
    return _with_fields(lines_df, layout, layout.header.index, len(layout.header)).drop(
        "fields"
    )


def _parse_fields_by_header(
    numbered_df: DataFrame, layout: DeliveryFormat
) -> DataFrame:
    """Split each line into columns using its file's header, which is parsed once per file."""
    header_names = col("names")

    def get_index(name: Column) -> Column:
        return (array_position(header_names, name) - 1).cast("int")

    header_metadata = {
        "usable": size(layout.missing_names(header_names)) == 0,
        "n_names": size(header_names),
        "places": transform(lit(list(layout.header)), get_index),
        "further": transform(
            layout.further_names(header_names),
            lambda x: struct(x.alias("name"), get_index(x).alias("at")),
        ),
    }
    headers_df = numbered_df.filter(col("line_no") == 1).select(
        "file_id", parse_header(col("line_text")).alias("names")
    )
    lines_df = lookup_join(
        numbered_df,
        checkpoint_dataframe(headers_df.withColumns(header_metadata).drop("names")),
        ["file_id"],
        "left",
    )
    fields_df = _with_fields(
        lines_df,
        layout,
        lambda name: col("places")[layout.header.index(name)],
        col("n_names"),
    )

    def to_map_entry(column: Column) -> Column:
        return struct(
            column["name"],
            get_field_value(col("fields"), column["at"], layout.null_markers),
        )

    extras = map_filter(
        map_from_entries(transform("further", to_map_entry)),
        lambda _, value: value.isNotNull(),
    )
    reason = when(col("usable") & (col("line_no") != 1), col("reason")).otherwise(
        "header"
    )
    return fields_df.withColumns({EXTRAS: extras, "reason": reason}).drop(
        "fields", *header_metadata
    )


def _with_line_numbers(
    lines_df: DataFrame, layout: DeliveryFormat, work_dir: str
) -> DataFrame:
    """Add ``file_id``, ``line_no`` and ``line_order`` to lines in scan order, without sorting any file.

    A task reads its file split sequentially, so per-split row counts determine each split's offset.
    The lines are materialized first, because a second scan might use different split boundaries.

    Spark strips a UTF-8 byte-order mark (BOM), although its bytes are characters in other encodings.
    They are restored if the file size exceeds the total size of its lines by the BOM's length,
    allowing for a missing final newline.
    """
    staged_df = write_table(
        lines_df.withColumn("scan_no", monotonically_increasing_id()),
        f"{work_dir}/lines",
    )
    split_stats_df = staged_df.groupBy(*_FILE_SPLIT_KEY, "file_bytes").agg(
        count("*").alias("n"),
        F.min("scan_no").alias("first"),
        F.sum("line_bytes").alias("line_bytes"),
    )
    file_id = coalesce(_extract_partition_value("file_id"), xxhash64("path"))
    first_line = coalesce(_extract_partition_value("first_line"), lit(1))
    file_window = Window.partitionBy("path")
    global_window = Window.orderBy(file_id, first_line, *_FILE_SPLIT_KEY)
    offsets_df = split_stats_df.select(
        *_FILE_SPLIT_KEY,
        file_id.alias("file_id"),
        (
            first_line
            + F.sum("n").over(file_window.orderBy("split_start"))
            - col("n")
            - col("first")
        ).alias("shift"),
        (F.sum("n").over(global_window) - col("n") - col("first")).alias("order_shift"),
        (col("file_bytes") - F.sum("line_bytes").over(file_window))
        .between(2, 3)
        .alias("marked"),
    )
    bom_text = codecs.BOM_UTF8.decode(layout.encoding, errors="replace").removeprefix(
        "\ufeff"
    )
    line_no = col("scan_no") + col("shift")
    text = col("line_text")
    numbered_df = lookup_join(
        staged_df, checkpoint_dataframe(offsets_df), _FILE_SPLIT_KEY
    ).withColumns(
        {
            "line_no": line_no,
            "line_order": col("scan_no") + col("order_shift"),
            "line_text": when(
                col("marked") & (line_no == 1), concat(lit(bom_text), text)
            ).otherwise(text),
        }
    )
    return numbered_df.select(
        "file_id",
        "line_no",
        "line_order",
        *lines_df.drop("file_bytes", "line_bytes").columns,
    )


def _extract_partition_value(name: str) -> Column:
    return regexp_extract("path", f".*/{name}=(-?[0-9]+)/", 1).try_cast("long")
