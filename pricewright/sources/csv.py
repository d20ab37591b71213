"""Round-trip-safe CSV readers and writers. For untrusted files, see ``deliveries``."""

import codecs
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from pricewright.functions.numbers import nan_to_null
from pricewright.operators.columns import (
    alias_by_position,
    has_case_collision,
    exact_names,
    positional_names,
)
from pricewright.sources.scratch import materialized

# Escape quotes by doubling them, and preserve whitespace and quoted line breaks.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Maps Python's canonical codec names to Spark charset names.
_CHARSETS = {"iso8859-1": "ISO-8859-1", "ascii": "US-ASCII"}
# Limit file size: multiline CSV files are not splittable, so each is read by a single task.
ROWS_PER_FILE = 2_000_000


def to_spark_charset(encoding: str) -> str:
    """Return the Spark charset name for a Python codec name or alias, such as ``latin1``."""
    name = codecs.lookup(encoding).name
    return _CHARSETS.get(name, name.upper())


def write_csv(
    df: DataFrame, path: str, *, sep: str = ",", encoding: str = "utf-8"
) -> None:
    """Write a folder of CSV files with headers, overwriting any existing output.

    Nulls, NaNs and empty strings are written as empty fields. Column names differing only in case are allowed.
    """
    table, columns = alias_by_position(df)
    fields = [nan_to_null(columns[f.name], f.dataType).alias(f.name) for f in df.schema]
    with exact_names(table.select(*fields)) as output_df:
        writer = output_df.write.mode("overwrite")
        writer.options(**_DIALECT, maxRecordsPerFile=ROWS_PER_FILE, emptyValue="").csv(
            path,
            header=True,
            sep=sep,
            encoding=to_spark_charset(encoding),
            lineSep="\n",
        )


def read_header(
    spark: SparkSession, path: str, *, sep: str = ",", encoding: str = "utf-8"
) -> list[str]:
    """Return a CSV table's column names verbatim, reading only the first record."""
    header = _build_csv_reader(spark, sep, encoding, multi_line=True).csv(path).first()
    return list(header) if header else []


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    sep: str = ",",
    encoding: str = "utf-8",
    null_value: str = "",
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with headers, failing on any malformed record.

    Without a ``schema``, types are inferred from all values and integers are widened to 64 bits.
    Disable ``multi_line`` if no field contains a line break, so that Spark can split large files.
    """
    reader = _build_csv_reader(spark, sep, encoding, multi_line)
    reader = reader.options(header=True, nullValue=null_value, mode="FAILFAST")
    if schema is None:
        table, columns = alias_by_position(reader.csv(path, inferSchema=True))
        widened_columns = [
            column.cast("long") if data_type == "int" else column
            for column, (_, data_type) in zip(columns.values(), table.dtypes)
        ]
        return table.select(*widened_columns).toDF(
            *read_header(spark, path, sep=sep, encoding=encoding)
        )
    names = (
        positional_names(len(schema))
        if has_case_collision(schema.names)
        else schema.names
    )
    read_schema = StructType(
        [StructField(n, f.dataType) for n, f in zip(names, schema)]
    )
    return reader.schema(read_schema).csv(path).toDF(*schema.names)


def read_numeric_csv(
    spark: SparkSession, path: str, text_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse a CSV table once and materialize it, taking column names from the header.

    All columns except ``text_columns`` are cast to double. Raises ``ValueError`` listing any that fail the cast.
    """
    names = read_header(spark, path)
    if not names or len(set(names) - {None}) < len(names):
        raise ValueError(
            f"{path} needs a header with a different name for each column, not {names}."
        )
    aliases = dict(zip(names, positional_names(len(names))))
    string_schema = StructType([StructField(name, StringType()) for name in names])
    has_multiline_header = any(set(name) & set("\r\n") for name in names)
    raw_df = read_csv(spark, path, string_schema, multi_line=has_multiline_header).toDF(
        *aliases.values()
    )
    numeric_aliases = {
        name: column for name, column in aliases.items() if name not in text_columns
    }
    parsed_df = raw_df.withColumns(
        {f"{c}_number": col(c).try_cast("double") for c in numeric_aliases.values()}
    )
    cast_failures = [
        when(isnotnull(c) & isnull(f"{c}_number"), name)
        for name, c in numeric_aliases.items()
    ]
    columns = [
        f"{column}_number" if name in numeric_aliases else column
        for name, column in aliases.items()
    ]
    materialized_df = materialized(
        parsed_df.select(
            *columns, coalesce(*cast_failures, lit(None).cast("string")).alias("unread")
        )
    )
    if invalid_columns := sorted(
        name
        for (name,) in materialized_df.select("unread").dropna().distinct().collect()
    ):
        raise ValueError(f"These columns of {path} are not numeric: {invalid_columns}")
    return materialized_df.drop("unread").toDF(*names)


def _build_csv_reader(spark: SparkSession, sep: str, encoding: str, multi_line: bool):
    # By default the reader uses U+0000 to escape the escape character, which drops it from the data.
    reader = spark.read.options(**_DIALECT, charToEscapeQuoteEscaping='"')
    return reader.options(
        sep=sep, encoding=to_spark_charset(encoding), multiLine=multi_line
    )
