"""Parse a single CSV line with strict quoting rules."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# A quoted field must close right before a comma; an unquoted field must not start with a quote.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Return null if the quoting is malformed."""
    terminated_line = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:(?:{_FIELD}),)*+\z"),
        regexp_extract_all(terminated_line, lit(f"({_FIELD}),")),
    )


def get_field_value(
    fields: Column, index: Column | int, null_markers: Iterable[str]
) -> Column:
    """Return one unquoted field from ``split_fields``, or null if it is missing or a null marker."""
    field = get(fields, index)
    null_values = [
        variant for marker in null_markers for variant in (marker, f'"{marker}"')
    ]
    return when(~field.isin(*null_values), _unquote(field))


def parse_header(line: Column) -> Column:
    """Return the column names verbatim, or an empty array for a null, empty or malformed header."""
    names = when(line != "", transform(split_fields(line), _unquote))
    return coalesce(names, array().cast("array<string>"))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
