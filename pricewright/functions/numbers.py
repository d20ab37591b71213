"""Numeric parsing and arithmetic that return null for invalid input or undefined results.

Spark's subexpression elimination only applies outside conditional branches. The guards here
therefore combine a value with an identity element or null instead of placing it in a branch.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, concat, exp, floor, isnan, lit, log, when
from pyspark.sql.types import DataType, DoubleType, FloatType

_INTEGER_CHARACTERS = "0123456789+- "
# Every double of at least this magnitude is an integer.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52


def is_finite(number: Column) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null."""
    return number * when(is_finite(number), 1.0)


def nan_to_null(value: Column, data_type: DataType) -> Column:
    """Replace NaN with null in floating-point columns, leaving other types unchanged."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return when(~isnan(value), value)
    return value


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with optional sign and space padding; null on invalid input or overflow."""
    return _null_if_invalid_chars(text, _INTEGER_CHARACTERS).try_cast("long")


def parse_decimal(text: Column) -> Column:
    """Parse a double using the ``parse_integer`` format plus an optional decimal point."""
    return finite_or_null(
        _null_if_invalid_chars(text, "." + _INTEGER_CHARACTERS).try_cast("double")
    )


def log_if_positive(number: Column) -> Column:
    """Return the natural logarithm of a positive, finite number, otherwise null."""
    return when(number > 0, log(finite_or_null(number)))


def floor_to_multiple(number: Column, step: float) -> Column:
    """Round down to a multiple of ``step``. Unlike ``floor``, it is not limited to 64 bits."""
    steps = number / step
    return when(F.abs(steps) < _DOUBLE_INTEGER_THRESHOLD, floor(steps)).otherwise(
        steps
    ) * float(step)


def normal_density(distance: Column, stddev: Column) -> Column:
    """Evaluate the normal probability density at ``distance`` from the mean."""
    z = distance / stddev
    return exp(-0.5 * z * z) / (stddev * math.sqrt(2 * math.pi))


def _null_if_invalid_chars(text: Column, allowed_chars: str) -> Column:
    """Null out text with disallowed characters. A plain cast accepts exponents, tabs and "Infinity"."""
    return concat(text, when(btrim(text, lit(allowed_chars)) == "", ""))
