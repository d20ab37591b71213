"""Token and substring extraction. Separators are matched literally and empty tokens are preserved."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, right, substring, substring_index, when


def first_token(text: Column, separator: str = " ") -> Column:
    return substring_index(text, separator, 1)


def last_token(text: Column, separator: str = " ") -> Column:
    return substring_index(text, separator, -1)


def second_token(text: Column, separator: str = " ") -> Column:
    """Return the second token, or null if there is only one."""
    first_two = substring_index(text, separator, 2)
    return when(text.contains(separator), last_token(first_two, separator))


def strip_unit(text: Column, length: int) -> Column:
    """Remove the last ``length`` characters without validating them."""
    return substring(text, 1, F.length(text) - length)


def extract_unit(text: Column, length: int) -> Column:
    """Return the last ``length`` characters, the suffix that ``strip_unit`` removes."""
    return right(text, lit(length))


def collapse_categories(
    category: Column, values: Iterable[str], replacement: str
) -> Column:
    """Replace exact matches of ``values``, leaving other values and nulls unchanged."""
    return when(category.isin(*values), replacement).otherwise(category)
