"""Extract numeric and categorical features from laptop specification strings.

Each function returns null for unparseable input. Units are stripped by length without validation,
so ``4.4lb`` is parsed as 4.4; the unit audit reports such cases.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

from pricewright.functions.numbers import finite_or_null, parse_decimal, parse_integer
from pricewright.functions.text import first_token, last_token, second_token, strip_unit

GB_PER_TB = 1024


def screen_width(resolution: Column) -> Column:
    """``Full HD 1920x1080`` gives 1920."""
    return parse_integer(first_token(last_token(resolution), "x"))


def screen_height(resolution: Column) -> Column:
    """``Full HD 1920x1080`` gives 1080."""
    return parse_integer(second_token(last_token(resolution), "x"))


def brand(part: Column) -> Column:
    """Extract the CPU or GPU manufacturer, e.g. ``Intel`` from ``Intel C5 2.4GHz``."""
    return first_token(part)


def cpu_frequency(cpu: Column) -> Column:
    """Extract the clock speed in GHz, e.g. 2.4 from ``Intel C5 2.4GHz``."""
    return parse_decimal(strip_unit(last_token(cpu), len("GHz")))


def ram_gb(ram: Column) -> Column:
    """Extract the RAM size in GB, e.g. 16 from ``16GB``."""
    return parse_integer(strip_unit(ram, len("GB")))


def storage_gb(memory: Column) -> Column:
    """Extract the first drive's size in GB, e.g. 1024 from ``1TB HDD + 128GB SSD``."""
    size = first_token(memory)
    factor = when(size.contains("TB"), GB_PER_TB).otherwise(1)
    return finite_or_null(parse_decimal(strip_unit(size, len("GB"))) * factor)


def storage_type(memory: Column) -> Column:
    """The first word of the first drive's type: ``64GB Flash Storage`` gives ``Flash``."""
    return second_token(memory)


def weight_kg(weight: Column) -> Column:
    """Extract the weight in kg, e.g. 1.37 from ``1.37kg``."""
    return parse_decimal(strip_unit(weight, len("kg")))
