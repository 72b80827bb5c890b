"""Numeric string parsing and handling of NaN and infinite values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts Java literals, which would turn the block number "28D" into 28.0.
JAVA_LITERAL_PATTERN = "[0-9.][dDfFxX]"

# Spark adds quotes when it reads an unquoted JSON NaN or Infinity as a string.
QUOTED_NON_FINITE_TOKENS = ('"NaN"', '"Infinity"', '"-Infinity"')

# For abs(x) <= MAX_LOG, exp(x) is a finite, positive double.
MAX_LOG = 700


def is_finite(number: Column) -> Column:
    """Check whether a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return (number > -math.inf) & (number < math.inf)


def is_positive(number: Column) -> Column:
    """Check whether a number is finite and greater than zero."""
    return (number > 0) & (number < math.inf)


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def clamp(number: Column, min_value: float, max_value: float) -> Column:
    """Clamp a number to ``[min_value, max_value]``. Null becomes ``min_value``."""
    return F.least(F.greatest(number, F.lit(min_value)), F.lit(max_value))


def parse_number(text: Column) -> Column:
    """Parse a string as a double, allowing NaN and infinity. Return null if it cannot be parsed."""
    unquoted = F.when(text.isin(*QUOTED_NON_FINITE_TOKENS), F.btrim(text, F.lit('"')))
    return unquoted.when(~text.rlike(JAVA_LITERAL_PATTERN), text).try_cast("double")


def parse_whole(text: Column) -> Column:
    """Parse a string as a 64-bit integer, or return null. Accepts "1979.0" but not "1979.5"."""
    decimal_value = text.try_cast("decimal(38,18)")
    return F.when(decimal_value % 1 == 0, decimal_value.try_cast("bigint"))
