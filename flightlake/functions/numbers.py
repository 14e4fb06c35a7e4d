"""Expressions for numeric validation and safe division."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from flightlake.functions import ColumnOrName, as_column

# A plain cast would also accept Java literals such as "1d" and "0x1p3".
DECIMAL_NOTATION = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})?\s*\z"


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite. Supports Parquet predicate pushdown.

    Spark orders NaN above positive infinity, so two comparisons exclude NaN and both infinities.
    """
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null so that they do not propagate through aggregates."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def numeric_text(text: ColumnOrName) -> Column:
    """Return the string if it is a number in decimal notation, otherwise null."""
    text = as_column(text)
    return when(text.rlike(DECIMAL_NOTATION), text)


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(as_column(part) * 100.0, total)
