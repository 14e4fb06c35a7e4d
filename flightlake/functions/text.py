"""Expressions for blank strings and null placeholders."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when

from flightlake.functions import ColumnOrName, as_column

# Placeholders left when a DataFrame library converts missing values to strings.
MISSING_AS_TEXT = ("nan",)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is empty or contains only Unicode whitespace."""
    return as_column(text).rlike(r"\A\p{IsWhite_Space}*+\z")


def nullify_tokens(
    text: ColumnOrName, tokens: Sequence[str] = MISSING_AS_TEXT
) -> Column:
    """Replace strings that exactly match one of ``tokens`` with null."""
    text = as_column(text)
    return when(~text.isin(*tokens), text) if tokens else text
