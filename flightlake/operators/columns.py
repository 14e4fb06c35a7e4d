"""Column renaming and selection. None of these operations read data."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower, regexp_replace

from flightlake.functions import ColumnOrName, quoted

# Regex substitutions applied to the lowercased name. Patterns must work in both Python and Java.
NAMING_STYLES = {
    "dots": ((r"[ .]", "_"),),
    "strict": ((r"^\s+|\s+$", ""), (r" ", "_"), (r"[^a-z0-9_]", "")),
    "snake": ((r"^\s+|\s+$", ""), (r"\s+", "_"), (r"[^a-z0-9_]", "")),
}


def normalize_names(df: DataFrame, style: str) -> DataFrame:
    """Normalize all column names using one of ``NAMING_STYLES``. Raise if any names collide."""
    names = [name.lower() for name in df.columns]
    for pattern, replacement in NAMING_STYLES[style]:
        names = [re.sub(pattern, replacement, name) for name in names]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(f"column names collide in the {style!r} style: {collisions}")
    return df if names == df.columns else df.toDF(*names)


def normalized_name(name: ColumnOrName, style: str) -> Column:
    """Apply the ``normalize_names`` rules to the values of a column."""
    result = lower(name)
    for pattern, replacement in NAMING_STYLES[style]:
        result = regexp_replace(result, f"(?U){pattern}", replacement)
    return result


def rename_positional(
    df: DataFrame,
    names: Sequence[str],
    keep: Sequence[str] = ("snapshot_time",),
    *,
    exact: bool = False,
) -> DataFrame:
    """Rename columns by position, skipping those in ``keep``.

    Extra trailing names are ignored unless ``exact`` is set. Extra columns always raise an error.
    """
    n_columns = sum(column not in keep for column in df.columns)
    if n_columns > len(names) or (exact and n_columns < len(names)):
        raise ValueError(f"expected {len(names)} positional columns, found {n_columns}")
    name_iter = iter(names)
    return df.toDF(
        *[column if column in keep else next(name_iter) for column in df.columns]
    )


def existing_columns(df: DataFrame, columns: Iterable[str] | None) -> list[str]:
    """Return the requested columns present in ``df``, in the given order, or all for ``None``."""
    existing = df.columns
    return (
        existing if columns is None else [name for name in columns if name in existing]
    )


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the requested columns, skipping any that are missing."""
    return df.selectExpr(*map(quoted, existing_columns(df, columns)))


def add_missing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add any missing columns as all-null string columns."""
    existing = df.columns
    missing_exprs = [
        f"string(NULL) AS {quoted(name)}" for name in columns if name not in existing
    ]
    return df.selectExpr("*", *missing_exprs)
