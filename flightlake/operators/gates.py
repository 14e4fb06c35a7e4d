"""Data quality checks that fail a run before it overwrites a table with invalid data."""

from pyspark.sql import DataFrame

from flightlake.errors import KeyConstraintError, EmptyStageError
from flightlake.operators.keys import key_audit


def require_non_empty(df: DataFrame, stage: str) -> DataFrame:
    """Return ``df``, or raise if it is empty. The check stops at the first row."""
    if df.isEmpty():
        raise EmptyStageError(f"{stage} has no rows")
    return df


def require_unique_key(df: DataFrame, key: str, stage: str) -> DataFrame:
    """Return ``df``, or raise if it is empty or contains null or duplicate keys."""
    audit = key_audit(df, key).first()
    if not audit.n_rows:
        raise EmptyStageError(f"{stage} has no rows")
    if audit.null_keys or audit.repeated_keys:
        raise KeyConstraintError(
            f"{stage}: {key} is null in {audit.null_keys} rows "
            f"and has {audit.repeated_keys} repeated values"
        )
    return df
