"""Table profiling. Each profile is one job that scans each column once, however many it covers."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count_distinct,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
)

from flightlake.functions import quoted
from flightlake.operators.columns import existing_columns


def table_counts(df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``n_rows``, ``n_aircraft`` (distinct non-null keys) and ``n_columns``."""
    return df.agg(
        F.count("*").alias("n_rows"),
        count_distinct(key).alias("n_aircraft"),
        lit(len(df.columns)).alias("n_columns"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's null count and null fraction, rounded to three decimals."""
    null_count_exprs = {
        name: f"(count(*) - count({quoted(name)}))" for name in df.columns
    }
    return _aggregate_per_column(
        df,
        df.columns,
        n_null=lambda name: null_count_exprs[name],
        null_share=lambda name: f"round(try_divide({null_count_exprs[name]}, count(*)), 3)",
    )


def column_cardinality(
    df: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Return each existing column's exact distinct non-null count and whether it is constant."""
    names = existing_columns(df, columns)
    dtypes = dict(df.dtypes)
    name_col = explode(lit(names).cast("array<string>")).alias("column_name")
    counts = df.sparkSession.range(1, numPartitions=1).select(
        name_col, lit(0).alias("n")
    )
    # Multiple `count_distinct` calls would shuffle each value in a row as wide as all the columns.
    for _, same_type_columns in groupby(sorted(names, key=dtypes.get), dtypes.get):
        values = df.unpivot(
            [], list(map(quoted, same_type_columns)), "column_name", "value"
        ).dropna()
        counts = counts.union(values.distinct().select("column_name", lit(1)))
    return counts.groupBy("column_name").agg(
        F.sum("n").alias("n_distinct"), (F.sum("n") <= 1).alias("is_constant")
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct ``column_name`` and ``value`` pairs as strings, including nulls."""
    string_df = df.select(*[col(quoted(name)).cast("string") for name in columns])
    return string_df.unpivot([], None, "column_name", "value").distinct()


def classify_columns(
    df: DataFrame, candidates: Iterable[str] | None = None, protect: Sequence[str] = ()
) -> DataFrame:
    """Classify each candidate column as ``empty``, ``constant`` or ``kept``.

    A constant column has exactly one distinct non-null value. Protected columns are always kept.
    If the table has no rows, all columns are kept because there is no data to classify them by.
    """

    def build_classification_expr(name: str) -> str:
        column = quoted(name)
        # Compare min and max to avoid the shuffle that a distinct count requires.
        return f"""
            CASE WHEN {name in protect} OR count(*) = 0 THEN 'kept'
                 WHEN count({column}) = 0 THEN 'empty'
                 WHEN min({column}) = max({column}) THEN 'constant'
                 ELSE 'kept'
            END"""

    names = existing_columns(df, candidates)
    profile = _aggregate_per_column(
        df,
        names or df.columns,
        n_values=lambda name: f"count({quoted(name)})",
        verdict=build_classification_expr,
    )
    return profile if names else profile.limit(0)


def prune_columns(df: DataFrame, classifications: DataFrame) -> DataFrame:
    """Drop columns not marked ``kept`` in the ``classify_columns`` output (one row per column)."""
    return df.drop(
        *[
            row.column_name
            for row in classifications.filter("verdict != 'kept'").collect()
        ]
    )


def drop_all_null_columns(df: DataFrame, protect: Sequence[str] = ()) -> DataFrame:
    """Drop unprotected all-null columns. Nothing is dropped if the table has no rows."""
    n_rows, *non_null_counts = df.selectExpr(
        "count(*)", *[f"count({quoted(c)})" for c in df.columns]
    ).first()
    null_columns = [
        name for name, count in zip(df.columns, non_null_counts) if n_rows and not count
    ]
    return df.drop(*[name for name in null_columns if name not in protect])


def drop_constant_columns(
    df: DataFrame, candidates: Iterable[str] | None = None, protect: Sequence[str] = ()
) -> DataFrame:
    """Drop candidate columns with at most one distinct non-null value."""
    return prune_columns(df, classify_columns(df, candidates, protect))


def empty_columns_by_group(df: DataFrame, group_key: str) -> DataFrame:
    """Return each group's row count and its all-null columns, listed in schema order."""
    value_columns = [name for name in df.columns if name != group_key]
    count_exprs = ", ".join(f"count({quoted(name)})" for name in value_columns)
    null_columns = F.filter(
        lit(value_columns), lambda _, index: get("values", index) == 0
    )
    return (
        df.groupBy(group_key)
        .agg(F.count("*").alias("n_rows"), expr(f"array({count_exprs}) AS values"))
        .select(
            group_key,
            "n_rows",
            array_size(null_columns).alias("n_empty"),
            array_join(null_columns, ",").alias("empty_columns"),
        )
    )


def union_reports(label_column: str, reports: dict[str, DataFrame]) -> DataFrame:
    """Union reports with the same schema, storing each report's name in ``label_column``."""
    labelled = [
        report.select(lit(name).alias(label_column), "*")
        for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def cross_join_reports(*reports: DataFrame) -> DataFrame:
    """Combine single-row reports with disjoint columns into one row."""
    combined = reduce(
        lambda acc, report: acc.unionByName(report, allowMissingColumns=True), reports
    )
    return combined.selectExpr(
        *[f"max({name}) AS {name}" for name in map(quoted, combined.columns)]
    )


def _aggregate_per_column(
    df: DataFrame, columns: list[str], **metrics: Callable[[str], str]
) -> DataFrame:
    """Return one row of metrics per column. Each metric maps a column name to a SQL aggregate."""
    struct_fields = [
        ", ".join(
            f"{build_expr(name)} AS {metric}" for metric, build_expr in metrics.items()
        )
        for name in columns
    ]
    wide_df = df.selectExpr(
        "array("
        + ", ".join(f"struct({fields})" for fields in struct_fields)
        + ") AS figures"
    )
    exploded_metrics = explode(map_from_arrays(lit(columns), "figures")).alias(
        "column_name", "figures"
    )
    return wide_df.select(exploded_metrics).select("column_name", "figures.*")
