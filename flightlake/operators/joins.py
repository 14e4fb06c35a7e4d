"""Join strategies for a very large fact table and a dimension table of unknown size."""

import math
from collections.abc import Iterator
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from flightlake.functions import quoted
from flightlake.session import min_heap_bytes
from flightlake.sources.storage import materialize

BROADCAST_LIMIT_SETTING = "spark.flightlake.broadcastLimitBytes"
# If the limit is unset, broadcasts are capped at this size and this fraction of the smallest heap.
MAX_BROADCAST_BYTES = 256 * 1024**2
MAX_BROADCAST_HEAP_FRACTION = 1 / 16

# Keys exceeding this fraction of all rows are salted into buckets of at most this fraction.
HOT_KEY_FRACTION = 0.001

# Per-field overhead in a Spark row, rounded up.
_FIELD_BYTES = 16

# The key filter uses one 64-bit word per key: maximum word count and broadcast size per word.
_MAX_FILTER_WORDS = 2**20
_FILTER_WORD_BYTES = 64

JoinType = Literal["left", "inner"]


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: JoinType = "left",
    where: str = "true",
) -> DataFrame:
    """Join on ``key`` and the ``where`` condition using a skew-resistant strategy.

    The dimension's size is estimated first, so pass only the required columns. If it fits the
    broadcast limit, the fact table is not shuffled. Otherwise this falls back to ``salted_join``.
    """
    join = broadcast_join if fits_broadcast(dimension) else salted_join
    return join(facts, dimension, key, how, where)


def broadcast_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: JoinType = "left",
    where: str = "true",
) -> DataFrame:
    """Broadcast-join a dimension already known to be small enough (see ``fits_broadcast``)."""
    return _join(facts, broadcast(dimension), [key], how, where)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: JoinType = "left",
    where: str = "true",
) -> DataFrame:
    """Run a shuffle join that salts hot keys, including null, to spread them across tasks.

    Hot keys are detected in one pass over the key column, and only their dimension rows are
    replicated. Adaptive query execution further splits any partition that is still too large.
    """
    # Align the key types, since equal values of different types hash differently.
    key_type = dict(facts.dtypes)[key]
    key_expr = quoted(key)
    if dict(dimension.dtypes)[key] != key_type:
        key_expr = f"try_cast({key_expr} AS {key_type})"
    n_salts = _salt_bucket_count(facts, f"xxhash64({key_expr})")
    # Salt by input partition ID: unlike a row hash, it separates identical rows, and unlike a
    # random number, it is stable across task retries.
    salted_facts = facts.withColumn("_salt", pmod(spark_partition_id(), n_salts))
    salted_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return _join(
        salted_facts, salted_dimension.hint("merge"), [key, "_salt"], how, where
    ).drop("_salt")


def split_by_keys(
    facts: DataFrame, dimension: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split fact rows into possible matches and definite non-matches for the dimension's ``key``.

    The key must have the same type in both tables. Key hashes are checked against a bounded-size
    bitmap, so the fact table is not shuffled. False positives increase as the bitmap fills up.
    """
    max_words = min(
        _MAX_FILTER_WORDS, broadcast_limit(facts.sparkSession) // _FILTER_WORD_BYTES
    )
    if max_words <= 0:
        return facts, facts.limit(0)
    key_hash = f"xxhash64({quoted(key)})"
    word_index = F.expr(
        f"pmod(shiftright({key_hash}, 6), {min(max_words, dimension.count() + 1)}) AS _word"
    )
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = materialize(
        dimension.groupBy(word_index).agg(F.expr(f"bit_or({bit_mask}) AS _bits"))
    )
    joined = broadcast_join(facts.select("*", word_index), bitmap, "_word")
    is_set = F.expr(f"(ifnull(_bits, 0) & {bit_mask}) != 0")
    return joined.filter(is_set).drop("_word", "_bits"), joined.filter(~is_set).drop(
        "_word", "_bits"
    )


def _salt_bucket_count(facts: DataFrame, key_hash: str) -> Column:
    """Return the number of salt buckets for each key.

    A top-k sketch detects the hot keys, of which there are at most ``1 / HOT_KEY_FRACTION``.
    """
    max_hot_keys = math.ceil(1 / HOT_KEY_FRACTION)
    sketch = f"approx_top_k({key_hash}, {max_hot_keys}, {10 * max_hot_keys})"
    top_keys, n_rows = facts.selectExpr(sketch, "count(*)").first()
    bucket_counts = {
        f"{item}L": math.ceil(count / (n_rows * HOT_KEY_FRACTION))
        for item, count in top_keys
    }
    hot_keys = [item for item in bucket_counts if bucket_counts[item] > 1]
    if not hot_keys:
        return lit(1)
    # Map lookups in Spark are linear scans, so only look up hot keys.
    entries = ", ".join(f"{item}, {bucket_counts[item]}" for item in hot_keys)
    return F.expr(
        f"if({key_hash} IN ({', '.join(hot_keys)}), map({entries})[{key_hash}], 1)"
    )


def _join(
    facts: DataFrame, dimension: DataFrame, keys: list[str], how: JoinType, where: str
) -> DataFrame:
    """Join the tables, returning the fact columns followed by the non-key dimension columns."""
    dimension_keys = {key: f"_dimension_{key}" for key in keys}
    key_condition = " AND ".join(
        f"{quoted(key)} = {quoted(dimension_keys[key])}" for key in keys
    )
    condition = F.expr(f"{key_condition} AND ({where})")
    return facts.join(
        dimension.withColumnsRenamed(dimension_keys), condition, how
    ).drop(*dimension_keys.values())


def fits_broadcast(df: DataFrame, fraction: float = 1) -> bool:
    """Check whether the estimated size of ``df`` is within ``fraction`` of the broadcast limit.

    Always returns ``False`` if broadcasting is disabled.
    """
    limit = broadcast_limit(df.sparkSession) * fraction
    if limit <= 0:
        return False
    terms = [
        term
        for field in df.schema
        for term in _size_terms(quoted(field.name), field.dataType)
    ]
    (size_bytes,) = df.selectExpr(f"sum(0L + {' + '.join(terms)})").first()
    return (size_bytes or 0) <= limit


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes for this session."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    default = min(
        MAX_BROADCAST_BYTES, int(min_heap_bytes(spark) * MAX_BROADCAST_HEAP_FRACTION)
    )
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(default)))


def _size_terms(expr: str, data_type: DataType) -> Iterator[str]:
    """Yield SQL terms whose sum is an upper bound on the value's in-row size in bytes."""
    yield str(_FIELD_BYTES)
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _size_terms(f"{expr}.{quoted(field.name)}", field.dataType)
    elif isinstance(data_type, StringType | BinaryType):
        yield f"coalesce(octet_length({expr}), 0)"
    elif isinstance(data_type, ArrayType) and _is_fixed_width(data_type.elementType):
        yield f"coalesce(array_size({expr}) + 1, 0) * {_FIELD_BYTES}L"
    elif not _is_fixed_width(data_type):
        # Each element takes at least two characters as a string and is stored like a field.
        yield f"coalesce(octet_length(string({expr})), 0) * {_FIELD_BYTES // 2}L"


def _is_fixed_width(data_type: DataType) -> bool:
    return isinstance(data_type, AtomicType) and not isinstance(
        data_type, StringType | BinaryType
    )
