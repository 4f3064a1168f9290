"""Join helpers that only broadcast data of measured or bounded size, and otherwise let AQE split skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillbook.storage.workspace import checkpoint

BROADCAST_LIMIT_SETTING = "spark.tillbook.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Fixed size of a value in a hash table, excluding any variable-length or nested payload.
_SLOT_BYTES = 16

# Number of bits each key sets within a single word of the Bloom filter.
_BITS_PER_KEY = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the key columns from ``left``.

    Adaptive query execution (AQE) does not split a skewed key when a later step reuses the join's partitioning.
    A null-safe join has no reusable partitioning, so this restriction never applies.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("long")
        payload_bytes = F.aggregate(
            value,
            zero,
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value).cast("long")
    else:
        return F.lit(_SLOT_BYTES)
    return F.coalesce(payload_bytes, F.lit(0)) + _SLOT_BYTES


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of a checkpointed DataFrame is within the broadcast limit."""
    (size_bytes,) = df.agg(
        F.sum(_estimate_value_bytes(F.struct("*"), df.schema))
    ).first()
    return (size_bytes or 0) <= _broadcast_limit(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast hint if it fits the broadcast limit.

    Without this, Spark only learns an aggregate's size after it has started shuffling the other side of the join.
    """
    checkpointed = checkpoint(df)
    return F.broadcast(checkpointed) if fits_broadcast(checkpointed) else checkpointed


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table with unique keys, broadcasting a small lookup to avoid a shuffle."""
    return join_on(fact_df, broadcast_if_small(lookup_df), keys, how)


def bloom_prefilter(
    large_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``large_df`` to rows whose keys may be in ``keys_df``, to reduce the shuffle in a later exact step.

    The Bloom filter is built from ``keys_df`` and sized to fit the broadcast limit. The false positive rate
    grows with the number of keys: about 1% for ten million keys at the default limit.
    Rows with the same key are always kept or dropped together.
    """
    word_count = max(_broadcast_limit(large_df) // (2 * _SLOT_BYTES), 1)
    word_index = F.expr(f"pmod(shiftright(_hash, 32), {word_count})")
    bitmask_sql = " | ".join(
        f"shiftleft(1L, INT(shiftright(_hash, {6 * index}) & 63))"
        for index in range(_BITS_PER_KEY)
    )
    hashed_keys, hashed_large = (
        df.withColumn("_hash", F.xxhash64(*keys)) for df in (keys_df, large_df)
    )
    bloom_filter = hashed_keys.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({bitmask_sql}) AS _bits")
    )
    might_contain = (word_index == F.col("_word")) & F.expr(
        f"(({bitmask_sql}) & ~_bits) = 0"
    )
    return hashed_large.join(F.broadcast(bloom_filter), might_contain).drop(
        "_hash", "_word", "_bits"
    )


def unseen(arrivals: DataFrame, seen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys in ``arrivals`` that are not in the much larger ``seen``. Matching is null-safe."""
    existing_keys = bloom_prefilter(seen.select(*keys), arrivals, keys).withColumn(
        "_seen", F.lit(True)
    )
    flagged_keys = (
        union_all([arrivals.select(*keys), existing_keys])
        .groupBy(*keys)
        .agg(F.max("_seen").alias("_seen"))
    )
    return flagged_keys.filter("_seen IS NULL").drop("_seen")
