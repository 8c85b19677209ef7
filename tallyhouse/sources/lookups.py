"""Lookup tables for joins. They grow with the data, so their size is checked before a broadcast."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from tallyhouse.sources.scratch import materialize

# Maximum uncompressed size, in bytes, to broadcast to avoid shuffling the other side of a join.
BROADCAST_LIMIT_SETTING = "spark.tallyhouse.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of `df`.

    Each row counts as 8 bytes per column, 8 bytes of overhead, and its variable-length data.
    """
    variable_types = (StringType, BinaryType, ArrayType, StructType)
    string_columns = [
        col(f.name).cast("string")
        for f in df.schema
        if isinstance(f.dataType, variable_types)
    ]
    return F.sum(
        octet_length(concat_ws("", *string_columns)) + 8 * (len(df.columns) + 1)
    )


def can_broadcast(df: DataFrame, num_bytes: int | None) -> bool:
    """Return whether `num_bytes`, from `estimate_size_bytes`, is within the broadcast limit."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return (num_bytes or 0) <= limit


def broadcast_if_small(df: DataFrame, num_bytes: int | None) -> DataFrame:
    """Add a broadcast hint if `num_bytes`, from `estimate_size_bytes`, is within the limit."""
    return broadcast(df) if can_broadcast(df, num_bytes) else df


def materialize_with_size(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize `df` and estimate its size in bytes (0 if empty) in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, estimate_size_bytes(df).alias("bytes")), label
    )
    return materialized_df, observation.get["bytes"] or 0


def materialize_lookup_with_size(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like `as_lookup`, but also return the estimated size in bytes (0 if empty)."""
    materialized_df, num_bytes = materialize_with_size(df, label)
    return broadcast_if_small(materialized_df, num_bytes), num_bytes


def as_lookup(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as the right side of a join, with a broadcast hint if it is small enough.

    Materializing helps even without a broadcast: Spark can then split skewed partitions on the
    left side, which it never does when the right side is an aggregation on the join key.
    """
    return materialize_lookup_with_size(df, label)[0]


def build_key_lookup(df: DataFrame, key: Column | str) -> DataFrame:
    """Return the distinct values of `key` as a lookup for a semi or anti join."""
    return as_lookup(df.select(key).distinct(), "keys")
