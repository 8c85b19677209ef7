"""Limit task size by isolating skewed keys and repartitioning high-cardinality data."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.sources.lookups import materialize_lookup_with_size

ROWS_PER_TASK = 2**18


def repartition_by_row_count(df: DataFrame, num_rows: int, *keys: str) -> DataFrame:
    """Hash-partition up to `num_rows` rows by `keys`, targeting at most `ROWS_PER_TASK` per task.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition
    count. That can leave a task with millions of narrow rows to hash or sort.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, ceil(num_rows / ROWS_PER_TASK)), *keys)


def split_skewed_keys(
    df: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into (non-skewed, skewed) rows, where a skewed key has more than `max_rows` rows.

    The second element is None if no key is skewed. Eagerly runs one job to count rows per key.
    """
    key_counts = df.groupBy(key).agg(count("*").alias("_rows"))
    skewed_keys, num_bytes = materialize_lookup_with_size(
        key_counts.filter(col("_rows") > max_rows).select(key), "keys"
    )
    if not num_bytes:
        return df, None
    return df.join(skewed_keys, key, "left_anti"), df.join(
        skewed_keys, key, "left_semi"
    )
