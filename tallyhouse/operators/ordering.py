"""Skew-resistant ordering operations: min/max row per key, lead/lag and global row numbers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    first,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.periods import floor_hour
from tallyhouse.sources.scratch import materialize


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the maximum row per key, comparing the `order_by` columns in turn with nulls lowest.

    The result has the keys, the `order_by` columns and any extra `aggregates`. Partial aggregation
    runs before the shuffle, so even a hot key shuffles only one row per task.
    """
    aggregated = df.groupBy(*keys).agg(
        F.max(struct(*order_by)).alias("_row"), *aggregates
    )
    return aggregated.select(*keys, "_row.*", *aggregated.columns[len(keys) + 1 :])


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key. See `max_row_per_key`."""
    return (
        df.groupBy(*keys)
        .agg(F.min(struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def with_lead(
    df: DataFrame, key: str, time_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Add columns from the key's next row, ordered by `time_col`.

    `columns` maps new names to source columns. Timestamps must be unique per key.
    """
    return _with_adjacent_row(df, key, time_col, columns, asc(time_col))


def with_lag(
    df: DataFrame, key: str, time_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Add columns from the key's previous row, ordered by `time_col`. See `with_lead`."""
    return _with_adjacent_row(df, key, time_col, columns, desc(time_col))


def _with_adjacent_row(
    df: DataFrame,
    key: str,
    time_col: str,
    columns: Mapping[str, str],
    sort_order: Column,
) -> DataFrame:
    """Compute `lead` in two passes to avoid sending all rows of a hot key to one task.

    The first pass partitions by key and hour. The second matches the last row of each hour to the
    first row of the key's next non-empty hour; all other rows stay partitioned by hour.
    """
    value = struct(*(col(source).alias(name) for name, source in columns.items()))
    hour_window = Window.partitionBy(key, "_hour").orderBy(sort_order)
    df = df.withColumns({"_hour": floor_hour(time_col), "_value": value}).withColumns(
        {
            "_near": lead("_value").over(hour_window),
            "_first": first("_value").over(hour_window),
        }
    )
    hour_if_matched = when(col("_near").isNotNull(), col("_hour"))
    cross_hour_window = Window.partitionBy(key, hour_if_matched).orderBy(sort_order)
    df = df.withColumn(
        "_near", coalesce("_near", lead("_first").over(cross_hour_window))
    )
    return df.select("*", "_near.*").drop("_hour", "_value", "_near", "_first")


def with_global_row_number(df: DataFrame, order_by: str, output_col: str) -> DataFrame:
    """Number all rows from 1 by ascending `order_by`, sorting range partitions in parallel."""
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    partitioned = df.repartitionByRange(order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = coalesce(F.sum("count").over(preceding_window), lit(0))
    offsets = (
        partitioned.groupBy("_range").count().select("_range", offset.alias("_offset"))
    )
    local_row_number = row_number().over(Window.partitionBy("_range").orderBy(order_by))
    return partitioned.join(offsets, "_range").select(
        *df.columns, (col("_offset") + local_row_number).alias(output_col)
    )
