"""Exact trailing counts and USD sums per user, with handling for skewed users.

Spark recomputes a sliding window frame for every row, in one task per user. That is cheapest for
typical users but does not scale to a hot key such as a market maker. A skewed user's events are
therefore split into time blocks, and each window is computed from three parts:

    (suffix of the window's first block) + (full blocks) + (prefix of the current block)

The suffix and prefix each need only one block of events. The full blocks are the same problem over
far fewer rows, and are solved recursively with larger blocks: first minutes, then days. Nothing is
subtracted, so a very large amount cannot cause precision loss in later windows.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyhouse.functions.periods import micros
from tallyhouse.operators.skew import split_skewed_keys, repartition_by_row_count

_MEASURES = ("count", "usd")
_BLOCK_DURATIONS = (timedelta(minutes=1), timedelta(days=1))

# Maps each output column name to its measure and window length in microseconds.
_Totals = Mapping[str, tuple[str, int]]


def compute_trailing_totals(
    events: DataFrame, windows: Mapping[str, timedelta], skew_threshold: int = 1024
) -> DataFrame:
    """Sum each user's events over trailing windows ending at each of the user's event timestamps.

    `events` has `user_id`, `instant`, `count` and `usd`, of which only `usd` may be null. The
    result has one row per user and timestamp, with `count_<name>` and `usd_<name>` for each named
    window. A window includes its end and excludes its start. `events` is scanned several times, so
    it should be materialized.
    """
    total_specs = {
        f"{measure}_{name}": (measure, micros(length))
        for name, length in windows.items()
        for measure in _MEASURES
    }
    with_micros = events.withColumn("at", unix_micros("instant"))
    non_skewed, skewed = split_skewed_keys(with_micros, "user_id", skew_threshold)
    # For non-skewed users, the aggregation and the window functions share one shuffle.
    non_skewed = repartition_by_row_count(non_skewed, events.count(), "user_id")
    preceding = _with_preceding_totals(
        _sum_by_user_and_time(non_skewed, col("at")), total_specs, []
    )
    if skewed is not None:
        block_sizes = [
            gcd(micros(duration), *map(micros, windows.values()))
            for duration in _BLOCK_DURATIONS
        ]
        preceding = preceding.unionByName(
            _with_preceding_totals(
                _sum_by_user_and_time(skewed, col("at")), total_specs, block_sizes
            )
        )
    return preceding.select(
        "user_id",
        timestamp_micros("at").alias("instant"),
        *(
            _sum_non_null(name, measure).alias(name)
            for name, (measure, _) in total_specs.items()
        ),
    )


def _with_preceding_totals(
    df: DataFrame, total_specs: _Totals, block_sizes: Sequence[int]
) -> DataFrame:
    """Add per-user trailing totals to each row, excluding the window start and the row itself."""
    if not block_sizes:
        user_window = Window.partitionBy("user_id").orderBy("at")
        return df.withColumns(
            {
                name: F.sum(measure).over(user_window.rangeBetween(1 - length, -1))
                for name, (measure, length) in total_specs.items()
            }
        )
    block_start = col("at") - pmod("at", lit(block_sizes[0]))
    full_blocks = _with_preceding_totals(
        _sum_by_user_and_time(df, block_start), total_specs, block_sizes[1:]
    )
    subtotals = _with_partial_block_totals(df, total_specs, block_start).join(
        full_blocks.select("user_id", col("at").alias("block"), *total_specs),
        ["user_id", "block"],
    )
    sums = [
        _sum_non_null(f"{name}_rest", name, f"{measure}_so_far").alias(name)
        for name, (measure, _) in total_specs.items()
    ]
    return subtotals.select(*df.columns, *sums)


def _with_partial_block_totals(
    df: DataFrame, total_specs: _Totals, block_start: Column
) -> DataFrame:
    """Add prefix sums for each row's current block and suffix sums for each window's first block.

    Each row is copied and shifted forward by the window length, to the time it leaves the window.
    The shifted rows later in a block are then exactly the suffix of the window's first block.
    """
    delays = sorted({0, *(length for _, length in total_specs.values())})
    delay = col("delay")
    shifted = (
        df.withColumn("delay", explode(lit(delays)))
        .withColumn("at", col("at") + delay)
        .withColumn("block", block_start)
    )
    block_window = Window.partitionBy("user_id", "block")
    prefix_window = block_window.orderBy("at").rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(desc("at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_sums = {
        f"{name}_rest": F.sum(when(delay == length, col(measure))).over(suffix_window)
        for name, (measure, length) in total_specs.items()
    }
    originals = shifted.withColumns(suffix_sums).filter(delay == 0)
    return originals.withColumns(
        {f"{name}_so_far": F.sum(name).over(prefix_window) for name in _MEASURES}
    )


def _sum_by_user_and_time(df: DataFrame, time_column: Column) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _MEASURES]
    return df.groupBy("user_id", time_column.alias("at")).agg(*sums)


def _sum_non_null(*columns: str) -> Column:
    """Sum the columns row-wise, ignoring nulls. Return null if all are null."""
    total = sum(coalesce(column, lit(0)) for column in columns)
    return when(coalesce(*columns).isNotNull(), total)


def to_events(priced: DataFrame) -> DataFrame:
    """Convert priced transactions with a user and timestamp to `compute_trailing_totals` input."""
    return priced.dropna(subset=["user_id", "transaction_date"]).select(
        "user_id",
        col("transaction_date").alias("instant"),
        lit(1).alias("count"),
        col("amount_usd").alias("usd"),
    )
