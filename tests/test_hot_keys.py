"""Test skew-resistant operators against brute-force results and on heavily skewed keys."""

import math
from bisect import bisect_right
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    when,
)

from tallyhouse.operators.intervals import MAX_UNBUCKETED_VERSIONS, join_point_in_time
from tallyhouse.operators.ordering import (
    max_row_per_key,
    with_lead,
    with_lag,
    with_global_row_number,
)
from tallyhouse.operators.trailing import compute_trailing_totals
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    at,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

START = at("1969-12-30")
ONE_MICROSECOND = timedelta(microseconds=1)


def generate_timestamp(rng: Random):
    """Return a random timestamp on or within a microsecond of a minute, hour or day boundary."""
    days = rng.randrange(5)
    minutes = rng.choice([0, 0, 1, 59, 60, rng.randrange(1440)])
    return (
        START
        + timedelta(days=days, minutes=minutes)
        + rng.choice([-1, 0, 0, 1]) * ONE_MICROSECOND
    )


def test_lead_and_lag_match_sorted_order(spark):
    rng = Random(1)
    times = {
        key: sorted({generate_timestamp(rng) for _ in range(key * 70 + 1)})
        for key in range(3)
    }
    values = {
        key: [rng.choice([None, 1, 2]) for _ in key_times]
        for key, key_times in times.items()
    }
    expected = [
        (key, *row)
        for key, key_values in values.items()
        for row in zip(
            times[key],
            key_values,
            [*key_values[1:], None],
            [None, *key_values[:-1]],
            strict=True,
        )
    ]
    input_rows = [row[:3] for row in expected]
    df = spark.createDataFrame(input_rows, "key int, time timestamp, value int")
    df = with_lead(df, "key", "time", {"next": "value"})
    assert_same_rows(with_lag(df, "key", "time", {"previous": "value"}), expected)


def test_max_row_per_key_ranks_nulls_lowest(spark):
    rows = [(1, None, 9), (1, 1, None), (1, 1, 2), (2, None, None)]
    df = spark.createDataFrame(rows, "key int, a int, b int")
    assert collect_sorted_rows(max_row_per_key(df, ["key"], ["a", "b"])) == [
        (1, 1, 2),
        (2, None, None),
    ]


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    texts = sorted(
        {"", " a", "Z", "é", "￿", "😀", *(str(number) for number in range(300))}
    )
    df = spark.createDataFrame([(text,) for text in reversed(texts)], "text string")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = collect_sorted_rows(with_global_row_number(df, "text", "place"))
    assert numbered == [
        (text, row_number) for row_number, text in enumerate(texts, start=1)
    ]


@pytest.mark.parametrize(
    "changes", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_point_in_time_join_matches_binary_search(spark, changes):
    rng = Random(2)
    starts = {
        key: sorted({generate_timestamp(rng) for _ in range(size)})
        for key, size in {1: 1, 2: 5, 3: 3000}.items()
    }
    starts[4] = [
        at("1950-01-01"),
        *(START + index * ONE_MICROSECOND for index in range(600)),
    ]
    assert min(len(starts[3]), len(starts[4])) > MAX_UNBUCKETED_VERSIONS
    versions = [
        (key, start, end)
        for key, key_starts in starts.items()
        for start, end in zip(key_starts, [*key_starts[1:], None], strict=True)
    ]
    outliers = [None, at("1900-01-01"), at("2200-01-01"), START + 150 * ONE_MICROSECOND]
    times = [*outliers, *(generate_timestamp(rng) for _ in range(400))]
    events = [(key, time) for key in (None, 1, 2, 3, 4, 5) for time in times]

    def find_valid_from(key, time):
        position = bisect_right(starts.get(key, []), time) if time else 0
        return starts[key][position - 1] if position else None

    with settings(spark, changes):
        joined = join_point_in_time(
            spark.createDataFrame(events, "key int, time timestamp"),
            spark.createDataFrame(
                versions, "key int, valid_from timestamp, valid_to timestamp"
            ),
            "key",
            "time",
        )
        expected = [(*event, find_valid_from(*event)) for event in events]
        assert_same_rows(joined.drop("valid_to"), expected)


def test_point_in_time_join_avoids_row_explosion_on_bursts(spark):
    # All but the first version, and all events, fall within two seconds.
    row_id = col("id")
    start = when(row_id == 0, -(10**15)).otherwise(row_id * 10)
    versions = spark.range(200_000).select(
        lit(1).alias("key"),
        row_id.alias("version"),
        timestamp_micros(start).alias("valid_from"),
        timestamp_micros(row_id * 10 + 10).alias("valid_to"),
    )
    events = spark.range(2_000_000).withColumns(
        {"key": lit(1), "time": timestamp_micros("id")}
    )
    joined = join_point_in_time(events, versions, "key", "time")
    assert joined.filter(col("version") == floor(row_id / 10)).count() == 2_000_000


def test_shuffle_join_splits_skewed_partition(spark):
    versions = spark.range(5000).select(
        col("id").alias("key"),
        lit(START).alias("valid_from"),
        lit(None).cast("timestamp").alias("valid_to"),
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    events = spark.range(300_000).withColumns(
        {"key": key, "time": timestamp_seconds("id")}
    )
    # Scale the AQE thresholds down to match the test data.
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_conf):
        totals = (
            join_point_in_time(events, versions, "key", "time").groupBy("key").count()
        )
        totals.collect()
    assert "skew=true" in get_physical_plan(totals)


@pytest.mark.parametrize(
    "busy_events", [0, 100, 10_000], ids=["all busy", "mixed", "none busy"]
)
@pytest.mark.parametrize(
    "windows",
    [{"a": timedelta(days=1), "b": timedelta(days=3)}, {"a": timedelta(minutes=90)}],
    ids=["days", "minutes"],
)
def test_trailing_totals_match_brute_force(spark, windows, busy_events):
    rng = Random(3)
    amounts = [None, None, 0.001, 2.5, -1.0]
    events = [
        (
            rng.choice([1] * 20 + [2, 2, 3]),
            generate_timestamp(rng),
            1,
            rng.choice(amounts),
        )
        for _ in range(600)
    ]
    # After this outlier, a running sum would lose user 1's later amounts to floating-point rounding.
    events.append((1, START - timedelta(days=9), 1, 1e25))

    def compute_totals(user_id, end, duration):
        in_window = [
            usd
            for u, time, _, usd in events
            if u == user_id and end - duration < time <= end
        ]
        non_null_amounts = [usd for usd in in_window if usd is not None]
        return len(in_window), math.fsum(non_null_amounts) if non_null_amounts else None

    expected = [
        (
            *event_key,
            *(
                total
                for duration in windows.values()
                for total in compute_totals(*event_key, duration)
            ),
        )
        for event_key in {event[:2] for event in events}
    ]
    df = spark.createDataFrame(
        events, "user_id long, instant timestamp, count int, usd double"
    )
    assert_same_rows(compute_trailing_totals(df, windows, busy_events), expected)
