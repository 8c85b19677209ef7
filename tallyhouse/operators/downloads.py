"""Summarize the download attempt log by page and by symbol."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    get,
    lit,
    size,
    struct,
    try_add,
    try_element_at,
    when,
)

from tallyhouse.functions.parsing import json_rows, parse_long
from tallyhouse.functions.periods import HOUR_MS
from tallyhouse.sources.rate_client import EXPONENTIAL_BACKOFF_STATUSES, MAX_ATTEMPTS
from tallyhouse.sources.scratch import materialize

PAGE_KEY = ["symbol", "start_ms"]


def summarize_page_outcomes(pages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return one row per page, summarizing its attempts up to the first valid response.

    `outcome` is 'ok', 'empty' or 'failed', and `wait_seconds` is the total required backoff. Pages
    with a valid response also have its `body` and the last candle's open time in `last_open_ms`.
    """
    attempt = col("attempt")
    http_status = col("http_status")
    candles = col("candles")
    attempt_numbers = range(1, MAX_ATTEMPTS + 1)
    response = struct(
        attempt,
        size(candles).alias("num_candles"),
        parse_long(get(try_element_at(candles, lit(-1)), 0)).alias("last_open_ms"),
        "body",
    )
    attempts_by_page = (
        attempts.filter(attempt.between(1, MAX_ATTEMPTS))
        .withColumn("candles", when(http_status == 200, json_rows(col("body"))))
        .groupBy(*PAGE_KEY)
        .agg(
            F.min(when(candles.isNotNull(), response)).alias("answer"),
            *(
                F.max(when(attempt == k, http_status)).alias(f"status_{k}")
                for k in attempt_numbers
            ),
        )
    )
    statuses = [col(f"status_{k}") for k in attempt_numbers]
    num_attempts = coalesce("answer.attempt", lit(MAX_ATTEMPTS))
    num_failures = coalesce(col("answer.attempt") - 1, lit(MAX_ATTEMPTS))
    backoff_delays = [
        when(num_failures >= k, _backoff_seconds(k, status)).otherwise(0)
        for k, status in zip(attempt_numbers, statuses, strict=True)
    ]
    num_candles = col("answer.num_candles")
    outcome = (
        when(num_candles > 0, "ok").when(num_candles == 0, "empty").otherwise("failed")
    )
    return (
        pages.select(*PAGE_KEY)
        .join(attempts_by_page, PAGE_KEY, "left")
        .select(
            *PAGE_KEY,
            num_attempts.alias("attempts"),
            outcome.alias("outcome"),
            element_at(array(*statuses), num_attempts).alias("last_status"),
            num_candles,
            sum(backoff_delays).alias("wait_seconds"),
            "answer.last_open_ms",
            "answer.body",
        )
    )


def _backoff_seconds(attempt: int, status: Column) -> Column:
    is_exponential = status.isNull() | status.isin(*EXPONENTIAL_BACKOFF_STATUSES)
    return when(is_exponential, 2**attempt).otherwise(1)


def summarize_symbol_outcomes(
    scope: DataFrame, outcomes: DataFrame, candles: DataFrame
) -> DataFrame:
    """Classify each symbol in `scope` as 'loaded', 'skipped' or 'empty', with a `reason`."""
    page_counts = outcomes.groupBy("symbol").agg(
        count("*").alias("num_pages"),
        count_if(col("outcome") == "failed").alias("num_failed_pages"),
    )
    candle_counts = candles.groupBy("symbol").agg(count("*").alias("num_candles"))
    symbols = (
        scope.select("symbol")
        .join(page_counts, "symbol", "left")
        .join(candle_counts, "symbol", "left")
    )
    is_skipped = col("num_failed_pages") > 0
    is_empty = col("num_candles") == 0
    outcome = when(is_skipped, "skipped").when(is_empty, "empty").otherwise("loaded")
    reason = (
        when(is_skipped, f"a page had no answer after {MAX_ATTEMPTS} attempts")
        .when(col("num_pages") == 0, "the endpoint has no page for the symbol")
        .when(is_empty, "the endpoint has no candle in the range")
    )
    return symbols.fillna(0).withColumns({"outcome": outcome, "reason": reason})


def trace_pagination(attempts: DataFrame) -> DataFrame:
    """Trace each symbol's pagination through the attempt log and report why it stopped.

    A sequential downloader starts each page one hour after the last candle returned, so the pages
    form a linked list. Each iteration joins every path to its successor, doubling its length
    (pointer jumping), so n pages take about log2(n) joins.
    """
    bounds = attempts.groupBy("symbol").agg(
        F.min("start_ms").alias("first_ms"), F.max("end_ms").alias("end_ms")
    )
    outcomes = summarize_page_outcomes(attempts.select(*PAGE_KEY).distinct(), attempts)
    paths = materialize(
        _build_cursor_steps(outcomes.join(bounds, "symbol")), "stretches"
    )
    while not paths.filter(col("is_first") & col("stop_reason").isNull()).isEmpty():
        paths = materialize(_extend_cursor_paths(paths), "stretches")
    return paths.filter("is_first").select(
        "symbol", "num_pages", "num_candles", "cursor_ms", "stop_reason"
    )


def _build_cursor_steps(pages: DataFrame) -> DataFrame:
    """Compute each page's cursor transition. `stop_reason` is null if pagination continues."""
    start = col("start_ms")
    end = col("end_ms")
    outcome = col("outcome")
    next_cursor = try_add("last_open_ms", lit(HOUR_MS))
    is_fetched = (start < end) & (outcome == "ok")
    cursor_advances = coalesce(is_fetched & (next_cursor > start), lit(False))
    stop_reason = (
        when(start >= end, "complete")
        .when(outcome == "failed", "failed")
        .when(outcome == "empty", "empty_page")
        .when(~cursor_advances, "no_progress")
        .when(next_cursor >= end, "complete")
    )
    return pages.select(
        *PAGE_KEY,
        (start == col("first_ms")).alias("is_first"),
        is_fetched.cast("int").alias("num_pages"),
        when(is_fetched, col("num_candles"))
        .otherwise(0)
        .cast("long")
        .alias("num_candles"),
        when(cursor_advances, next_cursor).otherwise(start).alias("cursor_ms"),
        stop_reason.alias("stop_reason"),
    )


def _extend_cursor_paths(paths: DataFrame) -> DataFrame:
    """Extend each unfinished path with the path that starts at its cursor."""
    join_condition = (
        (col("head.symbol") == col("tail.symbol"))
        & (col("head.cursor_ms") == col("tail.start_ms"))
        & col("head.stop_reason").isNull()
    )
    missing_page_reason = when(col("tail.start_ms").isNull(), "not_recorded")
    joined = paths.alias("head").join(paths.alias("tail"), join_condition, "left")
    return joined.select(
        "head.symbol",
        "head.start_ms",
        "head.is_first",
        *(
            (col(f"head.{name}") + coalesce(f"tail.{name}", lit(0))).alias(name)
            for name in ("num_pages", "num_candles")
        ),
        coalesce("tail.cursor_ms", "head.cursor_ms").alias("cursor_ms"),
        coalesce("head.stop_reason", "tail.stop_reason", missing_page_reason).alias(
            "stop_reason"
        ),
    )
