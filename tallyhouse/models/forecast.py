"""Forecast daily transaction count and USD volume with a linear trend and weekday seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    median,
    regr_sxx,
    regr_sxy,
    sequence,
    try_divide,
    weekday,
)

from tallyhouse.operators.volume_reports import compute_daily_totals
from tallyhouse.sources.scratch import materialize

_MEASURES = ("count", "usd")

# Ridge penalty on the slope, in squared days. It halves a slope fitted on three weeks of data,
# which is mostly noise, and shrinks one fitted on three months by about one percent.
_SLOPE_PENALTY = 100.0


def forecast_daily_volume(
    facts: DataFrame, start_date: date, num_days: int = 30
) -> DataFrame:
    """Return forecasts and actuals for `num_days` from `start_date`, trained on all earlier days.

    The facts are scanned once and aggregated to daily totals. All later steps use those totals.
    """
    totals = materialize(
        compute_daily_totals(facts).toDF("day", *_MEASURES), "daily-totals"
    )
    min_day = least(F.min("day"), lit(start_date))
    max_day = start_date + timedelta(num_days - 1)
    calendar = totals.agg(sequence(min_day, lit(max_day)).alias("days"))
    series = (
        calendar.select(explode("days").alias("day"))
        .join(totals, "day", "left")
        .fillna(0)
        .unpivot("day", list(_MEASURES), "measure", "actual")
        .withColumns(
            {"offset": datediff("day", lit(start_date)), "weekday": weekday("day")}
        )
    )
    training = series.filter(col("offset") < 0).withColumn(
        "week", floor(col("offset") / 7)
    )
    factors = _compute_weekday_factors(training)
    trend = col("intercept") + col("slope") * col("offset")
    forecast = greatest(trend * coalesce("factor", lit(1.0)), lit(0.0))
    return (
        series.filter(col("offset") >= 0)
        .join(factors, ["measure", "weekday"], "left")
        .join(_fit_trend_lines(training, factors), "measure", "left")
        .groupBy("day")
        .pivot("measure", list(_MEASURES))
        .agg(F.max("actual").alias("actual"), F.max(forecast).alias("forecast"))
        .select(
            "day",
            col("count_actual").cast("long").alias("actual_count"),
            col("usd_actual").alias("actual_usd"),
            col("count_forecast").alias("forecast_count"),
            col("usd_forecast").alias("forecast_usd"),
        )
    )


def _compute_weekday_factors(training: DataFrame) -> DataFrame:
    """Compute each weekday's median ratio to the weekly mean. The median is robust to outliers."""
    week_mean = avg("actual").over(Window.partitionBy("measure", "week"))
    return (
        training.withColumn("ratio", try_divide("actual", week_mean))
        .groupBy("measure", "weekday")
        .agg(median("ratio").alias("factor"))
    )


def _fit_trend_lines(training: DataFrame, factors: DataFrame) -> DataFrame:
    """Fit a ridge regression to the deseasonalized weekly medians of each measure.

    Inactive weeks are excluded: they reflect an outage or an early outlier date, not demand.
    """
    weekly_levels = (
        training.join(factors, ["measure", "weekday"])
        .groupBy("measure", "week")
        .agg(
            median(try_divide("actual", "factor")).alias("level"),
            avg("offset").alias("offset"),
        )
        .filter(col("level") > 0)
    )
    slope = regr_sxy("level", "offset") / (regr_sxx("level", "offset") + _SLOPE_PENALTY)
    intercept = avg("level") - slope * avg("offset")
    return weekly_levels.groupBy("measure").agg(
        intercept.alias("intercept"), slope.alias("slope")
    )
