"""Anomaly scores that flag a user's unusually heavy trading days for compliance review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    to_date,
    var_pop,
)

from tallyhouse.operators.enrichment import LEVEL_COLUMN
from tallyhouse.sources.lookups import as_lookup
from tallyhouse.sources.scratch import materialize

# Weight of the KYC-level prior. A user's history gets equal weight at this many other trading days.
_PRIOR_DAYS = 5

# Log-scale variance floor. Stops a second trade from being an outlier when everyone makes just one.
_MIN_VARIANCE = 0.1

_SIGNALS = ("volume", "frequency")


def score_trading_days(facts: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Compute trading anomaly scores, with one row per user, day and KYC level.

    There are two signals: the logarithms of daily gross USD volume and daily transaction count.
    `user_score` is the larger of their z-scores against the user's other days, floored at zero.
    `level_score` is the same against all trading days at that level. `score` is the geometric mean
    of the two, so it is high only if a day is unusual against both baselines. This avoids flagging
    a market maker's ordinary day or a low-volume user's slightly larger one.
    """
    daily_totals = (
        facts.dropna(subset=["user_id", "transaction_date"])
        .groupBy("user_id", to_date("transaction_date").alias("day"), LEVEL_COLUMN)
        .agg(
            count("*").alias("num_transactions"),
            F.sum(F.abs("amount_usd")).alias("gross_usd"),
        )
    )
    signals = materialize(daily_totals, "trading-days").withColumns(
        {"volume": log1p("gross_usd"), "frequency": log("num_transactions")}
    )
    baselines = signals.groupBy(col(LEVEL_COLUMN).alias("level")).agg(
        *(avg(signal).alias(f"{signal}_mean") for signal in _SIGNALS),
        *(var_pop(signal).alias(f"{signal}_variance") for signal in _SIGNALS),
    )
    joined = signals.join(
        as_lookup(baselines, "norms"), col(LEVEL_COLUMN).eqNullSafe(col("level"))
    )
    scored = joined.select(
        *daily_totals.columns,
        greatest(lit(0.0), *map(_user_z_score, _SIGNALS)).alias("user_score"),
        greatest(lit(0.0), *map(_level_z_score, _SIGNALS)).alias("level_score"),
    )
    score = sqrt(col("user_score") * col("level_score"))
    return scored.withColumns({"score": score, "is_unusual": score >= threshold})


def _z_score(deviation: Column, variance: Column) -> Column:
    return deviation / sqrt(greatest(variance, lit(_MIN_VARIANCE)))


def _level_z_score(signal: str) -> Column:
    return _z_score(col(signal) - col(f"{signal}_mean"), col(f"{signal}_variance"))


def _user_z_score(signal: str) -> Column:
    """Compute a leave-one-out z-score, shrinking the user's baseline towards their KYC level's."""
    # Each partition has one row per day and level, regardless of the user's transaction count.
    window = Window.partitionBy("user_id")
    value = col(signal)
    level_mean = col(f"{signal}_mean")
    level_mean_sq = col(f"{signal}_variance") + level_mean * level_mean
    weight = count(value).over(window) - 1 + _PRIOR_DAYS
    mean = (F.sum(value).over(window) - value + _PRIOR_DAYS * level_mean) / weight
    sum_sq = (
        F.sum(value * value).over(window) - value * value + _PRIOR_DAYS * level_mean_sq
    )
    return _z_score(value - mean, sum_sq / weight - mean * mean)
