"""Propensity model for KYC level upgrades."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, log1p

from tallyhouse.functions.cleaning import KYC_LEVELS
from tallyhouse.models.logistic import fit_probability, indicator
from tallyhouse.operators.enrichment import cast_user_id_like
from tallyhouse.operators.intervals import is_valid_at


def score_upgrades(
    transactions: DataFrame,
    history: DataFrame,
    train_cutoff: datetime,
    score_cutoff: datetime,
    horizon: timedelta = timedelta(days=60),
) -> DataFrame:
    """Score each user below the top level at `score_cutoff` for an upgrade within `horizon`.

    The model is trained on the same target as of `train_cutoff`. Its features are the KYC level
    and the transaction count in the `horizon` before the cutoff. `score` is the predicted
    probability and `label` is the observed outcome.
    """
    if train_cutoff + horizon > score_cutoff:
        raise ValueError(
            "the outcomes to learn from must be known by the time of scoring"
        )
    features = [
        indicator(col("kyc_level") == KYC_LEVELS[0]),
        log1p("recent_transactions"),
    ]
    score = fit_probability(
        _build_upgrade_candidates(transactions, history, train_cutoff, horizon),
        features,
    )
    return _build_upgrade_candidates(
        transactions, history, score_cutoff, horizon
    ).select(col("user_id").cast("string"), "kyc_level", "label", score.alias("score"))


def _build_upgrade_candidates(
    transactions: DataFrame, history: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    level = col("kyc_level")
    later_level = col("later_level")
    candidates = history.filter(is_valid_at(lit(cutoff)) & level.isin(*KYC_LEVELS[:-1]))
    outcomes = history.filter(
        is_valid_at(lit(cutoff + horizon)) & level.isin(*KYC_LEVELS)
    )
    activity = (
        transactions.filter(
            col("created_at").between(lit(cutoff - horizon), lit(cutoff))
        )
        .groupBy("user_id")
        .agg(count("*").alias("recent_transactions"))
        .withColumn("user_id", cast_user_id_like(history))
    )
    return (
        candidates.select("user_id", level)
        .join(outcomes.select("user_id", level.alias("later_level")), "user_id", "left")
        .join(activity, "user_id", "left")
        .fillna(0, "recent_transactions")
        .withColumn("label", indicator(later_level > level).cast("int"))
    )
