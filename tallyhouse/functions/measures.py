"""Aggregate expressions shared by the volume reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

VOLUME_MEASURES = ("num_transactions", "num_unpriced", "total_amount_usd")


def volume_measures() -> list[Column]:
    """Return count and USD total aggregates. `num_unpriced` counts facts the total excludes."""
    return [
        count("*").alias("num_transactions"),
        count_if(col("amount_usd").isNull()).alias("num_unpriced"),
        F.sum("amount_usd").alias("total_amount_usd"),
    ]


def rollup_volume_measures() -> list[Column]:
    """Roll up pre-aggregated volume measures to a coarser grain."""
    return [F.sum(name).alias(name) for name in VOLUME_MEASURES]
