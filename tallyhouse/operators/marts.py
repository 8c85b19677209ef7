"""Gold-layer marts: facts aggregated by user, KYC level and day, month or quarter."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, to_date

from tallyhouse.functions.measures import rollup_volume_measures, volume_measures
from tallyhouse.functions.periods import period_start
from tallyhouse.operators.enrichment import LEVEL_COLUMN


def build_user_mart(facts: DataFrame, grain: str) -> DataFrame:
    """Aggregate volume by period, user and level. The period column is named after `grain`."""
    period = period_start("transaction_date", grain).alias(grain)
    return facts.groupBy(period, "user_id", LEVEL_COLUMN).agg(*volume_measures())


def roll_up(mart: DataFrame, from_grain: str, to_grain: str) -> DataFrame:
    """Roll a mart up to a coarser grain, which is cheaper than rescanning the facts."""
    period = period_start(from_grain, to_grain).alias(to_grain)
    return mart.groupBy(period, "user_id", LEVEL_COLUMN).agg(*rollup_volume_measures())


def union_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union marts of different grains, with `grain` and the `period_start` date first."""
    labelled = [
        mart.select(
            lit(grain).alias("grain"), to_date(grain).alias("period_start"), "*"
        ).drop(grain)
        for grain, mart in marts.items()
    ]
    return reduce(DataFrame.unionByName, labelled)
