"""Time-based partitioning for stored tables."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.periods import period_start_date, period_start

PERIOD_COLUMN = "period"

# Up to this many periods, writing one file per period per task is cheaper than a shuffle.
FEW_PERIODS = 12

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """Partitions a table by the day, month or quarter of a time column."""

    column: str
    grain: str

    def period(self) -> Column:
        """Return the start date of a row's partition, or null if its time column is null."""
        return period_start(self.column, self.grain)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance on the existing period column, since each task writes one file per period.

        A rebalance, unlike a repartition, splits a large period across multiple tasks.
        """
        return df.hint("rebalance", PERIOD_COLUMN)

    def gather(self, df: DataFrame) -> DataFrame:
        """Like `arrange`, but for a DataFrame without the period column."""
        return self.arrange(df.withColumn(PERIOD_COLUMN, self.period())).drop(
            PERIOD_COLUMN
        )

    def periods_of(self, df: DataFrame) -> set[date | None]:
        """Collect the distinct periods in `df`. The result size is bounded by the date range."""
        return {period for (period,) in df.select(self.period()).distinct().collect()}

    def ranges_of(
        self, df: DataFrame, column: str
    ) -> dict[date | None, tuple[int, int]]:
        """Return the minimum and maximum of `column` for each period in `df`."""
        ranges = df.groupBy(self.period()).agg(F.min(column), F.max(column))
        return {
            period: (min_value, max_value)
            for period, min_value, max_value in ranges.collect()
        }

    def periods_holding(self, days: Iterable[date | None]) -> set[date | None]:
        """Return the periods that contain the given dates."""
        return {day and period_start_date(day, self.grain) for day in days}


BY_TRANSACTION_DAY = Partitioning("transaction_date", "day")
BY_TRANSACTION_MONTH = Partitioning("transaction_date", "month")

# Separates a history table's open versions, whose period is null, from its closed versions.
BY_CLOSING_QUARTER = Partitioning("valid_to", "quarter")


def parse_partition_period(folder: str) -> date | None:
    """Parse the period from a partition path. Return None if it is missing or null."""
    _, separator, value = folder.rpartition(f"{PERIOD_COLUMN}=")
    return date.fromisoformat(value) if separator and value != _NULL_PARTITION else None


def within_ranges(column: str, ranges: Iterable[tuple[int, int]]) -> Column:
    """Build a filter for `column` in any of `ranges` that supports Parquet predicate pushdown."""
    ranges = list(ranges)
    if len(ranges) < 2:
        return col(column).between(*ranges[0]) if ranges else lit(False)
    # Split in half to keep the expression tree shallow, even with many ranges.
    return within_ranges(column, ranges[::2]) | within_ranges(column, ranges[1::2])
