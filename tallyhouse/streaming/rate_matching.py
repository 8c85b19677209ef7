"""Price a stream of transactions using a second stream of candles."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.pricing import (
    RATE_COLUMN,
    with_hourly_rate,
    with_transaction_date,
    with_usd_amount,
)
from tallyhouse.plans.dimensions import sync_closes
from tallyhouse.plans.restatement import find_rate_changes
from tallyhouse.sources.files import escape_glob
from tallyhouse.sources.partitioning import Partitioning
from tallyhouse.sources.versioned import Progress, VersionedTable
from tallyhouse.streaming.running import start_foreach_batch

_TRANSACTION_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "source_currency",
    "source_amount",
)
_CANDLE_COLUMNS = ("symbol", "open_time", "close_price", "num_trades")


@dataclass(frozen=True)
class MatchedTable:
    """The output tables of `match_rates`.

    Pending rows are stored separately, so a new candle does not rewrite priced rows. Each batch
    commits to `priced` and then to `pending`, whose progress marker lists the corresponding priced
    directories. That final commit publishes both tables to readers atomically.
    """

    closes: VersionedTable
    priced: VersionedTable
    pending: VersionedTable

    def read(self) -> DataFrame:
        """Return each transaction once, with its `rate_state`, as of the last fully committed batch."""
        pending_df, progress = self.pending.read_with_progress()
        priced_paths = (
            escape_glob(self.priced.path + folder)
            for folder in self._batch(progress)["priced"]
        )
        priced_df = self.priced.spark.read.schema(self.priced.schema()).parquet(
            *priced_paths
        )
        rate_state = when(col(RATE_COLUMN).isNull(), "pending").otherwise("priced")
        return priced_df.unionByName(pending_df).withColumn("rate_state", rate_state)

    def last_batch_id(self) -> int | None:
        """Return the id of the last fully committed batch."""
        return self._batch(self.pending.progress())["batch_id"]

    def progress_after(self, batch_id: int | None) -> dict:
        """Build the progress marker for a batch's `pending` commit, after its `priced` commit."""
        relative_paths = [
            folder.removeprefix(self.priced.path) for _, folder in self.priced.folders()
        ]
        return {"batch_id": batch_id, "priced": relative_paths}

    def _batch(self, progress: Progress) -> dict:
        # A new table has no progress marker, and a legacy table may store only a batch id.
        return progress if isinstance(progress, dict) else self.progress_after(progress)


def get_matched_table(
    spark: SparkSession, path: str, grain: str = "day"
) -> MatchedTable:
    """Return the table at `path`. On a rate change, `match_rates` rewrites a partition of this grain."""
    partitioning = Partitioning("transaction_date", grain)
    return MatchedTable(
        closes=VersionedTable(spark, f"{path}/closes"),
        priced=VersionedTable(spark, f"{path}/priced", partitioning),
        pending=VersionedTable(spark, path, partitioning),
    )


def match_rates(
    transactions_df: DataFrame,
    rates_df: DataFrame,
    table: MatchedTable,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Write each staged transaction immediately, marked 'pending' until a rate is available.

    A stream-stream join is unsuitable: it withholds unmatched rows until the watermark passes, and
    it cannot retract a price when a better candle arrives. Both streams therefore feed one query
    with one checkpoint. Each batch updates the stored closes, appends its transactions, and
    reprices only the partitions where one of its candles changes the rate of an existing row.
    """
    closes_table = table.closes

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_batch_id() == batch_id:
            return
        trades_df = batch_df.filter(col("trade").isNotNull()).select("trade.*")
        candles_df = batch_df.filter(col("candle.open_time").isNotNull()).select(
            "candle.*"
        )
        # Selecting the preferred candle is idempotent, so this commit is safe to replay.
        sync_closes(
            closes_table,
            (
                candles_df.unionByName(closes_table.read())
                if closes_table.exists()
                else candles_df
            ),
        )

        def union_affected_partitions(
            df: DataFrame, target_table: VersionedTable
        ) -> tuple[DataFrame, set[date]]:
            if not target_table.exists():
                return df, set()
            periods = target_table.partitioning.periods_of(
                find_rate_changes(target_table, closes_table.read(), candles_df)
            )
            return (
                df.unionByName(
                    target_table.read(periods).select(*_TRANSACTION_COLUMNS)
                ),
                periods,
            )

        def price_transactions(df: DataFrame) -> DataFrame:
            return with_usd_amount(with_hourly_rate(df, closes_table.read()))

        pending_df, resolved_periods = union_affected_partitions(
            trades_df, table.pending
        )
        if table.priced.progress() != batch_id:
            candidates_df, repriced_periods = union_affected_partitions(
                pending_df, table.priced
            )
            table.priced.add(
                price_transactions(candidates_df).filter(col(RATE_COLUMN).isNotNull()),
                repriced_periods,
                batch_id,
            )
        unpriced_df = price_transactions(pending_df).filter(col(RATE_COLUMN).isNull())
        table.pending.add(unpriced_df, resolved_periods, table.progress_after(batch_id))

    trades_df = with_transaction_date(transactions_df).select(
        struct(*_TRANSACTION_COLUMNS).alias("trade")
    )
    candles_df = rates_df.select(struct(*_CANDLE_COLUMNS).alias("candle"))
    combined_df = trades_df.unionByName(candles_df, allowMissingColumns=True)
    return start_foreach_batch(combined_df, table.pending.path, process_batch, every)
