"""Helpers for starting streaming queries and awaiting their termination.

Each job takes a trigger interval, `every`, and returns its running query. With a duration, such as
`FIVE_MINUTES` or `CONTINUOUS_INTERVAL`, it runs until stopped. With None, it processes all
available input and then stops.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.versioned import VersionedTable

FIVE_MINUTES = timedelta(minutes=5)
CONTINUOUS_INTERVAL = timedelta(0)

BatchHandler = Callable[[DataFrame, int], None]


def start(
    writer: DataStreamWriter, table_path: str, every: timedelta | None
) -> StreamingQuery:
    """Start a query. The checkpoint is stored with the table, as neither is valid without the other."""
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
        )
    return writer.option("checkpointLocation", f"{table_path}/_checkpoint").start()


def start_foreach_batch(
    stream_df: DataFrame,
    table_path: str,
    handler: BatchHandler,
    every: timedelta | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `handler`, which must be idempotent."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    return start(
        stream_df.writeStream.foreachBatch(process_batch_with_cleanup),
        table_path,
        every,
    )


def start_idempotent_updates(
    stream_df: DataFrame,
    table: VersionedTable,
    handler: BatchHandler,
    every: timedelta | None,
) -> StreamingQuery:
    """Start a query whose `handler` commits each batch to `table` with its id as the progress marker.

    Spark replays a batch if the query stops between the table commit and the checkpoint commit.
    Such replays are skipped.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if table.progress() != batch_id:
            handler(batch_df, batch_id)

    return start_foreach_batch(stream_df, table.path, process_batch_once, every)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
