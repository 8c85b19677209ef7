"""Candle sources: the live rate service, or the log of a previous download.

Both return an attempt log (`tallyhouse.schemas.ATTEMPT_SCHEMA`), so they share all downstream
Spark code, and a live download can be replayed from its log.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tallyhouse.operators.rate_scope import plan_pages
from tallyhouse.schemas import ATTEMPT_SCHEMA
from tallyhouse.sources import rate_client
from tallyhouse.sources.rate_client import RateClient
from tallyhouse.sources.scratch import materialize

cloudpickle.register_pickle_by_value(rate_client)


class Endpoint(Protocol):
    """A source of candle pages."""

    def pages(self, scope: DataFrame) -> DataFrame:
        """Return the pages (`symbol`, `start_ms`, ...) that cover the ranges in `scope`."""

    def attempts(self, pages: DataFrame) -> DataFrame:
        """Return the attempt log for `pages`. Re-reading it sends no further requests."""


@dataclass(frozen=True)
class RecordedEndpoint:
    """Replays an attempt log. Attempts missing from the log are treated as timeouts."""

    log: DataFrame

    def all_pages(self) -> DataFrame:
        """Return all recorded pages."""
        return self.log.select("symbol", "start_ms").distinct()

    def pages(self, scope: DataFrame) -> DataFrame:
        """Return the recorded pages for the symbols in `scope`."""
        return self.all_pages().join(scope.select("symbol"), "symbol", "left_semi")

    def attempts(self, pages: DataFrame) -> DataFrame:
        """Return the recorded attempts for `pages`."""
        return self.log.join(pages, ["symbol", "start_ms"], "left_semi")


@dataclass(frozen=True)
class LiveEndpoint:
    """Calls the API from `connections` tasks, sized for its rate limit rather than the cluster."""

    client: RateClient = field(default_factory=RateClient)
    connections: int = 4

    def pages(self, scope: DataFrame) -> DataFrame:
        """Plan all pages up front so that no request depends on the previous response."""
        return plan_pages(scope, self.client.interval)

    def attempts(self, pages: DataFrame) -> DataFrame:
        """Send the requests eagerly and materialize the attempt log."""
        client = self.client
        columns = ATTEMPT_SCHEMA.names

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for attempt in client.fetch(batch.itertuples(index=False, name=None)):
                    yield pd.DataFrame([attempt], columns=columns)

        requests = pages.select("symbol", "start_ms", "end_ms")
        partitioned_df = requests.repartition(self.connections, "symbol", "start_ms")
        return materialize(
            partitioned_df.mapInPandas(fetch_partition, ATTEMPT_SCHEMA), "attempts"
        )
