"""Daily USD prices for currencies without a USDT pair, implied by the trades against them."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, to_date

from tallyhouse.functions.cleaning import clean_currency_code
from tallyhouse.operators.enrichment import filter_completed
from tallyhouse.operators.pricing import get_daily_closes, with_daily_rate
from tallyhouse.sources.scratch import materialize, materialize_with_count

_NODE_KEY = ["day", "currency"]


def discover_prices(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return `usd_price` and `hops` per day and traded currency; both are null if unreachable.

    Runs a breadth-first search over all days at once, starting from the currencies with a quoted
    close at 0 hops. Each iteration prices the neighbors of the currencies priced in the previous
    one, at the volume-weighted rate. Transactions are scanned only once, to aggregate them by day
    and currency pair.
    """
    edges = materialize(_build_currency_edges(transactions), "links")
    nodes = edges.select(*_NODE_KEY).distinct()
    quoted = with_daily_rate(
        nodes, get_daily_closes(rates), "currency", "day", "usd_price"
    )
    quoted = quoted.filter(col("usd_price") > 0).withColumn("hops", lit(0))
    frontiers = [materialize(quoted, "prices")]
    for hops in count(1):
        neighbors = _compute_implied_prices(edges, frontiers[-1]).withColumn(
            "hops", lit(hops)
        )
        # Edges are bidirectional, so any visited neighbor is in one of the last two frontiers.
        unvisited = neighbors.join(
            reduce(DataFrame.unionByName, frontiers[-2:]), _NODE_KEY, "left_anti"
        )
        prices, num_new = materialize_with_count(unvisited, "prices")
        if not num_new:
            break
        frontiers.append(prices)
    return nodes.join(reduce(DataFrame.unionByName, frontiers), _NODE_KEY, "left")


def _build_currency_edges(transactions: DataFrame) -> DataFrame:
    """Build bidirectional edges with the daily amounts traded between `currency` and `other`."""
    source = col("source")
    destination = col("destination")
    trades = filter_completed(transactions).filter(
        (col("source_amount") > 0)
        & (col("destination_amount") > 0)
        & col("created_at").isNotNull()
    )
    pairs = trades.groupBy(
        to_date("created_at").alias("day"),
        clean_currency_code("source_currency").alias("source"),
        clean_currency_code("destination_currency").alias("destination"),
    ).agg(
        F.sum("source_amount").alias("given"),
        F.sum("destination_amount").alias("received"),
    )
    bidirectional_edges = stack(
        lit(2),
        *(source, "given", destination, "received"),
        *(destination, "received", source, "given"),
    )
    return pairs.filter(
        (source != "") & (destination != "") & (source != destination)
    ).select(
        "day", bidirectional_edges.alias("currency", "amount", "other", "other_amount")
    )


def _compute_implied_prices(edges: DataFrame, prices: DataFrame) -> DataFrame:
    known_prices = prices.select("day", col("currency").alias("other"), "usd_price")
    total_usd = F.sum(col("other_amount") * col("usd_price"))
    return (
        edges.join(known_prices, ["day", "other"])
        .groupBy(*_NODE_KEY)
        .agg((total_usd / F.sum("amount")).alias("usd_price"))
    )
