"""Predict which transactions the system will cancel."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log

from tallyhouse.functions.cleaning import (
    KYC_LEVELS,
    STATUSES,
    clean_status,
    finite_or_null,
)
from tallyhouse.models.logistic import fit_probability, indicator
from tallyhouse.operators.enrichment import LEVEL_COLUMN
from tallyhouse.operators.pricing import get_hourly_closes, with_hourly_rate


def score_system_cancellations(
    enriched: DataFrame, rates: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on transactions before `cutoff`, and score those at or after it.

    The features are the KYC level at transaction time and the log of the USD amount. If the source
    currency has no exchange rate, the destination amount is used instead. Transactions without a
    timestamp or a known status have no `label` and are excluded.
    """
    event_time = col("transaction_date")
    status = clean_status()
    df = enriched.filter(event_time.isNotNull() & status.isin(*STATUSES))
    df = with_hourly_rate(
        df, get_hourly_closes(rates), "destination_currency", name="_rate"
    )
    usd_amounts = (col("amount_usd"), col("destination_amount") * col("_rate"))
    df = df.withColumns(
        {
            "label": (status == "canceled_by_system").cast("int"),
            "log_size": coalesce(
                *(finite_or_null(log(F.abs(value))) for value in usd_amounts)
            ),
        }
    )
    features = [
        # Centre on about 150 USD, which is also the imputed value for a missing amount.
        coalesce(col("log_size") - 5, lit(0.0)),
        indicator(col("log_size").isNull()),
        *(indicator(col(LEVEL_COLUMN) == level) for level in KYC_LEVELS),
    ]
    score = fit_probability(df.filter(event_time < lit(cutoff)), features)
    return df.filter(event_time >= lit(cutoff)).select(
        "transaction_id", event_time, "label", score.alias("score")
    )
