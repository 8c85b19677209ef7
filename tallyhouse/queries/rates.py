"""Queries that plan, download, decode and maintain the hourly candles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators import candles, cross_rates, downloads, rate_scope
from tallyhouse.operators.ordering import with_global_row_number
from tallyhouse.plans.dimensions import upsert_closes
from tallyhouse.plans.raw_loads import RATE_REPORT_TABLE, fetch_pages, ingest_rates
from tallyhouse.queries.files_sql import (
    RESPONSE_CTES,
    parsed_archive_ctes,
    strict_cast_sql,
)
from tallyhouse.queries.inputs import Inputs
from tallyhouse.queries.layers_sql import (
    CANDLE_DEDUP_ORDER,
    IS_COMPLETED,
    LAYER_CTES,
    code,
)
from tallyhouse.schemas import CANDLE_SCHEMA
from tallyhouse.sources.catalog import Warehouse
from tallyhouse.sources.rate_client import PUBLIC_CANDLES_URL, RateClient
from tallyhouse.sources.rate_endpoints import LiveEndpoint, RecordedEndpoint
from tallyhouse.sources.scratch import materialize

RATE_SERVICE_SETTING = "spark.tallyhouse.rateService.url"


def sorted_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct, unnormalized destination currencies, numbered in ascending order."""
    currencies = rate_scope.get_distinct_currencies(
        Inputs(spark, data_dir).read("raw_transactions")
    )
    return with_global_row_number(currencies, "currency", "sort_order")


SORTED_CURRENCIES_SQL = """
SELECT destination_currency AS currency, row_number() OVER (ORDER BY currency) AS sort_order
FROM raw_transactions WHERE destination_currency IS NOT NULL GROUP BY destination_currency"""


def currency_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USDT pairs needed to price the traded currencies, flagged by transaction side."""
    return rate_scope.get_required_symbols(
        Inputs(spark, data_dir).read("raw_transactions")
    )


CURRENCY_SYMBOLS_SQL = f"""
SELECT currency, currency || 'USDT' AS symbol, bool_or(is_source) AS as_source,
       bool_or(NOT is_source) AS as_destination
FROM (SELECT {code("source_currency")} AS currency, true AS is_source FROM raw_transactions
      UNION ALL SELECT {code("destination_currency")}, false FROM raw_transactions)
WHERE currency NOT IN ('', 'USD', 'USDT') GROUP BY currency"""


def hour_aligned_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour-aligned time range that the rates must cover."""
    return rate_scope.get_hour_aligned_range(
        Inputs(spark, data_dir).read("raw_transactions")
    )


HOUR_ALIGNED_RANGE_SQL = """
SELECT date_trunc('hour', min(created_at)) AS start_time,
       date_trunc('hour', max(created_at) - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS end_time,
       epoch_ms(start_time) AS start_ms, epoch_ms(end_time) AS end_ms
FROM raw_transactions"""


def _build_destination_scope(inputs: Inputs) -> DataFrame:
    return rate_scope.build_download_scope(
        inputs.read("raw_transactions"), ["destination"]
    )


def candle_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the page requests for each destination currency, at most 1,000 hourly candles each."""
    return rate_scope.plan_pages(_build_destination_scope(Inputs(spark, data_dir)))


_SCOPE = f"""scope AS (
    SELECT symbol, start_ms AS first_ms, end_ms AS last_ms
    FROM ({CURRENCY_SYMBOLS_SQL}), ({HOUR_ALIGNED_RANGE_SQL}) WHERE as_destination
)"""
CANDLE_PAGE_PLAN_SQL = f"""WITH {_SCOPE}
SELECT symbol, CAST((start_ms - first_ms) // 3600000000 + 1 AS INT) AS page_no, start_ms,
       least(start_ms + 3599999999, last_ms) AS end_ms,
       CAST((end_ms - start_ms) // 3600000 + 1 AS INT) AS num_hours
FROM (SELECT *, unnest(generate_series(first_ms, last_ms, 3600000000)) AS start_ms FROM scope)"""


def candle_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded download with retries, and report each page's outcome and backoff."""
    endpoint = RecordedEndpoint(Inputs(spark, data_dir).read("rate_responses"))
    return fetch_pages(endpoint, endpoint.all_pages()).drop("last_open_ms", "body")


CANDLE_FETCH_SQL = f"""WITH {RESPONSE_CTES}, tries AS (
    SELECT symbol, start_ms, attempt AS success, len(candles) AS num_candles,
           unnest(generate_series(1, coalesce(attempt, 5))) AS attempt
    FROM pages
)
SELECT symbol, start_ms, CAST(max(attempt) AS INT) AS attempts,
       CASE WHEN num_candles > 0 THEN 'ok' WHEN num_candles = 0 THEN 'empty'
            ELSE 'failed' END AS outcome,
       last(http_status ORDER BY attempt) AS last_status, CAST(num_candles AS INT) AS num_candles,
       CAST(sum(CASE WHEN attempt = success THEN 0
                     WHEN coalesce(http_status, 429) IN (200, 429) THEN 1 << attempt
                     ELSE 1 END) AS INT) AS wait_seconds
FROM tries LEFT JOIN rate_responses USING (symbol, start_ms, attempt)
GROUP BY symbol, start_ms, num_candles"""


def candle_fetch_live(
    spark: SparkSession, data_dir: str, client: RateClient | None = None
) -> DataFrame:
    """Fetch the planned pages from the public rate service and return each outcome and body.

    This makes network requests from the executors. If the service is unreachable, every page
    has the outcome 'failed'. Set `spark.tallyhouse.rateService.url` to override the service URL.
    """
    scope = _build_destination_scope(Inputs(spark, data_dir))
    url = spark.conf.get(RATE_SERVICE_SETTING, PUBLIC_CANDLES_URL)
    endpoint = LiveEndpoint(client or RateClient(url))
    pages = materialize(endpoint.pages(scope), "plan")
    return fetch_pages(endpoint, pages).drop("last_open_ms")


def decode_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON body of every successful response into typed candle rows."""
    responses = Inputs(spark, data_dir).read("rate_responses")
    return candles.decode_pages(responses.filter(col("http_status") == 200))


def _candle_field_sql(index: int, name: str, type_name: str) -> str:
    value_sql = f"json_extract_string(candle, '$[{index}]')"
    if type_name == "timestamp":
        return f"epoch_ms({strict_cast_sql(value_sql, 'bigint')}) AS {name}"
    return f'{value_sql if name == "ignore" else strict_cast_sql(value_sql, type_name)} AS "{name}"'


_CANDLE_VALUES = ", ".join(
    _candle_field_sql(index, field.name, field.dataType.simpleString())
    for index, field in enumerate(CANDLE_SCHEMA.fields[1:])
)
DECODE_CANDLES_SQL = f"""WITH {RESPONSE_CTES}
SELECT symbol, {_CANDLE_VALUES} FROM (SELECT symbol, unnest(candles) AS candle FROM answers)"""

# Candles from each page's first successful attempt.
FETCHED_CANDLES = f"""WITH {RESPONSE_CTES}
SELECT symbol, {_CANDLE_VALUES} FROM (SELECT symbol, unnest(candles) AS candle FROM pages)"""


def _ingest_recorded_rates(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    return ingest_rates(
        warehouse,
        inputs.read("raw_transactions"),
        RecordedEndpoint(inputs.read("rate_responses")),
        csv_folder=inputs.folder_for("export"),
        sides=["destination"],
    )


def rate_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the destination currencies' candles from recorded responses, and publish them."""
    inputs = Inputs(spark, data_dir)
    return _ingest_recorded_rates(inputs, inputs.warehouse())


RATE_INGESTION_SQL = f"""WITH {RESPONSE_CTES}, {_SCOPE}, decoded AS (
    SELECT symbol, {_CANDLE_VALUES} FROM (SELECT symbol, unnest(candles) AS candle FROM pages)
    WHERE symbol NOT IN (SELECT symbol FROM pages WHERE candles IS NULL)
)
SELECT decoded.* FROM decoded JOIN scope USING (symbol)
WHERE epoch_ms(open_time) BETWEEN first_ms AND last_ms"""


def rate_ingestion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each required symbol's ingestion outcome (loaded, skipped or empty) and reason."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    _ingest_recorded_rates(inputs, warehouse)
    return warehouse.table(RATE_REPORT_TABLE)


RATE_INGESTION_REPORT_SQL = f"""WITH {RESPONSE_CTES}, {_SCOPE}, loaded AS ({RATE_INGESTION_SQL})
SELECT symbol, count(start_ms) AS num_pages, num_pages - count(candles) AS num_failed_pages,
       (SELECT count(*) FROM loaded WHERE loaded.symbol = scope.symbol) AS num_candles,
       CASE WHEN num_failed_pages > 0 THEN 'skipped'
            WHEN symbol IN (SELECT symbol FROM loaded) THEN 'loaded' ELSE 'empty' END AS outcome,
       CASE WHEN num_failed_pages > 0 THEN 'a page had no answer after 5 attempts'
            WHEN num_pages = 0 THEN 'the endpoint has no page for the symbol'
            WHEN symbol NOT IN (SELECT symbol FROM loaded)
            THEN 'the endpoint has no candle in the range' END AS reason
FROM scope LEFT JOIN pages USING (symbol) WHERE first_ms IS NOT NULL GROUP BY symbol"""


def candle_cursor_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each symbol's recorded pagination, and report its progress and stop reason."""
    return downloads.trace_pagination(Inputs(spark, data_dir).read("rate_responses"))


_LAST_OPEN = strict_cast_sql("json_extract_string(candles[-1], '$[0]')", "bigint")
CANDLE_CURSOR_WALK_SQL = f"""WITH RECURSIVE {RESPONSE_CTES}, steps AS (
    SELECT symbol, start_ms, len(candles) AS size, {_LAST_OPEN} + 3600000 AS next_ms FROM pages
), walk AS (
    SELECT symbol, max(end_ms) AS end_ms, 0 AS num_pages, CAST(0 AS BIGINT) AS num_candles,
           min(start_ms) AS cursor_ms, CAST(NULL AS VARCHAR) AS stop_reason
    FROM rate_responses GROUP BY symbol
    UNION ALL
    SELECT symbol, end_ms, num_pages + CAST(is_read AS INT), num_candles + if(is_read, size, 0),
           if(reason IS NULL, next_ms, cursor_ms), reason
    FROM (SELECT w.*, size, next_ms,
                 CASE WHEN cursor_ms >= end_ms THEN 'complete'
                      WHEN start_ms IS NULL THEN 'not_recorded'
                      WHEN size IS NULL THEN 'failed'
                      WHEN size = 0 THEN 'empty_page'
                      WHEN next_ms IS NULL OR next_ms <= cursor_ms THEN 'no_progress' END AS reason,
                 coalesce(reason = 'no_progress', true) AS is_read
          FROM walk w LEFT JOIN steps s ON s.symbol = w.symbol AND start_ms = cursor_ms
          WHERE stop_reason IS NULL)
)
SELECT * EXCLUDE (end_ms) FROM walk WHERE stop_reason IS NOT NULL"""


def rates_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exported candles into the closes table, and report the action for each row."""
    inputs = Inputs(spark, data_dir)
    closes_table = inputs.table_for("closes")
    upsert_closes(closes_table, inputs.rates())
    return upsert_closes(closes_table, inputs.exported_rates())


UPSERTED_CLOSES = f"""{parsed_archive_ctes("rate_files", CANDLE_SCHEMA)}, incoming AS (
    SELECT symbol, open_time, close AS close_price, num_trades FROM parsed
    WHERE symbol IS NOT NULL AND open_time IS NOT NULL AND close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY {CANDLE_DEDUP_ORDER}) = 1
), upserted AS (
    SELECT i.*, CASE WHEN c.close_price IS NULL THEN 'inserted'
                     WHEN c.close_price <> i.close_price
                       OR c.num_trades IS DISTINCT FROM i.num_trades THEN 'updated'
                     ELSE 'kept' END AS action
    FROM incoming i LEFT JOIN closes c USING (symbol, open_time)
    UNION ALL
    SELECT *, 'kept' FROM closes ANTI JOIN incoming USING (symbol, open_time)
)"""
RATES_UPSERT_SQL = f"{LAYER_CTES}, {UPSERTED_CLOSES} SELECT * FROM upserted"


def rate_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing candle ranges to backfill, with each one's unpriced transaction count."""
    inputs = Inputs(spark, data_dir)
    return rate_scope.find_missing_candle_ranges(
        inputs.read("raw_transactions"), inputs.read("raw_rates")
    )


RATE_BACKFILL_PLAN_SQL = f"""{LAYER_CTES}, hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(created_at)), max(created_at),
                                  INTERVAL 1 HOUR)) AS open_time
    FROM raw_transactions
), missing AS (
    SELECT *,
           open_time - to_hours(row_number() OVER (PARTITION BY symbol ORDER BY open_time)) AS run
    FROM (SELECT * FROM (SELECT DISTINCT symbol FROM raw_rates WHERE symbol IS NOT NULL), hours)
    ANTI JOIN closes USING (symbol, open_time)
)
SELECT symbol, min(open_time) AS first_hour, max(open_time) AS last_hour,
       count(DISTINCT open_time) AS num_hours, count(transaction_id) AS num_transactions
FROM missing
LEFT JOIN coded ON symbol = code || 'USDT' AND open_time = date_trunc('hour', transaction_date)
GROUP BY symbol, run"""


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly candles into daily candles with a volume-weighted average price (VWAP)."""
    return candles.roll_up_to_days(Inputs(spark, data_dir).read("raw_rates"))


DAILY_CANDLES_SQL = f"""{LAYER_CTES}, kept AS (
    SELECT *, volume > 0 AND quote_volume > 0 AS traded FROM rates WHERE open_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY {CANDLE_DEDUP_ORDER},
        volume DESC NULLS LAST, quote_volume DESC NULLS LAST, open_price DESC NULLS LAST,
        high DESC NULLS LAST, low DESC NULLS LAST) = 1
)
SELECT symbol, CAST(open_time AS DATE) AS day, count(*) AS num_candles,
       first(open_price ORDER BY open_time) AS open_price, max(high) AS high_price,
       min(low) AS low_price, last(close_price ORDER BY open_time) AS close_price,
       sum(volume) AS volume,
       sum(quote_volume) FILTER (traded) / sum(volume) FILTER (traded) AS vwap
FROM kept GROUP BY 1, 2"""


def cross_rate_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily USD prices for currencies without a pair by chaining completed trades."""
    inputs = Inputs(spark, data_dir)
    return cross_rates.discover_prices(inputs.transactions(), inputs.rates())


CROSS_RATE_DISCOVERY_SQL = f"""{LAYER_CTES}, trades AS (
    SELECT CAST(transaction_date AS DATE) AS day, code AS given, source_amount,
           {code("destination_currency")} AS received, destination_amount
    FROM coded
    WHERE {IS_COMPLETED} AND day IS NOT NULL AND source_amount > 0 AND destination_amount > 0
      AND given <> '' AND received <> '' AND given <> received
), sides(day, currency, amount, other, other_amount) AS (
    SELECT * FROM trades
    UNION ALL SELECT day, received, destination_amount, given, source_amount FROM trades
), passes AS (
    SELECT 0 AS pass, n.day, currency,
           CASE WHEN currency IN ('USD', 'USDT') THEN 1
                WHEN close_price > 0 THEN close_price END AS usd_price,
           CASE WHEN usd_price IS NOT NULL THEN 0 END AS hops
    FROM (SELECT DISTINCT day, currency FROM sides) n
    LEFT JOIN daily_closes c ON symbol = currency || 'USDT' AND c.day = n.day
    UNION ALL
    SELECT pass + 1, day, currency, coalesce(usd_price, implied),
           coalesce(hops, CASE WHEN implied IS NOT NULL THEN pass + 1 END)
    FROM passes
    LEFT JOIN (SELECT s.day, s.currency, sum(other_amount * usd_price) / sum(amount) AS implied
               FROM sides s JOIN passes p ON p.day = s.day AND p.currency = s.other
               WHERE usd_price IS NOT NULL GROUP BY 1, 2) USING (day, currency)
    WHERE EXISTS (SELECT 1 FROM passes WHERE hops = pass)
)
SELECT day, currency, usd_price, hops FROM passes QUALIFY pass = max(pass) OVER ()"""
