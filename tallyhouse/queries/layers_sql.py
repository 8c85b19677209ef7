"""The warehouse layers as DuckDB CTEs, shared by the queries' reference SQL.

The SQL favors readability over performance and shares no code with the Spark operators.
"""


def finite_or_null_sql(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def code(currency_expr: str) -> str:
    """Return SQL that uppercases a currency code and trims surrounding Unicode whitespace."""
    whitespace = r"[\pZ\t-\r\x{85}]+"
    return f"upper(regexp_replace({currency_expr}, '^{whitespace}|{whitespace}$', '', 'g'))"


def period(grain: str, timestamp_expr: str = "transaction_date") -> str:
    """Return SQL for a period's start date. `grain` is a SQL expression, e.g. a quoted 'month'."""
    return f"CAST(date_trunc({grain}, {timestamp_expr}) AS DATE)"


def month(timestamp_expr: str = "transaction_date") -> str:
    """Return SQL for a month's start date."""
    return period("'month'", timestamp_expr)


CLEAN_STATUS = "lower(trim(status, ' '))"
IS_COMPLETED = f"{CLEAN_STATUS} = 'completed'"
GRAINS = "(VALUES ('day'), ('month'), ('quarter')) grains(grain)"
VOLUME_AGGREGATES = """count(*) AS num_transactions, count(*) - count(amount_usd) AS num_unpriced,
       sum(amount_usd) AS total_amount_usd"""

_USER_COLUMNS = """CAST(user_id AS VARCHAR) AS user_id, upper(trim(kyc_level, ' ')) AS kyc_level,
           created_at, updated_at"""
USER_DEDUP_ORDER = """updated_at DESC NULLS LAST, kyc_level DESC NULLS LAST,
        created_at DESC NULLS LAST"""
CANDLE_DEDUP_ORDER = "num_trades DESC NULLS LAST, close_price DESC"
TRANSACTION_DEDUP_ORDER = """loaded_at DESC, user_id DESC NULLS LAST, source_currency DESC NULLS LAST,
        destination_currency DESC NULLS LAST, source_amount DESC NULLS LAST,
        destination_amount DESC NULLS LAST, transaction_date DESC NULLS LAST,
        status DESC NULLS LAST"""
ENRICHED_COLUMNS = """transaction_id, user_id, source_currency, destination_currency, source_amount,
       destination_amount, close_rate_to_usd, amount_usd, status, transaction_date,
       kyc_level_at_transaction"""
FACT_COLUMNS = """transaction_id, user_id, source_amount, destination_amount, source_currency,
       destination_currency AS currency, close_rate_to_usd, amount_usd, status, transaction_date,
       kyc_level_at_transaction"""

# Opens a WITH clause. Follow it with a SELECT, or with a comma and additional CTEs.
LAYER_CTES = f"""
WITH RECURSIVE transactions AS (
    SELECT txn_id AS transaction_id, user_id, source_currency, destination_currency,
           {finite_or_null_sql("source_amount")} AS source_amount,
           {finite_or_null_sql("destination_amount")} AS destination_amount, created_at, status, loaded_at
    FROM raw_transactions WHERE txn_id IS NOT NULL
), users AS (
    SELECT {_USER_COLUMNS} FROM raw_users WHERE user_id IS NOT NULL
), extracts AS (
    SELECT {_USER_COLUMNS}, extract_date
    FROM user_extracts WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
), rates AS (
    SELECT symbol, open_time, close_time, {finite_or_null_sql("open")} AS open_price, close AS close_price,
           {finite_or_null_sql("volume")} AS volume, {finite_or_null_sql("quote_asset_volume")} AS quote_volume,
           num_trades, {finite_or_null_sql("taker_buy_base")} AS taker_buy_base,
           {finite_or_null_sql("taker_buy_quote")} AS taker_buy_quote,
           {finite_or_null_sql("high")} AS high, {finite_or_null_sql("low")} AS low
    FROM raw_rates WHERE symbol IS NOT NULL AND isfinite(close)
), closes AS (
    SELECT symbol, open_time, close_price, num_trades FROM rates WHERE open_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY {CANDLE_DEDUP_ORDER}) = 1
), daily_closes AS (
    SELECT symbol, CAST(close_time AS DATE) AS day, close_price FROM rates
    QUALIFY row_number() OVER (PARTITION BY symbol, CAST(close_time AS DATE)
                               ORDER BY close_time DESC, {CANDLE_DEDUP_ORDER}) = 1
), history AS (
    SELECT user_id, kyc_level, created_at, updated_at, updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to
    FROM (SELECT * FROM extracts
          QUALIFY row_number() OVER (PARTITION BY user_id, updated_at
                                     ORDER BY extract_date, {USER_DEDUP_ORDER}) = 1)
), extract_states AS (
    SELECT * FROM extracts
    QUALIFY row_number() OVER (PARTITION BY user_id, extract_date ORDER BY {USER_DEDUP_ORDER}) = 1
), snapshotted AS (
    SELECT user_id, kyc_level, created_at, updated_at, updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to
    FROM extract_states s
    WHERE NOT EXISTS (SELECT 1 FROM extract_states e WHERE e.user_id = s.user_id
                      AND e.extract_date < s.extract_date AND e.updated_at >= s.updated_at)
), coded AS (
    SELECT * EXCLUDE (created_at), created_at AS transaction_date,
           {code("source_currency")} AS code
    FROM transactions
), priced AS (
    SELECT t.*, CASE WHEN code IN ('USD', 'USDT') THEN 1 ELSE close_price END AS close_rate_to_usd,
           source_amount * close_rate_to_usd AS amount_usd
    FROM coded t
    LEFT JOIN closes ON symbol = code || 'USDT' AND open_time = date_trunc('hour', transaction_date)
), enriched AS (
    SELECT p.*, kyc_level AS kyc_level_at_transaction, valid_from AS kyc_valid_from
    FROM priced p
    LEFT JOIN history h ON h.user_id = CAST(p.user_id AS VARCHAR)
        AND valid_from <= transaction_date AND transaction_date < coalesce(valid_to, 'infinity')
), facts AS (
    SELECT * FROM enriched WHERE {IS_COMPLETED}
)"""
