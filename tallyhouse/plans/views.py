"""SQL definitions of the bronze and silver views.

Permanent catalog views can only be defined in SQL, so these mirror the staging and enrichment
operators for BI tools. Tests verify that both implementations return the same results.
"""

from collections.abc import Sequence

from tallyhouse.functions.cleaning import DOLLAR_CURRENCIES, QUOTE_CURRENCY, WHITE_SPACE

_WHITESPACE_SQL_LITERAL = (
    "'" + "".join(f"\\u{ord(character):04x}" for character in WHITE_SPACE) + "'"
)


def _finite_or_null_sql(expr: str) -> str:
    return f"CASE WHEN abs({expr}) < double('inf') THEN {expr} END"


def staged_users_sql(source: str) -> str:
    """Return the SQL equivalent of `operators.staging.stage_users`."""
    return f"""
    SELECT CAST(user_id AS STRING) AS user_id, upper(trim(kyc_level)) AS kyc_level,
           * EXCEPT (user_id, kyc_level)
    FROM {source}
    WHERE user_id IS NOT NULL"""


def staged_transactions_sql(source: str) -> str:
    """Return the SQL equivalent of `operators.staging.stage_transactions`, minus audit columns."""
    return f"""
    SELECT txn_id AS transaction_id, user_id, source_currency, destination_currency,
           {_finite_or_null_sql("source_amount")} AS source_amount,
           {_finite_or_null_sql("destination_amount")} AS destination_amount,
           created_at, status
    FROM {source}
    WHERE txn_id IS NOT NULL"""


def staged_rates_sql(source: str) -> str:
    """Return the SQL equivalent of `operators.staging.stage_rates`."""
    return f"""
    SELECT symbol, open_time, close_time,
           {_finite_or_null_sql("open")} AS open_price,
           close AS close_price,
           {_finite_or_null_sql("volume")} AS volume,
           {_finite_or_null_sql("quote_asset_volume")} AS quote_volume,
           num_trades,
           {_finite_or_null_sql("taker_buy_base")} AS taker_buy_base,
           {_finite_or_null_sql("taker_buy_quote")} AS taker_buy_quote
    FROM {source}
    WHERE symbol IS NOT NULL AND {_finite_or_null_sql("close")} IS NOT NULL"""


def user_versions_sql(history: str) -> str:
    """Return SQL for the history with BIGINT user ids, so transactions join without a cast."""
    return f"""
    SELECT try_cast(user_id AS BIGINT) AS user_id, kyc_level, valid_from, valid_to FROM {history}"""


def transactions_with_level_sql(
    transactions: str,
    versions: str,
    grid_tables: Sequence[str],
    join_keys: Sequence[str],
) -> str:
    """Return SQL that adds the point-in-time `kyc_level` to each transaction.

    Mirrors `operators.intervals.join_point_in_time` over stored `BucketedVersions`.
    """
    clamped_micros = "least(greatest(unix_micros(created_at), _grid_start), _grid_end)"
    for depth, grid_table in enumerate(grid_tables, start=1):
        transactions = f"""(
        SELECT t.*, coalesce(floor(({clamped_micros} - _grid_start) / _cell_width), 0) AS {join_keys[depth]}
        FROM {transactions} t LEFT JOIN {grid_table} k ON {_join_condition_sql(join_keys[:depth])})"""
    return f"""(
        SELECT t.*, k.kyc_level
        FROM {transactions} t
        LEFT JOIN {versions} k ON {_join_condition_sql(join_keys)} AND k.valid_from <= t.created_at
            AND (t.created_at < k.valid_to OR k.valid_to IS NULL))"""


def _join_condition_sql(join_keys: Sequence[str]) -> str:
    return " AND ".join(f"t.{key} = k.{key}" for key in join_keys)


def enriched_transactions_sql(transactions_with_level: str, closes: str) -> str:
    """Return the SQL equivalent of `operators.enrichment.enrich`.

    Joins the `transactions_with_level_sql` subquery to the stored hourly closes.
    """
    return f"""
    WITH coded AS (
        SELECT *, upper(btrim(source_currency, {_WHITESPACE_SQL_LITERAL})) AS code FROM {transactions_with_level}
    ), priced AS (
        SELECT t.*, if(t.code IN {DOLLAR_CURRENCIES}, 1D, c.close_price) AS rate
        FROM coded t
        LEFT JOIN {closes} c
            ON c.symbol = t.code || '{QUOTE_CURRENCY}'
            AND c.open_time = date_trunc('hour', t.created_at)
    )
    SELECT transaction_id, user_id, source_currency, destination_currency, source_amount,
           destination_amount, rate AS close_rate_to_usd, source_amount * rate AS amount_usd,
           status, created_at AS transaction_date, kyc_level AS kyc_level_at_transaction
    FROM priced"""


def legacy_enriched_transactions_sql(transactions_with_level: str, rates: str) -> str:
    """Return the SQL equivalent of `operators.legacy.enrich`.

    Joins the `transactions_with_level_sql` subquery to the staged rates.
    """
    source_amount = _finite_or_null_sql("float(source_amount)")
    rate = _finite_or_null_sql("float(close_price)")
    return f"""
    SELECT transaction_id, user_id, source_currency, destination_currency,
           {source_amount} AS source_amount,
           {_finite_or_null_sql("float(destination_amount)")} AS destination_amount,
           {rate} AS close_rate_to_usd,
           {source_amount} * {rate} AS amount_usd,
           status, created_at AS transaction_date, kyc_level AS kyc_level_at_transaction
    FROM {transactions_with_level} t
    LEFT JOIN {rates} r
        ON r.symbol = t.source_currency AND to_date(r.close_time) = to_date(t.created_at)"""
