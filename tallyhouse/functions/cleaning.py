"""Normalization and accepted values for KYC levels, statuses and currencies."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    left,
    length,
    lit,
    lower,
    octet_length,
    trim,
    upper,
    when,
)

# Identity-verification levels in ascending order, which matches their lexicographic order.
KYC_LEVELS = ("L0", "L1", "L2")

# Valid transaction statuses.
STATUSES = ("completed", "canceled", "canceled_by_system")

# Prices are quoted in USDT, which the warehouse treats as one US dollar.
QUOTE_CURRENCY = "USDT"
DOLLAR_CURRENCIES = ("USD", "USDT")

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_ASCII_WHITE_SPACE = "".join(filter(str.isascii, WHITE_SPACE))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def clean_level(level: Column | str) -> Column:
    """Trim spaces and uppercase a KYC level. Tabs are kept so data quality checks can flag them."""
    return upper(trim(level))


def clean_status(status: Column | str = "status") -> Column:
    """Trim spaces and lowercase a status."""
    return lower(trim(status))


def is_completed(status: Column | str = "status") -> Column:
    """Check whether a transaction is completed. Returns null for a null status."""
    return clean_status(status) == "completed"


def clean_currency_code(currency: Column | str) -> Column:
    """Trim Unicode whitespace and uppercase a currency code."""
    # Trim cost grows with the size of the character set, and nearly all currencies are ASCII.
    is_ascii = length(currency) == octet_length(currency)
    return upper(
        btrim(currency, when(is_ascii, _ASCII_WHITE_SPACE).otherwise(WHITE_SPACE))
    )


def is_dollar(code: Column) -> Column:
    """Check whether a currency has a fixed rate of 1 USD and so needs no candle lookup."""
    return code.isin(*DOLLAR_CURRENCIES)


def pair_symbol(code: Column | str) -> Column:
    """Return the trading pair symbol for a currency code, such as BTCUSDT for BTC."""
    return concat(code, lit(QUOTE_CURRENCY))


def base_currency(symbol: Column) -> Column:
    """Return the base currency of a trading pair, or null if the pair is not quoted in USDT."""
    code = left(symbol, length(symbol) - len(QUOTE_CURRENCY))
    return when(symbol.endswith(QUOTE_CURRENCY), code)
