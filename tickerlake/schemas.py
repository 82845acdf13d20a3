"""Declared schemas for every layer.

Readers always pass these schemas so no job depends on inference, and writers
select columns in the declared order.
"""

from pyspark.sql import types as T

_S, _D, _L, _I, _TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Landed provider responses ---------------------------------------------------

QUOTE_BARS = _struct(
    ("Ticker", _S), ("Date", _TS), ("Open", _D), ("High", _D), ("Low", _D), ("Close", _D),
    ("Volume", _L), ("Dividends", _D), ("Stock_Splits", _D), ("run_date", _S),
    ("batch_id", _L), ("fetched_at", _TS),
)

QUOTE_INFO = _struct(
    ("batch_id", _L), ("Ticker", _S), ("run_date", _S), ("fetched_at", _TS),
    ("info", _S), ("error", _S),
)

FETCH_REQUESTS = _struct(
    ("request_id", _L), ("batch_id", _L), ("run_date", _S), ("Ticker", _S),
    ("requested_at", _TS), ("period", _S), ("error", _S),
)

WEB_PAGES = _struct(
    ("page_id", _L), ("url", _S), ("status", _I), ("fetched_at", _TS),
    ("content_type", _S), ("html", _S),
)

WATCHLISTS = _struct(
    ("watchlist_id", _L), ("name", _S), ("Ticker", _S), ("added_at", _TS),
)

LANDINGS = {
    "quote_bars": QUOTE_BARS,
    "quote_info": QUOTE_INFO,
    "fetch_requests": FETCH_REQUESTS,
    "web_pages": WEB_PAGES,
    "watchlists": WATCHLISTS,
}

# Fundamentals: JSON key in the provider payload -> column name (all DOUBLE).
FUNDAMENTAL_KEYS = [
    ("marketCap", "Market_Cap"),
    ("trailingPE", "PE_Ratio"),
    ("priceToBook", "PB_Ratio"),
    ("trailingAnnualDividendYield", "Dividend_Yield"),
    ("trailingEps", "EPS"),
    ("fiftyTwoWeekHigh", "52_Week_High"),
    ("fiftyTwoWeekLow", "52_Week_Low"),
]
FUNDAMENTAL_COLUMNS = [col for _, col in FUNDAMENTAL_KEYS]
ZERO_FILLED = ["Market_Cap", "PE_Ratio", "PB_Ratio", "Dividend_Yield", "EPS"]
CLOSE_FILLED = ["52_Week_High", "52_Week_Low"]

PRICE_COLUMNS = ["Open", "High", "Low", "Close"]
BAR_COLUMNS = ["Ticker", "Date", "Open", "High", "Low", "Close", "Volume"]
INDICATOR_COLUMNS = ["Moving_Avg_5", "Moving_Avg_20", "Moving_Avg_50", "Volatility_30d", "RSI_14"]

# Bronze snapshot: bars of the winning response with its fundamentals attached.
BRONZE = _struct(
    ("Ticker", _S), ("Date", _TS), ("Open", _D), ("High", _D), ("Low", _D), ("Close", _D),
    ("Volume", _L), *[(c, _D) for c in FUNDAMENTAL_COLUMNS],
)
BRONZE_COLUMNS = BRONZE.fieldNames()

# Silver: bronze with Date rendered as UTC text and the five indicators.
# Volume stays 64-bit so volumes above 2^31 survive unchanged.
SILVER = _struct(
    ("Ticker", _S), ("Date", _S), ("Open", _D), ("High", _D), ("Low", _D), ("Close", _D),
    ("Volume", _L), *[(c, _D) for c in FUNDAMENTAL_COLUMNS], *[(c, _D) for c in INDICATOR_COLUMNS],
)
SILVER_COLUMNS = SILVER.fieldNames()

PRICE_MART = _struct(
    ("Ticker", _S), ("Date", T.DateType()), ("Open", _D), ("High", _D), ("Low", _D),
    ("Close", _D), ("Volume", _L),
)
INDICATOR_MART = _struct(
    ("Ticker", _S), ("Date", T.DateType()), *[(c, _D) for c in INDICATOR_COLUMNS],
)
FUNDAMENTALS_MART = _struct(("Ticker", _S), *[(c, _D) for c in FUNDAMENTAL_COLUMNS])

REJECTS = _struct(
    ("request_id", _L), ("batch_id", _L), ("Ticker", _S), ("reason", _S), ("error", _S),
)

HISTORY = _struct(
    ("Ticker", _S), ("Date", _TS), ("Open", _D), ("High", _D), ("Low", _D), ("Close", _D),
    ("Volume", _L), ("run_date", _S), ("batch_id", _L),
)
HISTORY_COLUMNS = HISTORY.fieldNames()

INDICATOR_HISTORY_COLUMNS = ["Ticker", "Date", "Close", *INDICATOR_COLUMNS]

# Warehouse table names.
BRONZE_TABLE = "bronze"
REJECTS_TABLE = "rejects"
SILVER_TABLE = "fact_stock_prices_silver"
SILVER_BY_RUN_TABLE = "fact_stock_prices_silver_by_run"
PRICE_MART_TABLE = "fact_stock_prices"
INDICATOR_MART_TABLE = "fact_technical_indicators"
FUNDAMENTALS_MART_TABLE = "fact_fundamental_metrics"
HISTORY_TABLE = "price_history"
INDICATOR_HISTORY_TABLE = "technical_indicators_history"

# Tables that are published together and can be selected from by name.
PUBLISHED = {
    SILVER_TABLE: SILVER,
    PRICE_MART_TABLE: PRICE_MART,
    INDICATOR_MART_TABLE: INDICATOR_MART,
    FUNDAMENTALS_MART_TABLE: FUNDAMENTALS_MART,
}
LISTED_BRONZE_TABLE = "bronze_listed"
