"""Declared schemas of the landed tables and of the datasets the library writes."""

from pyspark.sql import types as T

# Long form bars as the fetch job lands them (one row per run, symbol and day).
QUOTE_LOADS = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# One row per run of a watchlist.
FETCH_RUNS = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("watchlist", T.StringType()),
    T.StructField("requested", T.ArrayType(T.StringType())),
    T.StructField("period", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("started_at", T.TimestampType()),
])

LISTINGS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("long_name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
])

CORPORATE_ACTIONS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("ex_date", T.DateType()),
    T.StructField("action", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("announced_at", T.TimestampType()),
])

EMPLOYEES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("salary", T.LongType()),
])

# The daily-prices layout written to the partitioned dataset.
DAILY_PRICES = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

DAILY_PRICES_WITH_LOAD = T.StructType(
    DAILY_PRICES.fields + [T.StructField("load_id", T.LongType())])

# Bars of all watchlists loaded together, with the day they were loaded for.
CONSOLIDATED_PRICES = T.StructType([T.StructField("as_of", T.DateType())] + DAILY_PRICES.fields)

DAILY_PRICE_COLUMNS = [f.name for f in DAILY_PRICES.fields]

# Fields of one symbol's bar, in the provider's order.
BAR_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]

TABLE_SCHEMAS = {
    "quote_loads": QUOTE_LOADS,
    "fetch_runs": FETCH_RUNS,
    "listings": LISTINGS,
    "corporate_actions": CORPORATE_ACTIONS,
    "employees": EMPLOYEES,
}
