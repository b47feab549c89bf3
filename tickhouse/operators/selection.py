"""Selecting and projecting landed bars: symbols, trailing windows, layouts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.cleaning import (clean_symbol, clean_symbol_array, nan_to_null,
                                          whole_number)
from tickhouse.functions.dates import format_day, in_window
from tickhouse.functions.prices import adjust_factor

# Plain-SQL form of the value cleaning every reader applies: NaN as NULL and
# volume as a whole number. Used by the SQL statements below.
_CLEAN_COLUMNS_SQL = """load_id, ticker, trade_date,
  CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
  CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
  CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
  CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
  CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
  CAST(CASE WHEN isnan(volume) THEN NULL ELSE volume END AS BIGINT) AS volume,
  fetched_at"""

QUOTE_SOURCE_SQL = f"SELECT {_CLEAN_COLUMNS_SQL} FROM quote_loads"

DEFAULT_SYMBOLS = ["IDXA", "QTMX", "BRV.B", "048120", "ABSENT", "qtmx"]

SYMBOL_FILTER_SQL = (f"SELECT {_CLEAN_COLUMNS_SQL} FROM quote_loads "
                     "WHERE ticker IN ('IDXA', 'QTMX', 'BRV.B', '048120', 'ABSENT')")

TRAILING_PERIOD_SQL = (f"SELECT {_CLEAN_COLUMNS_SQL} FROM quote_loads "
                       "WHERE trade_date > DATE '2024-02-29' AND trade_date <= DATE '2024-03-31'")

NORMALIZE_COLUMNS_SQL = """SELECT strftime(trade_date, '%Y-%m-%d') AS date, ticker,
  CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
  CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
  CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
  CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
  CAST(CASE WHEN isnan(volume) THEN NULL ELSE volume END AS BIGINT) AS volume
FROM quote_loads"""

FORMAT_TRADE_DATE_SQL = """SELECT DISTINCT trade_date, strftime(trade_date, '%Y-%m-%d') AS date_text
FROM quote_loads"""

ADJUST_PRICES_SQL = """WITH c AS (
  SELECT load_id, ticker, trade_date,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
    CAST(CASE WHEN isnan(volume) THEN NULL ELSE volume END AS BIGINT) AS volume
  FROM quote_loads)
SELECT load_id, ticker, trade_date,
  open * (adj_close / nullif(close, 0)) AS open,
  high * (adj_close / nullif(close, 0)) AS high,
  low * (adj_close / nullif(close, 0)) AS low,
  adj_close AS close, volume
FROM c"""

CLEAN_SYMBOL_LIST_SQL = """WITH e AS (
  SELECT load_id, len(requested) AS n, upper(trim(x)) AS s, i
  FROM fetch_runs, unnest(requested) WITH ORDINALITY AS u(x, i)),
f AS (SELECT load_id, s, min(i) AS first_i FROM e WHERE s IS NOT NULL AND s <> '' GROUP BY ALL)
SELECT r.load_id,
  coalesce((SELECT list(s ORDER BY first_i) FROM f WHERE f.load_id = r.load_id), []::VARCHAR[]) AS symbols,
  CAST(len(r.requested) - coalesce((SELECT count(*) FROM f WHERE f.load_id = r.load_id), 0) AS INTEGER) AS dropped
FROM fetch_runs r"""

ABSENT_SYMBOLS_SQL = """WITH s AS (
  SELECT DISTINCT load_id, upper(trim(x)) AS symbol FROM fetch_runs, unnest(requested) AS u(x))
SELECT load_id, symbol FROM s
WHERE symbol IS NOT NULL AND symbol <> ''
  AND NOT EXISTS (SELECT 1 FROM quote_loads q WHERE q.load_id = s.load_id AND q.ticker = s.symbol)"""

MONTHLY_ADJUSTED_BARS_SQL = """WITH c AS (
  SELECT load_id, ticker, trade_date, fetched_at,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
    CAST(CASE WHEN isnan(volume) THEN NULL ELSE volume END AS BIGINT) AS volume
  FROM quote_loads WHERE ticker IN ('IDXA', 'QTMX', 'ABSENT')
    AND trade_date > DATE '2024-05-14' AND trade_date <= DATE '2024-06-14'),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
        ORDER BY fetched_at DESC, load_id DESC, open DESC NULLS LAST, high DESC NULLS LAST,
          low DESC NULLS LAST, close DESC NULLS LAST, adj_close DESC NULLS LAST,
          volume DESC NULLS LAST) AS rn FROM c) WHERE rn = 1)
SELECT strftime(trade_date, '%Y-%m-%d') AS date, ticker, adj_close AS close,
  open * (adj_close / nullif(close, 0)) AS open, high * (adj_close / nullif(close, 0)) AS high,
  low * (adj_close / nullif(close, 0)) AS low, volume
FROM n"""


def clean_symbols(symbols: Sequence[str]) -> list[str]:
    """Trim and upper-case typed symbols; drop blanks; keep first appearances."""
    out: list[str] = []
    for s in symbols:
        c = (s or "").strip().upper()
        if c and c not in out:
            out.append(c)
    return out


def symbol_filter(quotes: DataFrame, symbols: Sequence[str] | DataFrame) -> DataFrame:
    """Landed bars whose ticker is one of the requested symbols.

    Requested symbols are cleaned first; the ticker is matched exactly, so the
    predicate reaches the Parquet scan as an ``In`` filter. Symbols may also be
    a table of any size, in its first column; they are then matched by a join."""
    if isinstance(symbols, DataFrame):
        wanted = symbols.select(clean_symbol(symbols.columns[0]).alias("ticker")).distinct()
        return quotes.join(wanted, "ticker", "left_semi").select(quotes.columns)
    return quotes.where(F.col("ticker").isin(clean_symbols(symbols)))


def trailing_period(quotes: DataFrame, as_of: date | str, months: int = 1,
                    day_column: str = "trade_date") -> DataFrame:
    """Bars whose trading day lies in (as_of - months, as_of].

    With a literal as_of the bounds fold to constants and are pushed to the
    scan."""
    return quotes.where(in_window(F.col(day_column), F.lit(as_of).cast("date"), months))


def normalize_columns(quotes: DataFrame) -> DataFrame:
    """The daily-prices layout without adjustment: text date, ticker, close,
    open, high, low, whole-number volume."""
    return quotes.select(
        format_day("trade_date").alias("date"), "ticker",
        nan_to_null("close").alias("close"), nan_to_null("open").alias("open"),
        nan_to_null("high").alias("high"), nan_to_null("low").alias("low"),
        whole_number("volume").alias("volume"))


def format_trade_dates(quotes: DataFrame) -> DataFrame:
    """Each distinct trading day with its yyyy-MM-dd text."""
    return (quotes.select("trade_date").distinct()
            .select("trade_date", format_day("trade_date").alias("date_text")))


def adjust_prices(quotes: DataFrame) -> DataFrame:
    """Bars adjusted for splits and dividends with the provider's adjusted close:
    open, high and low scaled by adj_close / close, close replaced by adj_close,
    volume unchanged. Missing or zero close gives null prices, never an error."""
    factor = adjust_factor()
    return quotes.select(
        "load_id", "ticker", "trade_date",
        (nan_to_null("open") * factor).alias("open"),
        (nan_to_null("high") * factor).alias("high"),
        (nan_to_null("low") * factor).alias("low"),
        nan_to_null("adj_close").alias("close"),
        whole_number("volume").alias("volume"))


def clean_symbol_list(runs: DataFrame) -> DataFrame:
    """Each run's requested list in canonical form, and how many entries were
    removed (blanks, nulls and repeats)."""
    symbols = clean_symbol_array("requested")
    return runs.select(
        "load_id", symbols.alias("symbols"),
        (F.coalesce(F.size("requested"), F.lit(0)) - F.size(symbols)).cast("int").alias("dropped"))


def absent_symbols(quotes: DataFrame, runs: DataFrame) -> DataFrame:
    """Requested symbols of each run that have no landed bar in that run."""
    requested = (runs.select("load_id", F.explode(clean_symbol_array("requested")).alias("symbol"))
                 .distinct())
    landed = quotes.select("load_id", F.col("ticker").alias("symbol")).distinct()
    return requested.join(landed, ["load_id", "symbol"], "left_anti")
