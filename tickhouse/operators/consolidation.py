"""Loading the symbols of all watchlists together, each bar once a day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.dates import in_window
from tickhouse.functions.prices import adjusted_bar_columns
from tickhouse.operators.runs import RUN_BARS_SQL, planned_runs
from tickhouse.sources.landed import clean_quotes

# In plain SQL (DuckDB dialect).
CONSOLIDATED_BARS_SQL = f"""WITH {RUN_BARS_SQL},
wanted AS (SELECT as_of, s AS ticker, max(months) AS months FROM cr, unnest(symbols) AS u(s) GROUP BY ALL),
c AS (SELECT cr.as_of, q.ticker, q.trade_date, q.fetched_at, q.load_id, CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high, CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
    CAST(CASE WHEN isnan(volume) THEN NULL ELSE volume END AS BIGINT) AS volume
  FROM quote_loads q JOIN cr USING (load_id) JOIN wanted w ON w.as_of = cr.as_of AND w.ticker = q.ticker
    AND q.trade_date <= cr.as_of AND q.trade_date > CAST(cr.as_of - to_months(w.months) AS DATE)),
n AS (SELECT *, row_number() OVER (PARTITION BY as_of, ticker, trade_date ORDER BY fetched_at DESC NULLS LAST, load_id DESC,
    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, adj_close DESC NULLS LAST,
    volume DESC NULLS LAST) AS place FROM c)
SELECT as_of, strftime(trade_date, '%Y-%m-%d') AS date, ticker, adj_close AS close, open * (adj_close / nullif(close, 0)) AS open,
  high * (adj_close / nullif(close, 0)) AS high, low * (adj_close / nullif(close, 0)) AS low, volume
FROM n WHERE place = 1"""


def symbols_per_day(runs: DataFrame) -> DataFrame:
    """``(as_of, ticker, months)``: every symbol that a day's runs ask for, in
    canonical form, with the longest period that any of them wants."""
    asked = planned_runs(runs).select("as_of", "months", F.explode("symbols").alias("ticker"))
    return asked.groupBy("as_of", "ticker").agg(F.max("months").alias("months"))


def consolidated_bars(quotes: DataFrame, runs: DataFrame) -> DataFrame:
    """One adjusted bar per day of loading, ticker and trading day, from whatever
    a day's runs landed for the symbols that any of them asked for.

    Of several copies the newest counts, then the greatest values. Copies are
    folded before the shuffle, so a symbol in every watchlist is no hot key."""
    landed = clean_quotes(quotes).join(runs.select("load_id", "as_of"), "load_id")
    found = landed.join(symbols_per_day(runs), ["as_of", "ticker"]).where(
        in_window(F.col("trade_date"), F.col("as_of"), F.col("months")))
    copy = F.struct("fetched_at", "load_id", "open", "high", "low", "close", "adj_close", "volume")
    newest = found.groupBy("as_of", "ticker", "trade_date").agg(F.max(copy).alias("_copy"))
    return newest.select("as_of", "ticker", "trade_date", "_copy.*").select("as_of", *adjusted_bar_columns())
