"""Comparing the provider's wide frame with the landed long bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.cleaning import nan_to_null, whole_number
from tickhouse.operators.copies import latest_bars
from tickhouse.operators.reshape import WIDE_SYMBOLS, symbol_columns

# Adjusted closes depend on the day of the fetch, so they are not compared.
COMPARED = ["close", "high", "low", "open", "volume"]

FEED_RECONCILIATION_SQL = """WITH f AS (SELECT * FROM wide_quotes QUALIFY row_number() OVER (
    PARTITION BY date ORDER BY fetched_at DESC, fetch_id DESC) = 1),
w0 AS (""" + " UNION ALL ".join(
    f"SELECT date, '{s}' AS ticker, sym_{k}_open AS open, sym_{k}_high AS high, sym_{k}_low AS low, "
    f"sym_{k}_close AS close, {'NULL' if k == '048120' else f'sym_{k}_volume'} AS volume FROM f"
    for s, k in [("IDXA", "idxa"), ("QTMX", "qtmx"), ("BRV.B", "brv_b"), ("048120", "048120"), ("NOVA-W", "nova_w"),
                 ("KEL", "kel")]) + """),
w AS (SELECT ticker, date AS trade_date, close, CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high, CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume FROM w0 WHERE close IS NOT NULL AND NOT isnan(close)),
c AS (SELECT ticker, trade_date, CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high, CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
    CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume, fetched_at, load_id
  FROM quote_loads WHERE ticker IN ('IDXA', 'QTMX', 'BRV.B', '048120', 'NOVA-W', 'KEL')
    AND trade_date BETWEEN (SELECT min(date) FROM wide_quotes) AND (SELECT max(date) FROM wide_quotes)),
l AS (SELECT * FROM (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY ticker, trade_date
    ORDER BY fetched_at DESC, load_id DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
      close DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) = 1) WHERE close IS NOT NULL),
j AS (SELECT coalesce(w.ticker, l.ticker) AS ticker, coalesce(w.trade_date, l.trade_date) AS trade_date,
    w.close AS wide_close, l.close AS landed_close,
    CASE WHEN w.close IS NULL OR l.close IS NULL THEN [] ELSE list_filter([
      CASE WHEN w.close <> l.close THEN 'close' END, CASE WHEN w.high IS DISTINCT FROM l.high THEN 'high' END,
      CASE WHEN w.low IS DISTINCT FROM l.low THEN 'low' END, CASE WHEN w.open IS DISTINCT FROM l.open THEN 'open' END,
      CASE WHEN w.volume IS DISTINCT FROM l.volume AND w.ticker <> '048120' THEN 'volume' END],
      lambda x: x IS NOT NULL) END AS fields
  FROM w FULL JOIN l ON w.ticker = l.ticker AND w.trade_date = l.trade_date)
SELECT ticker, trade_date, CASE WHEN landed_close IS NULL THEN 'wide_only' WHEN wide_close IS NULL THEN 'landed_only'
  WHEN len(fields) > 0 THEN 'differs' ELSE 'equal' END AS status, fields, wide_close, landed_close FROM j"""


def newest_wide_bars(wide: DataFrame, symbols: Sequence[str] = WIDE_SYMBOLS) -> DataFrame:
    """One bar per date and symbol from the newest fetch of each date; ``known``
    names the fields for which the frame has a column."""
    def bar(symbol: str):
        known = [f for f in COMPARED if symbol_columns(symbol, f) in wide.columns]
        values = [(whole_number if f == "volume" else nan_to_null)(F.col(symbol_columns(symbol, f))) if f in known
                  else F.lit(None).cast("bigint" if f == "volume" else "double") for f in COMPARED]
        return F.struct(F.lit(symbol).alias("ticker"), *(v.alias(f) for v, f in zip(values, COMPARED)),
                        F.array(*map(F.lit, known)).cast("array<string>").alias("known"))
    newest = wide.select("date", "fetched_at", "fetch_id", F.array(*map(bar, symbols)).alias("bars")).groupBy("date").agg(
        F.max_by("bars", F.struct("fetched_at", "fetch_id")).alias("bars"))
    return newest.select(F.col("date").alias("trade_date"), F.inline("bars"))


def feed_reconciliation(wide: DataFrame, quotes: DataFrame, symbols: Sequence[str] = WIDE_SYMBOLS) -> DataFrame:
    """Each bar of either feed, and whether the two agree.

    ``status`` is wide_only, landed_only, equal or differs; ``fields`` names what
    differs. The newest copy of both feeds counts, within the dates of the wide
    frame. A bar without a close is absent; a value missing on one side only
    differs, unless the wide frame has no column for it."""
    first, last = wide.agg(F.min("date"), F.max("date")).first()
    landed = latest_bars(quotes.where(F.col("ticker").isin(list(symbols))
                                      & F.col("trade_date").between(F.lit(first), F.lit(last))))
    w = newest_wide_bars(wide, symbols).where(F.col("close").isNotNull()).alias("w")
    both = w.join(landed.where(F.col("close").isNotNull()).alias("l"), ["ticker", "trade_date"], "full")
    differing = F.filter(F.array(*(F.when(F.array_contains("w.known", name) & ~F.col(f"w.{name}").eqNullSafe(F.col(f"l.{name}")), name)
                                   for name in COMPARED)), lambda name: name.isNotNull())
    in_both = F.col("w.close").isNotNull() & F.col("l.close").isNotNull()
    fields = F.when(in_both, differing).otherwise(F.array().cast("array<string>"))
    status = (F.when(F.col("l.close").isNull(), "wide_only").when(F.col("w.close").isNull(), "landed_only")
              .when(F.size(fields) > 0, "differs").otherwise("equal"))
    return both.select("ticker", "trade_date", status.alias("status"), fields.alias("fields"),
                       F.col("w.close").alias("wide_close"), F.col("l.close").alias("landed_close"))
