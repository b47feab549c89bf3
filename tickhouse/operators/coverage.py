"""Bar coverage against the trading calendar.

The calendar is the set of distinct trading days landed; its size is bounded
by the calendar itself (a few thousand days), never by data volume. Each
ticker's range of days is generated with ``sequence`` and matched to the
calendar by an equi-join, which Spark broadcasts when the calendar's measured
size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.functions.cleaning import nan_to_null
from tickhouse.session import materialize

# Present bars against the calendar in plain SQL (DuckDB dialect).
_PRESENT_SQL = """
cal AS (SELECT DISTINCT trade_date FROM quote_loads),
c AS (SELECT ticker, trade_date, load_id, fetched_at,
        CASE WHEN isnan(close) THEN NULL ELSE close END AS close FROM quote_loads),
s AS (SELECT ticker, trade_date, arg_max(close, (fetched_at, load_id, close)) AS close
      FROM c WHERE close IS NOT NULL GROUP BY ticker, trade_date),
rng AS (SELECT ticker, min(trade_date) AS lo, max(trade_date) AS hi, count(*) AS bars FROM s GROUP BY ticker),
grid AS (SELECT rng.ticker, cal.trade_date FROM rng JOIN cal ON cal.trade_date BETWEEN rng.lo AND rng.hi)"""

SYMBOL_COVERAGE_SQL = f"""WITH {_PRESENT_SQL},
g AS (SELECT ticker, count(*) AS days FROM grid GROUP BY ticker)
SELECT l.ticker, rng.lo AS first_bar, rng.hi AS last_bar, coalesce(rng.bars, 0) AS bars,
  coalesce(g.days - rng.bars, 0) AS missing
FROM listings l LEFT JOIN rng ON rng.ticker = l.ticker LEFT JOIN g ON g.ticker = l.ticker"""

MISSING_BARS_SQL = f"""WITH {_PRESENT_SQL}
SELECT grid.ticker, grid.trade_date,
  EXISTS (SELECT 1 FROM quote_loads q WHERE q.ticker = grid.ticker AND q.trade_date = grid.trade_date) AS stored
FROM grid ANTI JOIN s ON s.ticker = grid.ticker AND s.trade_date = grid.trade_date"""

FORWARD_FILL_CLOSES_SQL = f"""WITH {_PRESENT_SQL}
SELECT grid.ticker, grid.trade_date,
  last_value(s.close IGNORE NULLS) OVER (PARTITION BY grid.ticker ORDER BY grid.trade_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close,
  s.close IS NULL AS filled
FROM grid LEFT JOIN s ON s.ticker = grid.ticker AND s.trade_date = grid.trade_date"""


def bar_presence(quotes: DataFrame) -> DataFrame:
    """One row per stored (ticker, trade_date) with the newest present close
    (null when every copy's close is missing).

    Coverage needs the calendar, the present bars and the stored keys; all
    three come from this one aggregation, written once to the shared folder,
    so the landed rows are scanned a single time."""
    close = nan_to_null("close")
    newest = F.max(F.when(close.isNotNull(), F.struct("fetched_at", "load_id", close.alias("close"))))
    keys = quotes.groupBy("ticker", "trade_date").agg(newest.alias("_w"))
    return materialize(keys.select("ticker", "trade_date", F.col("_w.close").alias("close")),
                       "bar-presence")


def _ranges(presence: DataFrame) -> DataFrame:
    return presence.where(F.col("close").isNotNull()).groupBy("ticker").agg(
        F.min("trade_date").alias("first_bar"), F.max("trade_date").alias("last_bar"),
        F.count(F.lit(1)).alias("bars"))


def coverage_grid(presence: DataFrame) -> DataFrame:
    """One row per ticker and calendar day from its first to last present
    bar, with the day's present close (null on a gap) and whether any copy
    was stored for it. The calendar is the distinct landed trading days."""
    calendar = presence.select("trade_date").distinct()
    days = _ranges(presence).select(
        "ticker", F.explode(F.sequence("first_bar", "last_bar")).alias("trade_date"))
    grid = days.join(calendar, "trade_date")
    return (grid.join(presence.withColumn("_stored", F.lit(True)), ["ticker", "trade_date"], "left")
            .select("ticker", "trade_date", "close",
                    F.coalesce("_stored", F.lit(False)).alias("stored")))


def symbol_coverage(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Per listed symbol: first and last present bar, bars present and
    calendar days missing in between."""
    presence = bar_presence(quotes)
    per = coverage_grid(presence).groupBy("ticker").agg(
        F.min("trade_date").alias("first_bar"), F.max("trade_date").alias("last_bar"),
        F.count("close").alias("bars"),
        F.count(F.when(F.col("close").isNull(), 1)).alias("missing"))
    out = listings.select("ticker").join(per, "ticker", "left")
    return out.select("ticker", "first_bar", "last_bar",
                      F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
                      F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"))


def missing_bars(quotes: DataFrame) -> DataFrame:
    """Calendar days inside a ticker's covered range without a present bar;
    ``stored`` tells whether a copy with a missing close was landed."""
    grid = coverage_grid(bar_presence(quotes))
    return grid.where(F.col("close").isNull()).select("ticker", "trade_date", "stored")


def forward_fill_closes(quotes: DataFrame) -> DataFrame:
    """Every calendar day in each ticker's range with a close: the day's own
    series close, else the latest earlier one (``filled`` = carried)."""
    grid = coverage_grid(bar_presence(quotes))
    running = (Window.partitionBy("ticker").orderBy("trade_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return grid.select("ticker", "trade_date",
                       F.last("close", ignorenulls=True).over(running).alias("close"),
                       F.col("close").isNull().alias("filled"))


OHLC_VALIDATION_SQL = """WITH c AS (
  SELECT load_id, ticker, trade_date,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS o,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS h,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS l,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS c,
    CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS a,
    CASE WHEN isnan(volume) THEN NULL ELSE volume END AS v
  FROM quote_loads)
SELECT load_id, ticker, trade_date, 'high_below_low' AS rule FROM c WHERE h < l
UNION ALL SELECT load_id, ticker, trade_date, 'open_out_of_range' FROM c WHERE o < l OR o > h
UNION ALL SELECT load_id, ticker, trade_date, 'close_out_of_range' FROM c WHERE c < l OR c > h
UNION ALL SELECT load_id, ticker, trade_date, 'non_positive_price' FROM c
  WHERE o <= 0 OR h <= 0 OR l <= 0 OR c <= 0 OR a <= 0
UNION ALL SELECT load_id, ticker, trade_date, 'negative_volume' FROM c WHERE v < 0"""

LISTING_WINDOW_VIOLATIONS_SQL = """SELECT q.load_id, q.ticker, q.trade_date,
  CASE WHEN q.trade_date < l.listed_on THEN 'before_listing' ELSE 'after_delisting' END AS issue
FROM quote_loads q JOIN listings l ON l.ticker = q.ticker
WHERE q.trade_date < l.listed_on OR (l.delisted_on IS NOT NULL AND q.trade_date >= l.delisted_on)"""


def listing_window_violations(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Landed rows dated outside their symbol's listing: before its first
    trading day or on/after its delisting. Symbols absent from the master are
    not judged here (see symbol coverage)."""
    master = listings.select("ticker", "listed_on", "delisted_on")
    joined = quotes.select("load_id", "ticker", "trade_date").join(master, "ticker")
    before = F.col("trade_date") < F.col("listed_on")
    after = F.col("delisted_on").isNotNull() & (F.col("trade_date") >= F.col("delisted_on"))
    return joined.where(before | after).select(
        "load_id", "ticker", "trade_date",
        F.when(before, F.lit("before_listing")).otherwise(F.lit("after_delisting")).alias("issue"))


# Names of the bar rules, in the order they are checked.
OHLC_RULES = ["high_below_low", "open_out_of_range", "close_out_of_range",
              "non_positive_price", "negative_volume"]


def broken_rules(quotes: DataFrame):
    """Array of the rule names a landed row breaks, in rule order. Rules see
    only present values; NaN counts as missing."""
    o, h, lo, c = (nan_to_null(x) for x in ("open", "high", "low", "close"))
    v = nan_to_null("volume")
    prices = [nan_to_null(x) for x in ("open", "high", "low", "close", "adj_close")]
    checks = [
        F.coalesce(h < lo, F.lit(False)),
        F.coalesce(o < lo, F.lit(False)) | F.coalesce(o > h, F.lit(False)),
        F.coalesce(c < lo, F.lit(False)) | F.coalesce(c > h, F.lit(False)),
        F.greatest(*[F.coalesce(p <= 0, F.lit(False)) for p in prices]),
        F.coalesce(v < 0, F.lit(False)),
    ]
    return F.filter(F.array(*[F.when(chk, F.lit(name)) for chk, name in zip(checks, OHLC_RULES)]),
                    lambda x: x.isNotNull())
