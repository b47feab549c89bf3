"""Planning the requests that fill the holes missed runs left in the history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.dates import in_window, window_start
from tickhouse.operators.coverage import bar_presence

# Holes and the chain of requests in plain SQL (DuckDB dialect).
BACKFILL_PLAN_SQL = """WITH RECURSIVE days AS (SELECT DISTINCT trade_date AS d FROM quote_loads WHERE trade_date IS NOT NULL),
present AS (SELECT DISTINCT ticker, trade_date AS d FROM quote_loads WHERE close IS NOT NULL AND NOT isnan(close)),
known AS (SELECT p.ticker, min(p.d) AS first_bar, (SELECT min(delisted_on) FROM listings l WHERE l.ticker = p.ticker) AS gone
  FROM present p GROUP BY p.ticker),
holes AS (SELECT k.ticker, days.d FROM known k JOIN days ON days.d > k.first_bar AND (k.gone IS NULL OR days.d < k.gone)
  ANTI JOIN present p ON p.ticker = k.ticker AND p.d = days.d),
request AS (SELECT ticker, max(d) AS as_of FROM holes GROUP BY ticker
  UNION ALL
  SELECT r.ticker, (SELECT max(h.d) FROM holes h WHERE h.ticker = r.ticker AND h.d <= CAST(r.as_of - INTERVAL 1 MONTH AS DATE))
  FROM request r WHERE r.as_of IS NOT NULL)
SELECT r.ticker, r.as_of, min(h.d) AS first_hole, CAST(count(*) AS INTEGER) AS holes
FROM request r JOIN holes h ON h.ticker = r.ticker AND h.d <= r.as_of AND h.d > CAST(r.as_of - INTERVAL 1 MONTH AS DATE)
GROUP BY r.ticker, r.as_of"""


def price_holes(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """``(ticker, day)``: trading days after a ticker's first bar on which it has
    none, up to the last trading day landed or the day before its delisting."""
    presence = bar_presence(quotes).where(F.col("trade_date").isNotNull())
    last = presence.agg(F.max("trade_date")).first()[0]
    present = presence.where(F.col("close").isNotNull()).select("ticker", F.col("trade_date").alias("day"))
    gone = listings.groupBy("ticker").agg(F.date_sub(F.min("delisted_on"), 1).alias("_last"))
    ranges = present.groupBy("ticker").agg(F.min("day").alias("_first")).join(gone, "ticker", "left").withColumn(
        "_last", F.least(F.col("_last"), F.lit(last).cast("date")))
    days = ranges.where(F.col("_first") < F.col("_last")).select(
        "ticker", F.explode(F.sequence(F.date_add("_first", 1), "_last")).alias("day"))
    calendar = presence.select(F.col("trade_date").alias("day")).distinct()
    return days.join(calendar, "day", "left_semi").join(present, ["ticker", "day"], "left_anti").select("ticker", "day")


def request_days(holes: Column, months: int) -> Column:
    """The last days of the requests that deliver all ``holes`` (newest first).

    Each request ends at the newest hole that no other delivers; no plan needs
    fewer, since no request can deliver two of these days."""
    def extend(ends: Column, hole: Column) -> Column:
        last = F.get(ends, F.size(ends) - 1)
        return F.when(last.isNull() | (hole <= window_start(last, months)), F.concat(ends, F.array(hole))).otherwise(ends)
    return F.aggregate(holes, F.array().cast("array<date>"), extend)


def backfill_plan(quotes: DataFrame, listings: DataFrame, months: int = 1) -> DataFrame:
    """The fewest requests of ``months`` months that fill every hole: per ticker
    and last day (``as_of``), the earliest hole and how many the request delivers.

    A ticker's holes are at most the days of the calendar, however often its
    bars are stored, so they are planned as one array."""
    per = price_holes(quotes, listings).groupBy("ticker").agg(F.sort_array(F.collect_list("day"), asc=False).alias("_holes"))
    requests = per.select("ticker", "_holes", F.explode(request_days(F.col("_holes"), months)).alias("as_of"))
    delivered = F.filter("_holes", lambda hole: in_window(hole, F.col("as_of"), months))
    return requests.withColumn("_holes", delivered).select(
        "ticker", "as_of", F.array_min("_holes").alias("first_hole"), F.size("_holes").alias("holes"))
