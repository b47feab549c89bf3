"""Repeated copies of bars: collapsing, measuring and tracing them.

Every run re-sends its whole trailing window, so one (ticker, trade_date) bar
is stored many times. These operators aggregate by that key; the hot symbol's
rows spread over its trading days, and partial (map-side) aggregation folds
repeats before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.session import deal_out
from tickhouse.sources.landed import clean_quotes

KEY = ["ticker", "trade_date"]
VALUES = ["open", "high", "low", "close", "adj_close", "volume"]

LATEST_BARS_SQL = """WITH c AS (
  SELECT load_id, ticker, trade_date,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
    CAST(CASE WHEN isnan(volume) THEN NULL ELSE volume END AS BIGINT) AS volume,
    fetched_at FROM quote_loads),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
        ORDER BY fetched_at DESC, load_id DESC, open DESC NULLS LAST, high DESC NULLS LAST,
          low DESC NULLS LAST, close DESC NULLS LAST, adj_close DESC NULLS LAST,
          volume DESC NULLS LAST) AS rn,
      count(*) OVER (PARTITION BY ticker, trade_date) AS copies FROM c)
SELECT ticker, trade_date, open, high, low, close, adj_close, volume, load_id, copies
FROM r WHERE rn = 1"""

DUPLICATE_BAR_REPORT_SQL = """WITH d AS (
  SELECT ticker, trade_date, load_id, count(*) AS n FROM quote_loads
  GROUP BY ticker, trade_date, load_id, open, high, low, close, adj_close, volume, fetched_at)
SELECT ticker, trade_date, sum(n)::BIGINT AS copies, count(DISTINCT load_id) AS loads,
  (sum(n) - count(*))::BIGINT AS exact_repeats
FROM d GROUP BY ticker, trade_date HAVING sum(n) > 1"""

RESTATED_BARS_SQL = """WITH c AS (
  SELECT ticker, trade_date, load_id, fetched_at, close,
    CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM quote_loads WHERE close IS NOT NULL AND NOT isnan(close))
SELECT ticker, trade_date, count(DISTINCT close) AS versions, min(close) AS min_close,
  max(close) AS max_close, arg_min(load_id, (fetched_at, load_id)) AS first_load,
  arg_max(load_id, (fetched_at, load_id)) AS last_load
FROM c GROUP BY ticker, trade_date
HAVING count(DISTINCT close) > 1 OR count(DISTINCT volume) > 1"""

BAR_LINEAGE_SQL = """SELECT q.ticker, q.trade_date, min(q.fetched_at) AS first_fetched,
  max(q.fetched_at) AS last_fetched, count(DISTINCT q.load_id) AS runs,
  count(DISTINCT r.watchlist) AS watchlists
FROM quote_loads q LEFT JOIN fetch_runs r ON q.load_id = r.load_id
GROUP BY q.ticker, q.trade_date"""

HOT_SYMBOL_LOAD_SHARE_SQL = """SELECT ticker, count(*) AS rows,
  count(*) / (SELECT count(*) FROM quote_loads) AS share, count(DISTINCT load_id) AS runs
FROM quote_loads GROUP BY ticker"""


def _newest(candidates: DataFrame, value_columns: list[str], extra: list | None = None) -> DataFrame:
    """For each key, the values of the copy with the greatest (fetched_at,
    load_id); exact repeats are equal candidates, so any of them serves."""
    order = F.struct("fetched_at", "load_id", *value_columns)
    aggs = [F.max(order).alias("_w")] + (extra or [])
    out = candidates.groupBy(*KEY).agg(*aggs)
    return out.select(*KEY, *[F.col(f"_w.{c}").alias(c) for c in value_columns + ["load_id", "fetched_at"]],
                      *[c for c in out.columns if c not in KEY and c != "_w"])


def latest_bars(quotes: DataFrame) -> DataFrame:
    """One bar per (ticker, trade_date): the copy from the newest run, values
    as landed, with how many copies are stored for the key."""
    clean = clean_quotes(quotes)
    out = _newest(clean, VALUES, [F.count(F.lit(1)).alias("copies")])
    return out.select(*KEY, *VALUES, "load_id", "copies")


def close_series(quotes: DataFrame) -> DataFrame:
    """The daily close series: for each (ticker, trade_date), the newest copy
    among copies whose close is present. Days without one are absent.

    Carries the chosen copy's open, high, low and volume for bar analytics."""
    clean = clean_quotes(quotes).where(F.col("close").isNotNull())
    # Newest first; remaining ties go to the greater values (nulls last), the
    # same order as the struct comparison used for latest_bars. Rows are dealt
    # out by key first: else every task would sort all that it reads.
    order = [F.col("fetched_at").desc(), F.col("load_id").desc(), F.col("close").desc()] + [
        F.col(c).desc_nulls_last() for c in ("open", "high", "low", "volume")]
    w = Window.partitionBy(*KEY).orderBy(*order)
    newest = deal_out(clean, KEY).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return newest.select(*KEY, "close", "open", "high", "low", "volume")


def duplicate_bar_report(quotes: DataFrame) -> DataFrame:
    """Keys stored more than once: copies, distinct runs and exact repeats.

    One shuffle by key serves all the aggregations."""
    all_columns = ["load_id", *KEY, *VALUES, "fetched_at"]
    distinct_rows = quotes.repartition(*KEY).groupBy(*all_columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = distinct_rows.groupBy(*KEY).agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("load_id").alias("loads"))
    return (per_key.where(F.col("copies") > 1)
            .select(*KEY, F.col("copies").cast("bigint").alias("copies"), "loads",
                    (F.col("copies") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats")))


def restated_bars(quotes: DataFrame) -> DataFrame:
    """Bars whose copies carry more than one close or volume: the provider's
    restatements. Only copies with a close take part; adjusted close is not
    compared and a missing volume is ignored. One shuffle by key serves all
    the aggregations."""
    clean = clean_quotes(quotes).where(F.col("close").isNotNull())
    order = F.struct("fetched_at", "load_id")
    per_key = clean.repartition(*KEY).groupBy(*KEY).agg(
        F.countDistinct("close").alias("versions"),
        F.min("volume").alias("_least"), F.max("volume").alias("_most"),
        F.min("close").alias("min_close"), F.max("close").alias("max_close"),
        F.min(order).load_id.alias("first_load"),
        F.max(order).load_id.alias("last_load"))
    return (per_key.where((F.col("versions") > 1) | (F.col("_least") < F.col("_most")))
            .select(*KEY, "versions", "min_close", "max_close", "first_load", "last_load"))


def bar_lineage(quotes: DataFrame, runs: DataFrame) -> DataFrame:
    """For each bar, its first and last fetch and how many runs and watchlists
    carried it.

    One shuffle by key serves all the aggregations: runs are counted within each
    watchlist and then added up. A run listed under several counts in its first."""
    within_run = Window.partitionBy("load_id").orderBy("watchlist")
    lists = runs.select("load_id", "watchlist").distinct().withColumn("_again", F.row_number().over(within_run) > 1)
    carried = deal_out(quotes.select(*KEY, "load_id", "fetched_at").join(lists, "load_id", "left"), KEY)
    per_list = carried.groupBy(*KEY, "watchlist").agg(
        F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"),
        F.countDistinct(F.when(F.col("_again"), None).otherwise(F.col("load_id"))).alias("runs"))
    return per_list.groupBy(*KEY).agg(
        F.min("first_fetched").alias("first_fetched"), F.max("last_fetched").alias("last_fetched"),
        F.sum("runs").alias("runs"), F.count("watchlist").alias("watchlists"))


def hot_symbol_load_share(quotes: DataFrame) -> DataFrame:
    """Stored rows per ticker, their share of all rows, and distinct runs."""
    # A row count reads no column data, only the files' row counts.
    total = quotes.select(F.count(F.lit(1))).scalar()
    per_ticker = quotes.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("load_id").alias("runs"))
    return per_ticker.select("ticker", "rows", (F.col("rows") / total).alias("share"), "runs")
