"""Fetch runs: punctuality, the bars each run loads, and watchlist indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.functions.cleaning import clean_symbol_array
from tickhouse.functions.dates import in_window, period_months
from tickhouse.functions.prices import adjusted_bar_columns
from tickhouse.operators.returns import CLOSE_SERIES_SQL

# A run is due at 09:00 UTC on the day after its as_of; later than this many
# seconds counts as late.
DUE_HOUR_UTC = 9
LATE_AFTER_SECONDS = 3600

RUN_FRESHNESS_SQL = """WITH r AS (
  SELECT watchlist, as_of,
    floor(epoch(started_at) - epoch((as_of + 1)::TIMESTAMP + INTERVAL 9 HOUR))::BIGINT AS delay
  FROM fetch_runs)
SELECT watchlist, count(*) AS runs, count(*) FILTER (WHERE delay > 3600) AS late_runs,
  max(delay) AS max_delay,
  (max(as_of) - min(as_of) + 1 - count(DISTINCT as_of))::BIGINT AS missed_days,
  (count(*) - count(DISTINCT as_of))::BIGINT AS reruns
FROM r GROUP BY watchlist"""

# Rows each run appends, in plain SQL (DuckDB dialect): the run's own rows for
# its cleaned symbols inside (as_of - period, as_of], adjusted.
RUN_BARS_SQL = """
cr AS (SELECT load_id, watchlist, as_of, started_at,
         CASE lower(trim(period)) WHEN '1mo' THEN 1 WHEN '3mo' THEN 3 WHEN '6mo' THEN 6
           WHEN '1y' THEN 12 WHEN '2y' THEN 24 WHEN '5y' THEN 60 WHEN '10y' THEN 120 END AS months,
         list_distinct(list_filter(list_transform(requested, lambda x: upper(trim(x))),
                                   lambda x: x IS NOT NULL AND x <> '')) AS symbols,
         requested
       FROM fetch_runs),
rb AS (SELECT q.*, cr.as_of, cr.started_at FROM quote_loads q JOIN cr USING (load_id)
       WHERE list_contains(cr.symbols, q.ticker)
         AND q.trade_date > CAST(cr.as_of - to_months(cr.months) AS DATE)
         AND q.trade_date <= cr.as_of),
ab AS (SELECT strftime(trade_date, '%Y-%m-%d') AS date, ticker,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS close,
         CASE WHEN isnan(open) THEN NULL ELSE open END
           * (CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END
              / nullif(CASE WHEN isnan(close) THEN NULL ELSE close END, 0)) AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END
           * (CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END
              / nullif(CASE WHEN isnan(close) THEN NULL ELSE close END, 0)) AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END
           * (CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END
              / nullif(CASE WHEN isnan(close) THEN NULL ELSE close END, 0)) AS low,
         CAST(CASE WHEN isnan(volume) THEN NULL ELSE volume END AS BIGINT) AS volume,
         load_id, trade_date, started_at
       FROM rb)"""

RECURRING_QUOTE_LOADS_SQL = (f"WITH {RUN_BARS_SQL} "
                             "SELECT date, ticker, close, open, high, low, volume, load_id FROM ab")

LOAD_ROW_COUNT_SQL = f"""WITH {RUN_BARS_SQL}
SELECT load_id, count(*) AS rows, CAST(count(DISTINCT ticker) AS INTEGER) AS symbols,
  min(trade_date) AS first_date, max(trade_date) AS last_date FROM rb GROUP BY load_id"""

LOAD_OUTCOME_SQL = f"""WITH {RUN_BARS_SQL},
per AS (SELECT load_id, count(*) AS n, list(DISTINCT ticker) AS loaded FROM rb GROUP BY load_id),
landed AS (SELECT DISTINCT load_id FROM quote_loads)
SELECT cr.load_id,
  CASE WHEN landed.load_id IS NULL THEN 'no_data'
       WHEN coalesce(per.n, 0) = 0 THEN 'nothing_to_save' ELSE 'saved' END AS status,
  CAST(coalesce(per.n, 0) AS BIGINT) AS rows,
  CAST(len(cr.symbols) AS INTEGER) AS requested_count,
  CAST(len(list_intersect(cr.symbols, coalesce(per.loaded, []))) AS INTEGER) AS loaded_count,
  list_sort(list_filter(cr.symbols, lambda s: NOT list_contains(coalesce(per.loaded, []), s))) AS absent
FROM cr LEFT JOIN per USING (load_id) LEFT JOIN landed USING (load_id)"""

EMPTY_LOAD_GUARD_SQL = f"""WITH {RUN_BARS_SQL},
per AS (SELECT load_id, count(*) AS n FROM rb GROUP BY load_id),
landed AS (SELECT DISTINCT load_id FROM quote_loads)
SELECT cr.load_id, CASE WHEN landed.load_id IS NULL THEN 'no_data' ELSE 'nothing_to_save' END AS reason
FROM cr LEFT JOIN per USING (load_id) LEFT JOIN landed USING (load_id)
WHERE coalesce(per.n, 0) = 0"""

MERGE_LATEST_BARS_SQL = f"""WITH {RUN_BARS_SQL},
d AS (SELECT DISTINCT date, ticker, close, open, high, low, volume, load_id, started_at FROM ab),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY started_at DESC, load_id DESC,
        close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
        volume DESC NULLS LAST) AS rn FROM d)
SELECT date, ticker, close, open, high, low, volume, load_id FROM r WHERE rn = 1"""

QUOTE_INGEST_SQL = f"""WITH {RUN_BARS_SQL},
pick AS (SELECT arg_max(load_id, (started_at, load_id)) AS load_id FROM fetch_runs
         WHERE load_id IN (SELECT load_id FROM quote_loads))
SELECT date, ticker, close, open, high, low, volume FROM ab WHERE load_id = (SELECT load_id FROM pick)"""

QUOTE_HEAD_SQL = f"""WITH {RUN_BARS_SQL},
pick AS (SELECT arg_max(load_id, (started_at, load_id)) AS load_id FROM fetch_runs
         WHERE load_id IN (SELECT load_id FROM quote_loads)),
o AS (SELECT ab.*, list_position(list_transform(cr.requested, lambda x: upper(trim(x))), ab.ticker) AS p
      FROM ab JOIN cr USING (load_id)
      WHERE ab.load_id = (SELECT load_id FROM pick))
SELECT CAST(row_number() OVER (ORDER BY p, date, close NULLS FIRST, open NULLS FIRST,
         high NULLS FIRST, low NULLS FIRST, volume NULLS FIRST) AS INTEGER) AS pos,
  date, ticker, close, open, high, low, volume
FROM o ORDER BY p, date, close NULLS FIRST, open NULLS FIRST, high NULLS FIRST,
  low NULLS FIRST, volume NULLS FIRST LIMIT 5"""

WATCHLIST_INDEX_SQL = """WITH {series},
rng AS (SELECT watchlist, min(as_of) AS lo, max(as_of) AS hi FROM fetch_runs GROUP BY watchlist),
mem AS (SELECT DISTINCT watchlist, upper(trim(x)) AS ticker FROM fetch_runs, unnest(requested) AS u(x)),
d AS (SELECT mem.watchlist, r.trade_date, count(*) AS members, avg(r.ret) AS mean_ret
      FROM mem JOIN rng USING (watchlist)
      JOIN r ON r.ticker = mem.ticker AND r.trade_date BETWEEN rng.lo AND rng.hi
      WHERE r.ret IS NOT NULL AND mem.ticker IS NOT NULL AND mem.ticker <> ''
      GROUP BY mem.watchlist, r.trade_date)
SELECT watchlist, trade_date, CAST(members AS INTEGER) AS members, mean_ret,
  product(1 + mean_ret) OVER (PARTITION BY watchlist ORDER BY trade_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level
FROM d""".format(series=CLOSE_SERIES_SQL)


def run_freshness(runs: DataFrame) -> DataFrame:
    """Per watchlist: runs, late runs, the worst delay in seconds, calendar
    days without a run between its first and last as_of, and re-runs."""
    due = (F.unix_date("as_of") + 1) * 86400 + DUE_HOUR_UTC * 3600
    delay = (F.floor(F.unix_micros("started_at") / 1_000_000) - due).cast("bigint")
    per = runs.select("watchlist", "as_of", delay.alias("delay"))
    return per.groupBy("watchlist").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("delay") > LATE_AFTER_SECONDS, 1)).alias("late_runs"),
        F.max("delay").alias("max_delay"),
        (F.datediff(F.max("as_of"), F.min("as_of")) + 1 - F.countDistinct("as_of"))
        .cast("bigint").alias("missed_days"),
        (F.count(F.lit(1)) - F.countDistinct("as_of")).cast("bigint").alias("reruns"))


def planned_runs(runs: DataFrame) -> DataFrame:
    """Runs with their canonical symbol list and trailing window in months."""
    return runs.select("load_id", "watchlist", "as_of", "started_at",
                       clean_symbol_array("requested").alias("symbols"),
                       period_months("period").alias("months"))


def run_bars(quotes: DataFrame, runs: DataFrame) -> DataFrame:
    """The landed rows each run loads: its own rows, for its requested
    symbols, inside its trailing window; exact repeats stay.

    The per-run symbol list travels with the join, so a symbol that was never
    landed simply matches nothing."""
    plan = planned_runs(runs).select("load_id", "symbols", "as_of", "months", "started_at")
    joined = quotes.join(plan, "load_id")
    return joined.where(F.array_contains("symbols", F.col("ticker"))
                        & in_window(F.col("trade_date"), F.col("as_of"), F.col("months")))


def adjusted_run_bars(quotes: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows each run appends in the daily-prices layout, tagged with load_id."""
    return run_bars(quotes, runs).select(*adjusted_bar_columns(), "load_id")


def load_outcomes(quotes: DataFrame, runs: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Per run: saved, no_data (nothing landed for the run) or nothing_to_save
    (rows landed, none qualify), with rows appended, requested and loaded
    symbol counts and the requested symbols left absent.

    ``loaded`` may be the appended dataset itself (load_id, ticker), so the
    outcome is read from what was written rather than recomputed."""
    if loaded is None:
        loaded = run_bars(quotes, runs).select("load_id", "ticker")
    per_run = loaded.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows"), F.collect_set("ticker").alias("loaded"))
    landed = quotes.select("load_id").distinct().withColumn("has_rows", F.lit(True))
    plan = planned_runs(runs).select("load_id", "symbols")
    out = plan.join(per_run, "load_id", "left").join(landed, "load_id", "left")
    loaded_arr = F.coalesce("loaded", F.array().cast("array<string>"))
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    status = (F.when(F.col("has_rows").isNull(), "no_data")
              .when(rows == 0, "nothing_to_save").otherwise("saved"))
    return out.select(
        "load_id", status.alias("status"), rows.alias("rows"),
        F.size("symbols").cast("int").alias("requested_count"),
        F.size(F.array_intersect("symbols", loaded_arr)).cast("int").alias("loaded_count"),
        F.array_sort(F.array_except("symbols", loaded_arr)).alias("absent"))


def empty_loads(quotes: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs whose ingest would write nothing, with the reason: no_data when
    nothing was landed for the run, nothing_to_save when rows were landed
    but none is for a requested symbol inside the window."""
    per_run = run_bars(quotes, runs).select("load_id").distinct().withColumn("_writes", F.lit(True))
    landed = quotes.select("load_id").distinct().withColumn("_landed", F.lit(True))
    out = (runs.select("load_id").join(per_run, "load_id", "left").join(landed, "load_id", "left")
           .where(F.col("_writes").isNull()))
    return out.select("load_id", F.when(F.col("_landed").isNull(), "no_data")
                      .otherwise("nothing_to_save").alias("reason"))


def watchlist_index(returns: DataFrame, runs: DataFrame, salt_rows: int = 64) -> DataFrame:
    """Daily equal-weight index per watchlist over the days it was fetched.

    Members are all symbols its runs asked for. A symbol in many watchlists
    (the hot one is in all of them) would put every watchlist's copy of its
    returns in one task, so the member side is spread over salts in
    proportion to how many watchlists hold a symbol and the returns side is
    replicated to the same salts."""
    plan = planned_runs(runs)
    ranges = plan.groupBy("watchlist").agg(F.min("as_of").alias("first_day"),
                                           F.max("as_of").alias("last_day"))
    members = (plan.select("watchlist", F.explode("symbols").alias("ticker")).distinct()
               .join(ranges, "watchlist"))
    fan = members.groupBy("ticker").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(salt_rows)).cast("int").alias("_salts"))
    members = (members.join(fan, "ticker")
               .withColumn("_salt", F.pmod(F.xxhash64("watchlist"), F.col("_salts")).cast("int"))
               .drop("_salts"))
    rets = (returns.where(F.col("ret").isNotNull()).select("ticker", "trade_date", "ret")
            .join(fan, "ticker")
            .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
            .drop("_salts"))
    joined = members.join(rets, ["ticker", "_salt"]).where(
        F.col("trade_date").between(F.col("first_day"), F.col("last_day")))
    daily = joined.groupBy("watchlist", "trade_date").agg(
        F.count(F.lit(1)).cast("int").alias("members"), F.avg("ret").alias("mean_ret"))
    running = (Window.partitionBy("watchlist").orderBy("trade_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("level", F.product(1 + F.col("mean_ret")).over(running))
