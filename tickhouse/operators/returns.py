"""Total returns and consistently re-adjusted price history.

The close series holds one row per ticker and trading day, so every window
below is partitioned by ticker over at most one row per calendar day: the
hot symbol's many landed copies are already folded away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.functions.cleaning import strip_space
from tickhouse.operators.copies import close_series
from tickhouse.session import deal_out, materialize
from tickhouse.sources.landed import clean_quotes


# The close series and returns in plain SQL (DuckDB dialect): newest copy with
# a close per key, actions mapped to the interval (previous day, day].
CLOSE_SERIES_SQL = """
c AS (SELECT ticker, trade_date, load_id, fetched_at,
        CASE WHEN isnan(close) THEN NULL ELSE close END AS close FROM quote_loads),
s AS (SELECT ticker, trade_date, arg_max(close, (fetched_at, load_id, close)) AS close
      FROM c WHERE close IS NOT NULL GROUP BY ticker, trade_date),
sp AS (SELECT *, lag(trade_date) OVER w AS prev_day, lag(close) OVER w AS prev_close
       FROM s WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
ac AS (SELECT ticker, ex_date, lower(trim(action)) AS kind, value
       FROM (SELECT DISTINCT * FROM corporate_actions)
       WHERE lower(trim(action)) IN ('split', 'dividend')),
adj AS (SELECT sp.ticker, sp.trade_date,
          product(ac.value) FILTER (WHERE ac.kind = 'split') AS splits,
          sum(ac.value) FILTER (WHERE ac.kind = 'dividend') AS divs
        FROM sp JOIN ac ON ac.ticker = sp.ticker AND ac.ex_date > sp.prev_day
          AND ac.ex_date <= sp.trade_date GROUP BY sp.ticker, sp.trade_date),
r AS (SELECT sp.ticker, sp.trade_date, sp.close, sp.prev_close,
        CASE WHEN sp.prev_close - coalesce(adj.divs, 0) > 0
          THEN sp.close * coalesce(adj.splits, 1) / (sp.prev_close - coalesce(adj.divs, 0)) - 1
        END AS ret
      FROM sp LEFT JOIN adj USING (ticker, trade_date))"""

DAILY_RETURNS_SQL = f"WITH {CLOSE_SERIES_SQL} SELECT ticker, trade_date, close, ret FROM r"

READJUSTED_HISTORY_SQL = f"""WITH {CLOSE_SERIES_SQL},
st AS (SELECT *, CASE WHEN ret IS NOT NULL THEN 1 / (1 + ret) ELSE prev_close / close END AS step
       FROM r),
h AS (SELECT ticker, trade_date, close,
        first(close) OVER (PARTITION BY ticker ORDER BY trade_date DESC) *
        coalesce(product(step) OVER (PARTITION BY ticker ORDER BY trade_date DESC
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS adj_close
      FROM st)
SELECT ticker, trade_date, close, adj_close, adj_close / close AS factor FROM h"""

ADJUSTMENT_AUDIT_SQL = f"""WITH {CLOSE_SERIES_SQL},
f AS (SELECT ac.ticker, ac.ex_date,
        CASE WHEN ac.kind = 'split' THEN 1 / ac.value
             ELSE 1 - ac.value / (SELECT arg_max(close, trade_date) FROM s
                                  WHERE s.ticker = ac.ticker AND s.trade_date < ac.ex_date) END AS k
      FROM ac),
b AS (SELECT DISTINCT q.load_id, q.ticker, q.trade_date, fr.as_of,
        (q.fetched_at, q.close, q.adj_close) AS copy, q.adj_close / q.close AS stored
      FROM quote_loads q JOIN fetch_runs fr USING (load_id)
      WHERE q.close IS NOT NULL AND NOT isnan(q.close)
        AND q.adj_close IS NOT NULL AND NOT isnan(q.adj_close)),
e AS (SELECT b.load_id, b.ticker, b.trade_date, b.copy, b.stored,
        coalesce(product(f.k), 1) AS expected
      FROM b LEFT JOIN f ON f.ticker = b.ticker AND f.ex_date > b.trade_date AND f.ex_date <= b.as_of
      GROUP BY b.load_id, b.ticker, b.trade_date, b.copy, b.stored)
SELECT load_id, ticker, trade_date, arg_max(stored, copy) AS stored, arg_max(expected, copy) AS expected
FROM e WHERE abs(stored / expected - 1) > 0.001 GROUP BY ALL"""


def by_ticker():
    """Window over one ticker's series days, oldest first."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def by_ticker_desc():
    """Window over one ticker's series days, newest first."""
    return Window.partitionBy("ticker").orderBy(F.col("trade_date").desc())


def clean_actions(actions: DataFrame) -> DataFrame:
    """Corporate actions with exact repeated rows once and the action kind
    normalised (trimmed, lower case); only splits and dividends are kept."""
    kind = F.lower(strip_space("action"))
    return (actions.distinct()
            .select("ticker", "ex_date", kind.alias("kind"), "value", "announced_at")
            .where(F.col("kind").isin("split", "dividend")))


def locate_in_series(series: DataFrame, events: DataFrame, day: str) -> DataFrame:
    """For each event row, the ticker's series days around its ``day``:
    ``_next_day``/``_next_close`` is the first series day on or after it and
    ``_prev_day``/``_prev_close`` the last series day strictly before it.

    Series days and events are sorted together per ticker (an event ahead of
    a series day on the same day) and running ``last`` values in both
    directions find the neighbours in one pass each; no range join is needed
    and a partition holds one ticker's days plus its events."""
    marks = series.select("ticker", F.col("trade_date").alias("_d"), F.lit(1).alias("_k"),
                          F.col("trade_date").alias("_sday"), F.col("close").alias("_sclose"))
    rest = [c for c in events.columns if c not in ("ticker", day)]
    ev = events.select("ticker", F.col(day).alias("_d"), F.lit(0).alias("_k"),
                       F.lit(None).cast("date").alias("_sday"),
                       F.lit(None).cast("double").alias("_sclose"), *rest)
    both = marks.unionByName(ev, allowMissingColumns=True)
    upto = Window.unboundedPreceding, Window.currentRow
    fwd = Window.partitionBy("ticker").orderBy(F.col("_d"), F.col("_k")).rowsBetween(*upto)
    back = (Window.partitionBy("ticker").orderBy(F.col("_d").desc(), F.col("_k").desc())
            .rowsBetween(*upto))
    prev_day = F.last("_sday", ignorenulls=True).over(fwd)
    prev_close = F.last("_sclose", ignorenulls=True).over(fwd)
    next_day = F.last("_sday", ignorenulls=True).over(back)
    next_close = F.last("_sclose", ignorenulls=True).over(back)
    located = both.select("*", prev_day.alias("_prev_day"), prev_close.alias("_prev_close"),
                          next_day.alias("_next_day"), next_close.alias("_next_close"))
    return (located.where(F.col("_k") == 0).withColumnRenamed("_d", day)
            .drop("_k", "_sday", "_sclose"))


def returns_frame(quotes: DataFrame, actions: DataFrame) -> DataFrame:
    """Series days with their total return and the chosen copy's bar fields.

    For series day t with previous day p: s = product of split ratios and
    d = sum of cash dividends with ex_date in (p, t];
    ret = close_t * s / (close_p - d) - 1, null when the denominator is not
    positive; the first day has no return.

    Series days and actions are sorted together once per ticker (an action
    ahead of a series day on the same date). Running products of split
    ratios and running sums of dividends at each series day, differenced
    against the previous series day, give s and d without joining actions
    back to intervals."""
    series = close_series(quotes)
    acts = clean_actions(actions)
    bar = ["close", "open", "high", "low", "volume"]
    days = series.select("ticker", F.col("trade_date").alias("_d"), F.lit(1).alias("_k"), *bar,
                         F.lit(None).cast("double").alias("_split"),
                         F.lit(None).cast("double").alias("_div"))
    events = acts.select("ticker", F.col("ex_date").alias("_d"), F.lit(0).alias("_k"),
                         *[F.lit(None).cast(series.schema[c].dataType).alias(c) for c in bar],
                         F.when(F.col("kind") == "split", F.col("value")).alias("_split"),
                         F.when(F.col("kind") == "dividend", F.col("value")).alias("_div"))
    upto = (Window.partitionBy("ticker").orderBy("_d", "_k")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = days.unionByName(events).select(
        "ticker", "_d", "_k", *bar,
        F.coalesce(F.product("_split").over(upto), F.lit(1.0)).alias("_splits"),
        F.coalesce(F.sum("_div").over(upto), F.lit(0.0)).alias("_divs"))
    on_days = running.where(F.col("_k") == 1).withColumnRenamed("_d", "trade_date")
    w = by_ticker()
    prev_close = F.lag("close").over(w)
    s = F.try_divide(F.col("_splits"), F.lag("_splits").over(w))
    d = F.col("_divs") - F.lag("_divs").over(w)
    den = prev_close - d
    ret = F.when(den > 0, F.col("close") * s / den - 1)
    return on_days.select("ticker", "trade_date", "close", ret.alias("ret"),
                          prev_close.alias("prev_close"), "open", "high", "low", "volume")


def daily_returns(quotes: DataFrame, actions: DataFrame) -> DataFrame:
    """Each ticker's daily total return from the newest landed closes,
    corrected for splits and dividends."""
    return returns_frame(quotes, actions).select("ticker", "trade_date", "close", "ret")


def readjust(returns: DataFrame) -> DataFrame:
    """Adjusted closes rebuilt backwards from the last series day.

    adj_close on the last day equals close; going back,
    adj_p = adj_t / (1 + ret_t), or close_p * adj_t / close_t where ret_t is
    missing. Computed as a running product over days newest-first."""
    step = F.when(F.col("ret").isNotNull(), F.try_divide(F.lit(1.0), 1 + F.col("ret"))) \
        .otherwise(F.try_divide(F.col("prev_close"), F.col("close")))
    later = by_ticker_desc().rowsBetween(Window.unboundedPreceding, -1)
    last_close = F.first("close").over(by_ticker_desc().rowsBetween(Window.unboundedPreceding,
                                                                  Window.currentRow))
    with_step = returns.withColumn("_step", step)
    adj = last_close * F.coalesce(F.product("_step").over(later), F.lit(1.0))
    out = with_step.withColumn("adj_close", adj)
    return out.withColumn("factor", F.try_divide(F.col("adj_close"), F.col("close"))).drop("_step")


def readjusted_history(quotes: DataFrame, actions: DataFrame) -> DataFrame:
    """Each ticker's adjusted close history, consistent with its returns as of
    its last series day."""
    return readjust(returns_frame(quotes, actions)).select(
        "ticker", "trade_date", "close", "adj_close", "factor")


def split_consistency(quotes: DataFrame, actions: DataFrame) -> DataFrame:
    """Each split against the raw closes around its ex_date: the close of the
    last series day before it over the close of the first on or after it."""
    series = close_series(quotes)
    splits = clean_actions(actions).where(F.col("kind") == "split").select(
        "ticker", "ex_date", "value").distinct()
    located = locate_in_series(series, splits, "ex_date")
    return located.select("ticker", "ex_date", F.col("value").alias("ratio"),
                          F.try_divide(F.col("_prev_close"), F.col("_next_close")).alias("implied_ratio"))


def adjustment_audit(quotes: DataFrame, runs: DataFrame, actions: DataFrame,
                     tolerance: float = 0.001) -> DataFrame:
    """Landed bars whose provider adjustment (adj_close / close) differs by
    more than ``tolerance`` from the one the known actions imply as of the
    run's as_of date.

    The implied factor is the product, over actions with
    trade_date < ex_date <= as_of, of 1/ratio for a split and 1 - cash / P for
    a dividend (P the series close before the ex_date). With F(x) the running
    product of action factors up to day x, it equals F(as_of) / F(trade_date);
    F is evaluated per (ticker, day) once and joined back, so the landed rows
    are never joined to actions by ticker alone."""
    series = close_series(quotes)
    acts = clean_actions(actions)
    located = locate_in_series(series, acts, "ex_date")
    factor = F.when(F.col("kind") == "split", F.try_divide(F.lit(1.0), F.col("value"))) \
        .otherwise(1 - F.try_divide(F.col("value"), F.col("_prev_close")))
    act_factors = located.select("ticker", F.col("ex_date").alias("_d"), F.lit(0).alias("_k"),
                                 factor.alias("_f"))
    as_of = runs.select("load_id", "as_of")
    bars = (clean_quotes(quotes)
            .where(F.col("close").isNotNull() & F.col("adj_close").isNotNull())
            .join(as_of, "load_id")
            .select("load_id", "ticker", "trade_date", "as_of", F.struct("fetched_at", "close", "adj_close").alias("_copy"),
                    F.try_divide("adj_close", "close").alias("stored")))
    # Days at which F is needed, from two cheap column-pruned scans.
    trade_days = quotes.select("ticker", F.col("trade_date").alias("_d"))
    as_of_days = (quotes.select("ticker", "load_id").distinct().join(as_of, "load_id")
                  .select("ticker", F.col("as_of").alias("_d")))
    points = (deal_out(trade_days.unionByName(as_of_days), ["ticker", "_d"]).distinct()
              .select("ticker", "_d", F.lit(1).alias("_k"), F.lit(None).cast("double").alias("_f")))
    running = (Window.partitionBy("ticker").orderBy("_d", "_k")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = (points.unionByName(act_factors)
           .select("ticker", "_d", "_k", F.coalesce(F.product("_f").over(running), F.lit(1.0)).alias("_F"))
           .where(F.col("_k") == 1).select("ticker", "_d", "_F"))
    # One row per ticker and day, looked up twice: written once.
    cum = materialize(cum, "adjustment-factors")
    at_day = cum.select("ticker", F.col("_d").alias("trade_date"), F.col("_F").alias("_f_day"))
    at_asof = cum.select("ticker", F.col("_d").alias("as_of"), F.col("_F").alias("_f_asof"))
    on_day = deal_out(bars, ["ticker", "trade_date"]).join(at_day, ["ticker", "trade_date"])
    audited = (deal_out(on_day, ["ticker", "as_of"]).join(at_asof, ["ticker", "as_of"])
               .withColumn("expected", F.when(F.col("trade_date") < F.col("as_of"),
                                              F.try_divide(F.col("_f_asof"), F.col("_f_day")))
                           .otherwise(F.lit(1.0))))
    off = F.abs(F.try_divide(F.col("stored"), F.col("expected")) - 1) > tolerance
    # Every landed copy is tested; of those that differ, the newest is reported.
    return (audited.where(off).groupBy("load_id", "ticker", "trade_date")
            .agg(F.max_by(F.struct("stored", "expected"), "_copy").alias("_newest"))
            .select("load_id", "ticker", "trade_date", "_newest.stored", "_newest.expected"))
