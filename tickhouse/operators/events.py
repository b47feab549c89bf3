"""How prices move around splits and dividends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.operators.returns import CLOSE_SERIES_SQL, by_ticker, clean_actions
from tickhouse.session import materialize

# In plain SQL (DuckDB dialect).
EVENT_STUDY_SQL = f"""WITH {CLOSE_SERIES_SQL},
cal AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS n FROM (SELECT DISTINCT trade_date FROM r)),
x AS (SELECT r.ticker, cal.n, r.ret, lag(cal.n) OVER (PARTITION BY r.ticker ORDER BY cal.n) AS before FROM r JOIN cal USING (trade_date)),
a AS (SELECT ticker, n, ret - avg(ret) OVER (PARTITION BY n) AS abnormal FROM x WHERE ret IS NOT NULL AND before = n - 1),
e AS (SELECT ac.kind, ac.ticker, (SELECT min(n) FROM cal WHERE cal.trade_date >= ac.ex_date) AS n FROM ac
  WHERE ac.ex_date >= (SELECT min(trade_date) FROM cal) AND ac.ex_date <= (SELECT max(trade_date) FROM cal)),
g AS (SELECT e.kind AS action, CAST(a.n - e.n AS INTEGER) AS day_offset, count(*) AS events, avg(a.abnormal) AS mean_abnormal,
    stddev_samp(a.abnormal) / sqrt(count(*)) AS std_error
  FROM e JOIN a ON a.ticker = e.ticker AND a.n BETWEEN e.n - 10 AND e.n + 10 GROUP BY ALL)
SELECT *, sum(mean_abnormal) OVER (PARTITION BY action ORDER BY day_offset) AS cumulative FROM g"""


def numbered_days(days: DataFrame) -> DataFrame:
    """``(trade_date, n, since)``: trading days in order, and the first calendar
    day that is later than the trading day before."""
    # One row per trading day: bounded by the calendar, not by the data.
    order = Window.orderBy("trade_date")
    return days.select("trade_date").distinct().select(
        "trade_date", F.row_number().over(order).alias("n"),
        F.coalesce(F.date_add(F.lag("trade_date").over(order), 1), F.col("trade_date")).alias("since"))


def abnormal_returns(returns: DataFrame, calendar: DataFrame) -> DataFrame:
    """``(ticker, n, abnormal)``: returns over exactly one trading day, minus the
    mean of all such returns on that day."""
    days = returns.join(calendar.select("trade_date", "n"), "trade_date")
    daily = days.withColumn("_before", F.lag("n").over(by_ticker())).where(
        F.col("ret").isNotNull() & (F.col("_before") == F.col("n") - 1)).select("ticker", "n", "ret")
    daily = materialize(daily, "one-day-returns")
    market = daily.groupBy("n").agg(F.avg("ret").alias("_market"))
    return daily.join(market, "n").select("ticker", "n", (F.col("ret") - F.col("_market")).alias("abnormal"))


def event_study(returns: DataFrame, actions: DataFrame, days: int = 10) -> DataFrame:
    """Mean abnormal return per kind of action and trading day around it.

    Day 0 is the first trading day on or after the ex-date. Actions outside the
    trading days of ``returns`` are left out. The standard error is null for a
    single event."""
    returns = materialize(returns.select("ticker", "trade_date", "ret"), "returns")
    calendar = materialize(numbered_days(returns), "trading-days")
    first = calendar.select(F.explode(F.sequence("since", "trade_date")).alias("ex_date"), F.col("n").alias("_zero"))
    offset = F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("day_offset")
    around = clean_actions(actions).join(first, "ex_date").select(F.col("kind").alias("action"), "ticker", "_zero", offset)
    found = around.withColumn("n", F.col("_zero") + F.col("day_offset")).join(abnormal_returns(returns, calendar), ["ticker", "n"])
    per = found.groupBy("action", "day_offset").agg(
        F.count("*").alias("events"), F.avg("abnormal").alias("mean_abnormal"),
        (F.stddev_samp("abnormal") / F.sqrt(F.count("*"))).alias("std_error"))
    return per.withColumn("cumulative", F.sum("mean_abnormal").over(Window.partitionBy("action").orderBy("day_offset")))
