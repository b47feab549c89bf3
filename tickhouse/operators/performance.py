"""Performance over trailing periods, market breadth and a momentum portfolio,
all from the readjusted history (``returns.readjust``)."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.operators.returns import CLOSE_SERIES_SQL, READJUSTED_HISTORY_SQL, by_ticker
from tickhouse.session import materialize

PERIODS = ("1mo", "2mo", "3mo", "6mo", "ytd", "1y", "2y", "5y", "max")

# Two prices this close, relative to each other, are equal: readjusted closes
# that agree in exact arithmetic can differ in their last digits.
PRICE_STEP = 1e-9

TRAILING_PERFORMANCE_SQL = f"""WITH hist AS ({READJUSTED_HISTORY_SQL}),
a AS (SELECT max(trade_date) AS d FROM hist),
p AS (SELECT '1mo' AS period, CAST(d - INTERVAL 1 MONTH AS DATE) AS start FROM a
  UNION ALL SELECT '2mo', CAST(d - INTERVAL 2 MONTH AS DATE) FROM a
  UNION ALL SELECT '3mo', CAST(d - INTERVAL 3 MONTH AS DATE) FROM a
  UNION ALL SELECT '6mo', CAST(d - INTERVAL 6 MONTH AS DATE) FROM a
  UNION ALL SELECT 'ytd', CAST(date_trunc('year', d) - INTERVAL 1 DAY AS DATE) FROM a
  UNION ALL SELECT '1y', CAST(d - INTERVAL 1 YEAR AS DATE) FROM a
  UNION ALL SELECT '2y', CAST(d - INTERVAL 2 YEAR AS DATE) FROM a
  UNION ALL SELECT '5y', CAST(d - INTERVAL 5 YEAR AS DATE) FROM a
  UNION ALL SELECT 'max', NULL FROM a),
e AS (SELECT ticker, period, max(trade_date) AS to_day, arg_max(adj_close, trade_date) AS t,
    CASE WHEN period = 'max' THEN min(trade_date) ELSE max(trade_date) FILTER (WHERE trade_date <= start) END AS from_day,
    CASE WHEN period = 'max' THEN arg_min(adj_close, trade_date)
      ELSE arg_max(adj_close, trade_date) FILTER (WHERE trade_date <= start) END AS f
  FROM hist, p GROUP BY ticker, period)
SELECT ticker, period, from_day, to_day, CASE WHEN from_day < to_day AND f <> 0 THEN t / f - 1 END AS total_return FROM e"""

MARKET_BREADTH_SQL = f"""WITH hist AS ({READJUSTED_HISTORY_SQL}), rets AS (WITH {CLOSE_SERIES_SQL} SELECT ticker, trade_date, ret FROM r),
x AS (SELECT ticker, trade_date, ret, adj_close, min(trade_date) OVER (PARTITION BY ticker) AS first_day,
    max(adj_close) OVER year AS high, min(adj_close) OVER year AS low
  FROM hist JOIN rets USING (ticker, trade_date)
  WINDOW year AS (PARTITION BY ticker ORDER BY trade_date RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT trade_date, count(*) FILTER (WHERE ret > 1e-9) AS advancers, count(*) FILTER (WHERE ret < -1e-9) AS decliners,
  count(*) FILTER (WHERE ret BETWEEN -1e-9 AND 1e-9) AS unchanged,
  count(*) FILTER (WHERE first_day <= trade_date - 365 AND adj_close > high * (1 + 1e-9)) AS new_highs,
  count(*) FILTER (WHERE first_day <= trade_date - 365 AND adj_close < low * (1 - 1e-9)) AS new_lows
FROM x GROUP BY trade_date"""

MOMENTUM_PORTFOLIO_SQL = f"""WITH hist AS ({READJUSTED_HISTORY_SQL}),
m AS (SELECT ticker, date_trunc('month', trade_date)::DATE AS month, arg_max(adj_close, trade_date) AS c FROM hist GROUP BY ALL),
s AS (SELECT a.ticker, a.month, a.c, b.c / y.c - 1 AS signal, n.c AS next_close FROM m a
  JOIN m b ON b.ticker = a.ticker AND b.month = a.month - INTERVAL 1 MONTH AND b.c > 0
  JOIN m y ON y.ticker = a.ticker AND y.month = a.month - INTERVAL 12 MONTH AND y.c > 0
  LEFT JOIN m n ON n.ticker = a.ticker AND n.month = a.month + INTERVAL 1 MONTH
  WHERE a.c > 0 AND a.month < (SELECT max(month) FROM m)),
k AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY signal DESC, ticker) AS place,
    count(*) OVER (PARTITION BY month) AS candidates FROM s),
g AS (SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, CAST(any_value(candidates) AS INTEGER) AS candidates,
    CAST(count(*) AS INTEGER) AS holdings, avg(coalesce(next_close / c - 1, 0)) AS month_return
  FROM k WHERE place <= ceil(candidates / 10) GROUP BY k.month)
SELECT *, product(1 + month_return) OVER (ORDER BY month) AS equity FROM g"""


def period_start(code: str, as_of: Column) -> Column | None:
    """The day before a trailing period ending at ``as_of`` (none for max): 2mo,
    5y and the like, clamped to the month's end, or ytd."""
    if code == "max":
        return None
    if code == "ytd":
        return F.date_sub(F.trunc(as_of, "year"), 1)
    number, unit = re.fullmatch(r"(\d+)(mo|y)", code, re.ASCII).groups()
    # No series reaches back 2,000 years; more months would leave the calendar.
    return F.add_months(as_of, -min(int(number) * (12 if unit == "y" else 1), 24_000))


def read_periods(codes: Sequence[str]) -> list[str]:
    """Period codes in lower case, each once; an unreadable one is an error."""
    read = list(dict.fromkeys(str(code).strip().lower() for code in codes))
    for code in read:
        if not re.fullmatch(r"0*[1-9]\d*(mo|y)|ytd|max", code, re.ASCII):
            raise ValueError(f"unreadable period {code!r}")
    return read


def trailing_performance(history: DataFrame, periods: Sequence[str] = PERIODS, as_of=None) -> DataFrame:
    """Each ticker's total return over trailing periods that end at ``as_of`` (by
    default the last day of the history).

    A period runs from the ticker's last series day up to its start to the last
    one up to its end. The return is null where one of them is missing or both
    are the same. All periods are looked up in one pass per ticker."""
    codes = read_periods(periods)
    if as_of is None:
        history = materialize(history.select("ticker", "trade_date", "adj_close"), "price-history")
        as_of = history.agg(F.max("trade_date")).first()[0]
    end, day = F.lit(as_of).cast("date"), F.struct("trade_date", "adj_close")
    starts = [period_start(code, end) for code in codes]
    per = history.groupBy("ticker").agg(
        F.max(F.when(F.col("trade_date") <= end, day)).alias("_to"),
        F.array(*(F.struct(F.lit(code).alias("period"), (F.min(day) if start is None else F.max(
            F.when(F.col("trade_date") <= start, day))).alias("from")) for code, start in zip(codes, starts))).alias("_periods"))
    total = F.when(F.col("from.trade_date") < F.col("_to.trade_date"),
                   F.try_divide("_to.adj_close", "from.adj_close") - 1)
    return per.select("ticker", "_to", F.inline("_periods")).select(
        "ticker", "period", F.col("from.trade_date").alias("from_day"), F.col("_to.trade_date").alias("to_day"),
        total.alias("total_return"))


def market_breadth(history: DataFrame, days: int = 365) -> DataFrame:
    """Per trading day, how many tickers rose, fell or stayed, and how many
    closed above or below all their closes of the ``days`` calendar days before.

    Highs and lows count only for tickers whose history reaches back that far."""
    year = Window.partitionBy("ticker").orderBy(F.unix_date("trade_date")).rangeBetween(-days, -1)
    seasoned = F.min("trade_date").over(Window.partitionBy("ticker")) <= F.date_sub("trade_date", days)
    seen = history.select(
        "trade_date", "ret",
        (seasoned & (F.col("adj_close") > F.max("adj_close").over(year) * (1 + PRICE_STEP))).alias("high"),
        (seasoned & (F.col("adj_close") < F.min("adj_close").over(year) * (1 - PRICE_STEP))).alias("low"))
    return seen.groupBy("trade_date").agg(
        F.count_if(F.col("ret") > PRICE_STEP).alias("advancers"), F.count_if(F.col("ret") < -PRICE_STEP).alias("decliners"),
        F.count_if(F.abs("ret") <= PRICE_STEP).alias("unchanged"),
        F.count_if("high").alias("new_highs"), F.count_if("low").alias("new_lows"))


def momentum_portfolio(history: DataFrame, share: int = 10) -> DataFrame:
    """A portfolio that holds, each month, the first 1/``share`` of all tickers by
    their return from twelve months to one month before, in equal weights.

    Months are numbered, so that closes one month ahead or twelve back come from
    the ticker's own window even where months are missing. A holding without a
    close in its month returns nothing."""
    number = F.year("trade_date") * 12 + F.month("trade_date") - 1
    closes = materialize(history.groupBy("ticker", number.alias("m")).agg(
        F.max_by("adj_close", "trade_date").alias("close")), "month-closes")
    last = closes.agg(F.max("m")).first()[0]

    def months_from(offset: int) -> Column:
        return F.first("close").over(Window.partitionBy("ticker").orderBy("m").rangeBetween(offset, offset))
    ranked = (closes.withColumns({"_next": months_from(1), "_last": months_from(-1), "_year": months_from(-12)})
              .where((F.col("close") > 0) & (F.col("_last") > 0) & (F.col("_year") > 0) & (F.col("m") < F.lit(last)))
              .withColumn("_signal", F.col("_last") / F.col("_year") - 1)
              .withColumn("_place", F.row_number().over(Window.partitionBy("m").orderBy(F.desc("_signal"), "ticker")))
              .withColumn("candidates", F.count("*").over(Window.partitionBy("m")).cast("int")))
    months = ranked.where(F.col("_place") <= F.ceil(F.col("candidates") / share)).groupBy("m").agg(
        F.first("candidates").alias("candidates"), F.count("*").cast("int").alias("holdings"),
        F.avg(F.coalesce(F.col("_next") / F.col("close") - 1, F.lit(0.0))).alias("month_return"))
    # One row per month of the calendar is left here.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    month = F.make_date(F.floor((F.col("m") + 1) / 12).cast("int"), F.pmod(F.col("m") + 1, F.lit(12)) + 1, F.lit(1))
    return months.select(month.alias("month"), "candidates", "holdings", "month_return").withColumn(
        "equity", F.product(1 + F.col("month_return")).over(so_far))
