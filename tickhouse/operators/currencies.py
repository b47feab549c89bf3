"""Traded values in one currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.functions.cleaning import nan_to_null
from tickhouse.operators.copies import close_series

DOLLAR_VALUES_SQL = """WITH q AS (SELECT ticker, trade_date, fetched_at, load_id, open, high, low, close,
    CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM quote_loads WHERE close IS NOT NULL AND NOT isnan(close)),
b AS (SELECT * FROM q QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, load_id DESC,
    close DESC, CASE WHEN isnan(open) THEN NULL ELSE open END DESC NULLS LAST,
    CASE WHEN isnan(high) THEN NULL ELSE high END DESC NULLS LAST,
    CASE WHEN isnan(low) THEN NULL ELSE low END DESC NULLS LAST, volume DESC NULLS LAST) = 1),
r AS (SELECT DISTINCT currency, rate_date, usd_rate FROM fx_rates WHERE NOT isnan(usd_rate)),
v AS (SELECT b.ticker, b.trade_date, l.currency, b.close * b.volume AS value FROM b LEFT JOIN listings l USING (ticker)
  WHERE b.volume >= 0),
x AS (SELECT v.*, CASE WHEN v.currency = 'USD' THEN 1.0 ELSE r.usd_rate END AS usd_rate
  FROM v ASOF LEFT JOIN r ON v.currency = r.currency AND v.trade_date >= r.rate_date)
SELECT ticker, trade_date, currency, value, usd_rate, value * usd_rate AS value_usd FROM x"""


def daily_rates(rates: DataFrame, last_day) -> DataFrame:
    """``(currency, day, usd_rate)`` for every calendar day from a currency's
    first rate to ``last_day``; a day without a rate has the last one before."""
    known = rates.select("currency", "rate_date", nan_to_null("usd_rate").alias("usd_rate")).where("usd_rate is not null")
    known = known.groupBy("currency", "rate_date").agg(F.max("usd_rate").alias("usd_rate"))
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    until = F.coalesce(F.date_sub(following, 1), F.greatest(F.lit(last_day).cast("date"), "rate_date"))
    return known.withColumn("_until", until).select(
        "currency", F.explode(F.sequence("rate_date", "_until")).alias("day"), "usd_rate")


def dollar_values(quotes: DataFrame, listings: DataFrame, rates: DataFrame) -> DataFrame:
    """The traded value of each bar (close times volume) in its listing's
    currency and in US dollars, at the latest rate on or before the day.

    The newest copy with a close counts; bars without a volume, or with a
    negative one, are left out. A bar without a listing or a rate stays, with
    nulls. Rates are spread over all days first: joined by currency and day,
    bars of one currency do not meet in one task."""
    bars = close_series(quotes).where("volume >= 0").select(
        "ticker", "trade_date", (F.col("close") * F.col("volume")).alias("value"))
    currencies = listings.groupBy("ticker").agg(F.min("currency").alias("currency"))
    last_day = quotes.agg(F.max("trade_date")).first()[0]
    priced = bars.join(currencies, "ticker", "left").join(
        daily_rates(rates, last_day).withColumnRenamed("day", "trade_date"), ["currency", "trade_date"], "left")
    rate = F.when(F.col("currency") == "USD", 1.0).otherwise(F.col("usd_rate"))
    return priced.select("ticker", "trade_date", "currency", "value", rate.alias("usd_rate"),
                         (F.col("value") * rate).alias("value_usd"))
