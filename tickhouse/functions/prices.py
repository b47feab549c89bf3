"""Price adjustment for splits and dividends."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickhouse.functions.cleaning import nan_to_null, whole_number
from tickhouse.functions.dates import format_day


def adjust_factor(close: Column | str = "close", adj_close: Column | str = "adj_close") -> Column:
    """adj_close / close, or null when either is missing or close is zero."""
    close = nan_to_null(close)
    adj_close = nan_to_null(adj_close)
    return F.try_divide(adj_close, F.nullif(close, F.lit(0.0)))


def adjusted_bar_columns(date: str = "trade_date", ticker: str = "ticker") -> list[Column]:
    """The daily-prices layout of an adjusted bar: text date, ticker, close =
    adjusted close, open/high/low scaled by the adjustment factor, volume as a
    whole number. Never raises for missing or zero prices."""
    factor = adjust_factor()
    return [
        format_day(date).alias("date"),
        F.col(ticker).alias("ticker"),
        nan_to_null("adj_close").alias("close"),
        (nan_to_null("open") * factor).alias("open"),
        (nan_to_null("high") * factor).alias("high"),
        (nan_to_null("low") * factor).alias("low"),
        whole_number("volume").alias("volume"),
    ]
