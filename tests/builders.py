"""Small hand-built tables for unit tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tickhouse import schemas

D = dt.date
NAN = float("nan")


def ts(day: dt.date, hour: int = 9, minute: int = 0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, minute, tzinfo=dt.timezone.utc)


def quotes(spark, rows):
    """rows: (load_id, ticker, trade_date, open, high, low, close, adj_close, volume, fetched_at)."""
    return spark.createDataFrame(rows, schemas.QUOTE_LOADS)


def runs(spark, rows):
    """rows: (load_id, watchlist, requested, period, as_of, started_at)."""
    return spark.createDataFrame(rows, schemas.FETCH_RUNS)


def actions(spark, rows):
    """rows: (ticker, ex_date, action, value, announced_at)."""
    return spark.createDataFrame(rows, schemas.CORPORATE_ACTIONS)


def bar(load_id, ticker, day, close, adj=None, volume=1000.0, fetched=None, spread=1.0):
    adj = close if adj is None else adj
    return (load_id, ticker, day, close, close + spread, close - spread, close, adj, volume,
            fetched or ts(day + dt.timedelta(days=1)))
