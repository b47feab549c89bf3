"""Forecasting a ticker's volatility from its past returns."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.operators.indicators import TRADING_DAYS_PER_YEAR
from tickhouse.operators.returns import by_ticker
from tickhouse.session import materialize

FEATURES = ["one", "recent", "quarter", "ever"]


def _volatility(window) -> Column:
    return F.stddev_samp("ret").over(window) * math.sqrt(TRADING_DAYS_PER_YEAR)


def volatility_features(returns: DataFrame, days: int = 20) -> DataFrame:
    """What a forecast on each series day may use, the volatility of the ``days``
    returns that follow (``actual``, null unless all exist) and their last day.

    Volatilities of the last ``days`` returns, of three times as many and of all
    so far: the more a short one strays from a long one, the more of it is
    chance. Features are null until ``days`` returns exist."""
    back, ahead = by_ticker().rowsBetween(1 - days, 0), by_ticker().rowsBetween(1, days)
    ready = F.count("ret").over(back) == days
    return returns.select(
        "ticker", "trade_date", F.when(ready, 1.0).alias("one"), F.when(ready, _volatility(back)).alias("recent"),
        F.when(ready, _volatility(by_ticker().rowsBetween(1 - 3 * days, 0))).alias("quarter"),
        F.when(ready, _volatility(by_ticker().rowsBetween(Window.unboundedPreceding, 0))).alias("ever"),
        F.when(F.count("ret").over(ahead) == days, _volatility(ahead)).alias("actual"),
        F.lead("trade_date", days).over(by_ticker()).alias("_known_on"))


def fit_volatility(examples: DataFrame) -> list[float] | None:
    """Least-squares weights of the features. Tasks add up products of features;
    only their sums, a few numbers, reach the driver. None without examples."""
    n = len(FEATURES)
    products = [F.sum(F.col(a) * F.col(b)) for a in FEATURES for b in [*FEATURES, "actual"]]
    sums = examples.where("one is not null and actual is not null").agg(*products).first()
    if sums[0] is None:
        return None
    table = np.array(sums, dtype=np.float64).reshape(n, n + 1)
    return np.linalg.lstsq(table[:, :n], table[:, n], rcond=None)[0].tolist()


def volatility_forecast(returns: DataFrame, cutoff: str, days: int = 20) -> DataFrame:
    """For each series day from ``cutoff`` on, a forecast of the annual volatility
    of the next ``days`` returns, and what it turned out to be.

    The model learns only from days whose following returns were all known before
    the cut-off; a forecast uses only returns up to its day. It is null where
    fewer than ``days`` returns exist, or where there was nothing to learn from."""
    first = F.lit(cutoff).cast("date")
    features = materialize(volatility_features(returns, days), "volatility-features")
    weights = fit_volatility(features.where(F.col("_known_on") < first))
    estimate = F.lit(None).cast("double")
    if weights:
        estimate = sum((F.lit(w) * F.col(name) for w, name in zip(weights, FEATURES)), F.lit(0.0))
        estimate = F.when(F.col("one").isNotNull(), F.greatest(estimate, F.lit(0.0)))
    return features.where(F.col("trade_date") >= first).select("ticker", "trade_date", estimate.alias("forecast"), "actual")
