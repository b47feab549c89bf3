"""Approximate and sampled summaries of landed bars.

These run in one pass with bounded memory per group: HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles, and sampling by
a hash of each row's place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of the distinct-count sketch; well inside
# a 5% error bound for nearly every group.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries (1 / relative rank error).
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.05, 0.5, 0.95]


def approx_distinct_tickers_per_day(quotes: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct tickers landed per trading day."""
    return quotes.groupBy("trade_date").agg(
        F.approx_count_distinct("ticker", rsd).cast("bigint").alias("tickers_est"))


def approx_return_quantiles(returns: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each ticker's returns,
    with the exact number of returns."""
    rets = returns.where(F.col("ret").isNotNull())
    q = F.percentile_approx("ret", QUANTILES, accuracy)
    out = rets.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("ticker", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p95"))


def heavy_hitter_tickers(quotes: DataFrame, support: float = 0.01) -> DataFrame:
    """Tickers holding at least ``support`` of the landed rows, with counts.

    Per-ticker counts are combined map-side, so the shuffle carries one row
    per ticker and task; the counts reported are exact."""
    total = quotes.select(F.count(F.lit(1))).scalar()
    counts = quotes.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows_est"))
    return counts.where(F.col("rows_est") >= F.lit(support) * total)


def sampled_bars(quotes: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A uniform sample: each stored row is kept independently with probability
    ``fraction``.

    ``quotes`` must be read from Parquet files: a row is drawn by its file and
    its place there, so the same seed gives the same rows however the files are
    split over tasks."""
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return quotes.where(F.pmod(place, F.lit(1 << 40)) < F.lit(int(fraction * (1 << 40))))
