"""Pairwise return correlation between tickers over their common days.

Correlations of all ticker pairs are a Gram-matrix computation. Tickers are
hashed into blocks; every return row is sent to the block pairs its block
takes part in, and each block pair is reduced with matrix products over the
days it holds. There are enough blocks to occupy the session. The work per task is bounded by the block size, not by the
number of tickers, and no pair of rows is ever materialised.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.session import materialize

# Tickers per block: each task holds at most two blocks' returns.
BLOCK_TICKERS = 512
MIN_COMMON_DAYS = 60

_OUT_SCHEMA = "ticker_a string, ticker_b string, n bigint, corr double"


def _pair_block(min_days: int):
    def reduce_block(pdf: pd.DataFrame) -> pd.DataFrame:
        # Days x tickers matrices built by index arithmetic (one return per
        # ticker and day): x holds returns (0 where absent), mask presence.
        day_idx, _days = pd.factorize(pdf["trade_date"], sort=True)
        tick_idx, tickers = pd.factorize(pdf["ticker"], sort=True)
        tickers = np.asarray(tickers)
        x = np.zeros((len(_days), len(tickers)))
        mask = np.zeros_like(x)
        x[day_idx, tick_idx] = pdf["ret"].to_numpy(dtype=np.float64)
        mask[day_idx, tick_idx] = 1.0
        n = mask.T @ mask
        sx = x.T @ mask            # sum of a's returns on days b also has one
        sxx = (x * x).T @ mask
        sxy = x.T @ x
        ia, ib = np.triu_indices(len(tickers), k=1)
        nn = n[ia, ib]
        keep = nn >= min_days
        ia, ib, nn = ia[keep], ib[keep], nn[keep]
        sa, sb = sx[ia, ib], sx[ib, ia]
        saa, sbb = sxx[ia, ib], sxx[ib, ia]
        sab = sxy[ia, ib]
        cov = nn * sab - sa * sb
        va = nn * saa - sa * sa
        vb = nn * sbb - sb * sb
        tiny = 1e-12
        ok = (va > tiny * np.maximum(nn * saa, tiny)) & (vb > tiny * np.maximum(nn * sbb, tiny))
        corr = np.where(ok, cov / np.sqrt(np.where(ok, va * vb, 1.0)), np.nan)
        corr = np.clip(corr, -1.0, 1.0)
        out = pd.DataFrame({"ticker_a": tickers[ia], "ticker_b": tickers[ib],
                            "n": nn.astype("int64"), "corr": corr})
        blocks = pdf[["ticker", "_blk"]].drop_duplicates().set_index("ticker")["_blk"]
        ba = out["ticker_a"].map(blocks).to_numpy()
        bb = out["ticker_b"].map(blocks).to_numpy()
        key_a, key_b = int(pdf["_pa"].iloc[0]), int(pdf["_pb"].iloc[0])
        # A pair is reported only by the block pair that owns it.
        own = ((np.minimum(ba, bb) == key_a) & (np.maximum(ba, bb) == key_b))
        out = out[own]
        out["corr"] = out["corr"].astype("float64").where(out["corr"].notna(), None)
        return out
    return reduce_block


def return_correlation(returns: DataFrame, min_days: int = MIN_COMMON_DAYS,
                       block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """Pearson correlation of daily returns for each ticker pair a < b with at
    least ``min_days`` common days; null when a side has zero variance."""
    # Written once: the series is counted first and then sent to its blocks.
    rets = materialize(returns.where(F.col("ret").isNotNull()).select("ticker", "trade_date", "ret"), "returns")
    n_tickers = rets.select(F.countDistinct("ticker")).first()[0]
    # b blocks make b * (b + 1) / 2 pairs of blocks, each a unit of work.
    tasks = returns.sparkSession.sparkContext.defaultParallelism
    blocks = max(math.ceil(n_tickers / block_tickers), math.ceil((math.sqrt(8 * tasks + 1) - 1) / 2))
    blk = F.pmod(F.xxhash64("ticker"), F.lit(blocks))
    tagged = rets.withColumn("_blk", blk)
    # Each row joins the block pairs (min(b, j), max(b, j)) for every block j.
    partner = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other")
    spread = tagged.select("*", partner)
    spread = spread.select("ticker", "trade_date", "ret", "_blk",
                           F.least("_blk", "_other").alias("_pa"),
                           F.greatest("_blk", "_other").alias("_pb"))
    return spread.groupBy("_pa", "_pb").applyInPandas(_pair_block(min_days), _OUT_SCHEMA)
