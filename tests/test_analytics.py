"""Analytics checked against straightforward pandas versions on whole tables.

The returns series itself is checked against SQL elsewhere; here each
indicator built on it is recomputed row by row in pandas."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tickhouse import jobs
from tickhouse.operators import correlation, sketches


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    """Each check runs on the regular tables and on the odd ones (nulls,
    repeated rows and repeated keys)."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def hist(spark, data_dir):
    h = jobs.readjusted_history(spark, data_dir).toPandas()
    r = jobs.daily_returns(spark, data_dir).toPandas()
    out = h.merge(r[["ticker", "trade_date", "ret"]], on=["ticker", "trade_date"])
    return out.sort_values(["ticker", "trade_date"]).reset_index(drop=True)


def _close(a, b, tol=1e-9):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (
            isinstance(b, float) and math.isnan(b)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and (
            b is None or (isinstance(b, float) and math.isnan(b)))
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def test_readjusted_ratios_reproduce_returns(hist):
    for _, g in hist.groupby("ticker"):
        adj = g["adj_close"].to_numpy()
        ret = g["ret"].to_numpy()
        for i in range(1, len(g)):
            if not np.isnan(ret[i]):
                assert _close(adj[i] / adj[i - 1] - 1, ret[i], 1e-8)
        assert _close(adj[-1], g["close"].to_numpy()[-1])


def test_ema_follows_recursion(spark, data_dir, hist):
    got = jobs.ema_20(spark, data_dir).toPandas().set_index(["ticker", "trade_date"])["ema20"]
    alpha = 2 / 21
    for t, g in hist.groupby("ticker"):
        ema = None
        for d, x in zip(g["trade_date"], g["adj_close"]):
            ema = x if ema is None else alpha * x + (1 - alpha) * ema
            assert _close(got[(t, d)], ema)


def test_sma_and_volatility(spark, data_dir, hist):
    sma = jobs.moving_average_20(spark, data_dir).toPandas().set_index(["ticker", "trade_date"])
    vol = jobs.rolling_volatility_20(spark, data_dir).toPandas().set_index(["ticker", "trade_date"])
    for t, g in hist.groupby("ticker"):
        adj, ret, days = g["adj_close"].to_numpy(), g["ret"].to_numpy(), list(g["trade_date"])
        for i, d in enumerate(days):
            want = adj[i - 19:i + 1].mean() if i >= 19 else None
            assert _close(sma.loc[(t, d), "sma20"], want)
            window = ret[i - 19:i + 1] if i >= 19 else []
            want_v = (np.std(window, ddof=1) * math.sqrt(252)
                      if len(window) == 20 and not np.isnan(window).any() else None)
            assert _close(vol.loc[(t, d), "vol20"], want_v, 1e-7)


def test_max_drawdown(spark, data_dir, hist):
    got = jobs.max_drawdown(spark, data_dir).toPandas().set_index("ticker")
    for t, g in hist.groupby("ticker"):
        adj, days = g["adj_close"].to_numpy(), list(g["trade_date"])
        run_max = np.maximum.accumulate(adj)
        dds = 1 - adj / run_max
        best = dds.max()
        i = next(k for k, v in enumerate(dds) if v >= best - 1e-12)
        trough = days[i]
        peak = next(d for d, x in zip(days, adj) if x >= run_max[i] * (1 - 1e-12))
        row = got.loc[t]
        assert _close(row["max_drawdown"], best)
        assert row["trough_date"] == trough and row["peak_date"] == peak


def test_crossover_backtest(spark, data_dir, hist):
    got = jobs.ma_crossover_backtest(spark, data_dir).toPandas().set_index(["ticker", "trade_date"])
    for t, g in hist.groupby("ticker"):
        adj, ret, days = g["adj_close"].to_numpy(), g["ret"].to_numpy(), list(g["trade_date"])
        equity, prev_pos = 1.0, None
        for i, d in enumerate(days):
            s20 = adj[i - 19:i + 1].mean() if i >= 19 else None
            s50 = adj[i - 49:i + 1].mean() if i >= 49 else None
            pos = 1 if (s20 is not None and s50 is not None and s20 > s50) else 0
            strat = 0.0 if (prev_pos in (None, 0) or np.isnan(ret[i])) else prev_pos * ret[i]
            equity *= 1 + strat
            row = got.loc[(t, d)]
            assert row["position"] == pos and _close(row["strat_ret"], strat)
            assert _close(row["equity"], equity, 1e-8)
            prev_pos = pos


def test_correlation_matches_pairwise_brute_force(spark, data_dir, hist):
    rets = hist.dropna(subset=["ret"])
    wide = rets.pivot(index="trade_date", columns="ticker", values="ret")
    want = {}
    cols = sorted(wide.columns)
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            both = wide[[a, b]].dropna()
            if len(both) >= 60:
                sa, sb = both[a].std(), both[b].std()
                want[(a, b)] = (len(both), None if sa == 0 or sb == 0 else both[a].corr(both[b]))
    # Small blocks so that several block pairs are exercised.
    got = correlation.return_correlation(jobs._returns(spark, data_dir), block_tickers=4).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        n, c = want[(r.ticker_a, r.ticker_b)]
        assert r.n == n and _close(r.corr, c, 1e-7)


def test_quantiles_within_rank_error(spark, data_dir, hist):
    got = jobs.approx_return_quantiles(spark, data_dir).toPandas().set_index("ticker")
    for t, g in hist.dropna(subset=["ret"]).groupby("ticker"):
        vals = np.sort(g["ret"].to_numpy())
        n = len(vals)
        assert got.loc[t, "n"] == n
        slack = max(1, 0.01 * n)
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got.loc[t, col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_distinct_estimates_and_heavy_hitters(spark, data_dir):
    from tickhouse.sources.landed import read_table
    q = read_table(spark, data_dir, "quote_loads").toPandas()
    exact = q.groupby("trade_date")["ticker"].nunique()
    est = jobs.approx_distinct_tickers_per_day(spark, data_dir).toPandas().set_index("trade_date")
    err = (est["tickers_est"].reindex(exact.index) - exact).abs() / exact
    assert (err <= 0.05).mean() >= 0.95 and err.max() <= 0.15
    counts = q.groupby("ticker").size()
    hh = jobs.heavy_hitter_tickers(spark, data_dir).toPandas().set_index("ticker")["rows_est"]
    n = len(q)
    assert set(counts[counts >= 0.01 * n].index) <= set(hh.index)
    assert not set(hh.index) & set(counts[counts < 0.009 * n].index)
    assert ((hh - counts.reindex(hh.index)).abs() <= 0.001 * n).all()


def test_sample_size_and_repeatability(spark, data_dir):
    from tickhouse.sources.landed import read_table
    q = read_table(spark, data_dir, "quote_loads")
    n = q.count()
    a = sketches.sampled_bars(q, 0.01, seed=7)
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert sorted(repr(tuple(r)) for r in a.collect()) == sorted(
        repr(tuple(r)) for r in sketches.sampled_bars(q, 0.01, seed=7).collect())
    # The same rows however the files are split.
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        split = sketches.sampled_bars(read_table(spark, data_dir, "quote_loads"), 0.01, seed=7)
        assert sorted(repr(tuple(r)) for r in split.collect()) == sorted(repr(tuple(r)) for r in a.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_coverage_fill_and_missing(spark, data_dir):
    from tickhouse.sources.landed import read_table
    q = read_table(spark, data_dir, "quote_loads").toPandas()
    cal = sorted(q["trade_date"].unique())
    present = q[q["close"].notna()]
    series = jobs.daily_returns(spark, data_dir).toPandas().set_index(["ticker", "trade_date"])["close"]
    stored = set(zip(q["ticker"], q["trade_date"]))
    fill = jobs.forward_fill_closes(spark, data_dir).toPandas().set_index(["ticker", "trade_date"])
    miss = jobs.missing_bars(spark, data_dir).toPandas().set_index(["ticker", "trade_date"])
    cov = jobs.symbol_coverage(spark, data_dir).toPandas().set_index("ticker")
    n_fill = n_miss = 0
    for t, g in present.groupby("ticker"):
        have = set(g["trade_date"])
        lo, hi = min(have), max(have)
        last = None
        days = [d for d in cal if lo <= d <= hi]
        for d in days:
            if d in have:
                last = series[(t, d)]
            row = fill.loc[(t, d)]
            assert _close(row["close"], last) and bool(row["filled"]) == (d not in have)
            n_fill += 1
            if d not in have:
                assert bool(miss.loc[(t, d), "stored"]) == ((t, d) in stored)
                n_miss += 1
        if t in cov.index:
            assert cov.loc[t, "bars"] == len(have) and cov.loc[t, "missing"] == len(days) - len(have)
    assert n_fill == len(fill) and n_miss == len(miss)


def test_top_movers(spark, data_dir, hist):
    got = jobs.top_movers(spark, data_dir).toPandas()
    rets = hist.dropna(subset=["ret"]).copy()
    rets["a"] = rets["ret"].abs()
    want = (rets.sort_values(["trade_date", "a", "ticker"], ascending=[True, False, True])
            .groupby("trade_date").head(5))
    want["rank"] = want.groupby("trade_date").cumcount() + 1
    merged = got.merge(want, on=["trade_date", "rank"], suffixes=("", "_w"))
    assert len(merged) == len(got) == len(want)
    assert (merged["ticker"] == merged["ticker_w"]).all()
