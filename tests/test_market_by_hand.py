"""Versions, performance, breadth, portfolios, currencies, feeds and forecasts
against values worked out by hand. All prices are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from tests.builders import D, NAN, actions, bar, quotes, ts
from tickhouse.operators import currencies, forecasts, performance, reconciliation, returns, versions
from tickhouse.plans import history
from tickhouse.session import fresh_path

DAY = D(2024, 1, 10)


def _history(spark, rows):
    """rows: (ticker, day, close); without actions the adjusted close is the close."""
    return returns.readjust(returns.returns_frame(quotes(spark, [bar(1, *r) for r in rows]), actions(spark, [])))


def test_bar_versions(spark):
    def copy(load, day, close, **more):
        return bar(load, "A", DAY, close, fetched=ts(D(2024, 1, day)), **more)
    landed = quotes(spark, [copy(1, 11, 5.0), copy(1, 11, 5.0), copy(2, 12, 5.0), copy(3, 13, 6.0, volume=NAN), copy(4, 14, 6.0, volume=None),
                            copy(5, 15, 5.0), (6, "A", DAY, None, None, None, NAN, None, None, ts(D(2024, 1, 16)))])
    found = versions.bar_versions(landed.repartition(5)).orderBy("version")
    assert [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.close, r.volume, r.copies) for r in found.collect()] == [
        (1, 11, 13, 5.0, 1000, 3), (2, 13, 15, 6.0, None, 2), (3, 15, 16, 5.0, 1000, 1), (4, 16, None, None, None, 1)]
    for day, want in ((10, []), (11, [1]), (14, [2]), (20, [4])):
        assert [r.version for r in versions.known_at(found, ts(D(2024, 1, day))).collect()] == want


def test_trailing_performance(spark):
    series = _history(spark, [("A", D(2023, 12, 29), 10.0), ("A", D(2024, 2, 29), 20.0), ("A", D(2024, 3, 28), 30.0), ("B", D(2024, 3, 31), 7.0)])
    found = performance.trailing_performance(series, [" 1MO", "ytd", "max", "99999999y", "1mo"])
    assert {(r.ticker, r.period): (r.from_day, r.to_day, r.total_return) for r in found.collect()} == {
        # One month before 31 March is 29 February.
        ("A", "1mo"): (D(2024, 2, 29), D(2024, 3, 28), 0.5), ("A", "ytd"): (D(2023, 12, 29), D(2024, 3, 28), 2.0),
        ("A", "max"): (D(2023, 12, 29), D(2024, 3, 28), 2.0), ("A", "99999999y"): (None, D(2024, 3, 28), None),
        ("B", "1mo"): (None, D(2024, 3, 31), None), ("B", "ytd"): (None, D(2024, 3, 31), None),
        ("B", "max"): (D(2024, 3, 31), D(2024, 3, 31), None), ("B", "99999999y"): (None, D(2024, 3, 31), None)}
    early = performance.trailing_performance(series, ["1mo"], as_of="2024-01-31").collect()
    assert {r.ticker: (r.from_day, r.to_day) for r in early} == {"A": (D(2023, 12, 29), D(2023, 12, 29)), "B": (None, None)}
    for code in ("0mo", "soon", "1 mo", "-1y", None):
        with pytest.raises(ValueError, match="unreadable period"):
            performance.trailing_performance(series, [code])


def test_market_breadth(spark):
    last = D(2024, 3, 1)
    series = _history(spark, [
        ("UP", D(2023, 3, 2), 10.0), ("UP", D(2023, 6, 1), 12.0), ("UP", last, 13.0),       # exactly 365 days of history
        ("SAME", D(2023, 1, 2), 9.0), ("SAME", D(2023, 6, 1), 5.0), ("SAME", last, 5.0),    # as low as before is no new low
        ("LOW", D(2022, 1, 3), 1.0), ("LOW", D(2023, 6, 1), 5.0), ("LOW", last, 4.0),       # lower ones are too long ago
        ("YOUNG", D(2023, 6, 1), 5.0), ("YOUNG", last, 9.0),
        ("GAP", D(2021, 1, 4), 5.0), ("GAP", last, 9.0)])                                   # nothing to compare with
    found = {r.trade_date: tuple(r)[1:] for r in performance.market_breadth(series).collect()}
    assert found[last] == (3, 1, 1, 1, 1) and found[D(2022, 1, 3)] == (0, 0, 0, 0, 0)


def test_momentum_portfolio(spark):
    rows = []
    for i in range(11):
        # Signals 0.00, 0.01, ..., of which the first tenth, rounded up, is two.
        name = f"T{i:02d}"
        rows += [(name, D(2023, 1, 31), 100.0), (name, D(2023, 12, 5), 1.0), (name, D(2023, 12, 29), 100.0 + i), (name, D(2024, 1, 31), 50.0)]
    rows += [("T10", D(2024, 2, 1), 70.0), ("T10", D(2024, 2, 29), 60.0), ("T00", D(2024, 3, 1), 1.0)]
    found = performance.momentum_portfolio(_history(spark, rows)).collect()
    # T10 gains a fifth; T09 has no close in February.
    assert [tuple(r) for r in found] == [(D(2024, 2, 1), 11, 2, pytest.approx(0.1), pytest.approx(1.1))]


def test_dollar_values(spark):
    landed = quotes(spark, [bar(1, "KR", DAY, 100.0), bar(1, "US", DAY, 2.0), bar(1, "NEW", DAY, 3.0), bar(1, "GONE", DAY, 1.0, volume=-1.0),
                            bar(1, "KR", D(2023, 1, 2), 1.0), bar(1, "KR", D(2024, 2, 1), 1.0)])
    listings = spark.createDataFrame([("KR", "KRW"), ("US", "USD"), ("EU", "EUR")], "ticker string, currency string")
    rates = spark.createDataFrame([("KRW", D(2024, 1, 5), 0.5), ("KRW", D(2024, 1, 5), 0.5), ("KRW", D(2024, 1, 8), NAN),
                                   ("KRW", D(2024, 1, 11), 0.25), ("USD", DAY, 9.0)], "currency string, rate_date date, usd_rate double")
    found = {(r.ticker, r.trade_date): tuple(r)[2:] for r in currencies.dollar_values(landed, listings, rates).collect()}
    assert found == {("KR", DAY): ("KRW", 100_000.0, 0.5, 50_000.0), ("US", DAY): ("USD", 2000.0, 1.0, 2000.0), ("NEW", DAY): (None, 3000.0, None, None),
                     ("KR", D(2023, 1, 2)): ("KRW", 1000.0, None, None), ("KR", D(2024, 2, 1)): ("KRW", 1000.0, 0.25, 250.0)}


def test_feed_reconciliation(spark):
    days = [D(2024, 1, d) for d in (8, 9, 10, 11)]
    wide = [(1, ts(D(2024, 1, 12)), d, c, c + 1, c - 1, c) for d, c in zip(days, (1.0, 2.0, NAN, 4.0))] + [(2, ts(D(2024, 1, 13)), days[0], 5.0, 6.0, 4.0, 5.0)]
    wide = spark.createDataFrame(wide, "fetch_id long, fetched_at timestamp, date date, sym_a_b_open double, sym_a_b_high double, "
                                       "sym_a_b_low double, sym_a_b_close double")
    landed = quotes(spark, [bar(1, "A.B", days[0], 5.0), bar(1, "A.B", days[1], 2.5), bar(1, "A.B", days[2], 3.0), bar(1, "A.B", D(2024, 1, 12), 3.0),
                            (1, "A.B", days[3], 4.0, None, 3.0, NAN, 4.0, 1.0, ts(days[3]))])
    found = reconciliation.feed_reconciliation(wide, landed, ["A.B", "NONE"]).orderBy("trade_date").collect()
    assert [tuple(r)[1:] for r in found] == [
        (days[0], "equal", [], 5.0, 5.0), (days[1], "differs", ["close", "high", "low", "open"], 2.0, 2.5),
        (days[2], "landed_only", [], None, 3.0), (days[3], "wide_only", [], 4.0, None)]


def test_volatility_forecast_beats_the_last_days(spark):
    rng = random.Random(2)
    import datetime as dt
    rows = [(f"T{t}", D(2023, 1, 1) + dt.timedelta(days=d), rng.gauss(0, 0.01 + 0.01 * (t % 4))) for t in range(12) for d in range(400)]
    rets = spark.createDataFrame(rows, "ticker string, trade_date date, ret double")
    found = forecasts.volatility_forecast(rets, "2023-10-01").collect()
    recent = {(r.ticker, r.trade_date): r.recent for r in forecasts.volatility_features(rets).collect()}
    pairs = [(r.forecast - r.actual, recent[r.ticker, r.trade_date] - r.actual) for r in found if r.actual is not None]
    assert len(found) == 12 * (400 - 273) and len(pairs) == 12 * (400 - 273 - 20)
    assert sum(a * a for a, _ in pairs) < 0.7 * sum(b * b for _, b in pairs)
    # Later returns change no forecast.
    known = {(r.ticker, r.trade_date): r.forecast for r in found if r.trade_date <= D(2023, 12, 1)}
    again = forecasts.volatility_forecast(rets.where("trade_date <= '2023-12-01'"), "2023-10-01").collect()
    assert all(math.isclose(r.forecast, known[r.ticker, r.trade_date], rel_tol=1e-9) for r in again) and len(again) == len(known)
    assert all(r.forecast is None for r in forecasts.volatility_forecast(rets, "2023-01-10").collect())


def test_refresh_touches_only_changed_tickers(spark, monkeypatch):
    path = fresh_path(spark, "refresh-test")
    first = [bar(1, t, D(2024, 1, d), 10.0 + d) for t in ("A", "B", "C/D") for d in (2, 3, 4)]
    none, split = actions(spark, []), actions(spark, [("B", D(2024, 1, 3), "split", 2.0, ts(DAY)), ("A", D(2024, 2, 1), "split", 2.0, ts(DAY))])

    def files():
        rows = history._stored(spark, path)
        return {t: sorted(f for k, f in found if k == t) for found in [[(r.ticker, r.file) for r in history.stored_files(rows).collect()]] for t, _ in found}

    def same_as_all(landed, acts):
        want = sorted(map(tuple, returns.readjusted_history(landed, acts).collect()))
        assert sorted(tuple(r)[:5] for r in history.stored_history(spark, path).collect()) == want
    landed = quotes(spark, first)
    assert history.refresh_history(landed, none, path, 1) == 3 and history.refresh_history(landed, none, path, 2) == 0
    same_as_all(landed, none)
    before = files()
    # Only B has a split within its series.
    assert history.refresh_history(landed, split, path, 3) == 1
    same_as_all(landed, split)
    after = files()
    assert after["A"] == before["A"] and after["C/D"] == before["C/D"] and after["B"] != before["B"]
    # A row without prices is new too. A stopped refresh leaves what there was.
    more = quotes(spark, [*first, (2, "A", D(2024, 1, 5), None, None, None, None, None, None, ts(DAY))])
    with monkeypatch.context() as patch:
        patch.setattr(history, "store_file_list", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            history.refresh_history(more, split, path, 4)
    assert files() == after
    assert history.refresh_history(more, split, path, 5) == 1
    assert {r.ticker: r.refreshed for r in history.stored_history(spark, path).collect()} == {"A": 5, "B": 3, "C/D": 1}
