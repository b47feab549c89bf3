"""Returns, readjusted closes and period bars against values worked out by hand.

Each ticker is one case. All prices and actions are made up for the tests."""

import pytest

from tests.builders import D, actions, bar, quotes, ts
from tickhouse.operators import returns

FRI, MON, TUE = D(2024, 1, 5), D(2024, 1, 8), D(2024, 1, 9)


@pytest.fixture(scope="module")
def tables(spark):
    landed = quotes(spark, [
        # A 4-for-1 split on a Sunday: it counts on the next day with a bar.
        bar(1, "SPLIT", FRI, 100.0), bar(1, "SPLIT", MON, 26.0),
        # A 2-for-1 split and a dividend of 5 between two bars.
        bar(1, "BOTH", FRI, 50.0), bar(1, "BOTH", TUE, 27.0),
        # A dividend above the close before it leaves no return.
        bar(1, "ABOVE", FRI, 3.0), bar(1, "ABOVE", MON, 2.0),
        # Copies fetched at the same time: the greater run holds, then the greater close.
        bar(1, "TIED", FRI, 10.0), bar(1, "TIED", MON, 15.0, fetched=ts(TUE)),
        bar(2, "TIED", MON, 11.0, fetched=ts(TUE)), bar(2, "TIED", MON, 12.0, fetched=ts(TUE)),
    ])
    acts = actions(spark, [
        ("SPLIT", D(2024, 1, 7), "split", 4.0, ts(FRI)),
        ("BOTH", D(2024, 1, 6), "split", 2.0, ts(FRI)),
        ("BOTH", MON, " Dividend ", 5.0, ts(FRI)),
        ("ABOVE", MON, "dividend", 4.0, ts(FRI)),
    ])
    return landed, acts


def by_ticker(rows):
    """The values of each (ticker, day)."""
    return {tuple(r)[:2]: pytest.approx(tuple(r)[2:]) for r in rows.collect()}


def test_daily_returns(tables):
    assert by_ticker(returns.daily_returns(*tables)) == {
        ("SPLIT", FRI): (100.0, None), ("SPLIT", MON): (26.0, 0.04),      # 26 * 4 / 100 - 1
        ("BOTH", FRI): (50.0, None), ("BOTH", TUE): (27.0, 0.2),          # 27 * 2 / (50 - 5) - 1
        ("ABOVE", FRI): (3.0, None), ("ABOVE", MON): (2.0, None),
        ("TIED", FRI): (10.0, None), ("TIED", MON): (12.0, 0.2)}


def test_readjusted_history(tables):
    assert by_ticker(returns.readjusted_history(*tables)) == {
        ("SPLIT", FRI): (100.0, 25.0, 0.25), ("SPLIT", MON): (26.0, 26.0, 1.0),
        ("BOTH", FRI): (50.0, 22.5, 0.45), ("BOTH", TUE): (27.0, 27.0, 1.0),
        ("ABOVE", FRI): (3.0, 3.0, 1.0), ("ABOVE", MON): (2.0, 2.0, 1.0),
        ("TIED", FRI): (10.0, 10.0, 1.0), ("TIED", MON): (12.0, 12.0, 1.0)}


def test_split_consistency(tables):
    assert by_ticker(returns.split_consistency(*tables)) == {
        ("SPLIT", D(2024, 1, 7)): (4.0, 100 / 26), ("BOTH", D(2024, 1, 6)): (2.0, 50 / 27)}
