"""The least varying mix, event studies and tuned crossovers on made-up returns."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests.builders import D, actions, ts
from tickhouse.operators import events

START = D(2024, 1, 1)


def _returns(spark, table, names=None):
    """One row per day, one column per ticker; NaN is no return."""
    names = names or [f"T{i:03d}" for i in range(table.shape[1])]
    rows = [(name, START + dt.timedelta(days=d), float(x)) for d, day in enumerate(table) for name, x in zip(names, day) if not np.isnan(x)]
    return spark.createDataFrame(rows, "ticker string, trade_date date, ret double")


def test_event_study(spark):
    table = np.array([[0.0, 0.0], [0.01, 0.03], [0.02, 0.0], [0.05, 0.01]])
    found = events.event_study(_returns(spark, table, ["A", "B"]), actions(spark, [
        ("A", START + dt.timedelta(days=2), "Split ", 2.0, ts(START)), ("B", START + dt.timedelta(days=3), "split", 2.0, ts(START)),
        ("A", START + dt.timedelta(days=4), "dividend", 2.0, ts(START))]), days=1)
    rows = {r.day_offset: tuple(r)[2:] for r in found.collect()}
    # Abnormal returns of A are -0.01, 0.01 and 0.02, those of B the opposite.
    assert rows == {-1: (2, pytest.approx(-0.01), pytest.approx(0, abs=1e-12), pytest.approx(-0.01)),
                    0: (2, pytest.approx(-0.005), pytest.approx(0.015), pytest.approx(-0.015)), 1: (1, pytest.approx(0.02), None, pytest.approx(0.005))}
