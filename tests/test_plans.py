"""Physical plans: filters reach the scan, projections narrow it, the wide
unpivot is one scan with no shuffle, and the core paths use no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tests.builders import D, bar, quotes, runs, ts
from tickhouse import jobs
from tickhouse.operators import copies, reshape, selection
from tickhouse.sinks.tables import newest_rows
from tickhouse.sources.landed import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_symbol_and_window_filters_are_pushed(spark, small_dir):
    q = read_table(spark, small_dir, "quote_loads")
    plan = _plan(selection.trailing_period(selection.symbol_filter(q, ["idxa", "QTMX"]), "2024-03-31"))
    assert "In(ticker, [IDXA,QTMX])" in plan
    assert "GreaterThan(trade_date,2024-02-29)" in plan
    assert "LessThanOrEqual(trade_date,2024-03-31)" in plan


def test_projection_narrows_the_scan(spark, small_dir):
    plan = _plan(jobs.format_trade_date(spark, small_dir))
    assert "ReadSchema: struct<trade_date:date>" in plan


def test_unpivot_is_one_scan_without_shuffle(spark, small_dir):
    wide = read_table(spark, small_dir, "wide_quotes")
    plan = _plan(reshape.wide_to_long(wide))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert "Exchange" not in plan


def test_core_paths_stay_in_the_jvm(spark, small_dir):
    for job in (jobs.daily_returns, jobs.readjusted_history, jobs.latest_bars,
                jobs.recurring_quote_loads, jobs.watchlist_index, jobs.adjustment_audit):
        plan = _plan(job(spark, small_dir))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
        assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("report", [copies.duplicate_bar_report, copies.restated_bars])
def test_copy_reports_shuffle_once(spark, tiny_dir, report):
    plan = _plan(report(read_table(spark, tiny_dir, "quote_loads")))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1


def test_bars_are_traced_in_one_shuffle(spark):
    day = D(2024, 1, 2)
    landed = quotes(spark, [bar(1, "A", day, 10.0), bar(1, "A", day, 10.0), bar(2, "A", day, 11.0, fetched=ts(D(2024, 1, 9))),
                            bar(3, "A", day, 11.0), bar(9, "A", day, 11.0), bar(9, "B", day, 12.0)])
    # Run 2 is listed under both watchlists, run 9 under none.
    listed = runs(spark, [(load, name, ["A"], "1mo", day, ts(day)) for load, name in ((1, "x"), (2, "x"), (2, "y"), (3, "y"))])
    found = copies.bar_lineage(landed, listed)
    assert {(r.ticker, r.first_fetched == r.last_fetched, r.runs, r.watchlists) for r in found.collect()} == {
        ("A", False, 4, 2), ("B", True, 1, 0)}
    tree = _plan(found).split("\n\n")[0]
    assert "Expand" not in tree
    assert len(re.findall(r"Exchange \(", tree.split("Join")[0])) == 1


def _before_shuffle(df) -> str:
    """What tasks do with the rows they read, before these are dealt out."""
    return _plan(df).split("\n\n")[0].rpartition("Exchange")[2]


def test_close_series_sorts_only_dealt_out_rows(spark):
    first = _before_shuffle(copies.close_series(quotes(spark, [bar(1, "A", D(2024, 1, 2), 10.0)])))
    assert "Scan" in first and "Sort" not in first and "Window" not in first


def test_keyed_tables_sort_only_dealt_out_rows(spark):
    landed = quotes(spark, [bar(1, "A", D(2024, 1, 2), 10.0)])
    first = _before_shuffle(newest_rows(landed, copies.KEY, ["load_id"], landed.columns))
    assert "Scan" in first and "Sort" not in first and "Window" not in first
