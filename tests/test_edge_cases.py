"""Edge cases of selection, adjustment, reshaping and ingestion."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import D, NAN, actions, bar, quotes, runs, ts
from tickhouse.functions.cleaning import clean_symbol_array
from tickhouse.operators import reshape, selection
from tickhouse.plans import ingest
from tickhouse.session import fresh_path
from tickhouse.sinks.datasets import append_partitioned, read_partitioned


def test_nan_becomes_null_and_volume_whole(spark):
    q = quotes(spark, [(1, "A", D(2024, 1, 2), NAN, 2.0, 1.0, 1.5, 1.5, NAN, ts(D(2024, 1, 3))),
                       (1, "A", D(2024, 1, 3), 1.0, 2.0, 1.0, 1.5, 1.5, 12345.0, ts(D(2024, 1, 4)))])
    rows = sorted(reshape.quote_source(q).collect(), key=lambda r: r.trade_date)
    assert rows[0].open is None and rows[0].volume is None
    assert rows[1].volume == 12345 and isinstance(rows[1].volume, int)


def test_zero_or_missing_close_gives_null_prices_without_error(spark):
    q = quotes(spark, [(1, "A", D(2024, 1, 2), 1.0, 2.0, 0.5, 0.0, 1.0, 5.0, ts(D(2024, 1, 3))),
                       (1, "A", D(2024, 1, 3), 1.0, 2.0, 0.5, None, 1.0, 5.0, ts(D(2024, 1, 4))),
                       (1, "A", D(2024, 1, 4), 2.0, 4.0, 1.0, 2.0, 1.0, 7.0, ts(D(2024, 1, 5)))])
    rows = sorted(selection.adjust_prices(q).collect(), key=lambda r: r.trade_date)
    assert rows[0].open is None and rows[0].high is None and rows[0].close == 1.0
    assert rows[1].open is None
    assert (rows[2].open, rows[2].high, rows[2].low, rows[2].close, rows[2].volume) == (1.0, 2.0, 0.5, 1.0, 7)


def test_window_clamps_to_month_end(spark):
    days = [D(2024, 2, 29), D(2024, 3, 1), D(2024, 3, 31), D(2024, 4, 1)]
    q = quotes(spark, [bar(1, "A", d, 10.0) for d in days])
    kept = {r.trade_date for r in selection.trailing_period(q, "2024-03-31", 1).collect()}
    assert kept == {D(2024, 3, 1), D(2024, 3, 31)}


def test_symbol_list_cleaned_and_listed_twice_once(spark):
    q = quotes(spark, [bar(1, "AB.C", D(2024, 1, 2), 5.0), bar(1, "007700", D(2024, 1, 2), 5.0),
                       bar(1, "ZZ", D(2024, 1, 2), 5.0)])
    got = selection.symbol_filter(q, [" ab.c", "AB.C", "007700 ", "", "NOPE"])
    assert sorted(r.ticker for r in got.collect()) == ["007700", "AB.C"]


def test_clean_symbol_array_keeps_first_order(spark):
    df = spark.createDataFrame([([" b", "A", "a ", None, "", "B"],)], "requested array<string>")
    assert df.select(clean_symbol_array("requested")).first()[0] == ["B", "A"]


def test_ticker_with_zero_and_dot_round_trips(spark):
    q = quotes(spark, [bar(1, "007700", D(2024, 1, 2), 5.0), bar(1, "AB.C", D(2024, 1, 2), 5.0)])
    path = fresh_path(spark, "roundtrip")
    append_partitioned(selection.normalize_columns(q), path)
    assert sorted(r.ticker for r in read_partitioned(spark, path).collect()) == ["007700", "AB.C"]
    assert read_partitioned(spark, path).columns == ["date", "ticker", "close", "open", "high",
                                                       "low", "volume"]


def test_same_batch_twice_doubles_rows(spark):
    q = quotes(spark, [bar(1, "A", D(2024, 1, 2), 5.0), bar(1, "B", D(2024, 1, 2), 5.0)])
    path = fresh_path(spark, "twice")
    batch = selection.normalize_columns(q)
    assert append_partitioned(batch, path).rows == 2
    append_partitioned(batch, path)
    assert read_partitioned(spark, path).count() == 4


def test_empty_source_writes_nothing(spark):
    q = quotes(spark, [])
    path = fresh_path(spark, "empty")
    result = append_partitioned(selection.normalize_columns(q), path)
    assert result.status == "nothing_to_save" and not os.path.exists(path.replace("file:", ""))


def _one_run(spark, requested, rows, period="1mo", as_of=D(2024, 1, 31)):
    return quotes(spark, rows), runs(spark, [(7, "w", requested, period, as_of, ts(as_of + dt.timedelta(days=1)))])


def test_ingest_run_skips_absent_and_reports(spark):
    q, r = _one_run(spark, ["a", " B", "A", "GONE"],
                    [bar(7, "A", D(2024, 1, 10), 10.0, adj=5.0), bar(7, "B", D(2024, 1, 11), 4.0),
                     bar(7, "A", D(2023, 12, 1), 10.0), bar(7, "C", D(2024, 1, 10), 10.0)])
    path = fresh_path(spark, "ingest")
    report = ingest.ingest_run(q, r, 7, path)
    assert report.status == "saved" and report.rows == 2 and report.absent == ["GONE"]
    rows = {(x.ticker, x.date): x for x in read_partitioned(spark, path).collect()}
    a = rows[("A", "2024-01-10")]
    assert (a.close, a.open, a.high, a.low) == (5.0, 5.0, 5.5, 4.5)


def test_ingest_run_with_nothing_in_window_writes_nothing(spark):
    q, r = _one_run(spark, ["A"], [bar(7, "A", D(2023, 6, 1), 10.0)])
    path = fresh_path(spark, "nothing")
    report = ingest.ingest_run(q, r, 7, path)
    assert report.status == "nothing_to_save" and report.rows == 0
    assert not os.path.exists(path.replace("file:", ""))


def test_ingest_run_without_rows_is_no_data(spark):
    q, r = _one_run(spark, ["A"], [bar(8, "A", D(2024, 1, 10), 10.0)])
    report = ingest.ingest_run(q, r, 7, fresh_path(spark, "nodata"))
    assert report.status == "no_data"


def test_wide_frame_rejects_and_skips(spark):
    cols = {"fetch_id": "bigint", "fetched_at": "timestamp", "date": "date"}
    for s in ("aa", "b_c"):
        for f in ("open", "high", "low", "close", "adj_close", "volume"):
            cols[f"sym_{s}_{f}"] = "double"
    for f in ("open", "high", "low", "close", "adj_close"):
        cols[f"sym_dd_{f}"] = "double"
    cols["sym_aa_dividends"] = "double"
    schema = ", ".join(f"{k} {v}" for k, v in cols.items())
    n = len(cols) - 3
    vals = [1.0] * n
    row_all_null = [None] * n
    wide = spark.createDataFrame([(1, ts(D(2024, 1, 3)), D(2024, 1, 2), *vals),
                                  (1, ts(D(2024, 1, 3)), D(2024, 1, 3), *row_all_null)], schema)
    rejected = reshape.rejected_symbols(wide, ["AA", "B.C", "DD", "ZZ"]).collect()
    assert [(r.ticker, r.reason) for r in rejected] == [("DD", "missing volume")]
    long = reshape.wide_to_long(wide, ["AA", "B.C", "DD", "ZZ"])
    assert long.count() == 4
    assert long.where(F.col("close").isNull()).count() == 2
    path = fresh_path(spark, "wide")
    report = ingest.ingest_wide_frame(wide, 1, ["AA", "B.C", "DD", "ZZ", "AA"], path)
    assert report.status == "saved" and report.rows == 4 and report.absent == ["ZZ"]
    assert report.rejected == [("DD", "missing volume")]


def test_long_to_wide_then_back_keeps_bars_and_adds_null_bars(spark):
    q = quotes(spark, [bar(1, "A", D(2024, 1, 2), 5.0), bar(1, "A", D(2024, 1, 3), 6.0),
                       bar(1, "B.X", D(2024, 1, 2), 7.0)])
    from tickhouse.operators.copies import latest_bars
    wide = reshape.long_to_wide(latest_bars(q), ["A", "B.X"])
    assert wide.count() == 2
    back = reshape.wide_to_long(wide, ["A", "B.X"], keys=("date",))
    assert back.count() == 4
    assert back.where(F.col("close").isNull()).count() == 1


def test_actions_cleaned(spark):
    from tickhouse.operators.returns import clean_actions
    a = actions(spark, [("A", D(2024, 1, 2), "Split ", 2.0, ts(D(2023, 12, 1))),
                        ("A", D(2024, 1, 2), "Split ", 2.0, ts(D(2023, 12, 1))),
                        ("A", D(2024, 2, 2), "DIVIDEND", 0.5, ts(D(2024, 1, 1))),
                        ("A", D(2024, 3, 2), "merger", 1.0, ts(D(2024, 1, 1)))])
    assert sorted((r.kind, r.value) for r in clean_actions(a).collect()) == [("dividend", 0.5),
                                                                              ("split", 2.0)]


def test_listing_window_violations(spark):
    from tickhouse.operators.coverage import listing_window_violations
    from tickhouse import schemas
    # Symbols and dates are made up for the test.
    listings = spark.createDataFrame(
        [("A", "Alpha", "EXA", "USD", None, D(2020, 1, 2), D(2024, 1, 10)),
         ("B", None, "EXB", "EUR", "Tech", D(2020, 1, 2), None)], schemas.LISTINGS)
    q = quotes(spark, [bar(1, "A", D(2019, 12, 31), 5.0), bar(1, "A", D(2024, 1, 9), 5.0),
                       bar(1, "A", D(2024, 1, 10), 5.0), bar(1, "B", D(2024, 6, 1), 5.0),
                       bar(1, "ZZ", D(2010, 1, 1), 5.0)])
    got = sorted((r.ticker, r.trade_date, r.issue) for r in listing_window_violations(q, listings).collect())
    assert got == [("A", D(2019, 12, 31), "before_listing"), ("A", D(2024, 1, 10), "after_delisting")]


def test_outcomes_and_empty_loads(spark):
    from tickhouse.operators.runs import empty_loads, load_outcomes
    # Runs and bars are made up for the test.
    r = runs(spark, [(1, "w", ["A", "gone"], "1mo", D(2024, 1, 31), ts(D(2024, 2, 1))),
                     (2, "w", ["A"], "1mo", D(2024, 1, 31), ts(D(2024, 2, 1))),
                     (3, "w", [], "1mo", D(2024, 1, 31), ts(D(2024, 2, 1))),
                     (4, "w", [" "], "1mo", D(2024, 1, 31), ts(D(2024, 2, 1)))])
    q = quotes(spark, [bar(1, "A", D(2024, 1, 10), 5.0), bar(1, "A", D(2024, 1, 10), 5.0),
                       bar(2, "A", D(2023, 6, 1), 5.0), bar(4, "A", D(2024, 1, 10), 5.0)])
    got = {r.load_id: r for r in load_outcomes(q, r).collect()}
    assert (got[1].status, got[1].rows, got[1].requested_count, got[1].loaded_count, got[1].absent) == \
        ("saved", 2, 2, 1, ["GONE"])
    assert (got[2].status, got[2].rows) == ("nothing_to_save", 0)
    assert (got[3].status, got[3].rows, got[3].requested_count) == ("no_data", 0, 0)
    guard = {r.load_id: r.reason for r in empty_loads(q, r).collect()}
    assert guard == {i: run.status for i, run in got.items() if run.status != "saved"}
    assert guard == {2: "nothing_to_save", 3: "no_data", 4: "nothing_to_save"}


def test_no_usable_symbol_writes_nothing(spark):
    wide = spark.createDataFrame(
        [(1, ts(D(2024, 1, 3)), D(2024, 1, 2), 1.0, 2.0)],
        "fetch_id bigint, fetched_at timestamp, date date, sym_aa_open double, sym_aa_close double")
    path = fresh_path(spark, "none-usable")
    report = ingest.ingest_wide_frame(wide, 1, ["AA", "BB"], path)
    assert report.status == "nothing_to_save" and report.rows == 0
    assert report.rejected == [("AA", "missing high, low, adj_close, volume")] and report.absent == ["BB"]
    assert not os.path.exists(path.replace("file:", ""))


def test_unreadable_source_raises(spark):
    import pytest
    from pyspark.errors import AnalysisException
    from tickhouse.sources.landed import landed_quotes
    with pytest.raises(AnalysisException):
        landed_quotes(spark, fresh_path(spark, "missing") + "/quotes.parquet").count()


def test_any_period_of_months_or_years(spark):
    from tickhouse.functions.dates import period_months
    codes = spark.createDataFrame([(1, "2mo"), (2, " 7Y "), (3, "1mo")], "load_id long, period string")
    assert [r[0] for r in codes.select(period_months("period")).collect()] == [2, 84, 1]
    with pytest.raises(Exception, match="unreadable period 'soon' of run 4"):
        spark.createDataFrame([(4, "soon")], "load_id long, period string").select(period_months("period")).collect()


def test_audit_reports_a_bad_copy_behind_a_good_one(spark):
    from tickhouse.operators.returns import adjustment_audit
    day = D(2024, 1, 30)
    q, r = _one_run(spark, ["AAA"], [bar(7, "AAA", day, 100.0, adj=50.0, fetched=ts(day, 10)),
                                     bar(7, "AAA", day, 100.0, adj=100.0, fetched=ts(day, 11))])
    found = adjustment_audit(q, r, actions(spark, [])).collect()
    assert [(x.load_id, x.stored, x.expected) for x in found] == [(7, 0.5, 1.0)]


def test_symbols_held_as_a_table(spark):
    from tickhouse.operators.selection import symbol_filter
    q = quotes(spark, [bar(1, t, D(2024, 1, 10), 5.0) for t in ("AAA", "AAA", "B.B", "C")])
    wanted = spark.createDataFrame([(" aaa", 1), ("b.b", 2), ("AAA", 3), (None, 4), ("GONE", 5)], "symbol string, n int")
    found = symbol_filter(q, wanted)
    assert sorted(r.ticker for r in found.collect()) == ["AAA", "AAA", "B.B"] and found.columns == q.columns
