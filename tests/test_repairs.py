"""Withdrawn runs, files of mixed types and backfill plans. All prices are made
up for the tests."""

from __future__ import annotations

import pytest

from tests.builders import D, NAN, bar, quotes, runs, ts
from tickhouse import schemas
from tickhouse.operators import backfills
from tickhouse.plans import curated, ingest, migration, withdrawal
from tickhouse.session import fresh_path
from tickhouse.sinks.tables import create_database

DAYS = [D(2024, 1, d) for d in (8, 9, 10)]


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture
def loaded(spark):
    """Three runs of two tickers; only run 2 has the second ticker's last day."""
    landed = quotes(spark, [bar(i, t, d, 10.0 * i) for i in (1, 2, 3) for t in ("A", "B/C") for d in DAYS
                            if i == 2 or (t, d) != ("B/C", DAYS[2])])
    run = runs(spark, [(i, "w", ["a", "b/c"], "1mo", D(2024, 1, 31), ts(D(2024, 2, start))) for i, start in ((1, 1), (2, 5), (3, 3), (4, 4))])
    path, database = fresh_path(spark, "withdrawal-test"), "withdrawal_test"
    create_database(spark, database, fresh_path(spark, "withdrawal-db"))
    table = f"{database}.t{path[-12:]}"
    ingest.load_new_runs(landed, run, path)
    curated.merge_runs(spark, table, landed, run, buckets=3)
    return landed, run, path, table


def _expected(spark, landed, run, kept):
    table = f"withdrawal_test.e{fresh_path(spark, 'x')[-12:]}"
    curated.merge_runs(spark, table, landed, run.where(run.load_id.isin(kept)))
    return _rows(curated.curated_bars(spark, table))


def test_withdrawn_runs_leave_both_stores(spark, loaded):
    landed, run, path, table = loaded
    gone = run.where("load_id in (2, 4)")
    assert withdrawal.withdraw_runs(spark, path, table, gone, run) == 2
    left = curated.curated_bars(spark, table)
    # Run 3 started last of the others; one bar had only been in run 2.
    assert _rows(left) == _expected(spark, landed, run, [1, 3]) and {r.load_id for r in left.collect()} == {3} and left.count() == 5
    assert {r.load_id for r in ingest.read_loaded(spark, path).collect()} == {1, 3}
    assert withdrawal.withdraw_runs(spark, path, table, gone, run) == 0
    # Run 4 had no rows before; neither comes back.
    late = landed.union(quotes(spark, [bar(4, "A", DAYS[0], 1.0)]))
    assert ingest.load_new_runs(late, run, path) == 0 and ingest.read_loaded(spark, path).count() == 10


def test_everything_withdrawn(spark, loaded):
    _, run, path, table = loaded
    withdrawal.withdraw_runs(spark, path, table, run, run)
    assert curated.curated_bars(spark, table).isEmpty() and ingest.read_loaded(spark, path).isEmpty()


@pytest.mark.parametrize("stopped", ["store_file_list", "finish_replacement"])
def test_stopped_withdrawal_shows_all_or_nothing(spark, loaded, monkeypatch, stopped):
    landed, run, path, table = loaded
    gone, before = run.where("load_id = 2"), _rows(curated.curated_bars(spark, table))
    calls = []

    def stop(*_):
        calls.append(1)
        if stopped == "store_file_list" or len(calls) == 2:
            raise KeyboardInterrupt
    with monkeypatch.context() as patch:
        patch.setattr(withdrawal, stopped, stop)
        with pytest.raises(KeyboardInterrupt):
            withdrawal.withdraw_runs(spark, path, table, gone, run)
    seen = {r.load_id for r in ingest.read_loaded(spark, path).collect()}
    if stopped == "store_file_list":
        assert seen == {1, 2, 3} and _rows(curated.curated_bars(spark, table)) == before
    else:
        assert seen == {1, 3} and _rows(curated.curated_bars(spark, table)) == _expected(spark, landed, run, [1, 3])
    withdrawal.withdraw_runs(spark, path, table, gone, run)
    assert _rows(curated.curated_bars(spark, table)) == _expected(spark, landed, run, [1, 3])
    assert {r.load_id for r in ingest.read_loaded(spark, path).collect()} == {1, 3}


def test_files_of_mixed_types(spark):
    old, new = fresh_path(spark, "old-files"), fresh_path(spark, "new-files")
    rows = [("2024-01-08", "048120", 1.0, NAN, None, 3.0, v) for v in (1.0, 7.0)]
    for volume, data in (("bigint", rows), ("double", [*rows, (*rows[0][:6], NAN), (*rows[0][:6], None)]), ("int", rows)):
        frame = spark.createDataFrame(data, "date string, ticker string, close double, open double, high double, low double, volume double")
        frame.withColumn("volume", frame.volume.cast(volume)).write.mode("append").partitionBy("ticker").parquet(old)
    found = migration.migrate_dataset(spark, old, new)
    assert found.schema == schemas.DAILY_PRICES
    assert sorted((r.ticker, r.open, r.low, r.volume or 0) for r in found.collect()) == [("048120", None, 3.0, v) for v in (0, 0, 1, 1, 1, 7, 7, 7)]
    assert _rows(migration.migrate_dataset(spark, old, new)) == _rows(found)


def test_unreadable_files_stop_the_migration(spark):
    old, new = fresh_path(spark, "old-files"), fresh_path(spark, "new-files")
    spark.createDataFrame([("2024-01-08", "A", "many")], "date string, ticker string, volume string").write.partitionBy("ticker").parquet(old)
    with pytest.raises(ValueError, match="1 rows are stored"):
        migration.migrate_dataset(spark, old, new)


def test_backfill_plan(spark):
    calendar = [D(2024, 1, 2), D(2024, 1, 31), D(2024, 2, 1), D(2024, 2, 29), D(2024, 3, 1), D(2024, 3, 29), D(2024, 3, 31)]
    landed = quotes(spark, [bar(1, "FULL", d, 1.0) for d in calendar] + [bar(1, "HOLES", calendar[0], 1.0), bar(2, "HOLES", calendar[0], 1.0)]
                    + [bar(1, "GONE", calendar[0], 1.0), bar(1, "NEVER", calendar[0], NAN), bar(1, "HOLES", calendar[2], NAN)])
    listings = spark.createDataFrame([("GONE", D(2024, 2, 1)), ("HOLES", None)], "ticker string, delisted_on date")
    found = sorted(tuple(r) for r in backfills.backfill_plan(landed, listings).collect())
    # A month before 31 March ends on 29 February, a month before that on 29 January.
    assert found == [("GONE", D(2024, 1, 31), D(2024, 1, 31), 1), ("HOLES", D(2024, 2, 29), D(2024, 1, 31), 3),
                     ("HOLES", D(2024, 3, 31), D(2024, 3, 1), 3)]
