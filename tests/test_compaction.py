"""Merging small files: nothing is lost, and a stop at any point does no harm."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.builders import D, bar, quotes, runs, ts
from tickhouse.plans import compaction, ingest
from tickhouse.session import fresh_path


def _loaded(spark):
    """Three loads of a few tickers, one with a name that paths escape."""
    path = fresh_path(spark, "compaction-test")
    tickers = ["048120", "A/B %C", "IDXA"]
    days = [D(2024, 1, d) for d in range(2, 30)]
    for load in (1, 2, 3):
        rows = [bar(load, t, d, 10.0 * load + i) for t in tickers for i, d in enumerate(days)]
        run = runs(spark, [(load, "w", tickers, "1mo", D(2024, 1, 31), ts(D(2024, 2, load)))])
        ingest.load_new_runs(quotes(spark, rows + rows[:3]), run, path)
    return path


def _rows(spark, path):
    return Counter(map(tuple, ingest.read_loaded(spark, path).collect()))


def test_one_file_for_each_ticker(spark):
    path = _loaded(spark)
    before = _rows(spark, path)
    assert {r.ticker: r.files for r in compaction.stored_tickers(spark, path).collect()} == {"048120": 3, "A/B %C": 3, "IDXA": 3}
    assert compaction.compact(spark, path) == 9 and compaction.compact(spark, path) == 0
    after = {r.ticker: (r.rows, r.runs, r.first_date, r.last_date, r.files) for r in compaction.stored_tickers(spark, path).collect()}
    assert after == {"048120": (93, 3, "2024-01-02", "2024-01-29", 1), "A/B %C": (84, 3, "2024-01-02", "2024-01-29", 1),
                     "IDXA": (84, 3, "2024-01-02", "2024-01-29", 1)}
    assert _rows(spark, path) == before
    # Loads go on after it; known runs stay known.
    more = quotes(spark, [bar(4, "IDXA", D(2024, 1, 30), 1.0), bar(3, "IDXA", D(2024, 1, 30), 1.0)])
    seen = runs(spark, [(i, "w", ["IDXA"], "1mo", D(2024, 1, 31), ts(D(2024, 2, i))) for i in (3, 4)])
    assert ingest.load_new_runs(more, seen, path) == 4
    assert compaction.compact(spark, path) == 2 and sum(_rows(spark, path).values()) == sum(before.values()) + 1


def test_small_target_never_adds_files(spark):
    path = _loaded(spark)
    before = _rows(spark, path)
    largest = max(r.bytes for r in compaction.stored_files(ingest.read_files(spark, path, ingest.loaded_places(spark, path))).collect())
    compaction.compact(spark, path, 2 * largest + 10)
    assert all(r.files <= 2 for r in compaction.stored_tickers(spark, path).collect()) and _rows(spark, path) == before
    assert compaction.compact(spark, path, 1) == 0


def test_tickers_that_fit_one_target_are_sorted_by_several_tasks(spark):
    path = _loaded(spark)
    before = _rows(spark, path)
    total = sum(r.bytes for r in compaction.stored_files(ingest.read_files(spark, path, ingest.loaded_places(spark, path))).collect())
    compaction.compact(spark, path, total)
    files = compaction.stored_files(ingest.read_files(spark, path, ingest.loaded_places(spark, path))).collect()
    assert len(files) == 3 and len({r.file.split("part-")[1][:5] for r in files}) > 1 and _rows(spark, path) == before


@pytest.mark.parametrize("stopped", ["write", "store_file_list"])
def test_stopped_compaction_changes_nothing(spark, monkeypatch, stopped):
    path = _loaded(spark)
    before = _rows(spark, path)

    def stop(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as patch:
        patch.setattr(compaction, "store_file_list" if stopped == "store_file_list" else "stored_files", stop)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact(spark, path)
    assert _rows(spark, path) == before
    assert compaction.compact(spark, path) == 9 and _rows(spark, path) == before


def test_files_to_merge(spark):
    files = spark.createDataFrame([("FITS", "a", 60), ("FITS", "b", 30), ("ONE", "c", 5), ("LARGE", "d", 100), ("LARGE", "e", 49),
                                   ("LARGE", "f", 40), ("LARGE", "g", 45), ("TWO", "h", 90), ("TWO", "i", 20)],
                                  "ticker string, file string, bytes long")
    found = {(r.ticker, r.file, r.pieces) for r in compaction.files_to_merge(files, 100).collect()}
    assert found == {("FITS", "a", 1), ("FITS", "b", 1), ("LARGE", "e", 2), ("LARGE", "f", 2), ("LARGE", "g", 2)}


def test_batches_count_calls(spark):
    path = fresh_path(spark, "calls-test")
    run = runs(spark, [(1, "w", ["A"], "1mo", D(2024, 1, 31), ts(D(2024, 2, 1)))])
    landed = quotes(spark, [bar(1, "A", D(2024, 1, 10), 5.0)])
    # The first call finds nothing; the rows of the second are of batch 2.
    assert ingest.load_new_runs(landed, run.limit(0), path, batch=1) == 0
    assert ingest.load_new_runs(landed, run, path, batch=2) == 2
    assert [r.batch for r in ingest.read_loaded(spark, path).collect()] == [2]
