"""Replays, upserts and streams: restarts neither lose nor repeat work."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import D, bar, quotes, ts
from tickhouse import jobs, schemas
from tickhouse.operators.copies import latest_bars
from tickhouse.operators.runs import adjusted_run_bars
from tickhouse.plans import curated, ingest
from tickhouse.session import fresh_path
from tickhouse.sinks.datasets import read_partitioned
from tickhouse.sinks.tables import create_database
from tickhouse.sources.landed import read_table
from tickhouse.streaming import quotes as streams


def _multiset(df, columns=None):
    columns = columns or df.columns
    return sorted(repr(tuple(r)) for r in df.select(*columns).collect())


def test_replay_equals_run_bars(spark, tiny_dir):
    q, r = read_table(spark, tiny_dir, "quote_loads"), read_table(spark, tiny_dir, "fetch_runs")
    path = fresh_path(spark, "replay")
    outcomes = ingest.replay_runs(q, r, path)
    got = ingest.read_replayed(spark, path)
    assert _multiset(got) == _multiset(adjusted_run_bars(q, r), got.columns)
    assert outcomes.agg(F.sum("rows")).first()[0] == got.count()


def test_loads_append_new_runs_once_across_stops(spark, tiny_dir, monkeypatch):
    q, r = read_table(spark, tiny_dir, "quote_loads"), read_table(spark, tiny_dir, "fetch_runs")
    path = fresh_path(spark, "loads")
    half = r.where(F.col("load_id") % 2 == 0)
    assert ingest.load_new_runs(q, half, path) == 1
    with monkeypatch.context() as stopped:  # the batch is written, its list of runs is not
        stopped.setattr(ingest, "COMMIT_SUFFIX", "/no-such:scheme://")
        try:
            ingest.load_new_runs(q, r, path)
        except Exception:
            pass
    got = ingest.read_loaded(spark, path)
    assert _multiset(got.drop("batch")) == _multiset(adjusted_run_bars(q, half), got.drop("batch").columns)
    assert ingest.load_new_runs(q, r, path) == 2
    assert ingest.load_new_runs(q, r, path) == 0
    got = ingest.read_loaded(spark, path)
    assert _multiset(got.drop("batch")) == _multiset(adjusted_run_bars(q, r), got.drop("batch").columns)
    assert got.where((F.col("batch") == 1) != (F.col("load_id") % 2 == 0)).isEmpty()


def test_upsert_finishes_a_stopped_replacement(spark, tiny_dir):
    from tickhouse.sinks import tables
    create_database(spark, "stop_test", fresh_path(spark, "stop-db"))
    rows = spark.range(20).select(F.col("id").cast("string").alias("ticker"), F.lit(1).alias("version"))
    tables.upsert_partitioned(spark, "stop_test.t", rows, ["ticker"], ["version"], buckets=3)
    # A replacement that was staged, and stopped after it had emptied the table.
    staged = fresh_path(spark, "stopped")
    spark.table("stop_test.t").write.partitionBy(tables.BUCKET_COLUMN).parquet(staged)
    spark.sql(f"ALTER TABLE stop_test.t SET TBLPROPERTIES ('{tables.STAGED_PROPERTY}' = '{staged}')")
    spark.sql("TRUNCATE TABLE stop_test.t")
    tables.upsert_partitioned(spark, "stop_test.t", rows.limit(1).withColumn("version", F.lit(2)), ["ticker"], ["version"])
    assert sorted(r.version for r in spark.table("stop_test.t").collect()) == [1] * 19 + [2]


def test_merge_is_idempotent_and_batch_independent(spark, tiny_dir):
    q, r = read_table(spark, tiny_dir, "quote_loads"), read_table(spark, tiny_dir, "fetch_runs")
    create_database(spark, "merge_test", fresh_path(spark, "merge-db"))
    all_at_once, one_by_one = "merge_test.all_runs", "merge_test.by_batch"
    curated.merge_runs(spark, all_at_once, q, r, buckets=4)
    ordered = [row.load_id for row in r.orderBy("started_at", "load_id").collect()]
    half = len(ordered) // 2
    # The second merge asks for another bucket count; the table keeps its own.
    for buckets, ids in ((4, ordered[:half]), (8, ordered[half:])):
        curated.merge_runs(spark, one_by_one, q, r.where(F.col("load_id").isin(ids)), buckets=buckets)
    a = curated.curated_bars(spark, all_at_once)
    before = _multiset(a)
    assert before == _multiset(curated.curated_bars(spark, one_by_one))
    # Merging an early run again changes nothing.
    curated.merge_runs(spark, all_at_once, q, r.where(F.col("load_id") == ordered[0]), buckets=4)
    a = curated.curated_bars(spark, all_at_once)
    assert _multiset(a) == before
    keys = a.select("ticker", "date").distinct().count()
    assert keys == a.count()


def _landing(spark, tiny_dir, parts):
    """Copies the landed rows into ``parts`` files in a fresh landing folder,
    newest fetches first so arrival order differs from fetch order."""
    q = read_table(spark, tiny_dir, "quote_loads")
    order = Window.orderBy(F.col("fetched_at").desc(), "load_id", "ticker", "trade_date")
    rows = q.withColumn("_part", F.ntile(parts).over(order))
    landing = fresh_path(spark, "landing").replace("file:", "")
    staged = landing + "-all"
    rows.write.partitionBy("_part").parquet(staged)
    os.makedirs(landing)
    return q, staged, landing


def _arrive(staged, landing, part):
    src = os.path.join(staged, f"_part={part}")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(src, name), os.path.join(landing, f"p{part}-{name}"))


def test_stream_ingest_and_dedupe_across_restart(spark, tiny_dir):
    q, staged, landing = _landing(spark, tiny_dir, 2)
    out, dedup = fresh_path(spark, "s-out"), fresh_path(spark, "s-dedup")
    for part in (1, 2):
        _arrive(staged, landing, part)
        streams.start_stream_ingest(streams.quote_stream(spark, landing), out, out + "-cp").awaitTermination()
        streams.start_stream_dedupe(streams.quote_stream(spark, landing), dedup, dedup + "-cp").awaitTermination()
    got = spark.read.schema(schemas.DAILY_PRICES_WITH_LOAD).parquet(out)
    from tickhouse.functions.prices import adjusted_bar_columns
    assert _multiset(got) == _multiset(q.select(*adjusted_bar_columns(), "load_id"), got.columns)
    files = spark.read.parquet(out).select("ticker", F.input_file_name()).distinct().groupBy("ticker").count()
    assert files.where("count > 2").isEmpty()  # one of each micro-batch
    # Without its progress the stream takes everything in again, and adds nothing.
    for _ in range(2):
        d = read_partitioned(spark, dedup, schemas.QUOTE_LOADS)
        assert _multiset(d) == _multiset(q.distinct(), d.columns)
        streams.start_stream_dedupe(streams.quote_stream(spark, landing), dedup, dedup + "-new").awaitTermination()


def test_streaming_latest_and_hourly_across_restart(spark, tiny_dir):
    q, staged, landing = _landing(spark, tiny_dir, 2)
    create_database(spark, "stream_test", fresh_path(spark, "stream-db"))
    table = "stream_test.latest"
    root = fresh_path(spark, "s-latest")
    for part in (1, 2):
        _arrive(staged, landing, part)
        streams.start_latest_bars(streams.quote_stream(spark, landing), table, root + "/cp",
                                  buckets=4).awaitTermination()
        streams.start_hourly_counts(streams.quote_stream(spark, landing), root + "/partials",
                                    root + "/hcp").awaitTermination()
    got = streams.latest_bars_table(spark, table)
    assert _multiset(got) == _multiset(latest_bars(q), got.columns)
    hourly = streams.hourly_volume(spark, root + "/partials")
    want = q.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("ticker").alias("tickers"),
        F.countDistinct("load_id").alias("loads"))
    assert _multiset(hourly) == _multiset(want, hourly.columns)


def test_watchlist_index_salting_keeps_results(spark, small_dir):
    from tickhouse import jobs
    from tickhouse.operators.runs import watchlist_index
    rets, runs_df = jobs._returns(spark, small_dir), read_table(spark, small_dir, "fetch_runs")
    plain = watchlist_index(rets, runs_df, salt_rows=1_000_000)
    # One watchlist per salt: every shared symbol is spread over salts.
    salted = watchlist_index(rets, runs_df, salt_rows=1)
    assert _multiset(plain.select("watchlist", "trade_date", "members")) == \
        _multiset(salted.select("watchlist", "trade_date", "members"))
    a = {(r.watchlist, r.trade_date): r.level for r in plain.collect()}
    b = {(r.watchlist, r.trade_date): r.level for r in salted.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) <= 1e-9 * abs(a[k]) for k in a)


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_a_table_of_one_or_more_files(spark, tmp_path, files):
    rows = [bar(i, "AAA", D(2024, 1, 1 + i % 3), 10.0 + i, fetched=ts(D(2024, 2, 1 + i))) for i in range(9)]
    table = tmp_path / "quote_loads.parquet"
    quotes(spark, rows).repartition(files).write.parquet(str(tmp_path / "landed" if files == 1 else table))
    if files == 1:
        shutil.copy(next((tmp_path / "landed").glob("*.parquet")), table)
    streamed = {tuple(r) for r in jobs.streaming_latest_bars(spark, str(tmp_path)).collect()}
    assert streamed == {tuple(r) for r in jobs.latest_bars(spark, str(tmp_path)).collect()} and len(streamed) == 3
    assert jobs.quote_stream_ingest(spark, str(tmp_path)).count() == 9
