"""Streaming ingestion of landed quote files.

Each job reads arriving files with the declared schema and keeps its progress
in a checkpoint, so a stop and restart neither loses nor repeats input:
file sinks commit through their metadata log, and foreachBatch sinks write
idempotently per micro-batch (a replayed batch rewrites the same output).
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickhouse import schemas
from tickhouse.functions.prices import adjusted_bar_columns
from tickhouse.sinks.datasets import committed_attempts, mark_committed
from tickhouse.sinks.tables import upsert_partitioned
from tickhouse.sources.landed import clean_quotes

STREAM_INGEST_SQL = """SELECT strftime(trade_date, '%Y-%m-%d') AS date, ticker,
  CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS close,
  CASE WHEN isnan(open) THEN NULL ELSE open END * (CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END
    / nullif(CASE WHEN isnan(close) THEN NULL ELSE close END, 0)) AS open,
  CASE WHEN isnan(high) THEN NULL ELSE high END * (CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END
    / nullif(CASE WHEN isnan(close) THEN NULL ELSE close END, 0)) AS high,
  CASE WHEN isnan(low) THEN NULL ELSE low END * (CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END
    / nullif(CASE WHEN isnan(close) THEN NULL ELSE close END, 0)) AS low,
  CAST(CASE WHEN isnan(volume) THEN NULL ELSE volume END AS BIGINT) AS volume, load_id
FROM quote_loads"""

STREAM_DEDUPE_SQL = "SELECT DISTINCT * FROM quote_loads"

HOURLY_VOLUME_SQL = """SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start, count(*) AS rows,
  count(DISTINCT ticker) AS tickers, count(DISTINCT load_id) AS loads
FROM quote_loads GROUP BY 1"""

LATEST_KEYS = ["ticker", "trade_date"]
LATEST_ORDER = ["fetched_at", "load_id"]


def quote_stream(spark: SparkSession, path: str, file_pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed quote files arriving in folder ``path`` as a stream, with the
    declared schema; ``file_pattern`` (a glob) picks the quote files when the
    folder also holds other files."""
    reader = spark.readStream.schema(schemas.QUOTE_LOADS)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_stream_ingest(stream: DataFrame, path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Adjust each arriving bar and append it, with its load_id, to the
    ticker-partitioned dataset at ``path`` exactly once.

    A micro-batch is grouped by ticker first, so it adds few files per ticker
    instead of one from every task."""
    bars = stream.select(*adjusted_bar_columns(), "load_id").hint("rebalance", "ticker")
    writer = (bars.writeStream.format("parquet").partitionBy("ticker")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start(path)


def start_stream_dedupe(stream: DataFrame, path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Pass each distinct landed row once: a row equal in every column to an
    earlier-arrived row (null equal to null, NaN equal to NaN) is dropped.

    The rows passed so far are the dataset at ``path`` itself. Equal rows were
    fetched at the same time, so a micro-batch is compared with its own span of
    fetch times only, which the statistics in the files narrow down; a late row
    widens the span. A batch that is replayed after a stop finds what it had
    written and adds the rest."""
    stream.sparkSession.createDataFrame([], stream.schema).write.mode("append").parquet(path)

    def append_new(batch: DataFrame, _epoch: int) -> None:
        first, last = batch.agg(*(F.unix_micros(f("fetched_at")) for f in (F.min, F.max))).first()
        fetched = F.col("fetched_at")
        passed = batch.sparkSession.read.schema(batch.schema).parquet(path).where(
            fetched.isNull() | fetched.between(*(F.timestamp_micros(F.lit(t).cast("long")) for t in (first, last))))
        same = reduce(and_, (F.col(f"new.{c}").eqNullSafe(F.col(f"passed.{c}")) for c in batch.columns))
        (batch.dropDuplicates().alias("new").join(passed.alias("passed"), same, "left_anti")
         .write.mode("append").parquet(path))

    writer = stream.writeStream.foreachBatch(append_new).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_latest_bars(stream: DataFrame, table: str, checkpoint: str,
                      trigger: dict | None = None, buckets: int | None = None) -> StreamingQuery:
    """Keep ``table`` holding the newest copy of every bar as rows stream in.

    A stateful aggregation keeps, per (ticker, trade_date), the copy with the
    greatest (fetched_at, load_id) and the number of copies; each micro-batch
    upserts the keys it changed. Values are absolute, so a replayed batch
    writes the same rows again."""
    clean = clean_quotes(stream)
    values = ["open", "high", "low", "close", "adj_close", "volume"]
    newest = F.max(F.struct("fetched_at", "load_id", *values)).alias("_w")
    agg = clean.groupBy(*LATEST_KEYS).agg(newest, F.count(F.lit(1)).alias("copies"))
    rows = agg.select(*LATEST_KEYS, *[F.col(f"_w.{c}").alias(c) for c in values],
                      F.col("_w.load_id").alias("load_id"), "copies",
                      F.col("_w.fetched_at").alias("fetched_at"))

    def upsert(batch: DataFrame, _epoch: int) -> None:
        upsert_partitioned(batch.sparkSession, table, batch, LATEST_KEYS, LATEST_ORDER,
                           buckets=buckets)

    writer = (rows.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def latest_bars_table(spark: SparkSession, table: str) -> DataFrame:
    """The streamed latest-bars table in its published layout."""
    return spark.table(table).select("ticker", "trade_date", "open", "high", "low", "close",
                                     "adj_close", "volume", "load_id", "copies")


def start_hourly_counts(stream: DataFrame, partials: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Count arriving rows per fetch hour, ticker and run, per micro-batch.

    Each micro-batch writes its partial counts under ``epoch=<id>`` in a
    fresh attempt folder. A replayed batch (same input, by the stream's
    offset log) whose earlier attempt completed writes nothing; readers take
    one committed attempt per batch, so nothing is counted twice and nothing
    is ever removed. No watermark: rows arriving days late still count."""
    def write_partials(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if committed_attempts(spark, f"{partials}/epoch={epoch}/attempt=*"):
            return
        counts = batch.groupBy(
            F.window("fetched_at", "1 hour").start.alias("window_start"), "ticker", "load_id"
        ).agg(F.count(F.lit(1)).alias("rows"))
        target = f"{partials}/epoch={epoch}/attempt={uuid.uuid4().hex[:12]}"
        counts.write.parquet(target)
        mark_committed(spark, target)

    writer = stream.writeStream.foreachBatch(write_partials).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def hourly_volume(spark: SparkSession, partials: str) -> DataFrame:
    """Rows, distinct tickers and distinct runs per one-hour window of fetch
    time, from the streamed partial counts."""
    per_epoch: dict[str, str] = {}
    for folder in committed_attempts(spark, f"{partials}/epoch=*/attempt=*"):
        per_epoch.setdefault(folder.rsplit("/", 1)[0], folder)
    schema = "window_start timestamp, ticker string, load_id bigint, rows bigint"
    if not per_epoch:
        return spark.createDataFrame([], "window_start timestamp, rows bigint, tickers bigint, loads bigint")
    counts = spark.read.schema(schema).parquet(*sorted(per_epoch.values()))
    return counts.groupBy("window_start").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.countDistinct("ticker").alias("tickers"),
        F.countDistinct("load_id").alias("loads"))
