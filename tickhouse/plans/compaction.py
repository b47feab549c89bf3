"""Merging the small files that repeated loads leave in the daily-prices dataset.

Every load adds at least one file per ticker. Compaction rewrites only files that
are small for their ticker, into a folder of their own, and then stores a new
list of files: readers switch to the merged files at once. A compaction that was
stopped before is never read. Replaced files stay on disk, for readers that still
use them; what no file list names any more may be removed once they are done."""

from __future__ import annotations

import math
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickhouse import schemas
from tickhouse.operators.runs import RUN_BARS_SQL
from tickhouse.plans.ingest import committed_loads, loaded_places, read_files
from tickhouse.sinks.datasets import store_file_list, stored_files

TARGET_BYTES = 128 << 20
# A task sorts the files of several small tickers, up to about this part of the target.
TASKS_PER_TARGET = 8

# Where every ticker fits one file, in plain SQL (DuckDB dialect).
STORED_TICKERS_SQL = f"""WITH {RUN_BARS_SQL}
SELECT ticker, count(*) AS rows, count(DISTINCT load_id) AS runs, min(date) AS first_date,
  max(date) AS last_date, CAST(1 AS INTEGER) AS files
FROM ab GROUP BY ticker"""


def files_to_merge(files: DataFrame, target_bytes: int) -> DataFrame:
    """``(ticker, file, bytes, pieces)``: the files worth rewriting, and how many
    should take their place.

    All files of a ticker that fits the target become one. Of a larger ticker,
    files under half the target are merged, which always leaves fewer."""
    ticker = Window.partitionBy("ticker")
    small = files.withColumn("_all", F.sum("bytes").over(ticker)).where(
        (F.col("_all") <= target_bytes) | (F.col("bytes") < target_bytes / 2))
    pieces = F.ceil(F.sum("bytes").over(ticker) / F.lit(target_bytes)).cast("int")
    return (small.select("ticker", "file", "bytes", pieces.alias("pieces"), F.count("*").over(ticker).alias("_n"))
            .where("_n > 1").drop("_n"))


def compact(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge small files of the dataset that ``ingest.load_new_runs`` keeps at
    ``path``; returns how many files were replaced.

    Rows, their values and their batch do not change, and no ticker gets more
    files. Calling this again without new loads changes nothing. No load may
    write to ``path`` meanwhile. The driver handles file names, never rows."""
    replaced = 0
    while True:
        live = loaded_places(spark, path)
        if not live:
            return replaced
        files = stored_files(read_files(spark, path, live))
        merge = files_to_merge(files, target_bytes).collect()
        if not merge:
            return replaced
        old = {unquote(r.file) for r in merge}
        pieces = {r.ticker: r.pieces for r in merge}
        tasks = max(*pieces.values(), math.ceil(TASKS_PER_TARGET * sum(r.bytes for r in merge) / target_bytes))
        # All copies of a day go to one piece; pieces of a ticker to different tasks.
        counts = spark.createDataFrame(list(pieces.items()), "_ticker string, pieces int")
        task = F.pmod(F.pmod(F.xxhash64("ticker"), F.lit(tasks)) + F.pmod(F.xxhash64("date"), F.col("pieces")), F.lit(tasks))
        folder = f"batch=merged-{uuid.uuid4().hex[:12]}"
        rows = read_files(spark, path, sorted(old)).join(counts, F.col("ticker").eqNullSafe(F.col("_ticker")))
        (rows.repartitionById(tasks, task.cast("int")).sortWithinPartitions("ticker", "date")
         .select(*schemas.DAILY_PRICES_WITH_LOAD.names, F.col("batch").alias("loaded_in"))
         .write.partitionBy("ticker").parquet(f"{path}/{folder}"))
        kept = {unquote(r.file) for r in files.select("file").collect()} - old
        new = {unquote(r.file) for r in stored_files(read_files(spark, path, [folder])).collect()}
        folders = [r.folder for r in committed_loads(spark, path).select("folder").distinct().collect()]
        store_file_list(spark, path, folders, sorted(kept | new))
        replaced += len(old)


def stored_tickers(spark: SparkSession, path: str) -> DataFrame:
    """Per ticker: rows, runs, first and last date, and files that hold them."""
    rows = read_files(spark, path, loaded_places(spark, path))
    per_file = rows.groupBy("ticker", "load_id", F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("rows"), F.min("date").alias("first"), F.max("date").alias("last"))
    return per_file.groupBy("ticker").agg(
        F.sum("rows").alias("rows"), F.countDistinct("load_id").alias("runs"), F.min("first").alias("first_date"),
        F.max("last").alias("last_date"), F.countDistinct("file").cast("int").alias("files"))
