"""Taking faulty runs back out of the daily-prices dataset and the curated table."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse import schemas
from tickhouse.operators.runs import MERGE_LATEST_BARS_SQL
from tickhouse.plans.curated import CURATED_KEYS, CURATED_ORDER
from tickhouse.plans.ingest import committed_loads, loaded_places, read_files
from tickhouse.session import materialize
from tickhouse.sinks.datasets import COMMIT_SUFFIX, store_file_list, stored_files
from tickhouse.sinks.tables import BUCKET_COLUMN, finish_replacement, keyed_rows, newest_rows, stage_replacement

# The curated table without the runs of June and July 2024, in plain SQL (DuckDB dialect).
REMAINING_BARS_SQL = MERGE_LATEST_BARS_SQL.replace("FROM fetch_runs)", """FROM fetch_runs
       WHERE (started_at >= '2024-06-01' AND started_at < '2024-08-01') IS NOT TRUE)""")


def _remember(spark: SparkSession, path: str, withdrawn: DataFrame) -> None:
    """Count runs that were never loaded as loaded, by a batch without rows, so
    that no later load brings them in."""
    unknown = withdrawn.join(committed_loads(spark, path).select("load_id"), "load_id", "left_anti")
    if not unknown.isEmpty():
        folder = f"batch=withdrawn-{uuid.uuid4().hex[:12]}"
        spark.createDataFrame([], schemas.DAILY_PRICES_WITH_LOAD).write.partitionBy("ticker").parquet(f"{path}/{folder}")
        unknown.select(F.lit(folder).alias("folder"), "load_id").coalesce(1).write.parquet(f"{path}/{folder}{COMMIT_SUFFIX}")


def withdraw_runs(spark: SparkSession, path: str, table: str, withdrawn: DataFrame, runs: DataFrame) -> int:
    """Remove the runs in ``withdrawn`` (by ``load_id``) from the dataset that
    ``ingest.load_new_runs`` keeps at ``path`` and from the curated ``table``;
    returns how many files were replaced.

    Only files that hold a withdrawn row are rewritten. A curated bar of a
    withdrawn run gets the values of the last remaining run that loaded it, or
    disappears. ``runs`` tells when each run started. Readers of both see the
    change at the same moment, when the new list of files is stored; a withdrawal
    stopped before that changed nothing, one stopped later is completed by the
    next change. Replaced files stay on disk. Nothing else may write meanwhile."""
    withdrawn = materialize(withdrawn.select("load_id").distinct(), "withdrawn-runs")
    finish_replacement(spark, table)
    _remember(spark, path, withdrawn)
    rows = read_files(spark, path, loaded_places(spark, path))
    files = {unquote(r.file) for r in stored_files(rows).collect()}
    hit = rows.select("ticker", "load_id", "_metadata").join(withdrawn, "load_id", "left_semi")
    old = {unquote(r.file) for r in stored_files(hit).collect()}
    current = keyed_rows(spark, table)
    lost = materialize(current.join(withdrawn, "load_id", "left_semi").select(*CURATED_KEYS, BUCKET_COLUMN), "withdrawn-bars")
    if not old and lost.isEmpty():
        return 0
    folder, new = f"batch=merged-{uuid.uuid4().hex[:12]}", set()
    if old:
        (read_files(spark, path, sorted(old)).join(withdrawn, "load_id", "left_anti").hint("rebalance", "ticker")
         .select(*schemas.DAILY_PRICES_WITH_LOAD.names, F.col("batch").alias("loaded_in"))
         .write.partitionBy("ticker").parquet(f"{path}/{folder}"))
        new = {unquote(r.file) for r in stored_files(read_files(spark, path, [folder])).collect()}
    files = sorted(files - old | new)
    started = runs.groupBy("load_id").agg(F.max("started_at").alias("started_at"))
    others = read_files(spark, path, files).join(lost, CURATED_KEYS).join(started, "load_id")
    restored = newest_rows(others, CURATED_KEYS, CURATED_ORDER, current.columns)
    touched = lost.select(BUCKET_COLUMN).distinct()
    kept = current.join(touched, BUCKET_COLUMN, "left_semi").join(withdrawn, "load_id", "left_anti")
    name = uuid.uuid4().hex[:12]
    stage_replacement(spark, table, kept.unionByName(restored), touched, after=f"{path}/files={name}")
    folders = [r.folder for r in committed_loads(spark, path).select("folder").distinct().collect()]
    store_file_list(spark, path, folders, files, name)
    finish_replacement(spark, table)
    return len(old)
