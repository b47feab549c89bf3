"""Quote ingestion: one run, every run, and daily loads of what is new.

A run loads its own landed rows for its requested symbols and trailing
window, adjusts prices, normalises columns and appends them to a Parquet
dataset partitioned by ticker. Replaying all runs is one declarative plan
(a join of the landed rows with the runs), not a loop of per-run jobs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickhouse import schemas
from tickhouse.functions.prices import adjusted_bar_columns
from tickhouse.operators.reshape import classify_symbols, wide_to_long
from tickhouse.operators.runs import adjusted_run_bars, load_outcomes, run_bars
from tickhouse.sinks.datasets import COMMIT_SUFFIX, append_partitioned, newest_file_list, read_partitioned

# Long adjusted bars of the newest wide frame, in plain SQL (DuckDB dialect),
# for the fixed six-symbol watchlist whose 048120 group lacks volume.
WIDE_QUOTE_INGEST_SQL = "WITH f AS (SELECT * FROM wide_quotes WHERE fetch_id = " \
    "(SELECT arg_max(fetch_id, (fetched_at, fetch_id)) FROM wide_quotes)) " + " UNION ALL ".join(
        f"""SELECT strftime(date, '%Y-%m-%d') AS date, '{s}' AS ticker,
  CASE WHEN isnan(sym_{k}_adj_close) THEN NULL ELSE sym_{k}_adj_close END AS close,
  CASE WHEN isnan(sym_{k}_open) THEN NULL ELSE sym_{k}_open END
    * (CASE WHEN isnan(sym_{k}_adj_close) THEN NULL ELSE sym_{k}_adj_close END
       / nullif(CASE WHEN isnan(sym_{k}_close) THEN NULL ELSE sym_{k}_close END, 0)) AS open,
  CASE WHEN isnan(sym_{k}_high) THEN NULL ELSE sym_{k}_high END
    * (CASE WHEN isnan(sym_{k}_adj_close) THEN NULL ELSE sym_{k}_adj_close END
       / nullif(CASE WHEN isnan(sym_{k}_close) THEN NULL ELSE sym_{k}_close END, 0)) AS high,
  CASE WHEN isnan(sym_{k}_low) THEN NULL ELSE sym_{k}_low END
    * (CASE WHEN isnan(sym_{k}_adj_close) THEN NULL ELSE sym_{k}_adj_close END
       / nullif(CASE WHEN isnan(sym_{k}_close) THEN NULL ELSE sym_{k}_close END, 0)) AS low,
  CAST(CASE WHEN isnan(sym_{k}_volume) THEN NULL ELSE sym_{k}_volume END AS BIGINT) AS volume
FROM f""" for s, k in [("IDXA", "idxa"), ("QTMX", "qtmx"), ("BRV.B", "brv_b"),
                       ("NOVA-W", "nova_w"), ("KEL", "kel")])


@dataclass
class IngestReport:
    """What one ingest did: saved, no_data or nothing_to_save; rows appended;
    requested symbols without rows; wide symbols rejected with a reason."""
    status: str
    rows: int = 0
    absent: list[str] = field(default_factory=list)
    rejected: list[tuple[str, str]] = field(default_factory=list)


def newest_landed_run(quotes: DataFrame, runs: DataFrame) -> int | None:
    """The load_id of the most recently started run that landed any rows."""
    landed = runs.join(quotes.select("load_id").distinct(), "load_id", "left_semi")
    row = landed.select(F.max_by("load_id", F.struct("started_at", "load_id"))).first()
    return None if row is None else row[0]


def ingest_run(quotes: DataFrame, runs: DataFrame, load_id: int, path: str) -> IngestReport:
    """Ingest run ``load_id``: its requested symbols (cleaned; symbols without
    rows skipped) inside its trailing window, adjusted, in the daily-prices
    layout, appended to ``path`` partitioned by ticker.

    Nothing is written, and no directory created, when no row qualifies."""
    own = quotes.where(F.col("load_id") == F.lit(load_id))
    run = runs.where(F.col("load_id") == F.lit(load_id))
    if run.isEmpty():
        raise ValueError(f"unknown run {load_id}")
    outcome = load_outcomes(own, run).first()
    if outcome["status"] != "saved":
        return IngestReport(outcome["status"], 0, list(outcome["absent"]))
    bars = run_bars(own, run).select(*adjusted_bar_columns())
    result = append_partitioned(bars, path, check_empty=False)
    return IngestReport(result.status, result.rows, list(outcome["absent"]))


def ingest_wide_frame(wide: DataFrame, fetch_id: int, symbols: Sequence[str], path: str) -> IngestReport:
    """Turn one provider wide frame into long adjusted bars and append them.

    Symbols with every field are usable; symbols with none are skipped;
    symbols lacking some are rejected with a reason. All-null bars are kept.
    Nothing is written when no symbol is usable or the frame has no rows."""
    usable, rejected, absent = classify_symbols(wide.columns, symbols)
    if not usable:
        return IngestReport("nothing_to_save", 0, absent, rejected)
    frame = wide.where(F.col("fetch_id") == F.lit(fetch_id))
    long = wide_to_long(frame, usable, keys=("date",))
    bars = long.select(*adjusted_bar_columns(date="date"))
    result = append_partitioned(bars, path)
    status = "no_data" if result.status == "nothing_to_save" else result.status
    return IngestReport(status, result.rows, absent, rejected)


def replay_runs(quotes: DataFrame, runs: DataFrame, path: str,
                outcome_path: str | None = None) -> DataFrame:
    """Replay every run as a daily ingest into the dataset at ``path``.

    All runs' rows are appended in one write, each tagged with its load_id, so
    a bar fetched by k runs is stored k times with its own run's values. The
    per-run outcome is computed from what was written and, when
    ``outcome_path`` is given, stored there (a new location: an existing one
    is an error, never replaced). Returns the outcomes."""
    bars = adjusted_run_bars(quotes, runs)
    result = append_partitioned(bars, path)
    spark = quotes.sparkSession
    if result.status == "saved":
        loaded = read_partitioned(spark, path, schemas.DAILY_PRICES_WITH_LOAD).select("load_id", "ticker")
    else:
        loaded = spark.createDataFrame([], "load_id bigint, ticker string")
    outcomes = load_outcomes(quotes, runs, loaded)
    if outcome_path:
        outcomes.write.mode("errorifexists").parquet(outcome_path)
        outcomes = spark.read.parquet(outcome_path)
    return outcomes


def committed_loads(spark: SparkSession, path: str) -> DataFrame:
    """``(folder, load_id)`` for every run in a completed load into ``path``."""
    schema = "folder string, load_id bigint"
    try:
        return spark.read.schema(schema).parquet(f"{path}/batch=*{COMMIT_SUFFIX}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).selectExpr("CAST(NULL AS string) AS folder", "id AS load_id")


def load_new_runs(quotes: DataFrame, runs: DataFrame, path: str, batch: int | None = None) -> int:
    """Append the rows of every run that no completed load into ``path`` has.

    Returns the number of the new batch, or 0 when there was nothing new. It is
    ``batch`` where the caller counts its calls, else one more than the last. A
    batch is written to a folder of its own, partitioned by ticker, and counts
    from the moment its list of runs is stored beside it in one file. A load
    that was stopped before is never read, so calling this again loads its runs
    anew, once. A run without rows is looked at again by the next call. Only one
    load may write to ``path`` at a time."""
    spark = quotes.sparkSession
    loaded = committed_loads(spark, path)
    new = adjusted_run_bars(quotes, runs.join(loaded.select("load_id"), "load_id", "left_anti"))
    if batch is None:
        batch = (loaded.agg(F.max(batch_number(F.col("folder")))).first()[0] or 0) + 1
    folder = f"batch={batch}-{uuid.uuid4().hex[:12]}"
    new.hint("rebalance", "ticker").write.partitionBy("ticker").parquet(f"{path}/{folder}")
    written = spark.read.schema("load_id bigint").parquet(f"{path}/{folder}").distinct()
    if written.isEmpty():
        return 0
    (written.select(F.lit(folder).alias("folder"), "load_id").coalesce(1)
     .write.parquet(f"{path}/{folder}{COMMIT_SUFFIX}"))
    return batch


def batch_number(folder: Column) -> Column:
    """The batch that a folder such as ``batch=3-0123456789ab`` holds."""
    return F.regexp_extract(folder, r"^(?:batch=)?(\d+)-", 1).try_cast("int")


def read_files(spark: SparkSession, path: str, places: list[str]) -> DataFrame:
    """Rows of folders or files below ``path``, with the ``batch`` that appended
    them: merged files keep it in a column, the others in their folder's name."""
    schema = T.StructType([*schemas.DAILY_PRICES_WITH_LOAD.fields, T.StructField("loaded_in", T.IntegerType()),
                           T.StructField("batch", T.StringType())])
    if places:
        rows = spark.read.schema(schema).option("basePath", path).parquet(*(f"{path}/{p}" for p in places))
    else:
        rows = spark.createDataFrame([], schema)
    return rows.withColumn("batch", F.coalesce("loaded_in", batch_number(F.col("batch")))).drop("loaded_in")


def loaded_places(spark: SparkSession, path: str) -> list[str]:
    """What holds the rows of completed loads: the files of the newest file list
    and the folders of loads that came after it."""
    listed = newest_file_list(spark, path).collect()
    covered = {r.folder for r in listed if r.file is None}
    folders = committed_loads(spark, path).select("folder").distinct().collect()
    return sorted({r.folder for r in folders} - covered) + sorted(r.file for r in listed if r.file)


def read_loaded(spark: SparkSession, path: str) -> DataFrame:
    """All rows of completed loads, with the ``batch`` that appended them."""
    return read_files(spark, path, loaded_places(spark, path)).select(*schemas.DAILY_PRICES_WITH_LOAD.names, "batch")


def read_replayed(spark: SparkSession, path: str) -> DataFrame:
    """The replayed dataset (date, ticker, prices, volume, load_id)."""
    return read_partitioned(spark, path, schemas.DAILY_PRICES_WITH_LOAD)
