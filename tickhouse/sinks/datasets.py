"""Path-based Parquet datasets partitioned by ticker.

Appends never remove files: each write adds new uniquely named files under
``ticker=<symbol>/``. Rows are rebalanced by ticker before the write so a
symbol gets few files per load, while adaptive execution splits a hot
symbol's partition over several tasks instead of one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickhouse import schemas


@dataclass
class AppendResult:
    """Outcome of one append: ``written`` rows, or a status saying why not."""
    status: str
    rows: int


def append_partitioned(df: DataFrame, path: str, partition_by: str = "ticker",
                       check_empty: bool = True) -> AppendResult:
    """Append ``df`` to the dataset at ``path``, one directory per partition
    value; the row count is observed during the write, not by a second scan.

    An empty input writes nothing and creates no directory."""
    if check_empty and df.isEmpty():
        return AppendResult("nothing_to_save", 0)
    obs = Observation("append")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (observed.hint("rebalance", partition_by)
     .write.mode("append").partitionBy(partition_by).parquet(path))
    return AppendResult("saved", int(obs.get["rows"]))


def read_partitioned(spark: SparkSession, path: str,
                     schema: T.StructType = schemas.DAILY_PRICES) -> DataFrame:
    """Read a ticker-partitioned dataset with an explicit schema.

    Declaring the schema keeps partition values as the exact strings written
    (048120 keeps its zero) and returns columns in the declared order."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


COMMIT_SUFFIX = ".committed"


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Record that the write to ``folder`` completed: a small marker written
    next to it, only after the data write itself returned."""
    marker = spark.range(1).select(F.lit(folder).alias("folder"))
    marker.write.parquet(folder + COMMIT_SUFFIX)


def committed_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` (a glob) whose write completed, as
    recorded by :func:`mark_committed`. Writers that may be retried put each
    attempt in a fresh folder and readers take only committed ones, so
    nothing written earlier ever has to be removed."""
    try:
        rows = (spark.read.schema("folder string").parquet(pattern.rstrip("/") + COMMIT_SUFFIX)
                .collect())
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted({r.folder for r in rows})


def stored_files(rows: DataFrame) -> DataFrame:
    """``(ticker, file, bytes)`` of the files that rows are read from; ``file``
    is relative to the dataset: folder, partition and name, as in its URL."""
    files = rows.select("ticker", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")).distinct()
    return files.withColumn("file", F.substring_index("file", "/", -3))


FILE_LIST = "version int, folder string, file string"


def newest_file_list(spark: SparkSession, path: str) -> DataFrame:
    """``(folder, file)`` of the newest file list below ``path``: the files that
    hold rows, and (without a file) the folders that they stand for."""
    try:
        lists = spark.read.schema(FILE_LIST).parquet(f"{path}/files=*")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "folder string, file string")
    newest = lists.agg(F.max("version")).first()[0]
    return lists.where(F.col("version") == F.lit(newest)).select("folder", "file")


def is_stored(spark: SparkSession, folder: str) -> bool:
    """Whether a write of at least one row to ``folder`` was completed."""
    try:
        return not spark.read.parquet(folder).isEmpty()
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False


def store_file_list(spark: SparkSession, path: str, folders: list[str], files: list[str], name: str | None = None) -> None:
    """Make ``files`` all that readers see of ``folders``. The list is one file,
    so readers have either the old files or the new ones, never a mixture. It is
    kept below ``path`` in a folder ``files=`` with ``name``."""
    try:
        last = spark.read.schema(FILE_LIST).parquet(f"{path}/files=*").agg(F.max("version")).first()[0] or 0
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        last = 0
    rows = [(last + 1, f, None) for f in folders] + [(last + 1, None, f) for f in files]
    (spark.createDataFrame(rows, FILE_LIST).coalesce(1)
     .write.parquet(f"{path}/files={name or uuid.uuid4().hex[:12]}"))
