"""Reading daily-prices files whose volume type differs from file to file.

A loader that lets each batch choose its types writes volume as a whole number,
or as a floating-point number when one is missing. Such files cannot be read as
one table. A migration writes a new dataset in which each column has one type;
the old files stay as they are."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickhouse import schemas
from tickhouse.functions.cleaning import nan_to_null, whole_number
from tickhouse.session import materialize
from tickhouse.sinks.datasets import committed_attempts, mark_committed, read_partitioned


def _typed(volume: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(f.name, volume if f.name == "volume" else f.dataType) for f in schemas.DAILY_PRICES])


def read_mixed_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a ticker-partitioned dataset, volume as a whole number however
    each file stores it; NaN becomes null.

    Each type is read by itself, which passes over files of the other one. So it
    does over damaged files: compare the number of rows, as ``migrate_dataset`` does."""
    names = [f.name for f in schemas.DAILY_PRICES]

    def rows(volume: T.DataType) -> DataFrame:
        files = spark.read.schema(_typed(volume)).option("ignoreCorruptFiles", "true").parquet(path)
        return files.select("*", F.col("_metadata.file_path").alias("_file"))
    # Short whole numbers can be read as either type. Storing the count makes Spark read the volumes.
    whole = materialize(rows(T.LongType()).groupBy("_file").agg(F.count("volume").alias("_volumes")), "whole-number-files")
    both = rows(T.LongType()).select(*names).unionByName(
        rows(T.DoubleType()).join(whole, "_file", "left_anti").withColumn("volume", whole_number("volume")).select(*names))
    return both.withColumns({c: nan_to_null(c) for c in ("close", "open", "high", "low")})


def migrate_dataset(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Write the rows of ``old`` to a dataset below ``new`` in which each column
    has one type, partitioned by ticker, and read it back.

    A migration counts once it is complete; one that was stopped is never read,
    and after a complete one nothing is written again. If a file cannot be read,
    the migration fails instead of losing its rows."""
    done = committed_attempts(spark, f"{new}/migration=*")
    if not done:
        folder = f"{new}/migration={uuid.uuid4().hex[:12]}"
        read_mixed_files(spark, old).hint("rebalance", "ticker").write.partitionBy("ticker").parquet(folder)
        stored = spark.read.schema("date string").parquet(old).count()
        written = spark.read.schema("date string").parquet(folder).count()
        if stored != written:
            raise ValueError(f"{stored} rows are stored below {old}, but only {written} could be read")
        mark_committed(spark, folder)
        done = [folder]
    return read_partitioned(spark, done[0])
