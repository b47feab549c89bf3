"""Curated tables over the daily-prices data: a keyed one-bar-per-day table
maintained by upserts, and a catalog table registered over the dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickhouse import schemas
from tickhouse.functions.prices import adjusted_bar_columns
from tickhouse.operators.runs import run_bars
from tickhouse.sinks.tables import create_database, keyed_rows, upsert_partitioned

CURATED_KEYS = ["ticker", "date"]
# The run order decides which run's values a key keeps.
CURATED_ORDER = ["started_at", "load_id"]


def merge_runs(spark: SparkSession, table: str, quotes: DataFrame, runs: DataFrame,
               buckets: int | None = None) -> None:
    """Upsert the given runs' adjusted bars into the curated ``table``.

    For each (ticker, date) the values of the latest run in (started_at,
    load_id) order win, whether runs arrive one by one or in batches;
    merging a run again changes nothing; rows are never deleted."""
    bars = run_bars(quotes, runs).select(*adjusted_bar_columns(), "load_id", "started_at")
    upsert_partitioned(spark, table, bars, CURATED_KEYS, CURATED_ORDER, buckets=buckets)


def curated_bars(spark: SparkSession, table: str) -> DataFrame:
    """The curated table in the daily-prices layout plus the writing run."""
    return keyed_rows(spark, table).select(*schemas.DAILY_PRICE_COLUMNS, "load_id")


def register_dataset(spark: SparkSession, database: str, table: str, path: str,
                     schema=schemas.DAILY_PRICES_WITH_LOAD,
                     database_location: str | None = None) -> DataFrame:
    """Register the ticker-partitioned dataset at ``path`` as a catalog table
    with every partition visible, and read it back through SQL.

    The declared column types keep ticker a string, so 048120 keeps its
    leading zero."""
    create_database(spark, database, database_location)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    name = f"`{database}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"PARTITIONED BY (ticker) LOCATION '{path}'")
    spark.catalog.recoverPartitions(f"{database}.{table}")
    names = ", ".join(f"`{f.name}`" for f in schema.fields)
    return spark.sql(f"SELECT {names} FROM {name}")
