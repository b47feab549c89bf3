"""Quarantine of landed bars that break price and volume rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.operators.coverage import broken_rules

VIOLATION_SCHEMA = "load_id bigint, ticker string, trade_date date, rule string"


def quarantine_bars(quotes: DataFrame, path: str) -> None:
    """Write the landed rows that break a rule, with the rules broken, to a
    new dataset at ``path``. The others are not copied: see ``passing``."""
    quotes.withColumn("rules", broken_rules(quotes)).where(F.size("rules") > 0).write.parquet(path)


def quarantined(spark: SparkSession, path: str) -> DataFrame:
    """One row per quarantined row and rule broken, in rule order."""
    return spark.read.parquet(path).select("load_id", "ticker", "trade_date", F.explode("rules").alias("rule"))


def passing(quotes: DataFrame) -> DataFrame:
    """The landed rows that break no rule, to load from."""
    return quotes.where(F.size(broken_rules(quotes)) == 0)
