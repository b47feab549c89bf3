"""Keeping the stored readjusted history current.

A split or a restated close changes the whole history of its ticker, but of no
other. A refresh finds the tickers for which something landed since the last one,
recomputes those, and leaves the files of all others where they are."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.functions.cleaning import nan_to_null
from tickhouse.operators.returns import READJUSTED_HISTORY_SQL, clean_actions, readjusted_history
from tickhouse.session import materialize
from tickhouse.sinks.datasets import newest_file_list, store_file_list, stored_files

HISTORY = ["ticker", "trade_date", "close", "adj_close", "factor", "refreshed"]

# The history after refreshes at the start of 2024 and of July 2024 and a last
# one, in plain SQL (DuckDB dialect).
REFRESHED_HISTORY_SQL = f"""WITH hist AS ({READJUSTED_HISTORY_SQL}),
q AS (SELECT ticker, trade_date, close IS NOT NULL AND NOT isnan(close) AS present,
    CASE WHEN fetched_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 1
         WHEN fetched_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 2 ELSE 3 END AS call FROM quote_loads),
a AS (SELECT ticker, ex_date, CASE WHEN announced_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 1
         WHEN announced_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 2 ELSE 3 END AS call
      FROM corporate_actions WHERE lower(trim(action)) IN ('split', 'dividend')),
s AS (SELECT a.ticker, a.call, a.ex_date, min(q.trade_date) AS first, max(q.trade_date) AS last
      FROM a JOIN q ON q.ticker = a.ticker AND q.call <= a.call AND q.present GROUP BY ALL),
n AS (SELECT ticker, call FROM q UNION ALL SELECT ticker, call FROM s WHERE ex_date > first AND ex_date <= last),
m AS (SELECT ticker, CAST(max(call) AS INTEGER) AS refreshed FROM n GROUP BY ticker)
SELECT ticker, trade_date, close, adj_close, factor, refreshed FROM hist JOIN m USING (ticker)"""


def _stored(spark: SparkSession, path: str) -> DataFrame:
    schema = ("trade_date date, close double, adj_close double, factor double, refreshed int, quote_rows long, "
              "known_actions long, refresh string, ticker string")
    files = sorted(r.file for r in newest_file_list(spark, path).collect())
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*(f"{path}/{file}" for file in files))


def stored_history(spark: SparkSession, path: str) -> DataFrame:
    """The history after the last complete refresh; ``refreshed`` is the call
    that last saw something new for the ticker."""
    return _stored(spark, path).select(*HISTORY)


def seen_by_ticker(quotes: DataFrame, actions: DataFrame) -> DataFrame:
    """Per ticker, how many landed rows there are and how many splits and
    dividends fall within its series. Both only ever grow, so a changed number
    means that something is new; no values need comparing."""
    day = F.when(nan_to_null("close").isNotNull(), F.col("trade_date"))
    landed = quotes.groupBy("ticker").agg(F.count("*").alias("quote_rows"), F.min(day).alias("_first"), F.max(day).alias("_last"))
    within = clean_actions(actions).join(landed, "ticker").where("ex_date > _first and ex_date <= _last")
    known = within.groupBy("ticker").agg(F.count("*").alias("known_actions"))
    return landed.join(known, "ticker", "left").select("ticker", "quote_rows", F.coalesce("known_actions", F.lit(0)).alias("known_actions"))


def refresh_history(quotes: DataFrame, actions: DataFrame, path: str, call: int) -> int:
    """Bring the history stored at ``path`` up to date with all landed quotes and
    actions; returns how many tickers were recomputed.

    The result equals ``readjusted_history`` over everything. New rows go to a
    folder of their own and count once a new list of files is stored, so a
    refresh that was stopped leaves the earlier history in place. Only one
    refresh may write to ``path`` at a time."""
    spark = quotes.sparkSession
    stored = _stored(spark, path)
    before = stored.select("ticker", "quote_rows", "known_actions").distinct()
    changed = materialize(seen_by_ticker(quotes, actions).join(before, ["ticker", "quote_rows", "known_actions"], "left_anti"),
                          "changed-tickers")
    if changed.isEmpty():
        return 0
    tickers = changed.select("ticker")
    history = readjusted_history(quotes.join(tickers, "ticker", "left_semi"), actions.join(tickers, "ticker", "left_semi"))
    folder = f"refresh={call}-{uuid.uuid4().hex[:12]}"
    history.join(changed, "ticker").withColumn("refreshed", F.lit(call)).write.partitionBy("ticker").parquet(f"{path}/{folder}")
    written = spark.read.schema("trade_date date, refresh string, ticker string").option("basePath", path).parquet(f"{path}/{folder}")
    new = stored_files(written).collect()
    if not new:
        return 0
    kept = stored_files(stored).join(tickers, "ticker", "left_anti").collect() if stored.inputFiles() else []
    store_file_list(spark, path, [], sorted(unquote(r.file) for r in [*kept, *new]))
    return len({r.ticker for r in new})
