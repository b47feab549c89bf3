"""Every version of a bar, with the time during which it was the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.operators.copies import KEY, VALUES
from tickhouse.sources.landed import clean_quotes

BAR_VERSIONS_SQL = """WITH c AS (
  SELECT ticker, trade_date, fetched_at, load_id,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
    CAST(CASE WHEN isnan(volume) THEN NULL ELSE volume END AS BIGINT) AS volume
  FROM quote_loads),
n AS (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at, load_id, open NULLS FIRST,
    high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, adj_close NULLS FIRST, volume NULLS FIRST) AS i FROM c),
d AS (SELECT b.*, CASE WHEN a.i IS NULL OR a.open IS DISTINCT FROM b.open OR a.high IS DISTINCT FROM b.high
    OR a.low IS DISTINCT FROM b.low OR a.close IS DISTINCT FROM b.close OR a.adj_close IS DISTINCT FROM b.adj_close
    OR a.volume IS DISTINCT FROM b.volume THEN 1 ELSE 0 END AS new
  FROM n b LEFT JOIN n a ON a.ticker = b.ticker AND a.trade_date = b.trade_date AND a.i = b.i - 1),
v AS (SELECT *, CAST(sum(new) OVER (PARTITION BY ticker, trade_date ORDER BY i) AS INTEGER) AS version FROM d),
g AS (SELECT ticker, trade_date, version, min(fetched_at) AS valid_from, any_value(open) AS open, any_value(high) AS high,
    any_value(low) AS low, any_value(close) AS close, any_value(adj_close) AS adj_close, any_value(volume) AS volume,
    count(*) AS copies FROM v GROUP BY ALL)
SELECT ticker, trade_date, version, valid_from,
  lead(valid_from) OVER (PARTITION BY ticker, trade_date ORDER BY version) AS valid_to,
  open, high, low, close, adj_close, volume, copies FROM g"""


def bar_versions(quotes: DataFrame) -> DataFrame:
    """One row per version of each (ticker, trade_date): neighbouring copies, in
    the order they were fetched, that agree in all values.

    A version holds from its first copy's ``fetched_at`` (``valid_from``) until
    the next one's (``valid_to``, null for the last), so an analysis can be
    repeated on the prices known at any time (see :func:`known_at`). A value that
    comes back later starts a new version; nulls equal each other. All steps use
    one shuffle by bar, which spreads a symbol over its trading days."""
    values = F.struct(*VALUES)
    fetched = Window.partitionBy(*KEY).orderBy("fetched_at", "load_id", *VALUES)
    changed = (~values.eqNullSafe(F.lag(values).over(fetched))).cast("int")
    numbered = (clean_quotes(quotes).withColumn("_changed", changed)
                .withColumn("version", F.sum("_changed").over(
                    fetched.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")))
    versions = numbered.groupBy(*KEY, "version").agg(
        F.min("fetched_at").alias("valid_from"), F.first(values).alias("_values"), F.count("*").alias("copies"))
    following = F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("version"))
    return versions.select(*KEY, "version", "valid_from", following.alias("valid_to"), "_values.*", "copies")


def known_at(versions: DataFrame, time) -> DataFrame:
    """The versions that were current at ``time``: one per bar fetched by then."""
    time = F.lit(time).cast("timestamp")
    return versions.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
