"""Reshaping between the provider's wide frame and long daily bars.

The wide frame has one row per fetch and date and a column group per symbol
(``sym_<s>_<field>``). Which groups are usable is read from the schema on the
driver, before planning; the unpivot itself is a single ``inline`` over an
array of per-symbol structs, so the frame is scanned once with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.cleaning import nan_to_null, symbol_column_key, whole_number
from tickhouse.schemas import BAR_FIELDS
from tickhouse.sources.landed import clean_quotes

WIDE_SYMBOLS = ["IDXA", "QTMX", "BRV.B", "048120", "NOVA-W", "KEL"]

QUOTES_TO_LONG_SQL = " UNION ALL ".join(
    f"""SELECT fetch_id, date, '{s}' AS ticker,
  CASE WHEN isnan(sym_{k}_open) THEN NULL ELSE sym_{k}_open END AS open,
  CASE WHEN isnan(sym_{k}_high) THEN NULL ELSE sym_{k}_high END AS high,
  CASE WHEN isnan(sym_{k}_low) THEN NULL ELSE sym_{k}_low END AS low,
  CASE WHEN isnan(sym_{k}_close) THEN NULL ELSE sym_{k}_close END AS close,
  CASE WHEN isnan(sym_{k}_adj_close) THEN NULL ELSE sym_{k}_adj_close END AS adj_close,
  CAST(CASE WHEN isnan(sym_{k}_volume) THEN NULL ELSE sym_{k}_volume END AS BIGINT) AS volume
FROM wide_quotes""" for s, k in [("IDXA", "idxa"), ("QTMX", "qtmx"), ("BRV.B", "brv_b"),
                                 ("NOVA-W", "nova_w"), ("KEL", "kel")])

SYMBOL_SLICE_SQL = """SELECT fetch_id, date, 'BRV.B' AS ticker,
  CASE WHEN isnan(sym_brv_b_open) THEN NULL ELSE sym_brv_b_open END AS open,
  CASE WHEN isnan(sym_brv_b_high) THEN NULL ELSE sym_brv_b_high END AS high,
  CASE WHEN isnan(sym_brv_b_low) THEN NULL ELSE sym_brv_b_low END AS low,
  CASE WHEN isnan(sym_brv_b_close) THEN NULL ELSE sym_brv_b_close END AS close,
  CASE WHEN isnan(sym_brv_b_adj_close) THEN NULL ELSE sym_brv_b_adj_close END AS adj_close,
  CAST(CASE WHEN isnan(sym_brv_b_volume) THEN NULL ELSE sym_brv_b_volume END AS BIGINT) AS volume
FROM wide_quotes"""

REJECTED_SYMBOLS_SQL = "SELECT '048120' AS ticker, 'missing volume' AS reason"

QUOTES_TO_WIDE_SQL = """WITH c AS (
  SELECT load_id, ticker, trade_date, fetched_at,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
    CAST(CASE WHEN isnan(volume) THEN NULL ELSE volume END AS BIGINT) AS volume
  FROM quote_loads
  WHERE ticker IN ('IDXA', 'QTMX', 'BRV.B', '048120')
    AND trade_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
        ORDER BY fetched_at DESC, load_id DESC, open DESC NULLS LAST, high DESC NULLS LAST,
          low DESC NULLS LAST, close DESC NULLS LAST, adj_close DESC NULLS LAST,
          volume DESC NULLS LAST) AS rn FROM c) WHERE rn = 1)
SELECT trade_date AS date,
  max(open) FILTER (WHERE ticker = 'IDXA') AS sym_idxa_open,
  max(high) FILTER (WHERE ticker = 'IDXA') AS sym_idxa_high,
  max(low) FILTER (WHERE ticker = 'IDXA') AS sym_idxa_low,
  max(close) FILTER (WHERE ticker = 'IDXA') AS sym_idxa_close,
  max(adj_close) FILTER (WHERE ticker = 'IDXA') AS sym_idxa_adj_close,
  max(volume) FILTER (WHERE ticker = 'IDXA') AS sym_idxa_volume,
  max(open) FILTER (WHERE ticker = 'QTMX') AS sym_qtmx_open,
  max(high) FILTER (WHERE ticker = 'QTMX') AS sym_qtmx_high,
  max(low) FILTER (WHERE ticker = 'QTMX') AS sym_qtmx_low,
  max(close) FILTER (WHERE ticker = 'QTMX') AS sym_qtmx_close,
  max(adj_close) FILTER (WHERE ticker = 'QTMX') AS sym_qtmx_adj_close,
  max(volume) FILTER (WHERE ticker = 'QTMX') AS sym_qtmx_volume,
  max(open) FILTER (WHERE ticker = 'BRV.B') AS sym_brv_b_open,
  max(high) FILTER (WHERE ticker = 'BRV.B') AS sym_brv_b_high,
  max(low) FILTER (WHERE ticker = 'BRV.B') AS sym_brv_b_low,
  max(close) FILTER (WHERE ticker = 'BRV.B') AS sym_brv_b_close,
  max(adj_close) FILTER (WHERE ticker = 'BRV.B') AS sym_brv_b_adj_close,
  max(volume) FILTER (WHERE ticker = 'BRV.B') AS sym_brv_b_volume,
  max(open) FILTER (WHERE ticker = '048120') AS sym_048120_open,
  max(high) FILTER (WHERE ticker = '048120') AS sym_048120_high,
  max(low) FILTER (WHERE ticker = '048120') AS sym_048120_low,
  max(close) FILTER (WHERE ticker = '048120') AS sym_048120_close,
  max(adj_close) FILTER (WHERE ticker = '048120') AS sym_048120_adj_close,
  max(volume) FILTER (WHERE ticker = '048120') AS sym_048120_volume
FROM n GROUP BY trade_date"""


def symbol_columns(symbol: str, field: str) -> str:
    """Column name of a symbol's field in the wide frame."""
    return f"sym_{symbol_column_key(symbol)}_{field}"


def classify_symbols(columns: Sequence[str], symbols: Sequence[str],
                     fields: Sequence[str] = BAR_FIELDS) -> tuple[list[str], list[tuple[str, str]], list[str]]:
    """Split requested symbols into (usable, rejected with reason, absent).

    Usable symbols have every field; absent ones have none; the rest are
    rejected with 'missing ' and the missing field names in field order.
    A symbol listed twice is considered once."""
    present = set(columns)
    usable, rejected, absent, seen = [], [], [], set()
    for s in symbols:
        if s in seen:
            continue
        seen.add(s)
        missing = [f for f in fields if symbol_columns(s, f) not in present]
        if not missing:
            usable.append(s)
        elif len(missing) == len(fields):
            absent.append(s)
        else:
            rejected.append((s, "missing " + ", ".join(missing)))
    return usable, rejected, absent


def rejected_symbols(wide: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Symbols of a wide frame lacking some but not all required fields, with
    the reason; computed from the schema alone."""
    _, rejected, _ = classify_symbols(wide.columns, symbols)
    spark = wide.sparkSession
    return spark.createDataFrame(rejected, "ticker string, reason string")


def _bar_struct(symbol: str, prefix_fields: bool = True) -> F.Column:
    name = (lambda f: symbol_columns(symbol, f)) if prefix_fields else (lambda f: f)
    vals = [nan_to_null(F.col(name(f))).alias(f) for f in BAR_FIELDS if f != "volume"]
    return F.struct(F.lit(symbol).alias("ticker"), *vals,
                    whole_number(F.col(name("volume"))).alias("volume"))


def symbol_slice(wide: DataFrame, symbol: str, keys: Sequence[str] = ("fetch_id", "date")) -> DataFrame:
    """One symbol's field group of the wide frame, tagged with the symbol."""
    bar = _bar_struct(symbol)
    return wide.select(*keys, bar.alias("_b")).select(*keys, "_b.*")


def single_symbol(frame: DataFrame, symbols: Sequence[str], keys: Sequence[str] = ("date",)) -> DataFrame:
    """An unprefixed frame of one symbol's fields, tagged with that symbol.

    With exactly one requested symbol the provider returns no symbol level;
    the fields are taken as they are."""
    if len(symbols) != 1:
        raise ValueError("an unprefixed frame carries exactly one symbol")
    bar = _bar_struct(symbols[0], prefix_fields=False)
    return frame.select(*keys, bar.alias("_b")).select(*keys, "_b.*")


def wide_to_long(wide: DataFrame, symbols: Sequence[str] = WIDE_SYMBOLS,
                 keys: Sequence[str] = ("fetch_id", "date")) -> DataFrame:
    """One bar per wide row and usable symbol, all-null bars included.

    Symbols lacking a field are left out (see :func:`rejected_symbols`)."""
    usable, _, _ = classify_symbols(wide.columns, symbols)
    if not usable:
        spark = wide.sparkSession
        schema = wide.select(*keys).schema.simpleString()[len("struct<"):-1]
        return spark.createDataFrame([], f"{schema}, ticker string, open double, high double, "
                                         "low double, close double, adj_close double, volume bigint")
    bars = F.array(*[_bar_struct(s) for s in usable])
    return wide.select(*keys, F.inline(bars))


def long_to_wide(bars: DataFrame, symbols: Sequence[str], fields: Sequence[str] = BAR_FIELDS,
                 day: str = "trade_date") -> DataFrame:
    """Align one bar per (ticker, day) of several symbols on date: a column
    group per symbol, in list order, gaps as nulls.

    The pivot values are given explicitly, so no extra pass collects them."""
    wanted = list(dict.fromkeys(symbols))
    src = bars.where(F.col("ticker").isin(wanted))
    aggs = [F.first(f, ignorenulls=True).alias(f) for f in fields]
    wide = src.groupBy(F.col(day).alias("date")).pivot("ticker", wanted).agg(*aggs)
    names = ["date"] + [symbol_columns(s, f) for s in wanted for f in fields]
    return wide.toDF(*names)


def union_by_name(batches: Sequence[DataFrame]) -> DataFrame:
    """Stack batches by column name, keeping duplicates.

    Batches are combined pairwise in a balanced tree, so analysing the plan
    of many batches stays cheap (a left-deep chain re-analyses the growing
    plan at every step)."""
    if not batches:
        raise ValueError("no batches to stack")
    level = list(batches)
    while len(level) > 1:
        level = [level[i].unionByName(level[i + 1]) if i + 1 < len(level) else level[i]
                 for i in range(0, len(level), 2)]
    return level[0]


def quote_source(quotes: DataFrame) -> DataFrame:
    """Landed bars as stored, NaN as null and volume as a whole number."""
    return clean_quotes(quotes)
