"""Order-insensitive comparison of a Spark result with a DuckDB statement
over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["quote_loads", "fetch_runs", "wide_quotes", "listings", "corporate_actions", "employees", "fx_rates"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _as_date(v):
    v = _norm(v)
    return v[:10] if isinstance(v, str) else v


def _sort_key(row: tuple) -> str:
    return repr(tuple(float(f"{v:.6g}") if isinstance(v, float) else v for v in row))


def rows_of(records, columns, date_columns=()) -> list[tuple]:
    norm = [(_as_date if c in date_columns else _norm) for c in columns]
    return sorted((tuple(f(r[c]) for f, c in zip(norm, columns)) for r in records), key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    columns = spark_df.columns
    dates = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    got = rows_of([r.asDict() for r in spark_df.collect()], columns, dates)
    ref = duckdb_frame(data_dir, sql)
    assert list(ref.columns) == columns, f"columns {list(ref.columns)} != {columns}"
    want = rows_of(ref.to_dict("records"), columns, dates)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    bad = [(g, w) for g, w in zip(got, want) if not _same(g, w)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
