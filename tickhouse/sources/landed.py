"""Sources: landed quote files, the provider's wide frames and literal rows.

Tables are read with declared schemas so that a file with a drifted type
fails loudly instead of silently changing the result. Readers stay lazy:
filters and projections applied later reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tickhouse import schemas
from tickhouse.functions.cleaning import nan_to_null, whole_number

PRICE_FIELDS = ["open", "high", "low", "close", "adj_close"]


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Known tables are read with their declared schema."""
    schema = schema or schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def clean_quotes(df: DataFrame) -> DataFrame:
    """Landed bars with NaN prices as null and volume as a 64-bit integer.

    Nothing is filtered, deduplicated or adjusted."""
    out = [F.col(c) for c in ("load_id", "ticker", "trade_date")]
    out += [nan_to_null(c).alias(c) for c in PRICE_FIELDS]
    out += [whole_number("volume").alias("volume"), F.col("fetched_at")]
    return df.select(*out)


def landed_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Read landed quote files with the declared schema and clean values."""
    return clean_quotes(spark.read.schema(schemas.QUOTE_LOADS).parquet(path))


def wide_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Read the provider's wide frames.

    The column set is the data itself here (which symbols and fields a
    response carried), so the schema is taken from the files' footers."""
    return spark.read.parquet(path)


def literal_rows(spark: SparkSession, rows: Iterable[Sequence],
                 names: Sequence[str] = ("name", "team", "salary"),
                 schema: T.StructType | None = None) -> DataFrame:
    """A table from in-memory tuples with given column names and declared types.

    Without a schema, the employee layout (string, string, bigint) is used
    when the names match it; otherwise types are inferred."""
    if schema is None and list(names) == [f.name for f in schemas.EMPLOYEES.fields]:
        schema = schemas.EMPLOYEES
    if schema is None:
        return spark.createDataFrame(list(rows), schema=list(names))
    return spark.createDataFrame(list(rows), schema=schema)


def task_rows(source: DataFrame, make_rows: Callable[[pa.RecordBatch], Iterable[Sequence]],
              schema: T.StructType) -> DataFrame:
    """A table from tuples that ``make_rows`` returns for each batch of ``source``.

    Unlike ``literal_rows`` the tuples are made and typed in tasks, so there
    may be more of them than one process can hold."""
    names, typed = schema.fieldNames(), to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in make_rows(batch)], schema=typed)
    return source.mapInArrow(run, schema)
