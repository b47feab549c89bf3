"""Managed catalog tables: databases, overwrite, read-back and keyed upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickhouse.session import deal_out, fresh_path
from tickhouse.sinks.datasets import is_stored


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a database when missing; an existing one is no error."""
    if location:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db) LOCATION :loc",
                  args={"db": database, "loc": location})
    else:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": database})


def use_database(spark: SparkSession, database: str) -> None:
    """Resolve unqualified table names in ``database`` from now on."""
    spark.catalog.setCurrentDatabase(database)


def overwrite_table(df: DataFrame, table: str) -> None:
    """Write ``df`` as a managed Parquet table, replacing any earlier version
    of the table, its rows and its schema."""
    df.write.format("parquet").mode("overwrite").saveAsTable(table)


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Every row and column of a catalog table, through SQL."""
    return spark.sql("SELECT * FROM IDENTIFIER(:t)", args={"t": table})


BUCKET_COLUMN = "_bucket"
BUCKETS_PROPERTY = "tickhouse.buckets"
STAGED_PROPERTY = "tickhouse.staged"
AFTER_PROPERTY = "tickhouse.staged.after"
EMPTIED_SUFFIX = "-emptied"


def _properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def _staged(spark: SparkSession, table: str, properties: dict[str, str]) -> tuple[DataFrame, DataFrame] | None:
    """New contents of some buckets, and the buckets that they leave empty, if a
    replacement was decided on and is not complete."""
    staging, after = properties.get(STAGED_PROPERTY), properties.get(AFTER_PROPERTY)
    if not staging or (after and not is_stored(spark, after)):
        return None
    emptied = spark.range(0).select(F.col("id").cast("int").alias(BUCKET_COLUMN))
    if is_stored(spark, staging + EMPTIED_SUFFIX):
        emptied = spark.read.schema(emptied.schema).parquet(staging + EMPTIED_SUFFIX)
    current = spark.table(table)
    return spark.read.schema(current.schema).parquet(staging).select(*current.columns), emptied


def finish_replacement(spark: SparkSession, table: str) -> None:
    """Replace the partitions whose new contents are staged, if any are.

    The table names the staged folder until the replacement is complete, so one
    that was stopped halfway is done over before the next change."""
    properties = _properties(spark, table)
    if STAGED_PROPERTY not in properties:
        return
    staged = _staged(spark, table, properties)
    if staged:
        contents, emptied = staged
        contents.write.insertInto(table, overwrite=True)
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in contents.schema if f.name != BUCKET_COLUMN)
        for row in emptied.collect():
            spark.sql(f"INSERT OVERWRITE {table} PARTITION ({BUCKET_COLUMN} = {row[0]}) SELECT {nothing} WHERE false")
    spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ('{STAGED_PROPERTY}', '{AFTER_PROPERTY}')")


def keyed_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a keyed table. Where a replacement was stopped halfway, they
    are those it will leave, never a mixture."""
    staged = _staged(spark, table, _properties(spark, table))
    if not staged:
        return spark.table(table)
    contents, emptied = staged
    replaced = contents.select(BUCKET_COLUMN).union(emptied).distinct()
    return spark.table(table).join(replaced, BUCKET_COLUMN, "left_anti").unionByName(contents)


def stage_replacement(spark: SparkSession, table: str, contents: DataFrame, touched: DataFrame, after: str) -> None:
    """Prepare new ``contents`` of the ``touched`` buckets of a keyed table. They
    count as soon as something is stored in the folder ``after``, so that the
    table changes together with what is stored there."""
    staging = fresh_path(spark, "staged-buckets")
    layout = spark.table(table).columns
    contents.select(*layout).hint("rebalance", BUCKET_COLUMN).write.partitionBy(BUCKET_COLUMN).parquet(staging)
    filled = spark.read.schema(f"{BUCKET_COLUMN} int").parquet(staging).distinct()
    touched.select(BUCKET_COLUMN).distinct().join(filled, BUCKET_COLUMN, "left_anti").write.parquet(staging + EMPTIED_SUFFIX)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{STAGED_PROPERTY}' = '{staging}', '{AFTER_PROPERTY}' = '{after}')")


def _stored_buckets(spark: SparkSession, table: str) -> int:
    props = _properties(spark, table)
    if BUCKETS_PROPERTY not in props:
        raise ValueError(f"{table} was not created as a keyed table")
    return int(props[BUCKETS_PROPERTY])


def bucket_of(column: str, buckets: int) -> F.Column:
    """Stable hash bucket of a key column, used as the partition of keyed
    tables: a fixed number of directories however many keys exist."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


def default_buckets(spark: SparkSession) -> int:
    """Hash buckets of a keyed table: the session's shuffle parallelism, so
    the layout grows with the cluster it is written for."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def newest_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Of every key the row with the greatest ``order``, ties going to the greater
    values (nulls last), so the winner never depends on row order. Rows are dealt
    out by key before they are sorted: else every task would sort all that it reads."""
    ranking = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in [*order, *columns]])
    return deal_out(rows, keys).withColumn("_rn", F.row_number().over(ranking)).where(F.col("_rn") == 1).select(*columns)


def upsert_partitioned(spark: SparkSession, table: str, batch: DataFrame, keys: Sequence[str],
                       order: Sequence[str], bucket_key: str = "ticker",
                       buckets: int | None = None) -> None:
    """Insert or update rows of a managed keyed table.

    For every key the row with the greatest ``order`` wins; on a tie the
    incoming row wins, so merging the same rows again changes nothing. The
    table is partitioned into ``buckets`` hash buckets of ``bucket_key`` and
    only the buckets the batch touches are rewritten: their merged contents
    are staged in the shared folder (a Parquet table cannot be overwritten
    from a plan that reads it) and then replace those partitions. A missing
    table is created from the batch."""
    batch = batch.drop(BUCKET_COLUMN)
    exists = spark.catalog.tableExists(table)
    if exists:
        # A key must always land in the same bucket: the table's own count wins.
        buckets = _stored_buckets(spark, table)
    buckets = buckets or default_buckets(spark)
    columns = batch.columns
    # Ties in ``order`` go to the incoming row.
    order = [*order, "_src"]
    batch = batch.withColumn(BUCKET_COLUMN, bucket_of(bucket_key, buckets))
    layout = columns + [BUCKET_COLUMN]
    if not exists:
        first = newest_rows(batch.withColumn("_src", F.lit(1)), keys, order, columns).withColumn(
            BUCKET_COLUMN, bucket_of(bucket_key, buckets))
        # Overwrites replace the partitions they bring, not the table. Spark heeds
        # this as an option of the table; as one of the insert it does not.
        (first.select(*layout).hint("rebalance", BUCKET_COLUMN).writeTo(table).using("parquet")
         .option("partitionOverwriteMode", "dynamic").tableProperty(BUCKETS_PROPERTY, str(buckets))
         .partitionedBy(F.col(BUCKET_COLUMN)).create())
        return
    finish_replacement(spark, table)
    current = spark.table(table)
    touched = batch.select(BUCKET_COLUMN).distinct()
    existing = current.join(touched, BUCKET_COLUMN, "left_semi").select(*layout)
    both = (existing.withColumn("_src", F.lit(0))
            .unionByName(batch.select(*layout).withColumn("_src", F.lit(1))))
    merged = newest_rows(both, keys, order, columns).withColumn(BUCKET_COLUMN, bucket_of(bucket_key, buckets))
    staging = fresh_path(spark, "upsert-staging")
    merged.select(*layout).hint("rebalance", BUCKET_COLUMN).write.partitionBy(BUCKET_COLUMN).parquet(staging)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{STAGED_PROPERTY}' = '{staging}')")
    finish_replacement(spark, table)
