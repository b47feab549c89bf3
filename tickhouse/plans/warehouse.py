"""The warehouse batch load: create a database, overwrite a managed table,
read it back through SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickhouse.sinks.tables import create_database, overwrite_table, scan_table


def load_table(spark: SparkSession, rows: DataFrame, database: str, table: str,
               location: str | None = None) -> DataFrame:
    """Create ``database`` when missing, replace ``database.table`` with
    ``rows`` and return the table read back through SQL.

    Running it again with the same rows leaves the same table: overwrite
    replaces files and schema, it never unions."""
    create_database(spark, database, location)
    qualified = f"`{database}`.`{table}`"
    overwrite_table(rows, qualified)
    return scan_table(spark, f"{database}.{table}")
