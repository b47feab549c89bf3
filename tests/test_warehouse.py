"""The warehouse load and catalog operations."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from tickhouse.plans import quality
from tickhouse.plans.warehouse import load_table
from tickhouse.schemas import EMPLOYEES
from tickhouse.session import fresh_path
from tickhouse.sinks.tables import create_database, overwrite_table, scan_table, use_database
from tickhouse.sources.landed import literal_rows, read_table, task_rows


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_tuples_become_the_same_table_here_and_in_tasks(spark):
    # Names and teams are made up for the test.
    rows = [("Ann  Lée", " ops", 1 << 40), ("Bo", None, None), ("Bo", None, None)]
    few = literal_rows(spark, rows)
    many = task_rows(spark.range(4, numPartitions=4), lambda batch: rows * batch.num_rows, EMPLOYEES)
    assert few.schema == many.schema == EMPLOYEES
    assert _rows(few) == sorted(map(repr, rows)) and _rows(many) == sorted(map(repr, rows * 4))


def test_load_twice_keeps_one_copy_and_exact_values(spark, odd_dir):
    employees = read_table(spark, odd_dir, "employees")
    db = f"wh_{uuid.uuid4().hex[:8]}"
    first = _rows(load_table(spark, employees, db, "employees", fresh_path(spark, db)))
    second = _rows(load_table(spark, employees, db, "employees"))
    assert first == second == _rows(employees)


def test_overwrite_with_fewer_rows_and_new_schema(spark):
    db = f"ow_{uuid.uuid4().hex[:8]}"
    create_database(spark, db, fresh_path(spark, db))
    create_database(spark, db)  # an existing database is no error
    # Names and teams below are made up for the test.
    many = literal_rows(spark, [("Ann  Lee", " ops", 10), ("Bo", None, None), ("Bo", None, None)])
    overwrite_table(many, f"{db}.t")
    few = literal_rows(spark, [("Cy", "ENG", 5)])
    overwrite_table(few, f"{db}.t")
    assert _rows(scan_table(spark, f"{db}.t")) == _rows(few)
    overwrite_table(spark.range(2).withColumnRenamed("id", "n"), f"{db}.t")
    assert scan_table(spark, f"{db}.t").columns == ["n"]


def test_use_database_resolves_unqualified_names(spark):
    tag = uuid.uuid4().hex[:8]
    full, empty = f"full_{tag}", f"empty_{tag}"
    rows = literal_rows(spark, [("Dee", "qa", 7)])
    for db, data in ((full, rows), (empty, rows.limit(0))):
        create_database(spark, db, fresh_path(spark, db))
        overwrite_table(data, f"{db}.employees")
    previous = spark.catalog.currentDatabase()
    use_database(spark, full)
    assert spark.table("employees").count() == 1
    use_database(spark, empty)
    assert spark.table("employees").count() == 0
    use_database(spark, previous)


def test_quarantine_takes_the_bad_rows_only(spark, odd_dir):
    q = read_table(spark, odd_dir, "quote_loads")
    path = fresh_path(spark, "quarantine")
    quality.quarantine_bars(q, path)
    bad = quality.quarantined(spark, path)
    ok = quality.passing(q)
    bad_rows = bad.select("load_id", "ticker", "trade_date").distinct().count()
    assert ok.count() + spark.read.parquet(path).count() == q.count()
    assert bad_rows > 0 and ok.columns == q.columns
