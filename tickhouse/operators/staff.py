"""Employee rows of the warehouse batch load: tidying, summaries, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.functions.cleaning import strip_space

STAFF_CLEAN_SQL = """SELECT regexp_replace(trim(name), ' {2,}', ' ', 'g') AS name,
  lower(trim(team)) AS team, salary, count(*) AS copies
FROM employees GROUP BY ALL"""

STAFF_TEAM_SUMMARY_SQL = """SELECT lower(trim(team)) AS team, count(*) AS headcount,
  count(salary) AS salaried, sum(salary)::BIGINT AS total_salary,
  sum(salary) / nullif(count(salary), 0) AS avg_salary
FROM employees GROUP BY 1"""

TABLE_PREVIEW_SQL = """SELECT CAST(row_number() OVER (ORDER BY name NULLS FIRST, team NULLS FIRST,
    salary NULLS FIRST) AS INTEGER) AS pos, name, team, salary
FROM employees ORDER BY name NULLS FIRST, team NULLS FIRST, salary NULLS FIRST LIMIT 20"""


def team_key(c: str = "team"):
    """Team spelling normalised: trimmed and lower case; null stays null."""
    return F.lower(strip_space(c))


def staff_clean(employees: DataFrame) -> DataFrame:
    """Distinct tidy rows: names trimmed with inner space runs collapsed,
    teams trimmed and lower case; ``copies`` counts the input rows per row."""
    name = F.regexp_replace(strip_space("name"), " {2,}", " ")
    return (employees.select(name.alias("name"), team_key().alias("team"), "salary")
            .groupBy("name", "team", "salary").agg(F.count(F.lit(1)).alias("copies")))


def staff_team_summary(employees: DataFrame) -> DataFrame:
    """Headcount and salary totals per normalised team."""
    out = employees.groupBy(team_key().alias("team")).agg(
        F.count(F.lit(1)).alias("headcount"), F.count("salary").alias("salaried"),
        F.sum("salary").cast("bigint").alias("total_salary"))
    return out.withColumn("avg_salary", F.try_divide(F.col("total_salary").cast("double"),
                                                     F.col("salaried").cast("double")))


def ordered_preview(df: DataFrame, order: Sequence, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a total order, numbered from 1 as ``pos``.

    The limit runs as a distributed top-n; numbering happens on at most n
    rows."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("pos"), *df.columns)


def table_preview(table: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` employee rows ordered by name, team, salary (nulls first,
    strings by code point)."""
    order = [F.col(c).asc_nulls_first() for c in ("name", "team", "salary")]
    return ordered_preview(table.select("name", "team", "salary"), order, n)
