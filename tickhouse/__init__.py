"""tickhouse: daily market quotes and warehouse batch loads on Apache Spark.

The library lands provider quote files into a Parquet warehouse and analyses
them: it filters bars by symbol and trailing window, adjusts prices for splits
and dividends, reshapes between wide and long form, appends to datasets
partitioned by ticker, keeps curated one-bar-per-day tables, and runs the
return, coverage and quality analytics a market-data team relies on. It also
performs the classic warehouse load: create a database, overwrite a managed
table, read it back through SQL.

Every operator is a DataFrame -> DataFrame function built from Spark's
DataFrame and SQL APIs, so Catalyst plans and distributes the work.
"""

__all__ = ["session", "schemas", "sources", "functions", "operators", "plans",
           "sinks", "streaming", "jobs"]
