"""Runnable jobs over a folder of landed tables.

Each job takes a session and the folder holding the tables (one
``<name>.parquet`` per table), runs one capability of the library over the
whole tables and returns the result as a DataFrame. Jobs that write (datasets,
catalog tables, stream checkpoints) do so in a fresh location under the
session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse import schemas
from tickhouse.operators import (backfills, consolidation, copies, correlation, coverage, currencies, events, forecasts,
                                 indicators, performance, portfolios, reconciliation, reshape, returns, runs as run_ops,
                                 selection, sketches, staff, tuning, versions)
from tickhouse.plans import compaction, curated, history, ingest, quality, warehouse, withdrawal
from tickhouse.functions.dates import utc_midnight
from tickhouse.functions.prices import adjusted_bar_columns
from tickhouse.session import fresh_path, materialize
from tickhouse.sinks.datasets import append_partitioned, read_partitioned
from tickhouse.sinks.tables import create_database
from tickhouse.sources.landed import read_table
from tickhouse.streaming import quotes as streams

# Symbols of the provider's fixed six-symbol watchlist, plus one it lacks.
WIDE_WATCHLIST = ["IDXA", "QTMX", "BRV.B", "048120", "NOVA-W", "KEL", "ZZQ"]


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_loads")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_runs")


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corporate_actions")


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wide_quotes")


def _returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.returns_frame(_quotes(spark, data_dir), _actions(spark, data_dir))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.readjust(_returns(spark, data_dir))


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


# Landed bars: reading, selecting, projecting ------------------------------------------

def quote_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bars read with the declared schema, NaN as null, volume whole."""
    return reshape.quote_source(_quotes(spark, data_dir))


def symbol_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bars of a requested symbol list (typed, so cleaned first)."""
    return reshape.quote_source(selection.symbol_filter(_quotes(spark, data_dir),
                                                        selection.DEFAULT_SYMBOLS))


def trailing_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bars of the trailing month ending 2024-03-31."""
    return reshape.quote_source(selection.trailing_period(_quotes(spark, data_dir), "2024-03-31", 1))


def absent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested symbols each run got no rows for."""
    return selection.absent_symbols(_quotes(spark, data_dir), _runs(spark, data_dir))


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bars in the daily-prices layout, unadjusted."""
    return selection.normalize_columns(_quotes(spark, data_dir))


def clean_symbol_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's requested symbols in canonical form."""
    return selection.clean_symbol_list(_runs(spark, data_dir))


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bars adjusted with the provider's adjusted close."""
    return selection.adjust_prices(_quotes(spark, data_dir))


def format_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trading day and its yyyy-MM-dd text."""
    return selection.format_trade_dates(_quotes(spark, data_dir))


# Wide frames ------------------------------------------------------------------------

def symbol_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """BRV.B's field group of every wide frame row, tagged."""
    return reshape.symbol_slice(_wide(spark, data_dir), "BRV.B")


def rejected_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide-frame symbols lacking a required field, with the reason."""
    return reshape.rejected_symbols(_wide(spark, data_dir), WIDE_WATCHLIST)


def quotes_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wide frame row unpivoted to one bar per usable symbol."""
    return reshape.wide_to_long(_wide(spark, data_dir), reshape.WIDE_SYMBOLS)


def quotes_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest bars of four symbols in the first half of 2024, aligned on date."""
    latest = copies.latest_bars(_quotes(spark, data_dir)).where(
        F.col("trade_date").between(F.lit("2024-01-01").cast("date"), F.lit("2024-06-30").cast("date")))
    return reshape.long_to_wide(latest, ["IDXA", "QTMX", "BRV.B", "048120"])


def wide_quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest wide frame ingested as long adjusted bars into a fresh dataset."""
    wide = _wide(spark, data_dir)
    newest = wide.select(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id"))).first()[0]
    path = fresh_path(spark, "wide-ingest")
    report = ingest.ingest_wide_frame(wide, newest, WIDE_WATCHLIST, path)
    if report.status != "saved":
        return _empty(spark, schemas.DAILY_PRICES)
    return read_partitioned(spark, path)


# Copies of bars -------------------------------------------------------------------------

def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per ticker and day, from the newest run."""
    return copies.latest_bars(_quotes(spark, data_dir))


def duplicate_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each bar is stored."""
    return copies.duplicate_bar_report(_quotes(spark, data_dir))


def restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars the provider restated between loads."""
    return copies.restated_bars(_quotes(spark, data_dir))


def bar_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs and watchlists that carried each bar."""
    return copies.bar_lineage(_quotes(spark, data_dir), _runs(spark, data_dir))


def hot_symbol_load_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's share of landed rows."""
    return copies.hot_symbol_load_share(_quotes(spark, data_dir))


def monthly_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted newest bars of IDXA and QTMX for the month to 2024-06-14."""
    wanted = selection.clean_symbols(["IDXA", "QTMX", "ABSENT"])
    quotes = _quotes(spark, data_dir).where(F.col("ticker").isin(wanted))
    window = selection.trailing_period(quotes, "2024-06-14", 1)
    return copies.latest_bars(window).select(*adjusted_bar_columns())


# Ingestion ---------------------------------------------------------------------------------

def quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent landed run ingested into a fresh dataset; the rows added."""
    quotes, runs = _quotes(spark, data_dir), _runs(spark, data_dir)
    load_id = ingest.newest_landed_run(quotes, runs)
    path = fresh_path(spark, "quote-ingest")
    report = None if load_id is None else ingest.ingest_run(quotes, runs, load_id, path)
    if report is None or report.status != "saved":
        return _empty(spark, schemas.DAILY_PRICES)
    return read_partitioned(spark, path)


def recurring_quote_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run replayed into a fresh dataset, with its overlapping copies."""
    path = fresh_path(spark, "daily-prices")
    ingest.replay_runs(_quotes(spark, data_dir), _runs(spark, data_dir), path,
                       outcome_path=path + "-outcomes")
    return ingest.read_replayed(spark, path)


def load_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: saved, no_data or nothing_to_save, with counts and absent symbols."""
    return run_ops.load_outcomes(_quotes(spark, data_dir), _runs(spark, data_dir))


def empty_load_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose ingest writes nothing, and why."""
    return run_ops.empty_loads(_quotes(spark, data_dir), _runs(spark, data_dir))


def load_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, symbols and date range each run appends."""
    bars = run_ops.run_bars(_quotes(spark, data_dir), _runs(spark, data_dir))
    return bars.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("ticker").cast("int").alias("symbols"),
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"))


def quote_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run loaded once, by a load that may be stopped and repeated."""
    path = fresh_path(spark, "daily-prices-resumable")
    ingest.load_new_runs(_quotes(spark, data_dir), _runs(spark, data_dir), path)
    return ingest.read_loaded(spark, path).drop("batch")


def _load_in_calls(spark: SparkSession, data_dir: str, cutoffs: tuple[str, ...]) -> str:
    """One load per cut-off date, each seeing only the runs started before it
    (00:00 UTC), and a last load of everything else; returns the dataset's path."""
    path = fresh_path(spark, "daily-prices-incremental")
    quotes, runs = _quotes(spark, data_dir), _runs(spark, data_dir)
    seen = [runs.where(F.col("started_at") < utc_midnight(cutoff)) for cutoff in cutoffs]
    for call, known in enumerate([*seen, runs], 1):
        ingest.load_new_runs(quotes, known, path, batch=call)
    return path


def incremental_quote_load(spark: SparkSession, data_dir: str,
                           cutoffs: tuple[str, ...] = ("2024-01-01", "2024-07-01")) -> DataFrame:
    """The dataset after a load at each cut-off date and a last one of the rest."""
    return ingest.read_loaded(spark, _load_in_calls(spark, data_dir, cutoffs))


def compact_quote_dataset(spark: SparkSession, data_dir: str,
                          cutoffs: tuple[str, ...] = ("2024-01-01", "2024-07-01"),
                          target_bytes: int = compaction.TARGET_BYTES) -> DataFrame:
    """What each ticker holds, and in how many files, after the small files of
    several loads were merged."""
    path = _load_in_calls(spark, data_dir, cutoffs)
    compaction.compact(spark, path, target_bytes)
    return compaction.stored_tickers(spark, path)


def run_withdrawal(spark: SparkSession, data_dir: str, since: str = "2024-06-01", until: str = "2024-08-01") -> DataFrame:
    """The curated table after the runs started from ``since`` up to ``until``
    were taken back out of it and of the dataset."""
    path, quotes, runs = fresh_path(spark, "daily-prices-withdrawal"), _quotes(spark, data_dir), _runs(spark, data_dir)
    ingest.load_new_runs(quotes, runs, path)
    table = _curated_table(spark, quotes, runs)
    faulty = runs.where((F.col("started_at") >= utc_midnight(since)) & (F.col("started_at") < utc_midnight(until)))
    withdrawal.withdraw_runs(spark, path, table, faulty, runs)
    return curated.curated_bars(spark, table)


def consolidated_symbol_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symbols of all watchlists loaded together, each bar once a day."""
    path = fresh_path(spark, "consolidated-prices")
    schema = schemas.CONSOLIDATED_PRICES
    loaded = append_partitioned(consolidation.consolidated_bars(_quotes(spark, data_dir), _runs(spark, data_dir)), path, check_empty=False)
    return read_partitioned(spark, path, schema) if loaded.rows else _empty(spark, schema)


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest one-month requests that fill every hole in the price history,
    stored as a table whose symbols and windows a load can take."""
    return materialize(backfills.backfill_plan(_quotes(spark, data_dir), read_table(spark, data_dir, "listings")), "backfill-plan")


def quote_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five rows of the most recent run's ingest, in requested order."""
    quotes, runs = _quotes(spark, data_dir), _runs(spark, data_dir)
    load_id = ingest.newest_landed_run(quotes, runs)
    run = runs.where(F.col("load_id") == F.lit(load_id))
    bars = run_ops.run_bars(quotes.where(F.col("load_id") == F.lit(load_id)), run)
    bars = bars.select(*adjusted_bar_columns(), F.col("symbols"))
    pos = F.array_position("symbols", F.col("ticker"))
    order = [pos.asc(), F.col("date").asc()] + [
        F.col(c).asc_nulls_first() for c in ("close", "open", "high", "low", "volume")]
    ranked = bars.withColumn("_p", pos.cast("long")).drop("symbols")
    return staff.ordered_preview(ranked, [F.col("_p").asc()] + order[1:], 5).drop("_p")


def ohlc_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of rows breaking bar rules; passing rows go on to loading."""
    path = fresh_path(spark, "ohlc")
    quality.quarantine_bars(_quotes(spark, data_dir), path)
    return quality.quarantined(spark, path)


# Curated and registered tables -------------------------------------------------------------

def _curated_table(spark: SparkSession, quotes: DataFrame, runs: DataFrame) -> str:
    database = "curated_prices"
    create_database(spark, database, fresh_path(spark, "curated-db"))
    table = f"{database}.latest_bars_{uuid.uuid4().hex[:8]}"
    curated.merge_runs(spark, table, quotes, runs)
    return table


def merge_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """All runs upserted into a curated one-bar-per-day table."""
    return curated.curated_bars(spark, _curated_table(spark, _quotes(spark, data_dir), _runs(spark, data_dir)))


def registered_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replayed dataset registered as a partitioned catalog table."""
    path = fresh_path(spark, "daily-prices")
    ingest.replay_runs(_quotes(spark, data_dir), _runs(spark, data_dir), path)
    return curated.register_dataset(spark, "daily_prices_catalog",
                                    f"daily_prices_{uuid.uuid4().hex[:8]}", path,
                                    database_location=fresh_path(spark, "daily_prices_catalog.db"))


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees loaded into the staff_warehouse database and read back."""
    return warehouse.load_table(spark, _employees(spark, data_dir), "staff_warehouse", "employees",
                                location=fresh_path(spark, "staff_warehouse.db"))


# Staff ------------------------------------------------------------------------------------------

def staff_team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and salaries per team."""
    return staff.staff_team_summary(_employees(spark, data_dir))


def staff_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tidy distinct employee rows."""
    return staff.staff_clean(_employees(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First twenty employee rows in a defined order."""
    return staff.table_preview(_employees(spark, data_dir))


# Returns and analytics -----------------------------------------------------------------------------

def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily total returns per ticker."""
    return _returns(spark, data_dir).select("ticker", "trade_date", "close", "ret")


def readjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted close history rebuilt from raw closes and actions."""
    return _history(spark, data_dir).select("ticker", "trade_date", "close", "adj_close", "factor")


def sector_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight mean return per sector and day."""
    rets = _returns(spark, data_dir).where(F.col("ret").isNotNull())
    listings = read_table(spark, data_dir, "listings").select("ticker", "sector")
    joined = rets.join(listings, "ticker")
    return joined.groupBy("sector", "trade_date").agg(
        F.count(F.lit(1)).alias("tickers"), F.avg("ret").alias("mean_ret"))


def trailing_dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month dividends over the latest close."""
    last = _returns(spark, data_dir).groupBy("ticker").agg(
        F.max_by("close", "trade_date").alias("last_close"), F.max("trade_date").alias("as_of"))
    divs = returns.clean_actions(_actions(spark, data_dir)).where(F.col("kind") == "dividend")
    joined = last.join(divs.select("ticker", "ex_date", "value"), "ticker", "left")
    inside = (F.col("ex_date") > F.date_sub("as_of", 365)) & (F.col("ex_date") <= F.col("as_of"))
    per = joined.groupBy("ticker", "as_of", "last_close").agg(
        F.coalesce(F.sum(F.when(inside, F.col("value"))), F.lit(0.0)).alias("dividends"))
    return per.select("ticker", "as_of", "dividends",
                      F.try_divide(F.col("dividends"), F.col("last_close")).alias("dividend_yield"))


def split_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each split's ratio against the jump in raw closes around it."""
    return returns.split_consistency(_quotes(spark, data_dir), _actions(spark, data_dir))


def adjustment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed adjusted closes that disagree with the known actions."""
    return returns.adjustment_audit(_quotes(spark, data_dir), _runs(spark, data_dir),
                                    _actions(spark, data_dir))


def dollar_volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten tickers by traded value per day."""
    return indicators.dollar_volume_leaders(_quotes(spark, data_dir))


def run_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality and missed days of each watchlist's runs."""
    return run_ops.run_freshness(_runs(spark, data_dir))


def watchlist_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight index level per watchlist and day."""
    return run_ops.watchlist_index(_returns(spark, data_dir), _runs(spark, data_dir))


def moving_average_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-day moving average of the readjusted close."""
    return indicators.moving_average(_history(spark, data_dir), 20)


def rolling_volatility_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised twenty-day volatility of daily returns."""
    return indicators.rolling_volatility(_returns(spark, data_dir), 20)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest peak-to-trough fall per ticker."""
    return indicators.max_drawdown(_history(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five largest absolute returns per day."""
    return indicators.top_movers(_returns(spark, data_dir))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly adjusted bars per ticker."""
    return indicators.period_bars(_quotes(spark, data_dir), _actions(spark, data_dir), "month")


def weekly_period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Monday to Sunday) adjusted bars per ticker."""
    return indicators.period_bars(_quotes(spark, data_dir), _actions(spark, data_dir), "week")


def listing_window_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows dated before their symbol's listing or after its delisting."""
    return coverage.listing_window_violations(_quotes(spark, data_dir),
                                              read_table(spark, data_dir, "listings"))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar coverage of every listed symbol."""
    return coverage.symbol_coverage(_quotes(spark, data_dir), read_table(spark, data_dir, "listings"))


def missing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days without a usable bar inside each ticker's range."""
    return coverage.missing_bars(_quotes(spark, data_dir))


def forward_fill_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes carried forward over missing trading days."""
    return coverage.forward_fill_closes(_quotes(spark, data_dir))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise return correlation over common days."""
    return correlation.return_correlation(_returns(spark, data_dir))


def approx_distinct_tickers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tickers landed per day."""
    return sketches.approx_distinct_tickers_per_day(_quotes(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate return percentiles per ticker."""
    return sketches.approx_return_quantiles(_returns(spark, data_dir))


def heavy_hitter_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers holding at least one percent of landed rows."""
    return sketches.heavy_hitter_tickers(_quotes(spark, data_dir))


def sampled_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-percent Bernoulli sample of landed rows."""
    return sketches.sampled_bars(_quotes(spark, data_dir), 0.01)


def ema_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential moving average of the readjusted close."""
    return indicators.exponential_moving_average(_history(spark, data_dir), 20)


def ma_crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-or-flat 20/50-day crossover equity curve per ticker."""
    return indicators.ma_crossover_backtest(_history(spark, data_dir))


def readjusted_history_refresh(spark: SparkSession, data_dir: str,
                               cutoffs: tuple[str, ...] = ("2024-01-01", "2024-07-01")) -> DataFrame:
    """The stored history after a refresh at each cut-off date, which sees only
    what had landed or been announced before, and a last one of everything."""
    path = fresh_path(spark, "price-history")
    quotes, actions = _quotes(spark, data_dir), _actions(spark, data_dir)
    seen = [(quotes.where(F.col("fetched_at") < utc_midnight(day)), actions.where(F.col("announced_at") < utc_midnight(day)))
            for day in cutoffs]
    for call, known in enumerate([*seen, (quotes, actions)], 1):
        history.refresh_history(*known, path, call)
    return history.stored_history(spark, path)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising and falling tickers and new 52-week highs and lows per day."""
    return performance.market_breadth(_history(spark, data_dir))


def trailing_performance(spark: SparkSession, data_dir: str, periods: tuple[str, ...] = performance.PERIODS,
                         as_of: str | None = None) -> DataFrame:
    """Each ticker's total return over trailing periods such as 2mo or ytd."""
    return performance.trailing_performance(_history(spark, data_dir), periods, as_of)


def momentum_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly results of holding the tenth of tickers with most momentum."""
    return performance.momentum_portfolio(_history(spark, data_dir))


def minimum_variance_portfolio(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The long-only mix of tickers whose return varied least over the past year."""
    return portfolios.minimum_variance_portfolio(_returns(spark, data_dir), as_of)


def crossover_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crossover's averages tuned on each year and tried on the next."""
    return tuning.walk_forward(_history(spark, data_dir))


def corporate_action_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns around splits and dividends, compared with the whole market."""
    return events.event_study(_returns(spark, data_dir), _actions(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01") -> DataFrame:
    """Forecasts of each ticker's volatility over the next twenty days."""
    return forecasts.volatility_forecast(_returns(spark, data_dir), cutoff)


def currency_normalized_dollar_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's traded value in its own currency and in US dollars."""
    return currencies.dollar_values(_quotes(spark, data_dir), read_table(spark, data_dir, "listings"),
                                    read_table(spark, data_dir, "fx_rates"))


def bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each bar, with the time it was current."""
    return versions.bar_versions(_quotes(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the wide frame and the landed bars agree, differ or lack a bar."""
    return reconciliation.feed_reconciliation(_wide(spark, data_dir), _quotes(spark, data_dir))


# Streams ----------------------------------------------------------------------------------------------

def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # As a pattern, the path may name one file or a folder of files.
    return streams.quote_stream(spark, f"{data_dir.rstrip('/')}/quote_loads.{{parquet}}")


def quote_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files streamed into the daily-prices dataset exactly once."""
    path = fresh_path(spark, "stream-daily-prices")
    streams.start_stream_ingest(_stream(spark, data_dir), path, path + "-checkpoint").awaitTermination()
    return read_partitioned(spark, path, schemas.DAILY_PRICES_WITH_LOAD)


def streaming_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table of the newest copy of each bar, kept current by a stream."""
    database = "streamed_prices"
    create_database(spark, database, fresh_path(spark, "streamed-db"))
    table = f"{database}.latest_bars_{uuid.uuid4().hex[:8]}"
    root = fresh_path(spark, "stream-latest")
    streams.start_latest_bars(_stream(spark, data_dir), table, root + "/checkpoint").awaitTermination()
    return streams.latest_bars_table(spark, table)


def streaming_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, tickers and runs per fetch hour from the quote stream."""
    root = fresh_path(spark, "stream-hourly")
    streams.start_hourly_counts(_stream(spark, data_dir), root + "/partials",
                                root + "/checkpoint").awaitTermination()
    return streams.hourly_volume(spark, root + "/partials")


def streaming_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct landed row once, from the quote stream."""
    path = fresh_path(spark, "stream-dedupe")
    streams.start_stream_dedupe(_stream(spark, data_dir), path, path + "-checkpoint").awaitTermination()
    return read_partitioned(spark, path, schemas.QUOTE_LOADS)
