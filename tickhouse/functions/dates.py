"""Trading-day helpers: text rendering and trailing windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_midnight(day: str) -> Column:
    """The start of a day given as yyyy-MM-dd in UTC, whatever the session's
    time zone."""
    return F.lit(f"{day}T00:00:00Z").cast("timestamp")


def format_day(c: Column | str) -> Column:
    """A date as zero-padded yyyy-MM-dd text with no time part."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM-dd")


def period_months(c: Column | str, run: Column | str = "load_id") -> Column:
    """The number of calendar months of a period code: any number of months or
    years, such as 1mo or 5y. Any other code is an error that names its run."""
    c, run = (F.col(x) if isinstance(x, str) else x for x in (c, run))
    code = F.lower(F.trim(c))
    number = F.regexp_extract(code, r"^(\d{1,4})(mo|y)$", 1)
    unreadable = F.raise_error(F.concat(F.lit("unreadable period '"), F.coalesce(c, F.lit("null")),
                                        F.lit("' of run "), run.cast("string")))
    return F.when(F.coalesce(number, F.lit("")) == "", unreadable.cast("int")).otherwise(
        number.cast("int") * F.when(code.endswith("y"), 12).otherwise(1))


def window_start(as_of: Column, months: Column | int) -> Column:
    """Exclusive start of the trailing window (as_of - n months, as_of].

    The month step clamps the day to the month's end, so 2024-03-31 minus one
    month is 2024-02-29 and the window starts on 2024-03-01."""
    months = F.lit(months) if isinstance(months, int) else months
    return F.add_months(as_of, -months)


def in_window(day: Column, as_of: Column, months: Column | int) -> Column:
    """True when ``day`` lies in (as_of - months, as_of]."""
    return (day > window_start(as_of, months)) & (day <= as_of)
