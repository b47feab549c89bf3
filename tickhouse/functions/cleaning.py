"""Value cleaning: NaN to null, whole-number volumes, symbol normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of typed symbols and names.
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL NULL; every other value, null included, is kept."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def whole_number(c: Column | str) -> Column:
    """A double holding a whole number as a 64-bit integer; NaN and
    out-of-range values become null instead of raising under ANSI mode."""
    return nan_to_null(c).try_cast("bigint")


def strip_space(c: Column | str) -> Column:
    """Remove white space from both ends of a string."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def clean_symbol(c: Column | str) -> Column:
    """A typed symbol in canonical form: trimmed and upper case."""
    return F.upper(strip_space(c))


def clean_symbol_array(c: Column | str) -> Column:
    """Canonical symbols of a typed list: blanks and nulls dropped, each symbol
    once, in order of first appearance."""
    cleaned = F.transform(_col(c), clean_symbol)
    kept = F.filter(cleaned, lambda s: s.isNotNull() & (s != F.lit("")))
    return F.coalesce(F.array_distinct(kept), F.array().cast("array<string>"))


def symbol_column_key(symbol: str) -> str:
    """The column-name form of a symbol in the provider's wide frame:
    lower case with '.' and '-' written as '_' (BRV.B -> brv_b)."""
    return symbol.lower().replace(".", "_").replace("-", "_")
