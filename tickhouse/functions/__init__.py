"""Column expressions shared by the operators: cleaning, symbols, prices, dates."""

from tickhouse.functions.cleaning import (clean_symbol, clean_symbol_array, nan_to_null,
                                          strip_space, symbol_column_key, whole_number)
from tickhouse.functions.dates import format_day, period_months, window_start
from tickhouse.functions.prices import adjust_factor, adjusted_bar_columns

__all__ = ["clean_symbol", "clean_symbol_array", "nan_to_null", "strip_space",
           "symbol_column_key", "whole_number", "format_day", "period_months",
           "window_start", "adjust_factor", "adjusted_bar_columns"]
