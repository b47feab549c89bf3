"""Readers of the landed tables and the literal-rows source."""

from tickhouse.sources.landed import (clean_quotes, landed_quotes, literal_rows, read_table,
                                      task_rows, wide_quotes)

__all__ = ["clean_quotes", "landed_quotes", "literal_rows", "read_table", "task_rows", "wide_quotes"]
