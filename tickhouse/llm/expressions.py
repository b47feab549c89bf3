"""Small column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; pure ASCII text takes Spark's faster ``lower``."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def split_words(text: Column, separators: str = r"\s+") -> Column:
    """The non-empty pieces of a text between matches of ``separators``, by
    default runs of ASCII white space; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def count_equal_run(a: Column, b: Column) -> Column:
    """How many leading entries two arrays share."""
    def first_difference(same: Column) -> Column:
        at = F.array_position(same, False)
        return F.when(at == 0, F.size(same)).otherwise(at - 1).cast("int")
    return let(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), first_difference)
