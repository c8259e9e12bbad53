"""Column expressions for words, shared by the corpus operators.

A word is a run of characters other than the six ASCII white-space ones.  NULL
texts count as empty, so every expression here returns a value for every row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for an empty or NULL text."""
    return F.array_remove(F.split(text_or_empty(text), SPACES), "")


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, every other character kept (``lower`` would also fold letters such as É)."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, upper, lower))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once.

    A column used inside a higher-order function's lambda is evaluated for
    every element when the optimizer merges projections; a lambda variable is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def windows(items: Column, size: int, body: Callable[[Column], Column]) -> Column:
    """``body(start)`` for every start of a full window of ``size`` items; empty if there are fewer."""
    return F.transform(
        F.when(F.size(items) >= size, F.sequence(F.lit(0), F.size(items) - size)).otherwise(F.array().cast("array<int>")),
        body,
    )
