"""Text-cleaning expressions (all built-in, so they stay inside whole-stage codegen)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s is ASCII-only; (?U) widens it to Unicode white space, as Python's str.strip does.
_WS = r"(?U)\s"


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once a row, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (any Unicode space, not only ' ')."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def strip_quotes(c: Column) -> Column:
    """Remove every leading and trailing single or double quote."""
    return F.regexp_replace(c, r"""^["']+|["']+$""", "")


def strip_double_quotes(c: Column) -> Column:
    return F.regexp_replace(c, r'^"+|"+$', "")


def collapse_ws(c: Column) -> Column:
    """Join white-space separated words with one space (outer space removed)."""
    return strip_ws(F.regexp_replace(c, rf"{_WS}+", " "))


def tidy_text(c: Column) -> Column:
    """Outer white space, then outer quotes, then outer white space removed; empty -> null."""
    return once(strip_ws(strip_quotes(strip_ws(c))), lambda text: F.when(text != "", text))


def word_count(c: Column) -> Column:
    """Number of maximal non-white-space runs; null and empty text have 0 words."""
    return F.coalesce(F.regexp_count(c, F.lit(r"\S+")), F.lit(0)).cast("int")


def sentence_count(c: Column) -> Column:
    """Sentences: pieces split at white space that follows . ! ? and precedes A-Z.

    Empty (or all-space) text has no sentence.
    """
    body = strip_ws(F.coalesce(c, F.lit("")))
    breaks = F.regexp_count(body, F.lit(r"(?<=[.!?])\s+(?=[A-Z])"))
    return F.when(body == "", F.lit(0)).otherwise(breaks + 1).cast("int")


_PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def is_plain_number(c: Column) -> Column:
    """True when the trimmed text is a plain decimal number (sign, digits, fraction, exponent)."""
    return F.coalesce(strip_ws(c).rlike(_PLAIN_NUMBER), F.lit(False))


def plain_number(c: Column) -> Column:
    """The value of plain decimal text as DOUBLE, else null (hex, names, empty text)."""
    return once(strip_ws(c), lambda text: F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double")))


def finite(c: Column) -> Column:
    """Null for NaN and +/-Infinity, the value otherwise."""
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d) | (F.abs(d) == float("inf")), F.lit(None).cast("double")).otherwise(d)
