"""String expressions shared by the parsers and token counters."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a Java runtime defines it for `Character.isWhitespace`: Unicode space
# separators except the no-break spaces U+00A0, U+2007 and U+202F, plus tab, line feed,
# vertical tab, form feed, carriage return and U+001C..U+001F. Written as a Java regex class.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F[\p{Zs}&&[^\u00A0\u2007\u202F]]]"

# Characters at or below U+0020, which a Java-style `trim` removes from both ends.
LOW_CONTROL_CLASS = r"[\x00-\x20]"


def is_blank(c: Column) -> Column:
    """True for null, empty, or white-space-only text (see WHITESPACE_CLASS)."""
    return c.isNull() | c.rlike("^" + WHITESPACE_CLASS + r"*\z")


def not_blank(c: Column) -> Column:
    """Null-free negation of :func:`is_blank`, usable directly in `where`."""
    return c.isNotNull() & ~c.rlike("^" + WHITESPACE_CLASS + r"*\z")


def java_trim(c: Column) -> Column:
    """Strip leading and trailing characters at or below U+0020 (tabs and controls too)."""
    return F.regexp_replace(c, "^" + LOW_CONTROL_CLASS + "+|" + LOW_CONTROL_CLASS + r"+\z", "")


def split_dropping_trailing(c: Column, sep: str) -> Column:
    """Split at every occurrence of the literal `sep`, dropping trailing empty pieces.

    Matches the split of a Java `String.split(sep)`: an empty input gives one empty
    piece, input made only of separators gives no piece, inner and leading empty
    pieces are kept. A null input gives null.
    """
    q = re.escape(sep)
    stripped = F.regexp_replace(c, "(?:" + q + r")+\z", "")
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, q, -1))
    )
