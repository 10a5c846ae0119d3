"""Text helpers shared by every key comparison.

Keys compare ignoring letter case and trailing spaces, the way a case-insensitive SQL
collation compares them.  Rather than a collation (which turns hash aggregates into sort
aggregates) a helper key ``lower(rtrim(c))`` is grouped or joined on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str) -> Column:
    """Comparison key: trailing spaces removed, then Unicode lower case."""
    return F.lower(F.rtrim(col_of(c)))


def cut(c: Column | str, width: int) -> Column:
    """First ``width`` characters (code points), as a bounded text column cuts on extraction."""
    return F.substring(col_of(c), 1, width)


def pad_fixed(c: Column | str, width: int) -> Column:
    """Fixed-width text: cut to ``width`` and right-padded with spaces, leading zeros kept."""
    x = cut(c, width)
    return F.when(x.isNull(), None).otherwise(F.rpad(x, width, " "))


def stored_length(c: Column | str) -> Column:
    """Length in code points, trailing spaces not counted (as a width check counts it)."""
    return F.char_length(F.rtrim(col_of(c)))


def null_safe_key(c: Column | str) -> Column:
    """Comparison key in which NULL equals NULL: a struct holding the key."""
    return F.struct(match_key(c).alias("k"))
