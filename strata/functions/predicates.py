"""Blank tests on staged text. Only NULL and the empty string are blank: a space or 'NULL' is text."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL or exactly ''. Never NULL itself."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def is_present(c: str | Column) -> Column:
    """True when the value is neither NULL nor ''."""
    return ~is_blank(c)


def any_blank(cols: Iterable[str | Column]) -> Column:
    """True when at least one of the columns is blank."""
    return reduce(lambda a, b: a | b, (is_blank(c) for c in cols))
