"""Strict parsers from staged text to Core's types.

Spark's casts are lenient ('2026' is a timestamp, '2026-04-15 junk' a date),
so each parser first checks an ISO shape with a regular expression and only
then casts with try_cast, which gives NULL instead of an error for impossible
values such as 25:61 or February 30th. Everything stays a JVM expression.

Accepted shapes, after outer spaces are removed:
  timestamp  yyyy-MM-dd HH:mm:ss or yyyy-MM-ddTHH:mm:ss, an optional fraction
             (truncated to microseconds) and an optional zone offset, which is
             dropped: the wall-clock time is kept.
  date       yyyy-MM-dd, a real calendar date.
  metric     a signed decimal with an optional exponent, rounded half-up to
             the Core scale. '' is NULL. NaN, infinity, text and values with
             too many integer digits are invalid.
"""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so the workers
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each pattern captures the part to cast in group 1 and matches the whole value, outer
# spaces allowed; a value that does not have the shape extracts '' and casts to NULL.
# Fraction digits past the sixth are matched but not captured (truncation), and a
# zone offset is matched but not captured (dropped).
TIMESTAMP_SHAPE = (
    r"^ *(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:(?<=\.\d{6})\d+)?"
    r"(?:Z|[+-]\d{2}(?::?\d{2})?)? *\z"
)
DATE_SHAPE = r"^ *(\d{4}-\d{2}-\d{2}) *\z"
METRIC_SHAPE = r"^ *([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?) *\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column) -> Column:
    """Text to timestamp_ntz; NULL when the text is not a valid ISO timestamp."""
    return F.regexp_extract(_col(c), TIMESTAMP_SHAPE, 1).try_cast("timestamp_ntz")


def parse_date(c: str | Column) -> Column:
    """Text to date; NULL when the text is not a real yyyy-MM-dd date."""
    return F.regexp_extract(_col(c), DATE_SHAPE, 1).try_cast("date")


def parse_metric(c: str | Column, type_name: str = "decimal(38,9)") -> Column:
    """Text to an exact decimal; NULL for '' (a valid empty reading) and for invalid text."""
    return F.regexp_extract(_col(c), METRIC_SHAPE, 1).try_cast(type_name)


def parse_added(c: str | Column, type_name: str) -> Column:
    """An added column as Core takes it: text as it is, whole numbers from digits with an optional sign.

    Other text and numbers out of range become NULL, which never keeps a reading out of Core.
    """
    if type_name == "string":
        return _col(c)
    return F.regexp_extract(_col(c), r"^ *([+-]?[0-9]+) *\z", 1).try_cast(type_name)


def metric_is_empty(c: str | Column) -> Column:
    """NULL, '' or only spaces: a reading without a value."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def metric_is_invalid(c: str | Column, type_name: str = "decimal(38,9)") -> Column:
    """True when the text holds something that is not an empty value and does not parse."""
    return ~metric_is_empty(c) & parse_metric(c, type_name).isNull()


def _canonical(value: str | None) -> str | None:
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value).strip().upper()


@F.pandas_udf(T.StringType())
def _canonical_udf(values: pd.Series) -> pd.Series:
    return values.map(_canonical, na_action="ignore")


def canonical_event_type(c: str | Column) -> Column:
    """NFKC-normalized, white-space-stripped, upper-cased spelling.

    Spark has no Unicode normalization, so this is an Arrow-batched pandas
    UDF. Apply it to distinct spellings after an aggregate, never per row.
    """
    return _canonical_udf(_col(c))
