"""The clock for audit columns (ingestion_ts, rejected_at, updated_at).

A run takes one UTC instant and stamps every row it writes with it, so reruns
and tests can pin the time and every audit column of one run agrees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_instant(now: dt.datetime | str | None = None) -> dt.datetime:
    """The run's instant as a zone-less UTC datetime, truncated to microseconds."""
    if now is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(now, str):
        return dt.datetime.fromisoformat(now)
    if now.tzinfo is not None:
        return now.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return now


def ntz_literal(value: dt.datetime | str) -> Column:
    """A zone-less timestamp literal, built from ISO text so the session time zone never applies."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def audit_timestamp(now: dt.datetime | str | None = None) -> Column:
    """One zone-less timestamp literal for the whole run."""
    return ntz_literal(run_instant(now))
