"""Schema drift in Staging: new columns, evolution, binding by name, and lineage columns.

Staging's schema only grows. A header the table has not seen becomes a
nullable text column; earlier rows read NULL in it. Values always bind by
column name, never by position. Core's schema is fixed and never evolves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.audit import audit_timestamp


def schema_diff(spark: SparkSession, table: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch columns the table lacks, compared case-sensitively, in batch order: (name)."""
    known = set(table.columns)
    return spark.createDataFrame([(c,) for c in batch.columns if c not in known], "name string")


def new_columns(table_columns: list[str], batch_columns: list[str]) -> list[str]:
    """The names of schema_diff as a list (metadata only)."""
    known = set(table_columns)
    return [c for c in batch_columns if c not in known]


def schema_evolve(table: DataFrame, batch: DataFrame) -> DataFrame:
    """The table with every new batch column added as nullable text (NULL in existing rows)."""
    added = {c: F.lit(None).cast("string") for c in new_columns(table.columns, batch.columns)}
    return table.withColumns(added) if added else table


def align_by_name(batch: DataFrame, columns: list[str]) -> DataFrame:
    """The batch in the given column order; columns it lacks are NULL text, extra ones dropped."""
    have = set(batch.columns)
    return batch.select(*[F.col(c) if c in have else F.lit(None).cast("string").alias(c) for c in columns])


def add_lineage(batch: DataFrame, day: dt.date | str, now: dt.datetime | str | None = None,
                source_file: Column | str | None = None, source_row: Column | None = None) -> DataFrame:
    """Adds logical_date, ingestion_ts (one instant for the run), source_file and source_row."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    file_col = F.lit(source_file) if isinstance(source_file, str) else source_file
    cols = {"logical_date": F.lit(day), "ingestion_ts": audit_timestamp(now)}
    if file_col is not None:
        cols["source_file"] = file_col
    if source_row is not None:
        cols["source_row"] = source_row
    return batch.withColumns(cols)
