"""Core as text files that a relational warehouse loads in bulk, for delivery without a connection.

One line per row in the text form that COPY reads by default: fields separated by tabs, no
quotes, NULL as \\N. A backslash, tab, line feed or carriage return inside a text is written as
\\\\, \\t, \\n or \\r, so undoing these escapes gives back the rows exactly. Timestamps always have
six fraction digits, and numbers are plain digits. Files are partitioned by logical date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.config import CORE_COLUMNS
from strata.session import new_run_dir
from strata.sources.tables import read_table

# Backslashes first, so that the escapes themselves stay as they are.
ESCAPES = (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))
NULL = "\\N"


def _field(name: str, kind: T.DataType) -> Column:
    value = F.col(name).cast("string")
    if isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        value = F.rpad(F.when(F.contains(value, F.lit(".")), value).otherwise(F.concat(value, F.lit("."))), 26, "0")
    elif isinstance(kind, T.DecimalType):
        # A cast may give an exponent, depending on the session.
        plain = "MI" + "9" * (kind.precision - kind.scale - 1) + "0D" + "0" * kind.scale
        value = F.regexp_replace(F.trim(F.to_char(F.col(name), F.lit(plain))), r"^-\.", "-0.")
    elif isinstance(kind, T.StringType):
        for sign, escaped in ESCAPES:
            value = F.replace(value, F.lit(sign), F.lit(escaped))
    return F.coalesce(value, F.lit(NULL))


def copy_lines(rows: DataFrame, columns: tuple[str, ...] = CORE_COLUMNS) -> DataFrame:
    """One line per row, beside the row's logical date."""
    fields = [_field(c, rows.schema[c].dataType) for c in columns]
    return rows.select("logical_date", F.concat_ws("\t", *fields).alias("line"))


def write_copy_files(rows: DataFrame, path: str) -> None:
    """Writes the lines of all rows below `path`, one folder per logical date, without headers."""
    copy_lines(rows).hint("rebalance", "logical_date").write.mode("overwrite").partitionBy("logical_date").option("lineSep", "\n").text(path)


def read_copy_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines as written: logical_date and line."""
    return spark.read.schema("line string, logical_date date").option("lineSep", "\n").text(path).select("logical_date", "line")


def export_core_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all of Core as text files for a bulk load; returns the lines of these files."""
    path = f"{new_run_dir(spark, 'bulk-load')}/core"
    write_copy_files(read_table(spark, folder, "core_telemetry"), path)
    return read_copy_files(spark, path)
