"""Landing CSV files: header checks and parsing into text rows bound by header name.

Input is a DataFrame of files with `path` and `content` (binary) columns:
exactly what `spark.read.format("binaryFile")` returns for an inbox folder,
and what a stored file listing holds. Use `read_inbox` for a folder.

Why not `spark.read.csv`: it reads an empty field as NULL (the load must
keep '' and NULL apart), renames duplicate headers, and applies one header
to many files by position. Each file is therefore parsed by Python's csv
module inside `mapInPandas`, one Arrow batch of files at a time, and the
binding of values to column names happens afterwards in Spark expressions.
A file is the unit of work, as it is for Spark's own multi-line CSV reader.

Rules: UTF-8, a leading byte-order mark dropped, LF or CRLF line ends,
quoted fields may hold commas, doubled quotes and newlines. An empty field
is ''; a field missing at the end of a short record, or a column the header
lacks, is NULL; surplus fields are dropped; blank lines are not records.
A header that repeats a name (also ignoring case) or uses a lineage column
name makes the file `refused`; zero-byte and header-only files are `empty`.
"""

from __future__ import annotations

import sys

import csv
import hashlib
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.config import LINEAGE_COLUMNS, STANDARD_FIELDS

# Ship this module's functions to Python workers by value, so the workers
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATUS_STAGED = "staged"
STATUS_EMPTY = "empty"
STATUS_REFUSED = "refused"
# A file whose name holds no date belongs to no day, so it is never staged.
STATUS_UNDATED = "undated"

# Names that an added column may not have: Staging's own, and those of a parsed record.
TAKEN = (*STANDARD_FIELDS, *LINEAGE_COLUMNS, "path", "record")

PARSED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("records", T.LongType()),
    T.StructField("record", T.LongType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
])


def read_inbox(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Every CSV file under a folder, as (path, modificationTime, length, content).

    Spark's file scan skips zero-byte files. They would stage nothing anyway,
    but a lookup of expected files over this listing sees them as missing
    rather than empty; a stored listing that keeps them tells the two apart.
    """
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true").load(folder)
    )


def header_verdict(header: list[str] | None, has_records: bool,
                   reserved: tuple[str, ...] = LINEAGE_COLUMNS) -> str:
    """refused, empty or staged, from a file's header and whether it has data records."""
    if header:
        folded = [h.lower() for h in header]
        if len(set(folded)) != len(folded) or any(h in reserved for h in header):
            return STATUS_REFUSED
    if not header or not has_records:
        return STATUS_EMPTY
    return STATUS_STAGED


def _split(content: bytes | None) -> tuple[list[str] | None, list[list[str]]]:
    if not content:
        return None, []
    text = bytes(content).decode("utf-8-sig", errors="replace")
    csv.field_size_limit(max(len(text), csv.field_size_limit()))  # a field can be as long as its file
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not rows:
        return None, []
    return rows[0], rows[1:]


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            header, records = _split(content)
            status = header_verdict(header, bool(records))
            n = len(records)
            head = pd.DataFrame({
                "path": [path], "status": [status], "header": [header], "records": [n],
                "record": [0], "fields": [None],
            })
            yield head
            if n and status == STATUS_STAGED:
                yield pd.DataFrame({
                    "path": path, "status": status, "header": [header] * n, "records": n,
                    "record": range(1, n + 1), "fields": records,
                })


def parse_files(files: DataFrame) -> DataFrame:
    """One row per file (record 0, with status, header and its number of data records)
    plus one row per data record of each staged file (record 1, 2, ... with its raw fields)."""
    spread = files.select("path", "content").repartition("path")
    return spread.mapInPandas(_parse_batches, PARSED_SCHEMA)


def file_verdicts(parsed: DataFrame) -> DataFrame:
    """Per file: path, status, header and data record count."""
    return parsed.where(F.col("record") == 0).select("path", "status", "header", "records")


def field_by_name(name: str) -> Column:
    """The value of a named column in a parsed record, NULL when absent or cut short."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def bind_records(parsed: DataFrame, columns: list[str] | tuple[str, ...], headers: dict[str, str] | None = None) -> DataFrame:
    """Data records of staged files with the given columns bound by header name.

    `headers` names the header of each column that is not called like its header.
    """
    recs = parsed.where((F.col("record") > 0) & (F.col("status") == STATUS_STAGED))
    return recs.select("path", "record", *[field_by_name((headers or {}).get(c, c)).alias(c) for c in columns])


def staging_column(header: str) -> str:
    """The staging column that holds an added header; every header has a column of its own.

    Tables ignore case and reserve some signs, files do neither. Plain lower-case names stay as
    they are; all others get a readable form of the name and a part of its hash.
    """
    if re.fullmatch(r"[a-z][a-z0-9_]*", header) and header not in TAKEN and not re.search(r"_[0-9a-f]{12}$", header):
        return header
    readable = re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")[:40]
    return f"{readable or 'column'}_{hashlib.sha256(header.encode('utf-8', 'replace')).hexdigest()[:12]}"


def csv_headers(files: DataFrame) -> DataFrame:
    """Each file's header fields in order: (path, position, name). Files without a data
    record give none; refused files are listed, since spotting them is the point."""
    verdicts = file_verdicts(parse_files(files)).where((F.col("status") != STATUS_EMPTY) & (F.col("records") > 0))
    return verdicts.select("path", F.posexplode("header").alias("pos", "name")).select(
        "path", (F.col("pos") + 1).cast("int").alias("position"), "name")


def header_names(parsed: DataFrame) -> DataFrame:
    """Distinct header names of staged files, a metadata-sized result."""
    return file_verdicts(parsed).where(F.col("status") == STATUS_STAGED).select(
        F.explode("header").alias("name")).distinct()


def csv_scan(files: DataFrame, extra: tuple[str, ...] = ("firmware",)) -> DataFrame:
    """Every staged file's records as text bound by header name: path, record, fields."""
    return bind_records(parse_files(files), [*STANDARD_FIELDS, *extra])


def logical_date_of(path: Column, pattern: str = r"telemetry_(\d{4}-\d{2}-\d{2})\.csv\z") -> Column:
    """The date in a daily file's name."""
    return F.regexp_extract(path, pattern, 1).try_cast("date")


def dated_source(files: DataFrame, day) -> DataFrame:
    """The files of one logical date (every collector), by file name."""
    return files.where(F.col("path").endswith(f"telemetry_{day}.csv"))
