"""Input tables and the layered warehouse (Staging, Rejects, Core, master, run log, Curated).

Layout under a warehouse root, all Parquet:

  staging/telemetry_raw/logical_date=D/   raw text plus lineage, open schema
  staging/arrivals/batch=B/logical_date=D/  rows of a stream, by micro-batch
  staging/rejects/logical_date=D/         one record per broken rule
  core/telemetry/event_day=E/             typed facts; E = date of event_timestamp
  core/device_master/v=<run>/             each refresh is a new version folder
  audit/run_log/                          one row per run, appended
  audit/file_log/                         one row per staged landing file
  audit/core_partition_map/               (logical_date, event_day) pairs written to Core
  audit/staging_headers/                  which staging column holds which added file header
  curated/daily/event_date=E/             reporting mart
  curated/device_history/                 periods of unchanged name and status per device
  curated/reading_facts/event_date=E/     readings with their device's state at that time

Core is partitioned by the date of its timestamp because that derives from
the business key: a key never changes partition, so a merge only reads and
rewrites the partitions its batch touches (dynamic partition overwrite).
Staging and Rejects are replaced one logical date at a time by writing that
partition's folder directly, which also clears it when the new set is empty.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.config import CORE_COLUMNS

STAGING_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("event_timestamp", T.StringType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("metric_value", T.StringType()),
    T.StructField("logical_date", T.DateType()),
    T.StructField("ingestion_ts", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
])
REJECTS_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("event_timestamp", T.StringType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("metric_value", T.StringType()),
    T.StructField("logical_date", T.DateType()),
    T.StructField("ingestion_ts", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("rejected_at", T.TimestampNTZType()),
])
CORE_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("metric_value", T.DecimalType(38, 9)),
    T.StructField("logical_date", T.DateType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
MASTER_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("device_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
# The master table as stored: one partition per version.
MASTER_VERSIONS_SCHEMA = T.StructType([*MASTER_SCHEMA.fields, T.StructField("v", T.StringType())])
RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("logical_date", T.DateType()),
    T.StructField("source_files", T.LongType()),
    T.StructField("staged_rows", T.LongType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("null_rows", T.LongType()),
    T.StructField("null_ratio", T.DoubleType()),
    T.StructField("rejected_rows", T.LongType()),
    T.StructField("suppressed_rows", T.LongType()),
    T.StructField("before_count", T.LongType()),
    T.StructField("after_count", T.LongType()),
    T.StructField("loaded_keys", T.LongType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("status", T.StringType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])


# Core's rows are written by event day and, within a day, by part; a day has at most so many files.
CORE_PLACE = ("event_day", "day_part")
PARTS_OF_A_DAY = 32


def day_part(*columns: str) -> Column:
    """Which part of its day a row belongs to: equal values share a part, so a busy day is spread over several tasks."""
    return F.pmod(F.hash(*columns), F.lit(PARTS_OF_A_DAY))


def with_place(core: DataFrame) -> DataFrame:
    """Core rows with the columns of CORE_PLACE, which follow from the key."""
    return core.withColumns({"event_day": F.to_date("event_timestamp"), "day_part": day_part("device_id", "event_type")})


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An input table stored as `<folder>/<name>.parquet`, a file or a folder of files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _on_days(days: list) -> Column:
    """True for Core rows of the given event days."""
    return F.coalesce(F.to_date("event_timestamp").isin([F.lit(d).cast("date") for d in days]), F.lit(False))


def _is_missing(error: AnalysisException) -> bool:
    """True where Spark found no path or no files, as opposed to a table that it could not read."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _exists(spark: SparkSession, path: str) -> bool:
    """True when Spark can list data at `path`."""
    try:
        spark.read.format("binaryFile").load(path).limit(1)
        return True
    except AnalysisException as error:
        if not _is_missing(error):
            raise
        return False


class Warehouse:
    """The layered tables of one load, under one root folder."""

    def __init__(self, spark: SparkSession, root: str, promoted: dict[str, str] | None = None):
        """`promoted` names added staging columns that Core holds too, with their types; rows written before read NULL."""
        self.spark = spark
        self.promoted = promoted or {}
        added = [T.StructField(name, T.StructType.fromDDL(f"c {kind}")["c"].dataType) for name, kind in self.promoted.items()]
        self.core_columns = (*CORE_COLUMNS, *self.promoted)
        self.core_stored_schema = T.StructType([*CORE_SCHEMA.fields, *added, T.StructField("event_day", T.DateType())])
        self.root = root.rstrip("/")
        self.given_core: DataFrame | None = None

    # paths ---------------------------------------------------------------
    @property
    def staging_path(self) -> str:
        return f"{self.root}/staging/telemetry_raw"

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/staging/rejects"

    @property
    def core_path(self) -> str:
        return f"{self.root}/core/telemetry"

    @property
    def master_root(self) -> str:
        return f"{self.root}/core/device_master"

    @property
    def run_log_path(self) -> str:
        return f"{self.root}/audit/run_log"

    @property
    def partition_map_path(self) -> str:
        return f"{self.root}/audit/core_partition_map"

    @property
    def file_log_path(self) -> str:
        return f"{self.root}/audit/file_log"

    @property
    def curated_path(self) -> str:
        return f"{self.root}/curated/daily"

    # layer_init -------------------------------------------------------------
    def layer_init(self) -> Warehouse:
        """Creates every table that does not exist yet, empty and with its schema. Safe to repeat."""
        tables = (
            (self.staging_path, STAGING_SCHEMA, "logical_date"),
            (self.rejects_path, REJECTS_SCHEMA, "logical_date"),
            (self.core_path, self.core_stored_schema, "event_day"),
            (self.master_root, MASTER_VERSIONS_SCHEMA, "v"),
            (self.run_log_path, RUN_LOG_SCHEMA, "run_id"),
        )
        for path, schema, part in tables:
            if not _exists(self.spark, path):
                writer = self.spark.createDataFrame([], schema).write.mode("overwrite")
                (writer.partitionBy(part) if part else writer).parquet(path)
        return self

    def _read_or_empty(self, path: str, schema: T.StructType, merge: bool = False) -> DataFrame:
        """Reads a table; a table without files reads as empty.

        Fixed-schema tables are read with their schema; an open-schema table
        (merge=True) takes the union of its files' columns.
        """
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        if not merge:
            return self.spark.read.schema(schema).parquet(path)
        try:
            return self.spark.read.option("mergeSchema", "true").parquet(path)
        except AnalysisException as error:
            if not _is_missing(error):
                raise
            return self.spark.createDataFrame([], schema)

    # staging --------------------------------------------------------------
    def staging(self) -> DataFrame:
        """All staged rows; mergeSchema keeps columns that only later days carry."""
        return self._read_or_empty(self.staging_path, STAGING_SCHEMA, merge=True)

    def partition_scan(self, table: DataFrame, day) -> DataFrame:
        """One logical date of a table, pruned to that partition."""
        return table.where(F.col("logical_date") == F.lit(day).cast("date"))

    def stage_write(self, rows: DataFrame, day, mode: str = "replace") -> None:
        """Writes one day's staged rows. 'replace' clears the day first; 'append' adds a copy."""
        target = f"{self.staging_path}/logical_date={day}"
        data = rows.drop("logical_date")
        data.write.mode("overwrite" if mode == "replace" else "append").parquet(target)

    def staging_headers(self) -> dict[str, str]:
        """Which file header each added staging column holds."""
        path = f"{self.root}/audit/staging_headers"
        if not _exists(self.spark, path):
            return {}
        rows = self.spark.read.schema("column_name string, header string").parquet(path).distinct().collect()
        return {r["column_name"]: r["header"] for r in rows}

    def staging_headers_add(self, headers: dict[str, str]) -> None:
        rows = self.spark.createDataFrame(sorted(headers.items()), "column_name string, header string")
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/audit/staging_headers")

    # rejects --------------------------------------------------------------
    def rejects(self) -> DataFrame:
        return self._read_or_empty(self.rejects_path, REJECTS_SCHEMA)

    def reject_write(self, records: DataFrame, day) -> None:
        """Replaces one day's reject records, even with an empty set."""
        target = f"{self.rejects_path}/logical_date={day}"
        records.drop("logical_date").write.mode("overwrite").parquet(target)

    def rejects_write_days(self, records: DataFrame) -> None:
        """Replaces the rejects of every day present in `records` (dynamic overwrite)."""
        _balanced(records, "logical_date").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("logical_date").parquet(self.rejects_path)

    def staging_write_days(self, rows: DataFrame) -> None:
        """Replaces the staged rows of every day present in `rows` (dynamic overwrite).

        Rows are written where they are read, without a shuffle: a day gets one file from each task
        that holds some of its rows.
        """
        rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("logical_date").parquet(self.staging_path)

    def arrivals(self) -> DataFrame:
        """Staged rows as a stream delivered them, with the `batch` that brought them."""
        return self.spark.read.option("mergeSchema", "true").parquet(f"{self.root}/staging/arrivals")

    def arrivals_write(self, rows: DataFrame, batch_id: int) -> None:
        """Keeps a micro-batch's rows under its id; a batch that is delivered again replaces itself."""
        _balanced(rows.withColumn("batch", F.lit(batch_id)), "logical_date").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch", "logical_date").parquet(f"{self.root}/staging/arrivals")

    # core -----------------------------------------------------------------
    def core(self) -> DataFrame:
        """Core as readers see it, without the physical event_day column.

        Event days that a load has written come from the warehouse, the rest from the given Core table.
        """
        stored = self._read_or_empty(self.core_path, self.core_stored_schema)
        if self.given_core is None:
            return stored.select(*self.core_columns)
        written = self._written_days(stored)
        return stored.select(*self.core_columns).unionByName(self.given_core.where(~_on_days(written)))

    def core_partitions(self, days: list) -> DataFrame:
        """Core rows of the given event days only (partition pruning)."""
        stored = self._read_or_empty(self.core_path, self.core_stored_schema)
        chosen = stored.where(F.col("event_day").isin([F.lit(d).cast("date") for d in days])).select(*self.core_columns)
        if self.given_core is None:
            return chosen
        written = set(self._written_days(stored))
        untouched = [d for d in days if d not in written]
        if not untouched:
            return chosen
        # The range reaches the Parquet scan; the exact days are checked after it.
        known = [d for d in untouched if d is not None]
        first, last = min(known, default=dt.date.max), max(known, default=dt.date.min)
        near = self.given_core.where((F.col("event_timestamp") >= F.lit(first).cast("timestamp_ntz")) &
                                     (F.col("event_timestamp") <= F.lit(dt.datetime.combine(last, dt.time.max))))
        return chosen.unionByName(near.where(_on_days(known)))

    def _written_days(self, stored: DataFrame) -> list:
        """Event days that the warehouse itself holds, from the partition folders."""
        return [r["event_day"] for r in stored.select("event_day").distinct().collect()]

    def core_write(self, rows: DataFrame) -> None:
        """Rewrites only the event-day partitions present in `rows`, which come partitioned by CORE_PLACE."""
        rows.select(*self.core_columns, "event_day").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("event_day").parquet(self.core_path)

    def core_from(self, rows: DataFrame) -> None:
        """Reads an existing Core table in place: loads write only the event days they touch."""
        missing = {c: F.lit(None).cast(kind) for c, kind in self.promoted.items() if c not in rows.columns}
        self.given_core = rows.withColumns(missing).select(*self.core_columns)

    # partition map ------------------------------------------------------------
    def record_partitions(self, written: DataFrame) -> None:
        """Records which event-day partitions received rows of which logical date.

        A row carrying logical date D is only ever written by a load of D, and a
        key never changes partition, so the map tells exactly which Core
        partitions can hold D's rows. Pass the rows a load wrote (its winners).
        """
        pairs = written.select("logical_date", F.to_date("event_timestamp").alias("event_day")).distinct()
        pairs.coalesce(1).write.mode("append").parquet(self.partition_map_path)

    def partitions_of(self, days: list) -> list | None:
        """Event days whose Core partitions may hold rows of the given logical dates,
        or None when this warehouse keeps no partition map."""
        if not _exists(self.spark, self.partition_map_path):
            return None
        found = self.spark.read.schema("logical_date date, event_day date").parquet(self.partition_map_path).where(
            F.col("logical_date").isin([F.lit(d) for d in days])).select("event_day").distinct().collect()
        return sorted(r["event_day"] for r in found)

    def core_rows_carrying(self, days: list) -> dict:
        """Core rows per logical date, for the given dates.

        Of the partitions that loads have written, only those that can hold such rows are read; in
        a Core table that was given, the dates are filtered by the scan itself.
        """
        carries = F.col("logical_date").isin([F.lit(d) for d in days])
        parts = self.partitions_of(days)
        stored = self._read_or_empty(self.core_path, self.core_stored_schema)
        rows = stored if parts is None else stored.where(F.col("event_day").isin([F.lit(d) for d in parts]))
        rows = rows.where(carries).select("logical_date")
        if self.given_core is not None:
            rows = rows.unionByName(self.given_core.where(carries & ~_on_days(self._written_days(stored))).select("logical_date"))
        return {r["logical_date"]: r["count"] for r in rows.groupBy("logical_date").count().collect()}

    # master -----------------------------------------------------------------
    def master(self) -> DataFrame:
        """The newest master version.

        Each refresh is a partition `v=<time>-<id>` of one table. Spark moves
        a write's files into its folder only when the write commits, so an
        unfinished refresh adds no rows and the previous version stays newest.
        """
        if not _exists(self.spark, self.master_root):
            return self.spark.createDataFrame([], MASTER_SCHEMA)
        versions = self.spark.read.schema(MASTER_VERSIONS_SCHEMA).parquet(self.master_root)
        newest = versions.agg(F.max("v")).first()[0]
        if newest is None:
            return self.spark.createDataFrame([], MASTER_SCHEMA)
        return versions.where(F.col("v") == newest).drop("v")

    def master_write(self, rows: DataFrame) -> None:
        """Writes the refreshed master as a new version beside the old ones.

        Readers never see a half-written master, and a failed write leaves the
        previous version current. Overwriting the table in place while it is
        being read would delete it first.
        """
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        version = f"v={stamp}-{uuid.uuid4().hex[:8]}"
        rows.select(*[f.name for f in MASTER_SCHEMA.fields]).write.parquet(f"{self.master_root}/{version}")

    # run log ----------------------------------------------------------------
    def run_log(self) -> DataFrame:
        return self._read_or_empty(self.run_log_path, RUN_LOG_SCHEMA)

    def run_log_append(self, rows: DataFrame) -> None:
        """Adds run-log rows, one partition per run_id.

        Writing a run again (a replayed micro-batch, a retried job) replaces
        that run's rows instead of adding a second copy.
        """
        cols = [f.name for f in RUN_LOG_SCHEMA.fields]
        full = rows
        for f in RUN_LOG_SCHEMA.fields:
            if f.name not in rows.columns:
                full = full.withColumn(f.name, F.lit(None).cast(f.dataType))
        full.select(*[F.col(c).cast(RUN_LOG_SCHEMA[c].dataType) for c in cols]).coalesce(1).write.mode(
            "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(self.run_log_path)

    def file_log_append(self, rows: DataFrame) -> None:
        """Adds per-file staging outcomes (path, logical_date, status, staged_rows, run_id,
        finished_at), one partition per run_id; writing a run again replaces its rows."""
        rows.select("path", "logical_date", "status", "staged_rows", "run_id", "finished_at").coalesce(1).write.mode(
            "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(self.file_log_path)

    def file_log(self) -> DataFrame:
        return self.spark.read.parquet(self.file_log_path)

    # curated ----------------------------------------------------------------
    def curated(self) -> DataFrame:
        return self.spark.read.parquet(self.curated_path)

    def device_history(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/curated/device_history")

    def device_history_write(self, periods: DataFrame) -> None:
        periods.write.mode("overwrite").parquet(f"{self.root}/curated/device_history")

    def facts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/curated/reading_facts")

    def facts_write(self, facts: DataFrame) -> None:
        """Rewrites the event-date partitions present in `facts`."""
        _balanced(facts, "event_date").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(f"{self.root}/curated/reading_facts")

    def curated_clear(self, event_date) -> None:
        """Empties one event-date partition of the mart."""
        mart = self.curated()
        empty = self.spark.createDataFrame([], mart.drop("event_date").schema)
        empty.write.mode("overwrite").parquet(f"{self.curated_path}/event_date={event_date}")

    def curated_write(self, mart: DataFrame) -> None:
        """Rewrites only the event-date partitions present in `mart`, which comes partitioned by event date and part.

        Sorted rows take less room in the files.
        """
        mart.sortWithinPartitions("event_date", "device_id", "event_type").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(self.curated_path)


def _balanced(df: DataFrame, column: str) -> DataFrame:
    """Groups rows by partition column for writing, with AQE sizing the tasks.

    The rebalance hint clusters rows by the partition column, like a
    repartition on it, but lets adaptive execution split a large partition
    (a busy day) over several tasks and merge small ones, so no task writes a
    whole day of a large table and small days do not become many tiny files.
    """
    return df.hint("rebalance", column)
