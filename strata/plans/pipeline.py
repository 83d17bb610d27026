"""The daily load as Spark jobs: stage, validate, gate, merge into Core, log the run.

One engine, `load_days`, loads any set of logical dates at once. Every rule
is per day (rejects, suppression, the gate), and deduplication prefers the
latest logical_date first, so loading a range in one job gives the same Core
as running its days one after another, oldest first. A failed day is taken
out before deduplication, so it neither aborts the job nor wins a key.

Order of writes, per run: Staging, then Rejects (even for a failing day),
then the gate, then Core, then the run log. Every check finishes before the
first Core write. Core is rewritten only in the event-day partitions the
batch touches.

Limits: a Core merge commits partition by partition, not atomically; after
a crash, rerun every date that fed the touched partitions (reruns are
idempotent). One writer per warehouse at a time.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import (
    BASE_STAGING_COLUMNS, CORE_REQUIRED, DEFAULT, LINEAGE_COLUMNS, REASON_INVALID, STANDARD_FIELDS, LoadConfig)
from strata.functions.audit import audit_timestamp, run_instant
from strata.operators import core as core_ops
from strata.operators import quality as q
from strata.operators import schema
from strata.sources import landing
from strata.sources.tables import CORE_PLACE, REJECTS_SCHEMA, RUN_LOG_SCHEMA, STAGING_SCHEMA, Warehouse, read_table, with_place

log = logging.getLogger(__name__)

# The scheduler's task that reads a date's landing files.
TASK_STAGES_FILES = "extract_csv_to_stage"
# Added staging columns that Core may take over, with their types there.
PROMOTED = {"firmware": "string", "rssi": "bigint"}

STATUS_SUCCESS = "SUCCESS"
STATUS_FAILED_GATE = "FAILED_GATE"
STATUS_FAILED_INVALID = "FAILED_INVALID"
STATUS_FAILED_DUPLICATE = "FAILED_DUPLICATE"
STATUS_FAILED_NO_FILE = "FAILED_NO_FILE"
STATUS_NO_ROWS = "NO_ROWS"


class MissingSourceError(FileNotFoundError):
    """The day has no input file."""


class LoadFailed(RuntimeError):
    """A day failed a check; its run-log row says which."""


@dataclass(frozen=True)
class RunResult:
    run_id: str
    summary: DataFrame  # this run's run-log rows
    changed_event_dates: tuple = ()  # event dates of Core rows this run inserted or replaced


class _Steps:
    """Logs how long each step of a run took."""

    def __init__(self, run_id: str):
        self.run_id = run_id
        self.last = time.perf_counter()

    def done(self, step: str) -> None:
        now = time.perf_counter()
        log.info("%s: %s took %.2fs", self.run_id, step, now - self.last)
        self.last = now


def _day(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _days_between(start, end) -> list[dt.date]:
    return [_day(start) + dt.timedelta(days=i) for i in range((_day(end) - _day(start)).days + 1)]


def _date_lit(d) -> Column:
    return F.lit(_day(d))


def reject_rows(typed: DataFrame, now: Column, cfg: LoadConfig) -> DataFrame:
    """Reject records of the days in `typed`: broken rules, plus unparseable loadable rows
    when the config routes them to Rejects."""
    recs = q.reject_records(typed)
    cols = [f.name for f in REJECTS_SCHEMA.fields if f.name not in ("reject_reason", "rejected_at")]
    out = recs.select(*cols, "reject_reason", now.alias("rejected_at"))
    if cfg.on_invalid == "reject":
        bad = typed.where(F.col("is_loadable") & F.col("is_invalid")).select(
            *cols, F.lit(REASON_INVALID).alias("reject_reason"), now.alias("rejected_at"))
        out = out.unionByName(bad)
    return out


def write_rejects(wh: Warehouse, records: DataFrame, days: list[dt.date], days_with_records: set) -> None:
    wh.rejects_write_days(records)
    # Dynamic overwrite leaves a partition alone when the new set has no rows
    # for it, and stale rejects would then block corrected rows: clear them.
    empty = wh.spark.createDataFrame([], REJECTS_SCHEMA)
    for d in days:
        if d not in days_with_records:
            wh.reject_write(empty, d)


def merge_winners(wh: Warehouse, winners: DataFrame, cfg: LoadConfig = DEFAULT, track_changes: bool = False) -> list:
    """Merges one row per key into Core, rewriting only the event days they touch.

    `winners` is read several times, so pass it persisted or stored. With track_changes, returns
    the event dates of every Core row inserted or replaced.
    """
    # One pass over the winners: NULLs in required columns, touched Core partitions,
    # and the event dates they carry (both sets are bounded by the calendar).
    probe = winners.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in CORE_REQUIRED],
        F.collect_set(F.to_date("event_timestamp")).alias("_days"),
        F.collect_set("event_date").alias("_dates"),
    ).first()
    nulls = [c for c in CORE_REQUIRED if probe[c]]
    if nulls:
        raise LoadFailed(f"Core would receive NULL in {nulls}")
    touched, changed = sorted(probe["_days"]), []
    if touched:
        old = with_place(wh.core_partitions(touched))
        if track_changes:
            # Only replaced rows of other event dates can add to the winners' own.
            others = old.where(~F.col("event_date").isin([F.lit(d) for d in probe["_dates"]]))
            replaced = others.join(winners.select(*cfg.core_key), list(cfg.core_key), "left_semi").select("event_date")
            changed = sorted(set(probe["_dates"]) | {r["event_date"] for r in replaced.distinct().collect()})
        # Record the partitions first: if the write then fails, the map lists a
        # partition too many, which only widens a later count's scan.
        wh.record_partitions(winners)
        wh.core_write(core_ops.upsert(old, with_place(winners), cfg.core_key, CORE_PLACE))
    return changed


def load_days(
    wh: Warehouse,
    staged: DataFrame,
    master: DataFrame,
    days: list,
    now: dt.datetime | str | None = None,
    cfg: LoadConfig = DEFAULT,
    run_id: str | None = None,
    track_changes: bool = False,
    missing: list | tuple = (),
) -> RunResult:
    """Validates and merges the given logical dates of `staged` into the warehouse's Core.

    Writes each day's Rejects, applies the gate per day, merges the passing
    days' winners into Core, and appends one run-log row per day (zeros for a
    day without rows). Days in `missing` had no input at all and are logged as
    failed. Returns this run's run-log rows; with track_changes
    also the event dates of every Core row inserted or replaced.
    """
    spark = wh.spark
    run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"
    instant = run_instant(now)
    now_col = audit_timestamp(instant)
    days = sorted({_day(d) for d in days})
    in_days = F.col("logical_date").isin([F.lit(d) for d in days])
    # Other added columns stay in Staging.
    staged = schema.align_by_name(staged.where(in_days), [*BASE_STAGING_COLUMNS, *wh.promoted])

    # The classified rows feed the metrics, the rejects and the winners; keep them
    # for this run instead of classifying three times. Lost blocks are recomputed.
    typed = core_ops.typed_rows(staged, master, cfg).persist(StorageLevel.MEMORY_AND_DISK)

    winners = None
    try:
        # Per-day metrics in one aggregate; the result has one row per day.
        steps = _Steps(run_id)
        per_day = {r["logical_date"]: r.asDict() for r in q.day_metrics(typed).collect()}
        steps.done("metrics")

        # Rejects are written for every day, failing ones included.
        records = reject_rows(typed, now_col, cfg)
        with_records = {d for d, m in per_day.items() if m["rejected_rows"] > 0
                        or (cfg.on_invalid == "reject" and m["invalid_rows"] > 0)}
        write_rejects(wh, records, days, with_records)
        steps.done("rejects")

        valid = typed.where(F.col("is_loadable") & ~F.col("is_invalid"))
        dupes: set = set()
        if cfg.on_duplicate == "fail":
            dupes = {r["logical_date"] for r in q.unique_key_check(
                valid.select("logical_date", "device_id", F.col("ts_typed").alias("event_timestamp"), "event_type"),
                ("logical_date", *cfg.core_key)).select("logical_date").distinct().collect()}

        status: dict[dt.date, str] = {}
        for d in days:
            m = per_day.get(d)
            if m is None:
                status[d] = STATUS_FAILED_NO_FILE if d in missing else STATUS_NO_ROWS
            elif m["null_ratio"] > cfg.max_null_ratio:
                status[d] = STATUS_FAILED_GATE
            elif cfg.on_invalid == "fail" and m["invalid_rows"] > 0:
                status[d] = STATUS_FAILED_INVALID
            elif d in dupes:
                status[d] = STATUS_FAILED_DUPLICATE
            else:
                status[d] = STATUS_SUCCESS
        passing = [d for d in days if status[d] == STATUS_SUCCESS]

        before_counts = wh.core_rows_carrying(days)
        steps.done("duplicate check and before counts")
        loaded: dict[dt.date, int] = {}
        changed_dates: list = []
        if passing:
            chosen = valid.where(F.col("logical_date").isin([F.lit(d) for d in passing]))
            loaded = {r["logical_date"]: r["count"] for r in chosen.select(
                "logical_date", "device_id", "ts_typed", "event_type").distinct().groupBy("logical_date").count().collect()}
            steps.done("loaded keys")
            winners = core_ops.core_projection(core_ops.dedup_latest(chosen, cfg, wh.promoted), now_col, wh.promoted).persist(
                StorageLevel.MEMORY_AND_DISK)
            changed_dates = merge_winners(wh, winners, cfg, track_changes)
            steps.done("core write")
        after_counts = wh.core_rows_carrying(days)

    finally:
        if winners is not None:
            winners.unpersist()
        typed.unpersist()

    finished = run_instant(None)
    rows = []
    for d in days:
        m = per_day.get(d) or {}
        rows.append((
            run_id, d, m.get("source_files", 0), m.get("total_rows", 0), m.get("total_rows", 0),
            m.get("null_rows", 0), float(m.get("null_ratio", 0.0)), m.get("rejected_rows", 0),
            m.get("suppressed_rows", 0), before_counts.get(d, 0), after_counts.get(d, 0),
            loaded.get(d, 0), status[d] in (STATUS_SUCCESS, STATUS_NO_ROWS), status[d], finished,
        ))
    summary = spark.createDataFrame(rows, RUN_LOG_SCHEMA)
    wh.run_log_append(summary)
    steps.done("after counts and run log")
    return RunResult(run_id, wh.run_log().where(F.col("run_id") == run_id), tuple(changed_dates))


# -- staging ---------------------------------------------------------------------------

def stage_rows(wh: Warehouse, rows: DataFrame, days: list) -> None:
    """Replaces the staged rows of the given days (never appends a second copy)."""
    days = sorted({_day(d) for d in days})
    wh.staging_write_days(rows)
    present = {r["logical_date"] for r in rows.select("logical_date").distinct().collect()}
    empty = wh.spark.createDataFrame([], STAGING_SCHEMA)
    for d in days:
        if d not in present:
            wh.stage_write(empty, d)


def stage_landing_files(
    wh: Warehouse, files: DataFrame, now: dt.datetime | str | None = None, cfg: LoadConfig = DEFAULT,
    keep_other_files: bool = False,
) -> DataFrame:
    """Parses landing files and stages every accepted file into its logical date.

    Values bind by header name. Each new header, compared exactly, becomes a
    nullable text column; the warehouse records which column holds which
    header. Returns one row per file: path, logical_date, status, staged_rows.
    With keep_other_files, rows already staged for those dates from other
    files are kept (a stream delivers a day's files in several batches).
    """
    return stage_parsed_files(wh, landing.parse_files(files).checkpoint(), now, cfg, keep_other_files)


def stage_parsed_files(wh: Warehouse, parsed: DataFrame, now: dt.datetime | str | None = None,
                       cfg: LoadConfig = DEFAULT, keep_other_files: bool = False) -> DataFrame:
    """The same for files that `landing.parse_files` has read; `parsed` is used several times."""
    day = landing.logical_date_of(F.col("path"))
    staged_but_undated = (F.col("status") == landing.STATUS_STAGED) & F.col("logical_date").isNull()
    verdicts = landing.file_verdicts(parsed).withColumn("logical_date", day).withColumn(
        "status", F.when(staged_but_undated, F.lit(landing.STATUS_UNDATED)).otherwise(F.col("status")))
    dated = parsed.where(day.isNotNull())

    # Staging only grows: the columns it has, then those of headers it has not seen yet.
    headers = wh.staging_headers()
    added = {landing.staging_column(r["name"]): r["name"] for r in landing.header_names(dated).collect()
             if r["name"] not in cfg.standard_fields}
    unseen = {column: added[column] for column in sorted(added) if column not in headers}
    if unseen:
        wh.staging_headers_add(unseen)
    base = [f.name for f in STAGING_SCHEMA.fields]
    evolved = [c for c in wh.staging().columns if c not in base]
    columns = [*cfg.standard_fields, *evolved, *schema.new_columns(evolved, [*headers, *unseen])]
    bound = landing.bind_records(dated, columns, headers | unseen)
    staged = bound.withColumns({
        "logical_date": day,
        "ingestion_ts": audit_timestamp(now),
        "source_file": F.col("path"),
        "source_row": F.col("record"),
    }).select(*columns, "logical_date", "ingestion_ts", "source_file", "source_row")
    days = [r["logical_date"] for r in verdicts.where(F.col("status") == landing.STATUS_STAGED)
            .select("logical_date").distinct().collect()]
    if days:
        if keep_other_files:
            paths = landing.file_verdicts(parsed).select(F.col("path").alias("_p"))
            earlier = wh.staging().where(F.col("logical_date").isin([F.lit(d) for d in days]))
            earlier = earlier.join(paths, F.col("source_file") == F.col("_p"), "left_anti")
            staged = earlier.unionByName(staged, allowMissingColumns=True).checkpoint()
        wh.staging_write_days(staged)
    return verdicts.select(
        "path", "logical_date", "status",
        F.when(F.col("status") == landing.STATUS_STAGED, F.col("records")).otherwise(F.lit(0)).cast("bigint")
        .alias("staged_rows"),
    )


def load_files(wh: Warehouse, files: DataFrame, master: DataFrame, days: list, now: dt.datetime | str | None = None,
               cfg: LoadConfig = DEFAULT, track_changes: bool = False) -> RunResult:
    """Loads the given dates from their landing files into Core, oldest first.

    A date without any file fails and leaves Core as it is, without blocking later dates; when it
    is the only date asked for, the failure is raised after it is logged. A date whose files hold
    no rows succeeds. Loading a date again replaces its Staging and Rejects, and changes only the
    audit times in Core unless its files have changed.
    """
    wh.layer_init()
    instant = run_instant(now)
    days = sorted({_day(d) for d in days})
    run_id = f"files-{uuid.uuid4().hex[:12]}"
    asked = landing.logical_date_of(F.col("path")).isin([F.lit(d) for d in days])
    outcomes = stage_landing_files(wh, files.where(asked), instant, cfg).checkpoint()
    wh.file_log_append(outcomes.withColumns({"run_id": F.lit(run_id), "finished_at": audit_timestamp(None)}))
    rows = {r["logical_date"]: r["n"] for r in outcomes.groupBy("logical_date").agg(F.sum("staged_rows").alias("n")).collect()}
    for d in days:
        if not rows.get(d):  # rows of an earlier run must not be loaded again
            wh.stage_write(wh.spark.createDataFrame([], STAGING_SCHEMA), d)
    missing = [d for d in days if d not in rows]
    for d in missing:
        log.error("no landing file for logical date %s", d)
    result = load_days(wh, wh.staging(), master, days, instant, cfg, run_id, track_changes, missing)
    if missing == days and len(days) == 1:
        raise MissingSourceError(f"no landing file for logical date {days[0]}")
    return result


def missed_files(files: DataFrame, task_runs: DataFrame, start, end) -> DataFrame:
    """Landing files of [start, end] that no run picked up: path, logical_date, modificationTime, last_read_at.

    A file is missed when it arrived after the last successful staging of its date began, or when
    there was none.
    """
    reads = task_runs.where((F.col("task_id") == TASK_STAGES_FILES) & (F.col("state") == "success")).groupBy(
        "logical_date").agg(F.max("started_at").alias("last_read_at"))
    dated = files.select("path", landing.logical_date_of(F.col("path")).alias("logical_date"), "modificationTime")
    found = dated.where(F.col("logical_date").between(_date_lit(start), _date_lit(end))).join(reads, "logical_date", "left")
    return found.where(F.col("last_read_at").isNull() | (F.col("modificationTime") > F.col("last_read_at")))


def load_missed(wh: Warehouse, files: DataFrame, missed: DataFrame, master: DataFrame,
                now: dt.datetime | str | None = None, cfg: LoadConfig = DEFAULT) -> None:
    """Runs every date with a missed file again, oldest first, with all its files; the last run wins."""
    found = missed.groupBy("logical_date").agg(F.count(F.lit(1)).alias("files")).collect()
    for r in found:
        log.info("logical date %s missed %d files", r["logical_date"], r["files"])
    if found:
        try:
            load_files(wh, files, master, [r["logical_date"] for r in found], now, cfg)
        except MissingSourceError:  # its files left the inbox since; the run is logged as failed
            pass


# -- jobs over a folder of tables ------------------------------------------------------

def _seeded_warehouse(spark: SparkSession, folder: str, label: str) -> Warehouse:
    from strata.session import new_run_dir
    wh = Warehouse(spark, new_run_dir(spark, label))
    wh.core_from(read_table(spark, folder, "core_telemetry"))
    return wh


def latest_day_with_rows(files: DataFrame) -> dt.date | None:
    """The latest logical date whose landing files give rows; dates are tried from the newest on."""
    dates = files.select(landing.logical_date_of(F.col("path")).alias("d")).where("d is not null").distinct()
    for d in sorted((r["d"] for r in dates.collect()), reverse=True):
        found = landing.file_verdicts(landing.parse_files(landing.dated_source(files, d)))
        if not found.where((F.col("status") == landing.STATUS_STAGED) & (F.col("records") > 0)).isEmpty():
            return d
    return None


def stage_daily_file(spark: SparkSession, folder: str, day: str | None = None,
                     now: str | dt.datetime | None = None) -> DataFrame:
    """Stages one logical date's landing files into a fresh warehouse; returns the staged rows.

    Without a day, the latest date that gives rows is staged. A day without any landing file is
    an error.
    """
    from strata.session import new_run_dir
    wh = Warehouse(spark, new_run_dir(spark, "stage"))
    files = read_table(spark, folder, "landing_files")
    day = day or latest_day_with_rows(files)
    per_file = stage_landing_files(wh, require_day_files(files, day), now).checkpoint()
    wh.file_log_append(per_file.withColumns({"run_id": F.lit(f"stage-{day}"), "finished_at": audit_timestamp(None)}))
    for r in per_file.collect():
        log.info("staged %s: %s, %d rows", r["path"], r["status"], r["staged_rows"])
    out = schema.align_by_name(wh.partition_scan(wh.staging(), day), [*STANDARD_FIELDS, "firmware"] + list(LINEAGE_COLUMNS))
    return out


def require_day_files(files: DataFrame, day) -> DataFrame:
    """The day's landing files; raises MissingSourceError when there are none."""
    chosen = landing.dated_source(files, day)
    if chosen.isEmpty():
        raise MissingSourceError(f"no landing file for logical date {day}")
    return chosen


def load_files_to_core(spark: SparkSession, folder: str, start: str = "2026-06-01", end: str = "2026-06-30",
                       now: str | dt.datetime | None = None) -> DataFrame:
    """The daily load straight from the landing files, for every date of a range; returns Core after."""
    wh = _seeded_warehouse(spark, folder, "load-files")
    load_files(wh, read_table(spark, folder, "landing_files"), read_table(spark, folder, "device_master"), _days_between(start, end), now)
    return wh.core()


def load_missed_files(spark: SparkSession, folder: str, start: str = "2026-06-01", end: str = "2026-06-30",
                      now: str | dt.datetime | None = None) -> DataFrame:
    """Loads the files that arrived in time, then runs the dates with missed files again; returns Core after."""
    wh = _seeded_warehouse(spark, folder, "missed-files")
    files, master = read_table(spark, folder, "landing_files"), read_table(spark, folder, "device_master")
    missed = missed_files(files, read_table(spark, folder, "task_runs"), start, end).select("path", "logical_date").checkpoint()
    load_files(wh, files.join(missed, "path", "left_anti"), master, _days_between(start, end), now)
    load_missed(wh, files, missed, master, now)
    return wh.core()


def promote_evolved_columns(spark: SparkSession, folder: str, start: str = "2026-06-01", end: str = "2026-06-30",
                            now: str | dt.datetime | None = None) -> DataFrame:
    """Takes firmware and rssi into Core as typed columns, filled for all readings of the range; returns Core after."""
    from strata.session import new_run_dir
    wh = Warehouse(spark, new_run_dir(spark, "promote"), PROMOTED)
    wh.core_from(read_table(spark, folder, "core_telemetry"))
    backfill(wh, read_table(spark, folder, "telemetry_raw"), read_table(spark, folder, "device_master"), start, end, now)
    return wh.core()


def stage_evolving_inbox(spark: SparkSession, folder: str, now: str | dt.datetime | None = None) -> DataFrame:
    """Stages the whole inbox and returns each added value under the exact header it came with.

    One row per data record and added header of its file: '' for an empty field, NULL for one
    missing at the end of a short record.
    """
    from strata.session import new_run_dir
    wh = Warehouse(spark, new_run_dir(spark, "evolving"))
    parsed = landing.parse_files(read_table(spark, folder, "landing_files")).checkpoint()
    stage_parsed_files(wh, parsed, now)
    return added_values(wh, parsed)


def added_values(wh: Warehouse, parsed: DataFrame) -> DataFrame:
    """Values of added staging columns, for the headers that each staged file has: path, record, header, value."""
    headers = wh.staging_headers()
    names = wh.spark.createDataFrame(sorted(headers.items()), "column_name string, header string")
    in_file = landing.file_verdicts(parsed).where(F.col("status") == landing.STATUS_STAGED).select(
        "path", F.explode("header").alias("header")).join(names, "header")
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in headers])
    staged = wh.staging().select("source_file", "source_row", F.explode(values).alias("v")) if headers else None
    if staged is None:
        return wh.spark.createDataFrame([], "path string, record bigint, header string, value string")
    found = staged.join(in_file, (F.col("source_file") == F.col("path")) & (F.col("v.column_name") == F.col("column_name")))
    return found.select("path", F.col("source_row").alias("record"), "header", "v.value")


def validate_day(wh: Warehouse, staged: DataFrame, master: DataFrame, day, threshold: float = 0.05,
                 now: str | dt.datetime | None = None) -> None:
    """Writes one staged day's reject records, then logs its metrics and the gate decision.

    A failing day is logged as FAILED_GATE after its rejects are written; nothing reaches Core.
    """
    spark, cfg = wh.spark, LoadConfig(max_null_ratio=threshold)
    flagged = q.flag_rules(staged.where(F.col("logical_date") == _date_lit(day)), master, cfg)
    records = q.reject_records(flagged)
    cols = [f.name for f in REJECTS_SCHEMA.fields if f.name not in ("reject_reason", "rejected_at")]
    now_col = audit_timestamp(now)
    wh.reject_write(records.select(*cols, "reject_reason", now_col.alias("rejected_at")), _day(day))
    counts = ("source_files", "total_rows", "null_rows", "null_ratio", "rejected_rows", "suppressed_rows")
    one_day = spark.createDataFrame([(_day(day),)], "logical_date date")  # logged with zeros when it has no rows
    metrics = one_day.join(q.day_metrics(q.flag_suppressed(flagged, cfg)), "logical_date", "left").na.fill(0, list(counts))
    m = q.quality_gate(metrics, threshold)
    wh.run_log_append(m.select(
        F.lit(f"validate-{day}").alias("run_id"), "logical_date", *counts, F.col("total_rows").alias("staged_rows"), "passed",
        F.when(F.col("passed"), F.lit(STATUS_SUCCESS)).otherwise(F.lit(STATUS_FAILED_GATE)).alias("status"),
        audit_timestamp(None).alias("finished_at")))


def validate_staged_day(spark: SparkSession, folder: str, day: str = "2026-06-20", threshold: float = 0.05,
                        now: str | dt.datetime | None = None) -> DataFrame:
    """Validates one staged day; returns its reject records as written."""
    from strata.session import new_run_dir
    wh = Warehouse(spark, new_run_dir(spark, "validate"))
    staged = read_table(spark, folder, "telemetry_raw")
    validate_day(wh, staged, read_table(spark, folder, "device_master"), day, threshold, now)
    return wh.partition_scan(wh.rejects(), day).select(*[f.name for f in REJECTS_SCHEMA.fields if f.name != "source_row"])


def upsert_core_day(spark: SparkSession, folder: str, day: str = "2026-06-03",
                    now: str | dt.datetime | None = None, on_invalid: str = "reject") -> DataFrame:
    """Merges one logical date's loadable rows into Core (seeded from the Core table); returns Core.

    Only a day that passes the gate is merged; otherwise Core stays as it was
    and the run log says why. Invalid rows go to Rejects as INVALID_VALUE
    (with on_invalid='fail' they fail the day instead).
    """
    cfg = LoadConfig(on_invalid=on_invalid)
    wh = _seeded_warehouse(spark, folder, "upsert")
    staged = read_table(spark, folder, "telemetry_raw")
    result = load_days(wh, staged, read_table(spark, folder, "device_master"), [day], now, cfg)
    row = result.summary.select("status").first()
    if row is None or row["status"] != STATUS_SUCCESS:
        log.warning("logical date %s was not merged: %s", day, row["status"] if row else "no rows")
    return wh.core()


def run_day(wh: Warehouse, staged_day: DataFrame, master: DataFrame, day, now=None,
            cfg: LoadConfig = DEFAULT) -> RunResult:
    """Stages, validates, gates and merges one logical date. A day without rows is an error."""
    day = _day(day)
    rows = staged_day.where(F.col("logical_date") == F.lit(day))
    if rows.isEmpty():
        raise MissingSourceError(f"no input rows for logical date {day}")
    wh.stage_write(rows, day, "replace")
    return load_days(wh, wh.partition_scan(wh.staging(), day), master, [day], now, cfg)


def run_logical_date(spark: SparkSession, folder: str, day: str = "2026-06-20", threshold: float = 0.05,
                     now: str | dt.datetime | None = None) -> DataFrame:
    """The whole daily load of one date; returns its run-metrics row."""
    wh = _seeded_warehouse(spark, folder, "run")
    cfg = LoadConfig(max_null_ratio=threshold)
    result = run_day(wh, read_table(spark, folder, "telemetry_raw"), read_table(spark, folder, "device_master"),
                     day, now, cfg)
    return result.summary.select(
        "logical_date", F.col("total_rows").alias("staged_rows"), "null_rows", "null_ratio", "rejected_rows",
        "suppressed_rows", "passed", "status", "loaded_keys")


def _compare(name: str, single: DataFrame, rerun: DataFrame, audit: tuple[str, ...]) -> DataFrame:
    cols = [c for c in single.columns if c not in audit]
    tagged = single.select(*cols, F.lit(0).alias("_side")).unionByName(rerun.select(*cols, F.lit(1).alias("_side")))
    per = tagged.groupBy(*cols).agg(F.count_if(F.col("_side") == 0).alias("a"), F.count_if(F.col("_side") == 1).alias("b"))
    return per.agg(
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("rows_single"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("rows_rerun"),
        F.coalesce(F.sum(F.abs(F.col("a") - F.col("b"))), F.lit(0)).cast("bigint").alias("differing_rows"),
    ).select(F.lit(name).alias("table_name"), "*")


def rerun_logical_date(spark: SparkSession, folder: str, day: str = "2026-06-05", on_invalid: str = "reject",
                       now: str | dt.datetime | None = None) -> DataFrame:
    """Checks that restarting a day leaves Staging, Rejects and Core as one clean run does.

    History: run the day, run it again but stop after staging, run it again.
    Compared with a single run from the same Core, ignoring audit times.
    """
    cfg = LoadConfig(on_invalid=on_invalid)
    staged = read_table(spark, folder, "telemetry_raw")
    master = read_table(spark, folder, "device_master")
    single = _seeded_warehouse(spark, folder, "rerun-single")
    run_day(single, staged, master, day, now, cfg)
    again = _seeded_warehouse(spark, folder, "rerun-history")
    run_day(again, staged, master, day, now, cfg)
    again.stage_write(staged.where(F.col("logical_date") == _date_lit(day)), _day(day), "replace")
    run_day(again, staged, master, day, now, cfg)
    parts = [
        _compare("staging", single.partition_scan(single.staging(), day), again.partition_scan(again.staging(), day),
                 ("ingestion_ts",)),
        _compare("rejects", single.partition_scan(single.rejects(), day), again.partition_scan(again.rejects(), day),
                 ("ingestion_ts", "rejected_at")),
        _compare("core", single.core(), again.core(), ("updated_at",)),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def backfill(wh: Warehouse, staged: DataFrame, master: DataFrame, start, end, now=None,
             cfg: LoadConfig = DEFAULT, track_changes: bool = False) -> RunResult:
    """Loads every date in [start, end] as if each ran in turn, oldest first.

    Staging and Rejects are written for every day, failed ones too; a failed
    day does not block later days; each day gets a run-log row.
    """
    days = _days_between(start, end)
    rows = staged.where(F.col("logical_date").between(_date_lit(start), _date_lit(end)))
    stage_rows(wh, rows, days)
    in_range = wh.staging().where(F.col("logical_date").between(_date_lit(start), _date_lit(end)))
    return load_days(wh, in_range, master, days, now, cfg, track_changes=track_changes)


def backfill_date_range(spark: SparkSession, folder: str, start: str = "2026-06-01", end: str = "2026-06-30",
                        now: str | dt.datetime | None = None) -> DataFrame:
    """Backfills the range into Core seeded from the Core table; returns Core after."""
    wh = _seeded_warehouse(spark, folder, "backfill")
    backfill(wh, read_table(spark, folder, "telemetry_raw"), read_table(spark, folder, "device_master"),
             start, end, now)
    return wh.core()


def backfill_core(core: DataFrame, staged: DataFrame, master: DataFrame, start, end, now: Column,
                  cfg: LoadConfig = DEFAULT, valid: DataFrame | None = None) -> DataFrame:
    """Core after a backfill of [start, end], as a plan without writes.

    Same rules as `backfill`: per-day gate, invalid rows skipped, the latest
    delivery per typed key wins, a conflict moves the row to the new date.
    `valid` gives the valid loadable rows of `staged` where the caller has them already.
    """
    in_range = F.col("logical_date").between(_date_lit(start), _date_lit(end))
    rows = staged.where(in_range)
    # The gate needs only blank fields, so it does not wait for the joins with the master and the rejected keys.
    blank = rows.groupBy("logical_date").agg(F.count_if(q.critical_null(cfg)).alias("null_rows"), F.count(F.lit(1)).alias("rows"))
    gate = blank.where(q.gate_passed(q.null_ratio(F.col("null_rows"), F.col("rows")), cfg.max_null_ratio)).select("logical_date")
    loadable = core_ops.valid_loadable_rows(rows, master, cfg) if valid is None else valid.where(in_range)
    passed = loadable.join(F.broadcast(gate), "logical_date", "left_semi")
    return core_ops.upsert(core, core_ops.core_projection(core_ops.dedup_latest(passed, cfg), now), cfg.core_key)


def core_merge_counts(spark: SparkSession, folder: str, start: str = "2026-06-01", end: str = "2026-06-30",
                      now: str | dt.datetime | None = None) -> DataFrame:
    """Core rows per logical date before and after the June backfill."""
    core = read_table(spark, folder, "core_telemetry")
    after = backfill_core(core, read_table(spark, folder, "telemetry_raw"), read_table(spark, folder, "device_master"),
                          start, end, audit_timestamp(now))
    return core_ops.core_counts(core, after)


def record_run_metrics(spark: SparkSession, folder: str, now: str | dt.datetime | None = None) -> DataFrame:
    """The run log of a backfill over every staged date: metrics and gate status per day.

    Appends the rows, with a run id and finish time, to the run-log table and
    returns them.
    """
    from strata.session import new_run_dir
    wh = Warehouse(spark, new_run_dir(spark, "metrics"))
    cls = q.classify(read_table(spark, folder, "telemetry_raw"), read_table(spark, folder, "device_master"))
    m = q.day_metrics(cls)
    run_id = f"metrics-{uuid.uuid4().hex[:12]}"
    log = m.select(
        F.lit(run_id).alias("run_id"), "logical_date", "source_files", F.col("total_rows").alias("staged_rows"),
        "total_rows", "null_rows", "null_ratio", "rejected_rows", "suppressed_rows",
        F.when(F.col("null_ratio") > F.lit(DEFAULT.max_null_ratio), F.lit(STATUS_FAILED_GATE))
        .otherwise(F.lit(STATUS_SUCCESS)).alias("status"),
        audit_timestamp(now).alias("finished_at"))
    wh.run_log_append(log)
    return wh.run_log().where(F.col("run_id") == run_id).select(
        "logical_date", "source_files", "staged_rows", "null_rows", "null_ratio", "rejected_rows",
        "suppressed_rows", "status")


def incremental_curated_refresh(spark: SparkSession, folder: str, start: str = "2026-06-01",
                                end: str = "2026-06-30", now: str | dt.datetime | None = None) -> DataFrame:
    """After a backfill, rebuilds the curated mart only for event dates whose Core rows changed.

    The mart is first built from Core before the backfill; then only touched
    event-date partitions are rewritten. Returns the touched dates' mart rows,
    which equal those of a full rebuild.
    """
    from strata.plans.core_reports import curated_daily
    from strata.session import new_run_dir
    wh = Warehouse(spark, new_run_dir(spark, "curated-refresh"))
    before = read_table(spark, folder, "core_telemetry")
    master = read_table(spark, folder, "device_master")
    wh.core_from(before)
    wh.curated_write(curated_daily(wh.core(), master))
    result = backfill(wh, read_table(spark, folder, "telemetry_raw"), master, start, end, now, track_changes=True)
    dates = list(result.changed_event_dates)
    if dates:
        touched_core = wh.core().where(F.col("event_date").isin([F.lit(d) for d in dates]))
        wh.curated_write(curated_daily(touched_core, master))
        # A touched date can lose every row (its only key moved to another
        # date); dynamic overwrite would keep its old partition, so clear it.
        present = {r["event_date"] for r in touched_core.select("event_date").distinct().collect()}
        for d in dates:
            if d not in present:
                wh.curated_clear(d)
    touched = spark.createDataFrame([(d,) for d in dates], "event_date date")
    mart = wh.curated()
    return mart.join(F.broadcast(touched), "event_date", "left_semi").select(
        "event_date", "device_id", "event_type", "device_name", "readings", "metric_count",
        "metric_sum", "metric_min", "metric_max", "metric_avg")
