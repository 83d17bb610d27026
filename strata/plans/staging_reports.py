"""Reports over staged rows: quality profiles, reject summaries, typing problems, row fates.

Each job reads the staging table (and where needed the device master and
feed) from a folder of Parquet tables and returns a DataFrame; nothing is
collected. All of them share the rule flags of `strata.operators.quality`
and the typing of `strata.operators.core`, so a report and the load can
never disagree about which rows are rejected, suppressed or invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from strata.config import DEFAULT, EVOLVED_COLUMNS, REASON_INVALID, LoadConfig
from strata.functions.audit import audit_timestamp
from strata.functions.parsing import canonical_event_type, parse_date, parse_timestamp
from strata.functions.predicates import is_blank, is_present
from strata.operators import core as core_ops
from strata.operators import quality as q
from strata.session import new_run_dir
from strata.sources.tables import REJECTS_SCHEMA, Warehouse, read_table

DELIVERY_COLUMNS = ("logical_date", "ingestion_ts", "source_row", "source_file")


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "telemetry_raw")


def _master(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "device_master")


def _feed_ids(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_table(spark, folder, "device_feed")
    return feed.where(is_present("device_id")).select(F.col("device_id").alias("_feed_id")).distinct()


# -- blank critical fields and the gate -------------------------------------------

def critical_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how many rows have each combination of blank device, timestamp and date."""
    staged = _staged(spark, folder)
    flags = staged.select(
        "logical_date",
        is_blank("device_id").alias("device_blank"),
        is_blank("event_timestamp").alias("timestamp_blank"),
        is_blank("event_date").alias("date_blank"),
    )
    return (
        flags.where(F.col("device_blank") | F.col("timestamp_blank") | F.col("date_blank"))
        .groupBy("logical_date", "device_blank", "timestamp_blank", "date_blank")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _gate_counts(staged: DataFrame, cfg: LoadConfig = DEFAULT) -> DataFrame:
    return staged.groupBy("logical_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(q.critical_null(cfg)).alias("null_rows"),
    )


def gate_decisions(spark: SparkSession, folder: str, threshold: float = 0.05) -> DataFrame:
    """The gate for every staged day, as percentages. Exactly the threshold passes."""
    counts = _gate_counts(_staged(spark, folder))
    pct = F.col("null_rows").cast("double") * F.lit(100.0) / F.col("rows").cast("double")
    return counts.select(
        "logical_date",
        pct.alias("null_pct"),
        F.lit(threshold * 100.0).alias("threshold_pct"),
    ).withColumn("passed", ~(F.col("null_pct") > F.col("threshold_pct")))


def gate_threshold_sweep(
    spark: SparkSession, folder: str, thresholds: tuple[float, ...] = (0.01, 0.02, 0.05, 0.10)
) -> DataFrame:
    """For each candidate threshold: the days it would fail, and the rows they hold."""
    counts = _gate_counts(_staged(spark, folder)).withColumn(
        "ratio", q.null_ratio(F.col("null_rows"), F.col("rows")))
    per = counts.withColumn("threshold", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])))
    failed = F.col("ratio") > F.col("threshold")
    return per.groupBy("threshold").agg(
        F.count_if(failed).alias("failed_days"),
        F.coalesce(F.sum(F.when(failed, F.col("rows"))), F.lit(0)).cast("bigint").alias("blocked_rows"),
        F.sort_array(F.collect_list(F.when(failed, F.col("logical_date")))).alias("failed_dates"),
    )


# -- rejects -------------------------------------------------------------------

def reject_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reject records per day and reason, with the distinct devices involved."""
    recs = q.reject_records(q.flag_rules(_staged(spark, folder), _master(spark, folder)))
    return recs.groupBy("logical_date", "reject_reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("device_id").alias("devices"),
    )


def reject_payload_export(spark: SparkSession, folder: str, run_id: str = "r-0001") -> DataFrame:
    """Reject records with the whole source row as compact JSON, for upstream fixes."""
    recs = q.reject_records(q.flag_rules(_staged(spark, folder), _master(spark, folder)))
    fields = ["device_id", "event_timestamp", "event_date", "event_type", "metric_value", *EVOLVED_COLUMNS]
    return q.reject_payload(recs, run_id, fields).select(
        "logical_date", "source_file", "source_row", "reject_reason", "run_id", "payload")


def suppressed_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Good rows kept out of Core because a rejected row of their day shares their raw key."""
    cls = q.classify(_staged(spark, folder), _master(spark, folder))
    return cls.where(F.col(q.FLAG_SUPPRESSED)).select(
        "logical_date", "source_file", "source_row",
        "device_id", "event_timestamp", "event_type", "event_date",
    )


def orphan_device_report(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown devices that send readings, and whether the feed would register them."""
    orphans = q.orphan_rows(_staged(spark, folder), _master(spark, folder))
    per = orphans.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("logical_date").alias("days"),
        F.min("logical_date").alias("first_date"),
        F.max("logical_date").alias("last_date"),
    )
    feed = _feed_ids(spark, folder).withColumn("_in", F.lit(True))
    return per.join(feed, F.col("device_id") == F.col("_feed_id"), "left").select(
        "device_id", "rows", "days", "first_date", "last_date",
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_feed"),
    )


def orphan_recovery_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, orphan rows that a feed refresh plus a rerun would load."""
    orphans = q.orphan_rows(_staged(spark, folder), _master(spark, folder))
    feed = _feed_ids(spark, folder).withColumn("_in", F.lit(True))
    joined = orphans.join(feed, F.col("device_id") == F.col("_feed_id"), "left")
    return joined.groupBy("logical_date").agg(
        F.count(F.lit(1)).alias("orphan_rows"),
        F.count_if(F.col("_in").isNotNull()).alias("recoverable_rows"),
    ).withColumn("still_orphan", F.col("orphan_rows") - F.col("recoverable_rows"))


def inactive_device_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows by the master status of their device; the orphan check ignores status."""
    staged = _staged(spark, folder).select("device_id")
    master = _master(spark, folder).select(F.col("device_id").alias("_mid"), "status")
    joined = staged.join(master, F.col("device_id") == F.col("_mid"), "inner")
    return joined.groupBy("status").agg(
        F.countDistinct("device_id").alias("devices"),
        F.count(F.lit(1)).alias("rows"),
    )


# -- lineage, duplicates and volume ----------------------------------------------------

# Distinct lines of a file are counted as bits, 64 neighbouring lines to a number, so a task
# keeps one group for up to 64 lines instead of one for each.

def _line_block() -> Column:
    return F.shiftright("source_row", 6).alias("block")


def _line_bits() -> Column:
    """The lines of a block that occur, as bits."""
    return F.bit_or(F.expr("shiftleft(1L, cast(source_row & 63 as int))")).alias("lines")


def _line_count() -> Column:
    """Lines over all blocks; rows without a line number count as one line."""
    return F.sum(F.coalesce(F.bit_count("lines"), F.lit(1))).cast("bigint").alias("lines")



def source_file_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged file: rows, distinct lines, staging times and rule breaks."""
    flagged = q.flag_rules(_staged(spark, folder), _master(spark, folder))
    per_block = flagged.groupBy("source_file", _line_block()).agg(
        F.min("logical_date").alias("logical_date"),
        F.count(F.lit(1)).alias("rows"),
        _line_bits(),
        F.count_if(F.col(q.FLAG_CRITICAL)).alias("crit"),
        F.count_if(F.col(q.FLAG_ORPHAN)).alias("orph"),
        F.min("ingestion_ts").alias("first_staged"),
        F.max("ingestion_ts").alias("last_staged"),
    )
    return per_block.groupBy("source_file").agg(
        F.min("logical_date").alias("logical_date"),
        F.sum("rows").cast("bigint").alias("rows"),
        _line_count(),
        F.sum("crit").cast("bigint").alias("critical_null_rows"),
        F.sum("orph").cast("bigint").alias("orphan_rows"),
        F.min("first_staged").alias("first_staged"),
        F.max("last_staged").alias("last_staged"),
    )


def staging_rerun_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose lines were staged more than once, and how many copies exist."""
    per_line = _staged(spark, folder).groupBy("source_file", "source_row").agg(
        F.min("logical_date").alias("logical_date"), F.count(F.lit(1)).alias("copies"))
    per_file = per_line.groupBy("source_file").agg(
        F.min("logical_date").alias("logical_date"),
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.max("copies").alias("max_copies"),
    )
    return per_file.where(F.col("max_copies") > 1).withColumn("extra_rows", F.col("rows") - F.col("lines"))


def exact_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, rows that are exact copies of another row in every column."""
    staged = _staged(spark, folder)
    distinct = staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("copies"))
    return distinct.groupBy("logical_date").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))


def collector_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows, lines and devices per collector and day."""
    staged = _staged(spark, folder).withColumn(
        "collector", F.regexp_extract("source_file", r"landing/([^/]*)/telemetry_", 1))
    lines = staged.groupBy("collector", "logical_date", "source_file", _line_block()).agg(
        F.count(F.lit(1)).alias("n"), _line_bits()
    ).groupBy("collector", "logical_date").agg(
        F.sum("n").cast("bigint").alias("rows"), _line_count())
    devices = staged.where(is_present("device_id")).select("collector", "logical_date", "device_id").distinct(
    ).groupBy("collector", "logical_date").agg(F.count(F.lit(1)).alias("devices"))
    return lines.join(devices, ["collector", "logical_date"], "left").select(
        "collector", "logical_date", "rows", "lines",
        F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices"))


def top_reporting_devices(spark: SparkSession, folder: str, k: int = 5, buckets: int = 64) -> DataFrame:
    """The k devices with the most staged rows per day (ties by id, binary order).

    Exact top-k in two rounds so no task ranks a whole day's devices: first the
    top k within each hash bucket of devices, then the top k of those
    candidates per day (the overall top k is always among them).
    """
    per = _staged(spark, folder).where(is_present("device_id")).groupBy("logical_date", "device_id").agg(
        F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col("device_id")]
    bucket = F.pmod(F.xxhash64("device_id"), F.lit(buckets))
    local = F.row_number().over(Window.partitionBy("logical_date", "_b").orderBy(*order))
    candidates = per.withColumn("_b", bucket).withColumn("_r", local).where(F.col("_r") <= k)
    rank = F.row_number().over(Window.partitionBy("logical_date").orderBy(*order))
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "logical_date", F.col("rank").cast("int").alias("rank"), "device_id", "rows")


def approx_distinct_devices_daily(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-blank device ids per day."""
    staged = _staged(spark, folder)
    return staged.groupBy("logical_date").agg(
        F.approx_count_distinct(F.when(is_present("device_id"), F.col("device_id")), rsd).cast("bigint")
        .alias("devices_estimate"))


# -- value shapes ----------------------------------------------------------------

def evolved_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and added column: rows, rows carrying the column, rows with a value."""
    staged = _staged(spark, folder)
    cols = [c for c in EVOLVED_COLUMNS if c in staged.columns]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [F.count(F.col(c)).alias(f"{c}__present"), F.count_if(is_present(c)).alias(f"{c}__filled")]
    per = staged.groupBy("logical_date").agg(*aggs)
    stacked = per.withColumn("_c", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__present").alias("present"),
                 F.col(f"{c}__filled").alias("filled")) for c in cols])))
    return stacked.select("logical_date", "_c.column_name", "rows", "_c.present", "_c.filled")


def event_type_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw event_type spelling, its rows and its canonical form.

    The canonical form needs Unicode normalization, which runs in a pandas
    UDF over the distinct spellings only, after the aggregate.
    """
    per = _staged(spark, folder).groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))
    return per.withColumn("canonical", canonical_event_type("event_type"))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows per day by days between reading date and load date."""
    staged = _staged(spark, folder).withColumn("_d", parse_date("event_date"))
    return staged.where(F.col("_d").isNotNull()).groupBy(
        "logical_date", F.datediff("logical_date", "_d").cast("int").alias("lag_days")
    ).agg(F.count(F.lit(1)).alias("rows"))


def event_date_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, readings whose event_date is not the date of their timestamp."""
    staged = _staged(spark, folder).select(
        "logical_date", parse_timestamp("event_timestamp").alias("_ts"), parse_date("event_date").alias("_d"))
    both = staged.where(F.col("_ts").isNotNull() & F.col("_d").isNotNull())
    return both.groupBy("logical_date").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.to_date("_ts") != F.col("_d")).alias("mismatched"),
    )


# -- typing of loadable rows ----------------------------------------------------------

def _loadable(spark: SparkSession, folder: str, cfg: LoadConfig = DEFAULT) -> DataFrame:
    staged = read_table(spark, folder, "telemetry_raw")
    return core_ops.loadable_rows(staged, _master(spark, folder), cfg)


def validity_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Loadable rows that cannot be typed, written to Rejects as INVALID_VALUE instead of failing the load."""
    wh = Warehouse(spark, new_run_dir(spark, "validity"))
    bad = _loadable(spark, folder).where(F.col("is_invalid")).withColumns({
        "reject_reason": F.lit(REASON_INVALID), "rejected_at": audit_timestamp(None)})
    wh.rejects_write_days(bad.select(*[f.name for f in REJECTS_SCHEMA.fields]))
    return wh.rejects().select(
        "device_id", "event_timestamp", "event_date", "event_type", "metric_value",
        "logical_date", "source_file", "source_row", "reject_reason")


def parse_failure_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and field, loadable values that are present but do not parse."""
    loadable = _loadable(spark, folder)
    per = loadable.groupBy("logical_date").agg(
        F.count_if(F.col("ts_invalid") & (F.col("event_timestamp") != "")).alias("event_timestamp"),
        F.count_if(F.col("date_invalid") & (F.col("event_date") != "")).alias("event_date"),
        F.count_if(F.col("metric_invalid")).alias("metric_value"),
    )
    return per.unpivot(["logical_date"], ["event_timestamp", "event_date", "metric_value"], "field", "failures") \
        .where(F.col("failures") > 0)


def core_not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and required Core column, loadable rows whose typed value would be NULL."""
    staged = read_table(spark, folder, "telemetry_raw")
    typed = core_ops.typed_rows(staged, _master(spark, folder))
    load = F.col("is_loadable")
    per = typed.groupBy("logical_date").agg(
        F.count_if(load & F.col("device_id").isNull()).alias("device_id"),
        F.count_if(load & F.col("ts_typed").isNull()).alias("event_timestamp"),
        F.count_if(load & F.col("date_typed").isNull()).alias("event_date"),
        F.count_if(load & F.col("event_type").isNull()).alias("event_type"),
    )
    return per.unpivot(["logical_date"], ["device_id", "event_timestamp", "event_date", "event_type"],
                       "column_name", "violations")


def typed_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Typed keys held by more than one loadable row of a day: they would break Core's key."""
    rows = _loadable(spark, folder).where(
        F.col("ts_typed").isNotNull() & F.col("date_typed").isNotNull() & F.col("event_type").isNotNull())
    return rows.groupBy(
        "logical_date", "device_id", F.col("ts_typed").alias("event_timestamp"), "event_type"
    ).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def dedup_latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """All loadable, valid readings reduced to one typed row per key, latest delivery winning."""
    valid = _loadable(spark, folder).where(~F.col("is_invalid"))
    return core_ops.dedup_latest(valid).select(
        "device_id", "event_timestamp", "event_type", "event_date", "metric_value",
        "logical_date", "source_file", "source_row")


def backfill_overwrite_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Typed keys delivered on two or more logical dates: the last run wins on rerun."""
    valid = _loadable(spark, folder).where(~F.col("is_invalid"))
    per_value = valid.select("device_id", "ts_typed", "event_type", "logical_date", "metric_typed").distinct()
    per_key = per_value.groupBy("device_id", "ts_typed", "event_type").agg(
        F.size(F.collect_set("logical_date")).cast("bigint").alias("dates"),
        F.min("logical_date").alias("first_date"),
        F.max("logical_date").alias("last_date"),
        (F.size(F.collect_set("metric_typed")) + F.max(F.col("metric_typed").isNull().cast("int"))).alias("_values"),
    )
    return per_key.where(F.col("dates") >= 2).select(
        "device_id", F.col("ts_typed").alias("event_timestamp"), "event_type", "dates",
        "first_date", "last_date", (F.col("_values") > 1).alias("values_differ"))


def core_conflict_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Existing Core rows the staged readings would overwrite, with old and new values."""
    valid = _loadable(spark, folder).where(~F.col("is_invalid"))
    winners = core_ops.dedup_latest(valid)
    core = read_table(spark, folder, "core_telemetry").select(
        "device_id", "event_timestamp", "event_type",
        F.col("metric_value").alias("old_metric"), F.col("logical_date").alias("old_logical_date"))
    joined = winners.join(core, ["device_id", "event_timestamp", "event_type"], "inner")
    return joined.select(
        "device_id", "event_timestamp", "event_type", "old_metric", "old_logical_date",
        F.col("metric_value").alias("new_metric"), F.col("logical_date").alias("new_logical_date"),
        (~F.col("old_metric").eqNullSafe(F.col("metric_value"))).alias("changed"),
    )


def row_fate_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly one fate per staged row in a gate-free load of all days (see `fate_ledger`)."""
    staged = read_table(spark, folder, "telemetry_raw")
    return fate_ledger(staged, _master(spark, folder))


def fate_ledger(staged: DataFrame, master: DataFrame, cfg: LoadConfig = DEFAULT) -> DataFrame:
    """Exactly one fate per staged row in a gate-free load of all days.

    Fates: rejected, suppressed, invalid, loaded (wins its typed key) or
    superseded. The latest delivery of a key wins; of identical copies of the
    winning row one is 'loaded' and the others 'superseded'.
    """
    typed = core_ops.typed_rows(staged, master, cfg)
    decided = (
        F.when(F.col(q.FLAG_REJECTED), F.lit("rejected"))
        .when(F.col(q.FLAG_SUPPRESSED), F.lit("suppressed"))
        .when(F.col("is_invalid"), F.lit("invalid"))
    )
    order = [*DELIVERY_COLUMNS, *[c for c in staged.columns if c not in DELIVERY_COLUMNS]]
    latest = Window.partitionBy("device_id", "ts_typed", "event_type").orderBy(
        F.col("fate").isNotNull(), *[F.col(c).desc() for c in order])
    ranked = typed.withColumn("fate", decided).withColumn("_rank", F.row_number().over(latest))
    won = F.when(F.col("_rank") == 1, F.lit("loaded")).otherwise(F.lit("superseded"))
    return ranked.select("logical_date", "source_file", "source_row", "ingestion_ts", F.coalesce("fate", won).alias("fate"))


# -- load planning ----------------------------------------------------------------------

def reject_rate_trend(spark: SparkSession, folder: str, window_days: int = 7, factor: float = 2.0) -> DataFrame:
    """Per day: staged rows, reject records and their rate against the trailing mean of earlier days.

    flagged is true when the day's rate exceeds `factor` times the mean rate of
    the `window_days` days before it, an early warning that a source is
    degrading before the blank-field gate trips. The window runs over one row
    per day, so its size is bounded by the calendar.
    """
    m = q.day_metrics(q.flag_rules(_staged(spark, folder), _master(spark, folder)))
    rate = F.col("rejected_rows").cast("double") / F.col("total_rows").cast("double")
    days = Window.orderBy(F.unix_date("logical_date")).rangeBetween(-window_days, -1)
    per = m.select("logical_date", F.col("total_rows").alias("staged_rows"), "rejected_rows", rate.alias("reject_rate"))
    trailing = per.withColumn("trailing_rate", F.avg("reject_rate").over(days))
    return trailing.withColumn(
        "flagged", F.coalesce(F.col("reject_rate") > F.col("trailing_rate") * F.lit(factor), F.lit(False)))


def merge_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Per logical date: what merging its loadable rows into Core would touch.

    valid_rows and keys count the day's loadable, valid rows and their typed
    keys; touched_partitions counts the Core event-day partitions those keys
    fall in, and core_rows the Core rows stored there, which a merge reads and
    rewrites. Late readings spread a day over many partitions; this shows the
    cost before a load or backfill runs.
    """
    valid = _loadable(spark, folder).where(~F.col("is_invalid")).withColumn("event_day", F.to_date("ts_typed"))
    per_key = valid.groupBy("logical_date", "event_day", "device_id", "ts_typed", "event_type").agg(
        F.count(F.lit(1)).alias("n"))
    per_day_part = per_key.groupBy("logical_date", "event_day").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("keys"))
    core_parts = read_table(spark, folder, "core_telemetry").groupBy(
        F.to_date("event_timestamp").alias("event_day")).agg(F.count(F.lit(1)).alias("core_rows"))
    joined = per_day_part.join(core_parts, "event_day", "left")
    return joined.groupBy("logical_date").agg(
        F.sum("rows").cast("bigint").alias("valid_rows"),
        F.sum("keys").cast("bigint").alias("keys"),
        F.count(F.lit(1)).alias("touched_partitions"),
        F.coalesce(F.sum("core_rows"), F.lit(0)).cast("bigint").alias("core_rows"),
    )
