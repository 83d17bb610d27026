"""Streaming versions of the load.

Sources are file streams: the staging table's Parquet files, or a listing of
landing files with their content (the `binaryFile` layout). The device master
is a static dimension joined to each micro-batch. Every job writes through a
checkpoint, so each input file is handled once across stops and restarts:

* `quality_monitor` keeps per-day counts as streaming state (no watermark: a
  rerun may deliver a day's rows days later, and nothing is dropped as late)
  and rewrites the small per-day result table on each micro-batch.
* `reject_feed` appends reject records to a Parquet sink whose commit log
  makes every record appear exactly once.
* `catch_up` stages each newly arrived landing file into its logical date,
  then validates and merges every touched day, inside `foreachBatch`; its
  writes replace whole partitions, so a replayed batch changes nothing.
* `core_merge` merges each micro-batch's loadable rows into Core, later
  deliveries winning.

Each job runs with `trigger(availableNow=True)` here, which processes what
has arrived and stops; a service would use a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import DEFAULT, LoadConfig
from strata.functions.audit import audit_timestamp, run_instant
from strata.operators import quality as q
from strata.sources import landing
from strata.sources.tables import Warehouse


def file_stream(spark: SparkSession, folder: str, schema, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files in `folder` whose names match `pattern`."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- running quality metrics ----------------------------------------------------------

def quality_counts(stream: DataFrame, master: DataFrame, cfg: LoadConfig = DEFAULT) -> DataFrame:
    """Running per-day rows, critical-null and orphan counts over a stream of staged rows."""
    flagged = q.flag_rules(stream, master, cfg)
    return flagged.groupBy("logical_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(q.FLAG_CRITICAL)).alias("critical_null_rows"),
        F.count_if(F.col(q.FLAG_ORPHAN)).alias("orphan_rows"),
    )


def with_gate(counts: DataFrame, max_null_ratio: float) -> DataFrame:
    ratio = q.null_ratio(F.col("critical_null_rows"), F.col("rows"))
    return counts.withColumn("null_ratio", ratio).withColumn("passed", q.gate_passed(ratio, max_null_ratio))


def quality_monitor(stream: DataFrame, master: DataFrame, out_path: str, checkpoint: str,
                    cfg: LoadConfig = DEFAULT) -> None:
    """Maintains the per-day quality table at out_path from a stream of staged rows."""
    counts = quality_counts(stream, master, cfg)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole per-day table; it is small (one row per day).
        with_gate(batch, cfg.max_null_ratio).write.mode("overwrite").parquet(out_path)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)


# -- reject feed ------------------------------------------------------------------------

def reject_feed(stream: DataFrame, master: DataFrame, out_path: str, checkpoint: str,
                cfg: LoadConfig = DEFAULT) -> None:
    """Appends one record per broken rule of each arriving row to a Parquet sink, exactly once."""
    recs = q.reject_records(q.flag_rules(stream, master, cfg)).select(
        "logical_date", "source_file", "source_row", "ingestion_ts", "device_id", "reject_reason")
    query = (recs.writeStream.format("parquet").outputMode("append").option("path", out_path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)


# -- landing catch-up -------------------------------------------------------------------

def catch_up(files: DataFrame, wh: Warehouse, master: DataFrame, checkpoint: str,
             now: dt.datetime | str | None = None, cfg: LoadConfig = DEFAULT) -> None:
    """Stages every newly arrived landing file once, then validates and merges each touched day.

    `files` is a stream with `path` and `content` (for example
    `spark.readStream.format("binaryFile")` over an inbox). One run uses one
    audit instant for every row it writes. Per-file outcomes go to the
    warehouse's file log under the batch's run id, so a replayed batch
    replaces its own record instead of adding a second one. A file without a
    date in its name is logged as undated and belongs to no day.
    """
    from strata.plans.pipeline import load_days, stage_landing_files

    instant = run_instant(now)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        verdicts = stage_landing_files(wh, batch, instant, cfg, keep_other_files=True).checkpoint()
        wh.file_log_append(verdicts.withColumns({
            "run_id": F.lit(f"catch-up-{batch_id}"), "finished_at": audit_timestamp(instant)}))
        days = [r["logical_date"] for r in verdicts.where(F.col("status") == landing.STATUS_STAGED)
                .select("logical_date").distinct().collect()]
        if days:
            staged = wh.staging().where(F.col("logical_date").isin([F.lit(d) for d in days]))
            load_days(wh, staged, master, days, instant, cfg, run_id=f"catch-up-{batch_id}")

    query = (files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query)


# -- continuous Core merge --------------------------------------------------------------

def merge_arrivals(wh: Warehouse, batch: DataFrame, batch_id: int, master: DataFrame,
                   now: dt.datetime | str | None = None, cfg: LoadConfig = DEFAULT) -> None:
    """Merges one micro-batch of staged rows into Core; merging it again changes nothing.

    The rules tie together only rows of one device and day, so of the rows that arrived earlier
    only those of the batch's devices and days are judged again.
    """
    from strata.operators import core as core_ops
    from strata.plans.pipeline import merge_winners

    wh.arrivals_write(batch, batch_id)
    key = cfg.device_column
    touched = batch.select("logical_date", F.col(key).alias("_device")).distinct().checkpoint()
    days = [r["logical_date"] for r in touched.select("logical_date").distinct().collect()]
    if not days:
        return
    arrived = wh.arrivals().where(F.col("logical_date").isin([F.lit(d) for d in days]))
    earlier = arrived.where(F.col("batch") != batch_id).join(
        touched.select("_device").distinct(), F.col(key).eqNullSafe(F.col("_device")), "left_semi")
    arrived = arrived.where(F.col("batch") == batch_id).unionByName(earlier).drop("batch")
    typed = core_ops.typed_rows(arrived, master, cfg)
    valid = typed.where(F.col("is_loadable") & ~F.col("is_invalid"))
    # Kept for this batch, partitioned by key, so the join with Core shuffles only Core's keys.
    winners = core_ops.core_projection(core_ops.dedup_latest(valid, cfg), audit_timestamp(now)).persist(StorageLevel.MEMORY_AND_DISK)
    event_days = [r["d"] for r in winners.select(F.to_date("event_timestamp").alias("d")).distinct().collect()]
    newer = wh.core_partitions(event_days).select(*cfg.core_key, F.col("logical_date").alias("_since"))
    kept = winners.join(newer, list(cfg.core_key), "left").where("_since is null or _since <= logical_date")
    # Stored, because the merge overwrites the partitions that this join reads.
    kept = kept.select(*winners.columns).checkpoint()
    winners.unpersist()
    merge_winners(wh, kept, cfg)


def core_merge(stream: DataFrame, wh: Warehouse, master: DataFrame, checkpoint: str,
               now: dt.datetime | str | None = None, cfg: LoadConfig = DEFAULT) -> None:
    """Merges staged rows into Core as they arrive; a later logical date wins.

    Arrived rows are kept, and the rules apply to all rows of a touched day
    that have arrived so far, so the result does not depend on how
    the rows are dealt over files and micro-batches. Only a row that was merged
    before its rejected twin arrived stays, since merges delete nothing. A
    stream never holds a finished day, so there is no gate here; gate whole
    days with the batch load instead.
    """
    instant = run_instant(now)
    query = (stream.writeStream.foreachBatch(lambda batch, batch_id: merge_arrivals(wh, batch, batch_id, master, instant, cfg))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)
