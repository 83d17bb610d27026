"""From loadable staged text to Core: typing, deduplication and the keyed merge.

Typing uses the strict parsers in `strata.functions.parsing`. A loadable row
is *invalid* when its timestamp or date does not parse, its metric is
neither empty nor a number, or its event_type is NULL (Core requires it).

Deduplication keeps, per typed key, the row with the latest logical_date,
then ingestion_ts, then source_row. It is one hash aggregate of a struct
maximum, so Spark combines map-side and a hot device costs no more than a
cold one; no window sort is needed.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.config import DEFAULT, LoadConfig
from strata.functions.parsing import metric_is_empty, parse_added, parse_date, parse_metric, parse_timestamp
from strata.operators import quality as q

TYPED = {"event_timestamp": "ts_typed", "event_date": "date_typed", "metric_value": "metric_typed"}
# Order of preference among deliveries of one typed key, most important first.
DELIVERY_ORDER = ("logical_date", "ingestion_ts", "source_row", "source_file")


def add_typed(df: DataFrame, cfg: LoadConfig = DEFAULT) -> DataFrame:
    """Adds ts_typed (unless it is there), date_typed, metric_typed and the per-field invalid flags and is_invalid."""
    out = df if "ts_typed" in df.columns else df.withColumn("ts_typed", parse_timestamp("event_timestamp"))
    out = out.withColumns({
        "date_typed": parse_date("event_date"),
        "metric_typed": parse_metric("metric_value", cfg.metric_type),
    })
    out = out.withColumns({
        "ts_invalid": F.col("event_timestamp").isNotNull() & F.col("ts_typed").isNull(),
        "date_invalid": F.col("event_date").isNotNull() & F.col("date_typed").isNull(),
        "metric_invalid": ~metric_is_empty("metric_value") & F.col("metric_typed").isNull(),
    })
    return out.withColumn(
        "is_invalid",
        F.col("ts_typed").isNull() | F.col("date_typed").isNull()
        | F.col("metric_invalid") | F.col("event_type").isNull(),
    )


def typed_rows(staged: DataFrame, master: DataFrame, cfg: LoadConfig = DEFAULT) -> DataFrame:
    """Every staged row with its rule flags and typed values.

    The rows of a typed key come to one task, in one shuffle. Rows with the same raw key have the
    same typed key, so suppression, deduplication and the merge into Core all use that shuffle.
    """
    key = ("device_id", "ts_typed", "event_type")
    flagged = q.flag_rules(staged, master, cfg).withColumn("ts_typed", parse_timestamp("event_timestamp"))
    # Rows tie by raw key; where that lacks a part of the typed key, they have to be brought together anew.
    tied = {"device_id", "event_timestamp", "event_type"} <= set(cfg.raw_key)
    together = flagged.repartition(*key) if tied else flagged
    return add_typed(q.flag_loadable(q.flag_suppressed(together, cfg, key if tied else ())), cfg)


def loadable_rows(staged: DataFrame, master: DataFrame, cfg: LoadConfig = DEFAULT) -> DataFrame:
    """Rows that break no rule and are not suppressed, with their typed values."""
    return typed_rows(staged, master, cfg).where(F.col("is_loadable"))


def valid_loadable_rows(staged: DataFrame, master: DataFrame, cfg: LoadConfig = DEFAULT) -> DataFrame:
    """Loadable rows whose values all type cleanly."""
    return loadable_rows(staged, master, cfg).where(~F.col("is_invalid"))


def _order_struct(extra: tuple[str, ...] = ()) -> Column:
    return F.struct(*[F.col(c) for c in DELIVERY_ORDER], *[F.col(c) for c in extra])


def dedup_latest(typed: DataFrame, cfg: LoadConfig = DEFAULT, added: dict[str, str] | None = None) -> DataFrame:
    """One row per typed key: the latest delivery wins.

    `added` names further staged columns that the winner keeps, with their types.

    Output columns: the key (device_id, event_timestamp as timestamp_ntz,
    event_type), typed event_date and metric_value, and the winner's
    logical_date, ingestion_ts, source_file and source_row. Fully identical
    deliveries are interchangeable; the struct maximum picks one of them.
    """
    tie_breaks = ("event_timestamp", "event_date", "metric_value")
    keyed = typed.select(
        F.col("device_id"),
        F.col("ts_typed").alias("_ts"),
        F.col("event_type"),
        F.struct(
            _order_struct(tie_breaks).alias("o"),
            F.col("date_typed").alias("event_date"),
            F.col("metric_typed").alias("metric_value"),
            *[parse_added(c, kind).alias(c) for c, kind in (added or {}).items()],
        ).alias("_d"),
    )
    best = keyed.groupBy("device_id", "_ts", "event_type").agg(F.max("_d").alias("w"))
    return best.select(
        "device_id",
        F.col("_ts").alias("event_timestamp"),
        "event_type",
        F.col("w.event_date").alias("event_date"),
        F.col("w.metric_value").alias("metric_value"),
        F.col("w.o.logical_date").alias("logical_date"),
        F.col("w.o.ingestion_ts").alias("ingestion_ts"),
        F.col("w.o.source_file").alias("source_file"),
        F.col("w.o.source_row").alias("source_row"),
        *[F.col(f"w.{c}").alias(c) for c in added or {}],
    )


def core_projection(winners: DataFrame, now: Column, added: Iterable[str] = ()) -> DataFrame:
    """Core's columns from deduplicated rows: typed values, load date, updated_at = now."""
    return winners.select(
        "device_id", "event_timestamp", "event_date", "event_type",
        F.col("metric_value"),
        "logical_date",
        now.alias("updated_at"),
        *added,
    )


def upsert(target: DataFrame, batch: DataFrame, key: tuple[str, ...] = ("device_id", "event_timestamp", "event_type"),
           together: tuple[str, ...] = ()) -> DataFrame:
    """Keyed merge: batch rows replace target rows with their key, new keys are inserted,
    nothing is deleted. Every non-key column is replaced, NULL included.

    `together` names columns that follow from the key: the result then comes partitioned by them,
    ready to be written, from one shuffle of both sides. Without it, sides that are partitioned by
    the key stay so.
    """
    if not together:
        kept = target.join(batch.select(*key), list(key), "left_anti")
        return kept.select(*target.columns).unionByName(batch.select(*target.columns))
    both = target.withColumn("_new", F.lit(False)).unionByName(batch.select(*target.columns, F.lit(True).alias("_new")))
    replaced = F.max("_new").over(Window.partitionBy(*together, *key))
    whole_key = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in key))  # a NULL equals nothing
    return both.repartition(*together).withColumn("_replaced", ~F.col("_new") & replaced & whole_key).where(~F.col("_replaced")).select(*target.columns)


def core_winners(staged: DataFrame, master: DataFrame, now: Column, cfg: LoadConfig = DEFAULT) -> DataFrame:
    """Core rows a set of staged days would write, in Core's layout."""
    return core_projection(dedup_latest(valid_loadable_rows(staged, master, cfg), cfg), now)


def core_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per logical_date present in either: rows carrying it before and after a merge."""
    b = before.groupBy("logical_date").agg(F.count(F.lit(1)).alias("before_count"))
    a = after.groupBy("logical_date").agg(F.count(F.lit(1)).alias("after_count"))
    return b.join(a, "logical_date", "full").select(
        "logical_date",
        F.coalesce("before_count", F.lit(0)).cast("bigint").alias("before_count"),
        F.coalesce("after_count", F.lit(0)).cast("bigint").alias("after_count"),
    )


def master_refresh(master: DataFrame, feed: DataFrame, now: Column, key: str = "device_id") -> DataFrame:
    """The master after applying the latest feed change per device; no master row is deleted.

    Feed ids are used exactly as given; NULL and '' ids are dropped. Per id the
    change with the latest changed_at wins, ties to the higher change_seq.
    Identical repeated feed rows are the same change, so they cannot change
    the winner.
    """
    usable = feed.where(F.col(key).isNotNull() & (F.col(key) != ""))
    latest = usable.groupBy(key).agg(
        F.max(F.struct("changed_at", "change_seq", "device_name", "status")).alias("w")
    ).select(key, F.col("w.device_name").alias("device_name"), F.col("w.status").alias("status"), now.alias("updated_at"))
    kept = master.join(latest.select(key), key, "left_anti")
    return kept.select(key, "device_name", "status", F.col("updated_at").cast("timestamp_ntz")).unionByName(latest)
