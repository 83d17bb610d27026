"""The device master and its outside change feed: feed checks and the master refresh.

Feed ids are used exactly as delivered. Padded or lower-case ids become
keys of their own, which is why the quality report counts them before a
refresh is applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.audit import audit_timestamp
from strata.functions.predicates import is_present
from strata.operators.core import master_refresh
from strata.operators.quality import not_null_check, unique_key_check
from strata.session import new_run_dir
from strata.sources.tables import Warehouse, read_table

FEED_COLUMNS = ("change_seq", "device_id", "device_name", "status", "changed_at")


def master_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows by their first identifier problem: null, empty, padded, lower case, repeated, or ok."""
    feed = read_table(spark, folder, "device_feed")
    copies = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    d = F.col("device_id")
    issue = (
        F.when(d.isNull(), F.lit("null_id"))
        .when(d == "", F.lit("empty_id"))
        .when(d != F.trim(d), F.lit("padded_id"))
        .when(d.rlike(r"\p{Ll}"), F.lit("lowercase_id"))
    )
    # Identical copies share the first issue; with none, one copy is ok and the rest are repeats.
    rows = copies.select(
        F.explode(F.when(issue.isNotNull(), F.array(F.struct(issue.alias("issue"), F.col("_n").alias("rows"))))
                  .otherwise(F.array(
                      F.struct(F.lit("ok").alias("issue"), F.lit(1).cast("bigint").alias("rows")),
                      F.struct(F.lit("repeated_row").alias("issue"), (F.col("_n") - 1).alias("rows"))))).alias("x"))
    return rows.groupBy("x.issue").agg(F.sum("x.rows").cast("bigint").alias("rows")).where(F.col("rows") > 0)


def master_feed_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Device and change time pairs with different values in the feed: the refresh order matters."""
    feed = read_table(spark, folder, "device_feed").where(is_present("device_id"))
    distinct = feed.select(*FEED_COLUMNS).distinct()
    return distinct.groupBy("device_id", "changed_at").agg(
        F.count_distinct(F.struct("device_name", "status")).alias("variants"),
        F.max("change_seq").alias("winning_seq"),
    ).where(F.col("variants") >= 2)


def refresh_device_master(spark: SparkSession, folder: str, now: str | dt.datetime | None = None) -> DataFrame:
    """Applies the feed to the master: latest change per device upserted, no row deleted.

    Checks that the refreshed master has no NULL and no repeated device_id
    before it is written as a new master version.
    """
    master = read_table(spark, folder, "device_master")
    feed = read_table(spark, folder, "device_feed")
    refreshed = master_refresh(master, feed, audit_timestamp(now))
    wh = Warehouse(spark, new_run_dir(spark, "master"))
    checked = refreshed.checkpoint()
    nulls = not_null_check(checked, ("device_id",)).where(F.col("violations") > 0).take(1)
    if nulls:
        raise ValueError("device master would hold a NULL device_id")
    if unique_key_check(checked, ("device_id",)).take(1):
        raise ValueError("device master would hold a repeated device_id")
    wh.master_write(checked)
    return wh.master()
