"""Device periods on small change logs, and the laws that tie them to the master and to past reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import NOW, master_rows
from test_plans import plan
from strata.functions.audit import audit_timestamp
from strata.operators.core import master_refresh
from strata.plans.device_history import device_periods, reading_facts
from strata.sources.tables import CORE_SCHEMA, read_table

FEED = "change_seq bigint, device_id string, device_name string, status string, changed_at timestamp_ntz"


def _t(hour):
    return dt.datetime(2026, 6, 1, hour)


def test_periods_collapse_repeats_and_ties(spark):
    feed = [
        (1, "A", "name A", "ACTIVE", _t(1)),  # repeats the master
        (2, "A", None, "ACTIVE", _t(2)), (3, "A", None, "ACTIVE", _t(3)),
        (5, "A", "x", "RETIRED", _t(4)), (4, "A", "y", "ACTIVE", _t(4)), (5, "A", "x", "RETIRED", _t(4)),
        (6, "new", None, None, _t(5)), (7, "new", None, None, _t(6)), (8, "", "n", "s", _t(1)), (9, None, "n", "s", _t(1)), (10, " A", "n", "s", _t(1)),
    ]
    want = sorted([
        ("A", 1, "name A", "ACTIVE", None, _t(2)), ("A", 2, None, "ACTIVE", _t(2), _t(4)), ("A", 3, "x", "RETIRED", _t(4), None),
        ("B", 1, "name B", "ACTIVE", None, None), ("new", 1, None, None, _t(5), None), (" A", 1, "n", "s", _t(1), None)])
    master = master_rows(spark, ["A", "B"])
    for rows in (feed, feed[::-1], feed[4:] + feed[:4]):
        found = device_periods(master, spark.createDataFrame(rows, FEED))
        assert sorted(map(str, _periods(found))) == sorted(map(str, want))


def _periods(df):
    return [tuple(r) for r in df.select("device_id", "version", "device_name", "status", "valid_from", "valid_to").collect()]


def test_last_periods_are_the_refreshed_master(spark, data_dir):
    master, feed = (read_table(spark, f"{data_dir}/sf0.01", t) for t in ("device_master", "device_feed"))
    last = device_periods(master, feed).where("valid_to is null").select("device_id", "device_name", "status")
    refreshed = master_refresh(master, feed, audit_timestamp(NOW)).select("device_id", "device_name", "status")
    assert last.exceptAll(refreshed).count() == refreshed.exceptAll(last).count() == 0


def test_readings_take_the_period_of_their_time(spark):
    core = spark.createDataFrame(
        [(d, _t(h), dt.date(2026, 6, 1), "TEMP", None, dt.date(2026, 6, 1), NOW) for d, h in (("A", 0), ("A", 2), ("A", 3), ("new", 1), ("new", 6), ("none", 1))], CORE_SCHEMA)
    feed = [(1, "A", "name A", "INACTIVE", _t(2)), (2, "new", "n", "ACTIVE", _t(6))]
    master = master_rows(spark, ["A"])
    facts = reading_facts(core, device_periods(master, spark.createDataFrame(feed, FEED)))
    got = {(r["device_id"], r["event_timestamp"].hour): (r["device_version"], r["status_at_reading"], r["was_active"]) for r in facts.collect()}
    assert got == {("A", 0): (1, "ACTIVE", True), ("A", 2): (2, "INACTIVE", False), ("A", 3): (2, "INACTIVE", False),
                   ("new", 1): (None, None, False), ("new", 6): (1, "ACTIVE", True), ("none", 1): (None, None, False)}
    # A later change leaves earlier readings as they were.
    later = reading_facts(core, device_periods(master, spark.createDataFrame([*feed, (3, "A", "z", "RETIRED", _t(3))], FEED)))
    early = F.col("event_timestamp") < F.lit(_t(3).isoformat(sep=" ")).cast("timestamp_ntz")
    assert later.where(early).exceptAll(facts.where(early)).count() == 0


def test_a_device_with_most_readings_is_split(spark, warehouse):
    """With the device's readings as one key of a sort-merge join, adaptive execution deals them over several tasks."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        seconds = F.make_interval(secs=F.col("id").cast("decimal(18,6)"))
        core = spark.range(40_000).select(
            F.when(F.col("id") % 3 == 0, F.concat(F.lit("D"), F.col("id") % 500)).otherwise(F.lit("A")).alias("device_id"),
            (F.lit("2026-06-01 00:00:00").cast("timestamp_ntz") + seconds).alias("event_timestamp"),
            F.lit("TEMP").alias("event_type"), F.lit(None).cast("date").alias("event_date"), F.lit(None).cast("decimal(38,9)").alias("metric_value")).repartition(4)
        warehouse.device_history_write(device_periods(master_rows(spark, ["A", "B"]), spark.createDataFrame([(1, "A", "z", "RETIRED", _t(3))], FEED)))
        facts = reading_facts(core, warehouse.device_history())
        assert len(facts.collect()) == 40_000
        assert "SortMergeJoin(skew=true)" in plan(facts)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
