"""The daily load on small hand-built days: gate, rejects, suppression, typing, merge, rerun, backfill."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import NOW, master_rows, staged_rows
from strata.config import LoadConfig
from strata.plans import pipeline as P
from strata.sources.tables import CORE_SCHEMA

DAY = "2026-06-10"

# Every device id, reading and value below is made up for the test.


def clean_day(n=20, day=DAY, start=1):
    return [(f"DVC{i:09d}", f"{day} {i % 24:02d}:00:00", day, "TEMP", f"{i}.5", day, i) for i in range(start, start + n)]


def devices(n=40):
    return [f"DVC{i:09d}" for i in range(1, n + 1)]


def core_rows(wh):
    return {(r["device_id"], r["event_timestamp"], r["event_type"]): r for r in wh.core().collect()}


def status(result):
    return result.summary.select("status").first()["status"]


def test_clean_day_loads_every_row(spark, warehouse):
    staged = staged_rows(spark, clean_day())
    result = P.run_day(warehouse, staged, master_rows(spark, devices()), DAY, NOW)
    assert status(result) == "SUCCESS"
    assert warehouse.core().count() == 20
    assert warehouse.rejects().count() == 0
    row = result.summary.first()
    assert (row["total_rows"], row["null_rows"], row["loaded_keys"]) == (20, 0, 20)


def test_rerun_replaces_staging_and_rejects(spark, warehouse):
    rows = clean_day(19) + [("", f"{DAY} 23:00:00", DAY, "TEMP", "1", DAY, 99)]
    staged = staged_rows(spark, rows)
    master = master_rows(spark, devices())
    P.run_day(warehouse, staged, master, DAY, NOW)
    first = (warehouse.staging().count(), warehouse.rejects().count(), warehouse.core().count())
    P.run_day(warehouse, staged, master, DAY, NOW + dt.timedelta(hours=1))
    assert (warehouse.staging().count(), warehouse.rejects().count(), warehouse.core().count()) == first == (20, 1, 19)


def test_exactly_five_percent_passes_and_more_fails(spark, warehouse):
    master = master_rows(spark, devices())
    one_blank = clean_day(19) + [("DVC000000001", "", DAY, "TEMP", "1", DAY, 99)]
    assert status(P.run_day(warehouse, staged_rows(spark, one_blank), master, DAY, NOW)) == "SUCCESS"
    assert warehouse.core().count() == 19

    day2 = "2026-06-11"
    two_blank = clean_day(18, day2) + [
        ("DVC000000001", "", day2, "TEMP", "1", day2, 98), ("DVC000000002", f"{day2} 01:00:00", "", "TEMP", "1", day2, 99)]
    result = P.run_day(warehouse, staged_rows(spark, two_blank), master, day2, NOW)
    assert status(result) == "FAILED_GATE"
    assert warehouse.partition_scan(warehouse.staging(), day2).count() == 20
    assert warehouse.partition_scan(warehouse.rejects(), day2).count() == 2
    assert warehouse.core().where(F.col("logical_date") == F.lit(dt.date(2026, 6, 11))).count() == 0


def test_unknown_device_with_blank_timestamp_gives_two_records(spark, warehouse):
    rows = clean_day(40) + [("DVC999999999", "", DAY, "TEMP", "1", DAY, 99)]
    P.run_day(warehouse, staged_rows(spark, rows), master_rows(spark, devices()), DAY, NOW)
    reasons = sorted(r["reject_reason"] for r in warehouse.rejects().collect())
    assert reasons == ["CRITICAL_NULL", "ORPHAN_DEVICE"]


def test_empty_master_makes_orphans_but_passes_the_gate(spark, warehouse):
    empty = spark.createDataFrame([], "device_id string, device_name string, status string, updated_at timestamp_ntz")
    result = P.run_day(warehouse, staged_rows(spark, clean_day()), empty, DAY, NOW)
    assert status(result) == "SUCCESS"
    assert result.summary.first()["rejected_rows"] == 20
    assert warehouse.core().count() == 0
    inactive = master_rows(spark, devices(), status="INACTIVE")
    P.run_day(warehouse, staged_rows(spark, clean_day()), inactive, DAY, NOW)
    assert warehouse.core().count() == 20
    assert warehouse.rejects().count() == 0  # the rerun cleared the day's stale rejects


def test_raw_key_shared_with_a_rejected_row_is_suppressed(spark, warehouse):
    rows = clean_day(40) + [("DVC000000001", f"{DAY} 01:00:00", "", "TEMP", "9", DAY, 99)]
    result = P.run_day(warehouse, staged_rows(spark, rows), master_rows(spark, devices()), DAY, NOW)
    row = result.summary.first()
    assert (row["rejected_rows"], row["suppressed_rows"]) == (1, 1)
    assert warehouse.core().where(F.col("device_id") == "DVC000000001").count() == 0


def test_invalid_values_are_rejected_or_fail_the_day(spark, warehouse):
    rows = clean_day(40) + [
        ("DVC000000001", "2026", DAY, "TEMP", "1", DAY, 97),
        ("DVC000000002", f"{DAY} 05:30:00", "2026-02-30", "TEMP", "1", DAY, 98),
        ("DVC000000003", f"{DAY} 05:30:00", DAY, "TEMP", "NaN", DAY, 99),
        ("DVC999999999", "junk", DAY, "TEMP", "1", DAY, 100),
    ]
    staged = staged_rows(spark, rows)
    master = master_rows(spark, devices())
    result = P.run_day(warehouse, staged, master, DAY, NOW)
    assert status(result) == "SUCCESS"
    reasons = sorted(r["reject_reason"] for r in warehouse.rejects().collect())
    assert reasons == ["INVALID_VALUE"] * 3 + ["ORPHAN_DEVICE"]
    assert warehouse.core().count() == 40

    strict = P.run_day(warehouse, staged, master, DAY, NOW, LoadConfig(on_invalid="fail"))
    assert status(strict) == "FAILED_INVALID"


def test_empty_event_type_loads_and_null_does_not(spark, warehouse):
    rows = clean_day(40) + [("DVC000000001", f"{DAY} 05:30:00", DAY, "", "1", DAY, 98),
                            ("DVC000000002", f"{DAY} 05:30:00", DAY, None, "1", DAY, 99)]
    P.run_day(warehouse, staged_rows(spark, rows), master_rows(spark, devices()), DAY, NOW)
    types = {r["device_id"]: r["event_type"] for r in warehouse.core().where(F.col("event_timestamp") == F.lit(
        dt.datetime(2026, 6, 10, 5, 30))).collect()}
    assert types == {"DVC000000001": ""}


def test_space_and_text_null_devices_are_orphans_not_blanks(spark, warehouse):
    rows = clean_day(40) + [(" ", f"{DAY} 05:30:00", DAY, "TEMP", "", DAY, 98),
                            ("NULL", f"{DAY} 05:30:00", DAY, "TEMP", "", DAY, 99)]
    result = P.run_day(warehouse, staged_rows(spark, rows), master_rows(spark, devices()), DAY, NOW)
    row = result.summary.first()
    assert (row["null_rows"], row["rejected_rows"]) == (0, 2)


def test_later_delivery_wins_and_old_day_rerun_restores(spark, warehouse):
    master = master_rows(spark, devices())
    d1, d2 = "2026-06-10", "2026-06-11"
    first = [("DVC000000001", "2026-06-10 01:00:00", d1, "TEMP", "1.0", d1, 1)] + clean_day(30, d1, start=2)
    again = [("DVC000000001", "2026-06-10T01:00:00", "2026-06-09", "TEMP", "", d2, 1)] + clean_day(30, d2, start=2)
    P.run_day(warehouse, staged_rows(spark, first), master, d1, NOW)
    P.run_day(warehouse, staged_rows(spark, again), master, d2, NOW)
    key = ("DVC000000001", dt.datetime(2026, 6, 10, 1), "TEMP")
    row = core_rows(warehouse)[key]
    assert (row["metric_value"], row["logical_date"], row["event_date"]) == (None, dt.date(2026, 6, 11), dt.date(2026, 6, 9))
    P.run_day(warehouse, staged_rows(spark, first), master, d1, NOW)
    row = core_rows(warehouse)[key]
    assert (float(row["metric_value"]), row["logical_date"]) == (1.0, dt.date(2026, 6, 10))
    assert warehouse.core().groupBy("device_id", "event_timestamp", "event_type").count().where("count > 1").count() == 0


def test_same_key_twice_in_a_day(spark, warehouse):
    rows = clean_day(40) + [("DVC000000001", f"{DAY} 05:30:00", DAY, "TEMP", "1", DAY, 98),
                            ("DVC000000001", f"{DAY}T05:30:00", DAY, "TEMP", "2", DAY, 99)]
    staged = staged_rows(spark, rows)
    master = master_rows(spark, devices())
    P.run_day(warehouse, staged, master, DAY, NOW)
    row = core_rows(warehouse)[("DVC000000001", dt.datetime(2026, 6, 10, 5, 30), "TEMP")]
    assert float(row["metric_value"]) == 2.0
    strict = P.run_day(warehouse, staged, master, DAY, NOW, LoadConfig(on_duplicate="fail"))
    assert status(strict) == "FAILED_DUPLICATE"


def test_missing_day_is_an_error(spark, warehouse):
    with pytest.raises(P.MissingSourceError):
        P.run_day(warehouse, staged_rows(spark, clean_day()), master_rows(spark, devices()), "2026-06-12", NOW)


def test_backfill_equals_days_run_in_turn(spark, tmp_path):
    from strata.sources.tables import Warehouse
    master = master_rows(spark, devices(30))
    days = ["2026-06-10", "2026-06-11", "2026-06-12"]
    rows = []
    for k, d in enumerate(days):
        rows += [(f"DVC{i:09d}", f"2026-06-10 {i % 24:02d}:00:00", "2026-06-10", "TEMP", f"{k}.{i}", d, i) for i in range(1, 26)]
    rows += [("", "x", d, "TEMP", "1", "2026-06-11", 100 + i) for i in range(5)]  # 2026-06-11 fails the gate
    staged = staged_rows(spark, rows)
    seq = Warehouse(spark, str(tmp_path / "seq"))
    for d in days:
        P.run_day(seq, staged, master, d, NOW)
    one = Warehouse(spark, str(tmp_path / "one"))
    result = P.backfill(one, staged, master, "2026-06-10", "2026-06-13", NOW)
    assert {r["logical_date"]: r["status"] for r in result.summary.collect()} == {
        dt.date(2026, 6, 10): "SUCCESS", dt.date(2026, 6, 11): "FAILED_GATE",
        dt.date(2026, 6, 12): "SUCCESS", dt.date(2026, 6, 13): "NO_ROWS"}
    cols = [f.name for f in CORE_SCHEMA.fields if f.name != "updated_at"]
    assert sorted(seq.core().select(*cols).collect()) == sorted(one.core().select(*cols).collect())
    assert one.core().count() == 25
    # Counts per logical date read through the partition map equal a full scan of Core.
    all_days = [dt.date(2026, 6, 10) + dt.timedelta(days=k) for k in range(4)]
    full = {r["logical_date"]: r["count"] for r in one.core().groupBy("logical_date").count().collect()}
    assert one.core_rows_carrying(all_days) == full
    after = {r["logical_date"]: r["after_count"] for r in result.summary.collect() if r["after_count"]}
    assert after == full


def test_loaded_row_blanked_in_a_corrected_file_stays(spark, warehouse):
    master = master_rows(spark, devices())
    rows = clean_day(40)
    P.run_day(warehouse, staged_rows(spark, rows), master, DAY, NOW)
    corrected = [("", *r[1:]) if r[6] == 1 else r for r in rows]
    P.run_day(warehouse, staged_rows(spark, corrected), master, DAY, NOW + dt.timedelta(hours=2))
    assert warehouse.core().where(F.col("device_id") == "DVC000000001").count() == 1
    assert warehouse.partition_scan(warehouse.rejects(), DAY).count() == 1


def test_sla_report_lists_late_and_missing_days(spark):
    from strata.plans.scheduler_reports import sla_report
    log = spark.createDataFrame([
        (dt.date(2026, 6, 10), dt.datetime(2026, 6, 11, 5, 30)),
        (dt.date(2026, 6, 12), dt.datetime(2026, 6, 13, 7, 15, 30)),
        (dt.date(2026, 6, 12), dt.datetime(2026, 6, 13, 9, 0)),
    ], "logical_date date, finished_at timestamp_ntz")
    got = {(r["logical_date"], r["status"], r["minutes_late"]) for r in sla_report(log, spark, "2026-06-10", "2026-06-12").collect()}
    assert got == {(dt.date(2026, 6, 11), "MISSED", None), (dt.date(2026, 6, 12), "LATE", 75)}
