"""Streaming jobs resume from their checkpoint: each input is counted, emitted or staged once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import NOW, master_rows, staged_rows
from strata.operators import quality as q
from strata.sources.tables import STAGING_SCHEMA, Warehouse
from strata.streaming import jobs
from test_landing import FILES, files_df

D1, D2 = "2026-06-10", "2026-06-11"

# Staged rows and files below are made up for the test.


def batch_one(spark):
    rows = [(f"DVC{i:09d}", f"{D1} 01:00:{i:02d}", D1, "TEMP", "1", D1, i) for i in range(1, 21)]
    rows += [("", f"{D1} 02:00:00", D1, "TEMP", "1", D1, 21), ("DVC999999999", "", D1, "TEMP", "1", D1, 22)]
    return staged_rows(spark, rows)


def batch_two(spark):
    # A late rerun of D1 arrives together with D2.
    rows = [(f"DVC{i:09d}", f"{D2} 01:00:{i:02d}", D2, "TEMP", "1", D2, i) for i in range(1, 11)]
    rows += [(f"DVC{i:09d}", f"{D1} 01:00:{i:02d}", D1, "TEMP", "1", D1, i) for i in range(1, 4)]
    return staged_rows(spark, rows)


def test_quality_monitor_resumes_without_double_counting(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    master = master_rows(spark, [f"DVC{i:09d}" for i in range(1, 30)])
    batch_one(spark).write.parquet(f"{src}/a")

    def stream():
        return jobs.file_stream(spark, f"{src}/*", STAGING_SCHEMA)

    jobs.quality_monitor(stream(), master, out, ck)
    first = {r["logical_date"]: r["rows"] for r in spark.read.parquet(out).collect()}
    assert first == {dt.date(2026, 6, 10): 22}
    batch_two(spark).write.parquet(f"{src}/b")
    jobs.quality_monitor(stream(), master, out, ck)
    jobs.quality_monitor(stream(), master, out, ck)
    got = {r["logical_date"]: (r["rows"], r["critical_null_rows"], r["orphan_rows"]) for r in spark.read.parquet(out).collect()}
    whole = q.flag_rules(batch_one(spark).unionByName(batch_two(spark)), master)
    want = {r["logical_date"]: (r["rows"], r["c"], r["o"]) for r in whole.groupBy("logical_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(q.FLAG_CRITICAL).alias("c"), F.count_if(q.FLAG_ORPHAN).alias("o")).collect()}
    assert got == want == {dt.date(2026, 6, 10): (25, 2, 1), dt.date(2026, 6, 11): (10, 0, 0)}


def test_reject_feed_emits_each_record_once(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    master = master_rows(spark, [f"DVC{i:09d}" for i in range(1, 30)])
    batch_one(spark).write.parquet(f"{src}/a")
    jobs.reject_feed(jobs.file_stream(spark, f"{src}/*", STAGING_SCHEMA), master, out, ck)
    jobs.reject_feed(jobs.file_stream(spark, f"{src}/*", STAGING_SCHEMA), master, out, ck)
    got = sorted((r["source_row"], r["reject_reason"]) for r in spark.read.parquet(out).collect())
    assert got == [(21, "CRITICAL_NULL"), (22, "CRITICAL_NULL"), (22, "ORPHAN_DEVICE")]


def test_catch_up_stages_only_new_files(spark, tmp_path):
    src, ck = str(tmp_path / "inbox"), str(tmp_path / "ck")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    master = master_rows(spark, [f"DVC{i:09d}" for i in range(1, 10)])
    schema = "path string, modificationTime timestamp_ntz, length bigint, content binary"
    first = {k: v for k, v in FILES.items() if "gw0001" in k or "gw0004" in k or "gw0008" in k}
    files_df(spark, first).write.parquet(f"{src}/a")

    def stream():
        return jobs.file_stream(spark, f"{src}/*", spark.createDataFrame([], schema).schema)

    jobs.catch_up(stream(), wh, master, ck, NOW)
    second = {"inbox/gw0002/telemetry_2026-06-15.csv": FILES["inbox/gw0002/telemetry_2026-06-15.csv"]}
    files_df(spark, second).write.parquet(f"{src}/b")
    jobs.catch_up(stream(), wh, master, ck, NOW + dt.timedelta(days=1))
    log = {r["path"].split("/")[1]: (r["status"], r["staged_rows"]) for r in spark.read.parquet(wh.file_log_path).collect()}
    assert log == {"gw0001": ("staged", 5), "gw0004": ("refused", 0), "gw0008": ("empty", 0), "gw0002": ("staged", 1)}
    staged = wh.staging()
    assert staged.count() == 6  # the second run kept the first file's rows and added one
    stamps = {r["source_file"].split("/")[1]: r["ingestion_ts"] for r in staged.select("source_file", "ingestion_ts").distinct().collect()}
    assert stamps == {"gw0001": NOW, "gw0002": NOW + dt.timedelta(days=1)}
    # Known devices with valid values: DVC1, DVC2 (quoted type), DVC4 (multi-line type), DVC6.
    # DVC3 lacks event_type and ' DVC5' is an orphan.
    assert sorted(r["device_id"] for r in wh.core().collect()) == [
        "DVC000000001", "DVC000000002", "DVC000000004", "DVC000000006"]


def test_stream_core_upsert_equals_the_batch_merge(spark, data_dir):
    import os

    from strata.functions.audit import audit_timestamp
    from strata.operators import core as core_ops
    from strata.sources.tables import CORE_SCHEMA, read_table
    from strata.streaming.queries import stream_core_upsert

    folder = os.path.join(data_dir, "sf0.001")
    got = stream_core_upsert(spark, folder, NOW)
    core = read_table(spark, folder, "core_telemetry")
    staged = read_table(spark, folder, "telemetry_raw")
    winners = core_ops.core_winners(staged, read_table(spark, folder, "device_master"), audit_timestamp(NOW))
    want = core_ops.upsert(core, winners)
    cols = [f.name for f in CORE_SCHEMA.fields if f.name != "updated_at"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_a_batch_delivered_again_changes_nothing(spark, warehouse):
    from strata.streaming.jobs import merge_arrivals

    master = master_rows(spark, ["A", "B"])
    row = lambda device, hour, value, day, n: (device, f"2026-06-01 0{hour}:00:00", "2026-06-01", "TEMP", value, day, n)
    first = staged_rows(spark, [row("A", 1, "1", "2026-06-01", 1), row("B", 1, "2", "2026-06-01", 2), row(None, 1, "2", "2026-06-01", 3)])
    second = staged_rows(spark, [row("A", 1, "3", "2026-06-02", 1), row("A", 2, "4", "2026-06-01", 4)])
    for batch_id, batch in ((0, first), (0, first), (1, second), (1, second)):
        merge_arrivals(warehouse, batch, batch_id, master, NOW)
    assert warehouse.arrivals().count() == 5
    assert sorted((r["device_id"], r["event_timestamp"].hour, int(r["metric_value"])) for r in warehouse.core().collect()) == [("A", 1, 3), ("A", 2, 4), ("B", 1, 2)]


def test_empty_day_is_logged_with_zeros(spark, warehouse):
    from strata.plans.pipeline import validate_day

    validate_day(warehouse, staged_rows(spark, []), master_rows(spark, ["A"]), "2026-06-01", now=NOW)
    (row,) = warehouse.run_log().collect()
    assert (row["total_rows"], row["null_ratio"], row["rejected_rows"], row["passed"]) == (0, 0.0, 0, True)
