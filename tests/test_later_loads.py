"""Files that came late, columns that Core took over, and reports that changed since."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import diff, spark_rows
from conftest import NOW, master_rows, staged_rows
from jobs import job
from strata.plans.pipeline import PROMOTED, backfill, load_files, missed_files
from strata.plans.reference_sql import AUDIT_COLUMNS
from strata.sources.tables import Warehouse, read_table

DAYS = [dt.date(2026, 6, 1) + dt.timedelta(days=k) for k in range(30)]


def test_missed_files_load_as_runs_in_turn(spark, data_dir, warehouse, tmp_path):
    folder = str(tmp_path / "tables")
    tables = {t: read_table(spark, f"{data_dir}/sf0.1", t) for t in ("landing_files", "task_runs", "device_master", "core_telemetry")}
    # For the test, every third file arrives three days later than it did.
    late = F.when(F.crc32("path") % 3 == 0, F.col("modificationTime") + F.expr("interval 3 days")).otherwise(F.col("modificationTime"))
    tables["landing_files"] = tables["landing_files"].withColumn("modificationTime", late)
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    files, runs, master = (read_table(spark, folder, t) for t in ("landing_files", "task_runs", "device_master"))
    missed = missed_files(files, runs, DAYS[0], DAYS[-1])
    dates = sorted({r["logical_date"] for r in missed.collect()})
    assert dates
    warehouse.core_from(read_table(spark, folder, "core_telemetry"))
    load_files(warehouse, files.join(missed.select("path"), "path", "left_anti"), master, DAYS)
    for d in dates:
        load_files(warehouse, files, master, [d])
    cols, got = spark_rows(job("load_missed_files")(spark, folder), AUDIT_COLUMNS)
    _, want = spark_rows(warehouse.core().select(*cols))
    assert got == want, diff(got, want)


def test_promoted_columns_come_from_the_winning_row(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), PROMOTED)
    row = lambda device, day, n, *added: (device, "2026-06-01 01:00:00", "2026-06-01", "TEMP", "1", day, n, *added)
    rows = [row("A", "2026-06-01", 1, "fw1", "5"), row("A", "2026-06-02", 1, None, " -7 "), row("B", "2026-06-01", 1, "", "1.5"),
            row("C", "2026-06-01", 1, "x", "9" * 30), row("D", "2026-06-01", 1, "old", "1"), row("D", "2026-06-01", 2, "new", None)]
    staged = staged_rows(spark, rows, ("firmware", "rssi"))
    backfill(wh, staged, master_rows(spark, "ABCD"), "2026-06-01", "2026-06-02", NOW)
    got = {r["device_id"]: (r["firmware"], r["rssi"]) for r in wh.core().collect()}
    assert got == {"A": (None, -7), "B": ("", None), "C": ("x", None), "D": ("new", None)}
    # A later load of the same event day keeps what other rows have.
    more = staged_rows(spark, [row("E", "2026-06-03", 1, "fw", "3")], ("firmware", "rssi"))
    backfill(wh, more, master_rows(spark, "ABCDE"), "2026-06-03", "2026-06-03", NOW)
    assert {r["device_id"]: (r["firmware"], r["rssi"]) for r in wh.core().collect()} == got | {"E": ("fw", 3)}
