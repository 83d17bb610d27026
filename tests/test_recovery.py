"""Recovered orphans, completeness findings and the bulk export."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import NOW, master_rows, staged_rows
from strata.plans.pipeline import backfill
from strata.plans.recovery import load_completeness, replay_recovered
from strata.sources.bulk_text import read_copy_files, write_copy_files
from strata.sources.tables import CORE_COLUMNS, CORE_SCHEMA, Warehouse, read_table

JUNE = ("2026-06-01", "2026-06-30")


def _same(a, b):
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_replay_equals_a_backfill_with_the_refreshed_master(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    staged, master, core = (read_table(spark, folder, t) for t in ("telemetry_raw", "device_master", "core_telemetry"))
    known = master.where(F.crc32("device_id") % 4 != 0)  # a quarter of the devices becomes known later
    later, once = (Warehouse(spark, str(tmp_path / name)) for name in ("later", "once"))
    for wh in (later, once):
        wh.core_from(core)
    backfill(later, staged, known, *JUNE, NOW)
    rows = replay_recovered(later, known, master, *JUNE, NOW)
    backfill(once, staged, master, *JUNE, NOW)
    assert rows.count() > 0 and _same(later.core(), once.core()) and _same(later.rejects(), once.rejects())
    # A second replay writes the same rows, now over their own keys.
    again = replay_recovered(later, known, master, *JUNE, NOW)
    assert again.where("not replaced").count() == 0 and _same(again.drop("replaced"), rows.drop("replaced")) and _same(later.core(), once.core())
    assert replay_recovered(later, master, master, *JUNE, NOW).count() == 0 and _same(later.core(), once.core())


def test_all_findings_occur(spark):
    ok = lambda device, day: (device, f"{day} 01:00:00", day, "TEMP", "1", day, 1)
    days = [f"2026-06-0{k}" for k in range(1, 6)]
    staged = staged_rows(spark, [ok("A", d) for d in days[:4]])
    held = [(r["device_id"], dt.datetime.fromisoformat(r["event_timestamp"]), r["logical_date"], "TEMP", None, r["logical_date"], NOW) for r in staged.collect()]
    # The second day's reading is there under a later date; the third's is missing, beside another row of that date.
    held[1] = (*held[1][:5], dt.date(2026, 6, 3), NOW)
    core = spark.createDataFrame([held[0], held[1], held[3]], CORE_SCHEMA)
    runs = [(dt.date.fromisoformat(d), "upsert_core", "failed" if d == days[3] else "success") for d in days] + [(dt.date(2026, 6, 4), "validate_data", "success"), (dt.date(2026, 6, 4), "upsert_core", None)]
    found = load_completeness(spark.createDataFrame(runs, "logical_date date, task_id string, state string"), core, staged, master_rows(spark, ["A"]))
    assert {str(r[0]): tuple(r)[1:] for r in found.collect()} == {
        days[0]: (True, 1, 1, 0, "COMPLETE"), days[1]: (True, 0, 1, 0, "NO_DATA"), days[2]: (True, 1, 1, 1, "INCOMPLETE"),
        days[3]: (False, 1, 1, 0, "NOT_SUCCEEDED"), days[4]: (True, 0, 0, 0, "NO_DATA")}


def _undo(field):
    if field == "\\N":
        return None
    out, signs = [], iter(field)
    for sign in signs:
        out.append({"\\": "\\", "t": "\t", "n": "\n", "r": "\r"}[next(signs)] if sign == "\\" else sign)
    return "".join(out)


def _read(line):
    device, at, day, kind, metric, logical, updated = map(_undo, line.split("\t"))
    assert metric is None or (len(metric.partition(".")[2]) == 9 and "E" not in metric)
    assert len(at) == len(updated) == 26
    return (device, dt.datetime.fromisoformat(at), dt.date.fromisoformat(day), kind, metric and Decimal(metric), dt.date.fromisoformat(logical), dt.datetime.fromisoformat(updated))


def test_exported_lines_give_back_core(spark, data_dir, tmp_path):
    core = read_table(spark, f"{data_dir}/sf0.01", "core_telemetry").select(*CORE_COLUMNS)
    odd = [(text, dt.datetime(2026, 6, 1, 0, 0, 0, micro), dt.date(2026, 6, 1), text[::-1], metric, dt.date(2026, 6, 1), NOW)
           for text in ("a\\b\tc\nd\r\n", "\\N", "", "\\", "é \u0085\0", "\"q\", 'x'") for micro in (0, 120) for metric in (None, Decimal("-1E-9"), Decimal(0), Decimal("9" * 29 + ".5"))]
    core = core.unionByName(spark.createDataFrame(odd, CORE_SCHEMA))
    write_copy_files(core, str(tmp_path / "out"))
    lines = read_copy_files(spark, str(tmp_path / "out")).collect()
    back = [_read(r["line"]) for r in lines]
    assert all(r["logical_date"] == row[5] for r, row in zip(lines, back))
    assert _same(spark.createDataFrame(back, CORE_SCHEMA), core)
