"""Reports that count the distinct lines of staged files."""

from __future__ import annotations

import re

import pytest

from conftest import master_rows, staged_rows
from strata.plans import staging_reports
from test_plans import plan

LINES = [1, 1, 2, 63, 64, 65, 128, 5_000_000_000, 0, -1, -64, None, None]


@pytest.fixture()
def folder(spark, tmp_path) -> str:
    reading = ("D1", "2026-06-01 10:00:00", "2026-06-01", "TEMP", "1")
    rows = staged_rows(spark, [(*reading, day, line) for day in ("2026-06-01", "2026-06-02") for line in LINES])
    rows.repartition(3).write.parquet(f"{tmp_path}/telemetry_raw.parquet")
    master_rows(spark, ["D1"]).write.parquet(f"{tmp_path}/device_master.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("report", ["collector_daily_volume", "source_file_lineage"])
def test_lines_are_counted_without_a_group_for_each(spark, folder, report):
    found = getattr(staging_reports, report)(spark, folder)
    assert [(r["rows"], r["lines"]) for r in found.collect()] == [(len(LINES), len(set(LINES)))] * 2
    keys = re.findall(r"^Keys \[\d+\]: .*", plan(found), re.M)
    assert keys and not any("source_row" in k for k in keys)
