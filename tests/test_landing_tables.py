"""Landing jobs over the real landing table, against a plain-Python reading of the same files."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re

import pyarrow.parquet as pq
import pytest

from compare import diff
from jobs import job

LINEAGE = {"logical_date", "ingestion_ts", "source_file", "source_row"}
FIELDS = ("device_id", "event_timestamp", "event_date", "event_type", "metric_value", "firmware")
SCALES = ["sf0.001", "sf0.01", "sf0.1"]


def expected(folder):
    """(status, header, records) per path, read with the csv module directly."""
    out = {}
    for rec in pq.read_table(f"{folder}/landing_files.parquet").to_pylist():
        text = rec["content"].decode("utf-8-sig", errors="replace") if rec["content"] else ""
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        header, data = (rows[0], rows[1:]) if rows else (None, [])
        refused = bool(header) and (len({h.lower() for h in header}) < len(header) or any(h in LINEAGE for h in header))
        status = "refused" if refused else ("empty" if not data else "staged")
        out[rec["path"]] = (status, header, data)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_csv_scan_landing(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    want = set()
    for path, (status, header, data) in expected(folder).items():
        if status != "staged":
            continue
        for i, values in enumerate(data, start=1):
            bound = {h: (values[k] if k < len(values) else None) for k, h in enumerate(header)}
            want.add((path, i, *[bound.get(f) for f in FIELDS]))
    got = {(r["path"], r["record"], *[r[f] for f in FIELDS]) for r in job("csv_scan_landing")(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_csv_header_inventory(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    want = {(p, i, h) for p, (s, header, data) in expected(folder).items() if data for i, h in enumerate(header, start=1)}
    got = {(r["path"], r["position"], r["name"]) for r in job("csv_header_inventory")(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_catch_up_landing_stream(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    want = set()
    for path, (status, header, data) in expected(folder).items():
        day = dt.date.fromisoformat(re.search(r"telemetry_(\d{4}-\d{2}-\d{2})\.csv$", path).group(1))
        want.add((path, day, status, len(data) if status == "staged" else 0))
    got = {(r["path"], r["logical_date"], r["status"], r["staged_rows"])
           for r in job("catch_up_landing_stream")(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_landing_schema_drift(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    base = {"device_id", "event_timestamp", "event_date", "event_type", "metric_value", *LINEAGE}
    seen: dict[str, list] = {}
    for path, (status, header, _) in expected(folder).items():
        if status != "staged":
            continue
        day = dt.date.fromisoformat(re.search(r"telemetry_(\d{4}-\d{2}-\d{2})\.csv$", path).group(1))
        for h in header:
            if h not in base:
                seen.setdefault(h, []).append(day)
    want = {(h, min(d), len(d)) for h, d in seen.items()}
    got = {(r["column_name"], r["first_date"], r["files"]) for r in job("landing_schema_drift")(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_dated_source_lookup(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    files = expected(folder)
    collectors = {m.group(1) for p in files if (m := re.match(r"^inbox/([^/]+)/telemetry_\d{4}-\d{2}-\d{2}\.csv$", p))}
    want = set()
    for c in collectors:
        for k in range(30):
            day = dt.date(2026, 6, 1) + dt.timedelta(days=k)
            path = f"inbox/{c}/telemetry_{day}.csv"
            status = "missing" if path not in files else ("empty" if not files[path][2] else "present")
            want.add((c, day, path, status))
    got = {(r["collector"], r["logical_date"], r["path"], r["status"]) for r in job("dated_source_lookup")(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_stage_evolving_inbox(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    want = {(path, i, h, values[k] if k < len(values) else None)
            for path, (status, header, data) in expected(folder).items() if status == "staged"
            for i, values in enumerate(data, start=1) for k, h in enumerate(header) if h not in FIELDS[:5]}
    got = [tuple(r) for r in job("stage_evolving_inbox")(spark, folder).select("path", "record", "header", "value").collect()]
    assert set(got) == want and len(got) == len(want)


def _rows_of(folder, day):
    for path, (status, header, data) in expected(folder).items():
        if status == "staged" and path.endswith(f"telemetry_{day}.csv"):
            for i, values in enumerate(data, start=1):
                bound = {h: (values[k] if k < len(values) else None) for k, h in enumerate(header)}
                yield (*[bound.get(f) for f in FIELDS], dt.date.fromisoformat(str(day)), path, i)


def test_stage_daily_file(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    columns = [*FIELDS, "logical_date", "source_file", "source_row"]
    days = sorted({re.search(r"(\d{4}-\d{2}-\d{2})\.csv$", p).group(1) for p, (s, _, d) in expected(folder).items() if s == "staged" and d})
    for day in (None, days[0]):
        got = [tuple(r) for r in job("stage_daily_file")(spark, folder, day).select(*columns).collect()]
        assert sorted(map(str, got)) == sorted(map(str, _rows_of(folder, day or days[-1]))) and got
    with pytest.raises(FileNotFoundError):
        job("stage_daily_file")(spark, folder, "2020-01-01")
