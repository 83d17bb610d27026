"""Parsing landing CSV files: header checks, '' versus NULL, quoting, line ends, and the BOM."""

from __future__ import annotations

import datetime as dt

from strata.sources import landing

T0 = dt.datetime(2026, 6, 16, 2, 0)

# Made-up landing files for the test; contents are invented.
FILES = {
    "inbox/gw0001/telemetry_2026-06-15.csv": (
        "device_id,event_timestamp,event_date,event_type,metric_value\n"
        "DVC000000001,2026-06-15 01:00:00,2026-06-15,TEMP,21.5\n"
        "DVC000000002,2026-06-15 02:00:00,2026-06-15,\"TEMP,\"\"x\"\"\",\n"
        "DVC000000003,2026-06-15 03:00:00,2026-06-15\n"
        "DVC000000004,2026-06-15 04:00:00,2026-06-15,\"multi\nline\",1,surplus\n"
        "\n"
        " DVC000000005,2026-06-15 05:00:00,2026-06-15, ,\n"
    ).encode(),
    "inbox/gw0002/telemetry_2026-06-15.csv": (
        "﻿metric_value,event_type,event_date,event_timestamp,device_id,firmware\r\n"
        "7.5,HUMIDITY,2026-06-15,2026-06-15 06:00:00,DVC000000006,fw-1.0\r\n"
    ).encode("utf-8"),
    "inbox/gw0003/telemetry_2026-06-15.csv": b"device_id,event_timestamp,event_date,metric_value\nDVC000000007,2026-06-15 07:00:00,2026-06-15,3\n",
    "inbox/gw0004/telemetry_2026-06-15.csv": b"device_id,event_timestamp,Device_ID,event_type,metric_value\nA,B,C,D,E\n",
    "inbox/gw0005/telemetry_2026-06-15.csv": b"device_id,event_timestamp,event_date,logical_date\nA,B,C,D\n",
    "inbox/gw0006/telemetry_2026-06-15.csv": b"device_id,device_id,event_date\nA,B,C\n",
    "inbox/gw0007/telemetry_2026-06-15.csv": b"device_id,event_timestamp,event_date,event_type,metric_value\n",
    "inbox/gw0008/telemetry_2026-06-15.csv": b"",
}


def files_df(spark, files=FILES):
    rows = [(p, T0, len(c), bytearray(c)) for p, c in files.items()]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp_ntz, length bigint, content binary")


def test_verdicts(spark):
    got = {r["path"].split("/")[1]: (r["status"], r["records"])
           for r in landing.file_verdicts(landing.parse_files(files_df(spark))).collect()}
    assert got == {
        "gw0001": ("staged", 5), "gw0002": ("staged", 1), "gw0003": ("staged", 1),
        "gw0004": ("refused", 1), "gw0005": ("refused", 1), "gw0006": ("refused", 1),
        "gw0007": ("empty", 0), "gw0008": ("empty", 0),
    }


def test_records_bind_by_name(spark):
    rows = landing.csv_scan(files_df(spark)).collect()
    got = {(r["path"].split("/")[1], r["record"]): tuple(r[c] for c in (
        "device_id", "event_timestamp", "event_date", "event_type", "metric_value", "firmware")) for r in rows}
    assert got == {
        ("gw0001", 1): ("DVC000000001", "2026-06-15 01:00:00", "2026-06-15", "TEMP", "21.5", None),
        ("gw0001", 2): ("DVC000000002", "2026-06-15 02:00:00", "2026-06-15", 'TEMP,"x"', "", None),
        ("gw0001", 3): ("DVC000000003", "2026-06-15 03:00:00", "2026-06-15", None, None, None),
        ("gw0001", 4): ("DVC000000004", "2026-06-15 04:00:00", "2026-06-15", "multi\nline", "1", None),
        ("gw0001", 5): (" DVC000000005", "2026-06-15 05:00:00", "2026-06-15", " ", "", None),
        ("gw0002", 1): ("DVC000000006", "2026-06-15 06:00:00", "2026-06-15", "HUMIDITY", "7.5", "fw-1.0"),
        ("gw0003", 1): ("DVC000000007", "2026-06-15 07:00:00", "2026-06-15", None, "3", None),
    }


def test_headers_listed_in_order_for_files_with_records(spark):
    rows = landing.csv_headers(files_df(spark)).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["path"].split("/")[1], []).append((r["position"], r["name"]))
    assert by_file["gw0002"][0] == (1, "metric_value")
    assert by_file["gw0006"] == [(1, "device_id"), (2, "device_id"), (3, "event_date")]
    assert "gw0007" not in by_file and "gw0008" not in by_file


def test_header_verdict_rules():
    assert landing.header_verdict(["a", "A"], True) == "refused"
    assert landing.header_verdict(["a", "source_row"], True) == "refused"
    assert landing.header_verdict(["a", "b"], False) == "empty"
    assert landing.header_verdict(None, False) == "empty"
    assert landing.header_verdict(["a", "b"], True) == "staged"


def test_staging_from_files_adds_new_columns(spark, warehouse):
    from strata.plans.pipeline import stage_landing_files
    day1 = {k: v for k, v in FILES.items() if "gw0001" in k}
    stage_landing_files(warehouse, files_df(spark, day1), T0)
    later = {"inbox/gw0002/telemetry_2026-06-16.csv": FILES["inbox/gw0002/telemetry_2026-06-15.csv"]}
    out = stage_landing_files(warehouse, files_df(spark, later), T0).collect()
    assert [(r["status"], r["staged_rows"]) for r in out] == [("staged", 1)]
    staged = warehouse.staging()
    assert "firmware" in staged.columns
    by_day = {r["logical_date"]: r["n"] for r in staged.groupBy("logical_date").agg(
        __import__("pyspark.sql.functions", fromlist=["count"]).count("firmware").alias("n")).collect()}
    assert by_day == {dt.date(2026, 6, 15): 0, dt.date(2026, 6, 16): 1}


def test_reading_an_inbox_folder(spark, tmp_path):
    for path, content in FILES.items():
        target = tmp_path / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    files = landing.read_inbox(spark, str(tmp_path / "inbox"))
    # Spark's file scan leaves out the zero-byte file.
    assert files.count() == len(FILES) - 1
    rows = landing.csv_scan(files).collect()
    assert len(rows) == 7
    assert {r["path"].rsplit("/", 2)[-2] for r in rows} == {"gw0001", "gw0002", "gw0003"}


def test_odd_headers_and_undated_files(spark, warehouse):
    """Made-up headers that a table cannot hold as they are: each keeps its own values, in any order of arrival."""
    from strata.plans.pipeline import added_values, stage_parsed_files
    names = ["firmware", "Firmware", "fw.version", "fw`x`", "", "é", "é", "path", "logical date"]
    files = {f"inbox/gw{i:04}/telemetry_2026-06-{15 + i % 2}.csv": f'device_id,"{n}",rssi\nD{i},{i},\nD{i}\n'.encode() for i, n in enumerate(names)}
    files |= {"inbox/gw1/telemetry_latest.csv": b"device_id,other\nA,1\n", "inbox/gw1/telemetry_2026-02-30.csv": b"device_id\nA\n"}
    got = set()
    for some in (dict(list(files.items())[:3]), dict(list(files.items())[3:])):
        parsed = landing.parse_files(files_df(spark, some)).checkpoint()
        outcomes = {r["path"]: (r["status"], r["staged_rows"]) for r in stage_parsed_files(warehouse, parsed, T0, keep_other_files=True).collect()}
        got |= {tuple(r) for r in added_values(warehouse, parsed).collect()}
    assert outcomes["inbox/gw1/telemetry_latest.csv"] == outcomes["inbox/gw1/telemetry_2026-02-30.csv"] == ("undated", 0)
    want = set()
    for i, n in enumerate(names):
        path = f"inbox/gw{i:04}/telemetry_2026-06-{15 + i % 2}.csv"
        want |= {(path, 1, n, str(i)), (path, 2, n, None), (path, 1, "rssi", ""), (path, 2, "rssi", None)}
    assert got == want
    assert warehouse.staging().count() == 2 * len(names)
    assert {h for h in warehouse.staging_headers().values()} == {*names, "rssi"}
