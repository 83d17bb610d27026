"""Staging schema drift: new columns, evolution, binding by name, lineage."""

from __future__ import annotations

import datetime as dt

from strata.operators import schema


def test_new_columns_evolve_and_align(spark):
    table = spark.createDataFrame([("a", "1")], "device_id string, metric_value string")
    batch = spark.createDataFrame([("2", "b", "fw")], "metric_value string, device_id string, firmware string")
    assert [r["name"] for r in schema.schema_diff(spark, table, batch).collect()] == ["firmware"]
    evolved = schema.schema_evolve(table, batch)
    assert evolved.columns == ["device_id", "metric_value", "firmware"]
    assert evolved.first()["firmware"] is None
    aligned = schema.align_by_name(batch, evolved.columns + ["rssi"])
    assert aligned.columns == ["device_id", "metric_value", "firmware", "rssi"]
    assert tuple(aligned.first()) == ("b", "2", "fw", None)


def test_case_counts_in_names(spark):
    table = spark.createDataFrame([("a",)], "device_id string")
    batch = spark.createDataFrame([("a",)], "Device_ID string")
    assert schema.new_columns(table.columns, batch.columns) == ["Device_ID"]


def test_lineage_uses_one_instant(spark):
    now = dt.datetime(2026, 6, 16, 4, 30)
    df = schema.add_lineage(spark.range(3), "2026-06-15", now, "inbox/gw0001/telemetry_2026-06-15.csv")
    rows = df.collect()
    assert {(r["logical_date"], r["ingestion_ts"], r["source_file"]) for r in rows} == {
        (dt.date(2026, 6, 15), now, "inbox/gw0001/telemetry_2026-06-15.csv")}


def test_layer_init_makes_empty_tables_and_is_repeatable(spark, warehouse):
    warehouse.layer_init().layer_init()
    assert warehouse.core().count() == 0
    assert warehouse.rejects().count() == 0
    assert warehouse.staging().count() == 0
    assert warehouse.run_log().count() == 0
    from pyspark.sql import functions as F
    row = spark.range(1).select(F.lit("run-1").alias("run_id"), F.lit(3).alias("staged_rows"))
    warehouse.run_log_append(row)
    warehouse.run_log_append(row)  # a replayed run replaces its own rows
    assert [(r["run_id"], r["staged_rows"]) for r in warehouse.run_log().collect()] == [("run-1", 3)]


def test_exclude_rejected_matches_null_keys(spark):
    from strata.operators.quality import exclude_rejected
    import datetime as dt
    d = dt.date(2026, 6, 10)
    cols = "logical_date date, device_id string, event_timestamp string, event_type string"
    staged = spark.createDataFrame([(d, "A", "t", None), (d, "A", "t", "TEMP"), (d, None, "t", "TEMP")], cols)
    rejects = spark.createDataFrame([(d, "A", "t", None), (d, None, "t", "TEMP")], cols)
    assert [tuple(r) for r in exclude_rejected(staged, rejects).collect()] == [(d, "A", "t", "TEMP")]


def test_master_reads_the_newest_committed_version(spark, warehouse):
    import os

    from conftest import master_rows
    warehouse.master_write(master_rows(spark, ["DVC000000001"]))
    warehouse.master_write(master_rows(spark, ["DVC000000001", "DVC000000002"]))
    os.makedirs(os.path.join(warehouse.master_root.replace("file:", ""), "v=99999999999999999999-broken"))
    assert sorted(r["device_id"] for r in warehouse.master().collect()) == ["DVC000000001", "DVC000000002"]
