"""Physical plans: filters reach the scan, rules stay in the JVM, nothing is a cartesian product."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from strata.functions.audit import audit_timestamp
from strata.operators import core as core_ops
from strata.operators import quality as q
from strata.plans import staging_reports
from strata.plans.pipeline import backfill_core
from strata.sources.tables import CORE_SCHEMA, read_table


def plan(df) -> str:
    """The formatted physical plan, as explain() prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_classification_plan_has_no_python_and_no_cartesian(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    staged = read_table(spark, folder, "telemetry_raw")
    master = read_table(spark, folder, "device_master")
    text = plan(core_ops.dedup_latest(core_ops.valid_loadable_rows(staged, master)))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "Cartesian" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("job", [
    lambda staged, master: core_ops.dedup_latest(core_ops.valid_loadable_rows(staged, master)),
    staging_reports.fate_ledger,
    lambda staged, master: backfill_core(staged.sparkSession.createDataFrame([], CORE_SCHEMA), staged, master,
                                         "2026-06-01", "2026-06-30", audit_timestamp(None)),
])
def test_staged_rows_are_shuffled_once(spark, data_dir, job):
    staged, master = (read_table(spark, f"{data_dir}/sf0.001", t) for t in ("telemetry_raw", "device_master"))
    # A merge reads its batch twice; Spark runs the shuffle that both reads share once.
    by_key = {re.sub(r"#\d+", "", p) for p in re.findall(r"hashpartitioning\(.*?event_type.*?\)", plan(job(staged, master)))}
    assert by_key == {"hashpartitioning(device_id, ts_typed, event_type, 8)"}


def test_day_filter_is_pushed_to_the_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    staged = read_table(spark, folder, "telemetry_raw").where("logical_date = date'2026-06-03'")
    text = plan(q.flag_rules(staged, read_table(spark, folder, "device_master")))
    assert "PushedFilters: [IsNotNull(logical_date), EqualTo(logical_date," in text


def test_warehouse_day_read_prunes_partitions(spark, warehouse, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    warehouse.staging_write_days(read_table(spark, folder, "telemetry_raw"))
    df = warehouse.partition_scan(warehouse.staging(), "2026-06-03")
    text = plan(df)
    assert "PartitionFilters: [isnotnull(logical_date" in text
    assert df.count() == read_table(spark, folder, "telemetry_raw").where("logical_date = date'2026-06-03'").count()
