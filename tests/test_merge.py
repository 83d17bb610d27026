"""The keyed merge, the mart and the completeness check: what they return, and how often they read and shuffle rows."""

from __future__ import annotations

import re

import pytest

from strata.operators.core import upsert
from strata.plans.core_reports import curated_daily
from strata.plans.recovery import load_completeness
from strata.sources.tables import CORE_PLACE, read_table, with_place
from test_plans import plan

KEY = ("a", "b")


def _shuffles(df) -> list[str]:
    return [re.sub(r"#\d+", "", p) for p in re.findall(r"Arguments: (hashpartitioning\(.*?\)), [A-Z_]+", plan(df))]


@pytest.mark.parametrize("together", [(), ("a",)])
def test_merge_replaces_whole_keys_only(spark, together):
    target = spark.createDataFrame([(1, 1, "old"), (1, 2, "old"), (1, 2, "old"), (2, None, "old"), (None, 1, "old")], "a int, b int, v string")
    batch = spark.createDataFrame([(None, 1, 1), ("new", 3, 3), ("new", 2, None)], "v string, a int, b int")
    found = sorted(map(tuple, upsert(target, batch, KEY, together).collect()), key=str)
    assert found == sorted([(1, 1, None), (1, 2, "old"), (1, 2, "old"), (2, None, "old"), (2, None, "new"), (None, 1, "old"), (3, 3, "new")], key=str)


def test_merged_rows_are_shuffled_once_to_where_they_are_written(spark, data_dir):
    core = with_place(read_table(spark, f"{data_dir}/sf0.001", "core_telemetry"))
    merged = upsert(core, core.where("metric_value > 1"), together=CORE_PLACE)
    assert _shuffles(merged) == ["hashpartitioning(event_day, day_part, 8)"]


def test_mart_is_shuffled_once_to_where_it_is_written(spark, data_dir):
    core, master = (read_table(spark, f"{data_dir}/sf0.001", t) for t in ("core_telemetry", "device_master"))
    assert [s for s in _shuffles(curated_daily(core, master)) if "event_date" in s] == ["hashpartitioning(event_date, _part, 8)"]


def test_staged_rows_are_written_without_a_shuffle(spark, warehouse, data_dir):
    staged = read_table(spark, f"{data_dir}/sf0.001", "telemetry_raw").repartition(3)
    warehouse.staging_write_days(staged)
    # Each of the three tasks writes its own rows of a day; a shuffle by day would leave one file.
    files = warehouse.staging().selectExpr("logical_date", "_metadata.file_path as f").distinct().groupBy("logical_date").count()
    assert files.agg({"count": "max"}).first()[0] == 3 and warehouse.staging().count() == staged.count()


def test_completeness_reads_core_once(spark, data_dir):
    runs, core, staged, master = (read_table(spark, f"{data_dir}/sf0.001", t) for t in ("task_runs", "core_telemetry", "telemetry_raw", "device_master"))
    assert len(re.findall(r"Location: .*core_telemetry", plan(load_completeness(runs, core, staged, master)))) == 1
