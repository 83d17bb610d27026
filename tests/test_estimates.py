"""Approximate reports stay inside their stated error bounds against exact answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from strata.functions.predicates import is_present
from strata.plans.core_reports import approx_metric_quantiles
from strata.plans.staging_reports import approx_distinct_devices_daily
from strata.sources.tables import read_table


def test_distinct_devices_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    est = {r["logical_date"]: r["devices_estimate"] for r in approx_distinct_devices_daily(spark, folder).collect()}
    staged = read_table(spark, folder, "telemetry_raw")
    exact = {r["logical_date"]: r["n"] for r in staged.where(is_present("device_id")).groupBy("logical_date").agg(
        F.countDistinct("device_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n, (day, est[day], n)


def test_quantiles_are_actual_values_near_the_exact_rank(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {(r["event_date"], r["event_type"]): (r["p50"], r["p95"]) for r in approx_metric_quantiles(spark, folder).collect()}
    core = read_table(spark, folder, "core_telemetry").where(F.col("metric_value").isNotNull())
    groups = core.groupBy("event_date", "event_type").agg(
        F.sort_array(F.collect_list(F.col("metric_value").cast("double"))).alias("v")).collect()
    assert len(groups) == len(got)
    for g in groups:
        values = g["v"]
        n = len(values)
        for q, est in zip((0.5, 0.95), got[(g["event_date"], g["event_type"])]):
            assert est in values
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(1.0, 0.01 * n) + 1, (g["event_date"], q, est)
