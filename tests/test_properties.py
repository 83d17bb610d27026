"""Properties over random small days built from colliding odd values (made up for the test)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import NOW, master_rows, staged_rows
from strata.config import LoadConfig
from strata.operators import core as core_ops
from strata.plans import pipeline as P
from strata.plans.staging_reports import fate_ledger
from strata.sources.tables import CORE_SCHEMA, Warehouse

DEVICES = ["DVC000000001", "DVC000000002", "", None, " DVC000000001", "dvc000000001", "DVC000000009"]
STAMPS = ["2026-06-10 01:00:00", "2026-06-10T01:00:00", "2026-06-10 02:00:00", "", "junk", None]
DATES = ["2026-06-10", "2026-06-09", "", "2026-02-30"]
TYPES = ["TEMP", "temp", "", None]
METRICS = ["1", "2.5", "", "NaN", None]
DAYS = ["2026-06-10", "2026-06-11"]

row = st.tuples(st.sampled_from(DEVICES), st.sampled_from(STAMPS), st.sampled_from(DATES), st.sampled_from(TYPES),
                st.sampled_from(METRICS), st.sampled_from(DAYS), st.integers(1, 4))
days_of_rows = st.lists(row, min_size=1, max_size=25)
SETTINGS = dict(deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@settings(max_examples=6, **SETTINGS)
@given(rows=days_of_rows)
def test_every_row_has_one_fate_and_loaded_rows_are_the_winners(spark, rows):
    staged = staged_rows(spark, rows)
    master = master_rows(spark, ["DVC000000001", "DVC000000002"])
    fates = fate_ledger(staged, master).groupBy("fate").count().collect()
    counts = {r["fate"]: r["count"] for r in fates}
    assert sum(counts.values()) == len(rows)
    winners = core_ops.dedup_latest(core_ops.valid_loadable_rows(staged, master)).count()
    assert counts.get("loaded", 0) == winners


@settings(max_examples=3, **SETTINGS)
@given(rows=days_of_rows)
def test_backfill_equals_days_in_turn_and_reruns_change_nothing(spark, tmp_path_factory, rows):
    staged = staged_rows(spark, rows)
    master = master_rows(spark, ["DVC000000001", "DVC000000002"])
    cfg = LoadConfig(max_null_ratio=1.0)
    seq = Warehouse(spark, str(tmp_path_factory.mktemp("seq")))
    for d in DAYS:
        if staged.where(F.col("logical_date") == F.lit(dt.date.fromisoformat(d))).take(1):
            P.run_day(seq, staged, master, d, NOW, cfg)
    cols = [f.name for f in CORE_SCHEMA.fields if f.name != "updated_at"]
    after_days = sorted(seq.core().select(*cols).collect())
    one = Warehouse(spark, str(tmp_path_factory.mktemp("one")))
    P.backfill(one, staged, master, DAYS[0], DAYS[-1], NOW, cfg)
    assert sorted(one.core().select(*cols).collect()) == after_days
    P.backfill(one, staged, master, DAYS[0], DAYS[-1], NOW + dt.timedelta(hours=1), cfg)
    assert sorted(one.core().select(*cols).collect()) == after_days
    keys = one.core().groupBy("device_id", "event_timestamp", "event_type").count().where("count > 1").count()
    assert keys == 0


@settings(max_examples=5, **SETTINGS)
@given(stamps=st.lists(st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 12, 31)),
                       min_size=1, max_size=40),
       sep=st.sampled_from([" ", "T"]), offset=st.sampled_from(["", "+02:00", "-0530", "Z"]))
def test_timestamps_round_trip(spark, stamps, sep, offset):
    from strata.functions.parsing import parse_timestamp
    texts = [s.strftime(f"%Y-%m-%d{sep}%H:%M:%S.%f") + offset for s in stamps]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r["x"] for r in df.select(parse_timestamp("v").alias("x")).collect()]
    assert got == stamps


@settings(max_examples=5, **SETTINGS)
@given(values=st.lists(st.decimals(min_value=-10**20, max_value=10**20, places=9, allow_nan=False), min_size=1, max_size=40))
def test_metrics_round_trip(spark, values):
    from strata.functions.parsing import parse_metric
    df = spark.createDataFrame([(format(v, "f"),) for v in values], "v string")
    got = [r["x"] for r in df.select(parse_metric("v").alias("x")).collect()]
    assert got == values
