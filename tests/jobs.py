"""Name-to-job lookup over the library's job modules, for tests that run jobs by name."""

from __future__ import annotations

from strata.plans import core_reports, device_history, landing_reports, master_reports, pipeline, recovery, report_changes, scheduler_reports, staging_reports
from strata.sources import bulk_text
from strata.streaming import queries as streaming

MODULES = (recovery, report_changes, bulk_text, device_history, staging_reports, core_reports, scheduler_reports, master_reports, landing_reports, pipeline, streaming)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
