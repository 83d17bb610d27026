"""DuckDB SQL that states, independently of the Spark code, what a job returns.

Each file in a `sql/` folder beside a job module (`strata/plans/sql/`,
`strata/streaming/sql/`) is named after the job it describes and runs over
the job's input tables registered as views under their own names. Columns that
hold the run's clock (updated_at, rejected_at) are NULL there and are left
out of comparisons.
"""

from __future__ import annotations

from importlib import resources

# Columns whose value is the time of the run; comparisons skip them.
AUDIT_COLUMNS = ("updated_at", "rejected_at", "finished_at")


PACKAGES = ("strata.plans", "strata.streaming")


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL, for every job whose result can be stated exactly."""
    out: dict[str, str] = {}
    for package in PACKAGES:
        folder = resources.files(package) / "sql"
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
