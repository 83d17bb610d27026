"""strata: quality-gated, incremental loading of daily telemetry files on Spark.

Daily CSV files are staged as text with lineage, checked against a device
master, gated on their share of blank critical fields, and merged into a
typed, deduplicated Core table. Every step is a DataFrame plan, so the same
code serves one day, a backfill, or a stream of arriving files.
"""

from strata.config import LoadConfig

__all__ = ["LoadConfig"]
