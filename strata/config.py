"""Load configuration: which columns are critical, what the business key is, and how strict a load is."""

from __future__ import annotations

from dataclasses import dataclass, field

# The five text fields of a telemetry file, in their usual header order.
STANDARD_FIELDS = ("device_id", "event_timestamp", "event_date", "event_type", "metric_value")
# Columns the loader adds to every staged row; a file header may not use these names.
LINEAGE_COLUMNS = ("logical_date", "ingestion_ts", "source_file", "source_row")
# Columns that Staging has before any source adds a column of its own.
BASE_STAGING_COLUMNS = STANDARD_FIELDS + LINEAGE_COLUMNS
# Columns that sources added after staging began.
EVOLVED_COLUMNS = ("firmware", "rssi")
# Core columns that may never hold NULL.
CORE_REQUIRED = ("device_id", "event_timestamp", "event_date", "event_type")
CORE_COLUMNS = (
    "device_id", "event_timestamp", "event_date", "event_type",
    "metric_value", "logical_date", "updated_at",
)

REASON_CRITICAL_NULL = "CRITICAL_NULL"
REASON_ORPHAN = "ORPHAN_DEVICE"
REASON_INVALID = "INVALID_VALUE"


@dataclass(frozen=True)
class LoadConfig:
    """Everything a load needs to know that is not data.

    The defaults describe the telemetry feed; operators take column names from
    here, so another feed with the same shape only needs another config.
    """

    critical_columns: tuple[str, ...] = ("device_id", "event_timestamp", "event_date")
    device_column: str = "device_id"
    # Raw (staged text) columns whose exact values tie a good row to a rejected one.
    raw_key: tuple[str, ...] = ("device_id", "event_timestamp", "event_type")
    # Business key of Core, after typing.
    core_key: tuple[str, ...] = ("device_id", "event_timestamp", "event_type")
    max_null_ratio: float = 0.05
    # "latest": keep the latest delivery per typed key; "fail": refuse a day with repeated keys.
    on_duplicate: str = "latest"
    # "reject": route unparseable rows to Rejects as INVALID_VALUE; "fail": fail the day.
    on_invalid: str = "reject"
    metric_precision: int = 38
    metric_scale: int = 9
    file_name_pattern: str = r"telemetry_(\d{4}-\d{2}-\d{2})\.csv$"
    lineage_columns: tuple[str, ...] = LINEAGE_COLUMNS
    standard_fields: tuple[str, ...] = STANDARD_FIELDS
    extra_required: tuple[str, ...] = field(default_factory=tuple)

    @property
    def metric_type(self) -> str:
        return f"decimal({self.metric_precision},{self.metric_scale})"

    def __post_init__(self) -> None:
        if self.on_duplicate not in ("latest", "fail"):
            raise ValueError(f"on_duplicate must be 'latest' or 'fail', not {self.on_duplicate!r}")
        if self.on_invalid not in ("reject", "fail"):
            raise ValueError(f"on_invalid must be 'reject' or 'fail', not {self.on_invalid!r}")
        if not 0.0 <= self.max_null_ratio <= 1.0:
            raise ValueError("max_null_ratio must lie between 0 and 1")


DEFAULT = LoadConfig()
