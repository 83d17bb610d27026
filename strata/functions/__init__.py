"""Column expressions: blank tests, strict parsers for Core's types, audit clocks."""

from strata.functions.audit import audit_timestamp
from strata.functions.parsing import (
    canonical_event_type,
    metric_is_invalid,
    parse_date,
    parse_metric,
    parse_timestamp,
)
from strata.functions.predicates import any_blank, is_blank, is_present

__all__ = [
    "any_blank", "audit_timestamp", "canonical_event_type", "is_blank", "is_present",
    "metric_is_invalid", "parse_date", "parse_metric", "parse_timestamp",
]
