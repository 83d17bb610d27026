"""Quality rules on staged rows: blank critical fields, unknown devices, suppression, gate.

A staged row breaks `CRITICAL_NULL` when a critical field is NULL or '', and
`ORPHAN_DEVICE` when its non-blank device id is not exactly a master id. The
rules are independent, so one row can give two reject records. A good row is
*suppressed* when a rejected row of the same logical date has the same raw
key (NULL matching NULL): the load excludes by key, not by row.

All rules are joins, aggregates and windows over one key. The device master is a dimension and
joins without a shuffle when the planner's size check allows a broadcast;
rows of one day and raw key meet in one shuffle of the staged rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.config import DEFAULT, REASON_CRITICAL_NULL, REASON_ORPHAN, LoadConfig
from strata.functions.predicates import any_blank, is_present

FLAG_CRITICAL = "is_critical_null"
FLAG_ORPHAN = "is_orphan"
FLAG_REJECTED = "is_rejected"
FLAG_SUPPRESSED = "is_suppressed"


def critical_null(cfg: LoadConfig = DEFAULT) -> Column:
    """The blank-critical-field predicate."""
    return any_blank(cfg.critical_columns)


def present_key_filter(staged: DataFrame, key: str = "device_id") -> DataFrame:
    """Rows whose key is neither NULL nor ''; a blank device is never an orphan."""
    return staged.where(is_present(key))


def known_devices(master: DataFrame, key: str = "device_id") -> DataFrame:
    """Distinct master ids, the build side of every orphan check."""
    return master.select(F.col(key).alias("_known_id")).where(F.col("_known_id").isNotNull()).distinct()


def orphan_rows(staged: DataFrame, master: DataFrame, key: str = "device_id") -> DataFrame:
    """Rows with a non-blank device id that is exactly no master id (case and spaces count)."""
    known = known_devices(master, key)
    return present_key_filter(staged, key).join(known, F.col(key) == F.col("_known_id"), "left_anti")


def flag_rules(staged: DataFrame, master: DataFrame, cfg: LoadConfig = DEFAULT) -> DataFrame:
    """Adds is_critical_null, is_orphan and is_rejected to every staged row."""
    key = cfg.device_column
    known = known_devices(master, key).withColumn("_known", F.lit(True))
    joined = staged.join(known, F.col(key) == F.col("_known_id"), "left")
    return (
        joined.withColumn(FLAG_CRITICAL, critical_null(cfg))
        .withColumn(FLAG_ORPHAN, is_present(key) & F.col("_known").isNull())
        .withColumn(FLAG_REJECTED, F.col(FLAG_CRITICAL) | F.col(FLAG_ORPHAN))
        .drop("_known_id", "_known")
    )


def _null_safe_match(left_cols: list[str], right_prefix: str) -> Column:
    return reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(right_prefix + c)) for c in left_cols))


def flag_suppressed(flagged: DataFrame, cfg: LoadConfig = DEFAULT, derived: tuple[str, ...] = ()) -> DataFrame:
    """Adds is_suppressed: not rejected, but sharing its day and raw key with a rejected row.

    The rows are read and shuffled once. `derived` names columns that follow from the raw key; rows
    that are already partitioned by some of them and the key are not shuffled again.
    """
    same_key = Window.partitionBy(*dict.fromkeys([*derived, "logical_date", *cfg.raw_key]))
    return flagged.withColumn(FLAG_SUPPRESSED, ~F.col(FLAG_REJECTED) & F.max(FLAG_REJECTED).over(same_key))


def flag_loadable(flagged: DataFrame) -> DataFrame:
    """Adds is_loadable: breaks nothing and is not suppressed."""
    return flagged.withColumn("is_loadable", ~F.col(FLAG_REJECTED) & ~F.col(FLAG_SUPPRESSED))


def classify(staged: DataFrame, master: DataFrame, cfg: LoadConfig = DEFAULT) -> DataFrame:
    """Staged rows with every rule flag and `is_loadable`."""
    return flag_loadable(flag_suppressed(flag_rules(staged, master, cfg), cfg))


def exclude_rejected(staged: DataFrame, rejects: DataFrame, cfg: LoadConfig = DEFAULT) -> DataFrame:
    """Staged rows whose day and raw key match no reject record (NULL matching NULL).

    The anti join against stored Rejects, for loads that read the Rejects
    table instead of recomputing the rules. The reject keys are reduced to
    distinct tuples first; Spark plans the null-safe keys as a hash join.
    """
    cols = ["logical_date", *cfg.raw_key]
    keys = rejects.select(*cols).distinct().select(*[F.col(c).alias("_rk_" + c) for c in cols])
    return staged.join(keys, _null_safe_match(cols, "_rk_"), "left_anti")


def reject_count(rejects: DataFrame) -> DataFrame:
    """Reject records per logical date (records, not distinct source rows): (logical_date, rejected_rows)."""
    return rejects.groupBy("logical_date").agg(F.count(F.lit(1)).alias("rejected_rows"))


def reject_payload(records: DataFrame, run_id: str, fields: list[str]) -> DataFrame:
    """Reject records with the whole source row as compact JSON (NULL written as null) and a run id."""
    payload = F.to_json(
        F.struct(*[(F.col(c) if c in records.columns else F.lit(None).cast("string")).alias(c) for c in fields]),
        {"ignoreNullFields": "false"},
    )
    return records.withColumns({"run_id": F.lit(run_id), "payload": payload})


def reject_records(flagged: DataFrame) -> DataFrame:
    """One record per broken rule: CRITICAL_NULL and ORPHAN_DEVICE rows, as one UNION ALL.

    Written as a single pass that emits 0, 1 or 2 records per row, instead of
    two scans of Staging.
    """
    reasons = F.filter(
        F.array(
            F.when(F.col(FLAG_CRITICAL), F.lit(REASON_CRITICAL_NULL)),
            F.when(F.col(FLAG_ORPHAN), F.lit(REASON_ORPHAN)),
        ),
        lambda r: r.isNotNull(),
    )
    return flagged.where(F.col(FLAG_REJECTED)).withColumn("reject_reason", F.explode(reasons))


def day_metrics(flagged: DataFrame) -> DataFrame:
    """Per logical date: source_files, total_rows, null_rows, orphan_rows, rejected_rows,
    suppressed_rows, invalid_rows (loadable rows that do not type) and null_ratio.

    Counts are taken per (logical_date, source_file) first, so the distinct
    file count needs no second pass; the roll-up to days is tiny. rejected_rows
    counts records, so a row breaking both rules counts twice.
    """
    suppressed = (
        F.count_if(F.col(FLAG_SUPPRESSED)) if FLAG_SUPPRESSED in flagged.columns else F.lit(0).cast("bigint")
    )
    invalid = (
        F.count_if(F.col("is_loadable") & F.col("is_invalid"))
        if "is_invalid" in flagged.columns and "is_loadable" in flagged.columns else F.lit(0).cast("bigint")
    )
    per_file = flagged.groupBy("logical_date", "source_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(FLAG_CRITICAL)).alias("null_rows"),
        F.count_if(F.col(FLAG_ORPHAN)).alias("orphan_rows"),
        suppressed.alias("suppressed_rows"),
        invalid.alias("invalid_rows"),
    )
    counts = ("total_rows", "null_rows", "orphan_rows", "suppressed_rows", "invalid_rows")
    out = per_file.groupBy("logical_date").agg(
        F.count(F.col("source_file")).alias("source_files"),
        *[F.sum(c).cast("bigint").alias(c) for c in counts],
    )
    return out.withColumns({
        "rejected_rows": F.col("null_rows") + F.col("orphan_rows"),
        "null_ratio": null_ratio(F.col("null_rows"), F.col("total_rows")),
    })


def null_ratio(null_rows: Column, total_rows: Column) -> Column:
    """null_rows / total_rows, or 0.0 for an empty day."""
    return F.coalesce(F.try_divide(null_rows.cast("double"), total_rows.cast("double")), F.lit(0.0))


def gate_passed(ratio: Column, max_null_ratio: float) -> Column:
    """A day fails only when its ratio is strictly above the threshold; exactly the threshold passes."""
    return ~(ratio > F.lit(max_null_ratio))


def quality_gate(metrics: DataFrame, max_null_ratio: float = 0.05) -> DataFrame:
    """Adds passed, null_pct and threshold_pct to per-day metrics."""
    return metrics.withColumns({
        "passed": gate_passed(F.col("null_ratio"), max_null_ratio),
        "null_pct": F.col("null_ratio") * F.lit(100.0),
        "threshold_pct": F.lit(max_null_ratio * 100.0),
    })


def not_null_check(df: DataFrame, cols: tuple[str, ...], group: str | None = None) -> DataFrame:
    """Per column (and group), the number of NULLs: (group?, column_name, violations)."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    grouped = df.groupBy(group).agg(*aggs) if group else df.agg(*aggs)
    ids = [group] if group else []
    return grouped.unpivot(ids, list(cols), "column_name", "violations")


def unique_key_check(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Keys held by more than one row, with their count n."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
