"""Ingest: pick the current version of every run, normalise labels, validate, quarantine.

The run log delivers some runs more than once (exact repeats and later corrections). The current
version of a run is its record with the latest `recorded_at`; records equal in `run_id` and
`recorded_at` are identical, so any of them will do. Validation then splits current versions into
the clean table every report reads and a quarantine listing each broken rule.

Scale: the only shuffle is one hash exchange on `run_id` for the latest-version window. `run_id`
has at most a handful of records, so that key cannot be skewed, and Catalyst prunes the window's
input to the columns the caller finally selects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakwise.config import DEPARTMENTS, DOWNTIME_REASONS, SHIFTS
from leakwise.functions.columns import canonical_label, nan_to_null
from leakwise.schema import DOUBLE_COLUMNS, RUN_COLUMNS

# Names of the validation rules, in reporting order; `rule_checks` gives each rule's test.
# A null value breaks only the rules that mention null.
RULE_NAMES = (
    "missing_date",
    "missing_machine",
    "missing_product",
    "bad_shift",
    "bad_department",
    "bad_downtime_reason",
    "bad_planned_quantity",
    "negative_actual_quantity",
    "negative_downtime",
    "rejection_rate_out_of_range",
)


def normalize(runs: DataFrame) -> DataFrame:
    """Canonical label spellings and NaN turned into null.

    A missing and an unrecognised label both become null; both break the same rule.
    """
    labels = {
        "shift": canonical_label(F.col("shift"), SHIFTS),
        "department": canonical_label(F.col("department"), DEPARTMENTS),
        "downtime_reason": canonical_label(F.col("downtime_reason"), DOWNTIME_REASONS),
    }
    doubles = {c: nan_to_null(F.col(c)) for c in DOUBLE_COLUMNS if c in runs.columns}
    return runs.withColumns({**labels, **doubles})


def current_versions(runs: DataFrame) -> DataFrame:
    """One record per run_id: the one with the latest recorded_at."""
    w = Window.partitionBy("run_id").orderBy(F.col("recorded_at").desc())
    return runs.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def rule_checks() -> list[tuple[str, Column]]:
    """(rule, broken) pairs over a normalised current version."""
    c = F.col
    return [
        ("missing_date", c("date").isNull()),
        ("missing_machine", c("machine_id").isNull()),
        ("missing_product", c("product_id").isNull()),
        ("bad_shift", c("shift").isNull()),
        ("bad_department", c("department").isNull()),
        ("bad_downtime_reason", c("downtime_reason").isNull()),
        ("bad_planned_quantity", c("planned_quantity").isNull() | (c("planned_quantity") <= 0)),
        ("negative_actual_quantity", F.coalesce(c("actual_quantity") < 0, F.lit(False))),
        ("negative_downtime", F.coalesce(c("downtime_hrs") < 0, F.lit(False))),
        (
            "rejection_rate_out_of_range",
            F.coalesce((c("rejection_rate") < 0) | (c("rejection_rate") > 1), F.lit(False)),
        ),
    ]


def is_valid() -> Column:
    """True when a normalised current version breaks no rule."""
    broken = F.lit(False)
    for _, b in rule_checks():
        broken = broken | b
    return ~broken


def current_normalized(runs: DataFrame) -> DataFrame:
    """Current version of every run with labels normalised and NaN removed."""
    return normalize(current_versions(runs.select(*RUN_COLUMNS)))


def clean_runs(runs: DataFrame) -> DataFrame:
    """The table of current, valid runs: one row per run_id, all input columns.

    An invalid current version removes its run; an older valid version never stands in for it.
    """
    return current_normalized(runs).where(is_valid()).select(*RUN_COLUMNS)


def broken_rules(current: DataFrame) -> DataFrame:
    """(run_id, recorded_at, rule) for every rule a normalised current version breaks."""
    rules = F.array_compact(F.array(*[F.when(b, F.lit(name)) for name, b in rule_checks()]))
    return current.select("run_id", "recorded_at", F.explode(rules).alias("rule"))


def quarantine(runs: DataFrame) -> DataFrame:
    """One row per current version and broken rule: run_id, recorded_at, rule."""
    return broken_rules(current_normalized(runs))


def flagged_current(runs: DataFrame) -> DataFrame:
    """Normalised current versions with an `is_valid` flag, for writing both outputs at once."""
    return current_normalized(runs).withColumn("is_valid", is_valid())
