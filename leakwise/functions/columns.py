"""Small column expressions shared by the operators. All are native Spark expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def pos(x: Column) -> Column:
    """max(x, 0) that keeps null; `greatest` would turn a null into 0."""
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def nan_to_null(x: Column) -> Column:
    """NaN becomes null; other values pass through."""
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def canonical_label(raw: Column, spellings: Iterable[str]) -> Column:
    """Trim, match case-insensitively against `spellings`, and return the canonical spelling.

    Unrecognised or null labels give null. The lookup is a literal map, so it stays in codegen.
    """
    pairs = []
    for s in spellings:
        pairs += [F.lit(s.lower()), F.lit(s)]
    return F.create_map(*pairs)[F.lower(F.trim(raw))]


def sum0(x: Column | str) -> Column:
    """Sum that skips nulls and gives 0.0 on an empty or all-null group."""
    return F.coalesce(F.sum(x), F.lit(0.0))


def sum0_long(x: Column | str) -> Column:
    """Integer sum that skips nulls and gives 0 on an empty or all-null group."""
    return F.coalesce(F.sum(x), F.lit(0).cast("bigint"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den in double, null when den is 0 or null (instead of an ANSI error)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def month_string(d: Column) -> Column:
    """yyyy-MM of a date."""
    return F.date_format(d, "yyyy-MM")


def month_start(d: Column) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(d, "month")


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null when either side is constant.

    Spark's `corr` raises under ANSI mode on a constant column, so this divides explicitly.
    """
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
