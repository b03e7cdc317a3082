"""Why leakage figures differ: between quarters, between month ends, and between combinations of conditions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakwise.config import LeakageRates
from leakwise.functions.columns import month_start, sum0
from leakwise.operators.ingest import is_valid, normalize
from leakwise.operators.leakage import with_leakage
from leakwise.session import checkpoint_root

CONDITIONS = ("machine_id", "product_id", "supplier_id", "shift", "department", "downtime_reason")
MEASURES = {"runs": "long", "total_leakage": "double", "share": "double", "uplift": "double"}


def leakage_change_drivers(leak: DataFrame, before: Column | None = None, after: Column | None = None) -> DataFrame:
    """Per machine: how far more runs, other products, and more leakage of the same products changed its leakage.

    `before` and `after` are the first days of two quarters, by default the earliest and the latest.
    """
    leak = leak.where(F.col("total_leakage").isNotNull()).withColumn("quarter", F.trunc("date", "quarter"))
    edges = leak.agg(F.struct(F.min("quarter").alias("low"), F.max("quarter").alias("high"))).scalar()
    leak = leak.withColumns(
        {
            "before": F.col("quarter") == (edges.getField("low") if before is None else before),
            "after": F.col("quarter") == (edges.getField("high") if after is None else after),
        }
    )
    products = leak.groupBy("machine_id", "product_id").agg(
        *[F.count_if(side).alias(f"{side}_runs") for side in ("before", "after")],
        *[sum0(F.when(F.col(side), F.col("total_leakage"))).alias(f"{side}_leakage") for side in ("before", "after")],
    )
    means = [F.try_divide(F.col(f"{side}_leakage"), F.col(f"{side}_runs")) for side in ("after", "before")]
    products = products.withColumn("rate", (means[0] - means[1]) * F.col("after_runs"))
    sums = ("before_runs", "after_runs", "before_leakage", "after_leakage")
    machines = products.groupBy("machine_id").agg(*[F.sum(s).alias(s) for s in sums], sum0("rate").alias("rate"))
    change = F.col("after_leakage") - F.col("before_leakage")
    more_runs = (F.col("after_runs") - F.col("before_runs")) * F.try_divide(F.col("before_leakage"), F.col("before_runs"))
    volume = F.coalesce(more_runs, change)
    return machines.where("before_runs > 0 or after_runs > 0").select(
        "machine_id",
        "before_leakage",
        "after_leakage",
        F.round(volume, 2).alias("volume_effect"),
        F.round(change - volume - F.col("rate"), 2).alias("mix_effect"),
        F.round("rate", 2).alias("rate_effect"),
    )


def _next_month(micros: Column) -> Column:
    """The first month start, as a date, that begins after a moment given in microseconds of UTC."""
    day = F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
    return F.add_months(F.trunc(day, "month"), 1)


def month_end_restatement(records: DataFrame, rates: LeakageRates = LeakageRates()) -> DataFrame:
    """What each month's runs and leakage were known to be at every month start after it.

    `records` is the whole run log. A version of a run counts from the first month start after its
    recorded_at to that after the next version's, so it adds its leakage at one month start and takes it
    back at the other; repeats cancel out. Sums over these changes give every figure without scoring the
    log again for each month start.
    """
    order = Window.partitionBy("run_id").orderBy("recorded_at")
    known = _next_month(F.unix_micros("recorded_at"))
    last = records.agg(F.max(known)).scalar()
    versions = records.withColumn("known", known).withColumn("until", F.lead("known").over(order))
    versions = with_leakage(normalize(versions).where(is_valid()), rates).withColumn("start", F.add_months(month_start(F.col("date")), 1))
    leakage = F.coalesce("total_leakage", F.lit(0.0))
    change = lambda at, n: F.struct(F.greatest(at, "start").alias("known_at"), F.lit(n).alias("runs"), (n * leakage).alias("leakage"))
    changes = F.array(change("known", 1), F.when(F.col("until").isNotNull(), change("until", -1)))
    changes = versions.select("month", "start", F.inline(F.array_compact(changes)))
    changes = changes.groupBy("month", "start", "known_at").agg(F.sum("runs").alias("runs"), F.sum("leakage").alias("leakage"))

    # From here on there is at most one row per month and month start.
    months = changes.select("month", "start").distinct().withColumn("last", last).where("start <= last")
    grid = months.select("month", F.explode(F.sequence("start", "last", F.expr("interval 1 month"))).alias("known_at"))
    so_far = Window.partitionBy("month").orderBy("known_at")
    figures = grid.join(changes.drop("start"), ["month", "known_at"], "left").select(
        "month",
        "known_at",
        F.sum("runs").over(so_far).alias("runs"),
        F.coalesce(F.sum("leakage").over(so_far), F.lit(0.0)).alias("total_leakage"),
    )
    first = F.first("total_leakage").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return figures.where("runs > 0").withColumn("first_reported", first)


def costly_combinations(leak: DataFrame, min_share: float = 0.01, min_gain: float = 1.05) -> DataFrame:
    """Combinations of conditions with `min_share` of all leakage that leak more per run than each of their parts.

    A part is what is left after dropping one condition; the combination leaks at least `min_gain` times as
    much per run as each. No combination leaks more than any of its conditions alone does, so values whose
    own leakage is below `min_share` are set aside first. At most 1 / min_share values of each column stay,
    and all combinations of the rest are counted from one small table.
    """
    checkpoint_root(leak.sparkSession)
    leak = leak.where(F.col("total_leakage").isNotNull()).select(*CONDITIONS, "total_leakage")
    # Negative leakage would let a part fall below its combination, so only positive leakage decides here.
    positive = F.greatest("total_leakage", F.lit(0.0))
    whole = leak.agg(F.sum("total_leakage").alias("leakage")).first()["leakage"] or 0.0
    if whole <= 0:
        return leak.limit(0).select(*CONDITIONS, *[F.lit(0).cast(t).alias(n) for n, t in MEASURES.items()])
    values = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in CONDITIONS])
    alone = leak.select(positive.alias("leakage"), F.inline(values)).where("value is not null").groupBy("name", "value")
    frequent = alone.agg(F.sum("leakage").alias("leakage")).where(F.col("leakage") >= min_share * whole * (1 - 1e-9)).collect()
    kept = {c: [r.value for r in frequent if r.name == c] for c in CONDITIONS}
    masked = [F.when(F.col(c).cast("string").isin(kept[c]), F.col(c)).alias(c) for c in CONDITIONS]
    small = leak.select(*masked, "total_leakage").groupBy(*CONDITIONS).agg(F.count("*").alias("runs"), F.sum("total_leakage").alias("total_leakage"))

    sums = [F.sum(name).alias(name) for name in ("runs", "total_leakage")]
    totals = small.cube(*CONDITIONS).agg(F.grouping_id().alias("dropped"), *sums)
    bits = {c: 1 << i for i, c in enumerate(reversed(CONDITIONS))}
    # A null in a column that was not dropped is a value set aside or a missing one, not a condition.
    is_set = [F.col(c).isNotNull() | (F.col("dropped").bitwiseAND(bits[c]) > 0) for c in CONDITIONS]
    totals = totals.where(reduce(and_, is_set)).withColumn("per_run", F.col("total_leakage") / F.col("runs")).checkpoint()
    mean = totals.where(F.col("dropped") == sum(bits.values())).first()["per_run"]

    heavy = totals.where((F.col("total_leakage") >= min_share * whole) & (F.col("dropped") < sum(bits.values())))
    parts = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in CONDITIONS]))
    parts = heavy.withColumn("without", F.explode(parts)).alias("h")
    same = [F.when(F.col("without") != c, F.col(f"h.{c}")).eqNullSafe(F.col(f"t.{c}")) for c in CONDITIONS]
    parts = parts.join(totals.select(*CONDITIONS, F.col("per_run").alias("part")).alias("t"), reduce(and_, same))
    found = parts.groupBy(*[f"h.{c}" for c in CONDITIONS], "runs", "total_leakage", "per_run").agg(F.max("part").alias("part"))
    return found.where(F.col("per_run") >= min_gain * F.col("part")).select(
        *CONDITIONS, "runs", "total_leakage", (F.col("total_leakage") / whole).alias("share"), (F.col("per_run") / mean).alias("uplift")
    )
