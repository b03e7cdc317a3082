"""Properties checked against brute force on random tables built here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leakwise.functions.ranking import average_rank, position
from leakwise.operators import priority
from leakwise.operators.priority import trend_stats

DAY0 = dt.date(2025, 1, 1)


def random_runs(seed: int, n: int = 400, pairs: int = 4, null_share: float = 0.0) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    ids = rng.choice(np.arange(10_000_000_000, 10_000_000_000 + 5 * n), size=n, replace=False)
    leak = rng.normal(1000, 300, n).round(2)
    if null_share:
        leak[rng.random(n) < null_share] = np.nan
    return pd.DataFrame(
        {
            "run_id": ids.astype("int64"),
            "machine_id": rng.integers(1, 3, n).astype("int64"),
            "product_id": rng.integers(1, pairs // 2 + 1, n).astype("int64"),
            # Few distinct days, so many runs share a day.
            "date": [DAY0 + dt.timedelta(days=int(d)) for d in rng.integers(0, 200, n)],
            "total_leakage": leak,
        }
    )


def brute(pdf: pd.DataFrame, mode: str) -> dict:
    out = {}
    for _, g in pdf.groupby(["machine_id", "product_id"]):
        for d in g["date"].unique():
            lo = d - dt.timedelta(days=90)
            if mode == "lookahead":
                s = g[g["date"] >= lo].sort_values("run_id")
                ok = len(s) > 2 and s["total_leakage"].notna().all()
            else:
                s = g[(g["date"] >= lo) & (g["date"] <= d) & g["total_leakage"].notna()]
                s = s.sort_values(["date", "run_id"])
                ok = len(s) > 2
            slope = np.polyfit(np.arange(len(s)), s["total_leakage"].to_numpy(float), 1)[0] if ok else None
            m, p = g["machine_id"].iloc[0], g["product_id"].iloc[0]
            out[(m, p, (d - dt.date(1970, 1, 1)).days)] = (len(s), slope)
    return out


@pytest.mark.parametrize("mode", ["lookahead", "trailing"])
@pytest.mark.parametrize("seed,null_share,spans", [(1, 0.0, 4096), (2, 0.02, 4096), (3, 0.0, 7), (4, 0.02, 1)])
def test_trend_matches_least_squares(spark, monkeypatch, mode, seed, null_share, spans):
    monkeypatch.setattr(priority, "ID_SPANS", spans)
    pdf = random_runs(seed, null_share=null_share)
    df = spark.createDataFrame(pdf, "run_id long, machine_id long, product_id long, date date, total_leakage double")
    # pandas hands NaN over as NaN; missing leakage is null in the run table.
    df = df.withColumn("total_leakage", F.when(~F.isnan("total_leakage"), F.col("total_leakage")))
    got = {(r.machine_id, r.product_id, r.day): (r.trend_n, r.trend_slope) for r in trend_stats(df, mode=mode).collect()}
    want = brute(pdf, mode)
    assert got.keys() == want.keys()
    for k, (n, slope) in want.items():
        gn, gs = got[k]
        assert gn == n
        if slope is None:
            assert gs is None
        else:
            assert gs == pytest.approx(slope, rel=1e-9, abs=1e-9)


def test_trend_does_not_depend_on_partitioning(spark):
    pdf = random_runs(3)
    df = spark.createDataFrame(pdf, "run_id long, machine_id long, product_id long, date date, total_leakage double")
    key = ["machine_id", "product_id", "day"]
    a = trend_stats(df).orderBy(*key).collect()
    b = trend_stats(df.repartition(7, "run_id")).orderBy(*key).collect()
    assert [r.trend_n for r in a] == [r.trend_n for r in b]
    for x, y in zip(a, b):
        assert (x.trend_slope is None) == (y.trend_slope is None)
        if x.trend_slope is not None:
            assert x.trend_slope == pytest.approx(y.trend_slope, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("mode", ["lookahead", "trailing"])
def test_trend_does_not_multiply_rows(spark, mode):
    """A row per run and bit level would fill a task's memory in a large log."""
    df = spark.createDataFrame(random_runs(3), "run_id long, machine_id long, product_id long, date date, total_leakage double")
    assert "Generate" not in trend_stats(df, mode=mode)._jdf.queryExecution().executedPlan().toString()


def test_sorted_rows_are_cut_between_groups(monkeypatch):
    monkeypatch.setattr(priority, "ROWS_AT_ONCE", 4)
    keys = [1, 1, 2, 2, 2, 2, 2, 2, 2, 3, 4, 4]
    table = pa.table({"a": [7] * len(keys), "b": keys})
    cut = [(t.column("b").to_pylist(), first.tolist()) for t, first in priority._whole_groups(iter(table.to_batches(3)), ["a", "b"])]
    assert sum((rows for rows, _ in cut), []) == keys and len(cut) > 1
    assert all(first == [k not in rows[:i] for i, k in enumerate(rows)] for rows, first in cut)
    assert not any(set(rows) & set(others) for (rows, _), (others, _) in zip(cut, cut[1:]))


def test_average_rank_matches_pandas_with_many_ties(spark):
    rng = np.random.default_rng(7)
    values = rng.integers(0, 300, 2000).astype(float)
    pdf = pd.DataFrame({"k": np.arange(2000), "v": values})
    df = spark.createDataFrame(pdf, "k long, v double")
    got = {r.k: r.rank for r in average_rank(df, "v", "rank", buckets=16).collect()}
    want = pdf["v"].rank(ascending=False, method="average")
    assert all(got[k] == want[k] for k in range(2000))


def test_position_matches_sort(spark):
    rng = np.random.default_rng(8)
    firsts = rng.choice(10**9, 1500, replace=False)
    df = spark.createDataFrame(pd.DataFrame({"m": np.arange(1500), "f": firsts}), "m long, f long")
    got = {r.m: r.p for r in position(df, "f", "p", buckets=16).collect()}
    order = np.argsort(firsts)
    assert all(got[int(m)] == i + 1 for i, m in enumerate(order))


def test_category_sums_add_up_to_total(spark, small_dir):
    from leakwise.plans import reports

    cats = sum(r.leakage for r in reports.leakage_by_category(spark, small_dir).collect())
    kpi = reports.executive_kpis(spark, small_dir).collect()[0]
    # Runs with a null category have a null total, so categories can only exceed the total.
    assert cats >= kpi.total_leakage - 1e-6
    shares = sum(r.share for r in reports.category_share(spark, small_dir).collect())
    assert shares == pytest.approx(1.0)


def test_grouped_sums_match_the_global_sum(spark, small_dir):
    from leakwise.plans import reports

    total = reports.executive_kpis(spark, small_dir).collect()[0].total_leakage
    for rows in (reports.monthly_leakage, reports.leakage_by_shift, reports.leakage_by_department):
        assert sum(r.total_leakage for r in rows(spark, small_dir).collect()) == pytest.approx(total)
    cascade = F.sum("total_cascade_loss")
    from leakwise.plans.common import cascade as cascade_rows

    c = cascade_rows(spark, small_dir).agg(
        cascade.alias("t"), F.sum(F.col("direct_loss") + F.col("indirect_loss")).alias("s")
    ).collect()[0]
    assert c.t == pytest.approx(c.s)
