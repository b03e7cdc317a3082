"""Learning, planning and explaining jobs against hand-worked values and slower, plainer versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from leakwise import schema
from leakwise.config import CascadeRule
from leakwise.operators import cascade_rules, leakage_changes, machine_days
from leakwise.operators.ingest import clean_runs
from leakwise.operators.leakage import with_leakage
from leakwise.plans import dashboard, reports
from leakwise.plans.common import scored
from leakwise.sources.tables import read_production_runs, table_path


def day(month, number, year=2025):
    return dt.date(year, month, number)


def found(df, *keys):
    return {tuple(r[k] for k in keys): tuple(r)[len(keys) :] for r in df.collect()}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    """Tables without rows."""
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, columns in schema.TABLE_SCHEMAS.items():
        spark.createDataFrame([], columns).write.parquet(table_path(folder, name))
    return folder


def test_fitted_rules_equal_least_squares(spark):
    draw = np.random.default_rng(3)
    a, b = draw.normal(size=300), draw.normal(size=300)
    effect = 2 + 0.7 * a + 1.5 * b + draw.normal(size=300)
    rows = [(float(x), float(y), float(z), -float(x), 4.0) for x, y, z in zip(a, b, effect)] + [(None, 1.0, 5.0, 1.0, 4.0)]
    runs = spark.createDataFrame(rows, "a double, b double, e double, opposite double, constant double").withColumn("never", F.lit(None).cast("double"))
    rule = lambda cause, effect: CascadeRule(cause, effect, 0.5, 1.0)
    fits = {(r.cause, r.effect): (n, c) for r, n, c in cascade_rules.fit_rules(runs, [rule(c, e) for c, e in (("a", "e"), ("b", "e"), ("a", "opposite"), ("constant", "a"), ("a", "never"))])}
    want = np.linalg.lstsq(np.column_stack([np.ones(300), a, b]), effect, rcond=None)[0]
    assert np.allclose([fits["a", "e"][1], fits["b", "e"][1]], want[1:]) and fits["a", "e"][0] == 300
    assert fits["a", "opposite"] == (300, 0.0) and fits["constant", "a"] == (300, 0.0) and fits["a", "never"] == (0, None)


def test_nonnegative_fit_shares_among_equal_causes():
    assert np.allclose(cascade_rules.nonnegative_fit(np.ones((2, 2)), np.array([3.0, 3.0])), [1.5, 1.5])
    assert np.allclose(cascade_rules.nonnegative_fit(np.array([[1.0, -1.0], [-1.0, 1.0]]), np.array([2.0, -2.0])), [2.0, 0.0])


def test_chains_in_a_circle_end(spark):
    rules = [CascadeRule("downtime_hrs", "x", 0.5, 10.0), CascadeRule("x", "y", 0.5, 4.0), CascadeRule("y", "x", 0.1, 10.0)]
    runs = spark.createDataFrame([(1, 1, 2.0, 1.0, 1.0), (2, 1, 2.0, 1.0, None), (3, 1, None, 1.0, 1.0), (4, 1, 2.0, 0.0, 1.0)], "run_id long, machine_id long, downtime_hrs double, x double, y double")
    # One rule: 2 x 0.5 x 10. Two: 2 x 0.25 x 4. Three: 2 x 0.025 x 10.
    got = found(cascade_rules.multi_step_cascade(runs, rules), "run_id")
    assert got[1,] == pytest.approx((1, 400.0, 10.0, 2.5, 412.5)) and got[2,] == (1, 400.0, 10.0, 0.0, 410.0)
    assert got[3,] == (1, None, None, None, None) and got[4,] == (1, 400.0, 0.0, 0.0, 400.0)


def every_cut(values, penalty):
    """The best segments by trying all of them: smallest cost, then fewest segments, then earliest cuts."""
    n = len(values)
    price = penalty * math.log(n) * (np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0)
    options = []
    for size in range(n):
        for cuts in itertools.combinations(range(1, n), size):
            edges = [0, *cuts, n]
            cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + price * size
            options.append((round(cost, 7), size, cuts))
    return [0, *min(options)[2]]


def test_change_points_equal_trying_every_cut():
    draw = np.random.default_rng(8)
    series = [draw.normal(size=n) + np.repeat([0, 9], [n // 2, n - n // 2]) for n in range(1, 11)]
    series += [np.zeros(6), np.array([1.0, 1.0, 5.0, 5.0, 5.0]), np.array([0.0, 4.0]), draw.integers(0, 3, 9).astype(float)]
    for values, penalty in itertools.product(series, (0.0, 0.3, 3.0)):
        assert machine_days.segment_starts(values, penalty) == every_cut(values, penalty)


def test_change_points_of_machines(spark):
    runs = [(1, day(1, 30) + dt.timedelta(i), float(x)) for i, x in enumerate([1, 2, 1, 2, 1, 50, 51, 50, 51])] + [(1, day(1, 30), 1.0), (2, day(1, 1), 5.0), (2, day(1, 2), None)]
    leak = spark.createDataFrame(runs, "machine_id long, date date, total_leakage double")
    assert found(machine_days.leakage_change_points(leak), "machine_id", "first_date") == {
        (1, day(1, 30)): (day(2, 3), 5, 1.4, None),
        (1, day(2, 4)): (day(2, 7), 4, 50.5, 1.4),
        (2, day(1, 1)): (day(1, 1), 1, 5.0, None),
    }


def test_spell_over_a_month_end_counts_once(spark):
    hours = {day(1, 30): 0.0, day(1, 31): 9.0, day(2, 3): 8.0, day(2, 4): None, day(2, 5): 9.0}
    leak = spark.createDataFrame([(1, d, h, 1.0) for d, h in hours.items()] + [(1, day(2, 3), 1.0, None)], "machine_id long, date date, downtime_hrs double, total_leakage double")
    assert found(machine_days.downtime_episodes(leak), "machine_id", "start_date") == {
        (1, day(1, 31)): (day(2, 3), 2, 18.0, 2.0),
        (1, day(2, 5)): (day(2, 5), 1, 9.0, 1.0),
    }


def test_survival_by_hand(spark):
    bad = lambda machine, d, hours=5.0: (machine, d, "Breakdown", hours)
    runs = [bad(1, day(1, 1), 3.0), bad(1, day(1, 11)), bad(1, day(1, 16)), (1, day(1, 20), "Setup", 9.0), (2, day(1, 1), "Setup", 1.0), bad(2, day(1, 11))]
    table = spark.createDataFrame(runs, "machine_id long, date date, downtime_reason string, downtime_hrs double")
    machines = spark.createDataFrame([(1, day(1, 1, 2024)), (2, day(6, 1, 2023)), (2, day(6, 1, 2026)), (3, None)], "machine_id long, installation_date date")
    # Spells of 10, 5 and 4 (unfailed), and of 10 and 0 (unfailed) days, all in the second year.
    assert found(machine_days.breakdown_survival(table, machines), "age_years", "days") == {(1, 5): (3, 1, pytest.approx(2 / 3)), (1, 10): (2, 2, 0.0)}


def test_restated_months_equal_scoring_the_log_of_each_moment(spark, small_dir):
    raw = read_production_runs(spark, small_dir)
    got = found(leakage_changes.month_end_restatement(raw.union(raw)), "month", "known_at")
    first = {m: got[m, k][1] for m, k in sorted(got, reverse=True)}
    seen = 0
    for known_at in [*sorted({k for _, k in got})][::3]:
        then = with_leakage(clean_runs(raw.where(F.col("recorded_at") < F.lit(known_at).cast("timestamp"))))
        months = then.groupBy("month").agg(F.count("*"), F.coalesce(F.sum("total_leakage"), F.lit(0.0))).where(F.col("month") < F.lit(f"{known_at:%Y-%m}"))
        for month, runs, leakage in months.collect():
            assert got[month, known_at] == pytest.approx((runs, leakage, first[month]))
            seen += 1
    assert seen > 20


def test_change_of_leakage_is_split(spark):
    runs = [(1, 1, day(1, 1), 10.0), (1, 2, day(2, 1), 20.0), (1, 1, day(12, 1), 12.0), (1, 1, day(12, 2), 12.0), (1, 3, day(12, 3), 30.0), (2, 1, day(12, 1), 5.0), (3, 1, day(5, 1), 5.0), (4, 1, day(1, 1), 7.0)]
    leak = spark.createDataFrame(runs, "machine_id long, product_id long, date date, total_leakage double")
    assert found(leakage_changes.leakage_change_drivers(leak), "machine_id") == {
        (1,): (30.0, 54.0, 15.0, 5.0, 4.0),
        (2,): (0.0, 5.0, 5.0, 0.0, 0.0),
        (4,): (7.0, 0.0, -7.0, 0.0, 0.0),
    }


def test_combination_worse_than_its_parts(spark):
    rows = [(m, 1, None, s, "Welding", "Setup", 10.0 if (m, s) == (1, "Night") else 1.0) for m in (1, 2) for s in ("Night", "Morning") for _ in range(5)]
    leak = spark.createDataFrame(rows, "machine_id long, product_id long, supplier_id long, shift string, department string, downtime_reason string, total_leakage double")
    got = leakage_changes.costly_combinations(leak, min_share=0.2).collect()
    assert {tuple(r)[:7] for r in got} == {(1, None, None, None, None, None, 10), (None, None, None, "Night", None, None, 10), (1, None, None, "Night", None, None, 5)}
    assert leakage_changes.costly_combinations(leak.withColumn("total_leakage", F.lit(-1.0))).count() == 0


def test_dashboard_figures_are_those_of_the_reports(spark, small_dir, tmp_path):
    figures = dashboard.dashboard_refresh(spark, small_dir, str(tmp_path)).select("report", "item", "measure", "page", "value")
    got = found(figures, "report", "item", "measure")
    assert {name for name, _, _ in got} == {r.name for r in dashboard.REPORTS}
    for row in reports.problem_table(spark, small_dir).collect():
        item = f"{row.machine_id}|{row.product_id}|{row.shift}|{row.downtime_reason}"
        assert got["problem_table", item, "total_leakage"] == (7, pytest.approx(row.total_leakage))
    assert got["executive_kpis", "", "total_leakage"][1] == pytest.approx(reports.executive_kpis(spark, small_dir).first().total_leakage)
    assert "recommended_action" in spark.read.parquet(f"{tmp_path}/reports/problem_table").columns
    assert spark.read.json(f"{tmp_path}/_MANIFEST").count() == len(dashboard.REPORTS) + 2


def test_dashboard_fails_with_a_report(spark, small_dir, tmp_path):
    broken = dashboard.Report(1, "broken", lambda runs: runs.select(F.raise_error(F.lit("made up for the test")).alias("x")))
    with pytest.raises(Exception, match="made up for the test"):
        dashboard.refresh(spark, scored(spark, small_dir), str(tmp_path), (dashboard.REPORTS[0], broken))
    assert spark.read.schema("output string").json(f"{tmp_path}/_MANIFEST").count() == 0
