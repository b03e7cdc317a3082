"""Hand-worked cases on tiny tables built here: clipping, gates, bins, ties, nulls, edges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leakwise import schema
from leakwise.operators import cascade, diagnostics, ingest, reports, sql_reports, topk
from leakwise.operators.leakage import with_leakage
from leakwise.operators.priority import priority_level, with_priority
from leakwise.functions.ranking import average_rank, position

BASE = {
    "run_id": 1,
    "date": dt.date(2025, 6, 1),
    "product_id": 10,
    "machine_id": 100,
    "shift": "Morning",
    "operator_id": 1,
    "supplier_id": 7,
    "department": "Assembly",
    "planned_quantity": 100,
    "actual_quantity": 90,
    "production_time_hrs": 8.0,
    "standard_material_usage": 150.0,
    "actual_material_usage": 160.0,
    "material_waste": 10.0,
    "material_cost": 2000.0,
    "rejected_units": 5,
    "rejection_rate": 0.05,
    "rework_units": 2,
    "rework_cost": 80.0,
    "downtime_hrs": 1.5,
    "downtime_reason": "Breakdown",
    "maintenance_cost": 250.0,
    "energy_consumption_kwh": 50.0,
    "energy_cost": 100.0,
    "overtime_hours": 2.0,
    "overtime_cost": 600.0,
    "transportation_cost": 100.0,
    "fuel_consumption": 1.0,
    "total_production_cost": 4000.0,
    "remarks": None,
    "recorded_at": dt.datetime(2025, 6, 1, 12, 0, 0),
}


def runs_df(spark, *overrides):
    rows = []
    for i, o in enumerate(overrides):
        r = {**BASE, "run_id": i + 1, **o}
        rows.append(tuple(r[c] for c in schema.RUN_COLUMNS))
    return spark.createDataFrame(rows, schema.PRODUCTION_RUNS)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_one_run_leakage_and_cascade(spark):
    leak = with_leakage(runs_df(spark, {}))
    r = one(leak)
    assert (r.expected_material_cost, r.expected_labor_cost, r.expected_energy_cost, r.expected_maintenance_cost) == (
        1500.0,
        200.0,
        150.0,
        50.0,
    )
    assert (r.material_leakage, r.labor_leakage, r.energy_leakage) == (500.0, 850.0, 0.0)
    assert (r.maintenance_leakage, r.quality_leakage, r.downtime_leakage) == (200.0, 105.0, 300.0)
    assert r.total_leakage == 1955.0
    c = one(cascade.compute_cascade(leak))
    assert c.indirect_loss == pytest.approx(340.15)
    assert c.total_cascade_loss == pytest.approx(2295.15)
    no_rework = one(cascade.compute_cascade(with_leakage(runs_df(spark, {"rework_units": 0}))))
    assert no_rework.indirect_loss == pytest.approx(180.15)


def test_labor_clip_and_null_propagation(spark):
    r = one(with_leakage(runs_df(spark, {"actual_quantity": 10, "overtime_cost": 0.0})))
    assert r.labor_leakage == 0.0
    r = one(with_leakage(runs_df(spark, {"material_cost": None})))
    assert r.material_leakage is None and r.total_leakage is None


def test_null_cause_and_effect_in_cascade(spark):
    leak = with_leakage(runs_df(spark, {"rework_units": None}, {"downtime_hrs": None}))
    rows = {r.run_id: r for r in cascade.compute_cascade(leak).collect()}
    # A null effect switches its rule off; a null cause makes the whole indirect loss null.
    assert rows[1].indirect_loss == pytest.approx(135 + 15 + 20 + 10 + 0.15)
    assert rows[2].indirect_loss is None


def test_one_run_scores(spark):
    r = one(with_priority(with_leakage(runs_df(spark, {}))))
    assert r.impact_score == pytest.approx(39.1)
    assert r.frequency_score == pytest.approx(2.0)
    assert r.trend_score == 50.0
    assert r.preventability_score == 80.0
    assert r.priority_score == pytest.approx(42.04)
    assert r.priority_level == "Medium"


def test_trend_within_one_pair(spark):
    # Leakage is set through downtime alone (all other categories zero).
    def run(day, leak):
        return {
            "date": day,
            "standard_material_usage": 1000.0,
            "material_cost": 0.0,
            "overtime_cost": 0.0,
            "actual_quantity": 0,
            "energy_cost": 0.0,
            "maintenance_cost": 0.0,
            "rework_cost": 0.0,
            "rejected_units": 0,
            "downtime_hrs": leak / 200.0,
        }

    df = runs_df(
        spark,
        run(dt.date(2025, 6, 30), 100),
        run(dt.date(2025, 1, 1), 104),
        run(dt.date(2025, 4, 1), 102),
        run(dt.date(2025, 12, 31), 106),
        run(dt.date(2025, 7, 1), 110),
    )
    got = {r.run_id: r for r in with_priority(with_leakage(df)).collect()}
    assert got[1].trend_slope == pytest.approx(3.4) and got[1].trend_score == pytest.approx(84.0)
    assert got[2].trend_slope == pytest.approx(2.2) and got[2].trend_score == pytest.approx(72.0)
    assert got[3].trend_slope == pytest.approx(2.2)
    assert got[4].trend_slope is None and got[4].trend_score == 50.0
    assert got[5].trend_slope == pytest.approx(5.0) and got[5].trend_score == 100.0
    assert {r.trend_n for r in got.values()} == {4, 5, 1, 3}


def test_priority_bins(spark):
    df = spark.createDataFrame([(s,) for s in (0.0, 40.0, 40.01, 60.0, 80.0, 80.01, 100.5)], "s double")
    got = [r.level for r in df.select(priority_level(F.col("s")).alias("level")).collect()]
    assert got == [None, "Low", "Medium", "Medium", "High", "Critical", None]


def test_average_rank_and_position(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 1.0)], "machine_id long, total double")
    got = {r.machine_id: r.rank for r in average_rank(df, "total", "rank").collect()}
    assert got == {1: 1.5, 2: 1.5, 3: 3.0}
    pos = {r.machine_id: r.p for r in position(df.withColumn("k", -F.col("machine_id")), "k", "p").collect()}
    assert pos == {3: 1, 2: 2, 1: 3}


def test_priority_counts_lists_empty_levels(spark):
    df = spark.createDataFrame([("Low",), ("High",)], "priority_level string")
    got = {r.priority_level: r.runs for r in reports.priority_counts(df).collect()}
    assert got == {"Low": 1, "High": 1, "Medium": 0, "Critical": 0}


def test_problem_table_tie_goes_to_least_severe(spark):
    base = ("Morning", "Breakdown", 100, 10)
    df = spark.createDataFrame(
        [(*base[2:], base[0], base[1], 10.0, 30.0, "Low"), (*base[2:], base[0], base[1], 20.0, 70.0, "High")],
        "machine_id long, product_id long, shift string, downtime_reason string, total_leakage double, "
        "priority_score double, priority_level string",
    )
    r = one(topk.problem_table(df))
    assert r.priority_level == "Low"
    assert r.recommended_action == "Schedule preventive maintenance"
    assert r.potential_saving == pytest.approx(21.0)


def test_top_machines_against_ties(spark):
    df = spark.createDataFrame(
        [(i, float(v)) for i, v in enumerate([9, 8, 7, 6, 5, 5])], "machine_id long, total_leakage double"
    )
    assert topk.top_machines(df).count() == 5
    assert topk.top_sources_with_ties(df).count() == 6


def test_recoverable_share_with_null_level(spark):
    from leakwise.operators.measures import measures

    df = spark.createDataFrame(
        [(-100.0, None)], "total_leakage double, priority_level string"
    ).withColumns(
        {
            "total_production_cost": F.lit(0.0),
            "material_leakage": F.lit(0.0),
            "energy_leakage": F.lit(0.0),
            "quality_leakage": F.lit(0.0),
            "downtime_hrs": F.lit(0.0),
            "priority_score": F.lit(None).cast("double"),
            "total_cascade_loss": F.lit(0.0),
        }
    )
    assert one(reports.recoverable_savings(df)).recoverable == 0.0
    m = one(measures(df))
    assert m.recoverable_savings == pytest.approx(-30.0)
    assert m.leakage_ratio == 0.0


def test_output_ratio_of_sums_against_mean_of_ratios(spark):
    df = runs_df(spark, {"actual_quantity": 90, "planned_quantity": 100}, {"actual_quantity": 100, "planned_quantity": 400})
    assert one(reports.machine_utilisation(df)).utilisation == pytest.approx(0.38)
    assert one(sql_reports.shift_performance(df)).efficiency == pytest.approx(0.575)


def test_zero_cost_kpis(spark):
    df = with_leakage(runs_df(spark, {"total_production_cost": 0.0}))
    assert one(reports.executive_kpis(df)).leakage_pct == 0.0


def test_calendar_fields(spark):
    r = one(with_leakage(runs_df(spark, {"date": dt.date(2025, 12, 29)})))
    assert (r.month, r.week, r.day_of_week) == ("2025-12", 1, "Monday")


def test_dimension_joins(spark):
    df = runs_df(spark, {"machine_id": 1, "product_id": 1}, {"machine_id": 2, "product_id": 2}, {"machine_id": 3, "product_id": 3})
    dim_m = spark.createDataFrame([(1,), (1,), (2,)], "machine_id long")
    assert {r.machine_id for r in sql_reports.machine_loss_ranking(df, dim_m).collect()} == {1, 2}
    dim_p = spark.createDataFrame(
        [(1, "Gear", None, 1.0, None), (2, "Gear", None, 1.0, None), (3, "gear ", None, 1.0, None)],
        schema.DIM_PRODUCT,
    )
    names = {r.product_name: r.total_rejected for r in sql_reports.product_quality(df, dim_p).collect()}
    assert names == {"Gear": 10, "gear ": 5}


def test_moving_average_skips_absent_months(spark):
    df = runs_df(
        spark,
        *[
            {"date": d, "total_production_cost": v + 800.0}
            for d, v in [
                (dt.date(2025, 1, 5), 10.0),
                (dt.date(2025, 2, 5), 20.0),
                (dt.date(2025, 4, 5), 60.0),
                (dt.date(2025, 5, 5), 100.0),
            ]
        ],
    )
    got = [r.ma_3m for r in sql_reports.leakage_moving_average(df).collect()]
    assert got == pytest.approx([10.0, 15.0, 30.0, 60.0])


def test_ingest_versions_labels_and_rules(spark):
    t0 = dt.datetime(2025, 6, 1, 12)
    df = runs_df(
        spark,
        {"run_id": 1, "shift": " morning", "downtime_reason": "NO POWER"},
        {"run_id": 2, "recorded_at": t0, "planned_quantity": 100},
        {"run_id": 2, "recorded_at": t0 + dt.timedelta(days=3), "planned_quantity": 0},
        {"run_id": 3, "downtime_hrs": float("nan"), "rejection_rate": 5.0, "shift": None},
        {"run_id": 4},
        {"run_id": 4},
    )
    clean = {r.run_id: r for r in ingest.clean_runs(df).collect()}
    assert set(clean) == {1, 4}
    assert (clean[1].shift, clean[1].downtime_reason) == ("Morning", "No Power")
    rules = sorted((r.run_id, r.rule) for r in ingest.quarantine(df).collect())
    # The newest version of run 2 is invalid, and the older valid one does not stand in for it.
    assert rules == [(2, "bad_planned_quantity"), (3, "bad_shift"), (3, "rejection_rate_out_of_range")]


def test_null_profile_counts_nan(spark):
    df = runs_df(spark, {"downtime_hrs": float("nan")}, {"downtime_hrs": None}, {})
    got = {r.column: (r.missing, r.records) for r in diagnostics.null_profile(df).collect()}
    assert got["downtime_hrs"] == (2, 3)
    assert got["remarks"] == (3, 3)


def test_downtime_outliers_keep_every_run(spark):
    df = runs_df(spark, *[{"downtime_hrs": float(i)} for i in range(100)], {"downtime_hrs": None})
    out = diagnostics.downtime_outliers(df).collect()
    assert len(out) == 101
    assert len({r.threshold for r in out}) == 1
    flagged = {r.downtime_hrs for r in out if r.is_outlier}
    assert flagged == {98.0, 99.0} or flagged == {99.0}


def test_correlations_constant_column_is_null(spark):
    df = with_leakage(runs_df(spark, {"overtime_hours": 1.0, "rejection_rate": 0.1}, {"overtime_hours": 2.0, "rejection_rate": 0.1}))
    got = {r.pair: (r.correlation, r.n) for r in diagnostics.driver_correlations(df).collect()}
    assert got["overtime_hours~rejection_rate"] == (None, 2)
