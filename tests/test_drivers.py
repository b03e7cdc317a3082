"""Reports on possible drivers of losses, against hand-worked values."""

from __future__ import annotations

import datetime as dt

from leakwise.operators import drivers


def rows(df, *keys):
    return {tuple(r[k] for k in keys): tuple(r)[len(keys) :] for r in df.collect()}


def day(month, number, year=2025):
    return dt.date(year, month, number)


def test_machine_age(spark):
    runs = [(1, day(1, 11), 2.0, 10.0, 4.0), (1, day(3, 2), None, 30.0, 8.0), (2, None, 1.0, None, None)]
    leak = spark.createDataFrame(runs, "machine_id long, date date, downtime_hrs double, maintenance_cost double, total_leakage double")
    listed = spark.createDataFrame([(1, day(1, 1)), (1, day(3, 1)), (2, None)], "machine_id long, installation_date date")
    found = rows(drivers.machine_age_downtime(leak, listed), "machine_id")
    assert found[1,] == (2, 5.5, 2.0, 40.0, 2.0, 20.0, 6.0)
    assert found[2,] == (1, None, 1.0, 0.0, 1.0, None, None)


def test_operator_performance(spark):
    runs = [(1, 10, 2.0, 0.1), (2, 20, 3.0, None), (3, 5, 0.0, 0.5), (None, 7, None, None)]
    table = spark.createDataFrame(runs, "operator_id long, actual_quantity long, production_time_hrs double, rejection_rate double")
    skills = spark.createDataFrame([(1, " high"), (2, "High"), (3, "expert")], "operator_id long, skill_level string")
    found = rows(drivers.operator_performance(table, skills), "skill_level")
    assert found == {("High",): (2, 2, 6.0, 0.1), (None,): (1, 2, None, 0.5)}


def test_late_records(spark):
    at = lambda d, hour: dt.datetime(2025, 5, d, hour, tzinfo=dt.timezone.utc)
    log = [(1, day(5, 1), at(1, 9)), (1, day(5, 1), at(3, 9)), (1, day(5, 1), at(3, 9)), (2, day(5, 2), at(3, 0)), (3, day(5, 4), at(4, 23))]
    found = rows(drivers.late_record_profile(spark.createDataFrame(log, "run_id long, date date, recorded_at timestamp")), "month", "lag_days")
    assert found == {("2025-05", 1): (1, 0, 0.75), ("2025-05", 2): (1, 1, 1.0)}


def test_maintenance_and_transport(spark):
    runs = spark.createDataFrame(
        [(day(2, 3), 100, 60.0, None), (day(2, 9), None, 10.0, None)],
        "date date, planned_quantity long, maintenance_cost double, transportation_cost double",
    )
    assert rows(drivers.monthly_maintenance_transport_variance(runs), "month") == {(day(2, 1),): (50.0, 70.0, 20.0, 10.0, None, None)}
