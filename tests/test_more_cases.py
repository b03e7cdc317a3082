"""More hand-built cases: duplicate machine listings and leakage formulas on random values."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from leakwise import schema
from leakwise.operators.dimensions import current_machines
from leakwise.operators.leakage import with_leakage
from test_cases import runs_df


def test_current_machine_listing_choice(spark):
    rows = [
        # Re-registered machine: the later installation wins, its type is tidied.
        (1, "  robot cell", dt.date(2020, 1, 1), 30, "Welding", "PL-01"),
        (1, "Press", dt.date(2018, 1, 1), 60, "Welding", "PL-01"),
        # A null date loses to any date.
        (2, "Lathe", None, 30, "Assembly", "PL-02"),
        (2, "mill", dt.date(2015, 5, 5), 45, "Assembly", "PL-02"),
        # Same date: the smallest trimmed type wins.
        (3, "Press ", dt.date(2019, 1, 1), 30, "Painting", "PL-03"),
        (3, " Grinder", dt.date(2019, 1, 1), 90, "Painting", "PL-03"),
        (4, "GRINDER", None, None, "Machining", "PL-04"),
    ]
    got = {r.machine_id: r for r in current_machines(spark.createDataFrame(rows, schema.DIM_MACHINE)).collect()}
    assert (got[1].machine_type, got[1].maintenance_interval_days, got[1].listings) == ("Robot Cell", 30, 2)
    assert (got[2].machine_type, got[2].installation_date) == ("Mill", dt.date(2015, 5, 5))
    assert (got[3].machine_type, got[3].maintenance_interval_days) == ("Grinder", 90)
    assert (got[4].machine_type, got[4].listings) == ("Grinder", 1)


def _pos(x):
    return None if x is None else max(x, 0.0)


def _expected(r):
    if None in (r["material_cost"], r["standard_material_usage"]):
        mat = None
    else:
        mat = _pos(r["material_cost"] - 10.0 * r["standard_material_usage"])
    lab = None if None in (r["overtime_cost"], r["actual_quantity"]) else _pos(
        r["overtime_cost"] + 5.0 * r["actual_quantity"] - 2.0 * r["planned_quantity"]
    )
    qual = None if None in (r["rework_cost"], r["rejected_units"]) else r["rework_cost"] + 5.0 * r["rejected_units"]
    return mat, lab, qual


money = st.one_of(st.none(), st.floats(-1e4, 1e5, allow_nan=False).map(lambda v: round(v, 2)))
count = st.one_of(st.none(), st.integers(0, 5000))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.fixed_dictionaries({
    "material_cost": money,
    "standard_material_usage": money,
    "overtime_cost": money,
    "actual_quantity": count,
    "planned_quantity": st.integers(1, 5000),
    "rework_cost": money,
    "rejected_units": count,
}), min_size=1, max_size=30))
def test_leakage_formulas_match_plain_python(spark, values):
    got = with_leakage(runs_df(spark, *values)).orderBy("run_id").collect()
    for r, v in zip(got, values):
        mat, lab, qual = _expected(v)
        for a, b in ((r.material_leakage, mat), (r.labor_leakage, lab), (r.quality_leakage, qual)):
            assert (a is None and b is None) or abs(a - b) <= 1e-6 * max(1.0, abs(b))
