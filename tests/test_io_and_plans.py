"""Round trips of the written tables, resumable batches, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from leakwise import schema
from leakwise.operators.ingest import clean_runs
from leakwise.operators.leakage import with_leakage
from leakwise.operators.dimensions import register_star
from leakwise.plans import reports, runs
from leakwise.plans.common import leak
from leakwise.sources.files import read_by_month, read_csv, write_by_month, write_csv
from leakwise.sources.tables import read_production_runs
from test_cases import runs_df


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up remarks with the characters a delimited export has to survive.
    remarks = ['comma, inside', 'quote " inside', "line\nbreak", "Ünïcödé ✓ 東京", None, "  padded  "]
    df = runs_df(spark, *[{"remarks": r, "recorded_at": dt.datetime(2025, 6, 1, 12, 0, 0, 123456)} for r in remarks])
    out = tempfile.mkdtemp(prefix="csv-", dir=os.environ.get("TMPDIR", "/tmp"))
    write_csv(df.repartition(3), out)
    back = read_csv(spark, out, schema.PRODUCTION_RUNS)
    assert sorted(back.collect(), key=lambda r: r.run_id) == sorted(df.collect(), key=lambda r: r.run_id)


def test_month_partitioned_round_trip(spark, small_dir):
    clean = clean_runs(read_production_runs(spark, small_dir))
    out = tempfile.mkdtemp(prefix="bymonth-")
    write_by_month(clean, out)
    back = read_by_month(spark, out, schema.PRODUCTION_RUNS)
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0
    assert sorted(os.listdir(out))[0].startswith("_") or any(n.startswith("month=") for n in os.listdir(out))


def test_leakage_is_one_narrow_projection(spark, small_dir):
    df = with_leakage(read_production_runs(spark, small_dir))
    text = plan_text(df.select("run_id", "total_leakage"))
    assert "Exchange" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, small_dir):
    # A filter on run_id (the key of the latest-version window) reaches the scan; a filter on
    # another column must not, since it would change which version is the latest.
    df = leak(spark, small_dir).where(F.col("run_id") >= 10007000500).groupBy("shift").agg(F.sum("downtime_hrs"))
    text = plan_text(df)
    read_schema = text[text.index("ReadSchema") :].split("\n")[0]
    assert "remarks" not in read_schema and "fuel_consumption" not in read_schema
    assert "run_id" in text[text.index("PushedFilters") :].split("]")[0]


@pytest.mark.parametrize(
    "job", [reports.priority_counts, reports.bi_measures_by_month_machine, reports.machine_loss_ranking]
)
def test_no_python_or_cartesian_product_in_reports(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "ArrowEvalPython"):
        assert bad not in text


def test_cascade_rows_are_one_narrow_projection(spark, small_dir):
    from leakwise.operators.cascade import compute_cascade

    text = plan_text(compute_cascade(with_leakage(read_production_runs(spark, small_dir))))
    assert "Exchange" not in text


def test_exported_log_reads_back_as_the_log(spark, small_dir):
    from leakwise.sources.tables import read_production_csv

    clean = clean_runs(read_production_runs(spark, small_dir))
    out = tempfile.mkdtemp(prefix="export-")
    write_csv(clean, out)
    back = read_production_csv(spark, out)
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def test_downtime_threshold_lies_in_the_allowed_band(spark, test_data_dir):
    d = os.path.join(test_data_dir, "sf0.01")
    out = reports.downtime_outliers(spark, d)
    runs_ = clean_runs(read_production_runs(spark, d)).select("downtime_hrs").where(F.col("downtime_hrs").isNotNull())
    values = sorted(r.downtime_hrs for r in runs_.collect())
    n = len(values)
    lo, hi = values[int(0.979 * (n - 1))], values[min(n - 1, int(0.981 * (n - 1)) + 1)]
    rows = out.collect()
    thresholds = {r.threshold for r in rows}
    assert len(thresholds) == 1 and lo <= thresholds.pop() <= hi
    assert out.count() == clean_runs(read_production_runs(spark, d)).count()
    assert all(r.is_outlier == (r.downtime_hrs is not None and r.downtime_hrs > r.threshold) for r in rows)


def test_saved_cascade_rows_are_read_back(spark):
    folder = tempfile.mkdtemp(prefix="cascade-")
    assert runs.read_cascade(spark, f"{folder}/none") is None
    rows = [(1, 10, 7, "Night", 100.5, 20.25, 120.75, "Breakdown"), (2, 11, None, None, None, 0.0, None, "No Power")]
    write_csv(spark.createDataFrame(rows, schema.CASCADE), f"{folder}/cascade")
    saved = runs.read_cascade(spark, f"{folder}/cascade")
    assert saved.schema == schema.CASCADE
    assert sorted(tuple(r) for r in saved.collect()) == rows


def test_registered_tables_answer_sql(spark):
    made = spark.createDataFrame([(1, 10), (2, 10), (3, 99)], "run_id long, machine_id long")
    machines = spark.createDataFrame([(10, "Press")], "machine_id long, machine_type string")
    register_star({"star_runs": made, "star_machines": machines})
    found = spark.sql(
        "SELECT machine_type, count(*) AS n FROM star_runs LEFT JOIN star_machines USING (machine_id) GROUP BY machine_type"
    )
    assert {r.machine_type: r.n for r in found.collect()} == {"Press": 2, None: 1}
