"""Streams over record files written here: current table and quarantine as in batch, alerts as worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from leakwise.operators.ingest import clean_runs, quarantine
from leakwise.schema import PRODUCTION_RUNS
from leakwise.sources.tables import read_production_runs
from leakwise.streaming import jobs


def test_stream_ingest_matches_batch_ingest(spark, odd_dir):
    raw = read_production_runs(spark, odd_dir)
    base = tempfile.mkdtemp(prefix="stream-ingest-")
    # Several files in arbitrary order: later versions may arrive before earlier ones.
    raw.repartition(6).write.parquet(f"{base}/source")
    jobs.start_run_ingest(jobs.run_log_stream(spark, f"{base}/source", 2), f"{base}/out").awaitTermination()
    current = jobs.read_current_runs(spark, f"{base}/out")
    batch = clean_runs(raw)
    assert current.exceptAll(batch).count() == 0 and batch.exceptAll(current).count() == 0
    q_stream = jobs.read_quarantine(spark, f"{base}/out")
    q_batch = quarantine(raw)
    assert q_stream.exceptAll(q_batch).count() == 0 and q_batch.exceptAll(q_stream).count() == 0


def record(run_id, hour, hrs, machine=1, day=1, reason="Breakdown", planned=10):
    """A made-up record of a run on a day of March, written at `hour` of the 5th."""
    values = {
        "run_id": run_id, "date": dt.date(2025, 3, day), "machine_id": machine, "product_id": 7, "shift": "Night",
        "department": "Welding", "planned_quantity": planned, "downtime_hrs": hrs, "downtime_reason": reason,
        "recorded_at": dt.datetime(2025, 3, 5, hour, tzinfo=dt.timezone.utc),
    }
    return tuple(values.get(name) for name in PRODUCTION_RUNS.names)


def test_breakdown_alerts_stand_and_are_given_once(spark):
    first = [
        record(1, 1, 3.0),
        record(2, 2, 1.5, reason=" breakdown"),
        record(2, 2, 1.5, reason=" breakdown"),  # repeated
        record(3, 3, 9.0, machine=2, reason="Setup"),
        record(4, 3, float("nan"), machine=2),
        record(5, 3, 3.999, machine=3),
        record(6, 4, 8.0, machine=4, planned=0),  # invalid
    ]
    second = [
        record(1, 6, 0.5),  # a correction after the alert
        record(7, 7, 9.0),
        record(5, 8, 4.0, machine=3),
        record(8, 5, 4.5, machine=5),
        record(8, 9, 4.5, machine=5, day=2),  # moved to another day
    ]
    base = tempfile.mkdtemp(prefix="stream-alerts-")
    for rows in (first, [], second):
        if rows:
            spark.createDataFrame(rows, PRODUCTION_RUNS).coalesce(1).write.mode("append").parquet(f"{base}/source")
        jobs.start_breakdown_alerts(jobs.run_log_stream(spark, f"{base}/source"), f"{base}/out").awaitTermination()
    rows = jobs.read_breakdown_alerts(spark, f"{base}/out").withColumn("hour", F.hour("alert_at")).collect()
    got = {(r.machine_id, r.date.day): (r.hour, r.alert_hrs, r.final_hrs) for r in rows}
    assert len(rows) == len(got)
    assert got == {(1, 1): (2, 4.5, 11.0), (3, 1): (8, 4.0, 4.0), (5, 1): (5, 4.5, 0.0), (5, 2): (9, 4.5, 4.5)}
    warned = [(r.machine_id, r.date.day, r.batch) for r in jobs.read_warnings(spark, f"{base}/out").collect()]
    assert sorted(warned) == [(1, 1, 0), (3, 1, 1), (5, 1, 1), (5, 2, 1)]
