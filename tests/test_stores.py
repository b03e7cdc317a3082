"""Published tables and stores: what a failed or partial run leaves, and what a text export keeps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import compare
from leakwise import schema
from leakwise.functions.columns import utc_day
from leakwise.operators.ingest import clean_runs
from leakwise.operators.leakage import with_leakage
from leakwise.operators.priority import SCORE_COLUMNS, with_priority
from leakwise.plans import batch, incremental
from leakwise.sources import files
from leakwise.sources.tables import read_production_runs
from test_cases import runs_df


def state(spark, store):
    rows = incremental.read_store(spark, store).select("run_id", "recorded_at", "first_recorded_at", "versions")
    return sorted(map(tuple, rows.collect()))


def per_run(log):
    want = log.groupBy("run_id").agg(F.max("recorded_at"), F.min("recorded_at"), F.count_distinct("recorded_at"))
    return sorted(map(tuple, want.collect()))


def test_days_in_parts_and_replayed_lose_nothing(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MERGE_EVERY", 2)
    raw, store = read_production_runs(spark, small_dir), str(tmp_path)
    days = incremental.batch_days(raw)
    apply = lambda log, first, last: incremental.apply_batch(spark, log, store, first, last)
    # The second delivery does not repeat the first one.
    assert apply(raw.where("run_id % 2 = 0"), days[0], days[-2]) == 1
    assert apply(raw.where("run_id % 2 = 1"), days[0], days[-2]) == 2
    assert apply(raw, days[0], days[-2]) is None
    assert apply(raw, days[-1], days[-1]) == 3
    assert state(spark, store) == per_run(raw)
    assert incremental.applied_days(spark, store).agg(F.sum("records")).first()[0] == raw.select("run_id", "recorded_at").distinct().count()


def test_scores_after_each_day_equal_a_full_scoring(spark, small_dir, tmp_path):
    raw, store = read_production_runs(spark, small_dir), str(tmp_path)
    days = incremental.batch_days(raw)
    start = len(days) // 2
    incremental.apply_batch(spark, raw, store, days[0], days[start], rescore=True)
    for day in days[start + 1 : start + 5]:
        incremental.apply_batch(spark, raw, store, day, day, rescore=True)
        so_far = raw.where(utc_day(F.col("recorded_at")) <= F.lit(day))
        want = with_priority(with_leakage(clean_runs(so_far))).select(*SCORE_COLUMNS)
        assert compare(incremental.read_scores(spark, store).toPandas(), want.toPandas()) == []


def test_run_that_moves_to_another_pair_takes_its_scores_along(spark, tmp_path):
    at = lambda day: dt.datetime(2025, 6, day, 12, tzinfo=dt.timezone.utc)
    log = runs_df(spark, {"run_id": 1, "machine_id": 1, "recorded_at": at(1)}, {"run_id": 1, "machine_id": 2, "recorded_at": at(2)}, {"run_id": 2, "machine_id": 2, "recorded_at": at(1)})
    for day in (1, 2):
        incremental.apply_batch(spark, log, str(tmp_path), at(day).date(), at(day).date(), rescore=True)
    want = with_priority(with_leakage(clean_runs(log))).select(*SCORE_COLUMNS)
    assert compare(incremental.read_scores(spark, str(tmp_path)).toPandas(), want.toPandas()) == []


def test_failed_rerun_has_no_manifest(spark, small_dir, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    batch.run_batch(spark, small_dir, out)
    listed = spark.read.json(f"{out}/_MANIFEST")
    assert listed.count() == 10

    def fail(*_):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(batch, "write_csv", fail)
    with pytest.raises(RuntimeError):
        batch.run_batch(spark, small_dir, out)
    assert spark.read.schema("output string").json(f"{out}/_MANIFEST").count() == 0


def test_text_export_keeps_empty_strings_and_nulls(spark, tmp_path):
    rows = [(1, ""), (2, None), (3, ' a,"b"\n'), (4, '""')]
    table = spark.createDataFrame(rows, "run_id long, remarks string")
    files.write_csv(table, str(tmp_path / "csv"))
    assert sorted(map(tuple, files.read_csv(spark, str(tmp_path / "csv"), table.schema).collect())) == rows


def test_months_get_few_files(spark, small_dir, tmp_path):
    runs = read_production_runs(spark, small_dir).where("date is not null").repartition(24)
    files.write_by_month(runs, str(tmp_path / "months"))
    months = runs.select(F.date_format("date", "yyyy-MM")).distinct().count()
    assert len(list((tmp_path / "months").glob("month=*/*.parquet"))) <= 2 * months
    assert files.read_by_month(spark, str(tmp_path / "months"), schema.PRODUCTION_RUNS).count() == runs.count()
