"""Per-run jobs: ingest, enrichment, scoring, cascade, and the export for outside tools."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwise import schema
from leakwise.operators import cascade as cascade_ops
from leakwise.operators.ingest import broken_rules, clean_runs, flagged_current
from leakwise.operators.leakage import ENRICHED_COLUMNS, with_leakage
from leakwise.operators.priority import SCORE_COLUMNS, filter_priority, with_trend
from leakwise.plans.common import DEFAULT, cascade, id_bounds, leak, raw_runs, scored
from leakwise.session import work_dir
from leakwise.sources.files import read_by_month, read_csv, write_by_month, write_csv


def publish_clean(raw: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the clean table (partitioned by month) and its quarantine next to it.

    Both are overwritten, so a rerun or a restart after a failure leaves the same tables.
    """
    clean_path, quarantine_path = f"{out_dir}/clean_runs", f"{out_dir}/quarantine"
    # One pass finds current versions; both outputs are written from the persisted result, which
    # Spark recomputes from the log if an executor holding part of it is lost.
    current = flagged_current(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_by_month(current.where(F.col("is_valid")).select(*schema.RUN_COLUMNS), clean_path)
        broken_rules(current.where(~F.col("is_valid"))).write.mode("overwrite").parquet(quarantine_path)
    finally:
        current.unpersist()
    return clean_path, quarantine_path


def clean_production_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the log into the published table of current valid runs and read it back."""
    out_dir = out_dir or work_dir(spark, "clean_production_runs")
    clean_path, _ = publish_clean(raw_runs(spark, data_dir), out_dir)
    return read_by_month(spark, clean_path, schema.PRODUCTION_RUNS)


def quarantined_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current versions rejected by validation, one row per broken rule, as published."""
    out_dir = out_dir or work_dir(spark, "quarantined_runs")
    _, quarantine_path = publish_clean(raw_runs(spark, data_dir), out_dir)
    return spark.read.parquet(quarantine_path)


def leakage_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    return leak(spark, data_dir).select("run_id", *ENRICHED_COLUMNS)


def _trend(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    raw = raw_runs(spark, data_dir)
    floor, ceiling = id_bounds(raw)
    df = with_trend(with_leakage(clean_runs(raw)), DEFAULT.priority, mode, floor, ceiling)
    return df.select(
        "run_id",
        F.col("trend_n").alias("n"),
        F.col("trend_slope").alias("slope"),
        "trend_score",
    )


def trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trend(spark, data_dir, "lookahead")


def trend_slope_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trend(spark, data_dir, "trailing")


def priority_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every valid run, persist the scored table (partitioned by month) and read it back."""
    out_dir = out_dir or work_dir(spark, "priority_scoring")
    path = f"{out_dir}/scored_runs"
    write_by_month(scored(spark, data_dir).select(*SCORE_COLUMNS, "month"), path)
    return spark.read.parquet(path).select(*SCORE_COLUMNS)


def runs_at_priority_levels(
    spark: SparkSession, data_dir: str, levels=("Critical", "High")
) -> DataFrame:
    return filter_priority(scored(spark, data_dir), levels).select(
        "run_id", "machine_id", "product_id", "total_leakage", "priority_score", "priority_level"
    )


def cascade_impacts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-run cascade rows, written as delimited text with a header and read back."""
    out_dir = out_dir or work_dir(spark, "cascade_impacts")
    path = f"{out_dir}/cascade_csv"
    write_csv(cascade(spark, data_dir), path)
    return read_csv(spark, path, schema.CASCADE)


def direct_only_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    return cascade_ops.direct_only_cascade(leak(spark, data_dir))


def cascade_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    return cascade_ops.aggregate_cascade(cascade(spark, data_dir))


def top_cascade_machines(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return cascade_ops.top_cascade_machines(cascade_by_machine(spark, data_dir), n)


def cascade_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cascade_ops.cascade_machines(cascade(spark, data_dir))


def cascade_breakdown(spark: SparkSession, data_dir: str, machine_id: int | None = None) -> DataFrame:
    c = cascade(spark, data_dir)
    mid = cascade_ops.first_machine(c) if machine_id is None else machine_id
    return cascade_ops.cascade_breakdown(c, mid)


def cascade_detail(spark: SparkSession, data_dir: str, machine_id: int | None = None) -> DataFrame:
    c = cascade(spark, data_dir)
    mid = cascade_ops.first_machine(c) if machine_id is None else machine_id
    return cascade_ops.cascade_detail(c, mid)


def cascade_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return cascade_ops.cascade_rank_change(cascade_by_machine(spark, data_dir))


EXPORT_COLUMNS = (
    "run_id",
    "date",
    "machine_id",
    "product_id",
    "total_production_cost",
    "remarks",
    "recorded_at",
)


def export_production_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the valid runs as comma-separated text with a header, overwriting, and read it back.

    run_id stays the first column, so row identity survives the many files Spark writes.
    """
    out_dir = out_dir or work_dir(spark, "export_production_csv")
    path = f"{out_dir}/production_csv"
    write_csv(clean_runs(raw_runs(spark, data_dir)), path)
    return read_csv(spark, path, schema.PRODUCTION_RUNS).select(*EXPORT_COLUMNS)


def read_cascade(spark: SparkSession, path: str) -> DataFrame | None:
    """Saved cascade rows, or None when nothing was saved at `path`."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    return read_csv(spark, path, schema.CASCADE)
