"""Shared steps of the jobs: from a folder of tables to clean, enriched, scored and cascade runs.

Each job reads the raw log and derives what it needs lazily, so Catalyst prunes every step to
the columns the job finally selects. The batch job (`plans.batch`) instead publishes the clean
and scored tables once and builds its reports from the published copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwise.config import JobConfig
from leakwise.operators.cascade import compute_cascade
from leakwise.operators.ingest import clean_runs
from leakwise.operators.leakage import with_leakage
from leakwise.operators.priority import with_priority
from leakwise.sources.tables import read_dimension, read_production_runs

DEFAULT = JobConfig()


def raw_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_production_runs(spark, data_dir)


def dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_dimension(spark, data_dir, name)


def id_bounds(raw: DataFrame) -> tuple[Column, Column]:
    """Bounds of run_id, read from the raw log: one scalar subquery over a single column.

    Both bounds come from the same subquery, which Spark evaluates once.
    """
    bounds = raw.agg(F.struct(F.min("run_id").alias("lo"), F.max("run_id").alias("hi"))).scalar()
    return bounds.getField("lo"), bounds.getField("hi")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_runs(raw_runs(spark, data_dir))


def leak(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    return with_leakage(clean(spark, data_dir), cfg.rates)


def score(leak_df: DataFrame, raw: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    floor, ceiling = id_bounds(raw)
    return with_priority(leak_df, cfg.priority, floor, ceiling)


def scored(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    raw = raw_runs(spark, data_dir)
    return score(with_leakage(clean_runs(raw), cfg.rates), raw, cfg)


def cascade(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    return compute_cascade(leak(spark, data_dir, cfg), cfg.cascade_rules)
