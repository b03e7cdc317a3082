"""Readers for the run log and its dimensions, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leakwise import schema


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` inside a folder of `<name>.parquet` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema (columns selected by name)."""
    return spark.read.schema(schema.TABLE_SCHEMAS[name]).parquet(path)


def read_production_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw run log: every delivered record, repeats and old versions included."""
    return read_table(spark, table_path(data_dir, "production_runs"), "production_runs")


def read_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of dim_machine, dim_product, dim_supplier, dim_operator."""
    return read_table(spark, table_path(data_dir, name), name)


def read_production_csv(spark: SparkSession, path: str) -> DataFrame:
    """The run log from delimited text with a header row (as written by the export)."""
    from leakwise.sources.files import read_csv

    return read_csv(spark, path, schema.PRODUCTION_RUNS)
