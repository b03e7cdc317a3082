"""Writing and reading published tables: Parquet partitioned by month, and delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakwise.functions.columns import month_string

# Text formats of the delimited export: ISO dates and UTC timestamps with microseconds.
CSV_DATE_FORMAT = "yyyy-MM-dd"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_by_month(df: DataFrame, path: str, date_col: str = "date") -> None:
    """Overwrite `path` with `df` partitioned by month (yyyy-MM of `date_col`).

    The rebalance hint gathers each month's rows in few tasks, so the number of files does not grow
    with tasks times months; adaptive execution splits a month that is too large for one task.
    """
    out = df if "month" in df.columns else df.withColumn("month", month_string(F.col(date_col)))
    out.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(path)


def read_by_month(spark: SparkSession, path: str, schema: T.StructType, keep_month: bool = False) -> DataFrame:
    """Read a month-partitioned table back with its schema; `month` is the partition column."""
    full = T.StructType([*schema.fields, T.StructField("month", T.StringType())])
    df = spark.read.schema(full).parquet(path)
    cols = [f.name for f in schema.fields] + (["month"] if keep_month else [])
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with comma-separated text, one header row per file.

    Values holding commas, quotes or line breaks are quoted; nulls are empty fields.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", CSV_DATE_FORMAT)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read text written by `write_csv` back with an explicit schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("dateFormat", CSV_DATE_FORMAT)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("escape", '"')
        # Unquoted empty fields are null in any case; a null value of "" would take quoted ones too.
        .option("nullValue", "\x00")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
