"""Structured Streaming jobs over a folder of run-log record files.

Every job has the same shape:

1. `readStream` the record files with the declared schema (new files are picked up as they
   land; `maxFilesPerTrigger` bounds a micro-batch).
2. Normalise labels, flag validity and compute leakage or cascade columns: narrow projections
   that stay in the JVM. Nothing is kept between micro-batches.
3. `foreachBatch` writes each micro-batch's versions to `changes/batch=<id>`, overwriting that
   folder. A batch replayed after a crash rewrites the same folder, and the checkpoint records
   which batches are done, so a restart neither loses nor duplicates a change.

The published table is the change log merged on read: the latest version per run_id, kept when
valid. Late records need no watermark, and no state grows with the number of runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from leakwise import schema
from leakwise.config import JobConfig
from leakwise.functions.columns import sum0
from leakwise.operators.breakdown_alerts import HOURS, breakdown_alerts, breakdown_hours
from leakwise.operators.cascade import CASCADE_COLUMNS, indirect_loss
from leakwise.operators.ingest import broken_rules, is_valid, normalize
from leakwise.operators.leakage import with_leakage
from leakwise.schema import RUN_COLUMNS

DEFAULT = JobConfig()


def run_log_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The run log as a stream of Parquet record files below `source_dir`."""
    reader = spark.readStream.schema(schema.PRODUCTION_RUNS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _flagged(stream: DataFrame) -> DataFrame:
    """Normalised records with an `is_valid` flag."""
    return normalize(stream.select(*RUN_COLUMNS)).withColumn("is_valid", is_valid())


def _with_valid(s: T.StructType) -> T.StructType:
    return T.StructType([*s.fields, T.StructField("is_valid", T.BooleanType())])


def _start(changes: DataFrame, name: str, available_now: bool, out_dir: str, then: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Write each micro-batch of `changes` below `out_dir`; `then` gets the written rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/changes/batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        if then:
            then(batch.sparkSession.read.schema(batch.schema).parquet(path), batch_id)

    writer = (
        changes.writeStream.queryName(f"{name}_{abs(hash(out_dir)) % 10**8}")
        .foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_run_ingest(stream: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the current-runs table and its quarantine under `out_dir` up to date from a run-log stream."""

    def set_aside(versions: DataFrame, batch_id: int) -> None:
        broken_rules(versions.where(~F.col("is_valid"))).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")

    return _start(_flagged(stream), "run_ingest", available_now, out_dir, set_aside)


CASCADE_STREAM = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
        *[f for f in schema.CASCADE.fields if f.name != "run_id"],
        T.StructField("is_valid", T.BooleanType()),
    ]
)


def start_cascade_impacts(
    stream: DataFrame, out_dir: str, cfg: JobConfig = DEFAULT, available_now: bool = True
) -> StreamingQuery:
    """Keep per-run cascade rows under `out_dir` up to date from a run-log stream."""
    leak = with_leakage(_flagged(stream), cfg.rates)
    rows = leak.select(
        "run_id",
        "recorded_at",
        "machine_id",
        "product_id",
        "shift",
        F.col("total_leakage").alias("direct_loss"),
        indirect_loss(cfg.cascade_rules).alias("indirect_loss"),
        (F.col("total_leakage") + indirect_loss(cfg.cascade_rules)).alias("total_cascade_loss"),
        "downtime_reason",
        "is_valid",
    )
    return _start(rows, "cascade_impacts", available_now, out_dir)


MONTH_STREAM = "run_id long, recorded_at timestamp, month string, total_leakage double, is_valid boolean"


def start_monthly_leakage(
    stream: DataFrame, out_dir: str, cfg: JobConfig = DEFAULT, available_now: bool = True
) -> StreamingQuery:
    """Keep monthly leakage totals under `out_dir` up to date from a run-log stream.

    A correction replaces its run's share, in another month if need be, once months are totalled.
    """
    leak = with_leakage(_flagged(stream), cfg.rates)
    return _start(leak.select("run_id", "recorded_at", "month", "total_leakage", "is_valid"), "monthly_leakage", available_now, out_dir)


BREAKDOWN_STREAM = f"run_id long, recorded_at timestamp, machine_id long, date date, breakdown_hrs {HOURS}"
WARNINGS = "machine_id long, date date, alert_at timestamp, alert_hrs double, batch long"


def start_breakdown_alerts(
    stream: DataFrame, out_dir: str, limit_hrs: float = 4.0, available_now: bool = True
) -> StreamingQuery:
    """Warn of each machine and date whose breakdown hours reach `limit_hrs`, from a run-log stream.

    Each micro-batch writes its new warnings below `out_dir`, once per machine and date; read them with
    `read_warnings`. A warning rests on the records that had arrived by then. `read_breakdown_alerts`
    gives the alerts that follow from all records, in whatever order they arrived.
    """

    def warn(versions: DataFrame, batch_id: int) -> None:
        spark = versions.sparkSession
        touched = versions.where("breakdown_hrs > 0").select("machine_id", "date").distinct()
        # A run is recorded on its day at the earliest, so files with older records only are skipped.
        oldest = versions.where("breakdown_hrs > 0").agg(F.date_sub(F.min("date"), 1)).first()[0]
        log = _changes(spark, out_dir, BREAKDOWN_STREAM).where(F.col("recorded_at") >= F.lit(oldest).cast("timestamp"))
        runs = log.join(touched, ["machine_id", "date"], "left_semi").select("run_id").distinct()
        found = breakdown_alerts(log.join(runs, "run_id", "left_semi"), limit_hrs).drop("final_hrs")
        new = found.join(touched, ["machine_id", "date"], "left_semi")
        # A batch that is repeated after a crash writes the same warnings again, in the same place.
        earlier = read_warnings(spark, out_dir).where(F.col("batch") < batch_id)
        new = new.join(earlier, ["machine_id", "date"], "left_anti")
        new.write.mode("overwrite").parquet(f"{out_dir}/warnings/batch={batch_id}")

    rows = _flagged(stream).select("run_id", "recorded_at", "machine_id", "date", breakdown_hours().alias("breakdown_hrs"))
    return _start(rows, "breakdown_alerts", available_now, out_dir, warn)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def _changes(spark: SparkSession, out_dir: str, s: T.StructType | str, table: str = "changes") -> DataFrame:
    path = f"{out_dir}/{table}"
    if not _exists(spark, path):
        return spark.createDataFrame([], s)
    return spark.read.schema(s).option("recursiveFileLookup", "true").parquet(path)


def _latest_change(changes: DataFrame) -> DataFrame:
    w = Window.partitionBy("run_id").orderBy(F.col("recorded_at").desc())
    return changes.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def read_current_runs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current valid runs maintained by `start_run_ingest`."""
    latest = _latest_change(_changes(spark, out_dir, _with_valid(schema.PRODUCTION_RUNS)))
    return latest.where(F.col("is_valid")).select(*RUN_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current versions that `start_run_ingest` set aside, one row per rule that they break."""
    latest = _latest_change(_changes(spark, out_dir, _with_valid(schema.PRODUCTION_RUNS)).select("run_id", "recorded_at"))
    broken = _changes(spark, out_dir, "run_id long, recorded_at timestamp, rule string", "quarantine")
    return broken.distinct().join(latest, ["run_id", "recorded_at"], "left_semi")


def read_cascade_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-run cascade rows maintained by `start_cascade_impacts`."""
    latest = _latest_change(_changes(spark, out_dir, CASCADE_STREAM))
    return latest.where(F.col("is_valid")).select(*CASCADE_COLUMNS)


def read_monthly_leakage(spark: SparkSession, out_dir: str) -> DataFrame:
    """Monthly totals maintained by `start_monthly_leakage`: months that still have runs."""
    latest = _latest_change(_changes(spark, out_dir, MONTH_STREAM))
    return latest.where(F.col("is_valid")).groupBy("month").agg(sum0("total_leakage").alias("total_leakage"))


def read_warnings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The warnings that `start_breakdown_alerts` gave, with the micro-batch that gave each."""
    path = f"{out_dir}/warnings"
    return spark.read.schema(WARNINGS).parquet(path) if _exists(spark, path) else spark.createDataFrame([], WARNINGS)


def read_breakdown_alerts(spark: SparkSession, out_dir: str, limit_hrs: float = 4.0) -> DataFrame:
    """The alerts that follow from all records seen by `start_breakdown_alerts`."""
    return breakdown_alerts(_changes(spark, out_dir, BREAKDOWN_STREAM), limit_hrs)
