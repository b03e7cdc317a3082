"""Incremental jobs: apply the run log to stored tables in daily batches, resumably.

A batch is every record written on one UTC day (by `recorded_at`), or on a range of days when a backlog is
loaded. The store under `store_dir` only grows:

* `records/batch=<k>`: the records of batch k that were not stored before;
* `merged/upto=<k>`: all records up to batch k in few files, written now and then;
* `scores/batch=<k>` (rescoring only): the priority scores of the machine-product pairs that batch k touches;
* `applied/batch=<k>`: the days of batch k with their numbers of new records. It is written last and commits the
  batch; an interrupted one leaves no entry and is redone.

A record is known by its run_id and recorded_at. Applying a day again adds only records that the store lacks,
so a replay changes nothing, and a day that arrives in parts loses nothing. The current version of a run is
its latest stored record, and the scores of a pair are those of the last batch that touched it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakwise.config import JobConfig
from leakwise.functions.columns import utc_day
from leakwise.operators.ingest import clean_runs
from leakwise.operators.joins import join_dimension
from leakwise.operators.leakage import with_leakage
from leakwise.operators.priority import PAIR, SCORE_COLUMNS, with_priority
from leakwise.plans.common import id_bounds
from leakwise.schema import PRODUCTION_RUNS, RUN_COLUMNS
from leakwise.session import checkpoint_root, work_dir
from leakwise.sources.tables import read_production_runs

DEFAULT = JobConfig()
VERSION = ("run_id", "recorded_at")
APPLIED = "batch int, day date, records long"
#: Batches after which the stored records are merged into few files.
MERGE_EVERY = 24


def _finished(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the completely written tables `<name>=<number>` below `folder`."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    tables = [status.getPath() for status in fs.listStatus(path)]
    return sorted(int(t.getName().split("=")[1]) for t in tables if "=" in t.getName() and fs.exists(t.suffix("/_SUCCESS")))


def applied_days(spark: SparkSession, store_dir: str) -> DataFrame:
    """Batch number and number of new records for each day of the committed batches."""
    paths = [f"{store_dir}/applied/batch={k}" for k in _finished(spark, f"{store_dir}/applied")]
    return spark.read.schema(APPLIED).parquet(*paths) if paths else spark.createDataFrame([], APPLIED)


def _records(spark: SparkSession, store_dir: str, last: int) -> DataFrame:
    """Every stored record up to batch `last`."""
    merged = max((k for k in _finished(spark, f"{store_dir}/merged") if k <= last), default=0)
    paths = [f"{store_dir}/merged/upto={merged}"] if merged else []
    paths += [f"{store_dir}/records/batch={k}" for k in range(merged + 1, last + 1)]
    return spark.read.schema(PRODUCTION_RUNS).parquet(*paths) if paths else spark.createDataFrame([], PRODUCTION_RUNS)


def batch_days(raw: DataFrame) -> list[dt.date]:
    """The UTC days on which records of `raw` were written, in order."""
    return [r.day for r in raw.select(utc_day(F.col("recorded_at")).alias("day")).distinct().orderBy("day").collect()]


def apply_batch(
    spark: SparkSession, raw: DataFrame, store_dir: str, first: dt.date, last: dt.date, rescore: bool = False, cfg: JobConfig = DEFAULT
) -> int | None:
    """Merge the records of `raw` written from day `first` to day `last` as one batch; its number, or None if all are known."""
    midnight = lambda day: F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))
    # A range of recorded_at reaches the scans of the log and of the store.
    written = (F.col("recorded_at") >= midnight(first)) & (F.col("recorded_at") < midnight(last + dt.timedelta(days=1)))
    done = max(_finished(spark, f"{store_dir}/applied"), default=0)
    path = f"{store_dir}/records/batch={done + 1}"
    new = raw.where(written).select(*RUN_COLUMNS).dropDuplicates([*VERSION])
    known = _records(spark, store_dir, done).where(written).select(*VERSION)
    new.join(known, [*VERSION], "left_anti").select(*RUN_COLUMNS).write.mode("overwrite").parquet(path)
    new = spark.read.schema(PRODUCTION_RUNS).parquet(path)
    # One row per day.
    days = new.groupBy(utc_day(F.col("recorded_at")).alias("day")).agg(F.count("*").alias("records")).collect()
    if not days:
        return None
    done += 1
    if rescore:
        _rescore(_records(spark, store_dir, done), new, f"{store_dir}/scores/batch={done}", cfg)
    if done % MERGE_EVERY == 0:
        _records(spark, store_dir, done).hint("rebalance").write.mode("overwrite").parquet(f"{store_dir}/merged/upto={done}")
    applied = spark.createDataFrame([(done, *day) for day in days], APPLIED)
    applied.coalesce(1).write.mode("overwrite").parquet(f"{store_dir}/applied/batch={done}")
    return done


def apply_log(spark: SparkSession, raw: DataFrame, store_dir: str, daily: int, rescore: bool = False, cfg: JobConfig = DEFAULT) -> None:
    """Load all but the last `daily` days of a log at once, and then each of those days as a batch of its own."""
    days = batch_days(raw)
    backlog, recent = days[: max(len(days) - daily, 0)], days[max(len(days) - daily, 0) :]
    for first, last in [(backlog[0], backlog[-1])] * bool(backlog) + [(day, day) for day in recent]:
        apply_batch(spark, raw, store_dir, first, last, rescore, cfg)


def _rescore(records: DataFrame, new: DataFrame, path: str, cfg: JobConfig) -> None:
    """Score the machine-product pairs whose runs `new` records add, change, or move away.

    A pair's scores depend on that pair's runs alone. A pair that has lost all its runs gets one row without
    a run, which stands for its having none.
    """
    checkpoint_root(records.sparkSession)
    named = F.col("machine_id").isNotNull() & F.col("product_id").isNotNull()
    touched = join_dimension(records, new.select("run_id"), "run_id", "left_semi").where(named).select(*PAIR).distinct().checkpoint()
    runs = join_dimension(records, touched, [*PAIR], "left_semi").select("run_id").distinct()
    current = clean_runs(join_dimension(records, runs, "run_id", "left_semi"))
    current = join_dimension(current, touched, [*PAIR], "left_semi")
    scores = with_priority(with_leakage(current, cfg.rates), cfg.priority, *id_bounds(records)).select(*PAIR, *SCORE_COLUMNS)
    touched.join(scores, [*PAIR], "left").write.mode("overwrite").parquet(path)


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current version of every stored run, its first recorded_at, and how many versions arrived."""
    run = Window.partitionBy("run_id")
    records = _records(spark, store_dir, max(_finished(spark, f"{store_dir}/applied"), default=0))
    versions = records.withColumns({"first_recorded_at": F.min("recorded_at").over(run), "versions": F.count("*").over(run)})
    newest = F.row_number().over(run.orderBy(F.desc("recorded_at")))
    return versions.withColumn("_newest", newest).where("_newest = 1").drop("_newest")


def read_scores(spark: SparkSession, store_dir: str) -> DataFrame:
    """The priority scores of all current valid runs, as of the last committed batch."""
    last = max(_finished(spark, f"{store_dir}/applied"), default=0)
    scores = spark.read.parquet(f"{store_dir}/scores").where(F.col("batch") <= last)
    newest = scores.groupBy(*PAIR).agg(F.max("batch").alias("batch"))
    return scores.join(newest, [*PAIR, "batch"], "left_semi").where("run_id is not null").select(*SCORE_COLUMNS)


def merge_run_corrections(spark: SparkSession, data_dir: str, daily: int = 5) -> DataFrame:
    """Load the log's backlog, merge its last `daily` days one by one, and return what is stored per run."""
    store_dir = work_dir(spark, "merge_run_corrections")
    apply_log(spark, read_production_runs(spark, data_dir), store_dir, daily)
    return read_store(spark, store_dir).select("run_id", "recorded_at", "first_recorded_at", "versions")


def incremental_priority_rescoring(spark: SparkSession, data_dir: str, daily: int = 5) -> DataFrame:
    """Score the log's backlog, then rescore what each of its last `daily` days changes, and return the final scores."""
    store_dir = work_dir(spark, "incremental_priority_rescoring")
    apply_log(spark, read_production_runs(spark, data_dir), store_dir, daily, rescore=True)
    return read_scores(spark, store_dir)
