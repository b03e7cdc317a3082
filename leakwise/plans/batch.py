"""The daily batch job: ingest, enrich, score and cascade every run, then publish.

Outputs under `out_dir`:

* `clean_runs/` (by month) and `quarantine/`: the ingest step;
* `scored_runs/` (by month): the published table, one row per valid run with leakage, priority
  and cascade loss, for reports and BI tools;
* `cascade_csv/`: per-run cascade rows as delimited text with a header;
* `reports/<name>/`: cascade_by_machine, what_if_savings, priority_counts, top_machines,
  top_products and top_critical_runs;
* `_MANIFEST/`: the list of outputs, emptied before the first write and filled after the last. An
  empty or missing one marks a failed or unfinished run.

Each stage reads the previous stage's written output, so lineage stays short and a failed stage
reruns from the last written table. Every output is overwritten, so a rerun gives the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwise import schema
from leakwise.config import JobConfig
from leakwise.operators import cascade as cascade_ops
from leakwise.operators import reports, scenarios, topk
from leakwise.operators.leakage import with_leakage
from leakwise.operators.priority import with_priority
from leakwise.plans.common import id_bounds
from leakwise.plans.runs import publish_clean
from leakwise.session import work_dir
from leakwise.sources.files import read_by_month, write_by_month, write_csv
from leakwise.sources.tables import read_production_runs

DEFAULT = JobConfig()

PUBLISHED_COLUMNS = (
    "run_id",
    "month",
    "machine_id",
    "product_id",
    "total_leakage",
    "priority_score",
    "priority_level",
    "total_cascade_loss",
)


def write_manifest(spark: SparkSession, out_dir: str, names: list[str]) -> None:
    """Write the list of finished outputs; an empty one marks an unfinished run."""
    rows = spark.createDataFrame([(n,) for n in names], "output string")
    rows.coalesce(1).write.mode("overwrite").json(f"{out_dir}/_MANIFEST")


def run_batch(spark: SparkSession, data_dir: str, out_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Run every stage and return the published scored table (read back from `out_dir`)."""
    write_manifest(spark, out_dir, [])
    raw = read_production_runs(spark, data_dir)
    clean_path, _ = publish_clean(raw, out_dir)
    clean = read_by_month(spark, clean_path, schema.PRODUCTION_RUNS)

    leak = with_leakage(clean, cfg.rates)
    floor, ceiling = id_bounds(raw)
    scored = with_priority(leak, cfg.priority, floor, ceiling).withColumn(
        "indirect_loss", cascade_ops.indirect_loss(cfg.cascade_rules)
    ).withColumn("total_cascade_loss", F.col("total_leakage") + F.col("indirect_loss"))
    scored_path = f"{out_dir}/scored_runs"
    write_by_month(scored, scored_path)
    scored = spark.read.parquet(scored_path)

    cascade = cascade_ops.compute_cascade(scored, cfg.cascade_rules)
    write_csv(cascade, f"{out_dir}/cascade_csv")

    outputs = {
        "cascade_by_machine": cascade_ops.aggregate_cascade(cascade),
        "what_if_savings": scenarios.what_if_savings(scored, cfg.scenarios),
        "priority_counts": reports.priority_counts(scored),
        "top_machines": topk.top_machines(scored, 5),
        "top_products": topk.top_products(scored, 5),
        "top_critical_runs": topk.top_critical_runs(scored, 3),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/reports/{name}")

    names = ["clean_runs", "quarantine", "scored_runs", "cascade_csv", *[f"reports/{n}" for n in outputs]]
    write_manifest(spark, out_dir, names)
    return scored.select(*PUBLISHED_COLUMNS)


def daily_leakage_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The batch job over the tables in `data_dir`, publishing below `out_dir`."""
    return run_batch(spark, data_dir, out_dir or work_dir(spark, "daily_leakage_batch"))
