"""Command line: run the daily batch job.

    python -m leakwise --data-dir <folder of <table>.parquet> --out-dir <shared output folder>

Use `spark-submit` with the cluster's settings for production runs; the session built here takes
whatever master and configuration the environment provides.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from leakwise.plans.batch import run_batch


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="leakwise", description=__doc__.splitlines()[0])
    parser.add_argument("--data-dir", required=True, help="folder holding production_runs.parquet and the dimensions")
    parser.add_argument("--out-dir", required=True, help="shared folder for the published tables")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("leakwise-daily-batch").getOrCreate()
    published = run_batch(spark, args.data_dir, args.out_dir)
    print(f"published {published.count()} scored runs to {args.out_dir}")


if __name__ == "__main__":
    main()
