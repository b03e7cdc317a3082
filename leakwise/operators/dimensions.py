"""Dimension cleanup and the star view of runs with their attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakwise.operators.joins import join_dimension


def current_machines(dim_machine: DataFrame) -> DataFrame:
    """One listing per machine: latest installation date (nulls last), then smallest type.

    The type is trimmed and capitalised word by word; `listings` counts the machine's rows.
    Remaining ties are broken on the other columns so the choice is stable.
    """
    t = F.trim(F.col("machine_type"))
    w = Window.partitionBy("machine_id").orderBy(
        F.col("installation_date").desc_nulls_last(),
        t.asc_nulls_last(),
        F.col("maintenance_interval_days").asc_nulls_last(),
        F.col("department").asc_nulls_last(),
        F.col("plant_code").asc_nulls_last(),
    )
    return (
        dim_machine.withColumn("_n", F.row_number().over(w))
        .withColumn("listings", F.count("*").over(Window.partitionBy("machine_id")))
        .where(F.col("_n") == 1)
        .select(
            "machine_id",
            F.initcap(t).alias("machine_type"),
            "installation_date",
            "maintenance_interval_days",
            "department",
            "plant_code",
            "listings",
        )
    )


def runs_star_view(
    runs: DataFrame, dim_machine: DataFrame, dim_product: DataFrame, dim_supplier: DataFrame
) -> DataFrame:
    """Each run with machine type, product name and supplier name; unknown ids keep nulls."""
    machines = current_machines(dim_machine).select("machine_id", "machine_type")
    products = dim_product.select("product_id", "product_name")
    suppliers = dim_supplier.select("supplier_id", "supplier_name")
    df = runs.select("run_id", "machine_id", "product_id", "supplier_id")
    df = join_dimension(df, machines, "machine_id", "left")
    df = join_dimension(df, products, "product_id", "left")
    df = join_dimension(df, suppliers, "supplier_id", "left")
    return df.select(
        "run_id", "machine_id", "product_id", "supplier_id", "machine_type", "product_name", "supplier_name"
    )


def register_star(tables: dict[str, DataFrame]) -> None:
    """Expose runs and dimensions to SQL and BI tools as temporary views named by their keys."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
