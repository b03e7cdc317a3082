"""An early warning for runs that leak far more than their plan suggests.

A linear regression learns the leakage of past runs from what is known before a run starts: its planned
quantity and material, date, shift, department, machine, product, supplier and operator, and their
attributes. Machines, products and suppliers enter by the mean leakage of their past runs, drawn toward the
overall mean where there are few, so their number doesn't matter. A later run is an anomaly when it leaks
more beyond its expected leakage than all but a small share of the past runs did.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import TargetEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwise.config import DEPARTMENTS, SHIFTS
from leakwise.functions.columns import canonical_label
from leakwise.operators.dimensions import current_machines
from leakwise.operators.drivers import SKILL_LEVELS
from leakwise.operators.joins import join_dimension

#: Past runs that the overall mean weighs in a machine's, product's or supplier's own mean.
SMOOTHING = 50.0
GROUPS = ("machine_id", "product_id", "supplier_id")
THRESHOLD = "threshold double"


@dataclass(frozen=True)
class EarlyWarning:
    """What was learned: the regression and the excess that few past runs had; both None without past runs."""

    model: PipelineModel | None
    threshold: float | None


def _known(value: Column, name: str) -> dict[str, Column]:
    """A number with 0 for null, and a column that tells such a 0 apart, so that missing values get their own level."""
    value = value.cast("double")
    return {name: F.coalesce(value, F.lit(0.0)), f"no_{name}": value.isNull().cast("double")}


def planned_features(
    runs: DataFrame, dim_machine: DataFrame, dim_product: DataFrame, dim_supplier: DataFrame, dim_operator: DataFrame
) -> tuple[DataFrame, list[str]]:
    """run_id, date and total_leakage of each run with what is known before it starts, and the names of those inputs."""
    df = runs.select(
        "run_id", "date", "total_leakage", "planned_quantity", "standard_material_usage", "shift", "department", "operator_id", *GROUPS
    )
    machines = current_machines(dim_machine).select("machine_id", "installation_date")
    for dim, key in (
        (machines, "machine_id"),
        (dim_product.select("product_id", "standard_cost"), "product_id"),
        (dim_supplier.select("supplier_id", "supplier_rating"), "supplier_id"),
        (dim_operator.select("operator_id", "skill_level"), "operator_id"),
    ):
        df = join_dimension(df, dim, key, "left")
    planned = F.col("planned_quantity").cast("double")
    inputs = {
        "planned": planned,
        "weekend": F.dayofweek("date").isin(1, 7).cast("double"),
        **_known(F.col("standard_material_usage"), "material"),
        **_known(F.datediff("date", "installation_date") / 365.0, "machine_age"),
        **_known(F.col("standard_cost"), "product_cost"),
        **_known(F.col("supplier_rating"), "rating"),
    }
    skill = canonical_label(F.col("skill_level"), SKILL_LEVELS)
    for column, labels in ((F.col("shift"), SHIFTS[1:]), (F.col("department"), DEPARTMENTS[1:]), (skill, SKILL_LEVELS[1:])):
        inputs |= {f"is_{label.lower()}": F.coalesce(column == label, F.lit(False)).cast("double") for label in labels}
    return df.select("run_id", "date", "total_leakage", *[F.col(g).cast("double").alias(g) for g in GROUPS], *[c.alias(n) for n, c in inputs.items()]), [*inputs]


def learn(features: DataFrame, inputs: list[str], share: float = 0.02) -> EarlyWarning:
    """Fit the regression to `features` with a known total_leakage; `share` of them exceed the threshold."""
    past = features.where(F.col("total_leakage").isNotNull())
    if past.isEmpty():
        return EarlyWarning(None, None)
    means = [f"{g}_mean" for g in GROUPS]
    stages = [
        TargetEncoder(inputCols=[*GROUPS], outputCols=means, labelCol="total_leakage", targetType="continuous", smoothing=SMOOTHING, handleInvalid="keep"),
        VectorAssembler(inputCols=[*inputs, *means], outputCol="features"),
        # The slight penalty settles inputs that never vary or repeat one another.
        LinearRegression(labelCol="total_leakage", predictionCol="expected_leakage", regParam=1e-3),
    ]
    model = Pipeline(stages=stages).fit(past)
    excess = F.col("total_leakage") - F.col("expected_leakage")
    return EarlyWarning(model, model.transform(past).agg(F.percentile_approx(excess, 1 - share, 10_000)).first()[0])


def warn(features: DataFrame, learned: EarlyWarning) -> DataFrame:
    """Per run: its leakage, what was expected, the excess, and whether that is beyond the threshold."""
    if learned.model is None:
        features = features.withColumn("expected_leakage", F.lit(None).cast("double"))
    else:
        features = learned.model.transform(features)
    excess, threshold = F.col("total_leakage") - F.col("expected_leakage"), F.lit(learned.threshold).cast("double")
    return features.select(
        "run_id",
        "total_leakage",
        "expected_leakage",
        excess.alias("excess"),
        threshold.alias("threshold"),
        F.coalesce(excess > threshold, F.lit(False)).alias("is_anomaly"),
    )


def save(spark: SparkSession, learned: EarlyWarning, path: str) -> None:
    """Write what was learned below `path`, for scoring new runs later. The threshold is written last."""
    if learned.model is not None:
        learned.model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(learned.threshold,)], THRESHOLD).write.mode("overwrite").parquet(f"{path}/threshold")


def load(spark: SparkSession, path: str) -> EarlyWarning:
    """What `save` wrote."""
    threshold = spark.read.schema(THRESHOLD).parquet(f"{path}/threshold").first()[0]
    return EarlyWarning(None if threshold is None else PipelineModel.load(f"{path}/model"), threshold)
