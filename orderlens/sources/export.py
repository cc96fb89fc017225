"""Dashboard artifacts: precomputed JSON aggregates and the slim orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.functions.numeric import round_half_even

ARTIFACTS = ["kpis", "outcomes", "monthly", "funnel", "categories", "states"]


def dashboard_artifacts(
    kpis: DataFrame, outcomes: DataFrame, monthly: DataFrame, funnel: DataFrame, categories: DataFrame, states: DataFrame
) -> dict[str, DataFrame]:
    """Shape the six dashboard aggregates as they are published."""
    rounded = categories.select(
        *[
            round_half_even(F.col(f.name), 2).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in categories.schema.fields
        ]
    )
    return {
        "kpis": kpis,
        "outcomes": outcomes,
        "monthly": monthly.withColumn("order_month", F.date_format("order_month", "yyyy-MM")).orderBy("order_month"),
        "funnel": funnel.orderBy("stage_index").select("stage", "orders", "pct_of_top"),
        "categories": rounded,
        "states": states.select("customer_state", "orders"),
    }


def export_metrics_json(spark: SparkSession, artifacts: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each artifact as a JSON document (JSON Lines), replacing earlier copies.

    Nulls are written as JSON null. The aggregates are small (one row per
    month, stage, category or state at most), so each is written as one file.
    Returns one row per document: artifact, n_records (counted from the files).
    """
    counts = []
    for name in ARTIFACTS:
        path = f"{out_dir.rstrip('/')}/{name}.json"
        artifacts[name].coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
        counts.append(
            spark.read.text(path).agg(F.count(F.lit(1)).alias("n_records")).select(
                F.lit(name).alias("artifact"), "n_records"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export_slim_orders(window_orders: DataFrame, out_dir: str) -> DataFrame:
    """Write the window's orders with the nine explorer columns, replacing any earlier copy; returns the written rows."""
    path = f"{out_dir.rstrip('/')}/slim_orders"
    window_orders.select(*schemas.SLIM_COLUMNS).write.mode("overwrite").parquet(path)
    return window_orders.sparkSession.read.parquet(path)
