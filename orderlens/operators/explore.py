"""Interactive slicing over the slim window orders.

Filter values are bound as literals in the plan, never spliced into SQL text.
``query_orders`` runs caller SQL against a temporary view of the slim table,
with named parameters bound by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numeric import safe_div


def _slice(slim: DataFrame, state: str | None, category: str | None) -> DataFrame:
    out = slim
    if state is not None:
        out = out.filter(F.col("customer_state") == F.lit(state))
    if category is not None:
        out = out.filter(F.col("category") == F.lit(category))
    return out


def state_options(slim: DataFrame) -> DataFrame:
    """Distinct non-null buyer states, ascending."""
    return slim.filter(F.col("customer_state").isNotNull()).select("customer_state").distinct().orderBy("customer_state")


def category_options(slim: DataFrame, top: int = 25) -> DataFrame:
    """The ``top`` most frequent non-null categories with their order counts."""
    return (
        slim.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.desc("orders"), F.asc("category"))
        .limit(top)
    )


def busiest_slice(slim: DataFrame) -> tuple[str | None, str | None]:
    """The state and the category with the most orders (ties to the first by name); None without any."""
    state = slim.filter(F.col("customer_state").isNotNull()).groupBy("customer_state").count().orderBy(F.desc("count"), "customer_state").first()
    category = category_options(slim, 1).first()
    return (state[0] if state else None), (category[0] if category else None)


def slice_summary(slim: DataFrame, state: str | None = None, category: str | None = None) -> DataFrame:
    """Orders, GMV, mean review and late rate of a slice; every value is 0 when there is none.

    The late rate averages known lateness whatever the status, skipping NULLs.
    """
    rows = _slice(slim, state, category)
    return rows.agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("gmv"),
        F.coalesce(F.avg("review_score"), F.lit(0.0)).alias("avg_review"),
        F.coalesce(F.avg(F.col("is_late").cast("double")), F.lit(0.0)).alias("late_rate"),
    )


def slice_breakdown(
    slim: DataFrame, state: str | None = None, category: str | None = None, top: int = 8
) -> DataFrame:
    """Top values of the other dimension in a slice: states when a category is chosen, else categories."""
    dim = "customer_state" if category is not None else "category"
    rows = _slice(slim, state, category).filter(F.col(dim).isNotNull())
    top_rows = (
        rows.groupBy(F.col(dim).alias("name"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.desc("orders"), F.asc("name"))
        .limit(top)
    )
    largest = top_rows.agg(F.max("orders").alias("largest"))
    return top_rows.crossJoin(largest).select(
        "name", "orders", safe_div(F.col("orders"), F.col("largest")).alias("relative")
    )


def query_orders(spark: SparkSession, slim: DataFrame, sql: str, args: dict | None = None, view: str = "orders") -> DataFrame:
    """Run SQL against a temporary view of the slim table with bound named parameters (``:name``)."""
    slim.createOrReplaceTempView(view)
    return spark.sql(sql, args=args or {})
