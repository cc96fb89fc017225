"""Aggregates made once so that later questions are look-ups: subtotals and monthly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = {"by_state": "customer_state", "by_category": "category", "by_month": "order_month"}
#: Registers of a buyer sketch, as a power of two: a standard error of about 0.6% in 32 KB a month.
SKETCH_SIZE = 15


def orders_cube(window_orders: DataFrame) -> DataFrame:
    """Orders, buyers, GMV, review and lateness for every combination of state, category and month, with all subtotals.

    ``by_state``, ``by_category`` and ``by_month`` tell which dimensions a row keeps, so the subtotal over all states is
    not mistaken for the orders without a state. Buyers are counted for each row, not added up.
    """
    kept = [(F.grouping(column) == 0).alias(flag) for flag, column in DIMENSIONS.items()]
    return window_orders.cube(*DIMENSIONS.values()).agg(
        *kept, F.count("*").alias("orders"), F.countDistinct("customer_unique_id").alias("customers"),
        F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("gmv"), F.avg("review_score").alias("avg_review"),
        F.avg(F.col("is_late").cast("double")).alias("late_rate"),
    ).select(*DIMENSIONS, *DIMENSIONS.values(), "orders", "customers", "gmv", "avg_review", "late_rate")


def monthly_buyers(window_orders: DataFrame) -> DataFrame:
    """One summary for each month: its orders by known people, and a sketch of who they are."""
    return window_orders.where("customer_unique_id IS NOT NULL").groupBy("order_month").agg(
        F.count("*").alias("orders"), F.hll_sketch_agg("customer_unique_id", SKETCH_SIZE).alias("buyers")
    )


def buyers_over_spans(summaries: DataFrame) -> DataFrame:
    """Orders and distinct buyers over every span of whole months, from ``monthly_buyers`` alone.

    Sketches are merged, so a person who buys in several months of a span counts once. Months without
    orders are part of the calendar; a span of such months has no buyers.
    """
    ends = summaries.agg(F.min("order_month").alias("first"), F.max("order_month").alias("last")).where("first IS NOT NULL")
    months = ends.select(F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("from_month"), "last")
    spans = months.select("from_month", F.explode(F.expr("sequence(from_month, last, INTERVAL 1 MONTH)")).alias("to_month"))
    inside = F.col("order_month").between(F.col("from_month"), F.col("to_month"))
    merged = spans.join(F.broadcast(summaries), inside, "left").groupBy("from_month", "to_month").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("active_buyers")
    )
    return merged.select("from_month", "to_month", "orders", F.when(F.col("orders") > 0, F.col("active_buyers")).otherwise(F.lit(0)).alias("active_buyers"))
