"""Order lifecycle funnels and fulfilment quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import round_half_even, safe_div
from orderlens.operators.quantiles import exact_quantiles

# Lifecycle stages in order; an order counts at every stage up to its status.
FUNNEL_STAGES = ["created", "approved", "invoiced", "processing", "shipped", "delivered"]
# Statuses that end an order without a delivery.
TERMINAL_STATUSES = ["canceled", "unavailable"]


def status_funnel(orders: DataFrame, stages: list[str] | None = None) -> DataFrame:
    """Orders at or beyond each lifecycle stage: always one row per stage.

    One conditional aggregate counts every stage in a single pass; other
    statuses count nowhere. pct_of_top is 100 × orders / first-stage orders at
    1 decimal (0 on empty input) and step_loss is the drop from the previous stage.
    """
    stages = stages or FUNNEL_STAGES
    status = F.col("order_status")
    counts = orders.agg(
        *[F.count_if(status.isin(stages[i:])).alias(f"s{i + 1}") for i in range(len(stages))]
    )
    stack = ", ".join(f"{i + 1}, '{s}', s{i + 1}" for i, s in enumerate(stages))
    long = counts.selectExpr(f"stack({len(stages)}, {stack}) as (stage_index, stage, orders)", "s1 as top")
    prev = {i + 1: f"s{i}" for i in range(1, len(stages))}
    step_loss = F.lit(None).cast("long")
    for idx, col in prev.items():
        step_loss = F.when(F.col("stage_index") == idx, F.col(col) - F.col("orders")).otherwise(step_loss)
    long = long.join(counts, how="cross")
    return long.select(
        F.col("stage_index").cast("int").alias("stage_index"),
        "stage",
        F.col("orders").cast("long").alias("orders"),
        F.coalesce(round_half_even(safe_div(F.col("orders") * 100.0, F.col("top")), 1), F.lit(0.0)).alias("pct_of_top"),
        step_loss.cast("long").alias("step_loss"),
    )


def delivery_outcomes(window_orders: DataFrame) -> DataFrame:
    """Delivered, failed (canceled or unavailable) and in-progress orders with percentages. One row."""
    status = F.col("order_status")
    agg = window_orders.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(status == "delivered").alias("delivered"),
        F.count_if(status.isin(TERMINAL_STATUSES)).alias("failed"),
    ).withColumn("in_progress", F.col("total") - F.col("delivered") - F.col("failed"))

    def pct(c: str):
        return round_half_even(safe_div(F.col(c) * 100.0, F.col("total")), 1)

    return agg.select(
        "total",
        "delivered",
        "in_progress",
        "failed",
        pct("delivered").alias("delivered_pct"),
        pct("in_progress").alias("in_progress_pct"),
        pct("failed").alias("failed_pct"),
    )


def non_delivered_breakdown(orders: DataFrame) -> DataFrame:
    """Each non-delivered status as a percentage of all orders, tagged terminal or in flight, with totals."""
    status = F.col("order_status")
    totals = orders.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(status.isin(TERMINAL_STATUSES)).alias("terminal"),
        F.count_if(status != "delivered").alias("non_delivered"),
    )
    per_status = (
        orders.filter(status != "delivered").groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    )

    def pct(c):
        return round_half_even(safe_div(c * 100.0, F.col("all_rows")), 2)

    return per_status.crossJoin(totals).select(
        "order_status",
        F.when(status.isin(TERMINAL_STATUSES), "terminal").otherwise("in_flight").alias("kind"),
        "orders",
        pct(F.col("orders")).alias("pct_of_all"),
        pct(F.col("terminal")).alias("terminal_pct"),
        pct(F.col("non_delivered")).alias("non_delivered_pct"),
    )


def delivery_funnel(orders: DataFrame) -> DataFrame:
    """Purchased, delivered and delivered on time; unknown lateness counts as on time."""
    agg = orders.agg(
        F.count(F.lit(1)).alias("purchased"),
        F.count_if(F.col("is_delivered")).alias("delivered"),
        F.count_if(F.col("is_delivered") & F.coalesce(F.col("is_late"), F.lit(False))).alias("late"),
    ).withColumn("on_time", F.col("delivered") - F.col("late"))
    long = agg.selectExpr(
        "stack(3, 0, 'purchased', purchased, 1, 'delivered', delivered, 2, 'on_time', on_time) as (i, stage, orders)",
        "purchased as p",
        "delivered as d",
    )
    return long.orderBy("i").select(
        "stage",
        "orders",
        safe_div(F.col("orders") * 100.0, F.col("p")).alias("pct_of_purchased"),
        F.when(F.col("stage") != "purchased", safe_div(F.col("orders") * 100.0, F.col("d"))).alias("pct_of_delivered"),
    )


def delivery_time_stats(orders: DataFrame) -> DataFrame:
    """Median, mean, p90 and max delivery days of delivered orders, and the median promised days."""
    rows = orders.filter(F.col("is_delivered") & F.col("delivery_days").isNotNull())
    q = exact_quantiles(rows, "delivery_days", [0.5, 0.9])
    promised = exact_quantiles(rows, "estimated_days", [0.5])
    agg = rows.agg(F.avg("delivery_days").alias("mean_days"), F.max("delivery_days").alias("max_days"))
    return (
        agg.crossJoin(q.select(F.col("q0").alias("median_days"), F.col("q1").alias("p90_days")))
        .crossJoin(promised.select(F.col("q0").alias("median_promised_days")))
        .select("median_days", "mean_days", "p90_days", "max_days", "median_promised_days")
    )


def late_rate_by_state(orders: DataFrame, min_n: int = 500, best: int = 6, worst: int = 8) -> DataFrame:
    """Best and worst buyer states by late rate among states with at least ``min_n`` delivered orders.

    n counts rows with unknown lateness too; the rate skips them. A state may be
    on both lists. overall_rate is the late rate of all delivered orders.
    """
    delivered = orders.filter(F.col("is_delivered"))
    overall = delivered.agg(F.avg(F.col("is_late").cast("int")).alias("overall_rate"))
    per_state = (
        delivered.filter(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("is_late").cast("int")).alias("late_rate"))
        .filter(F.col("n") >= min_n)
    )
    best_rows = per_state.orderBy(F.asc_nulls_last("late_rate"), F.asc("customer_state")).limit(best)
    worst_rows = per_state.orderBy(F.desc_nulls_last("late_rate"), F.asc("customer_state")).limit(worst)
    both = best_rows.withColumn("list", F.lit("best")).unionByName(worst_rows.withColumn("list", F.lit("worst")))
    return both.crossJoin(overall).select("list", "customer_state", "n", "late_rate", "overall_rate")


def quantile_bin(value, inner_edges: list) -> object:
    """Right-closed bin index for interpolated quantile edges: 1 + number of inner edges below the value.

    Equal values always share a bin; repeated edges simply leave a bin empty.
    """
    idx = F.lit(1)
    for e in inner_edges:
        idx = idx + F.when(value > e, 1).otherwise(0)
    return idx


def late_rate_by_freight_quantile(orders: DataFrame, q: int = 4) -> DataFrame:
    """Late percentage per freight quantile bin of delivered orders (not ``ntile``: ties stay together)."""
    rows = orders.filter(F.col("is_delivered") & F.col("freight_value").isNotNull())
    probs = [k / q for k in range(q + 1)]
    edges = exact_quantiles(rows, "freight_value", probs)
    edge_cols = [F.col(f"q{k}") for k in range(q + 1)]
    binned = rows.crossJoin(edges).withColumn("bin", quantile_bin(F.col("freight_value"), edge_cols[1:q]))
    counts = binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(F.col("is_late").cast("int")).alias("late_rate")
    )
    spark = orders.sparkSession
    spine = spark.range(1, q + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(edges)
    lower = F.lit(None).cast("double")
    upper = F.lit(None).cast("double")
    for k in range(1, q + 1):
        lower = F.when(F.col("bin") == k, edge_cols[k - 1]).otherwise(lower)
        upper = F.when(F.col("bin") == k, edge_cols[k]).otherwise(upper)
    return spine.join(counts, "bin", "left").select(
        "bin",
        lower.alias("lower"),
        upper.alias("upper"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        (F.col("late_rate") * 100.0).alias("late_pct"),
    )


def worst_months(monthly: DataFrame, min_orders: int = 100, k: int = 4) -> DataFrame:
    """The k large-enough months with the lowest on-time rate (NULL rates last, ties by month)."""
    return (
        monthly.filter(F.col("orders") >= min_orders)
        .orderBy(F.asc_nulls_last("on_time_rate"), F.asc("order_month"))
        .limit(k)
        .select("order_month", "orders", (F.col("on_time_rate") * 100.0).alias("on_time_pct"))
    )
