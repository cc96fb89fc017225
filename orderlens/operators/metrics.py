"""Business metrics and distributions over curated orders.

Populations: most metrics take the orders already clipped to the analysis
window (``curate.clip_to_window``); the repeat rate always comes from the
unwindowed curated customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import round_half_even, safe_div


def _late_int():
    return F.col("is_late").cast("int")


def on_time_rate_expr():
    """1 − mean is_late over delivered rows whose lateness is known."""
    return F.lit(1.0) - F.avg(F.when(F.col("is_delivered") & F.col("is_late").isNotNull(), _late_int()))


def kpi_summary(window_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Headline KPIs of the window, with the unwindowed repeat rate. One row."""
    kpis = window_orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_unique_id").alias("customers"),
        round_half_even(F.coalesce(F.sum("payment_value"), F.lit(0.0)), 2).alias("gmv"),
        round_half_even(F.avg("payment_value"), 2).alias("aov"),
        round_half_even(F.avg("review_score"), 3).alias("avg_review"),
        round_half_even(on_time_rate_expr(), 4).alias("on_time_rate"),
        round_half_even(F.avg("delivery_days"), 1).alias("avg_delivery_days"),
    )
    repeat = customers.agg(round_half_even(F.avg(F.col("is_repeat").cast("int")), 4).alias("repeat_rate"))
    return kpis.crossJoin(repeat).select(
        "orders", "customers", "gmv", "aov", "repeat_rate", "avg_review", "on_time_rate", "avg_delivery_days"
    )


def monthly_metrics(window_orders: DataFrame) -> DataFrame:
    """Per purchase month: orders, GMV, people, review, delivery days, AOV (= GMV / orders), on-time rate."""
    agg = window_orders.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("gmv"),
        F.count_distinct("customer_unique_id").alias("unique_customers"),
        F.avg("review_score").alias("avg_review"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        on_time_rate_expr().alias("on_time_rate"),
    )
    return agg.select(
        "order_month",
        "orders",
        "gmv",
        "unique_customers",
        "avg_review",
        "avg_delivery_days",
        (F.col("gmv") / F.col("orders")).alias("aov"),
        "on_time_rate",
    )


def category_breakdown(window_orders: DataFrame, top: int = 12) -> DataFrame:
    """Top categories by GMV: orders, GMV and mean review."""
    agg = window_orders.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("gmv"),
        F.avg("review_score").alias("avg_review"),
    )
    return agg.orderBy(F.desc("gmv"), F.asc("category")).limit(top)


def state_breakdown(window_orders: DataFrame, top: int = 15) -> DataFrame:
    """Top buyer states by orders, each with its share of all window orders (NULL states in the divisor)."""
    total = window_orders.agg(F.count(F.lit(1)).alias("total"))
    per_state = (
        window_orders.filter(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    top_rows = per_state.orderBy(F.desc("orders"), F.asc("customer_state")).limit(top)
    return top_rows.crossJoin(total).select(
        "customer_state", "orders", safe_div(F.col("orders"), F.col("total")).alias("share")
    )


def payment_mix(window_orders: DataFrame) -> DataFrame:
    """Orders and share per primary payment type; shares add to 1."""
    per_type = (
        window_orders.filter(F.col("payment_type").isNotNull())
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    total = window_orders.agg(F.count("payment_type").alias("total"))
    return per_type.crossJoin(total).select(
        "payment_type", "orders", safe_div(F.col("orders"), F.col("total")).alias("share")
    )


def installment_distribution(window_orders: DataFrame, cap: int = 12) -> DataFrame:
    """Orders per installment count (≥ 1), counts above ``cap`` folded into it."""
    return (
        window_orders.filter(F.col("payment_installments") >= 1)
        .select(F.least(F.col("payment_installments"), F.lit(cap)).cast("int").alias("installments"))
        .groupBy("installments")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def review_distribution(window_orders: DataFrame) -> DataFrame:
    """Orders per exact review score (fractional means are their own rows) and the overall mean."""
    rated = window_orders.filter(F.col("review_score").isNotNull())
    per_score = rated.groupBy("review_score").agg(F.count(F.lit(1)).alias("orders"))
    overall = rated.agg(F.avg("review_score").alias("overall_mean"))
    return per_score.crossJoin(overall)


def histogram(df: DataFrame, col: str, bins: int, cap: float | None = None, by: list[str] | None = None) -> DataFrame:
    """Equal-width histogram of ``col`` between its min and max (after an optional upper clip).

    Bin b holds lower ≤ v < upper, and the last bin also holds the maximum.
    Every bin 1..bins is present, empty ones with 0. density = count / (n × width);
    when min = max everything lands in bin 1 of width 0 and density is NULL.
    Edges are computed per group of ``by``. Output: by…, bin, lower, upper, n_in_bin, density, n.
    """
    by = by or []
    v = F.col(col).cast("double")
    if cap is not None:
        v = F.least(v, F.lit(float(cap)))
    vals = df.filter(F.col(col).isNotNull() & ~F.isnan(F.col(col).cast("double"))).select(*by, v.alias("v"))
    stats = vals.groupBy(*by).agg(F.min("v").alias("vmin"), F.max("v").alias("vmax"), F.count(F.lit(1)).alias("n"))
    stats = stats.withColumn("width", (F.col("vmax") - F.col("vmin")) / F.lit(float(bins)))
    binned = vals.join(stats, by, "inner") if by else vals.crossJoin(stats)
    bin_expr = F.when(
        F.col("width") > 0,
        F.least(F.floor((F.col("v") - F.col("vmin")) / F.col("width")).cast("int") + F.lit(1), F.lit(bins)),
    ).otherwise(F.lit(1))
    counts = binned.groupBy(*by, bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("n_in_bin"))
    spine = stats.crossJoin(
        df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    )
    out = spine.filter(F.col("n") > 0).join(counts, by + ["bin"], "left").select(
        *by,
        "bin",
        (F.col("vmin") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        F.when(F.col("bin") == bins, F.col("vmax"))
        .otherwise(F.col("vmin") + F.col("bin") * F.col("width"))
        .alias("upper"),
        F.coalesce("n_in_bin", F.lit(0)).cast("long").alias("n_in_bin"),
        "n",
        "width",
    )
    return out.withColumn(
        "density", safe_div(F.col("n_in_bin"), F.col("n") * F.col("width"))
    ).drop("width")


def value_histogram(orders: DataFrame, col: str = "delivery_days", bins: int = 50, cap: float = 60.0) -> DataFrame:
    """Histogram of a value over delivered orders, clipped at ``cap``."""
    delivered = orders.filter(F.col("is_delivered"))
    return histogram(delivered, col, bins, cap).select("bin", "lower", "upper", "n_in_bin", "density")
