"""Product-metric baselines and seller quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import round_half_even, safe_div
from orderlens.operators.quantiles import exact_quantiles

# Seller rating bands: right-closed on these edges, with their labels.
RATING_BAND_EDGES = [0.0, 3.0, 3.5, 4.0, 4.5, 5.01]
RATING_BAND_LABELS = ["<3.0", "3.0-3.5", "3.5-4.0", "4.0-4.5", "4.5-5.0"]


def baseline_scorecard(kpis: DataFrame) -> DataFrame:
    """Repeat rate, on-time rate and review (out of 5) on one 0–100 scale, from the rounded KPIs."""
    return kpis.selectExpr(
        "stack(3, 'repeat_rate', 100.0 * repeat_rate, 'on_time_rate', 100.0 * on_time_rate, "
        "'avg_review', 100.0 * avg_review / 5.0) as (metric, score)"
    ).select("metric", F.col("score").cast("double").alias("score"))


def delivery_promise_baseline(known: DataFrame) -> DataFrame:
    """How promises hold on delivered window orders with known lateness. One row."""
    late = F.col("is_late")
    return known.agg(
        (F.lit(1.0) - F.avg(late.cast("int"))).alias("on_time_rate"),
        F.avg(F.when(~late, F.col("review_score"))).alias("review_on_time"),
        F.avg(F.when(late, F.col("review_score"))).alias("review_late"),
        F.avg("estimated_days").alias("avg_promised_days"),
        F.avg("delivery_days").alias("avg_actual_days"),
        F.avg(F.col("estimated_days") - F.col("delivery_days")).alias("avg_buffer_days"),
    )


def seller_scorecard(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: GMV as the sum of item prices, lines, and mean order review weighted by line.

    Lines are matched to their order's review on the unique order id (no
    skew there); the per-seller aggregate combines partially, so the seller
    holding a tenth of all lines is reduced on every partition first.
    """
    reviews = orders.select("order_id", "review_score")
    lines = order_items.select("order_id", "seller_id", "price").join(reviews, "order_id", "left")
    return lines.groupBy("seller_id").agg(
        F.sum("price").alias("gmv"),
        F.count(F.lit(1)).alias("n_items"),
        F.avg("review_score").alias("avg_review"),
    )


def high_rated_share(sellers: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Share of all GMV and of rated sellers held by sellers rated at or above ``threshold``."""
    rated = F.col("avg_review").isNotNull()
    high = rated & (F.col("avg_review") >= threshold)
    return sellers.agg(
        safe_div(F.sum(F.when(high, F.col("gmv")).otherwise(0.0)), F.sum("gmv")).alias("gmv_share_high"),
        safe_div(F.count_if(high), F.count_if(rated)).alias("seller_share_high"),
    )


def gmv_concentration(sellers: DataFrame, q: float = 0.99) -> DataFrame:
    """Share of GMV held by sellers at or above the interpolated ``q``-quantile of seller GMV."""
    # Sums taken in another order can differ in the last digit; in whole cents a seller's GMV equals itself.
    sellers = sellers.withColumn("gmv", round_half_even(F.col("gmv"), 2))
    cut = exact_quantiles(sellers, "gmv", [q]).select(F.col("q0").alias("cut"))
    at_top = F.col("gmv") >= F.col("cut")
    return (
        sellers.crossJoin(cut)
        .groupBy("cut")
        .agg(
            F.count_if(at_top).alias("n_sellers"),
            safe_div(F.sum(F.when(at_top, F.col("gmv")).otherwise(0.0)), F.sum("gmv")).alias("gmv_share"),
        )
    )


def rating_band(rating) -> object:
    """Band index 1–5 of a seller rating, right-closed on ``RATING_BAND_EDGES``; NULL outside."""
    band = F.lit(None).cast("int")
    for i in range(len(RATING_BAND_LABELS), 0, -1):
        lo, hi = RATING_BAND_EDGES[i - 1], RATING_BAND_EDGES[i]
        band = F.when((rating > lo) & (rating <= hi), F.lit(i)).otherwise(band)
    return band


def gmv_by_rating_band(sellers: DataFrame) -> DataFrame:
    """Percentage of all GMV per seller rating band; always five rows, unrated sellers only in the total."""
    spark = sellers.sparkSession
    spine = spark.createDataFrame(list(enumerate(RATING_BAND_LABELS, start=1)), "band_index int, band string")
    total = sellers.agg(F.sum("gmv").alias("total"))
    per_band = (
        sellers.filter(F.col("avg_review").isNotNull())
        .select(rating_band(F.col("avg_review")).alias("band_index"), "gmv")
        .filter(F.col("band_index").isNotNull())
        .groupBy("band_index")
        .agg(F.sum("gmv").alias("gmv"))
    )
    return (
        spine.join(per_band, "band_index", "left")
        .crossJoin(total)
        .select(
            "band_index",
            "band",
            F.coalesce(safe_div(F.col("gmv") * 100.0, F.col("total")), F.lit(0.0)).alias("gmv_pct"),
        )
    )
