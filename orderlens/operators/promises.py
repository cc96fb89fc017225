"""How delivery promises are kept: who makes orders late, and what each route could promise.

Both read the raw orders and join only what they need, so late or delivered orders are filtered before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import days_between
from orderlens.operators.curate import clip_to_window, order_review_scores, with_delivery_features


def late_delivery_causes(purchase_orders: DataFrame, order_lines: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Late deliveries of the window by month and by who caused them.

    The seller should hand an order over by the earliest limit of its lines. ``carrier``: it did. ``seller``: it
    overran that limit by at least the final delay, so a timely hand-over would have kept the promise. ``both``: it
    overran by less. ``unknown``: the hand-over or the limit is not known.
    """
    late = clip_to_window(with_delivery_features(purchase_orders)).where("is_delivered AND is_late")
    limits = order_lines.groupBy("order_id").agg(F.min("shipping_limit_date").alias("hand_over_limit"))
    overrun = days_between("order_delivered_carrier_date", "hand_over_limit")
    cause = (
        F.when(overrun.isNull(), "unknown").when(overrun <= 0, "carrier").when(overrun >= F.col("delay_days"), "seller").otherwise("both")
    )
    causes = (
        late.join(limits, "order_id", "left").join(order_review_scores(order_reviews), "order_id", "left")
        .groupBy("order_month", cause.alias("cause"))
        .agg(F.count("*").alias("late_orders"), F.avg("delay_days").alias("avg_delay_days"), F.avg("review_score").alias("avg_review"))
    )
    of_month = F.sum("late_orders").over(Window.partitionBy("order_month"))  # at most four rows a month
    return causes.select("order_month", "cause", "late_orders", (F.col("late_orders") / of_month).alias("share"), "avg_delay_days", "avg_review")


def delivery_targets_by_route(
    purchase_orders: DataFrame, order_lines: DataFrame, buyers: DataFrame, sellers: DataFrame, percent: int = 95
) -> DataFrame:
    """The smallest number of days within which each route delivers ``percent`` of its orders, beside today's promise.

    A route leads from a seller's state to the buyer's; an order with sellers in several states belongs to each of
    their routes. Orders are counted by route and whole days first, so the busiest route is a few hundred rows
    when its days are put in order.
    """
    delivered = clip_to_window(with_delivery_features(purchase_orders)).where(
        "is_delivered AND delivery_days IS NOT NULL AND estimated_days IS NOT NULL"
    )
    origins = order_lines.join(sellers.where("seller_state IS NOT NULL").select("seller_id", "seller_state"), "seller_id").select("order_id", "seller_state").distinct()
    route = ["seller_state", "customer_state"]
    days = (
        delivered.join(buyers.where("customer_state IS NOT NULL").select("customer_id", "customer_state"), "customer_id").join(origins, "order_id")
        .groupBy(*route, F.ceil("delivery_days").alias("days"))
        .agg(F.count("*").alias("n"), F.sum("estimated_days").alias("promised"), F.count_if(~F.col("is_late")).alias("on_time"))
    )
    by_route = Window.partitionBy(*route)
    within = F.sum("n").over(by_route.orderBy("days"))
    days = days.withColumn("enough", within * 100 >= F.sum("n").over(by_route) * percent)
    orders = F.sum("n")
    return days.groupBy(*route).agg(
        orders.alias("orders"), (F.sum("promised") / orders).alias("promised_days"), (F.sum("on_time") / orders).alias("on_time_rate"),
        F.min(F.when(F.col("enough"), F.col("days"))).alias("target_days"),
    )
