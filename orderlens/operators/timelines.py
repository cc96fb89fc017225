"""What was true at a moment: ratings earned so far, orders still open, purchases that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seller_rating_at_purchase(order_lines: DataFrame, purchase_orders: DataFrame, order_reviews: DataFrame, threshold: float = 4.0) -> DataFrame:
    """The rating that each line's seller had earned when the order was placed.

    A review counts once for each line of the seller in its order, from the moment after it was answered.
    Lines of unknown orders get no row and earn no rating. Ratings are summed by seller and day first, so only
    one day of a seller has to be put in order at a time, however large the seller.
    """
    lines = order_lines.join(purchase_orders.select("order_id", F.col("order_purchase_timestamp").alias("at")), "order_id").select(
        "order_id", "order_item_id", "seller_id", "at"
    )
    ratings = lines.drop("at", "order_item_id").join(order_reviews.select("order_id", F.col("review_answer_timestamp").alias("at"), "review_score"), "order_id")
    score = F.col("review_score").cast("bigint")
    events = lines.withColumn("score", F.lit(None).cast("bigint")).withColumn("is_rating", F.lit(False)).unionByName(
        ratings.where("at IS NOT NULL AND review_score IS NOT NULL").select(
            F.lit(None).cast("string").alias("order_id"), F.lit(None).cast("int").alias("order_item_id"), "seller_id", "at", score.alias("score"), F.lit(True).alias("is_rating")
        )
    ).withColumn("day", F.to_date("at"))
    days = events.groupBy("seller_id", "day").agg(F.count("score").alias("n"), F.coalesce(F.sum("score"), F.lit(0)).alias("total"))
    earlier = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("seller_id", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n", "total")])
    # At the same instant the purchase comes first: it does not know the rating yet.
    same_day = Window.partitionBy("seller_id", "day").orderBy("at", "is_rating").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.select(
        "*", F.count("score").over(same_day).alias("n_today"), F.coalesce(F.sum("score").over(same_day), F.lit(0)).alias("total_today")
    ).where(~F.col("is_rating")).join(days, ["seller_id", "day"])
    n = F.col("n_before") + F.col("n_today")
    rating = F.try_divide((F.col("total_before") + F.col("total_today")).cast("double"), n.cast("double"))
    return known.select("order_id", "order_item_id", "seller_id", n.alias("n_ratings"), rating.alias("rating")).withColumn(
        "high_rated", F.coalesce(F.col("rating") >= threshold, F.lit(False))
    )


def delivery_backlog(purchase_orders: DataFrame) -> DataFrame:
    """Delivered orders that were still open, with the carrier, and overdue when each day ended.

    Every order adds one where a state begins and takes one away where it ends; sums over the calendar give the
    backlog, so the work does not grow with how long orders stay open. Days without open orders are included.
    """
    done = purchase_orders.where("order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL")
    bought, delivered = F.to_date("order_purchase_timestamp"), F.to_date("order_delivered_customer_date")
    begins = {
        "open_orders": bought,
        "with_carrier": F.when(F.col("order_delivered_carrier_date").isNotNull(), F.greatest(bought, F.to_date("order_delivered_carrier_date"))),
        "overdue": F.when(F.col("order_estimated_delivery_date").isNotNull(), F.greatest(bought, F.to_date("order_estimated_delivery_date"))),
    }
    change = lambda day, state, n: F.struct(day.alias("day"), F.lit(state).alias("state"), F.lit(n).alias("change"))
    changes = F.array(*[
        F.when(begin < delivered, change(day, state, n)) for state, begin in begins.items() for day, n in ((begin, 1), (delivered, -1))
    ])
    daily = done.select(F.explode(F.array_compact(changes)).alias("c")).groupBy("c.day").agg(
        *[F.sum(F.when(F.col("c.state") == state, F.col("c.change"))).alias(state) for state in begins]
    )
    ends = done.agg(F.min(bought).alias("first"), F.max(delivered).alias("last")).where("first <= last")
    calendar = ends.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a day
    return calendar.join(daily, "day", "left").select("day", *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(s) for s in begins])


def shopping_trips(orders: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Each person's orders grouped into trips: an order at most ``gap_hours`` after the one before belongs to its trip."""
    # Sessions that touch are one, so an order exactly a gap later still belongs.
    session = F.session_window("order_purchase_timestamp", f"{gap_hours} hours")
    trips = orders.where("customer_unique_id IS NOT NULL").groupBy("customer_unique_id", session).agg(
        F.min("order_purchase_timestamp").alias("trip_start"), F.max("order_purchase_timestamp").alias("trip_end"),
        F.count("*").alias("n_orders"), F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("gmv"),
    )
    number = F.row_number().over(Window.partitionBy("customer_unique_id").orderBy("trip_start")).cast("bigint")
    return trips.select("customer_unique_id", number.alias("trip_no"), "trip_start", "trip_end", "n_orders", "gmv")
