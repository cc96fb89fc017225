"""People who order again: what they buy, and who of the new buyers will."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import days_between
from orderlens.operators.curate import WINDOW_END, window_bounds

# A group's share of returning people counts its coarser group's share like so many people of its own.
PRIOR_PEOPLE = 500.0


def reorder_baseline(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Value and failure rate of first orders, of repeat purchases of a product, and of all other later orders.

    ``same_product`` is a later order with a product that an earlier order of the person holds, whatever became of
    that one. Orders of one instant follow each other by order_id. The first purchase of every product by every
    person is found by a grouped minimum, so nobody's history has to fit into one task.
    """
    placed = F.struct("order_purchase_timestamp", "order_id")
    own = orders.where("customer_unique_id IS NOT NULL").select(
        "customer_unique_id", "order_id", placed.alias("placed"), "payment_value", F.col("order_status").isin("canceled", "unavailable").alias("failed")
    )
    firsts = own.groupBy("customer_unique_id").agg(F.min("placed").alias("first_placed"))
    bought = own.select("customer_unique_id", "order_id", "placed").join(
        order_lines.where("product_id IS NOT NULL").select("order_id", "product_id").distinct(), "order_id"
    )
    first_bought = bought.groupBy("customer_unique_id", "product_id").agg(F.min("placed").alias("first_bought"))
    again = bought.join(first_bought, ["customer_unique_id", "product_id"]).where("placed > first_bought").select("order_id", F.lit(True).alias("again")).distinct()
    kind = F.when(F.col("placed") == F.col("first_placed"), "first").when(F.col("again"), "same_product").otherwise("other")
    people = own.join(firsts, "customer_unique_id").join(again, "order_id", "left").groupBy(kind.alias("kind"), "customer_unique_id").agg(
        F.count("*").alias("n"), F.sum("payment_value").alias("paid"), F.count("payment_value").alias("n_paid"), F.count_if("failed").alias("n_failed")
    )
    return people.groupBy("kind").agg(
        F.sum("n").alias("orders"), F.count("*").alias("people"), F.try_divide(F.sum("paid"), F.sum("n_paid")).alias("aov"),
        (F.sum("n_failed") / F.sum("n")).alias("failed_rate"),
    )


def _share(returned: str, people: str, prior: Column) -> Column:
    return (F.col(returned) + F.lit(PRIOR_PEOPLE) * prior) / (F.col(people) + F.lit(PRIOR_PEOPLE))


def repeat_purchase_model(window_orders: DataFrame, cut: str, within_days: int = 91, end: str = WINDOW_END) -> DataFrame:
    """How likely each new buyer is to order again less than ``within_days`` after the first order.

    Learned from people whose first order is old enough at ``cut`` to know what followed: the share that came back by
    category and state of the first order, small groups leaning on their category and that on everyone. So a
    prediction needs nothing but the order just placed. Returns one row per person whose first order is at or after
    ``cut``, with ``returned`` NULL while the orders up to ``end`` leave it open.
    """
    place = F.row_number().over(Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id"))
    first, at = F.col("place") == 1, F.col("order_purchase_timestamp")
    # Spark keeps two rows a person in every task before it moves them.
    people = window_orders.where("customer_unique_id IS NOT NULL").withColumn("place", place).where("place <= 2").groupBy("customer_unique_id").agg(
        F.min(at).alias("first_at"), F.max(F.when(~first, at)).alias("next_at"),
        F.max(F.when(first, F.col("category"))).alias("category"), F.coalesce(F.max(F.when(first, F.col("customer_state"))), F.lit("")).alias("state"),
    )
    came_back = F.coalesce(days_between("next_at", "first_at") < within_days, F.lit(False))
    cut_at, end_at = F.lit(cut).cast("timestamp_ntz"), F.lit(window_bounds(end=end)[1].isoformat(sep=" ")).cast("timestamp_ntz")
    groups = people.where(days_between(cut_at, F.col("first_at")) >= within_days).groupBy("category", "state").agg(
        F.count_if(came_back).alias("r"), F.count("*").alias("n")
    )
    # One person of each kind is added, so that nothing is certain.
    everyone = groups.agg(((F.coalesce(F.sum("r"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("share_all"))
    by_category = groups.groupBy("category").agg(F.sum("r").alias("r"), F.sum("n").alias("n")).crossJoin(everyone).select(
        "category", _share("r", "n", F.col("share_all")).alias("share_category")
    )
    by_state = groups.join(by_category, "category").select("category", "state", _share("r", "n", F.col("share_category")).alias("share_state"))
    decided = came_back | (days_between(end_at, F.col("first_at")) >= within_days)
    return (
        people.where(F.col("first_at") >= cut_at).join(by_state, ["category", "state"], "left").join(by_category, "category", "left").crossJoin(everyone)
        .select("customer_unique_id", F.when(decided, came_back).alias("returned"), F.coalesce("share_state", "share_category", "share_all").alias("predicted"))
    )
