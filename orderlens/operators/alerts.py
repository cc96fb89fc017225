"""Open orders at risk of missing their promised date.

An order's risk is the share of earlier orders that ended late among those that
were in the same situation: as many days before the promised date, still open,
and with the seller or as long with the carrier. Earlier orders are looked at
once for each day that they were open, and counted into a table of situations
whose size does not depend on the number of orders. Situations seen rarely
lean on coarser ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import days_between

# More days left than this count as this many.
MOST_DAYS_LEFT = 60
# Days with the carrier from which a new situation starts.
CARRIER_STEPS = [2, 4, 7, 10, 14, 20]
# A situation's share counts its coarser one's share like so many orders of its own.
PRIOR_ORDERS = 20.0
# For when no order has been delivered yet.
UNKNOWN_RISK = 0.5


def _carrier_step(days: Column) -> Column:
    """0 with the seller (NULL or negative days), else 1 and one more for each step passed."""
    passed = sum((F.when(days >= s, 1).otherwise(0) for s in CARRIER_STEPS), F.lit(1))
    return F.when(days >= 0, passed).otherwise(0)


def _leaning(late: str, n: str, prior: Column) -> Column:
    return (F.col(late) + F.lit(PRIOR_ORDERS) * prior) / (F.col(n) + F.lit(PRIOR_ORDERS))


def late_order_alerts(purchase_orders: DataFrame, buyers: DataFrame, now: str) -> DataFrame:
    """Days left and risk of being late for each order open at ``now`` whose promised date is still to come.

    Only what happened before ``now`` is used: later purchases, hand-overs and deliveries are unknown, and so is the
    status, which a table of orders holds as it is today. Returns order_id, days_left and risk (0 to 1, never NULL).
    """
    at = F.lit(now).cast("timestamp_ntz")
    before = lambda c: F.when(F.col(c) < at, F.col(c)).alias(c)
    known = purchase_orders.where((F.col("order_purchase_timestamp") < at) & F.col("order_estimated_delivery_date").isNotNull()).select(
        "order_id", "customer_id", F.col("order_purchase_timestamp").alias("bought"), F.col("order_estimated_delivery_date").alias("promised"),
        before("order_delivered_carrier_date"), before("order_delivered_customer_date"),
    ).withColumnsRenamed({"order_delivered_carrier_date": "handed_over", "order_delivered_customer_date": "delivered"})
    known = known.join(buyers.select("customer_id", F.coalesce("customer_state", F.lit("")).alias("state")), "customer_id", "left").fillna("", ["state"])

    spare = days_between("promised", "delivered")
    first, last = F.greatest(F.floor(spare) + 1, F.lit(0)), F.least(F.floor(days_between("promised", "bought")), F.lit(MOST_DAYS_LEFT))
    situations = (
        known.where("delivered IS NOT NULL").withColumns({"late": (spare < 0).cast("int"), "first": first, "last": last}).where("first <= last")
        .select("state", "late", days_between("promised", "handed_over").alias("left_at_hand_over"), F.explode(F.sequence("first", "last")).alias("left"))
        .groupBy("left", _carrier_step(F.col("left_at_hand_over") - F.col("left")).alias("carrier"), "state")
        .agg(F.sum("late").alias("late"), F.count("*").alias("n"))
    )
    overall = situations.agg(F.coalesce(F.try_divide(F.sum("late"), F.sum("n")), F.lit(UNKNOWN_RISK)).alias("risk_all"))
    by_left = situations.groupBy("left").agg(F.sum("late").alias("l"), F.sum("n").alias("m")).crossJoin(overall).select(
        "left", _leaning("l", "m", F.col("risk_all")).alias("risk_left")
    )
    by_carrier = situations.groupBy("left", "carrier").agg(F.sum("late").alias("l"), F.sum("n").alias("m")).join(by_left, "left").select(
        "left", "carrier", _leaning("l", "m", F.col("risk_left")).alias("risk_carrier")
    )
    by_state = situations.join(by_carrier, ["left", "carrier"]).select(
        "left", "carrier", "state", _leaning("late", "n", F.col("risk_carrier")).alias("risk_state")
    )
    is_open = known.where(F.col("delivered").isNull() & (F.col("promised") > at)).select(
        "order_id", "state", days_between(F.col("promised"), at).alias("days_left"),
        _carrier_step(days_between(at, F.col("handed_over"))).alias("carrier"),
    ).withColumn("left", F.least(F.floor("days_left"), F.lit(MOST_DAYS_LEFT)))
    return (
        is_open.join(by_state, ["left", "carrier", "state"], "left").join(by_carrier, ["left", "carrier"], "left").join(by_left, "left", "left").crossJoin(overall)
        .select("order_id", "days_left", F.coalesce("risk_state", "risk_carrier", "risk_left", "risk_all").alias("risk"))
    )
