"""Curation: raw extracts to the curated order lines, orders, customers and experiment.

Identity rule: ``customer_id`` is new on every order, ``customer_unique_id``
is the person. Everything about repeat buying keys on the person.

Fact tables (lines, payments, reviews) are aggregated to one row per order
*before* they meet the orders, so no join fans out, and all four order-level
aggregates come out hash-partitioned on ``order_id``: the joins that follow
reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.labels import category_label
from orderlens.functions.numeric import days_between, month_start
from orderlens.sources.raw import RawTables

WINDOW_START = "2016-09-01"
WINDOW_END = "2018-08-31"
UNKNOWN_CATEGORY = "unknown"
EXPERIMENT_ROUNDS_CAP = 10_000


def product_category(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Each product's display category: English name, else raw name, else 'unknown'.

    The lookup is matched on the exact stored text; a variant spelling does not match.
    """
    names = category_names.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("english")
    )
    joined = products.select("product_id", "product_category_name").join(names, "product_category_name", "left")
    return joined.select(
        "product_id",
        F.coalesce("english", "product_category_name", F.lit(UNKNOWN_CATEGORY)).alias("category"),
    )


def build_order_items(order_lines: DataFrame, products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Every raw line, repeats included, with its product's display category."""
    cats = product_category(products, category_names)
    joined = order_lines.join(cats, "product_id", "left")
    return joined.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        F.coalesce("category", F.lit(UNKNOWN_CATEGORY)).alias("category"),
        "price",
        "freight_value",
        "shipping_limit_date",
    )


def order_item_totals(order_lines: DataFrame) -> DataFrame:
    """Per order: total price, total freight and number of lines (every row counts)."""
    return order_lines.groupBy("order_id").agg(
        F.sum("price").alias("order_value"),
        F.sum("freight_value").alias("freight_value"),
        F.count(F.lit(1)).alias("n_items"),
    )


def dominant_category(order_items: DataFrame) -> DataFrame:
    """Per order: the category with the most lines; ties to the smallest category string."""
    per_cat = order_items.groupBy("order_id", "category").agg(F.count(F.lit(1)).alias("n"))
    return per_cat.groupBy("order_id").agg(
        F.min_by("category", F.struct((-F.col("n")).alias("neg_n"), F.col("category"))).alias("category")
    )


def order_payment_summary(order_payments: DataFrame) -> DataFrame:
    """Per order: total paid, most installments, and the type of the single largest payment row.

    Ties on the largest value go to the lowest ``payment_sequential``; rows of
    one type are not added up first. Exact repeats all count.
    """
    return order_payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value"),
        F.max("payment_installments").alias("payment_installments"),
        F.max_by(
            "payment_type",
            F.struct(F.col("payment_value"), (-F.col("payment_sequential")).alias("neg_seq")),
        ).alias("payment_type"),
    )


def order_review_scores(order_reviews: DataFrame) -> DataFrame:
    """Per order: mean score over all review rows (may be fractional) and the row count."""
    return order_reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("review_score"),
        F.count(F.lit(1)).alias("n_reviews"),
    )


def with_delivery_features(orders: DataFrame) -> DataFrame:
    """Add order_month, is_delivered, three durations in fractional days and the three-valued is_late.

    ``is_late`` is NULL when there is no delivery time, whatever the status; with a
    delivery time but no estimate it is false; one second past the estimate is late.
    """
    delivered = F.col("order_delivered_customer_date")
    delay = days_between(delivered, "order_estimated_delivery_date")
    return orders.withColumns(
        {
            "order_month": month_start("order_purchase_timestamp"),
            "is_delivered": F.coalesce(F.col("order_status") == F.lit("delivered"), F.lit(False)),
            "delivery_days": days_between(delivered, "order_purchase_timestamp"),
            "estimated_days": days_between("order_estimated_delivery_date", "order_purchase_timestamp"),
            "delay_days": delay,
            "is_late": F.when(delivered.isNotNull(), F.coalesce(delay > 0, F.lit(False))),
        }
    )


def delivery_features(purchase_orders: DataFrame) -> DataFrame:
    """Per raw order: the delivery feature columns keyed by order_id."""
    return with_delivery_features(purchase_orders).select(
        "order_id", "order_month", "is_delivered", "delivery_days", "estimated_days", "delay_days", "is_late"
    )


ORDER_COLUMNS = [
    "order_id",
    "customer_unique_id",
    "customer_state",
    "customer_city",
    "order_status",
    "is_delivered",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "order_month",
    "order_value",
    "freight_value",
    "payment_value",
    "payment_type",
    "payment_installments",
    "n_items",
    "category",
    "review_score",
    "delivery_days",
    "estimated_days",
    "delay_days",
    "is_late",
]


def build_orders(raw: RawTables, order_items: DataFrame | None = None) -> DataFrame:
    """Curated orders: one row per raw order with value, payment, review, buyer, category and delivery columns."""
    items = order_items if order_items is not None else build_order_items(raw.order_lines, raw.products, raw.category_names)
    base = raw.purchase_orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    buyers = raw.buyers.select("customer_id", "customer_unique_id", "customer_state", "customer_city")
    # The buyer join runs first on the narrow order rows; the four order-level
    # aggregates then share one hash partitioning on order_id.
    joined = (
        base.join(buyers, "customer_id", "left")
        .join(order_item_totals(raw.order_lines), "order_id", "left")
        .join(dominant_category(items), "order_id", "left")
        .join(order_payment_summary(raw.order_payments), "order_id", "left")
        .join(order_review_scores(raw.order_reviews).drop("n_reviews"), "order_id", "left")
        .withColumn("category", F.coalesce("category", F.lit(UNKNOWN_CATEGORY)))
    )
    return with_delivery_features(joined).select(ORDER_COLUMNS)


def build_customers(orders: DataFrame) -> DataFrame:
    """Curated customers: one row per person over all orders (not windowed).

    ``state`` is the state of the person's earliest order that has one (ties by
    smallest order_id), a deterministic stand-in for "first in file order".
    """
    person = orders.filter(F.col("customer_unique_id").isNotNull())
    state_key = F.when(
        F.col("customer_state").isNotNull(), F.struct("order_purchase_timestamp", "order_id")
    )
    agg = person.groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("first_order"),
        F.max("order_purchase_timestamp").alias("last_order"),
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("total_spend"),
        F.avg("review_score").alias("avg_review"),
        F.min_by("customer_state", state_key).alias("state"),
    )
    return agg.select(
        "customer_unique_id",
        "first_order",
        "last_order",
        "n_orders",
        "total_spend",
        "avg_review",
        "state",
        month_start("first_order").alias("cohort_month"),
        (F.col("n_orders") > 1).alias("is_repeat"),
    )


def clean_experiment(units: DataFrame, cap: int = EXPERIMENT_ROUNDS_CAP) -> DataFrame:
    """Experiment units with 0/1 outcomes, dropping units whose rounds reach the cap."""
    return units.filter(F.col("sum_gamerounds") < F.lit(cap)).select(
        "userid",
        "version",
        "sum_gamerounds",
        F.col("retention_1").cast("int").alias("retention_1"),
        F.col("retention_7").cast("int").alias("retention_7"),
    )


def window_bounds(start: str = WINDOW_START, end: str = WINDOW_END) -> tuple[_dt.datetime, _dt.datetime]:
    """Half-open [start 00:00, day after end 00:00) bounds of an analysis window."""
    lo = _dt.datetime.fromisoformat(start)
    hi = _dt.datetime.fromisoformat(end) + _dt.timedelta(days=1)
    return lo, hi


def in_window(ts_col: str = "order_purchase_timestamp", start: str = WINDOW_START, end: str = WINDOW_END):
    """Predicate for a purchase inside the window; literal bounds reach the Parquet scan as pushed filters."""
    lo, hi = window_bounds(start, end)
    c = F.col(ts_col)
    lo_lit = F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz")
    hi_lit = F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz")
    return (c >= lo_lit) & (c < hi_lit)


def clip_to_window(orders: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Orders purchased from ``start`` 00:00 up to, not including, the day after ``end``.

    When the table carries ``order_month`` the implied month bounds are stated
    too: Spark does not derive them from the timestamp predicate, and on a
    table stored partitioned by month they prune whole partitions.
    """
    cond = in_window("order_purchase_timestamp", start, end)
    if "order_month" in orders.columns:
        lo, hi = window_bounds(start, end)
        first = F.lit(lo.date().replace(day=1).isoformat()).cast("date")
        last = F.lit((hi - _dt.timedelta(microseconds=1)).date().replace(day=1).isoformat()).cast("date")
        cond = cond & F.col("order_month").between(first, last)
    return orders.filter(cond)


def label_dimensions(orders: DataFrame, state_names: DataFrame) -> DataFrame:
    """Display labels for each order's state and category.

    The category's label is computed on each row, so orders are never shuffled
    by a key with few values; only the small table of state names is joined.
    """
    names = state_names.groupBy("state_code").agg(F.min("state_name").alias("state_name"))
    labelled = orders.select("order_id", "customer_state", category_label(F.col("category")).alias("category_label"))
    joined = labelled.join(names, F.col("customer_state") == F.col("state_code"), "left")
    state = F.col("customer_state")
    return joined.select(
        "order_id",
        F.when(state.isNull() | (state == ""), F.lit("Unknown"))
        .otherwise(F.coalesce("state_name", state))
        .alias("state_label"),
        "category_label",
    )
