"""Cohorts, repeat buying and retention of people (``customer_unique_id``).

Per-person work is done with grouped aggregates (``min``, ``min_by``, ``count``),
which combine partially on each partition, so a person with very many orders
never lands whole in one task. Where a per-person value has to meet the
person's orders again, the join is on the person key and adaptive execution
splits the partitions of hot persons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import days_between, month_start, round_half_even, safe_div
from orderlens.operators.quantiles import exact_quantiles


def _people_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("customer_unique_id").isNotNull())


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each first-order cohort active in each later calendar month (absent cells are not 0)."""
    cohorts = customers.select("customer_unique_id", "cohort_month")
    # Distinct (person, month) first: a person with very many orders shrinks to
    # one row per active month before meeting the person-keyed join.
    person_months = _people_orders(orders).select("customer_unique_id", "order_month").distinct()
    active = (
        person_months.join(cohorts, "customer_unique_id", "inner")
        .withColumn(
            "month_index",
            (
                (F.year("order_month") - F.year("cohort_month")) * 12
                + (F.month("order_month") - F.month("cohort_month"))
            ).cast("int"),
        )
        .groupBy("cohort_month", "month_index")
        .agg(F.count_distinct("customer_unique_id").alias("active"))
    )
    sizes = customers.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month", "inner").select(
        "cohort_month",
        "month_index",
        "active",
        "cohort_size",
        round_half_even(safe_div(F.col("active"), F.col("cohort_size")), 4).alias("retention"),
    )


def retention_triangle(retention: DataFrame, min_size: int = 500, max_offset: int = 12) -> DataFrame:
    """Cohort retention as a wide cohort × month-offset matrix for cohorts of at least ``min_size``."""
    offsets = list(range(max_offset + 1))
    big = retention.filter((F.col("cohort_size") >= min_size) & F.col("month_index").between(0, max_offset))
    wide = big.groupBy("cohort_month").pivot("month_index", offsets).agg(F.first("retention"))
    return wide.select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort"),
        *[F.col(str(i)).cast("double").alias(f"m{i}") for i in offsets],
    )


def retention_summary(triangle: DataFrame, max_offset: int = 12) -> DataFrame:
    """Peak retention at offsets ≥ 1 and the unweighted mean of the month-1 cells."""
    later = [F.col(f"m{i}") for i in range(1, max_offset + 1)]
    row_peak = F.greatest(*later) if len(later) > 1 else later[0]
    return triangle.agg(F.max(row_peak).alias("peak_retention"), F.avg("m1").alias("month1_mean"))


def order_frequency(customers: DataFrame) -> DataFrame:
    """People with 1, 2 and 3+ orders, their shares and the overall repeat rate; always three rows."""
    n = F.col("n_orders")
    agg = customers.agg(
        F.count_if(n == 1).alias("b1"),
        F.count_if(n == 2).alias("b2"),
        F.count_if(n >= 3).alias("b3"),
        F.count(F.lit(1)).alias("total"),
        F.avg(F.col("is_repeat").cast("int")).alias("repeat_rate"),
    )
    long = agg.selectExpr(
        "stack(3, '1 order', b1, '2 orders', b2, '3+ orders', b3) as (bucket, people)", "total", "repeat_rate"
    )
    return long.select(
        "bucket", "people", safe_div(F.col("people"), F.col("total")).alias("share"), "repeat_rate"
    )


def new_vs_returning(window_orders: DataFrame) -> DataFrame:
    """Monthly window orders split into each person's first window order (new) and the rest (returning).

    A person is new in the month of their first order, so counting people by
    that month gives the new orders, and all other orders are returning ones.
    """
    people = _people_orders(window_orders)
    new = people.groupBy("customer_unique_id").agg(F.min("order_month").alias("order_month")).groupBy("order_month").agg(
        F.count(F.lit(1)).alias("new_orders")
    )
    monthly = people.groupBy("order_month").agg(F.count(F.lit(1)).alias("orders")).join(new, "order_month", "left").select(
        "order_month", F.coalesce("new_orders", F.lit(0)).alias("new_orders"),
        (F.col("orders") - F.coalesce("new_orders", F.lit(0))).alias("returning_orders"),
    )
    total = monthly.agg(safe_div(F.sum("returning_orders"), F.sum(F.col("new_orders") + F.col("returning_orders"))).alias("returning_share"))
    return monthly.crossJoin(total)


def first_two_purchases(orders: DataFrame) -> DataFrame:
    """Per person: first purchase time, rows at that instant, and the next strictly later purchase.

    Same-instant orders collapse to one row with a count; then only each
    person's two earliest instants are kept. Spark applies that limit in every
    task before it moves rows to their person.
    """
    instants = (
        _people_orders(orders)
        .groupBy("customer_unique_id", "order_purchase_timestamp")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    place = F.row_number().over(Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp"))
    first, ts = F.col("place") == 1, F.col("order_purchase_timestamp")
    return (
        instants.withColumn("place", place).filter("place <= 2").groupBy("customer_unique_id").agg(
            F.min(ts).alias("first_ts"), F.max(F.when(first, F.col("n"))).alias("n_at_first"), F.max(F.when(~first, ts)).alias("next_ts")
        )
    )


def time_to_second_order(orders: DataFrame) -> DataFrame:
    """Fractional days from each person's first order to the first strictly later one, summarised."""
    gaps = first_two_purchases(orders).filter(F.col("next_ts").isNotNull()).select(
        days_between("next_ts", "first_ts").alias("gap")
    )
    agg = gaps.agg(
        F.count(F.lit(1)).alias("people"),
        F.avg("gap").alias("mean_days"),
        F.avg((F.col("gap") <= 30).cast("int")).alias("share_30"),
        F.avg((F.col("gap") <= 90).cast("int")).alias("share_90"),
    )
    med = exact_quantiles(gaps, "gap", [0.5]).select(F.col("q0").alias("median_days"))
    return agg.crossJoin(med).select("people", "median_days", "mean_days", "share_30", "share_90")


def second_order_gaps(orders: DataFrame) -> DataFrame:
    """Per person with a strictly later order: fractional days from the first order to the next one."""
    return first_two_purchases(orders).filter(F.col("next_ts").isNotNull()).select(
        "customer_unique_id", days_between("next_ts", "first_ts").alias("gap")
    )


def second_order_gap_histogram(orders: DataFrame, bins: int = 40, cap: float = 365.0) -> DataFrame:
    """Histogram of days to the second order, clipped at ``cap``."""
    from orderlens.operators.metrics import histogram

    return histogram(second_order_gaps(orders), "gap", bins, cap).select("bin", "lower", "upper", "n_in_bin", "density")


def repeat_gaps(orders: DataFrame) -> DataFrame:
    """Per person with two or more orders: whole days from the first to the second order row (0 for same instant)."""
    firsts = first_two_purchases(orders).filter((F.col("n_at_first") >= 2) | F.col("next_ts").isNotNull())
    second = F.when(F.col("n_at_first") >= 2, F.col("first_ts")).otherwise(F.col("next_ts"))
    return firsts.select("customer_unique_id", F.floor(days_between(second, F.col("first_ts"))).cast("double").alias("gap"))


def repeat_gap_histogram(orders: DataFrame, bins: int = 36, cap: float = 365.0) -> DataFrame:
    """Histogram of whole days between a person's first and second order rows, clipped at ``cap``."""
    from orderlens.operators.metrics import histogram

    return histogram(repeat_gaps(orders), "gap", bins, cap).select("bin", "lower", "upper", "n_in_bin", "density")


def repeat_within_days(orders: DataFrame, customers: DataFrame, days: int = 90) -> DataFrame:
    """Share of all people whose second order row came within ``days`` whole days of the first.

    The second row is the second earliest purchase counting repeats, so two
    orders at the same instant give a gap of 0. No censoring: everyone counts
    in the denominator.
    """
    firsts = first_two_purchases(orders)
    second = F.when(F.col("n_at_first") >= 2, F.col("first_ts")).otherwise(F.col("next_ts"))
    gaps = firsts.select(F.floor(days_between(second, F.col("first_ts"))).cast("double").alias("gap"))
    agg = gaps.agg(
        F.count(F.lit(1)).alias("people"),
        safe_div(F.count_if(F.col("gap") <= days), F.count(F.lit(1))).alias("rate"),
    )
    # Whole-day gaps: their distinct values are bounded by the span of purchase dates.
    med = exact_quantiles(gaps.filter(F.col("gap").isNotNull()), "gap", [0.5], method="aggregate").select(
        F.col("q0").alias("median_gap")
    )
    avg_orders = customers.agg(F.avg("n_orders").alias("avg_orders"))
    return agg.crossJoin(med).crossJoin(avg_orders).select("people", "rate", "median_gap", "avg_orders")


def repeat_rate_by_state(customers: DataFrame, min_n: int = 500, top: int = 10) -> DataFrame:
    """Repeat rate per state among states with at least ``min_n`` people; the top ``top``."""
    per_state = (
        customers.filter(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("people"), F.avg(F.col("is_repeat").cast("int")).alias("repeat_rate"))
        .filter(F.col("people") >= min_n)
    )
    return per_state.orderBy(F.desc("repeat_rate"), F.asc("state")).limit(top)


def repeat_rate_by_first_category(
    orders: DataFrame, customers: DataFrame, min_n: int = 500, top: int = 10
) -> DataFrame:
    """Repeat rate by the category of each person's earliest order (ties by smallest order_id)."""
    first_cat = _people_orders(orders).groupBy("customer_unique_id").agg(
        F.min_by("category", F.struct("order_purchase_timestamp", "order_id")).alias("first_category")
    )
    joined = customers.select("customer_unique_id", "is_repeat").join(first_cat, "customer_unique_id", "left")
    per_cat = (
        joined.filter(F.col("first_category").isNotNull())
        .groupBy("first_category")
        .agg(F.count(F.lit(1)).alias("people"), F.avg(F.col("is_repeat").cast("int")).alias("repeat_rate"))
        .filter(F.col("people") >= min_n)
    )
    return per_cat.orderBy(F.desc("repeat_rate"), F.asc("first_category")).limit(top)


def realized_ltv(customers: DataFrame) -> DataFrame:
    """Mean realised spend of one-time, repeat and all customers, with the repeat / one-time ratio."""
    rep = F.col("is_repeat")
    agg = customers.agg(
        F.count_if(~rep).alias("n1"),
        F.avg(F.when(~rep, F.col("total_spend"))).alias("s1"),
        F.count_if(rep).alias("n2"),
        F.avg(F.when(rep, F.col("total_spend"))).alias("s2"),
        F.count(F.lit(1)).alias("n3"),
        F.avg("total_spend").alias("s3"),
    )
    long = agg.selectExpr(
        "stack(3, 'one_time', n1, s1, 'repeat', n2, s2, 'all', n3, s3) as (segment, people, avg_spend)",
        "try_divide(s2, s1) as ratio",
    )
    return long


def repeat_rate_by_cohort(customers: DataFrame, start: str = "2016-09-01", end: str = "2018-08-31") -> DataFrame:
    """Repeat percentage per cohort month between ``start`` and ``end``."""
    return (
        customers.filter(F.col("cohort_month").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("people"),
            (F.avg(F.col("is_repeat").cast("int")) * 100.0).alias("repeat_pct"),
        )
    )


def trailing_active_buyers(window_orders: DataFrame, days: int = 90, true_window: bool = False) -> DataFrame:
    """Distinct buyers per month m with m − days < purchase ≤ 00:00 of the last day of m's month.

    This is the window as the analysis defines it: it spans about 117–120 days
    and leaves out almost all of the month's last day. With ``true_window`` the
    window is instead the ``days`` days ending when m's month ends:
    next month start − days ≤ purchase < next month start.

    The range join is recast as an explode of each order's few candidate
    months (those from its own month to ``days`` later) and an exact filter,
    then a distinct count per month; every month from the first to the last
    purchase month appears.
    """
    people = _people_orders(window_orders).select("customer_unique_id", "order_purchase_timestamp", "order_month")
    ts = F.col("order_purchase_timestamp")
    last_month = F.trunc(F.date_add(ts.cast("date"), days), "month")
    candidates = people.withColumn(
        "month", F.explode(F.sequence(F.col("order_month"), last_month, F.expr("interval 1 month")))
    )
    if true_window:
        next_month = F.add_months(F.col("month"), 1).cast("timestamp_ntz")
        in_range = (ts >= F.date_sub(F.add_months(F.col("month"), 1), days).cast("timestamp_ntz")) & (ts < next_month)
    else:
        month_end = F.last_day("month").cast("timestamp_ntz")
        in_range = (ts > F.date_sub(F.col("month"), days).cast("timestamp_ntz")) & (ts <= month_end)
    hits = candidates.filter(in_range)
    active = hits.groupBy("month").agg(F.count_distinct("customer_unique_id").alias("active_buyers"))
    bounds = people.agg(F.min("order_month").alias("lo"), F.max("order_month").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    return spine.join(active, "month", "left").select(
        "month", F.coalesce("active_buyers", F.lit(0)).cast("long").alias("active_buyers")
    )


def seller_cohorts(order_lines: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Sellers by the month of their first sale: how many sell in later months, and for how much.

    A sale is a line of a known order, whatever its status. Lines are summed per seller and month before
    anything meets on the seller, so a seller with a large share of all lines is a few dozen rows there.
    """
    months = purchase_orders.groupBy("order_id").agg(F.min(month_start("order_purchase_timestamp")).alias("month"))
    sales = (
        order_lines.join(months, "order_id").groupBy("seller_id", "month").agg(F.sum("price").alias("gmv"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("seller_id")))
    )
    index = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cells = sales.groupBy("cohort_month", index.cast("int").alias("month_index")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("gmv").alias("gmv")
    )
    size = F.max(F.when(F.col("month_index") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "month_index", "active", "cohort_size",
        safe_div(F.col("active"), F.col("cohort_size")).alias("retention"), "gmv",
    )


def late_first_order_leak(orders: DataFrame) -> DataFrame:
    """Repeat rate and later spend of people by whether their first order came late.

    A person's first order is the earliest purchase, ties to the smallest order id; it must be delivered
    with known lateness. gmv_leak is what the group would have spent more at the on-time group's later spend.
    """
    spend = F.coalesce("payment_value", F.lit(0.0))
    first = F.min_by(
        F.struct((F.col("is_delivered") & F.col("is_late").isNotNull()).alias("known"), "is_late", spend.alias("spend")),
        F.struct("order_purchase_timestamp", "order_id"),
    )
    people = _people_orders(orders).groupBy("customer_unique_id").agg(
        first.alias("first"), F.count(F.lit(1)).alias("n"), F.sum(spend).alias("spend")
    )
    groups = people.filter("first.known").groupBy(F.col("first.is_late").alias("first_late")).agg(
        F.count(F.lit(1)).alias("people"), F.avg((F.col("n") > 1).cast("int")).alias("repeat_rate"),
        F.avg(F.when(F.col("n") > 1, F.col("spend") - F.col("first.spend")).otherwise(0.0)).alias("later_spend"),
    )
    on_time = F.max(F.when(~F.col("first_late"), F.col("later_spend"))).over(Window.partitionBy())  # two rows at most
    return groups.withColumn("gmv_leak", F.col("people") * (on_time - F.col("later_spend")))
