"""Metric-drop investigation: how big the drop is, what drives it and what it costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import round_half_even, safe_div
from orderlens.operators.quantiles import exact_quantiles

INCIDENT_MONTHS = ["2018-02", "2018-03"]
EXCLUDED_MONTHS = ["2017-11", "2016-09", "2016-10", "2016-12"]


def _month_in(col: str, months: list[str]):
    return F.date_format(F.col(col), "yyyy-MM").isin(months)


def metric_drop(
    monthly: DataFrame,
    metric: str = "avg_review",
    incident: list[str] | None = None,
    exclude: list[str] | None = None,
    search: list[str] | None = None,
) -> DataFrame:
    """Normal-month baseline against the lowest month of a monthly metric. One row.

    The baseline is the unweighted mean over months in neither list; the trough
    is searched over all months unless ``search`` names the candidates, so it
    may be a tiny month outside the incident.
    """
    incident = incident if incident is not None else INCIDENT_MONTHS
    exclude = exclude if exclude is not None else EXCLUDED_MONTHS
    m = F.col(metric)
    normal = ~_month_in("order_month", incident + exclude)
    searched = _month_in("order_month", search) if search is not None else F.lit(True)
    candidate = searched & m.isNotNull()
    agg = monthly.agg(
        F.avg(F.when(normal, m)).alias("baseline"),
        F.min(F.when(candidate, m)).alias("trough"),
        F.min_by(F.col("order_month"), F.when(candidate, F.struct(m, F.col("order_month")))).alias("trough_month"),
    )
    return agg.select(
        "baseline",
        "trough",
        "trough_month",
        (safe_div(F.col("baseline") - F.col("trough"), F.col("baseline")) * 100.0).alias("drop_pct"),
    )


def incident_volume_check(monthly: DataFrame, incident: list[str] | None = None, from_year: int = 2017) -> DataFrame:
    """Orders in each incident month beside the median monthly orders from ``from_year`` on (truncated)."""
    incident = incident if incident is not None else INCIDENT_MONTHS
    typical = exact_quantiles(
        monthly.filter(F.year("order_month") >= from_year), "orders", [0.5], method="aggregate"
    ).select(
        F.col("q0").cast("long").alias("typical_orders")
    )
    return (
        monthly.filter(_month_in("order_month", incident))
        .crossJoin(typical)
        .select("order_month", "orders", "typical_orders")
    )


def driver_gap(rated: DataFrame) -> DataFrame:
    """Late against on-time rated deliveries: mean review, count, exact 1-star share, and the gaps."""
    late = F.col("is_late")
    one = (F.col("review_score") == 1.0).cast("int")
    agg = rated.agg(
        F.avg(F.when(late, F.col("review_score"))).alias("m_late"),
        F.count_if(late).alias("n_late"),
        F.avg(F.when(late, one)).alias("s_late"),
        F.avg(F.when(~late, F.col("review_score"))).alias("m_on"),
        F.count_if(~late).alias("n_on"),
        F.avg(F.when(~late, one)).alias("s_on"),
    )
    return agg.selectExpr(
        "stack(2, 'late', m_late, n_late, s_late, 'on_time', m_on, n_on, s_on) as (group, mean_review, n, one_star_share)",
        "m_on - m_late as review_gap",
        "s_late - s_on as one_star_gap",
    )


def segment_delta(
    rated: DataFrame,
    dim: str = "customer_state",
    baseline_year: int = 2017,
    incident: list[str] | None = None,
    min_n: int = 100,
    delta_digits: int = 9,
) -> DataFrame:
    """Per segment: mean review in the incident months against the baseline year, worst first.

    One grouped aggregate with conditional means; a segment must appear in both
    periods and have at least ``min_n`` incident rows. below_median flags
    deltas under the median delta of the kept segments. ``delta_digits``
    rounds the delta (half to even) before it is compared and sorted.
    """
    incident = incident if incident is not None else INCIDENT_MONTHS
    in_base = F.year("order_month") == baseline_year
    in_inc = _month_in("order_month", incident)
    seg = (
        rated.filter(F.col(dim).isNotNull())
        .groupBy(F.col(dim).alias("segment"))
        .agg(
            F.avg(F.when(in_base, F.col("review_score"))).alias("baseline_mean"),
            F.avg(F.when(in_inc, F.col("review_score"))).alias("incident_mean"),
            F.count_if(in_inc).alias("n"),
        )
        .filter(F.col("baseline_mean").isNotNull() & F.col("incident_mean").isNotNull() & (F.col("n") >= min_n))
        .withColumn("delta", F.col("incident_mean") - F.col("baseline_mean"))
    )
    # Means summed in another order can differ in the last digit; rounded, a delta equals itself in both uses.
    seg = seg.withColumn("delta", round_half_even(F.col("delta"), delta_digits))
    med = exact_quantiles(seg, "delta", [0.5], method="aggregate").select(F.col("q0").alias("median_delta"))
    return (
        seg.crossJoin(med)
        .select(
            "segment",
            "baseline_mean",
            "incident_mean",
            "n",
            "delta",
            (F.col("delta") < F.col("median_delta")).alias("below_median"),
        )
        .orderBy("delta", "segment")
    )


def pearson(x, y):
    """Pearson correlation as an aggregate: NULL with fewer than two pairs or zero variance."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def driver_correlation(
    monthly: DataFrame,
    metric: str = "avg_review",
    drivers: list[str] | None = None,
    min_orders: int = 0,
) -> DataFrame:
    """Unweighted correlation across months of ``metric`` with each driver."""
    drivers = drivers or ["on_time_rate", "avg_delivery_days"]
    months = monthly.filter(F.col("orders") >= min_orders)
    stack = ", ".join(f"'{d}', cast({d} as double)" for d in drivers)
    long = months.selectExpr(f"stack({len(drivers)}, {stack}) as (driver, x)", f"cast({metric} as double) as y")
    pairs = long.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    spark = monthly.sparkSession
    spine = spark.createDataFrame([(i, d) for i, d in enumerate(drivers)], "i int, driver string")
    stats = pairs.groupBy("driver").agg(F.count(F.lit(1)).alias("months"), pearson(F.col("x"), F.col("y")).alias("corr"))
    return spine.join(stats, "driver", "left").orderBy("i").select(
        "driver", F.coalesce("months", F.lit(0)).cast("long").alias("months"), "corr"
    )


def excess_impact(
    known: DataFrame,
    rated: DataFrame,
    incident: list[str] | None = None,
    exclude: list[str] | None = None,
) -> DataFrame:
    """Excess late deliveries in the incident months and the 1-star reviews and stars they cost.

    excess = round(incident late − incident orders × late rate of normal months);
    the rounded excess times the review gaps gives the costs, each rounded
    half to even.
    """
    incident = incident if incident is not None else INCIDENT_MONTHS
    exclude = exclude if exclude is not None else ["2017-11"]
    in_inc = _month_in("order_month", incident)
    normal = ~_month_in("order_month", incident + exclude)
    late = F.col("is_late").cast("int")
    base = known.agg(
        F.avg(F.when(normal, late)).alias("base_late_rate"),
        F.count_if(in_inc).alias("incident_orders"),
        F.coalesce(F.sum(F.when(in_inc, late)), F.lit(0)).cast("long").alias("incident_late"),
    ).withColumn(
        "excess_late",
        F.rint(F.col("incident_late") - F.col("incident_orders") * F.col("base_late_rate")).cast("long"),
    )
    gaps = driver_gap(rated).select("review_gap", "one_star_gap").limit(1)
    return base.crossJoin(gaps).select(
        "base_late_rate",
        "incident_orders",
        "incident_late",
        "excess_late",
        F.rint(F.col("excess_late") * F.col("one_star_gap")).cast("long").alias("extra_one_star"),
        F.rint(F.col("excess_late") * F.col("review_gap")).cast("long").alias("stars_lost"),
    )
