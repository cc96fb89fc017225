import math

from orderlens.operators import curate, funnel, metrics
from tests.helpers import order, raw_tables, rows, ts


def _orders(spark, **tables):
    return curate.build_orders(raw_tables(spark, **tables))


def test_aov_differs_between_kpis_and_monthly(spark):
    orders = _orders(
        spark,
        purchase_orders=[order("o1", "c1"), order("o2", "c2")],
        order_payments=[("o1", 1, "credit_card", 1, 100.0)],
        buyers=[("c1", "u1", "1", "a", "SP"), ("c2", "u2", "1", "a", "SP")],
    )
    customers = curate.build_customers(orders)
    (k,) = metrics.kpi_summary(orders, customers).collect()
    (m,) = metrics.monthly_metrics(orders).collect()
    assert k["aov"] == 100.0 and m["aov"] == 50.0
    assert k["gmv"] == 100.0 and m["gmv"] == 100.0


def _lateness_orders(spark):
    return _orders(
        spark,
        purchase_orders=[
            order("late", "c1", delivered="2017-01-30 00:00:00", estimate="2017-01-20 00:00:00"),
            order("on_time", "c2", delivered="2017-01-15 00:00:00", estimate="2017-01-20 00:00:00"),
            order("unknown", "c3"),
            order("canceled_late", "c4", status="canceled", delivered="2017-01-30 00:00:00", estimate="2017-01-20 00:00:00"),
        ],
    )


def test_three_lateness_denominators(spark):
    from orderlens.operators import explore

    orders = _lateness_orders(spark)
    (k,) = metrics.kpi_summary(orders, curate.build_customers(orders)).collect()
    assert k["on_time_rate"] == 0.5
    stages = {r["stage"]: r["orders"] for r in funnel.delivery_funnel(orders).collect()}
    assert stages == {"purchased": 4, "delivered": 3, "on_time": 2}
    (s,) = explore.slice_summary(orders).collect()
    assert math.isclose(s["late_rate"], 2 / 3)


def test_status_funnel_never_rises(spark):
    statuses = ["delivered"] * 5 + ["shipped"] * 2 + ["canceled"] * 3
    df = spark.createDataFrame([(s,) for s in statuses], "order_status string")
    got = rows(funnel.status_funnel(df), "stage_index")
    counts = [r["orders"] for r in got]
    assert counts == sorted(counts, reverse=True)
    by_stage = {r["stage"]: r for r in got}
    assert by_stage["shipped"]["orders"] == 7 and by_stage["delivered"]["orders"] == 5
    assert by_stage["created"]["step_loss"] is None and by_stage["delivered"]["step_loss"] == 2


def test_funnel_and_outcomes_on_empty_input(spark):
    empty = spark.createDataFrame([], "order_status string")
    got = rows(funnel.status_funnel(empty), "stage_index")
    assert len(got) == 6 and all(r["orders"] == 0 and r["pct_of_top"] == 0.0 for r in got)
    (o,) = funnel.delivery_outcomes(empty).collect()
    assert o["total"] == 0 and o["delivered_pct"] is None


def test_histogram_with_a_single_value(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    got = rows(metrics.histogram(df, "x", 4), "bin")
    assert [r["n_in_bin"] for r in got] == [2, 0, 0, 0]
    assert got[0]["density"] is None


def test_histogram_last_bin_is_closed(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (10.0,)], "x double")
    got = rows(metrics.histogram(df, "x", 5, cap=4.0), "bin")
    assert [r["n_in_bin"] for r in got] == [1, 1, 1, 0, 1]
    assert math.isclose(sum(r["density"] * (r["upper"] - r["lower"]) for r in got), 1.0)


def test_freight_quantile_bins_keep_ties_together(spark):
    vals = [1.0, 2.0, 2.0, 2.0, 3.0]
    df = spark.createDataFrame(
        [(v, True, False) for v in vals], "freight_value double, is_delivered boolean, is_late boolean"
    )
    got = rows(funnel.late_rate_by_freight_quantile(df, q=2), "bin")
    assert [r["orders"] for r in got] == [4, 1]
    assert got[0]["upper"] == 2.0


def test_worst_months_skip_small_months(spark):
    import datetime as dt

    monthly = spark.createDataFrame(
        [(dt.date(2017, 1, 1), 150, 0.9), (dt.date(2017, 2, 1), 50, 0.1), (dt.date(2017, 3, 1), 200, None),
         (dt.date(2017, 4, 1), 300, 0.8)],
        "order_month date, orders bigint, on_time_rate double",
    )
    got = rows(funnel.worst_months(monthly, min_orders=100, k=2))
    assert [r["order_month"].month for r in got] == [4, 1]
    assert math.isclose(got[0]["on_time_pct"], 80.0)


def test_review_distribution_keeps_fractional_scores(spark):
    df = spark.createDataFrame([(1.0,), (1.5,), (1.5,), (None,)], "review_score double")
    got = {r["review_score"]: r["orders"] for r in metrics.review_distribution(df).collect()}
    assert got == {1.0: 1, 1.5: 2}


def test_purchase_before_delivery_days(spark):
    orders = _orders(spark, purchase_orders=[order("o1", "c1", purchase="2017-01-01 00:00:00", delivered="2017-01-03 12:00:00")])
    (r,) = orders.collect()
    assert r["delivery_days"] == 2.5
    assert ts("2017-01-01 00:00:00") == r["order_purchase_timestamp"]
