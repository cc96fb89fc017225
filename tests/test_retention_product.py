import datetime as dt
import math

from orderlens.operators import curate, diagnose, product, retention
from tests.helpers import order, raw_tables, rows


def _orders(spark, purchase_orders, buyers, **extra):
    return curate.build_orders(raw_tables(spark, purchase_orders=purchase_orders, buyers=buyers, **extra))


def test_second_order_gap_is_fractional_in_one_and_floored_in_the_other(spark):
    orders = _orders(
        spark,
        [order("a", "c1", purchase="2017-01-01 00:00:00"), order("b", "c2", purchase="2017-01-01 00:00:00"),
         order("c", "c3", purchase="2017-04-11 12:00:00")],
        [("c1", "u1", "1", "x", "SP"), ("c2", "u1", "1", "x", "SP"), ("c3", "u1", "1", "x", "SP")],
    )
    (t,) = retention.time_to_second_order(orders).collect()
    assert t["people"] == 1 and math.isclose(t["median_days"], 100.5)
    (w,) = retention.repeat_within_days(orders, curate.build_customers(orders)).collect()
    assert w["median_gap"] == 0.0 and w["rate"] == 1.0 and w["avg_orders"] == 3.0


def test_trailing_buyers_miss_most_of_the_last_day(spark):
    orders = _orders(
        spark,
        [order("a", "c1", purchase="2018-03-31 00:00:00"), order("b", "c2", purchase="2018-03-31 00:01:00")],
        [("c1", "u1", "1", "x", "SP"), ("c2", "u2", "1", "x", "SP")],
    )
    got = {r["month"]: r["active_buyers"] for r in retention.trailing_active_buyers(orders).collect()}
    assert got == {dt.date(2018, 3, 1): 1}


def test_trailing_buyers_span_about_four_months(spark):
    orders = _orders(
        spark,
        [order("a", "c1", purchase="2018-01-10 00:00:00"), order("b", "c2", purchase="2018-06-10 00:00:00")],
        [("c1", "u1", "1", "x", "SP"), ("c2", "u2", "1", "x", "SP")],
    )
    got = {r["month"]: r["active_buyers"] for r in retention.trailing_active_buyers(orders).collect()}
    assert got[dt.date(2018, 1, 1)] == 1 and got[dt.date(2018, 4, 1)] == 1
    assert got[dt.date(2018, 5, 1)] == 0 and got[dt.date(2018, 6, 1)] == 1 and len(got) == 6


def test_cohort_retention_month_zero_is_one(spark):
    orders = _orders(
        spark,
        [order("a", "c1", purchase="2017-01-05 00:00:00"), order("b", "c2", purchase="2017-03-05 00:00:00"),
         order("c", "c3", purchase="2017-01-20 00:00:00")],
        [("c1", "u1", "1", "x", "SP"), ("c2", "u1", "1", "x", "SP"), ("c3", "u2", "1", "x", "SP")],
    )
    got = {(r["cohort_month"], r["month_index"]): r["retention"]
           for r in retention.cohort_retention(orders, curate.build_customers(orders)).collect()}
    assert got == {(dt.date(2017, 1, 1), 0): 1.0, (dt.date(2017, 1, 1), 2): 0.5}


def test_new_vs_returning_ranks_by_time_then_id(spark):
    orders = _orders(
        spark,
        [order("b", "c1", purchase="2017-01-05 00:00:00"), order("a", "c2", purchase="2017-01-05 00:00:00"),
         order("c", "c3", purchase="2017-02-05 00:00:00")],
        [("c1", "u1", "1", "x", "SP"), ("c2", "u1", "1", "x", "SP"), ("c3", "u1", "1", "x", "SP")],
    )
    got = {r["order_month"]: (r["new_orders"], r["returning_orders"]) for r in retention.new_vs_returning(orders).collect()}
    assert got == {dt.date(2017, 1, 1): (1, 1), dt.date(2017, 2, 1): (0, 1)}


def test_order_frequency_always_has_three_buckets(spark):
    customers = spark.createDataFrame([(1, False), (1, False), (4, True)], "n_orders bigint, is_repeat boolean")
    got = {r["bucket"]: r["people"] for r in retention.order_frequency(customers).collect()}
    assert got == {"1 order": 2, "2 orders": 0, "3+ orders": 1}


def test_a_seller_rated_four_is_high_but_in_the_lower_band(spark):
    sellers = spark.createDataFrame(
        [("s1", 100.0, 4.0), ("s2", 300.0, 2.0), ("s3", 100.0, None)], "seller_id string, gmv double, avg_review double"
    )
    (h,) = product.high_rated_share(sellers).collect()
    assert math.isclose(h["gmv_share_high"], 0.2) and math.isclose(h["seller_share_high"], 0.5)
    bands = {r["band"]: r["gmv_pct"] for r in product.gmv_by_rating_band(sellers).collect()}
    assert math.isclose(bands["3.5-4.0"], 20.0) and math.isclose(bands["<3.0"], 60.0) and bands["4.0-4.5"] == 0.0
    assert len(bands) == 5


def test_seller_review_is_weighted_by_line(spark):
    items = spark.createDataFrame(
        [("o1", "s1", 10.0), ("o1", "s1", 10.0), ("o1", "s1", 10.0), ("o2", "s1", 5.0)],
        "order_id string, seller_id string, price double",
    )
    orders = spark.createDataFrame([("o1", 5.0), ("o2", 1.0)], "order_id string, review_score double")
    (s,) = product.seller_scorecard(items, orders).collect()
    assert s["gmv"] == 35.0 and s["n_items"] == 4 and s["avg_review"] == 4.0


def test_trough_searches_every_month_unless_told_otherwise(spark):
    monthly = spark.createDataFrame(
        [(dt.date(2016, 9, 1), 1, 1.0), (dt.date(2017, 1, 1), 100, 4.2), (dt.date(2018, 2, 1), 100, 3.6),
         (dt.date(2018, 5, 1), 100, 4.0)],
        "order_month date, orders bigint, avg_review double",
    )
    (d,) = diagnose.metric_drop(monthly).collect()
    assert d["trough_month"] == dt.date(2016, 9, 1) and math.isclose(d["baseline"], 4.1)
    (s,) = diagnose.metric_drop(monthly, search=["2018-02", "2018-03"]).collect()
    assert s["trough_month"] == dt.date(2018, 2, 1)
    assert math.isclose(s["drop_pct"], (4.1 - 3.6) / 4.1 * 100)


def test_constant_driver_has_no_correlation(spark):
    monthly = spark.createDataFrame(
        [(dt.date(2017, m, 1), 10, 4.0 + m / 10, 0.9, float(m)) for m in range(1, 5)],
        "order_month date, orders bigint, avg_review double, on_time_rate double, avg_delivery_days double",
    )
    got = {r["driver"]: r for r in diagnose.driver_correlation(monthly).collect()}
    assert got["on_time_rate"]["corr"] is None and got["on_time_rate"]["months"] == 4
    assert math.isclose(got["avg_delivery_days"]["corr"], 1.0)
    assert rows(diagnose.driver_correlation(monthly, min_orders=100))[0]["months"] == 0


def test_true_trailing_window_covers_the_whole_last_day(spark):
    orders = _orders(
        spark,
        [order("a", "c1", purchase="2018-03-31 00:00:00"), order("b", "c2", purchase="2018-03-31 23:59:59"),
         order("c", "c3", purchase="2018-01-01 12:00:00"), order("d", "c4", purchase="2017-12-31 23:00:00"),
         order("e", "c5", purchase="2017-12-15 00:00:00")],
        [("c1", "u1", "1", "x", "SP"), ("c2", "u2", "1", "x", "SP"), ("c3", "u3", "1", "x", "SP"),
         ("c4", "u4", "1", "x", "SP"), ("c5", "u5", "1", "x", "SP")],
    )
    got = {r["month"]: r["active_buyers"] for r in retention.trailing_active_buyers(orders, true_window=True).collect()}
    # True window for March: 2018-01-01 00:00 up to 2018-04-01 00:00, so a, b and c.
    assert got[dt.date(2018, 3, 1)] == 3
    coded = {r["month"]: r["active_buyers"] for r in retention.trailing_active_buyers(orders).collect()}
    # Coded window for March: after 2017-12-01 00:00 up to 2018-03-31 00:00, so a, c, d and e.
    assert coded[dt.date(2018, 3, 1)] == 4
