"""Ratings at purchase, backlog, trips and roll-ups on small made-up tables."""

import datetime as dt
import os

from orderlens.operators import rollups, timelines
from orderlens.plans.context import OrderData
from tests.helpers import frame, order, rows, ts


def test_a_rating_counts_from_the_moment_after_it_was_answered(spark):
    orders = frame(spark, "purchase_orders", [order("a", "1", purchase="2017-01-01 10:00:00"), order("b", "2", purchase="2017-01-05 12:00:00"),
                                              order("c", "3", purchase="2017-01-05 12:00:01"), order("d", "4", purchase="2017-02-01 00:00:00")])
    line = lambda o, i, s="s": (o, i, "p", s, 1.0, 0.0, ts("2017-01-01"))
    lines = frame(spark, "order_lines", [line("a", 1), line("a", 2), line("b", 1), line("c", 1), line("d", 1), line("d", 2, "other"), line("gone", 1)])
    review = lambda o, score, at: ("r", o, score, None, None, ts(at), ts(at))
    reviews = frame(spark, "order_reviews", [review("a", 5, "2017-01-05 12:00:00"), review("b", 1, "2017-01-20 08:00:00"), review("gone", 1, "2017-01-02")])
    got = {(r["order_id"], r["order_item_id"]): (r["n_ratings"], r["rating"], r["high_rated"]) for r in timelines.seller_rating_at_purchase(lines, orders, reviews).collect()}
    assert got == {
        ("a", 1): (0, None, False), ("a", 2): (0, None, False), ("b", 1): (0, None, False), ("c", 1): (2, 5.0, True),
        ("d", 1): (3, 11 / 3, False), ("d", 2): (0, None, False),
    }


def test_backlog_at_the_end_of_each_day(spark):
    orders = frame(spark, "purchase_orders", [
        order("a", "1", purchase="2017-01-01 10:00:00", delivered="2017-01-04 00:00:00", estimate="2017-01-02 00:00:00"),
        order("same day", "2", purchase="2017-01-02 10:00:00", delivered="2017-01-02 20:00:00"),
        order("late end", "3", purchase="2017-01-06 10:00:00", delivered="2017-01-07 01:00:00"),
        order("canceled", "4", status="canceled", purchase="2016-01-06 10:00:00", delivered="2017-01-07 01:00:00"),
    ])
    got = [tuple(r) for r in timelines.delivery_backlog(orders).orderBy("day").collect()]
    day = lambda d: dt.date(2017, 1, d)
    assert got == [(day(1), 1, 0, 0), (day(2), 1, 0, 1), (day(3), 1, 0, 1), (day(4), 0, 0, 0), (day(5), 0, 0, 0), (day(6), 1, 0, 0), (day(7), 0, 0, 0)]
    assert timelines.delivery_backlog(orders.limit(0)).count() == 0


def test_an_order_exactly_a_gap_later_belongs_to_the_trip(spark):
    at = ["2017-01-01 10:00:00", "2017-01-02 10:00:00", "2017-01-03 10:00:00.000001", "2017-01-03 10:00:00.000001"]
    orders = spark.createDataFrame([("p", ts(t), 2.0) for t in at] + [(None, ts(at[0]), 1.0), ("q", ts(at[0]), None)],
                                   "customer_unique_id string, order_purchase_timestamp timestamp_ntz, payment_value double")
    got = rows(timelines.shopping_trips(orders), "customer_unique_id", "trip_no")
    assert [(r["customer_unique_id"], r["trip_no"], r["n_orders"], r["gmv"]) for r in got] == [("p", 1, 2, 4.0), ("p", 2, 2, 4.0), ("q", 1, 1, 0.0)]
    assert got[0]["trip_end"] == ts(at[1]) and got[1]["trip_start"] == ts(at[2])


def test_span_counts_stay_close_to_exact_ones(spark, data_root):
    window = OrderData(spark, os.path.join(data_root, "sf0.1")).window_orders.select("order_month", "customer_unique_id").persist()
    got = {(r["from_month"], r["to_month"]): r for r in rollups.buyers_over_spans(rollups.monthly_buyers(window)).collect()}
    people = {}
    for r in window.where("customer_unique_id IS NOT NULL").collect():
        people.setdefault(r["order_month"], []).append(r["customer_unique_id"])
    months = sorted({m for span in got for m in span})
    assert len(got) == len(months) * (len(months) + 1) // 2 and months[0] == min(people) and months[-1] == max(people)
    for (first, last), r in got.items():
        inside = [p for m, ids in people.items() if first <= m <= last for p in ids]
        exact = len(set(inside))
        assert r["orders"] == len(inside) and abs(r["active_buyers"] - exact) <= max(1, 0.05 * exact)
    window.unpersist()
