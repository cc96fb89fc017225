"""Late causes, routes, alerts, reorders, complaint words and build changes on small made-up tables."""

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

from orderlens.operators import alerts, changes, complaints, promises, reorder
from orderlens.plans.context import OrderData
from orderlens.sources.raw import read_raw_tables
from tests.helpers import frame, order, rows, ts

PROMISED = "2017-01-20 00:00:00"


def _handed_over(row, at):
    return (*row[:5], ts(at) if at else None, *row[6:])


def test_a_seller_is_the_cause_when_a_timely_hand_over_would_have_kept_the_promise(spark):
    late = lambda o, handed: _handed_over(order(o, o, delivered="2017-01-22 00:00:00", estimate=PROMISED), handed)
    orders = frame(spark, "purchase_orders", [
        late("on the limit", "2017-01-12 00:00:00"), late("as long as the delay", "2017-01-14 00:00:00"), late("a second less", "2017-01-13 23:59:59"),
        late("no hand-over", None), late("no lines", "2017-01-14 00:00:00"), order("on time", "x", delivered=PROMISED, estimate=PROMISED),
    ])
    # The earlier of two limits counts.
    lines = frame(spark, "order_lines", [(o, i, "p", "s", 1.0, 0.0, ts(f"2017-01-{12 + i}")) for i in (0, 1)
                                         for o in ("on the limit", "as long as the delay", "a second less", "no hand-over", "on time")])
    got = {r["cause"]: r for r in promises.late_delivery_causes(orders, lines, frame(spark, "order_reviews", [])).collect()}
    assert {c: (r["late_orders"], r["share"]) for c, r in got.items()} == {"carrier": (1, 0.2), "seller": (1, 0.2), "both": (1, 0.2), "unknown": (2, 0.4)}
    assert got["seller"]["avg_delay_days"] == 2.0 and got["seller"]["avg_review"] is None


def test_exactly_the_asked_share_of_a_route_is_enough(spark):
    days = list(range(1, 21))
    orders = frame(spark, "purchase_orders", [order(str(d), "c", purchase="2017-01-01 00:00:00", delivered=f"2017-01-{d + 1:02} 00:00:00", estimate=PROMISED) for d in days])
    lines = frame(spark, "order_lines", [(str(d), i, "p", s, 1.0, 0.0, ts("2017-01-02")) for d in days for i, s in enumerate(["a", "b", "gone"])])
    buyers = frame(spark, "buyers", [("c", "u", "1", "x", "RJ")])
    sellers = frame(spark, "sellers", [("a", "1", "x", "SP"), ("b", "1", "x", "SP")])
    target = lambda **percent: [tuple(r) for r in promises.delivery_targets_by_route(orders, lines, buyers, sellers, **percent).collect()]
    assert target() == [("SP", "RJ", 20, 19.0, 0.95, 19)]
    assert target(percent=96)[0][-1] == 20


def test_alerts_rank_late_orders_first_and_ignore_what_comes_later(spark, data_root):
    raw = read_raw_tables(spark, os.path.join(data_root, "sf0.1"))
    now = F.lit("2018-03-01").cast("timestamp_ntz")
    got = alerts.late_order_alerts(raw.purchase_orders, raw.buyers, "2018-03-01").toPandas().sort_values("order_id", ignore_index=True)
    assert got["risk"].between(0, 1).all() and got["order_id"].is_unique and (got["days_left"] > 0).all()
    late = raw.purchase_orders.selectExpr("order_id", "order_delivered_customer_date > order_estimated_delivery_date AS late").toPandas()
    ended = got.merge(late, on="order_id").dropna(subset=["late"])
    is_late, place = ended["late"].astype(bool), ended["risk"].rank()
    n = is_late.sum()
    assert (place[is_late].sum() - n * (n + 1) / 2) / (n * (~is_late).sum()) >= 0.7
    # The same table as it stood at that moment.
    then = raw.purchase_orders.where(F.col("order_purchase_timestamp") < now).withColumn("order_status", F.lit("unknown"))
    for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"):
        then = then.withColumn(c, F.when(F.col(c) < now, F.col(c)))
    again = alerts.late_order_alerts(then, raw.buyers, "2018-03-01").toPandas().sort_values("order_id", ignore_index=True)
    assert again.equals(got)


def test_alerts_without_any_delivery_so_far(spark):
    orders = frame(spark, "purchase_orders", [order("a", "1", estimate=PROMISED), order("no promise", "1"), order("past", "1", estimate="2017-01-11 00:00:00")])
    assert [tuple(r) for r in alerts.late_order_alerts(orders, frame(spark, "buyers", []), "2017-01-12").collect()] == [("a", 8.0, 0.5)]


def test_a_product_bought_again_in_a_later_order(spark):
    at = ts("2017-01-01 10:00:00")
    row = lambda person, o, days=0, status="delivered", paid=10.0: (person, o, at + dt.timedelta(days=days), status, paid)
    orders = spark.createDataFrame(
        [row("p", "1", status="canceled"), row("p", "2"), row("p", "3", 5, paid=None), row("p", "4", 6, "unavailable"), row("q", "5"), row(None, "6")],
        "customer_unique_id string, order_id string, order_purchase_timestamp timestamp_ntz, order_status string, payment_value double")
    line = lambda o, i, product: (o, i, product, "s", 1.0, 0.0, at)
    # Order 2 repeats a product of the canceled order of the same instant; order 3 holds one product twice.
    lines = frame(spark, "order_lines", [line("1", 1, "a"), line("2", 1, "a"), line("3", 1, "b"), line("3", 2, "b"), line("5", 1, "a")])
    assert [tuple(r) for r in reorder.reorder_baseline(orders, lines).orderBy("kind").collect()] == [
        ("first", 2, 2, 10.0, 0.5), ("other", 2, 1, 10.0, 0.5), ("same_product", 1, 1, 10.0, 0.0)]


def test_repeat_predictions_stay_close_to_the_base_rate_and_ignore_later_orders(spark, data_root):
    orders = OrderData(spark, os.path.join(data_root, "sf0.1")).window_orders
    cut = F.lit("2018-03-01").cast("timestamp_ntz")
    got = reorder.repeat_purchase_model(orders, "2018-03-01").toPandas().set_index("customer_unique_id").sort_index()
    first = orders.where("customer_unique_id IS NOT NULL").groupBy("customer_unique_id").agg(F.min("order_purchase_timestamp").alias("at"))
    assert len(got) == first.where(F.col("at") >= cut).count() and got["predicted"].between(0, 1, inclusive="neither").all()
    decided = got.dropna(subset=["returned"])
    loss = lambda y, p: -math.log(p if y else 1 - p)
    base = decided["predicted"].mean()
    assert sum(map(loss, decided["returned"], decided["predicted"])) <= 1.05 * sum(loss(y, base) for y in decided["returned"])
    firsts = orders.join(first, "customer_unique_id").where((F.col("order_purchase_timestamp") < cut) | (F.col("order_purchase_timestamp") == F.col("at")))
    again = reorder.repeat_purchase_model(firsts.select(orders.columns), "2018-03-01").toPandas().set_index("customer_unique_id").sort_index()
    assert again["predicted"].equals(got["predicted"])


def test_words_of_complaints_in_any_case_and_unicode_form(spark):
    at = ts("2017-01-01")
    review = lambda i, score, text: (str(i), "o", score, None, text, at, at)
    texts = [(1, "NÃO chegou, não!"), (1, "Não2veio"), (5, "chegou"), (5, "nao"), (5, "10/10 \U0001F600"), (1, None), (3, "talvez")]
    reviews = frame(spark, "order_reviews", [review(i, *t) for i, t in enumerate(texts)] + [review(0, *texts[0])])
    got = {r["word"]: (r["low"], r["high"], r["odds_ratio"]) for r in complaints.complaint_words(reviews).collect()}
    assert {w: v[:2] for w, v in got.items()} == {"não": (2, 0), "chegou": (1, 1), "veio": (1, 0), "nao": (0, 1)}
    assert got["não"][2] == 25.0 and got["chegou"][2] == 1.0
    assert complaints.complaint_words(reviews.limit(0)).count() == 0


def test_changes_between_builds_keep_both_values(spark):
    month, later = dt.date(2017, 1, 1), dt.date(2017, 2, 1)
    build = lambda *found: spark.createDataFrame(found, "order_id string, order_month date, payment_value double, category string")
    before = build(("same", month, 0.1 + 0.2, None), ("null", month, None, "a"), ("text", month, 1.0, "a"), ("gone", later, 5.0, "a"))
    after = build(("same", month, 0.3, None), ("null", month, 0.0, "a"), ("text", month, 1.0, "A"), ("new", month, 2.0, "a"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = [tuple(r) for r in changes.build_differences(before, after, root).orderBy("order_month").collect()]
    assert [r[:5] for r in got] == [(month, 1, 0, 2, 1), (later, 0, 1, 0, 0)]
    assert [round(v, 9) for r in got for v in r[5:]] == [1.3, 3.3, 5.0, 0.0]
    kept = {r["order_id"]: r for r in rows(spark.read.parquet(f"{root}/order_changes"))}
    assert kept["text"]["before"]["category"] == "a" and kept["text"]["after"]["category"] == "A"
    assert kept["new"]["before"] is None and kept["gone"]["after"] is None and kept["same"]["before"] is None
