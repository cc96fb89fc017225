"""Invariants checked on generated inputs (all rows made up by the generator)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.operators import curate, experiment, funnel, retention
from tests.helpers import order, raw_tables

STATUSES = ["created", "approved", "invoiced", "processing", "shipped", "delivered", "canceled", "unavailable"]
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.sampled_from(STATUSES), max_size=40))
def test_funnel_never_rises(spark, statuses):
    df = spark.createDataFrame([(s,) for s in statuses], "order_status string")
    counts = [r["orders"] for r in funnel.status_funnel(df).orderBy("stage_index").collect()]
    assert counts == sorted(counts, reverse=True) and len(counts) == 6


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 400), st.sampled_from(STATUSES)), min_size=1, max_size=25))
def test_orders_survive_and_cohorts_start_at_one(spark, specs):
    base = dt.datetime(2017, 1, 1)
    orders = [
        order(f"o{i}", f"c{i}", status=s, purchase=(base + dt.timedelta(days=day)).isoformat(sep=" "))
        for i, (_, day, s) in enumerate(specs)
    ]
    buyers = [(f"c{i}", f"u{p}", "1", "x", "SP") for i, (p, _, _) in enumerate(specs)]
    raw = raw_tables(spark, purchase_orders=orders, buyers=buyers)
    built = curate.build_orders(raw)
    assert built.count() == len(specs)
    customers = curate.build_customers(built)
    ret = retention.cohort_retention(built, customers)
    assert all(r["retention"] == 1.0 for r in ret.filter("month_index = 0").collect())
    (o,) = funnel.delivery_outcomes(built).collect()
    assert o["delivered"] + o["failed"] + o["in_progress"] == o["total"] == len(specs)


@SETTINGS
@given(st.lists(st.integers(0, 6), min_size=1, max_size=30), st.lists(st.integers(0, 6), min_size=1, max_size=30))
def test_mann_whitney_u_statistics_add_up(spark, a, b):
    rows = [("x", float(v)) for v in a] + [("y", float(v)) for v in b]
    df = spark.createDataFrame(rows, "g string, v double")
    (u1,) = experiment.mann_whitney(df, "g", "v", "x", "y").collect()
    (u2,) = experiment.mann_whitney(df.repartition(3), "g", "v", "y", "x").collect()
    assert u1["u"] + u2["u"] == len(a) * len(b)
