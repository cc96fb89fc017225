import os
import tempfile

import pyarrow.parquet as pq

from orderlens.plans import jobs
from orderlens.streaming.monthly import KEY_GROUPS, STREAMED, MonthlyMetricsStream
from orderlens.testing import frames_match


def _land(src: str, name: str, table, part: str) -> None:
    folder = os.path.join(src, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"{part}.parquet"))


def test_stream_with_late_rows_resumes_and_ends_equal_to_batch(spark, sf0001):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("products", "category_names"):
        pq.write_table(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), os.path.join(src, f"{name}.parquet"))
    tables = {name: pq.read_table(os.path.join(sf0001, f"{name}.parquet")) for name in STREAMED}
    # First arrival: two thirds of each table; the rest, including old purchases, arrives later.
    for name, t in tables.items():
        cut = (2 * t.num_rows) // 3
        _land(src, name, t.slice(0, cut), "part-0")
    job = MonthlyMetricsStream(spark, src, state)
    job.run_available()
    partial = job.result().count()
    assert partial > 0
    for name, t in tables.items():
        cut = (2 * t.num_rows) // 3
        _land(src, name, t.slice(cut), "part-1")
    job.run_available()
    want = jobs.monthly_metrics_frame(spark, sf0001).toPandas()
    got = job.result().toPandas()
    ok, msg = frames_match(got, want)
    assert ok, msg
    # A rerun with nothing new changes nothing: no row is counted twice.
    job.run_available()
    ok, msg = frames_match(job.result().toPandas(), want)
    assert ok, msg


def test_fact_rows_before_their_orders_are_kept_pending(spark, sf0001):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("products", "category_names"):
        pq.write_table(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), os.path.join(src, f"{name}.parquet"))
    tables = {name: pq.read_table(os.path.join(sf0001, f"{name}.parquet")) for name in STREAMED}
    # Every table except the orders arrives first; the orders arrive last.
    for name, t in tables.items():
        if name != "purchase_orders":
            _land(src, name, t, "part-0")
    job = MonthlyMetricsStream(spark, src, state)
    job.run_available()
    assert job.result().count() == 0
    _land(src, "purchase_orders", tables["purchase_orders"], "part-0")
    job.run_available()
    want = jobs.monthly_metrics_frame(spark, sf0001).toPandas()
    ok, msg = frames_match(job.result().toPandas(), want)
    assert ok, msg


def test_a_small_batch_reads_only_the_months_it_touches(spark, sf0001):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("products", "category_names"):
        pq.write_table(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), os.path.join(src, f"{name}.parquet"))
    tables = {name: pq.read_table(os.path.join(sf0001, f"{name}.parquet")) for name in STREAMED}
    for name, t in tables.items():
        _land(src, name, t if name != "order_reviews" else t.slice(1), "part-0")
    job = MonthlyMetricsStream(spark, src, state)
    job.run_available()
    read = []
    table = job._table
    job._table = lambda name, months: read.append((name, months)) or table(name, months)
    _land(src, "order_reviews", tables["order_reviews"].slice(0, 1), "part-1")
    job.run_available()
    (order,) = tables["order_reviews"].column("order_id").to_pylist()[:1]
    orders = dict(zip(tables["purchase_orders"].column("order_id").to_pylist(), tables["purchase_orders"].column("order_purchase_timestamp").to_pylist()))
    assert sorted(read) == sorted((name, [orders[order].date().replace(day=1)]) for name in STREAMED)
    # The one row is filed under its order's month, and every read of a landed table is pruned to that month.
    plan = job._table("purchase_orders", read[0][1])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan
    ok, msg = frames_match(job.result().toPandas(), jobs.monthly_metrics_frame(spark, sf0001).toPandas())
    assert ok, msg


def test_keys_share_the_state_in_groups(spark, sf0001):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    MonthlyMetricsStream(spark, sf0001, state).run_available()
    keys = 2 * pq.read_table(os.path.join(sf0001, "purchase_orders.parquet")).num_rows  # each order has an id and a buyer
    held = spark.read.format("statestore").load(f"{state}/checkpoints/raw").count()
    assert 0 < held <= KEY_GROUPS < keys
