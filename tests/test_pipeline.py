import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlens.operators import curate, quality
from orderlens.plans import jobs
from orderlens.plans.pipeline import build_curated_tables
from orderlens.sources import export
from orderlens.sources.curated import read_curated, write_table
from orderlens.sources.raw import MARKETPLACE_TABLES
from orderlens.sources.releases import current_release, scratch_root
from orderlens.testing import frames_match


def _copy_tables(src_dir: str) -> str:
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in (*MARKETPLACE_TABLES, "game_units"):
        shutil.copyfile(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    return dst


def test_build_writes_every_table_and_returns_the_kpis(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    kpis = build_curated_tables(spark, sf0001, out).toPandas()
    want = jobs.kpi_summary(spark, sf0001).toPandas()
    ok, msg = frames_match(kpis, want)
    assert ok, msg
    out = current_release(spark, out)
    for name in ("order_items", "orders", "customers", "experiment", "monthly_metrics"):
        assert os.path.exists(os.path.join(out, "curated", name, "_SUCCESS"))
    for name in ("kpis", "outcomes", "monthly", "funnel", "categories", "states"):
        assert os.path.isdir(os.path.join(out, "web", f"{name}.json"))
    assert spark.read.parquet(os.path.join(out, "web", "slim_orders")).count() > 0
    funnel_rows = spark.read.json(os.path.join(out, "web", "funnel.json")).count()
    assert funnel_rows == 6
    stored = read_curated(spark, os.path.join(out, "curated"), "orders", curate.ORDER_COLUMNS)
    window = curate.clip_to_window(stored, "2017-01-01", "2017-03-31")
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan
    assert window.count() == stored.filter("order_month BETWEEN '2017-01-01' AND '2017-03-01'").count()


def test_a_build_that_stops_halfway_leaves_the_old_tables(spark, sf0001, monkeypatch):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    build_curated_tables(spark, sf0001, out)
    before = current_release(spark, out)
    orders = read_curated(spark, os.path.join(before, "curated"), "orders").count()

    def stop(*args):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(export, "export_metrics_json", stop)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        build_curated_tables(spark, sf0001, out)
    assert current_release(spark, out) == before
    assert read_curated(spark, os.path.join(before, "curated"), "orders").count() == orders
    assert not [name for name in os.listdir(scratch_root(spark).removeprefix("file:")) if name.startswith("stored-")]
    monkeypatch.undo()
    build_curated_tables(spark, sf0001, out)
    assert current_release(spark, out) != before


def test_large_months_are_written_by_several_tasks(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.range(300_000).selectExpr("uuid() AS order_id", "IF(id % 100 = 0, 'b', 'a') AS order_month")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2MB")
    try:
        path = write_table(rows, out, "orders", ["order_month"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = {m: len([f for f in os.listdir(os.path.join(path, f"order_month={m}")) if f.endswith(".parquet")]) for m in "ab"}
    assert files["a"] > 3 and files["b"] == 1


def test_failed_validation_writes_nothing(spark, sf0001):
    data = _copy_tables(sf0001)
    units = pq.read_table(os.path.join(data, "game_units.parquet"))
    # Made-up corruption for the test: one unit gets an arm that does not exist.
    version = units.column("version").to_pylist()
    version[0] = "gate_50"
    units = units.set_column(units.schema.get_field_index("version"), "version", pa.array(version))
    pq.write_table(units, os.path.join(data, "game_units.parquet"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(quality.ValidationError, match="experiment.version in_set"):
        build_curated_tables(spark, data, out)
    assert os.listdir(out) == []


def test_missing_orders_file_stops_at_once(spark, sf0001):
    data = _copy_tables(sf0001)
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(data):
        if name != "purchase_orders.parquet":
            shutil.copyfile(os.path.join(data, name), os.path.join(empty, name))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(Exception, match="(?i)path does not exist|PATH_NOT_FOUND"):
        build_curated_tables(spark, empty, out)
    assert os.listdir(out) == []
