import os
import tempfile

from orderlens.operators import explore
from orderlens.plans import jobs
from orderlens.plans.context import OrderData
from orderlens.sources.raw import MARKETPLACE_TABLES, read_table
from orderlens.testing import frames_match


def test_csv_extracts_give_the_same_curated_orders(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in (*MARKETPLACE_TABLES, "game_units"):
        read_table(spark, sf0001, name).write.option("header", True).option("escape", '"').option(
            "ignoreLeadingWhiteSpace", False
        ).option("ignoreTrailingWhiteSpace", False).csv(
            os.path.join(folder, f"{name}.csv")
        )
    from_csv = OrderData(spark, folder, fmt="csv").orders.toPandas()
    from_parquet = OrderData(spark, sf0001).orders.toPandas()
    # An empty text field reads back from CSV as NULL.
    from_parquet = from_parquet.map(lambda v: None if isinstance(v, str) and v == "" else v)
    ok, msg = frames_match(from_csv, from_parquet)
    assert ok, msg


def test_slim_table_sql_binds_parameters(spark, sf0001):
    slim = jobs._slim(spark, sf0001)
    top = slim.groupBy("customer_state").count().orderBy("count", ascending=False).first()["customer_state"]
    got = explore.query_orders(
        spark, slim, "SELECT count(*) AS n FROM orders WHERE customer_state = :state", {"state": top}
    ).first()["n"]
    assert got == slim.filter(slim.customer_state == top).count()
    (s,) = explore.slice_summary(slim, state=top).collect()
    assert s["orders"] == got


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_in_the_jvm_and_prune_columns(spark, sf001):
    d = OrderData(spark, sf001)
    from orderlens.operators import metrics, retention

    for df in (metrics.monthly_metrics(d.window_orders), retention.cohort_retention(d.orders, d.customers),
               metrics.kpi_summary(d.window_orders, d.customers)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan
        assert "review_comment_message" not in plan


def test_order_level_aggregates_share_one_partitioning(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(OrderData(spark, sf001).orders)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One exchange per input on order_id; no extra exchange between the four order-level joins.
    assert plan.count("hashpartitioning(order_id") <= 6


def test_quantiles_are_exact_on_distinct_and_tied_values(spark):
    import numpy as np

    from orderlens.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.lognormal(2, 1, 3000), np.full(1000, 7.0)])
    df = spark.createDataFrame([(f"g{i % 3}", float(v)) for i, v in enumerate(vals)], "g string, v double")
    probs = [0.0, 0.1, 0.5, 0.9, 0.99, 1.0]
    exactly = exact_quantiles(df, "v", probs).first()
    agg = exact_quantiles(df, "v", probs, method="aggregate").first()
    want = np.quantile(vals, probs)
    for i in range(len(probs)):
        assert abs(exactly[f"q{i}"] - want[i]) < 1e-9 and abs(agg[f"q{i}"] - want[i]) < 1e-9
    by_rank = {r["g"]: r["q0"] for r in exact_quantiles(df, "v", [0.5], by=["g"]).collect()}
    by_agg = {r["g"]: r["q0"] for r in exact_quantiles(df, "v", [0.5], by=["g"], method="aggregate").collect()}
    assert by_rank.keys() == by_agg.keys() and all(abs(by_rank[k] - by_agg[k]) < 1e-9 for k in by_rank)


def test_quantiles_of_many_distinct_values_are_exact(spark):
    import numpy as np

    from orderlens.operators.quantiles import exact_quantiles

    df = spark.range(400_000).selectExpr("CAST(xxhash64(id) AS double) AS v")
    got = exact_quantiles(df, "v", [0.001, 0.25, 0.5, 0.99]).first()
    want = np.quantile(df.toPandas()["v"], [0.001, 0.25, 0.5, 0.99])
    assert all(abs(got[i] - want[i]) <= 1e-12 * abs(want[i]) for i in range(4))
    assert exact_quantiles(df.where("v IS NULL"), "v", [0.5]).collect() == [(None,)]


def test_registered_outcomes_scan_only_what_they_need(spark, sf001):
    from orderlens.plans import jobs

    plan = _plan(jobs.delivery_outcomes(spark, sf001))
    assert "GreaterThanOrEqual(order_purchase_timestamp" in plan
    assert "InMemoryTableScan" not in plan


def test_changed_files_give_a_new_answer(spark, sf0001):
    import os
    import shutil
    import tempfile

    from orderlens.plans import jobs
    from orderlens.sources.raw import MARKETPLACE_TABLES

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in MARKETPLACE_TABLES:
        shutil.copyfile(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    before = jobs.kpi_summary(spark, folder).first()["orders"]
    fewer = spark.read.parquet(os.path.join(sf0001, "purchase_orders.parquet")).limit(50).toPandas()
    fewer.to_parquet(os.path.join(folder, "purchase_orders.parquet"), coerce_timestamps="us")
    assert jobs.kpi_summary(spark, folder).first()["orders"] <= 50 < before


def test_unreadable_csv_value_stops_the_query(spark):
    import os
    import tempfile

    import pytest

    from orderlens.sources.raw import read_table

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "order_payments.csv"), "w") as out:  # deliberately broken for the test
        out.write("order_id,payment_sequential,payment_type,payment_installments,payment_value\na,1,voucher,1,12.5\nb,1,voucher,1,R$ 3\n")
    with pytest.raises(Exception, match="order_payments.payment_value has an unreadable value: R"):
        read_table(spark, folder, "order_payments", "csv").collect()
