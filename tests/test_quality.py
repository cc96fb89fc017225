from orderlens.operators import quality


def test_all_four_order_rule_breaks_are_reported(spark):
    df = spark.createDataFrame(
        [("o1", "delivered", 10.0, -5.0, 1, 6.0, 1.0), ("o1", "lost", 10.0, 5.0, 1, 4.0, 1.0),
         ("o2", "shipped", None, None, None, None, None)],
        "order_id string, order_status string, order_value double, payment_value double, n_items bigint, "
        "review_score double, delivery_days double",
    )
    got = {(r["column_name"], r["check_name"]): r["n_failed"] for r in quality.validate_orders(df).collect()}
    assert got[("order_id", "unique")] == 2
    assert got[("order_status", "in_set")] == 1
    assert got[("payment_value", "ge_0")] == 1
    assert got[("review_score", "between_1_5")] == 1
    assert got[("order_id", "not_null")] == 0 and len(got) == 9


def test_missing_column_and_unreadable_values_fail(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "5")], "customer_unique_id string, n_orders string")
    got = {(r["column_name"], r["check_name"]): r["n_failed"] for r in quality.validate_customers(df).collect()}
    assert got[("is_repeat", "not_null")] == 2
    assert got[("n_orders", "not_null")] == 1
    assert got[("total_spend", "ge_0")] == 2


def test_experiment_rules_and_report(spark):
    units = spark.createDataFrame(
        [(1, "gate_30", 5, 0, 1), (1, "gate_50", 20000, 2, 1)],
        "userid bigint, version string, sum_gamerounds bigint, retention_1 int, retention_7 int",
    )
    rep = quality.validation_report(
        spark.createDataFrame([], curate_orders_schema()), spark.createDataFrame([], customers_schema()), units
    )
    failing = quality.failing_rules(rep)
    assert ("experiment", "userid", "unique", 2) in failing
    assert ("experiment", "version", "in_set", 1) in failing
    assert ("experiment", "sum_gamerounds", "between_0_10000", 1) in failing
    assert ("experiment", "retention_1", "in_set", 1) in failing
    assert len(failing) == 4


def curate_orders_schema():
    from orderlens import schemas

    return schemas.ORDERS


def customers_schema():
    from orderlens import schemas

    return schemas.CUSTOMERS


def test_null_profile_rounds_before_filtering(spark):
    rows = [(None if i == 0 else "x", "y", None if i < 500 else 1.0) for i in range(2000)]
    df = spark.createDataFrame(rows, "a string, b string, c double")
    got = {r["column_name"]: r["null_pct"] for r in quality.null_profile(df).collect()}
    assert got == {"c": 25.0}


def test_sanity_checks_use_strict_bounds(spark):
    orders = spark.createDataFrame([(float(s),) for s in (1, 5, 6)], "review_score double")
    customers = spark.createDataFrame([(True,), (False,)], "is_repeat boolean")
    got = {r["check_name"]: r for r in quality.sanity_checks(orders, customers, (2, 4), (0.4, 0.6)).collect()}
    assert got["order_count"]["passed"] is True and got["order_count"]["value"] == 3.0
    assert got["repeat_rate"]["passed"] is True
    assert got["review_score_range"]["value"] == 1.0 and got["review_score_range"]["passed"] is False
