import datetime as dt

from orderlens.operators import curate
from tests.helpers import frame, order, raw_tables, rows, ts


def test_product_category_falls_back_to_raw_name_then_unknown(spark):
    products = frame(spark, "products", [("p1", "a_b", 1, 1), ("p2", "zz", 1, 1), ("p3", None, None, 1), ("p4", "A_b ", 1, 1)])
    names = frame(spark, "category_names", [("a_b", "ab_en")])
    got = {r["product_id"]: r["category"] for r in curate.product_category(products, names).collect()}
    assert got == {"p1": "ab_en", "p2": "zz", "p3": "unknown", "p4": "A_b "}


def test_order_items_keep_every_line_and_mark_unknown_products(spark):
    lines = frame(spark, "order_lines", [
        ("o1", 1, "p1", "s1", 10.0, 1.0, ts("2017-01-01 00:00:00")),
        ("o1", 2, "p1", "s1", 10.0, 1.0, ts("2017-01-01 00:00:00")),
        ("o2", 1, "missing", "s2", 5.0, 0.0, ts("2017-01-01 00:00:00")),
    ])
    products = frame(spark, "products", [("p1", "toys", 1, 1)])
    names = frame(spark, "category_names", [])
    items = curate.build_order_items(lines, products, names)
    got = rows(items, "order_id", "order_item_id")
    assert [r["category"] for r in got] == ["toys", "toys", "unknown"]
    assert items.count() == 3


def test_dominant_category_counts_lines_and_breaks_ties_alphabetically(spark):
    items = spark.createDataFrame(
        [("o1", "b"), ("o1", "a"), ("o2", "c"), ("o2", "c"), ("o2", "a")], "order_id string, category string"
    )
    got = {r["order_id"]: r["category"] for r in curate.dominant_category(items).collect()}
    assert got == {"o1": "a", "o2": "c"}


def test_primary_payment_is_the_single_largest_row(spark):
    payments = frame(spark, "order_payments", [
        ("o1", 1, "voucher", 1, 30.0), ("o1", 2, "voucher", 1, 30.0), ("o1", 3, "credit_card", 3, 40.0),
        ("o2", 1, "voucher", 1, 30.0), ("o2", 2, "debit_card", 1, 30.0),
        ("o3", 1, "boleto", 1, 10.0), ("o3", 1, "boleto", 1, 10.0),
    ])
    got = {r["order_id"]: r for r in curate.order_payment_summary(payments).collect()}
    assert got["o1"]["payment_type"] == "credit_card"
    assert got["o1"]["payment_value"] == 100.0 and got["o1"]["payment_installments"] == 3
    assert got["o2"]["payment_type"] == "voucher"
    assert got["o3"]["payment_value"] == 20.0


def test_review_mean_may_be_fractional(spark):
    reviews = frame(spark, "order_reviews", [
        ("r1", "o1", 1, None, None, ts("2017-01-01 00:00:00"), ts("2017-01-02 00:00:00")),
        ("r2", "o1", 2, None, None, ts("2017-01-01 00:00:00"), ts("2017-01-02 00:00:00")),
    ])
    (r,) = curate.order_review_scores(reviews).collect()
    assert r["review_score"] == 1.5 and r["n_reviews"] == 2


def test_lateness_is_three_valued(spark):
    orders = frame(spark, "purchase_orders", [
        order("at", "c1", delivered="2017-01-20 00:00:00", estimate="2017-01-20 00:00:00"),
        order("after", "c2", delivered="2017-01-20 00:00:01", estimate="2017-01-20 00:00:00"),
        order("no_estimate", "c3", delivered="2017-01-20 00:00:00"),
        order("shipped", "c4", status="shipped", estimate="2017-01-20 00:00:00"),
    ])
    got = {r["order_id"]: r for r in curate.delivery_features(orders).collect()}
    assert got["at"]["is_late"] is False
    assert got["after"]["is_late"] is True
    assert got["no_estimate"]["is_late"] is False
    assert got["shipped"]["is_late"] is None and got["shipped"]["is_delivered"] is False
    assert abs(got["after"]["delay_days"] - 1 / 86400) < 1e-12
    assert got["at"]["order_month"] == dt.date(2017, 1, 1)


def test_build_orders_keeps_every_order_and_leaves_undelivered_lateness_null(spark):
    raw = raw_tables(
        spark,
        purchase_orders=[
            order("o1", "c1", status="shipped", estimate="2017-02-01 00:00:00"),
            order("o2", "c2"),
        ],
        order_lines=[("o1", 1, "p1", "s1", 50.0, 5.0, ts("2017-01-12 00:00:00"))],
        order_payments=[("o1", 1, "credit_card", 2, 55.0)],
        order_reviews=[("r1", "o1", 4, None, None, ts("2017-01-20 00:00:00"), ts("2017-01-21 00:00:00"))],
        buyers=[("c1", "u1", "01000", "sao paulo", "SP")],
        products=[("p1", None, None, None)],
    )
    out = curate.build_orders(raw)
    got = {r["order_id"]: r for r in out.collect()}
    assert out.columns == curate.ORDER_COLUMNS
    assert set(got) == {"o1", "o2"}
    assert got["o1"]["is_late"] is None
    assert got["o1"]["category"] == "unknown" and got["o1"]["n_items"] == 1
    assert got["o2"]["order_value"] is None and got["o2"]["category"] == "unknown"
    assert got["o2"]["customer_unique_id"] is None


def test_customers_key_on_the_person(spark):
    raw = raw_tables(
        spark,
        purchase_orders=[
            order("o1", "c1", purchase="2017-01-05 10:00:00"),
            order("o2", "c2", purchase="2017-03-07 10:00:00"),
            order("o3", "c3", purchase="2017-02-01 10:00:00"),
        ],
        order_payments=[("o1", 1, "credit_card", 1, 10.0), ("o2", 1, "credit_card", 1, 20.0)],
        order_reviews=[("r1", "o1", 5, None, None, ts("2017-01-20 00:00:00"), ts("2017-01-21 00:00:00"))],
        buyers=[("c1", "u1", "1", "a", None), ("c2", "u1", "1", "a", "RJ"), ("c3", "u2", "1", "b", "SP")],
    )
    customers = {r["customer_unique_id"]: r for r in curate.build_customers(curate.build_orders(raw)).collect()}
    assert customers["u1"]["n_orders"] == 2 and customers["u1"]["is_repeat"] is True
    assert customers["u1"]["cohort_month"] == dt.date(2017, 1, 1)
    assert customers["u1"]["state"] == "RJ"
    assert customers["u1"]["total_spend"] == 30.0 and customers["u1"]["avg_review"] == 5.0
    assert customers["u2"]["is_repeat"] is False and customers["u2"]["total_spend"] == 0.0


def test_clean_experiment_drops_the_outlier_and_casts_outcomes(spark):
    units = frame(spark, "game_units", [(1, "gate_30", 10, True, False), (2, "gate_40", 49854, True, True),
                                        (3, "gate_40", 200, False, True)])
    got = rows(curate.clean_experiment(units), "userid")
    assert [r["userid"] for r in got] == [1, 3]
    assert got[0]["retention_1"] == 1 and got[0]["retention_7"] == 0
    assert dict(curate.clean_experiment(units).dtypes)["retention_1"] == "int"


def test_window_is_half_open_on_the_day_after_the_end(spark):
    df = spark.createDataFrame(
        [("kept", ts("2018-08-31 23:59:59.500000")), ("dropped", ts("2018-09-01 00:00:00")), ("first", ts("2016-09-01 00:00:00"))],
        "order_id string, order_purchase_timestamp timestamp_ntz",
    )
    got = sorted(r["order_id"] for r in curate.clip_to_window(df).collect())
    assert got == ["first", "kept"]


def test_labels_upper_case_ascii_word_starts_only(spark):
    df = spark.createDataFrame(
        [("o1", "SP", "bed_bath-table"), ("o2", None, None), ("o3", "", "çãolê"), ("o4", "XX", "fashion_Shoes"),
         ("o5", "RJ", "casa_2nd_hand")],
        "order_id string, customer_state string, category string",
    )
    names = frame(spark, "state_names", [("SP", "São Paulo"), ("RJ", "Rio de Janeiro")])
    got = {r["order_id"]: (r["state_label"], r["category_label"]) for r in curate.label_dimensions(df, names).collect()}
    assert got == {
        "o1": ("São Paulo", "Bed Bath-Table"),
        "o2": ("Unknown", "Unknown"),
        "o3": ("Unknown", "çãOlê"),
        "o4": ("XX", "Fashion Shoes"),
        "o5": ("Rio de Janeiro", "Casa 2nd Hand"),
    }


def test_window_filter_reaches_the_parquet_scan(spark, sf001):
    from orderlens.plans.context import OrderData

    plan = OrderData(spark, sf001).window_orders._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "order_purchase_timestamp" in plan


def test_durations_ignore_the_session_time_zone(spark):
    # Made-up order whose delivery spans the 2017-10-15 daylight-saving change in Sao Paulo.
    orders = frame(spark, "purchase_orders", [
        order("o1", "c1", purchase="2017-10-10 12:00:00", delivered="2017-10-20 12:00:00.250000",
              estimate="2017-10-20 00:00:00"),
    ])
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        (r,) = curate.delivery_features(orders).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert r["delivery_days"] == 10.0 + 0.25 / 86400
    assert r["estimated_days"] == 9.5
    assert r["order_month"] == dt.date(2017, 10, 1)
