"""Degenerate inputs (one value, an empty arm, a constant column) give NULLs, never an arithmetic error."""

from orderlens.operators import experiment, inference


def test_single_value_and_empty_group(spark):
    df = spark.createDataFrame(
        [("o1", True, 4.0, 1.0, 10.0), ("o2", False, None, 1.0, 20.0)],
        "order_id string, is_late boolean, review_score double, delivery_days double, payment_value double",
    )
    rows = {r["metric"]: r for r in inference.mean_t_interval(df).collect()}
    assert rows["review_score"]["n"] == 1 and rows["review_score"]["lower"] is None
    assert rows["payment_value"]["lower"] < rows["payment_value"]["upper"]
    (w,) = inference.welch_ttest(df).collect()
    assert w["n2"] == 0 and w["t"] is None and w["p_value"] is None
    (d,) = inference.cohens_d(df).collect()
    assert d["d"] is None


def test_experiment_with_one_arm(spark):
    units = spark.createDataFrame(
        [(1, "gate_30", 3, 1, 0)], "userid bigint, version string, sum_gamerounds bigint, retention_1 int, retention_7 int"
    )
    rows = experiment.experiment_readout(units).collect()
    assert len(rows) == 2 and all(r["p_value"] is None and r["t_lower"] is None for r in rows)


def test_constant_values_have_no_fitted_shape(spark):
    const = spark.createDataFrame(
        [("o1", True, 3.0, 5.0, 1.0), ("o2", False, 3.0, 5.0, 1.0)],
        "order_id string, is_late boolean, review_score double, delivery_days double, payment_value double",
    )
    assert all(r["d"] is None for r in inference.ks_statistic(const).collect())
    first = inference.observed_vs_fitted(const).first()
    assert first["n_in_bin"] == 2 and first["observed"] is None and first["normal"] is None
