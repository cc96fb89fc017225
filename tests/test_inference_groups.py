"""Inference with groups gives each group what the operator gives for its rows alone."""

import os

import pytest
from pyspark.sql import functions as F

from orderlens.operators import inference
from orderlens.plans.context import OrderData
from tests.helpers import rows

OPERATORS = {
    "densities": lambda d, **by: inference.observed_vs_fitted(d, bins=12, **by),
    "reversals": inference.simpson_comparison,
    "regression": lambda d, **by: inference.regression_to_mean(d, entity="customer_state", min_n=3, **by),
}


@pytest.fixture(scope="module")
def rated(spark, data_root):
    kept = OrderData(spark, os.path.join(data_root, "sf0.01")).rated.withColumn(
        "payment_type", F.when(F.col("payment_type") != "voucher", F.col("payment_type"))  # some rows without a group
    ).persist()
    yield kept
    kept.unpersist()


def _close(got, want):
    assert len(got) == len(want) > 0
    for a, b in zip(got, want):
        for column, value in b.items():
            assert a[column] == (pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value)


@pytest.mark.parametrize("name", OPERATORS)
def test_each_group_equals_its_rows_alone(rated, name):
    grouped = OPERATORS[name](rated, by=["payment_type"])
    keys = grouped.columns[1:3]
    found = {r["payment_type"] for r in grouped.select("payment_type").distinct().collect()}
    assert None not in found and len(found) > 1
    for kind in sorted(found)[:2]:
        alone = rated.where(F.col("payment_type") == kind)
        _close(rows(grouped.where(F.col("payment_type") == kind).drop("payment_type"), *keys), rows(OPERATORS[name](alone), *keys))


def test_power_of_each_group(spark):
    # In group "far" late reviews are always far lower; in "same" there is no difference.
    data = spark.range(400).select(
        F.when(F.col("id") % 2 == 0, "far").otherwise("same").alias("g"), (F.col("id") % 4 < 2).alias("is_late"),
        F.when((F.col("id") % 4 == 0), 1.0).otherwise(4.0).alias("base"), (F.floor(F.col("id") / 4) % 2).alias("extra"),
    ).withColumn("review_score", F.col("base") + F.col("extra"))
    got = {(r["g"], r["n"]): r for r in inference.empirical_power(data, [(5, 0.05), (12, 0.05)], reps=300, by=["g"]).collect()}
    assert set(got) == {("far", 5), ("far", 12), ("same", 5), ("same", 12)}
    assert got["far", 12]["power"] > 0.99 and got["far", 12]["n80"] == 5
    assert got["same", 12]["power"] < 0.15 and got["same", 12]["n80"] is None
