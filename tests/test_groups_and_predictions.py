"""Inference per group, the engagement bands, predicted reviews, and streams that meet broken state."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.functions.distributions import erfc
from orderlens.operators import experiment, inference, resample, review_model
from orderlens.plans import jobs
from orderlens.plans.context import OrderData
from orderlens.streaming.guardrail import on_time_guardrail_stream
from orderlens.streaming.monthly import MonthlyMetricsStream


def test_error_function_matches_the_standard_library(spark):
    points = [-30.0, -5.0, -4.0, -0.5, -0.47, 0.0, 1e-9, 0.3, 0.47, 0.5, 0.51, 1.0, 2.5, 4.0, 4.01, 6.0, 20.0, 1e200]
    got = spark.createDataFrame([(x,) for x in points] + [(None,)], "x double").select("x", erfc(F.col("x")).alias("y")).collect()
    for row in got:
        if row["x"] is None:
            assert row["y"] is None
        else:
            assert math.isclose(row["y"], math.erfc(row["x"]), rel_tol=1e-13, abs_tol=1e-300)


def test_inference_per_state_equals_inference_on_the_state_alone(spark, data_root):
    d = OrderData(spark, os.path.join(data_root, "sf0.01"))
    rows = {r["customer_state"]: r for r in jobs.inference_by_state(spark, d.data_dir).collect()}
    state = max(rows, key=lambda s: rows[s]["n_rated"])
    row, alone = rows[state], d.rated.filter(F.col("customer_state") == state)
    fit, tail = inference.fit_distributions(alone).first(), inference.tail_quantiles(alone).first()
    distance = {r["family"]: r["d"] for r in inference.ks_statistic(alone).collect()}
    ratio = inference.daily_dispersion(d.window_orders.filter(F.col("customer_state") == state)).first()["ratio"]
    want = [fit["n"], fit["ln_shape"], fit["ln_scale"], distance["lognormal"], distance["normal"], *tail, ratio]
    assert list(row)[5:] == pytest.approx(want, rel=1e-9)
    scores = np.array([r[0] for r in alone.select("review_score").collect()])
    se = scores.std(ddof=1) / math.sqrt(len(scores))
    assert row["n_rated"] == len(scores) and row["review_mean"] == pytest.approx(scores.mean())
    assert abs(row["review_lower"] - (scores.mean() - 1.96 * se)) < 0.3 * se
    assert abs(row["review_upper"] - (scores.mean() + 1.96 * se)) < 0.3 * se


def test_engagement_bands_match_numpy(spark, data_root):
    units = OrderData(spark, os.path.join(data_root, "sf0.01")).experiment
    got = {(r["outcome"], r["band"]): r for r in experiment.experiment_by_engagement(units).collect()}
    pdf = units.toPandas()
    band = 1 + (pdf["sum_gamerounds"].to_numpy()[:, None] > np.percentile(pdf["sum_gamerounds"], [25, 50, 75])).sum(axis=1)
    for outcome in ("retention_1", "retention_7"):
        diffs, weights = [], []
        for b in np.unique(band):
            arms = [pdf.loc[(band == b) & (pdf["version"] == v), outcome] for v in ("gate_30", "gate_40")]
            p, n = [a.mean() for a in arms], [len(a) for a in arms]
            se = math.sqrt(sum(x * (1 - x) / m for x, m in zip(p, n)))
            row = got[outcome, b]
            assert (row["n_c"], row["n_t"]) == tuple(n)
            assert [row["diff"], row["lower"], row["upper"]] == pytest.approx([p[0] - p[1], p[0] - p[1] - 1.959964 * se, p[0] - p[1] + 1.959964 * se], abs=1e-7)
            if se > 0:
                diffs.append(p[0] - p[1])
                weights.append(1 / se**2)
        q = np.sum(weights * (np.array(diffs) - np.average(diffs, weights=weights)) ** 2)
        # Upper tail of chi-square in closed form, for 2 and 3 degrees of freedom.
        tail = {3: math.exp(-q / 2), 4: math.erfc(math.sqrt(q / 2)) + math.sqrt(2 * q / math.pi) * math.exp(-q / 2)}[len(diffs)]
        assert got[outcome, 1]["heterogeneity_p"] == pytest.approx(tail, rel=1e-6)


def test_review_predictions_beat_the_mean_and_ignore_later_reviews(spark, data_root):
    orders = OrderData(spark, os.path.join(data_root, "sf0.1")).window_orders
    got = review_model.predict_review_scores(orders).toPandas()
    assert got["predicted"].between(1, 5).all() and got["order_id"].is_unique
    earlier = orders.filter("is_delivered AND delivery_days IS NOT NULL AND order_purchase_timestamp < '2018-06-01'")
    mean = earlier.agg(F.avg("review_score")).first()[0]
    scored = got.dropna(subset=["review_score"])
    error = ((scored["predicted"] - scored["review_score"]) ** 2).mean()
    assert error <= 0.95 * ((mean - scored["review_score"]) ** 2).mean()
    later = F.col("order_purchase_timestamp") >= F.lit("2018-06-01").cast("timestamp_ntz")
    changed = orders.withColumn("review_score", F.when(later, F.lit(1.0)).otherwise(F.col("review_score")))
    again = review_model.predict_review_scores(changed).toPandas()
    assert again.set_index("order_id")["predicted"].sort_index().equals(got.set_index("order_id")["predicted"].sort_index())


def test_draws_from_a_pool_of_two_million_rows(spark):
    pool = spark.range(2_000_000).select(F.lit("a").alias("g"), (F.col("id") % 4 == 0).cast("double").alias("v"))
    drawn = resample.draw_with_replacement(pool, "g", "v", [20], 500, 42).agg(F.count("value"), F.avg("value")).first()
    assert drawn[0] == 10_000 and abs(drawn[1] - 0.25) < 0.02


def test_a_stream_with_unreadable_state_fails_instead_of_starting_from_nothing(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job = MonthlyMetricsStream(spark, source, root)
    assert job.result().count() == 0
    for folder in (job.result_path, job.bronze_path("order_payments")):
        os.makedirs(folder)
        with open(os.path.join(folder, "part-0.parquet"), "w") as f:
            f.write("not a Parquet file")  # deliberately corrupted for the test
    with pytest.raises(Exception, match="part-0.parquet"):
        job.result().collect()
    with pytest.raises(Exception, match="part-0.parquet"):
        job._table("order_payments").collect()


def test_the_guardrail_counts_nothing_twice_after_a_stop(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = on_time_guardrail_stream(spark, source, root).toPandas()
    again = on_time_guardrail_stream(spark, source, root).toPandas()
    assert len(first) and first.equals(again)
