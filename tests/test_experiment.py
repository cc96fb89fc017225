import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from orderlens.operators import experiment


def _units(spark, n_c, x_c, n_t, x_t, parts=None):
    """Unit table with the given arm sizes and day-7 successes (day 1 mirrors day 7)."""
    n = n_c + n_t
    df = spark.range(n, numPartitions=parts or 4).select(
        F.col("id").alias("userid"),
        F.when(F.col("id") < n_c, "gate_30").otherwise("gate_40").alias("version"),
        (F.col("id") % 50).alias("sum_gamerounds"),
        F.when(F.col("id") < n_c, F.col("id") < x_c).otherwise(F.col("id") - n_c < x_t).cast("int").alias("retention_7"),
    )
    return df.withColumn("retention_1", F.col("retention_7"))


def test_published_readout_is_reproduced_from_four_counts(spark):
    units = _units(spark, 44699, 8501, 45489, 8279)
    (srm,) = experiment.sample_ratio_check(units).collect()
    assert math.isclose(srm["chi2"], 6.91999, abs_tol=1e-5) and math.isclose(srm["p_value"], 0.00852, abs_tol=1e-5)
    assert srm["passed"] is True
    counts = experiment.arm_counts(units)
    z = {r["outcome"]: r for r in experiment.two_proportion_ztest(counts).collect()}["retention_7"]
    assert math.isclose(z["z"], 3.15741, abs_tol=1e-5) and math.isclose(z["p_value"], 0.00159, abs_tol=1e-5)
    assert z["diff"] > 0 > z["lift"]
    w = {(r["outcome"], r["version"]): r for r in experiment.wilson_interval(counts).collect()}
    assert (round(100 * w[("retention_7", "gate_30")]["lower"], 2), round(100 * w[("retention_7", "gate_30")]["upper"], 2)) == (18.66, 19.38)
    assert (round(100 * w[("retention_7", "gate_40")]["lower"], 2), round(100 * w[("retention_7", "gate_40")]["upper"], 2)) == (17.85, 18.56)
    d = {r["outcome"]: r for r in experiment.proportion_diff_interval(counts).collect()}["retention_7"]
    assert math.isclose(100 * d["lower"], 0.3103, abs_tol=1e-4) and math.isclose(100 * d["upper"], 1.3263, abs_tol=1e-4)
    assert d["excludes_zero"] is True
    p = {r["outcome"]: r for r in experiment.achieved_power(counts).collect()}["retention_7"]
    assert math.isclose(p["power"], 0.88442, abs_tol=1e-5)
    m = {r["outcome"]: r for r in experiment.minimum_detectable_effect(counts).collect()}["retention_7"]
    assert math.isclose(100 * m["mde"], 0.72681, abs_tol=1e-5)


def test_bootstrap_difference_agrees_with_the_normal_interval(spark):
    counts = experiment.arm_counts(_units(spark, 44699, 8501, 45489, 8279))
    d = {r["outcome"]: r for r in experiment.proportion_diff_interval(counts).collect()}["retention_7"]
    b = {r["outcome"]: r for r in experiment.bootstrap_diff(counts, reps=4000).collect()}["retention_7"]
    se = d["se"]
    assert abs(b["mean_diff"] - d["diff"]) < 0.05 * se
    assert abs(b["lower"] - (d["diff"] - 1.96 * se)) < 0.25 * se
    assert abs(b["upper"] - (d["diff"] + 1.96 * se)) < 0.25 * se
    assert abs(b["share_positive"] - NormalDist().cdf(d["diff"] / se)) < 0.03


def test_bootstrap_does_not_depend_on_partitioning(spark):
    one = experiment.bootstrap_diff(experiment.arm_counts(_units(spark, 300, 60, 320, 50, parts=1)), reps=500)
    seven = experiment.bootstrap_diff(experiment.arm_counts(_units(spark, 300, 60, 320, 50, parts=7)), reps=500)
    assert one.orderBy("outcome").collect() == seven.orderBy("outcome").collect()


def _brute_mann_whitney(a, b):
    pooled = pd.Series(list(a) + list(b))
    ranks = pooled.rank(method="average").to_numpy()
    n1, n2 = len(a), len(b)
    u = ranks[:n1].sum() - n1 * (n1 + 1) / 2
    _, t = np.unique(pooled, return_counts=True)
    n = n1 + n2
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - (t**3 - t).sum() / (n * (n - 1))))
    z = (abs(u - n1 * n2 / 2) - 0.5) / sigma
    return u, z, min(1.0, 2 * (1 - NormalDist().cdf(z)))


def test_mann_whitney_matches_direct_ranking(spark):
    rng = np.random.default_rng(7)
    a = rng.integers(0, 30, 400).astype(float)
    b = rng.integers(3, 33, 350).astype(float)
    rows = [("x", float(v)) for v in a] + [("y", float(v)) for v in b] + [("x", None), ("z", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    (r,) = experiment.mann_whitney(df, "g", "v", "x", "y").collect()
    u, z, p = _brute_mann_whitney(a, b)
    assert r["n1"] == 400 and r["n2"] == 350
    assert math.isclose(r["u"], u) and math.isclose(r["z"], z, rel_tol=1e-9) and math.isclose(r["p_value"], p, rel_tol=1e-6)
    (r2,) = experiment.mann_whitney(df, "g", "v", "y", "x").collect()
    assert math.isclose(r["u"] + r2["u"], 400 * 350)


def test_arm_summary_median_interpolates(spark):
    units = spark.createDataFrame(
        [(1, "gate_30", 1, 0, 1), (2, "gate_30", 4, 1, 0), (3, "gate_40", 7, 1, 1), (4, "gate_99", 9, 0, 0)],
        "userid bigint, version string, sum_gamerounds bigint, retention_1 int, retention_7 int",
    )
    got = {r["version"]: r for r in experiment.arm_summary(units).collect()}
    assert set(got) == {"gate_30", "gate_40"}
    assert got["gate_30"]["median_rounds"] == 2.5 and got["gate_30"]["retention_1_rate"] == 0.5


def test_grouped_readout_equals_separate_runs(spark):
    a = _units(spark, 3000, 600, 3100, 560).withColumn("experiment", F.lit("a"))
    b = _units(spark, 1500, 200, 1400, 230).withColumn("experiment", F.lit("b"))
    both = a.unionByName(b)
    grouped = {(r["experiment"], r["outcome"]): r for r in experiment.experiment_readout(both, by=["experiment"]).collect()}
    for name, part in (("a", a), ("b", b)):
        for r in experiment.experiment_readout(part).collect():
            g = grouped[(name, r["outcome"])]
            for k in ("srm_p_value", "p_value", "c_lower", "diff_upper", "power", "mde"):
                assert math.isclose(g[k], r[k], rel_tol=1e-12)
    boot_both = {(r["experiment"], r["outcome"]): r for r in
                 experiment.bootstrap_diff(experiment.arm_counts(both, by=["experiment"]), reps=300).collect()}
    boot_a = {r["outcome"]: r for r in
              experiment.bootstrap_diff(experiment.arm_counts(both.filter("experiment = 'a'"), by=["experiment"]), reps=300).collect()}
    for outcome, r in boot_a.items():
        assert boot_both[("a", outcome)]["lower"] == r["lower"] and boot_both[("a", outcome)]["upper"] == r["upper"]
    mw = {r["experiment"]: r for r in experiment.rounds_rank_test(both, by=["experiment"]).collect()}
    (solo,) = experiment.rounds_rank_test(b).collect()
    assert math.isclose(mw["b"]["u"], solo["u"]) and math.isclose(mw["b"]["z"], solo["z"])


def test_rank_test_without_a_group_has_no_p_value(spark):
    from orderlens.operators.experiment import mann_whitney

    row = mann_whitney(spark.createDataFrame([("a", 1.0), ("a", 2.0)], "g string, v double"), "g", "v", "a", "b").first()
    assert (row["n1"], row["n2"], row["z"], row["p_value"]) == (2, 0, None, None)


def test_bootstrap_histogram_holds_every_replicate(spark):
    from orderlens.operators.experiment import bootstrap_diff_histogram

    counts = spark.createDataFrame([("retention_7", 1, 1000, 200, 1000, 150)], "outcome string, outcome_index int, n_c long, x_c long, n_t long, x_t long")
    rows = bootstrap_diff_histogram(counts).collect()
    assert [r["bin"] for r in sorted(rows)] == list(range(1, 61)) and sum(r["resamples"] for r in rows) == 10_000
    above = sum(r["resamples"] for r in rows if r["lower"] >= 0)
    assert above > 9_900
