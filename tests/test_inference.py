import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import functions as F

from orderlens.functions.distributions import with_t_quantile
from orderlens.operators import inference


def test_t_quantiles_match_tables(spark):
    df = spark.createDataFrame([(0.975, 1.0), (0.975, 10.0), (0.975, 30.0), (0.995, 4.0), (0.9, 2500.0)], "p double, d double")
    got = [r["t"] for r in with_t_quantile(df, "p", "d", "t").collect()]
    z = NormalDist().inv_cdf(0.9)
    large_df = z + (z**3 + z) / (4 * 2500) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * 2500**2)
    want = [12.706204736174696, 2.2281388519649385, 2.0422724563012373, 4.604094871415897, large_df]
    for g, w in zip(got, want):
        assert math.isclose(g, w, rel_tol=1e-6)


def _rated(spark, late_scores, on_time_scores, days=None):
    rows = [(f"l{i}", True, float(s)) for i, s in enumerate(late_scores)]
    rows += [(f"o{i}", False, float(s)) for i, s in enumerate(on_time_scores)]
    df = spark.createDataFrame(rows, "order_id string, is_late boolean, review_score double")
    return df.withColumn("delivery_days", F.lit(1.0)).withColumn("payment_value", F.col("review_score") * 10)


def test_welch_and_cohens_d_against_direct_formulas(spark):
    late, on = [1, 2, 2, 5, 1, 3], [5, 4, 5, 5, 3, 4, 5, 2]
    (w,) = inference.welch_ttest(_rated(spark, late, on)).collect()
    v1, v2 = np.var(late, ddof=1), np.var(on, ddof=1)
    t = (np.mean(late) - np.mean(on)) / math.sqrt(v1 / 6 + v2 / 8)
    dof = (v1 / 6 + v2 / 8) ** 2 / ((v1 / 6) ** 2 / 5 + (v2 / 8) ** 2 / 7)
    assert math.isclose(w["t"], t) and math.isclose(w["df"], dof)
    assert 0.005 < w["p_value"] < 0.05
    (d,) = inference.cohens_d(_rated(spark, late, on)).collect()
    pooled = math.sqrt((5 * v1 + 7 * v2) / 12)
    assert math.isclose(d["d"], (np.mean(late) - np.mean(on)) / pooled)


def test_mean_t_interval_uses_student_quantile(spark):
    (r, _) = inference.mean_t_interval(_rated(spark, [1, 2, 3], [4, 5]), ["review_score", "payment_value"]).collect()
    assert r["metric"] == "review_score" and r["n"] == 5
    half = 2.7764451051977987 * r["sd"] / math.sqrt(5)
    assert math.isclose(r["upper"] - r["mean"], half, rel_tol=1e-7)


def test_ks_statistic_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.lognormal(2.0, 0.6, 500), 2)
    df = spark.createDataFrame([(f"o{i}", float(v), True, 3.0) for i, v in enumerate(x)],
                               "order_id string, delivery_days double, is_late boolean, review_score double")
    got = {r["family"]: r["d"] for r in inference.ks_statistic(df).collect()}
    n = len(x)
    vals, counts = np.unique(x, return_counts=True)
    cum = np.cumsum(counts)
    nd = NormalDist()
    mean, sd = x.mean(), x.std()
    shape, scale = np.log(x).std(), math.exp(np.log(x).mean())

    def ks(cdf):
        f = np.array([cdf(v) for v in vals])
        return max(np.max(cum / n - f), np.max(f - (cum - counts) / n))

    assert math.isclose(got["normal"], ks(lambda v: nd.cdf((v - mean) / sd)), rel_tol=1e-9)
    assert math.isclose(got["lognormal"], ks(lambda v: nd.cdf((math.log(v) - math.log(scale)) / shape)), rel_tol=1e-9)


def test_bootstrap_mean_is_partition_independent_and_close_to_normal(spark):
    rng = np.random.default_rng(5)
    vals = rng.normal(10, 2, 3000)
    base = spark.createDataFrame([(f"o{i}", float(v), float(v)) for i, v in enumerate(vals)],
                                 "order_id string, payment_value double, review_score double")
    a = inference.bootstrap_mean(base.repartition(1), reps=400).orderBy("metric").collect()
    b = inference.bootstrap_mean(base.repartition(7), reps=400).orderBy("metric").collect()
    for ra, rb in zip(a, b):
        assert ra["metric"] == rb["metric"]
        for k in ("mean", "lower", "upper"):
            assert math.isclose(ra[k], rb[k], rel_tol=1e-12)
    se = vals.std(ddof=1) / math.sqrt(len(vals))
    r = a[0]
    assert math.isclose(r["mean"], vals.mean())
    assert abs(r["lower"] - (vals.mean() - 1.96 * se)) < 0.25 * se
    assert abs(r["upper"] - (vals.mean() + 1.96 * se)) < 0.25 * se


def test_empirical_power_close_to_exact(spark):
    import itertools

    late_pool, on_pool = [1.0, 1.0, 2.0, 5.0], [5.0, 5.0, 4.0, 1.0]
    rated = _rated(spark, late_pool, on_pool)
    got = {(r["n"], r["alpha"]): r["power"] for r in
           inference.empirical_power(rated, settings=[(2, 0.05), (3, 0.2)], reps=1500).collect()}

    def t_two_sided_p(t, dof):
        # numeric integration of the Student-t density, enough for these checks
        xs = np.linspace(abs(t), abs(t) + 400, 400001)
        c = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)
        dens = c * (1 + xs**2 / dof) ** (-(dof + 1) / 2)
        return 2 * float(np.trapezoid(dens, xs))

    def exact(n, alpha):
        total, rejects = 0, 0.0
        for a in itertools.product(late_pool, repeat=n):
            for b in itertools.product(on_pool, repeat=n):
                total += 1
                v1, v2 = np.var(a, ddof=1), np.var(b, ddof=1)
                if v1 == 0 and v2 == 0:
                    rejects += np.mean(a) != np.mean(b)
                    continue
                se2 = v1 / n + v2 / n
                t = (np.mean(a) - np.mean(b)) / math.sqrt(se2)
                dof = se2**2 / ((v1 / n) ** 2 / (n - 1) + (v2 / n) ** 2 / (n - 1))
                rejects += t_two_sided_p(t, dof) < alpha
        return rejects / total

    assert abs(got[(2, 0.05)] - exact(2, 0.05)) < 0.05
    assert abs(got[(3, 0.2)] - exact(3, 0.2)) < 0.05


def test_grouped_welch_equals_separate_runs(spark):
    a = _rated(spark, [1, 2, 2, 5, 1, 3], [5, 4, 5, 5, 3, 4, 5, 2]).withColumn("segment", F.lit("a"))
    b = _rated(spark, [2, 3, 1], [4, 4, 5, 1]).withColumn("segment", F.lit("b"))
    both = a.unionByName(b)
    grouped = {r["segment"]: r for r in inference.welch_ttest(both, by=["segment"]).collect()}
    for name, part in (("a", a), ("b", b)):
        (solo,) = inference.welch_ttest(part).collect()
        assert math.isclose(grouped[name]["t"], solo["t"]) and math.isclose(grouped[name]["p_value"], solo["p_value"])
    tint = {(r["segment"], r["metric"]): r for r in inference.mean_t_interval(both, by=["segment"]).collect()}
    (pay, rev) = inference.mean_t_interval(b).collect()
    assert math.isclose(tint[("b", "review_score")]["upper"], rev["upper"]) and pay["metric"] == "payment_value"
    bayes = {r["segment"]: r for r in inference.bayes_update(both, by=["segment"]).collect()}
    assert math.isclose(bayes["a"]["prior"], 6 / 14)


def test_bootstrap_of_discrete_values_uses_value_counts_and_is_stable(spark):
    from orderlens.operators import resample

    rng = np.random.default_rng(9)
    scores = rng.choice([1.0, 2.0, 3.0, 4.0, 5.0, 1.5], size=4000, p=[0.1, 0.05, 0.1, 0.2, 0.5, 0.05])
    base = spark.createDataFrame([(f"o{i}", float(v)) for i, v in enumerate(scores)], "order_id string, s double")
    a = resample.poisson_bootstrap_means(base.repartition(1), "order_id", ["s"], reps=1000).first()
    b = resample.poisson_bootstrap_means(base.repartition(6), "order_id", ["s"], reps=1000).first()
    assert math.isclose(a["lower"], b["lower"], rel_tol=1e-12) and math.isclose(a["upper"], b["upper"], rel_tol=1e-12)
    se = scores.std(ddof=1) / math.sqrt(len(scores))
    assert abs(a["lower"] - (scores.mean() - 1.96 * se)) < 0.25 * se
    assert abs(a["upper"] - (scores.mean() + 1.96 * se)) < 0.25 * se


def test_fitted_densities_keep_precision_in_the_tails(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.lognormal(2.2, 0.5, 2000), [120.0, 150.0]])
    df = spark.createDataFrame([(f"o{i}", float(v), True, 3.0) for i, v in enumerate(x)],
                               "order_id string, delivery_days double, is_late boolean, review_score double")
    mean, sd = x.mean(), x.std()
    shape, scale = np.log(x).std(), math.exp(np.log(x).mean())

    def q(z):
        return 0.5 * math.erfc(z / math.sqrt(2))

    def mass(a, b):
        return (q(a) - q(b)) if a >= 0 else (q(-b) - q(-a))

    for r in inference.observed_vs_fitted(df).collect():
        w = r["upper"] - r["lower"]
        want_n = mass((r["lower"] - mean) / sd, (r["upper"] - mean) / sd) / w
        want_l = mass(math.log(r["lower"] / scale) / shape, math.log(r["upper"] / scale) / shape) / w
        assert math.isclose(r["normal"], want_n, rel_tol=1e-9) and math.isclose(r["lognormal"], want_l, rel_tol=1e-9)
